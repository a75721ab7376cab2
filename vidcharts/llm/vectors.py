"""Find near-duplicate embeddings with p-stable hashing.

Vectors are scaled to length one and projected on random Gaussian directions;
each table's bucket is its projections' quantised values together.  Vectors that
share a bucket in any table are held against each other by exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidcharts.llm.columns import lists
from vidcharts.llm.groups import across, components, in_blocks, lowest_linked, map_groups
from vidcharts.llm.words import mix, powers
from vidcharts.session import checkpoint_dir

_BLOCK = 800


def _buckets(unit: np.ndarray, tables: int, projections: int, width: float, seed: int) -> np.ndarray:
    """One hash for each vector and table; vectors of different lengths share none."""
    draw = np.random.default_rng([seed, unit.shape[1]])
    directions = draw.standard_normal((unit.shape[1], tables * projections))
    cells = np.floor((unit @ directions + draw.uniform(0, width, tables * projections)) / width).astype(np.int64).astype(np.uint64)
    sums = (cells.reshape(len(unit), tables, projections) * powers(projections)).sum(2, dtype=np.uint64)
    return mix(mix(sums + np.uint64(unit.shape[1])) + np.arange(tables, dtype=np.uint64) * np.uint64(0x5851F42D4C957F2D))


def link_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    cosine: float = 0.98,
    tables: int = 32,
    projections: int = 12,
    width: float = 1.5,
    seed: int = 11,
) -> DataFrame:
    """One row for each vector: its key, ``n_links`` and ``component_id``.

    Vectors link if their labels are equal and their cosine is at least
    ``cosine``.  With the default tables a pair at 0.98 is missed once in about
    ten thousand cases, a closer one less often.  Vectors that are NULL or zero
    or hold NULL or non-finite values, those of different lengths and those
    without a label link with nothing.  Equal vectors are hashed once.  Rows
    without a key are left out.
    """
    checkpoint_dir(vectors.sparkSession)
    all_ids = vectors.select(F.col(f"`{key}`").alias("id")).where("id is not null")
    whole = vectors.select(F.col(f"`{key}`").alias("id"), F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    whole = whole.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    twins = whole.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()

    def hash_all(batches):
        for batch in batches:
            flat, sizes = batch.column("vector").flatten().to_numpy(), np.array([len(v) for v in batch.column("vector")], np.int64)
            first = np.concatenate([[0], np.cumsum(sizes)])
            keys = np.zeros((len(sizes), tables), np.int64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                keys[own] = _buckets(_unit(flat[first[own][:, None] + np.arange(size)]), tables, projections, width, seed).view(np.int64)
            made = lists(keys.ravel(), np.arange(len(sizes) + 1) * tables)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), made], ["id", "label", "buckets"])

    id_type, label_type = twins.schema["id"].dataType.simpleString(), twins.schema["label"].dataType.simpleString()
    hashed = twins.select("id", "label", "vector").mapInArrow(hash_all, f"id {id_type}, label {label_type}, buckets array<bigint>").checkpoint()
    rows = hashed.select("id", "label", F.posexplode("buckets").alias("table", "bucket")).select("id", "table", F.xxhash64("label", "bucket").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    met = in_blocks(rows.join(shared, "bucket"), "bucket", "members", "id", _BLOCK).drop("bucket").join(hashed, "id").join(twins.select("id", "vector", "copies"), "id")

    def compare(rows: pa.RecordBatch) -> dict:
        ids, copies, block = (rows.column(c).to_numpy() for c in ("id", "copies", "block"))
        unit = _unit(rows.column("vector").flatten().to_numpy().reshape(len(ids), -1))
        linked = (unit @ unit.T >= cosine) & across(block)
        np.fill_diagonal(linked, False)
        a, b = np.nonzero(linked)
        if not len(a):
            return {}
        earlier = rows.column("buckets").flatten().to_numpy().reshape(len(ids), -1)[:, : rows.column("table")[0].as_py()]
        new = np.ones(len(a), bool)
        for column in earlier.T:  # a pair counts in the first table that it shares
            new &= column[a] != column[b]
        links = np.bincount(a[new], weights=copies[b[new]], minlength=len(ids)).astype(np.int64)
        return {"id": ids, "links": links, "low": lowest_linked(linked, ids)}

    found = map_groups(met, compare, f"id {id_type}, links bigint, low {id_type}").checkpoint()
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    classes = twins.join(counts, "id", "left").join(joined, twins["id"] == joined["node"], "left")
    classes = classes.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = whole.join(classes.where("n_links > 0"), ["label", "vector"]).select("id", "n_links", "component_id")
    out = all_ids.join(linked, "id", "left")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))
