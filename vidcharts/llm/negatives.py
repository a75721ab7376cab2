"""Mine hard negatives: rows of other labels that score almost as high with an anchor as its positives do.

Each search looks for the best few rows of a score window.  It starts at the
window's top and lowers its threshold until enough rows are found or the window
ends.  A threshold says which dimensions of a row must be in the inverted index:
those after which the rest of the row, by its norm, could reach the threshold by
itself are needed, the others are left out.  Rows in the same lists are scored on
these together; a row whose sum and remaining norm stay below the threshold is
dropped, and the others are scored in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidcharts.session import checkpoint_dir

#: Dimensions that share an inverted list.
_WIDTH = 8
#: Searches that share an index.
_SEARCHES = 256
#: How far down its window a search looks in each round.
_ROUNDS = (1 / 8, 1 / 4, 1 / 2, 1.0)
#: Allows for rounding where sums are held against bounds.
_SLACK = 1e-9


@dataclass
class Rows:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, at) -> Rows:
        return Rows(self.ids[at], self.labels[at], self.vectors[at])


def _rest_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of what each row has from a list's first dimension on, for each list and the end."""
    squares = np.add.reduceat(vectors * vectors, np.arange(0, vectors.shape[1], _WIDTH), axis=1)
    return np.sqrt(np.concatenate([squares[:, ::-1].cumsum(1)[:, ::-1], np.zeros((len(vectors), 1))], 1))


def above(rows: Rows, queries: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a query and a row that score at least the query's threshold: both places and the score."""
    rest, query_rest = _rest_norms(rows.vectors), _rest_norms(queries)
    norms = query_rest[:, 0]
    reach = np.min(np.where(norms > 0, (thresholds - _SLACK * np.abs(thresholds)) / np.maximum(norms, 1e-300), np.where(thresholds > 0, np.inf, -np.inf)))
    # A row whose rest from a list on is this short can't reach any threshold by it alone.
    lists = np.argmax(rest < reach, 1) if reach > 0 else np.full(len(rest), rest.shape[1] - 1)
    none = np.zeros(0, np.int64)
    found = [(none, none, np.zeros(0))]
    for k in np.unique(lists[lists > 0]):  # a row in no list meets no query
        own, dims, others = np.flatnonzero(lists == k), slice(0, k * _WIDTH), slice(k * _WIDTH, None)
        vectors = rows.vectors[own]
        sums = queries[:, dims] @ vectors[:, dims].T
        # What the lists left out can add, and an allowance for rounding.
        most = np.stack([query_rest[:, k], _SLACK * norms], 1) @ np.stack([rest[own, k], rest[own, 0]])
        most += sums
        a, b = np.nonzero(most >= thresholds[:, None])
        scores = sums[a, b] + np.einsum("ij,ij->i", queries[a, others], vectors[b, others])
        hit = scores >= thresholds[a]
        found.append((a[hit], own[b[hit]], scores[hit]))
    return tuple(np.concatenate(x) for x in zip(*found))


def best_in_window(rows: Rows, queries: Rows, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the ``k`` best rows that score from ``low`` to ``high`` with it and have the same label, or another.

    Equal scores go to the smaller id; a row is no match of its own id.  Returns
    the places of queries and rows, and the scores.
    """
    none = np.zeros(0, np.int64)
    found = [(none, none, np.zeros(0))]
    if not len(rows.ids):
        return found[0]
    bound = _rest_norms(queries.vectors)[:, 0] * _rest_norms(rows.vectors)[:, 0].max() * (1 + _SLACK)
    top, end = np.minimum(high, bound), np.maximum(low, -bound)
    open_ = np.flatnonzero(end <= top)
    for depth in _ROUNDS:
        thresholds = end if depth == 1 else top - depth * (top - end)
        order = open_[np.argsort(-thresholds[open_] / np.maximum(bound[open_], 1e-300), kind="stable")]
        filled = np.zeros(len(top), bool)
        for own in (order[i : i + _SEARCHES] for i in range(0, len(order), _SEARCHES)):
            a, b, scores = above(rows, queries.vectors[own], thresholds[own])
            a = own[a]
            fits = (scores <= high[a]) & ((rows.labels[b] == queries.labels[a]) == same) & (rows.ids[b] != queries.ids[a])
            a, b, scores = a[fits], b[fits], scores[fits]
            best = np.lexsort((rows.ids[b], -scores, a))
            a, b, scores = a[best], b[best], scores[best]
            place = np.arange(len(a)) - np.searchsorted(a, a)
            filled[own] = True if depth == 1 else np.bincount(a, minlength=len(top))[own] >= k
            keep = filled[a] & (place < k)
            found.append((a[keep], b[keep], scores[keep]))
        open_ = open_[~filled[open_]]
    return tuple(np.concatenate(x) for x in zip(*found))


def _rows(table: pa.Table) -> Rows:
    vectors = table["vector"].combine_chunks().flatten().to_numpy()
    return Rows(table["id"].to_numpy(), table["label"].to_numpy(), vectors.reshape(table.num_rows, -1))


def _first(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` best matches of each search over all blocks, with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.col("score").desc(), "match_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    block: int = 8192,
) -> DataFrame:
    """One row for each anchor, positive and hard negative, with both scores and the negative's ``rank``.

    ``anchors`` holds keys of ``vectors``.  A score is the inner product with the
    anchor; higher ones come first, equal ones by key.  An anchor's positives are
    its first other rows of the same label.  A positive's negatives are the first
    rows of other labels that score no more than it and at least ``percent`` of
    it, so a positive with a negative score has none.

    Keys and labels are whole numbers.  Rows with a NULL key or label, and vectors
    that are NULL, empty or hold NULL or non-finite components, take no part; of rows
    that share a key the one with the smallest label and vector does.  Vectors
    of different lengths don't meet.

    Rows and anchors are dealt into blocks of about ``block`` by their keys, and
    each pair of blocks is searched by itself.
    """
    checkpoint_dir(vectors.sparkSession)
    given = vectors.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.col(f"`{label}`").cast("bigint").alias("label"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    usable = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & (F.size("vector") > 0)
    rows = given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    rows = rows.select("id", "row.*", F.size("row.vector").alias("width")).checkpoint()
    wanted = anchors.select(F.col(f"`{key}`").cast("bigint").alias("id")).distinct()
    queries = rows.join(wanted, "id", "left_semi").checkpoint()
    row_blocks, query_blocks = (max(1, -(-df.count() // block)) for df in (rows, queries))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row once for every block of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(m - 1).cast("bigint"))))

    blocks = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy("width", "row_block", "query_block")

    def search(searches: DataFrame, compute, schema: str) -> DataFrame:
        met = dealt(searches, "query_block", query_blocks, "row_block", row_blocks).groupBy("width", "row_block", "query_block")
        return blocks.cogroup(met).applyInArrow(compute, schema)

    def find_positives(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return pa.table({"id": pa.array([], pa.int64()), "match_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        rows, queries = _rows(rows), _rows(queries)
        wide = np.full(len(queries.ids), np.inf)
        a, b, scores = best_in_window(rows, queries, -wide, wide, True, positives)
        return pa.table({"id": queries.ids[a], "match_id": rows.ids[b], "score": scores})

    # Stored, as both the windows and the result are made from it.
    matched = _first(search(queries, find_positives, "id bigint, match_id bigint, score double"), ["id"], positives).checkpoint()
    windows = matched.groupBy("id").agg(F.sort_array(F.collect_set("score")).alias("tops")).join(queries, "id")
    windows = windows.toDF(*windows.columns)  # new columns, which can meet those of the same rows in blocks

    def find_negatives(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return pa.table({"id": pa.array([], pa.int64()), "top": pa.array([], pa.float64()), "match_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        tops = queries["tops"].combine_chunks()
        rows, queries = _rows(rows), _rows(queries)
        queries = queries.take(np.repeat(np.arange(len(queries.ids)), tops.value_lengths().to_numpy()))
        high = tops.flatten().to_numpy()
        a, b, scores = best_in_window(rows, queries, high * percent / 100 - _SLACK * np.abs(high), high, False, negatives)
        fits = 100 * scores >= percent * high[a]
        return pa.table({"id": queries.ids[a][fits], "top": high[a][fits], "match_id": rows.ids[b][fits], "score": scores[fits]})

    found = _first(search(windows, find_negatives, "id bigint, top double, match_id bigint, score double"), ["id", "top"], negatives)
    found = found.select("id", "top", "rank", F.col("match_id").alias("negative_id"), F.col("score").alias("negative_score"))
    pairs = matched.select("id", F.col("match_id").alias("positive_id"), F.col("score").alias("top"))
    return pairs.join(found, ["id", "top"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", F.col("top").alias("positive_score"), "negative_score"
    )
