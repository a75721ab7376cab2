"""Compare the members of groups of any size, and join what links into components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidcharts.llm.columns import if_small
from vidcharts.session import checkpoint_dir


def in_blocks(members: DataFrame, key: str, count: str, id: str, size: int) -> DataFrame:
    """Deal each group out so that any two members meet and no task holds more than about two blocks.

    A group of ``count`` members is split into blocks of about ``size`` by a hash
    of the member.  Each pair of blocks is a ``group`` of its own; ``block``
    tells its two sides apart and is -1 where a block meets itself.
    """
    blocks = F.ceil(F.col(count) / F.lit(size))
    own, other = F.col("__own"), F.col("__other")
    dealt = members.withColumn("__own", F.pmod(F.xxhash64(id), blocks)).withColumn("__other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    group = F.xxhash64(F.col(key), F.least(own, other), F.greatest(own, other))
    return dealt.select("*", group.alias("group"), F.when(own == other, -1).otherwise(own).alias("block")).drop("__own", "__other", count)


def join_dealt(rows: DataFrame, found: DataFrame, key: list[str], count: str, id: str, size: int) -> DataFrame:
    """Join each row with what was found for its ``key``, where a key may have any share of the rows.

    ``found`` has one row for each key and ``count``, its number of rows.  Keys
    with more than ``size`` rows, of which there are few, are dealt out by ``id``.
    """
    blocks = F.greatest(F.ceil(F.col(count) / F.lit(size)), F.lit(1).cast("bigint"))
    hot = if_small(found.where(F.col(count) > size).select(*key, blocks.alias("__blocks")))
    dealt = rows.join(hot, key, "left").withColumn("__block", F.pmod(F.xxhash64(id), F.coalesce("__blocks", F.lit(1)))).drop("__blocks")
    each = found.withColumn("__block", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))).drop(count)
    return dealt.join(each, [*key, "__block"]).drop("__block")


def map_groups(df: DataFrame, compute: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Run ``compute`` on each whole ``group`` of rows and join the columns that it returns.

    Rows are shuffled and sorted by group, so a task holds one group and one batch at a time.
    """

    def run(batches) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None

        def results(rows: pa.RecordBatch, starts: np.ndarray):
            found = [compute(rows.slice(a, b - a)) for a, b in zip(starts[:-1], starts[1:]) if b - a > 1]
            found = [x for x in found if x]
            if found:
                yield pa.RecordBatch.from_pydict({name: np.concatenate([x[name] for x in found]) for name in found[0]})

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column("group").to_numpy()
            edges = np.flatnonzero(np.diff(groups)) + 1
            if waiting and waiting[-1].column("group")[0].as_py() == groups[0] and not len(edges):
                waiting.append(batch)
                continue
            last = edges[-1] if len(edges) else 0
            if waiting or last:
                held = pa.concat_batches([*waiting, batch.slice(0, last)])
                ids = held.column("group").to_numpy()
                yield from results(held, np.concatenate([[0], np.flatnonzero(np.diff(ids)) + 1, [len(ids)]]))
            waiting = [batch.slice(last)]
        if waiting:
            held = pa.concat_batches(waiting)
            yield from results(held, np.array([0, held.num_rows]))

    return df.repartition("group").sortWithinPartitions("group").mapInArrow(run, schema)


def across(block: np.ndarray) -> np.ndarray | bool:
    """Which pairs of a group's members belong to it: all, or those from two different blocks."""
    return True if block[0] == -1 else block[:, None] != block[None, :]


def lowest_linked(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each member the smallest id that it reaches by links, given as a square of booleans."""
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    a, b = np.nonzero(linked)
    while True:
        new = rank.copy()
        np.minimum.at(new, a, rank[b])
        new = new[order[new]]
        if (new == rank).all():
            return ids[order[rank]]
        rank = new


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches by the links of columns ``a`` and ``b``.

    Each round hangs every node's larger neighbours on its smallest one and then
    its smaller ones too, which about halves the distances; what is left at the
    end is one star for each component.  Nodes without a link to another are not listed.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        new = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state or not new[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = new
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = small.union(low).distinct().checkpoint()
