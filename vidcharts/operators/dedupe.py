"""Resolve repeated scrapes of the same video on the same chart day.

The same (country, video, day) can be scraped several times.  Three policies
pick one row per key:

* ``max`` - the greatest (views, likes, dislikes, comments, category); order
  free and idempotent, the default.
* ``sequential`` - the written replace rule applied in arrival order.
* ``last_seen`` - the last row to arrive.

``max`` and ``last_seen`` are a single ``groupBy`` with ``max(struct(...))``:
Spark aggregates partially before the shuffle, so a hot key collapses on the
map side.  Struct ordering compares fields left to right with NULL lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidcharts.operators.sequential import fold_in_arrival_order
from vidcharts.schemas import SNAPSHOT_KEY

COUNTERS = ["views", "likes", "dislikes", "comments", "category"]
ARRIVAL = ["source_file", "line_no"]


def _winner_struct(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def dedupe_max_counters(staged: DataFrame, key: Sequence[str] = SNAPSHOT_KEY) -> DataFrame:
    """One row per key: the greatest counters, compared left to right, NULL lowest."""
    key = list(key)
    return staged.groupBy(*key).agg(F.max(_winner_struct(COUNTERS)).alias("_w")).select(
        *key, *[F.col(f"_w.{c}").alias(c) for c in COUNTERS]
    )


def dedupe_last_seen(staged: DataFrame, key: Sequence[str] = SNAPSHOT_KEY) -> DataFrame:
    """One row per key: the last to arrive by (source_file, line_no), then the greatest counters."""
    key = list(key)
    return staged.groupBy(*key).agg(F.max(_winner_struct(ARRIVAL + COUNTERS)).alias("_w")).select(
        *key, *[F.col(f"_w.{c}").alias(c) for c in COUNTERS]
    )


def _sequential_winners(staged: DataFrame, key: list[str]) -> DataFrame:
    # Under the rule the kept row always ends with the key's greatest views:
    # a row with more views always replaces, fewer never does.  So only rows
    # holding the greatest views take part in the ordered fold.  The greatest
    # views come from a window over the key, whose shuffle also leaves every
    # key in one partition, ready for the fold's local sort.
    top = F.max("views").over(Window.partitionBy(*key))
    candidates = staged.withColumn("_top_views", top).where(F.col("views").eqNullSafe(F.col("_top_views")))
    return fold_in_arrival_order(candidates, key, co_partitioned=True)


def dedupe_sequential(staged: DataFrame, key: Sequence[str] = SNAPSHOT_KEY) -> DataFrame:
    """One row per key by the replace rule applied in arrival order.

    Arrival order is (source_file, line_no); rows tied on both come in
    ascending counter order.  A row replaces the kept one when its views are
    greater, or equal or greater with any of likes, dislikes or comments greater.
    """
    return _sequential_winners(staged, list(key))


def dedupe(staged: DataFrame, policy: str = "max", key: Sequence[str] = SNAPSHOT_KEY) -> DataFrame:
    policies = {"max": dedupe_max_counters, "sequential": dedupe_sequential, "last_seen": dedupe_last_seen}
    if policy not in policies:
        raise ValueError(f"unknown duplicate policy {policy!r}; expected one of {sorted(policies)}")
    return policies[policy](staged, key)


def dedupe_policy_diff(staged: DataFrame, key: Sequence[str] = SNAPSHOT_KEY) -> DataFrame:
    """Keys where the three policies disagree, with each policy's views and likes.

    Keys with a single scrape cannot differ, so they skip the arrival-order fold.
    """
    key = list(key)
    summary = staged.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(_winner_struct(COUNTERS)).alias("_max"),
        F.max(_winner_struct(ARRIVAL + COUNTERS)).alias("_last"),
    ).where("rows > 1")
    scrapes = F.count("*").over(Window.partitionBy(*key))
    repeated = staged.withColumn("_scrapes", scrapes).where("_scrapes > 1").drop("_scrapes")
    sequential = _sequential_winners(repeated, key)
    seq = F.struct(*[sequential[c] for c in COUNTERS])
    joined = summary.join(sequential.select(*key, seq.alias("_seq")), on=key, how="inner")

    def same(a: str, b: str) -> Column:
        cond = F.lit(True)
        for c in COUNTERS:
            cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
        return cond

    return joined.where(~(same("_max", "_seq") & same("_max", "_last"))).select(
        *key,
        F.col("rows").cast("bigint").alias("rows"),
        F.col("_max.views").alias("max_views"),
        F.col("_max.likes").alias("max_likes"),
        F.col("_seq.views").alias("sequential_views"),
        F.col("_seq.likes").alias("sequential_likes"),
        F.col("_last.views").alias("last_views"),
        F.col("_last.likes").alias("last_likes"),
    )
