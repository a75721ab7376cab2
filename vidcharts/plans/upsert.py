"""Merge daily deliveries into the keyed best-scrape table.

The table keeps one row per (country, video, day): the scrape with the
greatest (views, likes, dislikes, comments, category).  That rule is
associative, commutative and idempotent, so the table is stored as a set of
merge folders, each holding the winners of the deliveries it merged, and read
as the winner per key over all of them.  A merge therefore writes only the
new deliveries' winners instead of rewriting the table, and its result does
not depend on the order in which files arrive.

A ledger of merged file names makes a rerun a no-op: files already in the
ledger are skipped.  A merge first writes the list of its files, then their
winners, then its ledger entry, so one that stops in between is simply repeated,
which changes nothing.

As merges pile up, :func:`compact` folds them into a base (see
:mod:`vidcharts.sinks.merge_store`); nothing is deleted.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from vidcharts.functions.records import THUMBNAIL_HOST
from vidcharts.operators.cleaning import stage_counters
from vidcharts.operators.dedupe import dedupe_max_counters
from vidcharts.sinks import merge_store
from vidcharts.sinks.storage import path_exists


def _ledger(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = posixpath.join(table_dir, "ledger")
    return spark.read.parquet(path).select("source_file") if path_exists(spark, path) else None


def merge_deliveries(raw: DataFrame, table_dir: str, host: str = THUMBNAIL_HOST) -> bool:
    """Merge every delivery file of ``raw`` not yet merged; return whether anything was merged."""
    spark = raw.sparkSession
    merged = _ledger(spark, table_dir)
    pending = raw if merged is None else raw.join(merged.distinct(), on="source_file", how="left_anti")
    merge = f"merge_id={uuid.uuid4().hex}"
    names_path = posixpath.join(table_dir, "pending", merge)
    pending.where("source_file IS NOT NULL").select("source_file").distinct().write.parquet(names_path)
    files = spark.read.schema("source_file string").parquet(names_path)
    if files.isEmpty():
        return False
    winners = dedupe_max_counters(stage_counters(raw.join(files, on="source_file", how="left_semi"), host))
    winners.write.parquet(posixpath.join(table_dir, "merges", merge))
    files.write.parquet(posixpath.join(table_dir, "ledger", merge))
    return True


def snapshot_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The best-scrape table: the winner per key over the newest base and every merge after it."""
    return merge_store.read_merged(spark, table_dir, "merges", "merge_id")


def compact(spark: SparkSession, table_dir: str) -> str:
    """Fold every complete merge into a new base that later reads start from; return its folder."""
    return merge_store.compact(spark, table_dir, "merges", "merge_id")


def merged_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Delivery files recorded in the ledger, with the merge that took them."""
    return spark.read.parquet(posixpath.join(table_dir, "ledger"))

