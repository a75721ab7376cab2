"""Merge-on-read storage for the keyed best-scrape table.

The table is a set of part folders (``<parts>/<part_key>=<id>``), each holding
the winners of some deliveries or of one micro-batch, read as the winner per
key over all of them.  Because "greatest counters wins" is associative,
commutative and idempotent, parts can be written in any order, rewritten, or
read twice without changing the table.

Parts pile up, so :func:`compact` writes the current table as a numbered base
and records which parts it covers; reads open the newest base and the parts
it does not cover.  Only parts that carry a completion marker count, so one
still being written is never read or folded in half-finished.  Nothing is deleted: old parts stay until an operator
removes them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from vidcharts.operators.dedupe import dedupe_max_counters
from vidcharts.sinks.storage import child_names, is_complete, path_exists


def _latest_base(spark: SparkSession, table_dir: str) -> str | None:
    bases = posixpath.join(table_dir, "bases")
    if not path_exists(spark, bases):
        return None
    # A base is complete once its list of covered parts, written last, is complete.
    done = [
        n
        for n in child_names(spark, bases)
        if n.startswith("base_id=") and is_complete(spark, posixpath.join(bases, n, "covers"))
    ]
    return posixpath.join(bases, max(done, key=lambda n: int(n.split("=", 1)[1]))) if done else None


def _covered(spark: SparkSession, base: str | None) -> set[str]:
    if base is None:
        return set()
    return {r.part for r in spark.read.parquet(posixpath.join(base, "covers")).collect()}


def _newer_parts(spark: SparkSession, parts_path: str, part_key: str, covered: set[str]) -> dict[str, str]:
    """Id and folder of every complete part that the base does not cover."""
    prefix = f"{part_key}="
    ids = sorted(n[len(prefix):] for n in child_names(spark, parts_path) if n.startswith(prefix))
    paths = {i: posixpath.join(parts_path, f"{prefix}{i}") for i in ids if i not in covered}
    return {i: path for i, path in paths.items() if is_complete(spark, path)}


def _merged(spark: SparkSession, table_dir: str, parts: str, base: str | None, newer: dict[str, str]) -> DataFrame:
    tables = [spark.read.parquet(posixpath.join(base, "rows"))] if base else []
    if newer:
        tables.append(spark.read.parquet(*newer.values()))
    if not tables:
        raise FileNotFoundError(f"no complete {parts} under {table_dir}")
    return dedupe_max_counters(tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1]))


def read_merged(spark: SparkSession, table_dir: str, parts: str, part_key: str) -> DataFrame:
    """The table: the winner per key over the newest base and every complete part it does not cover.

    Only those parts are opened, so after a compaction a read depends on what came since.
    """
    parts_path = posixpath.join(table_dir, parts)
    if not path_exists(spark, parts_path):
        raise FileNotFoundError(f"no {parts} under {table_dir}")
    base = _latest_base(spark, table_dir)
    return _merged(spark, table_dir, parts, base, _newer_parts(spark, parts_path, part_key, _covered(spark, base)))


def compact(spark: SparkSession, table_dir: str, parts: str, part_key: str) -> str:
    """Write a new base covering every complete part so far; return its folder.

    The part ids are a short list (one per merge or micro-batch), stored
    beside the base.
    """
    previous = _latest_base(spark, table_dir)
    covered = _covered(spark, previous)
    newer = _newer_parts(spark, posixpath.join(table_dir, parts), part_key, covered)
    number = int(previous.rsplit("=", 1)[1]) + 1 if previous else 1
    base = posixpath.join(table_dir, "bases", f"base_id={number}")
    _merged(spark, table_dir, parts, previous, newer).write.mode("overwrite").parquet(posixpath.join(base, "rows"))
    spark.createDataFrame([(p,) for p in sorted(covered | set(newer))], "part string").write.mode("overwrite").parquet(
        posixpath.join(base, "covers")
    )
    return base
