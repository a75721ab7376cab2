"""Ingest of delivered snapshot CSV files into a typed table partitioned by country.

Records are parsed once into a checked table (text fields plus the first
failed check), from which the accepted records are typed and written by
country and the rejected ones are kept in a quarantine table with their file
and reason.  Nothing is dropped silently: every parsed record ends up in
exactly one of the two tables, and per-file counts of both are stored.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidcharts.functions import records as R
from vidcharts.sources.delivered import country_of, read_raw_snapshot_csv, type_snapshot_text
from vidcharts.sources.lines import mark_lines, parse_snapshot_lines

SNAPSHOT_TABLE_COLUMNS = [
    "file_name",
    "country",
    "video_id",
    "title",
    "published_at",
    "channel_id",
    "channel_title",
    "category_id",
    "trending_date",
    "tags",
    "view_count",
    "likes",
    "dislikes",
    "comment_count",
    "thumbnail_link",
    "comments_disabled",
    "ratings_disabled",
    "description",
]


@dataclass
class IngestResult:
    snapshots: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def ingest_snapshot_files(spark: SparkSession, root: str, out_dir: str, host: str = R.THUMBNAIL_HOST) -> IngestResult:
    """Load the CSV files under ``root`` into ``out_dir``/snapshots, quarantining rejects."""
    checked_path = posixpath.join(out_dir, "checked")
    raw = read_raw_snapshot_csv(spark, root)
    raw.withColumn("reason", R.rejection_reason(host)).write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)

    snapshots_path = posixpath.join(out_dir, "snapshots")
    accepted = type_snapshot_text(checked.where(F.col("reason").isNull())).withColumn(
        "country", country_of("file_name")
    )
    accepted.select(*SNAPSHOT_TABLE_COLUMNS).write.mode("overwrite").partitionBy("country").parquet(snapshots_path)

    quarantine_path = posixpath.join(out_dir, "quarantine")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)

    counts_path = posixpath.join(out_dir, "counts")
    checked.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted_records"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_records"),
    ).write.mode("overwrite").parquet(counts_path)

    snapshots = spark.read.parquet(snapshots_path).select(*SNAPSHOT_TABLE_COLUMNS)
    return IngestResult(snapshots, spark.read.parquet(quarantine_path), spark.read.parquet(counts_path))


@dataclass
class LineIngestResult:
    accepted: DataFrame
    rejected: DataFrame
    counts: DataFrame


def ingest_snapshot_lines(lines: DataFrame, out_dir: str, host: str = R.THUMBNAIL_HOST) -> LineIngestResult:
    """Strict line ingest: accepted rows, a quarantine of rejected lines, and per-file counts."""
    spark = lines.sparkSession
    marked_path = posixpath.join(out_dir, "marked")
    mark_lines(lines, host).write.mode("overwrite").parquet(marked_path)
    marked = spark.read.parquet(marked_path)
    accepted_path = posixpath.join(out_dir, "accepted")
    parse_snapshot_lines(marked, host).write.mode("overwrite").parquet(accepted_path)
    rejected_path = posixpath.join(out_dir, "quarantine")
    marked.where(~F.col("accepted")).select("file_name", "line_no", "line").write.mode("overwrite").parquet(
        rejected_path
    )
    counts_path = posixpath.join(out_dir, "counts")
    marked.groupBy("file_name").agg(
        F.count_if("accepted").alias("accepted_lines"),
        F.count_if(~F.col("accepted")).alias("rejected_lines"),
    ).write.mode("overwrite").parquet(counts_path)
    return LineIngestResult(
        spark.read.parquet(accepted_path), spark.read.parquet(rejected_path), spark.read.parquet(counts_path)
    )
