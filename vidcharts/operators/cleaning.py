"""Record validation, projection and cleaning of raw snapshot rows.

Raw rows carry every field as delivered text plus ``country``,
``source_file`` and ``line_no``.  These operators are narrow (no shuffle): they
filter and project row by row, so Spark pushes them into the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidcharts.functions import records as R
from vidcharts.schemas import SNAPSHOT_FIELDS

# Separator of the packed form of a cleaned record (code point U+0379).
PACK_SEPARATOR = "͹"


def accepted_records(raw: DataFrame, host: str = R.THUMBNAIL_HOST) -> DataFrame:
    """Raw rows that pass the record rule, unchanged, repeats kept."""
    return raw.where(R.record_ok(host))


def with_rejection_reason(raw: DataFrame, host: str = R.THUMBNAIL_HOST) -> DataFrame:
    """Raw rows plus ``reason``: the first failed check, NULL for accepted rows."""
    return raw.withColumn("reason", R.rejection_reason(host))


def validate_snapshot_rows(raw: DataFrame, host: str = R.THUMBNAIL_HOST) -> DataFrame:
    """Rows failing the record rule with the first reason found, repeats kept."""
    return (
        with_rejection_reason(raw, host)
        .where(F.col("reason").isNotNull())
        .select("country", "source_file", "line_no", "video_id", "reason")
    )


def project_counters(raw: DataFrame) -> DataFrame:
    """Key, chart day, the four counters as 64-bit numbers and category; no validation."""
    return raw.select(
        "country",
        "video_id",
        R.day_of("trending_date").alias("trending_date"),
        R.counter_of("view_count").alias("views"),
        R.counter_of("likes").alias("likes"),
        R.counter_of("dislikes").alias("dislikes"),
        R.counter_of("comment_count").alias("comments"),
        F.col("category_id").alias("category"),
    )


def stage_counters(raw: DataFrame, host: str = R.THUMBNAIL_HOST) -> DataFrame:
    """Accepted rows reduced to what the metrics and leaderboard jobs need.

    Keeps ``source_file`` and ``line_no`` so that arrival-order policies can
    still be applied after staging.
    """
    return accepted_records(raw, host).select(
        "country",
        R.day_of("trending_date").alias("trending_date"),
        "video_id",
        R.counter_of("view_count").alias("views"),
        R.counter_of("likes").alias("likes"),
        R.counter_of("dislikes").alias("dislikes"),
        R.counter_of("comment_count").alias("comments"),
        F.col("category_id").alias("category"),
        "source_file",
        "line_no",
    )


def stage_all_counters(raw: DataFrame, host: str = R.THUMBNAIL_HOST) -> DataFrame:
    """Every raw row reduced like :func:`stage_counters`, plus ``accepted`` (the record rule).

    Storing rejected rows beside accepted ones, partitioned by ``accepted``,
    lets one pass over the raw table feed both the metrics (which read only
    the accepted partition) and the audit counts.
    """
    return raw.select(
        "country",
        R.day_of("trending_date").alias("trending_date"),
        "video_id",
        R.counter_of("view_count").alias("views"),
        R.counter_of("likes").alias("likes"),
        R.counter_of("dislikes").alias("dislikes"),
        R.counter_of("comment_count").alias("comments"),
        F.col("category_id").alias("category"),
        "source_file",
        "line_no",
        R.record_ok(host).alias("accepted"),
    )


def drop_untitled(raw: DataFrame) -> DataFrame:
    """Rows whose title is not NULL; empty and blank titles are kept."""
    return raw.where(F.col("title").isNotNull())


def without_description(raw: DataFrame) -> DataFrame:
    """Raw rows with the free-text description removed and every other column kept."""
    return raw.drop("description")


def drop_description(raw: DataFrame, separator: str = PACK_SEPARATOR) -> DataFrame:
    """Remove the description and pack the 15 snapshot fields into one text value.

    NULL fields become empty text so that field positions never shift.
    """
    packed = F.concat_ws(separator, *[F.coalesce(F.col(c), F.lit("")) for c in SNAPSHOT_FIELDS])
    return raw.select("country", "source_file", "line_no", packed.alias("packed"))
