"""Streaming ingest of deliveries into the keyed best-scrape table, and live chart counts.

Best-scrape upsert
    Records stream in from delivery files.  Each micro-batch is validated
    (rejects go to a quarantine folder), reduced to one winner per
    (country, video, day) and written to ``updates/batch_id=N``.  The table is
    the winner per key over all update folders.  Because "greatest counters
    wins" is associative, commutative and idempotent, merging on read gives
    the same table as merging every delivery in order, late records of any
    delay still update their key, and no per-key state has to be kept in the
    stream.  A replayed batch overwrites its own folder, so a restart from the
    checkpoint never counts a record twice.

Engagement metrics
    A stateful streaming aggregation keeps each key's winner in the state
    store and emits the keys whose winner changed in a micro-batch, with their
    ratios and whether all four are defined; the current metrics are each
    key's latest emitted row, when defined.

Daily top-50 counts
    A stateful streaming aggregation keeps one count per (country, channel,
    day) in the state store and emits the changed counts of each micro-batch
    (update mode); the sink writes them to ``updates/batch_id=N`` and the
    current count of a key is the one from its latest batch.  No watermark is
    set, because rows for any past day must still count.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidcharts.functions import records as R
from vidcharts.functions.ratios import all_ratios_defined
from vidcharts.operators.cleaning import stage_counters
from vidcharts.operators.dedupe import dedupe_max_counters
from vidcharts.operators.engagement import keep_finite_ratios, with_ratios
from vidcharts.schemas import METRICS_COLUMNS
from vidcharts.sinks import merge_store

RAW_STREAM_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in (
        "video_id", "title", "published_at", "channel_id", "channel_title", "category_id",
        "trending_date", "tags", "view_count", "likes", "dislikes", "comment_count",
        "thumbnail_link", "comments_disabled", "ratings_disabled", "description", "country",
    )]
    + [T.StructField("line_no", T.LongType()), T.StructField("source_file", T.StringType())]
)


def _batch_path(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"batch_id={batch_id}")


def start_snapshot_upsert(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    schema: T.StructType = RAW_STREAM_SCHEMA,
    files_per_batch: int = 50,
    host: str = R.THUMBNAIL_HOST,
):
    """Start (or resume) the upsert stream over delivery files and process what is available."""
    updates = posixpath.join(out_dir, "updates")
    quarantine = posixpath.join(out_dir, "quarantine")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reason", R.rejection_reason(host))
        checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))
        winners = dedupe_max_counters(stage_counters(checked.where(F.col("reason").isNull()).drop("reason"), host))
        winners.write.mode("overwrite").parquet(_batch_path(updates, batch_id))

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return (
        stream.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", posixpath.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def best_scrape_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The keyed best-scrape table: the winner per key over the newest base and every later batch."""
    return merge_store.read_merged(spark, out_dir, "updates", "batch_id")


def compact_best_scrape_table(spark: SparkSession, out_dir: str) -> str:
    """Fold the completed micro-batches into a base; safe while the stream keeps running."""
    return merge_store.compact(spark, out_dir, "updates", "batch_id")


def current_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """Engagement metrics of the current winners; a key leaves or re-enters as its winner changes."""
    return keep_finite_ratios(with_ratios(best_scrape_table(spark, out_dir))).select(*METRICS_COLUMNS)


def start_metrics_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    schema: T.StructType = RAW_STREAM_SCHEMA,
    files_per_batch: int = 50,
    host: str = R.THUMBNAIL_HOST,
):
    """Start (or resume) the stream that keeps engagement metrics current.

    A stateful aggregation holds each key's winner (greatest counters) in the
    state store; every micro-batch emits the keys whose winner changed, with
    their four ratios and whether all are defined.  A key whose new winner
    has an undefined ratio drops out of the metrics, and comes back when a
    later winner has all four.
    """
    updates = posixpath.join(out_dir, "metric_updates")

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        changed = with_ratios(batch).withColumn("defined", all_ratios_defined())
        changed.write.mode("overwrite").parquet(_batch_path(updates, batch_id))

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    winners = (
        stage_counters(stream, host)
        .groupBy("country", "video_id", "trending_date")
        .agg(F.max(F.struct("views", "likes", "dislikes", "comments", "category")).alias("_w"))
        .select("country", "video_id", "trending_date", "_w.*")
    )
    return (
        winners.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", posixpath.join(out_dir, "metrics_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def maintained_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current metrics: each key's latest emitted winner, kept when its ratios are all defined."""
    updates = spark.read.parquet(posixpath.join(out_dir, "metric_updates"))
    key = ["country", "video_id", "trending_date"]
    values = [c for c in updates.columns if c not in key and c != "batch_id"]
    latest = updates.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_m"))
    return latest.select(*key, "_m.*").where("defined").select(*METRICS_COLUMNS)


def start_channel_daily_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    schema: T.StructType,
    n: int = 50,
    files_per_batch: int = 20,
):
    """Start (or resume) the stateful top-n count per (country, channel, day)."""
    updates = posixpath.join(out_dir, "updates")

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(updates, batch_id))

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    counts = (
        stream.where(F.col("ranking") <= n)
        .groupBy("country", "channel_id", "trending_date")
        .agg(F.count(F.lit(1)).alias("top_videos_count"))
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", posixpath.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def channel_daily_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts: per key, the value emitted by its latest batch."""
    updates = spark.read.parquet(posixpath.join(out_dir, "updates"))
    latest = updates.groupBy("country", "channel_id", "trending_date").agg(
        F.max_by("top_videos_count", "batch_id").cast("bigint").alias("top_videos_count")
    )
    return latest.select("country", "channel_id", "trending_date", "top_videos_count")
