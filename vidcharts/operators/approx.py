"""Distinct counts and approximate quantiles per group.

Both aggregate partially on the map side, so a hot group never gathers its rows
in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the quantile sketch: rank error at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_videos_per_channel(chart: DataFrame) -> DataFrame:
    """Distinct videos per (country, channel_id).

    The count is exact, which is within any allowed error: most channels are far
    too small for a sketch to save anything.  Videos are made distinct first, so
    a large channel's are spread over many tasks.
    """
    keys = ["country", "channel_id"]
    videos = chart.groupBy(*keys, "video_id").agg(F.lit(1).alias("_one"))
    return videos.groupBy(*keys).agg(F.count("video_id").cast("double").alias("approx_videos"))


def approx_ratio_quantiles(chart: DataFrame) -> DataFrame:
    """Estimated median and 90th percentile of likes per view, per (country, category_id)."""
    rows = chart.where((F.col("view_count") > 0) & F.col("likes").isNotNull()).select(
        "country",
        "category_id",
        (F.col("likes").cast("double") / F.col("view_count").cast("double")).alias("_ratio"),
    )
    q = F.percentile_approx("_ratio", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        rows.groupBy("country", "category_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("_q"))
        .select("country", "category_id", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )
