"""Sketch-based estimates against exact answers computed by brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vidcharts.operators.approx import approx_distinct_videos_per_channel, approx_ratio_quantiles
from vidcharts.sources.tables import chart_places


def test_distinct_videos_within_five_percent_and_exact_when_small(spark, sf001):
    chart = chart_places(spark, sf001)
    exact = {}
    for r in chart.select("country", "channel_id", "video_id").distinct().collect():
        exact[(r.country, r.channel_id)] = exact.get((r.country, r.channel_id), 0) + 1
    got = {(r.country, r.channel_id): r.approx_videos for r in approx_distinct_videos_per_channel(chart).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 10:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_distinct_videos_of_one_large_channel(spark):
    # Made-up chart rows: one channel with 30,000 videos seen twice each, and a small one.
    big = spark.range(0, 60000).select(
        F.lit("XX").alias("country"), F.lit("big").alias("channel_id"), (F.col("id") % 30000).cast("string").alias("video_id")
    )
    small = spark.createDataFrame([("XX", "small", v) for v in "abcab"], "country string, channel_id string, video_id string")
    got = {r.channel_id: r.approx_videos for r in approx_distinct_videos_per_channel(big.unionByName(small)).collect()}
    assert got["small"] == 3
    assert abs(got["big"] - 30000) <= 0.05 * 30000


def test_quantiles_fall_inside_the_one_percent_rank_band(spark, sf001):
    chart = chart_places(spark, sf001)
    rows = chart.where((F.col("view_count") > 0) & F.col("likes").isNotNull()).select(
        "country", "category_id", (F.col("likes") / F.col("view_count")).alias("r")
    ).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.country, r.category_id), []).append(r.r)
    got = {(r.country, r.category_id): r for r in approx_ratio_quantiles(chart).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert got[k].rows == n
        for q, est in ((0.5, got[k].p50), (0.9, got[k].p90)):
            lo = values[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo <= est <= hi, (k, q, lo, est, hi)


def test_category_median_falls_inside_the_one_percent_rank_band(spark, sf001):
    from vidcharts.operators.cleaning import stage_counters
    from vidcharts.operators.engagement import engagement_metrics
    from vidcharts.operators.trends import category_engagement
    from vidcharts.sources.tables import trend_rows

    metrics = engagement_metrics(stage_counters(trend_rows(spark, sf001)))
    groups = {}
    for r in metrics.select("country", "trending_date", "category", "likes_to_views_ratio").collect():
        groups.setdefault((r.country, r.trending_date, r.category), []).append(r.likes_to_views_ratio)
    got = {(r.country, r.trending_date, r.category): r for r in category_engagement(metrics).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert got[k].videos == n
        lo = values[max(0, math.ceil(0.49 * n) - 1)]
        hi = values[min(n - 1, math.ceil(0.51 * n) - 1)]
        assert lo <= got[k].median_likes_to_views <= hi
