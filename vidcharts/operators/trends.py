"""Trends over chart days: channel renames, category share of the top places,
and how a video's engagement changes while it trends.

All three aggregate before any window: the window in the category share runs
over one small row per (country, day, category), never over chart rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidcharts.functions.records import day_of, record_ok, utc_date
from vidcharts.functions.tags import tag_list
from vidcharts.operators.numbering import asc, desc, number_rows


def channel_title_history(chart: DataFrame) -> DataFrame:
    """Per (country, channel, title): first and last chart day under that title and its rows."""
    return chart.groupBy("country", "channel_id", "channel_title").agg(
        F.min("trending_date").alias("first_day"),
        F.max("trending_date").alias("last_day"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def category_daily_share(chart: DataFrame, n: int = 50) -> DataFrame:
    """Per (country, day, category): top-n places held and their share of the day's top-n places."""
    per_category = (
        chart.where(F.col("ranking") <= n)
        .groupBy("country", "trending_date", "category_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("top_places"))
    )
    day = Window.partitionBy("country", "trending_date")
    return per_category.withColumn("share", F.col("top_places") / F.sum("top_places").over(day))


def engagement_trend(metrics: DataFrame) -> DataFrame:
    """Per (country, video): likes-to-views ratio on its first and last metrics day, and the change."""
    summary = metrics.groupBy("country", "video_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.min("trending_date").alias("first_day"),
        F.max("trending_date").alias("last_day"),
        F.min_by("likes_to_views_ratio", "trending_date").alias("first_ratio"),
        F.max_by("likes_to_views_ratio", "trending_date").alias("last_ratio"),
    )
    return summary.withColumn("ratio_change", F.col("last_ratio") - F.col("first_ratio"))


def rank_movement(chart: DataFrame) -> DataFrame:
    """Per (country, video, chart day): best place, the previous chart day's best place, and the change.

    A positive change means the video climbed.  The window runs over one row
    per video and day (a video's chart days), never over chart rows.
    """
    per_day = chart.groupBy("country", "video_id", "trending_date").agg(
        F.min("ranking").cast("int").alias("ranking")
    )
    w = Window.partitionBy("country", "video_id").orderBy("trending_date")
    return (
        per_day.withColumn("previous_day", F.lag("trending_date").over(w))
        .withColumn("previous_ranking", F.lag("ranking").over(w))
        .withColumn("change", (F.col("previous_ranking") - F.col("ranking")).cast("int"))
    )


def channel_reach_by_country(chart: DataFrame, n: int = 50) -> DataFrame:
    """Channels charting in two or more countries: top-n places per country and that country's share.

    Rows without a channel are left out.  The share is NULL for a channel with no top-n place anywhere.
    """
    per_country = chart.where("channel_id IS NOT NULL").groupBy("channel_id", "country").agg(
        F.count_if(F.col("ranking") <= n).cast("bigint").alias("top_places"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )
    channel = Window.partitionBy("channel_id")
    return (
        per_country.withColumn("countries", F.count(F.lit(1)).over(channel).cast("bigint"))
        .withColumn("share", F.try_divide(F.col("top_places"), F.sum("top_places").over(channel)))
        .where(F.col("countries") >= 2)
        .select("channel_id", "country", "countries", "rows", "top_places", "share")
    )


def trending_tags_by_month(chart: DataFrame, n: int = 50) -> DataFrame:
    """Per country, month and tag: the videos and channels that carry it, its videos in the top n, and its share of all videos.

    Tags are compared in lower case, without quotes and edge spaces; ``[none]`` is no tag.
    """
    month = F.trunc("trending_date", "month").alias("month")
    # A video stays on the chart for days with the same tags: fold its days before its tags are dealt out.
    videos = chart.groupBy("country", month, "video_id", "channel_id", "tags").agg(F.min("ranking").alias("best"))
    tagged = videos.select("country", "month", "video_id", "channel_id", "best", F.explode(tag_list()).alias("tag"))
    per_video = tagged.groupBy("country", "month", "tag", "video_id", "channel_id").agg(F.min("best").alias("best"))
    counts = per_video.groupBy("country", "month", "tag").agg(
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct("channel_id").alias("channels"),
        F.count_distinct(F.when(F.col("best") <= n, F.col("video_id"))).alias("top50_videos"),
    )
    charting = chart.groupBy("country", month).agg(F.count_distinct("video_id").alias("_all"))
    return counts.join(charting, ["country", "month"]).select(
        "country", "month", "tag", "videos", "channels", "top50_videos", F.try_divide("videos", "_all").alias("video_share")
    )


# Rank accuracy of the median sketch: rank error at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


def category_engagement(metrics: DataFrame) -> DataFrame:
    """Per (country, chart day, category): metrics keys and the estimated median likes-to-views ratio.

    The median comes from a mergeable quantile sketch, so a category holding
    most of a day's keys is summarised map-side instead of gathered in one task.
    """
    return metrics.groupBy("country", "trending_date", "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("videos"),
        F.percentile_approx("likes_to_views_ratio", 0.5, MEDIAN_ACCURACY).alias("median_likes_to_views"),
    )


def channel_engagement_summary(chart: DataFrame) -> DataFrame:
    """Per country and channel, the quartiles of its videos' likes per view, and the rank of its median in the country.

    Each video counts once, with its row of greatest views and then likes.
    """
    rows = chart.where("channel_id IS NOT NULL AND likes IS NOT NULL AND view_count > 0")
    best = rows.groupBy("country", "channel_id", "video_id").agg(F.max(F.struct("view_count", "likes")).alias("_best"))
    ratio = F.col("_best.likes").cast("double") / F.col("_best.view_count").cast("double")
    keys = ["country", "channel_id"]
    # Numbered in many tasks: a channel or country may hold a large share of the videos.
    placed = number_rows(best.select(*keys, ratio.alias("_ratio")), [asc("_ratio")], "_place", partition_by=keys)
    sized = placed.join(best.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("videos")), keys)
    named = {"lower_quartile": 0.25, "median_ratio": 0.5, "upper_quartile": 0.75}
    between = []
    for name, share in named.items():
        at = 1 + F.lit(share) * (F.col("videos") - 1)
        near = 1 - F.abs(F.col("_place") - at)  # the weight of the one or two nearest values
        between.append(F.sum(F.when(near > 0, near * F.col("_ratio"))).alias(name))
    channels = sized.groupBy(*keys, "videos").agg(*between)
    ranked = number_rows(channels, [desc("median_ratio")], "_rank", partition_by=["country"])
    ranks = ranked.groupBy("country", "median_ratio").agg(F.min("_rank").alias("engagement_rank"))
    return ranked.join(ranks, ["country", "median_ratio"]).select(*keys, "videos", *named, "engagement_rank")


def upload_to_chart_delay(chart: DataFrame) -> DataFrame:
    """Per country and category, the median and 90th percentile of days from a video's upload to its first chart day."""
    uploaded = utc_date(F.min("published_at"), dict(chart.dtypes)["published_at"])
    videos = chart.groupBy("country", "video_id").agg(F.date_diff(F.min("trending_date"), uploaded).alias("_days")).where("_days IS NOT NULL")
    listed = chart.where("category_id IS NOT NULL").select("country", "video_id", "category_id").distinct()
    return listed.join(videos, ["country", "video_id"]).groupBy("country", "category_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("videos"), F.percentile("_days", 0.5).alias("median_days"), F.percentile("_days", 0.9).alias("p90_days")
    )


def channels_by_category_count(chart: DataFrame) -> DataFrame:
    """Each country's channels, a row per title, numbered by how many categories they trended in, the most varied first."""
    keys = ["country", "channel_id", "channel_title"]
    channels = chart.groupBy(*keys, "category_id").agg(F.lit(1).alias("_one")).groupBy(*keys).agg(
        F.count("category_id").cast("bigint").alias("distinct_category_count")
    )
    order = [desc("distinct_category_count"), asc("channel_id"), asc("channel_title")]
    numbered = number_rows(channels, order, "report_position", partition_by=["country"])
    return numbered.select("country", "report_position", "channel_id", "channel_title", "distinct_category_count")


def daily_view_growth(raw: DataFrame) -> DataFrame:
    """Per country, video and chart day with an earlier one, the views gained since then, from accepted records."""
    accepted = raw.where(record_ok()).select("country", "video_id", day_of("trending_date").cast("date").alias("trending_date"), F.expr("try_cast(view_count AS bigint)").alias("views"))
    days = accepted.where("views IS NOT NULL").groupBy("country", "video_id", "trending_date").agg(F.max("views").alias("views"))
    before = Window.partitionBy("country", "video_id").orderBy("trending_date")
    grown = days.select("*", F.lag("trending_date").over(before).alias("previous_date"), F.lag("views").over(before).alias("_views")).where("previous_date IS NOT NULL")
    gained = F.col("views") - F.col("_views")
    return grown.select(
        "country", "video_id", "trending_date", "previous_date", "views", gained.alias("views_gained"), (gained / F.date_diff("trending_date", "previous_date")).alias("views_per_day")
    )
