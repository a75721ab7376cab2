"""What goes together on the charts: tags of the same videos, countries that share
videos, and places with engagement.

Pairs are formed inside one video only, from its tags or its countries, and are
counted before anything is ranked, so no step compares all tags or all charts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidcharts.functions.tags import tag_list
from vidcharts.operators.engagement import chart_ratios
from vidcharts.operators.numbering import asc, number_rows
from vidcharts.schemas import RATIO_COLUMNS
from vidcharts.session import checkpoint_dir


def related_tags(chart: DataFrame, n: int = 10) -> DataFrame:
    """For each tag, the ``n`` tags most similar to it by the videos that carry them.

    A video has every tag it was ever listed with and counts once.  Similarity is
    the share of videos with both tags among those with either.
    """
    listed = chart.select("video_id", tag_list().alias("tags")).where(F.size("tags") > 0).distinct()
    videos = listed.groupBy("video_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("tags")))).alias("tags"))
    # Channels reuse their tags: videos with the same ones are counted before tags are paired.
    # Stored, as the pairs and both tags' own counts are made from it.
    checkpoint_dir(chart.sparkSession)
    sets = videos.groupBy("tags").agg(F.count(F.lit(1)).alias("videos")).checkpoint()
    used = sets.select(F.explode("tags").alias("tag"), "videos").groupBy("tag").agg(F.sum("videos").alias("tag_videos"))
    pairs = (
        sets.select("videos", "tags", F.explode("tags").alias("tag"))
        .select("videos", "tag", F.explode("tags").alias("related_tag"))
        .where("tag < related_tag")
        .groupBy("tag", "related_tag")
        .agg(F.sum("videos").alias("videos_together"))
    )
    either = F.col("tag_videos") + F.col("related_videos") - F.col("videos_together")
    similar = (
        pairs.join(used, "tag")
        .join(used.toDF("related_tag", "related_videos"), "related_tag")
        .withColumn("similarity", F.col("videos_together") / either)
    )
    there, back = F.struct("tag", "related_tag"), F.struct(F.col("related_tag").alias("tag"), F.col("tag").alias("related_tag"))
    both_ways = similar.select(F.inline(F.array(there, back)), "videos_together", "similarity")
    best_first = Window.partitionBy("tag").orderBy(F.desc("similarity"), F.desc("videos_together"), "related_tag")
    return (
        both_ways.withColumn("position", F.row_number().over(best_first))
        .where(F.col("position") <= n)
        .select("tag", F.col("position").cast("bigint").alias("position"), "related_tag", "videos_together", "similarity")
    )


def chart_spread_between_countries(chart: DataFrame) -> DataFrame:
    """For each ordered pair of countries, the videos both charted and how far the first country ran ahead.

    A video leads where it charted on an earlier day.  Pairs that share no video are listed too.
    """
    firsts = chart.groupBy("country", "video_id").agg(F.min("trending_date").alias("day"))

    def ordered_pairs(rows: DataFrame, value: str) -> DataFrame:
        # One row holds an entry for each country at most.
        one = rows.select("countries", F.inline("countries").alias("from_country", f"from_{value}"))
        return one.select("from_country", f"from_{value}", F.inline("countries").alias("to_country", f"to_{value}")).where("from_country != to_country")

    charted = firsts.groupBy("country").agg(F.count(F.lit(1)).alias("videos"))
    countries = ordered_pairs(charted.agg(F.collect_list(F.struct("country", "videos")).alias("countries")), "videos")
    spread = firsts.groupBy("video_id").agg(F.collect_list(F.struct("country", "day")).alias("countries")).where(F.size("countries") > 1)
    lead = F.date_diff("to_day", "from_day")
    pair = ["from_country", "to_country"]
    # Counted by days of lead first, so the median is taken over a few rows for each pair.
    leads = ordered_pairs(spread, "day").groupBy(*pair, lead.alias("lead")).agg(F.count(F.lit(1)).alias("videos"))
    ahead = F.when(F.col("lead") > 0, F.col("lead"))
    shared = leads.groupBy(*pair).agg(
        F.sum("videos").alias("shared_videos"),
        F.sum(F.when(ahead.isNotNull(), F.col("videos"))).alias("led_videos"),
        F.percentile(ahead, 0.5, F.col("videos")).alias("median_lead_days"),
    )
    shared_videos = F.coalesce("shared_videos", F.lit(0))
    return countries.join(shared, pair, "left").select(
        *pair,
        shared_videos.alias("shared_videos"),
        (shared_videos / F.col("from_videos")).alias("shared_fraction"),
        F.coalesce("led_videos", F.lit(0)).alias("led_videos"),
        "median_lead_days",
    )


def place_engagement_correlation(chart: DataFrame) -> DataFrame:
    """Per country, month and engagement ratio, Spearman's rank correlation between chart place and ratio.

    Place 1 is the top, so a negative value means that better places go with higher
    ratios.  It is NULL where all places or all ratios are equal.
    """
    known = "country IS NOT NULL AND trending_date IS NOT NULL AND ranking IS NOT NULL"
    places = chart_ratios(chart).where(known).unpivot(
        ["country", "video_id", "trending_date", "ranking"], RATIO_COLUMNS, "measure", "ratio"
    )
    group = ["country", "month", "measure"]
    rows = places.where("ratio IS NOT NULL").distinct().select(
        "country", F.trunc("trending_date", "month").alias("month"), "measure", "ranking", "ratio"
    )

    def with_mean_positions(rows: DataFrame, value: str) -> DataFrame:
        """Replace ``value`` by its position; equal values of a group share the mean of theirs.

        Positions run on from group to group, as a correlation doesn't depend on where they start.
        """
        equal = [*group, value]
        numbered = number_rows(rows, [asc(c) for c in equal], "_at")
        return numbered.withColumn(f"{value}_at", F.avg("_at").over(Window.partitionBy(*equal))).drop("_at", value)

    placed = with_mean_positions(with_mean_positions(rows, "ratio"), "ranking")
    # Checked by value, as the spread of equal positions can be a rounding error above zero.
    vary = (F.min("ranking_at") < F.max("ranking_at")) & (F.min("ratio_at") < F.max("ratio_at"))
    spread = F.stddev_pop("ranking_at") * F.stddev_pop("ratio_at")
    return placed.groupBy(*group).agg(
        F.count(F.lit(1)).alias("places"),
        F.when(vary, F.round(F.try_divide(F.covar_pop("ranking_at", "ratio_at"), spread), 6)).alias("correlation"),
    )
