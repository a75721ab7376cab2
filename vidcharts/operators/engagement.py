"""Engagement ratios, the metrics table and the engagement reports.

The metrics job is: accepted rows -> one winner per (country, video, day) ->
four ratios -> drop keys with an undefined ratio.  Deduplication comes before
the filter, so a key whose winner has no dislikes disappears even when another
scrape of it had some.  The reports join metrics to the chart on the full key;
both sides are fact-sized, so the join is left to Spark's sort-merge plan with
adaptive skew handling rather than a forced broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidcharts.functions import records as R
from vidcharts.functions.ratios import all_ratios_defined, ratio_columns
from vidcharts.operators.dedupe import dedupe
from vidcharts.operators.numbering import desc, number_rows, report_order
from vidcharts.schemas import METRICS_COLUMNS, RATIO_COLUMNS, SNAPSHOT_KEY


def with_ratios(
    df: DataFrame, views: str = "views", likes: str = "likes", dislikes: str = "dislikes", comments: str = "comments"
) -> DataFrame:
    """Add the four ratios; a zero or NULL divisor, or a NULL numerator, gives NULL."""
    return df.withColumns(ratio_columns(views, likes, dislikes, comments))


def keep_finite_ratios(df: DataFrame) -> DataFrame:
    """Rows whose four ratios are all defined."""
    return df.where(all_ratios_defined())


def chart_ratios(chart: DataFrame) -> DataFrame:
    """Each chart row's key, place and four ratios, repeats kept."""
    return with_ratios(chart, "view_count", "likes", "dislikes", "comment_count").select(
        "country", "video_id", "trending_date", "ranking", *RATIO_COLUMNS
    )


def engagement_metrics(staged: DataFrame, policy: str = "max") -> DataFrame:
    """One row per (country, video, day) with defined ratios, from staged counters."""
    winners = dedupe(staged, policy)
    return keep_finite_ratios(with_ratios(winners)).select(*METRICS_COLUMNS)


def join_chart(metrics: DataFrame, chart: DataFrame) -> DataFrame:
    """Pair each metrics row with every chart row of its key, adding ranking and title.

    A key listed k times in the chart gives k rows; keys absent from the chart
    give none.
    """
    places = chart.select(*SNAPSHOT_KEY, "ranking", "title")
    return metrics.join(places, on=SNAPSHOT_KEY, how="inner")


REPORT_COLUMNS = ["ranking", "title"] + METRICS_COLUMNS


def sort_by_engagement(df: DataFrame, name: str = "report_position") -> DataFrame:
    """Number rows by the four ratios descending (NULLs last), then the other columns."""
    order = report_order([desc(c) for c in RATIO_COLUMNS], RATIO_COLUMNS, df.columns)
    return number_rows(df, order, name)


def sort_by_views(df: DataFrame, name: str = "report_position") -> DataFrame:
    """Number rows by views descending, then the four ratios, then the other columns."""
    primary = ["views"] + RATIO_COLUMNS
    return number_rows(df, report_order([desc(c) for c in primary], primary, df.columns), name)


def engagement_report(metrics: DataFrame, chart: DataFrame) -> DataFrame:
    """Joined rows numbered best ratios first (``report_position``)."""
    return sort_by_engagement(join_chart(metrics, chart).select(*REPORT_COLUMNS))


def views_report(metrics: DataFrame, chart: DataFrame) -> DataFrame:
    """The same joined rows numbered most viewed first, then by ratios."""
    return sort_by_views(join_chart(metrics, chart).select(*REPORT_COLUMNS))


def top_rows(report: DataFrame, n: int = 20, position: str = "report_position") -> DataFrame:
    """The head of a numbered report."""
    return report.where(F.col(position) <= n)


def top_engagement_rows(metrics: DataFrame, chart: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows of the engagement report, computed as a distributed top-k.

    ``orderBy().limit(n)`` plans as TakeOrderedAndProject: each task keeps its
    own n best rows, so only n rows per task reach the final merge.
    """
    joined = join_chart(metrics, chart).select(*REPORT_COLUMNS)
    order = report_order([desc(c) for c in RATIO_COLUMNS], RATIO_COLUMNS, REPORT_COLUMNS)
    head = joined.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("report_position"), *REPORT_COLUMNS)


NOTEBOOK_COLUMNS = ["country", "video_id", "title", "trending_date"] + RATIO_COLUMNS + ["ranking"]


def engagement_report_notebook(raw: DataFrame, chart: DataFrame) -> DataFrame:
    """Ratios of every titled raw row, no validation or deduplication, joined to the chart.

    A key seen k times raw and m times in the chart gives k*m rows.  Rows with
    undefined ratios stay and sort last.
    """
    titled = raw.where(F.col("title").isNotNull()).select(
        "country",
        "video_id",
        "title",
        R.day_of("trending_date").alias("trending_date"),
        R.counter_of("view_count").alias("views"),
        R.counter_of("likes").alias("likes"),
        R.counter_of("dislikes").alias("dislikes"),
        R.counter_of("comment_count").alias("comments"),
    )
    rated = with_ratios(titled)
    places = chart.select(*SNAPSHOT_KEY, "ranking")
    joined = rated.join(places, on=SNAPSHOT_KEY, how="inner").select(*NOTEBOOK_COLUMNS)
    order = report_order([desc(c) for c in RATIO_COLUMNS], RATIO_COLUMNS, NOTEBOOK_COLUMNS)
    return number_rows(joined, order, "report_position")


SQL_REPORT_COLUMNS = ["country", "video_id", "title", "trending_date"] + RATIO_COLUMNS

# Ratios of every chart row over the published view ``chart_places``.
ENGAGEMENT_SQL_OVER_CHART = """
SELECT country, video_id, title, trending_date,
       try_divide(CAST(likes AS DOUBLE), CAST(view_count AS DOUBLE))         AS likes_to_views_ratio,
       try_divide(CAST(dislikes AS DOUBLE), CAST(view_count AS DOUBLE))      AS dislikes_to_views_ratio,
       try_divide(CAST(comment_count AS DOUBLE), CAST(view_count AS DOUBLE)) AS comments_to_views_ratio,
       try_divide(CAST(likes AS DOUBLE), CAST(dislikes AS DOUBLE))           AS likes_to_dislikes_ratio
FROM {view}
"""


def engagement_report_sql(spark: SparkSession, chart: DataFrame, view: str = "chart_places") -> DataFrame:
    """The chart's ratios written in Spark SQL over a published view, numbered best first."""
    chart.createOrReplaceTempView(view)
    rated = spark.sql(ENGAGEMENT_SQL_OVER_CHART.format(view=view))
    order = report_order([desc(c) for c in RATIO_COLUMNS], RATIO_COLUMNS, SQL_REPORT_COLUMNS)
    return number_rows(rated, order, "report_position")


def unranked_metrics_keys(metrics: DataFrame, chart: DataFrame) -> DataFrame:
    """Metrics rows whose key has no chart row; the report joins drop these silently."""
    return metrics.join(chart.select(*SNAPSHOT_KEY), on=SNAPSHOT_KEY, how="left_anti")


def sort_metrics_by_key(metrics: DataFrame) -> DataFrame:
    """Metrics numbered by country, day and video, then best ratios first."""
    order = [F.col(c).asc_nulls_last() for c in ["country", "trending_date", "video_id"]] + [
        desc(c) for c in RATIO_COLUMNS
    ]
    return number_rows(metrics.select(*METRICS_COLUMNS), order, "metrics_position")
