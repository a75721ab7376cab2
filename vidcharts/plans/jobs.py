"""Jobs over a folder of chart tables: each takes ``(spark, data_dir)``.

``data_dir`` holds ``trend_rows``, ``chart_places`` and ``source_lines`` as
Parquet.  Jobs that store outputs take the folder for them as ``out_dir`` and
replace what an earlier run wrote there; without it they use a fresh folder under
the session's shared checkpoint folder (see :func:`vidcharts.session.work_dir`).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidcharts.functions.records import day_of
from vidcharts.operators import approx, audits, channels, cleaning, dedupe, engagement, forecasts, leaderboard, numbering, relations, trends
from vidcharts.plans import country_reports, upsert
from vidcharts.plans.ingest import ingest_snapshot_lines
from vidcharts.plans.metrics_job import run_metrics_job
from vidcharts.schemas import CHART_SCHEMA, METRICS_COLUMNS, METRICS_FILE_SCHEMA
from vidcharts.session import work_dir
from vidcharts.sinks import text
from vidcharts.sinks.storage import stage_snapshots as store_staged
from vidcharts.sources import catalog
from vidcharts.sources.lines import csv_lines
from vidcharts.sources.tables import chart_places, source_lines, trend_rows


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stage_counters(trend_rows(spark, data_dir))


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.engagement_metrics(_staged(spark, data_dir))


# --- cleaning and staging -------------------------------------------------


def project_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, chart day, counters as numbers and category for every raw row, unvalidated."""
    return cleaning.project_counters(trend_rows(spark, data_dir))


def drop_untitled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a title, all columns unchanged."""
    return cleaning.drop_untitled(trend_rows(spark, data_dir))


def validate_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows with their first reason; both halves are written, rejects to a quarantine table."""
    raw = trend_rows(spark, data_dir)
    out = work_dir(spark, "validate")
    with_reason = cleaning.with_rejection_reason(raw)
    with_reason.write.mode("overwrite").partitionBy("reason").parquet(posixpath.join(out, "checked"))
    checked = spark.read.parquet(posixpath.join(out, "checked"))
    return checked.where(F.col("reason").isNotNull()).select("country", "source_file", "line_no", "video_id", "reason")


def drop_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed records without descriptions, written as a cleaned table and read back."""
    out = posixpath.join(work_dir(spark, "cleaned"), "records")
    cleaning.drop_description(trend_rows(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def stage_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted counters stored partitioned by country and read back."""
    out = posixpath.join(work_dir(spark, "staged"), "staged")
    return store_staged(_staged(spark, data_dir), out)


# --- duplicate resolution ---------------------------------------------------


def dedupe_max_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One accepted scrape per key: the greatest counters."""
    return dedupe.dedupe_max_counters(_staged(spark, data_dir))


def dedupe_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """One accepted scrape per key by the replace rule in arrival order."""
    return dedupe.dedupe_sequential(_staged(spark, data_dir))


def dedupe_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """One accepted scrape per key: the last to arrive."""
    return dedupe.dedupe_last_seen(_staged(spark, data_dir))


def dedupe_policy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the three duplicate policies pick different counters."""
    return dedupe.dedupe_policy_diff(_staged(spark, data_dir))


# --- engagement ---------------------------------------------------------------


def engagement_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four ratios of every chart row."""
    return engagement.chart_ratios(chart_places(spark, data_dir))


def keep_finite_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows whose four ratios are all defined."""
    return engagement.keep_finite_ratios(engagement.chart_ratios(chart_places(spark, data_dir)))


def engagement_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The staged metrics job: stage, metrics text files, audit; returns the stored metrics."""
    run = run_metrics_job(spark, trend_rows(spark, data_dir), out_dir or work_dir(spark, "metrics"))
    return run.metrics


def engagement_metrics_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement metrics where the last scrape to arrive wins."""
    return engagement.engagement_metrics(_staged(spark, data_dir), policy="last_seen")


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: rows read, accepted, keys and keys with an undefined ratio."""
    return audits.ingest_audit(cleaning.stage_all_counters(trend_rows(spark, data_dir)))


def resume_engagement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops after staging, resumes, then reruns once complete; returns the final metrics."""
    raw = trend_rows(spark, data_dir)
    out = work_dir(spark, "resume")
    run_metrics_job(spark, raw, out, stop_after="staged")
    run_metrics_job(spark, raw, out)
    return run_metrics_job(spark, raw, out).metrics


def write_metrics_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics written as tab-separated text per country and read back."""
    path = posixpath.join(work_dir(spark, "metrics-tsv"), "metrics")
    text.write_metrics_tsv(_metrics(spark, data_dir), path)
    return text.read_metrics_tsv(spark, path)


def register_metrics_table(spark: SparkSession, data_dir: str, name: str = "trending_metrics") -> DataFrame:
    """Metrics files registered as a named table and read back by name."""
    path = posixpath.join(work_dir(spark, "metrics-table"), "metrics")
    text.write_metrics_tsv(_metrics(spark, data_dir), path)
    schema = T.StructType(METRICS_FILE_SCHEMA.fields + [T.StructField("country", T.StringType())])
    options = {"sep": "\t", "lineSep": "\n", "header": "false", "quote": '"', "escape": '"', "multiLine": "true"}
    table = catalog.register_external_table(spark, name, path, schema, "csv", options, partition_by=["country"])
    return table.withColumn("trending_date", day_of("trending_date")).select(*METRICS_COLUMNS)


def register_chart_tables(spark: SparkSession, data_dir: str, name: str = "ranked_chart") -> DataFrame:
    """Chart rows written as headerless TSV, registered as a table and read back by name."""
    path = posixpath.join(work_dir(spark, "chart-table"), "chart")
    chart = chart_places(spark, data_dir)
    chart.select(*CHART_SCHEMA.fieldNames()).write.mode("overwrite").options(**catalog.TSV_OPTIONS).csv(path)
    catalog.register_external_table(spark, name, path, CHART_SCHEMA, "csv", catalog.TSV_OPTIONS)
    return catalog.register_external_table(spark, name, path, CHART_SCHEMA, "csv", catalog.TSV_OPTIONS)


def unranked_metrics_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics keys with no chart row."""
    return engagement.unranked_metrics_keys(_metrics(spark, data_dir), chart_places(spark, data_dir))


def sort_metrics_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics numbered by country, day and video, best ratios first."""
    return engagement.sort_metrics_by_key(_metrics(spark, data_dir))


def engagement_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Metrics joined to the chart, best ratios first, exported as comma-separated text.

    The metrics are written as tab-separated files and both inputs are
    registered as tables over their files, so the report reads them by name.
    """
    out = out_dir or work_dir(spark, "engagement-report")
    metrics_path = posixpath.join(out, "metrics")
    text.write_metrics_tsv(_metrics(spark, data_dir), metrics_path)
    metrics_schema = T.StructType(METRICS_FILE_SCHEMA.fields + [T.StructField("country", T.StringType())])
    metrics_options = {"sep": "\t", "lineSep": "\n", "header": "false", "quote": '"', "escape": '"', "multiLine": "true"}
    catalog.register_external_table(
        spark, "trending_metrics", metrics_path, metrics_schema, "csv", metrics_options, partition_by=["country"]
    )
    catalog.register_external_table(
        spark, "ranked_chart", posixpath.join(data_dir, "chart_places.parquet"), None, "parquet"
    )
    metrics = spark.table("trending_metrics").withColumn("trending_date", day_of("trending_date"))
    report = engagement.engagement_report(metrics.select(*METRICS_COLUMNS), spark.table("ranked_chart"))
    text.export_report(report, posixpath.join(out, "report"), presorted=True)
    return report


def views_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Metrics joined to the chart, most viewed first, exported as comma-separated text."""
    report = engagement.views_report(_metrics(spark, data_dir), chart_places(spark, data_dir))
    text.export_report(report, posixpath.join(out_dir or work_dir(spark, "views-report"), "report"), presorted=True)
    return report


def top_engagement_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n rows of the engagement report."""
    return engagement.top_engagement_rows(_metrics(spark, data_dir), chart_places(spark, data_dir), n)


def engagement_report_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios of every titled raw row joined to the chart, undefined ratios last."""
    return engagement.engagement_report_notebook(trend_rows(spark, data_dir), chart_places(spark, data_dir))


def engagement_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios of every chart row in Spark SQL over a published view, best first."""
    return engagement.engagement_report_sql(spark, chart_places(spark, data_dir))


# --- channels -------------------------------------------------------------------


def filter_top_ranked(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Chart rows within the top n places."""
    return channels.filter_top_ranked(chart_places(spark, data_dir), n)


def channel_category_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories per channel and title."""
    return channels.channel_category_diversity(chart_places(spark, data_dir))


def channel_daily_top_count(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Top-n places per channel and chart day."""
    return channels.channel_daily_top_count(chart_places(spark, data_dir), n)


def channel_total_top_count(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Top-n places per channel over all days."""
    return channels.channel_total_top_count(chart_places(spark, data_dir), n)


def channel_daily_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily top-50 counts with each title's diversity, exported as comma-separated text."""
    report = channels.channel_daily_report(chart_places(spark, data_dir))
    text.export_report(report, posixpath.join(out_dir or work_dir(spark, "channel-daily"), "report"), presorted=True)
    return report


def channel_total_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All-day top-50 counts with each title's diversity, exported as comma-separated text."""
    report = channels.channel_total_report(chart_places(spark, data_dir))
    text.export_report(report, posixpath.join(out_dir or work_dir(spark, "channel-total"), "report"), presorted=True)
    return report


TOTAL_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_position", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("channel_title", T.StringType()),
        T.StructField("distinct_category_count", T.LongType()),
        T.StructField("top_videos_count", T.LongType()),
    ]
)


def export_channel_total_report(
    spark: SparkSession, data_dir: str, sep: str = ",", out_dir: str | None = None
) -> DataFrame:
    """The channel total report exported to a folder and read back with the same separator."""
    path = posixpath.join(out_dir or work_dir(spark, "channel-export"), "report")
    report = channels.channel_total_report(chart_places(spark, data_dir))
    text.export_report(report.select(*TOTAL_REPORT_SCHEMA.fieldNames()), path, sep=sep, presorted=True)
    return text.read_report(spark, path, TOTAL_REPORT_SCHEMA, sep=sep)


def channel_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels listed under more than one title."""
    return channels.channel_title_variants(chart_places(spark, data_dir))


# --- leaderboards ---------------------------------------------------------------


def daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard from the staged table, also written as text lines per country."""
    out = work_dir(spark, "leaderboard")
    staged = store_staged(_staged(spark, data_dir), posixpath.join(out, "staged"))
    board = leaderboard.daily_leaderboard(staged)
    text.write_leaderboard_text(board, posixpath.join(out, "lines"))
    return board


def daily_top_videos(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten most viewed accepted scrapes of each country and day."""
    return leaderboard.daily_top_videos(_staged(spark, data_dir), n)


def write_leaderboard_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard written as text lines per country and read back in file order."""
    path = posixpath.join(work_dir(spark, "leaderboard-text"), "lines")
    text.write_leaderboard_text(leaderboard.daily_leaderboard(_staged(spark, data_dir)), path)
    return text.read_leaderboard_text(spark, path)


def sort_by_views_likes_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted scrapes numbered from least to most viewed, then by likes."""
    return leaderboard.sort_by_views_likes_asc(_staged(spark, data_dir))


def assign_chart_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """A ranked chart rebuilt from raw rows in arrival order."""
    return leaderboard.assign_chart_rank(trend_rows(spark, data_dir))


# --- audits -------------------------------------------------------------------


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, accepted rows, exact repeats, late rows, distinct keys."""
    return audits.delivery_audit(trend_rows(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and videos per country and delivery delay in days."""
    return audits.late_arrivals_report(trend_rows(spark, data_dir))


def chart_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day: chart size, repeated videos, repeated and missing places."""
    return audits.chart_integrity_check(chart_places(spark, data_dir))


def video_trending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and video: chart days, appearances, best place, first and last day."""
    return audits.video_trending_runs(chart_places(spark, data_dir))


def cross_country_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos charted in two or more countries."""
    return audits.cross_country_videos(chart_places(spark, data_dir))


def ranked_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart keys listed more than once."""
    return audits.ranked_duplicate_keys(chart_places(spark, data_dir))


def approx_distinct_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct videos per channel, exact for small counts."""
    return approx.approx_distinct_videos_per_channel(chart_places(spark, data_dir))


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of likes per view, per country and category."""
    return approx.approx_ratio_quantiles(chart_places(spark, data_dir))


# --- line ingest ------------------------------------------------------------


def parse_snapshot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted CSV lines of the lines table, typed; rejects go to a quarantine table."""
    lines = csv_lines(source_lines(spark, data_dir))
    return ingest_snapshot_lines(lines, work_dir(spark, "lines")).accepted


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines the strict rule rejects, as written to the quarantine table."""
    lines = csv_lines(source_lines(spark, data_dir))
    return ingest_snapshot_lines(lines, work_dir(spark, "lines")).rejected


# --- keyed table, SQL chaining, the reporting job ------------------------------


def upsert_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge one country's deliveries, then all the others, then rerun as a no-op; return the table.

    The second merge takes only files the ledger does not hold yet, and the
    rerun finds none, so it writes nothing.
    """
    raw = trend_rows(spark, data_dir)
    table_dir = work_dir(spark, "snapshot-table")
    first_country = raw.agg(F.min("country")).first()[0]
    upsert.merge_deliveries(raw.where(F.col("country") == first_country), table_dir)
    upsert.merge_deliveries(raw, table_dir)
    upsert.merge_deliveries(raw, table_dir)
    return upsert.snapshot_table(spark, table_dir)


# Channel total report chained in SQL over published views of the chart.
CHANNEL_TOTAL_OVER_VIEWS = """
WITH diversity AS (
    SELECT country, channel_id, channel_title, count(DISTINCT category_id) AS distinct_category_count
    FROM chart_places
    GROUP BY country, channel_id, channel_title
), totals AS (
    SELECT country, channel_id, count(*) AS top_videos_count
    FROM chart_places
    WHERE ranking <= 50
    GROUP BY country, channel_id
)
SELECT t.country, t.channel_id, d.channel_title, d.distinct_category_count, t.top_videos_count
FROM totals t JOIN diversity d ON t.country = d.country AND t.channel_id = d.channel_id
"""


def register_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables and the staged counters as views, then build the channel total report in SQL."""
    raw = trend_rows(spark, data_dir)
    catalog.register_sql_views(
        trend_rows=raw,
        chart_places=chart_places(spark, data_dir),
        staged_counters=cleaning.stage_counters(raw),
    )
    report = spark.sql(CHANNEL_TOTAL_OVER_VIEWS)
    order = numbering.report_order(
        [numbering.desc("top_videos_count")], ["top_videos_count"], channels.TOTAL_REPORT_COLUMNS
    )
    return numbering.number_rows(report, order, "report_position")


def reports_by_country(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Metrics and all four reports per country, exported; returns rows written per report and country."""
    out = out_dir or work_dir(spark, "country-reports")
    return country_reports.reports_by_country(spark, trend_rows(spark, data_dir), chart_places(spark, data_dir), out)


def refresh_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All reports brought up to date in one folder; returns what each delivery changed in the metrics."""
    out = out_dir or work_dir(spark, "refreshed-reports")
    return country_reports.refresh_reports(spark, trend_rows(spark, data_dir), chart_places(spark, data_dir), out)


def delivered_files_to_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Metrics and all four reports per country from the lines of delivered files; returns the engagement report."""
    out = out_dir or work_dir(spark, "delivery-reports")
    report = country_reports.reports_from_deliveries(source_lines(spark, data_dir), out)["engagement_report"]
    return report.select("country", "report_position", *[c for c in engagement.REPORT_COLUMNS if c != "country"])


# --- trends -------------------------------------------------------------------


def trending_tags_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many charting videos and channels carry each tag, by country and month."""
    return trends.trending_tags_by_month(chart_places(spark, data_dir))


def channel_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last chart day of each channel title."""
    return trends.channel_title_history(chart_places(spark, data_dir))


def category_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of the day's top-50 places."""
    return trends.category_daily_share(chart_places(spark, data_dir))


def engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes-to-views ratio on a video's first and last metrics day, and the change."""
    return trends.engagement_trend(_metrics(spark, data_dir))


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's change of place from its previous chart day."""
    return trends.rank_movement(chart_places(spark, data_dir))


def channel_reach_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-50 places per country for channels charting in several countries."""
    return trends.channel_reach_by_country(chart_places(spark, data_dir))


def category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median likes-to-views ratio per country, chart day and category."""
    return trends.category_engagement(_metrics(spark, data_dir))


def channel_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of each channel's likes-to-views ratios and its rank in the country."""
    return trends.channel_engagement_summary(chart_places(spark, data_dir))


def upload_to_chart_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from upload to the first chart day per country and category."""
    return trends.upload_to_chart_delay(chart_places(spark, data_dir))


def channels_by_category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's channels, those in the most categories first."""
    return trends.channels_by_category_count(chart_places(spark, data_dir))


def daily_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views each video gained since its previous chart day."""
    return trends.daily_view_growth(trend_rows(spark, data_dir))


# --- relations and forecasts ----------------------------------------------------


def related_tags(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each tag, the tags most often used together with it."""
    return relations.related_tags(chart_places(spark, data_dir), n)


def chart_spread_between_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos shared by each pair of countries and how far one chart runs ahead of the other."""
    return relations.chart_spread_between_countries(chart_places(spark, data_dir))


def place_engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation between chart place and each engagement ratio, per country and month."""
    return relations.place_engagement_correlation(chart_places(spark, data_dir))


def estimate_hidden_dislikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated dislikes for chart days that hide them, and for known days withheld as a test."""
    return forecasts.estimate_hidden_dislikes(chart_places(spark, data_dir))


def forecast_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected views of each charting video on its country's next chart day."""
    return forecasts.forecast_views(chart_places(spark, data_dir))
