"""Every job compared with its independent DuckDB statement, on the sf0.01 and odd tables.

The odd tables add NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from vidcharts.plans import jobs
from vidcharts.plans import sql as S

PAIRS = {
    "project_counters": (jobs.project_counters, S.PROJECT_COUNTERS_SQL),
    "drop_untitled": (jobs.drop_untitled, S.DROP_UNTITLED_SQL),
    "validate_snapshot_rows": (jobs.validate_snapshot_rows, S.VALIDATE_SNAPSHOT_ROWS_SQL),
    "drop_description": (jobs.drop_description, S.DROP_DESCRIPTION_SQL),
    "stage_snapshots": (jobs.stage_snapshots, S.STAGE_SNAPSHOTS_SQL),
    "dedupe_max_counters": (jobs.dedupe_max_counters, S.DEDUPE_MAX_COUNTERS_SQL),
    "dedupe_sequential": (jobs.dedupe_sequential, S.DEDUPE_SEQUENTIAL_SQL),
    "dedupe_last_seen": (jobs.dedupe_last_seen, S.DEDUPE_LAST_SEEN_SQL),
    "dedupe_policy_diff": (jobs.dedupe_policy_diff, S.DEDUPE_POLICY_DIFF_SQL),
    "engagement_ratios": (jobs.engagement_ratios, S.ENGAGEMENT_RATIOS_SQL),
    "keep_finite_ratios": (jobs.keep_finite_ratios, S.KEEP_FINITE_RATIOS_SQL),
    "engagement_metrics": (jobs.engagement_metrics, S.ENGAGEMENT_METRICS_SQL),
    "engagement_metrics_last_seen": (jobs.engagement_metrics_last_seen, S.ENGAGEMENT_METRICS_LAST_SEEN_SQL),
    "ingest_audit": (jobs.ingest_audit, S.INGEST_AUDIT_SQL),
    "resume_engagement_metrics": (jobs.resume_engagement_metrics, S.ENGAGEMENT_METRICS_SQL),
    "write_metrics_tsv": (jobs.write_metrics_tsv, S.ENGAGEMENT_METRICS_SQL),
    "register_metrics_table": (jobs.register_metrics_table, S.ENGAGEMENT_METRICS_SQL),
    "register_chart_tables": (jobs.register_chart_tables, S.REGISTER_CHART_TABLES_SQL),
    "unranked_metrics_keys": (jobs.unranked_metrics_keys, S.UNRANKED_METRICS_KEYS_SQL),
    "sort_metrics_by_key": (jobs.sort_metrics_by_key, S.SORT_METRICS_BY_KEY_SQL),
    "engagement_report": (jobs.engagement_report, S.ENGAGEMENT_REPORT_SQL),
    "views_report": (jobs.views_report, S.VIEWS_REPORT_SQL),
    "top_engagement_rows": (jobs.top_engagement_rows, S.TOP_ENGAGEMENT_ROWS_SQL),
    "engagement_report_notebook": (jobs.engagement_report_notebook, S.ENGAGEMENT_REPORT_NOTEBOOK_SQL),
    "engagement_report_sql": (jobs.engagement_report_sql, S.ENGAGEMENT_REPORT_SQL_SQL),
    "filter_top_ranked": (jobs.filter_top_ranked, S.FILTER_TOP_RANKED_SQL),
    "channel_category_diversity": (jobs.channel_category_diversity, S.CHANNEL_CATEGORY_DIVERSITY_SQL),
    "channel_daily_top_count": (jobs.channel_daily_top_count, S.CHANNEL_DAILY_TOP_COUNT_SQL),
    "channel_total_top_count": (jobs.channel_total_top_count, S.CHANNEL_TOTAL_TOP_COUNT_SQL),
    "channel_daily_report": (jobs.channel_daily_report, S.CHANNEL_DAILY_REPORT_SQL),
    "channel_total_report": (jobs.channel_total_report, S.CHANNEL_TOTAL_REPORT_SQL),
    "export_channel_total_report": (jobs.export_channel_total_report, S.EXPORT_CHANNEL_TOTAL_REPORT_SQL),
    "channel_title_variants": (jobs.channel_title_variants, S.CHANNEL_TITLE_VARIANTS_SQL),
    "daily_leaderboard": (jobs.daily_leaderboard, S.DAILY_LEADERBOARD_SQL),
    "daily_top_videos": (jobs.daily_top_videos, S.DAILY_TOP_VIDEOS_SQL),
    "write_leaderboard_text": (jobs.write_leaderboard_text, S.WRITE_LEADERBOARD_TEXT_SQL),
    "sort_by_views_likes_asc": (jobs.sort_by_views_likes_asc, S.SORT_BY_VIEWS_LIKES_ASC_SQL),
    "assign_chart_rank": (jobs.assign_chart_rank, S.ASSIGN_CHART_RANK_SQL),
    "delivery_audit": (jobs.delivery_audit, S.DELIVERY_AUDIT_SQL),
    "late_arrivals_report": (jobs.late_arrivals_report, S.LATE_ARRIVALS_REPORT_SQL),
    "chart_integrity_check": (jobs.chart_integrity_check, S.CHART_INTEGRITY_CHECK_SQL),
    "video_trending_runs": (jobs.video_trending_runs, S.VIDEO_TRENDING_RUNS_SQL),
    "cross_country_videos": (jobs.cross_country_videos, S.CROSS_COUNTRY_VIDEOS_SQL),
    "ranked_duplicate_keys": (jobs.ranked_duplicate_keys, S.RANKED_DUPLICATE_KEYS_SQL),
    "parse_snapshot_lines": (jobs.parse_snapshot_lines, S.PARSE_SNAPSHOT_LINES_SQL),
    "quarantine_bad_lines": (jobs.quarantine_bad_lines, S.QUARANTINE_BAD_LINES_SQL),
    "upsert_daily_snapshots": (jobs.upsert_daily_snapshots, S.UPSERT_DAILY_SNAPSHOTS_SQL),
    "register_sql_views": (jobs.register_sql_views, S.REGISTER_SQL_VIEWS_SQL),
    "channel_title_history": (jobs.channel_title_history, S.CHANNEL_TITLE_HISTORY_SQL),
    "category_daily_share": (jobs.category_daily_share, S.CATEGORY_DAILY_SHARE_SQL),
    "engagement_trend": (jobs.engagement_trend, S.ENGAGEMENT_TREND_SQL),
    "rank_movement": (jobs.rank_movement, S.RANK_MOVEMENT_SQL),
    "channel_reach_by_country": (jobs.channel_reach_by_country, S.CHANNEL_REACH_BY_COUNTRY_SQL),
    "delivered_files_to_reports": (jobs.delivered_files_to_reports, S.DELIVERED_FILES_TO_REPORTS_SQL),
    "trending_tags_by_month": (jobs.trending_tags_by_month, S.TRENDING_TAGS_BY_MONTH_SQL),
    "refresh_reports": (jobs.refresh_reports, S.METRICS_CHANGES_SQL),
    "related_tags": (jobs.related_tags, S.RELATED_TAGS_SQL),
    "chart_spread_between_countries": (jobs.chart_spread_between_countries, S.CHART_SPREAD_BETWEEN_COUNTRIES_SQL),
    "place_engagement_correlation": (jobs.place_engagement_correlation, S.PLACE_ENGAGEMENT_CORRELATION_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql_at_sf001(spark, sf001, name):
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, sf001), sf001, sql)


ODD = [
    "dedupe_sequential", "dedupe_policy_diff", "engagement_report", "engagement_report_notebook",
    "channel_daily_report", "channel_total_report", "delivery_audit", "chart_integrity_check",
    "video_trending_runs", "cross_country_videos", "daily_leaderboard", "assign_chart_rank",
    "parse_snapshot_lines", "ingest_audit", "validate_snapshot_rows", "rank_movement",
    "channel_reach_by_country", "delivered_files_to_reports", "trending_tags_by_month",
    "refresh_reports", "related_tags", "chart_spread_between_countries", "place_engagement_correlation",
]


@pytest.mark.parametrize("name", ODD)
def test_matches_sql_on_odd_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, odd), odd, sql)
