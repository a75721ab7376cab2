"""A small hand-worked table with a known answer for every operator.

Eight scrapes over two days: one video scraped four times on day one, a
video with no dislikes, one with no views, a renamed channel and a record
with no title or category.  The ids are short, so the rows are fed in as
DataFrames rather than through the record rule.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vidcharts.operators import dedupe, engagement

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)

# seq, video, title, channel, channel title, category, day, views, likes, dislikes, comments, ranking
ROWS = [
    (1, "a", "Alpha", "c1", "One", "10", D1, 1000, 100, 10, 20, 1),
    (2, "a", "Alpha", "c1", "One", "10", D1, 2000, 100, 20, 40, 2),
    (3, "a", "Alpha", "c1", "One", "10", D1, 2000, 80, 40, 40, 3),
    (4, "a", "Alpha", "c1", "One", "10", D1, 500, 50, 5, 10, 4),
    (5, "b", "Beta", "c1", "One", "20", D1, 400, 100, 0, 4, 50),
    (6, "c", "Gamma", "c2", "Two", "10", D1, 0, 5, 1, 0, 51),
    (7, "a", "Alpha", "c1", "Uno", "10", D2, 1000, 200, 50, 10, 1),
    (8, "d", None, "c3", "Three", None, D2, 1000, 200, 100, 10, 2),
]


@pytest.fixture(scope="module")
def staged(spark):
    return spark.createDataFrame(
        [("XX", r[6], r[1], r[7], r[8], r[9], r[10], r[5], "XX/2024-01-01.csv", r[0]) for r in ROWS],
        "country string, trending_date date, video_id string, views bigint, likes bigint, dislikes bigint, "
        "comments bigint, category string, source_file string, line_no bigint",
    )


@pytest.fixture(scope="module")
def chart(spark):
    return spark.createDataFrame(
        [(r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9], r[10], r[11], "XX") for r in ROWS],
        "video_id string, title string, channel_id string, channel_title string, category_id string, "
        "trending_date date, view_count bigint, likes bigint, dislikes bigint, comment_count bigint, "
        "ranking int, country string",
    )


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(
        [
            ("XX", r[1], r[2], f"{r[6].isoformat()}T00:00:00Z", str(r[7]), str(r[8]), str(r[9]), str(r[10]))
            for r in ROWS
        ],
        "country string, video_id string, title string, trending_date string, view_count string, "
        "likes string, dislikes string, comment_count string",
    )


def counters_of(df, video="a", day=D1):
    row = df.where((F.col("video_id") == video) & (F.col("trending_date") == day)).collect()
    assert len(row) == 1
    return (row[0]["views"], row[0]["likes"], row[0]["dislikes"], row[0]["comments"])


def test_three_policies_pick_different_scrapes(staged):
    assert counters_of(dedupe.dedupe_max_counters(staged)) == (2000, 100, 20, 40)  # seq 2
    assert counters_of(dedupe.dedupe_sequential(staged)) == (2000, 80, 40, 40)  # seq 3
    assert counters_of(dedupe.dedupe_last_seen(staged)) == (500, 50, 5, 10)  # seq 4


def test_policy_diff_lists_only_the_disputed_key(staged):
    rows = dedupe.dedupe_policy_diff(staged).collect()
    assert [(r.video_id, r.rows, r.max_views, r.sequential_likes, r.last_views) for r in rows] == [
        ("a", 4, 2000, 80, 500)
    ]


def test_ratios_of_zero_denominators_are_null(chart):
    rows = {r.video_id: r for r in engagement.chart_ratios(chart).where(F.col("video_id").isin("b", "c")).collect()}
    b, c = rows["b"], rows["c"]
    assert (b.likes_to_views_ratio, b.dislikes_to_views_ratio, b.comments_to_views_ratio) == (0.25, 0.0, 0.01)
    assert b.likes_to_dislikes_ratio is None
    assert (c.likes_to_views_ratio, c.dislikes_to_views_ratio, c.comments_to_views_ratio) == (None, None, None)
    assert c.likes_to_dislikes_ratio == 5.0


def ratios(r):
    return (r.likes_to_views_ratio, r.dislikes_to_views_ratio, r.comments_to_views_ratio, r.likes_to_dislikes_ratio)


def test_metrics_drop_keys_whose_winner_has_an_undefined_ratio(staged):
    metrics = {(r.video_id, r.trending_date): r for r in engagement.engagement_metrics(staged).collect()}
    assert set(metrics) == {("a", D1), ("a", D2), ("d", D2)}
    assert ratios(metrics[("a", D1)]) == (0.05, 0.01, 0.02, 5.0)
    assert ratios(metrics[("a", D2)]) == (0.2, 0.05, 0.01, 4.0)
    assert ratios(metrics[("d", D2)]) == (0.2, 0.1, 0.01, 2.0)


def test_engagement_report_fans_out_and_orders_by_ratios(staged, chart):
    report = engagement.engagement_report(engagement.engagement_metrics(staged), chart).orderBy("report_position")
    rows = [(r.report_position, r.video_id, r.trending_date, r.ranking) for r in report.collect()]
    assert rows == [(1, "d", D2, 2), (2, "a", D2, 1), (3, "a", D1, 1), (4, "a", D1, 2), (5, "a", D1, 3), (6, "a", D1, 4)]


def test_views_report_puts_most_viewed_first(staged, chart):
    report = engagement.views_report(engagement.engagement_metrics(staged), chart).orderBy("report_position")
    rows = [(r.video_id, r.trending_date, r.views) for r in report.collect()]
    assert rows == [("a", D1, 2000)] * 4 + [("d", D2, 1000), ("a", D2, 1000)]


def test_notebook_report_multiplies_duplicates(raw, chart):
    report = engagement.engagement_report_notebook(raw, chart)
    assert report.count() == 19
    assert report.where((F.col("video_id") == "a") & (F.col("trending_date") == D1)).count() == 16
    assert report.where(F.col("video_id") == "d").count() == 0


def test_sql_report_keeps_every_chart_row(spark, chart):
    rows = engagement.engagement_report_sql(spark, chart, view="edge_chart").orderBy("report_position").collect()
    assert len(rows) == 8
    assert rows[0].video_id == "b" and rows[-1].video_id == "c"
