"""Small made-up tables with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from vidcharts.operators import trends
from vidcharts.operators.approx import approx_distinct_videos_per_channel
from vidcharts.schemas import CHART_SCHEMA
from vidcharts.sources.delivered import read_ranked_typed

CHART = "country string, channel_id string, channel_title string, video_id string, category_id string, trending_date date, published_at timestamp, view_count long, likes long, ranking int"


def day(n):
    return dt.date(2021, 1, n)


@pytest.fixture(scope="module")
def chart(spark):
    up = dt.datetime(2021, 1, 1, 23, 0, tzinfo=dt.timezone.utc)
    rows = [
        ("XX", "a", "A", "v1", "1", day(2), up, 100, 10, 1),
        ("XX", "a", "A", "v1", "2", day(3), up, 200, 60, 2),
        ("XX", "a", "A", "v2", "1", day(5), up, 100, 50, 3),
        ("XX", "b", "B", "v3", "1", day(1), up, 100, 90, 4),
        ("XX", "b", None, "v3", None, day(1), None, 0, 90, 5),
        ("XX", None, None, "v4", "3", day(9), None, 10, 1, 6),
    ]
    return spark.createDataFrame(rows + rows[:2], CHART)


def test_channel_engagement_summary(chart):
    got = {r.channel_id: r[2:] for r in trends.channel_engagement_summary(chart).collect()}
    assert got["a"] == pytest.approx((2, 0.35, 0.4, 0.45, 2)) and got["b"] == pytest.approx((1, 0.9, 0.9, 0.9, 1)) and len(got) == 2


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_upload_to_chart_delay(chart, kind):
    rows = chart.withColumn("published_at", chart.published_at.cast(kind))
    got = {r.category_id: r[2:] for r in trends.upload_to_chart_delay(rows).collect()}
    assert got["1"] == pytest.approx((3, 1.0, 3.4)) and got["2"] == pytest.approx((1, 1.0, 1.0)) and len(got) == 2


def test_channels_by_category_count(chart):
    got = [tuple(r)[1:] for r in trends.channels_by_category_count(chart).orderBy("report_position").collect()]
    assert got == [(1, "a", "A", 2), (2, "b", "B", 1), (3, None, None, 1), (4, "b", None, 0)]


def test_reach_leaves_out_rows_without_a_channel(chart):
    rows = chart.where("video_id = 'v4'")
    both = rows.unionByName(rows.selectExpr("'YY' AS country", *[f"`{c}`" for c in rows.columns if c != "country"]))
    assert trends.channel_reach_by_country(both).count() == 0


def test_channels_of_every_size_are_counted_exactly(spark):
    videos = spark.range(70, 400, 3).selectExpr("'XX' AS country", "cast(id AS string) AS channel_id", "explode(sequence(1L, id)) AS v")
    rows = videos.selectExpr("country", "channel_id", "cast(v AS string) AS video_id")
    assert all(r.approx_videos == int(r.channel_id) for r in approx_distinct_videos_per_channel(rows.union(rows)).collect())


def test_ranked_files_in_a_folder_with_spaces(spark, tmp_path, monkeypatch):
    fields = ["v", "a\rb", *["x"] * (len(CHART_SCHEMA) - 4), "7"]
    folder = tmp_path / "my charts" / "BR"
    folder.mkdir(parents=True)
    (folder / "2021-01-01.tsv").write_bytes(("\t".join(fields[:15] + ["7"]) + "\r\n").encode() * 2)
    for root in (str(folder.parent), f"file:{folder.parent}", f"file://{folder.parent}/"):
        rows = read_ranked_typed(spark, root).collect()
        assert [(r.file_name, r.title, r.ranking) for r in rows] == [("BR/2021-01-01.tsv", "a\rb", 7)] * 2
