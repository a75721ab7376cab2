"""The record rule and the typing of delivered text, on made-up records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vidcharts.functions import records as R
from vidcharts.operators.cleaning import drop_description, project_counters, validate_snapshot_rows

GOOD = {
    "video_id": "abcdefghijk",
    "title": 'A, "quoted" title',
    "published_at": "2024-01-01T10:00:00Z",
    "channel_id": "UC" + "x" * 22,
    "channel_title": "Chan ",
    "category_id": "10",
    "trending_date": "2024-01-02T00:00:00Z",
    "tags": "a|b",
    "view_count": "100",
    "likes": "",
    "dislikes": "3",
    "comment_count": "0",
    "thumbnail_link": "https://img.vidthumbs.invalid/vi/abcdefghijk/default.jpg",
    "comments_disabled": "False",
    "ratings_disabled": "True",
    "description": "line one\nline two",
    "country": "XX",
    "source_file": "XX/2024-01-02.csv",
    "line_no": 2,
}

CASES = [
    ({}, None),
    ({"video_id": "abcdefghij"}, "bad_video_id"),
    ({"video_id": None}, "bad_video_id"),
    ({"channel_id": "UC"}, "bad_channel_id"),
    ({"category_id": "100"}, "bad_category"),
    ({"category_id": "1a"}, "bad_category"),
    ({"category_id": "１"}, "bad_category"),  # a full-width digit is not ASCII
    ({"trending_date": "24.02.01"}, "bad_date"),
    ({"trending_date": "2024-02-30T00:00:00Z"}, "bad_date"),
    ({"published_at": "2024-01-01"}, "bad_date"),
    ({"view_count": "1,234"}, "bad_counter"),
    ({"likes": "-5"}, "bad_counter"),
    ({"dislikes": None}, "bad_counter"),
    ({"thumbnail_link": "https://i.example.invalid/vi/abcdefghijk/default.jpg"}, "bad_thumbnail"),
    ({"thumbnail_link": "https://img.vidthumbs.invalid/vi/abcdefghijk/default_live.jpg"}, None),
    ({"thumbnail_link": "https://img.vidthumbs.invalid/vi/abcdefghij/default.jpg"}, "bad_thumbnail"),
    ({"comments_disabled": "false"}, "bad_flag"),
    ({"video_id": "short", "comments_disabled": "no"}, "bad_video_id"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for i, (change, _) in enumerate(CASES):
        row = dict(GOOD, **change)
        row["line_no"] = i
        rows.append(row)
    schema = ", ".join(f"{k} {'bigint' if k == 'line_no' else 'string'}" for k in GOOD)
    return spark.createDataFrame([tuple(r[k] for k in GOOD) for r in rows], schema)


def test_first_failed_check_is_reported(raw):
    got = {r.line_no: r.reason for r in validate_snapshot_rows(raw).collect()}
    want = {i: reason for i, (_, reason) in enumerate(CASES) if reason is not None}
    assert got == want


def test_record_ok_agrees_with_reason(raw):
    rows = raw.select("line_no", R.record_ok().alias("ok"), R.rejection_reason().alias("reason")).collect()
    for r in rows:
        assert r.ok == (r.reason is None)


def test_counters_are_64_bit_and_strict(spark):
    df = spark.createDataFrame(
        [("3000000000",), ("",), ("12x",), ("-4",), ("99999999999999999999",), ("007",)], "v string"
    )
    assert [r[0] for r in df.select(R.counter_of("v")).collect()] == [3000000000, None, None, None, None, 7]


def test_day_of_takes_the_first_ten_characters(spark):
    df = spark.createDataFrame([("2024-03-01T00:00:00Z",), ("24.01.03",), ("2024-13-01T00:00:00Z",), (None,)], "d string")
    got = [r[0] for r in df.select(R.day_of("d")).collect()]
    assert [str(x) if x else None for x in got] == ["2024-03-01", None, None, None]


def test_project_counters_keeps_every_row(raw):
    out = project_counters(raw)
    assert out.count() == raw.count()
    assert out.where(F.col("line_no").isNull() if "line_no" in out.columns else F.lit(False)).count() == 0


def test_drop_description_packs_fields_with_empty_nulls(spark, raw):
    row = drop_description(raw.where(F.col("line_no") == 2)).collect()[0]
    parts = row.packed.split("͹")
    assert len(parts) == 15
    assert parts[0] == "" and parts[1] == 'A, "quoted" title' and parts[4] == "Chan "


def test_timestamps_ignore_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York; the UTC text must keep its wall clock.
        df = spark.createDataFrame([("2024-03-10T02:30:00Z",), ("2024-02-30T00:00:00Z",), ("2024-03-10 02:30",)], "t string")
        got = [r[0] for r in df.select(R.timestamp_of("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [str(g) if g else None for g in got] == ["2024-03-10 02:30:00", None, None]


def test_without_description_keeps_the_other_columns(raw):
    from vidcharts.operators.cleaning import without_description

    out = without_description(raw)
    assert out.columns == [c for c in raw.columns if c != "description"]
    assert out.count() == raw.count()
