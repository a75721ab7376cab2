"""The streaming fold of the replace rule against a brute-force fold, across batch boundaries."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from vidcharts.operators.dedupe import dedupe_sequential
from vidcharts.operators.sequential import replaces

counter = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
row = st.tuples(
    st.sampled_from(["k1", "k2", "k3"]),  # video
    st.sampled_from(["a.csv", "b.csv"]),  # source_file
    st.integers(min_value=1, max_value=4),  # line_no
    counter, counter, counter, counter,
    st.sampled_from(["1", "2", None]),
)


def _none_low(v):
    return (0, 0) if v is None else (1, v)


def brute_force(rows):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    out = {}
    for k, members in by_key.items():
        members.sort(key=lambda r: (r[1], r[2]) + tuple(_none_low(v) for v in r[3:]))
        as_dicts = [dict(zip(["views", "likes", "dislikes", "comments", "category"], r[3:])) for r in members]
        kept = as_dicts[0]
        for x in as_dicts[1:]:
            if replaces(x, kept):
                kept = x
        out[k] = tuple(kept.values())
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=40))
def test_streaming_fold_matches_brute_force(spark, rows):
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        df = spark.createDataFrame(
            [("XX", "2024-01-01", *r) for r in rows],
            "country string, trending_date string, video_id string, source_file string, line_no bigint, "
            "views bigint, likes bigint, dislikes bigint, comments bigint, category string",
        ).withColumn("trending_date", F.to_date("trending_date"))
        got = {r.video_id: (r.views, r.likes, r.dislikes, r.comments, r.category) for r in dedupe_sequential(df).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert got == brute_force(rows)


def test_fold_shuffles_rows_that_are_not_partitioned_by_key(spark):
    from vidcharts.operators.sequential import fold_in_arrival_order

    rows = [("XX", "2024-01-01", "k", "a.csv", i, 10, i % 3, 3 - i % 3, 1, "1") for i in range(1, 9)]
    df = spark.createDataFrame(
        rows,
        "country string, trending_date string, video_id string, source_file string, line_no bigint, "
        "views bigint, likes bigint, dislikes bigint, comments bigint, category string",
    ).repartition(4, "line_no")
    got = fold_in_arrival_order(df, ["country", "video_id", "trending_date"]).collect()
    want = brute_force([(r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9]) for r in rows])
    assert [(r.views, r.likes, r.dislikes, r.comments, r.category) for r in got] == [want["k"]]
