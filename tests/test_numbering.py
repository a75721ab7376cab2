"""Distributed row numbering against a brute-force numbering in Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vidcharts.operators.numbering import asc, desc, number_rows

values = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
rows_strategy = st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), values, values), min_size=0, max_size=60)


def _key(v, descending):
    # NULLs last in both directions.
    if v is None:
        return (1, 0)
    return (0, -v if descending else v)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_global_numbering_matches_sorted_order(spark, rows):
    df = spark.createDataFrame(rows, "g string, a int, b int").repartition(5)
    out = number_rows(df, [desc("a"), asc("b"), asc("g")], "pos").collect()
    assert sorted(r.pos for r in out) == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (_key(r[1], True), _key(r[2], False), _key(r[0], False)))
    got = [(r.g, r.a, r.b) for r in sorted(out, key=lambda r: r.pos)]
    assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_grouped_numbering_restarts_per_group(spark, rows):
    df = spark.createDataFrame(rows, "g string, a int, b int").repartition(3)
    out = number_rows(df, [asc("a"), desc("b")], "pos", partition_by=["g"]).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for g, members in groups.items():
        expected = sorted(members, key=lambda r: (_key(r[1], False), _key(r[2], True)))
        got = [(r.g, r.a, r.b) for r in sorted((r for r in out if r.g == g), key=lambda r: r.pos)]
        assert got == expected
        assert sorted(r.pos for r in out if r.g == g) == list(range(1, len(members) + 1))


def test_one_hot_group_is_numbered_by_many_tasks(spark):
    # A single group holding most rows is still split across range partitions.
    df = spark.range(0, 20000).select(F.when(F.col("id") % 10 == 0, "cold").otherwise("hot").alias("g"), "id")
    out = number_rows(df, [asc("id")], "pos", partition_by=["g"])
    hot = out.where("g = 'hot'")
    assert hot.select(F.min("pos"), F.max("pos"), F.count("*")).first() == (1, 18000, 18000)
    assert hot.where(F.col("pos") != F.col("id") - F.floor(F.col("id") / 10)).count() == 0
