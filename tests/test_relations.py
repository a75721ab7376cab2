"""Small made-up charts with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from vidcharts.operators import relations
from vidcharts.sources.tables import chart_places

CHART = "country string, video_id string, trending_date date, ranking int, tags string, view_count long, likes long, dislikes long, comment_count long"


def day(n):
    return dt.date(2021, 1, n)


def chart(spark, rows):
    return spark.createDataFrame(rows, CHART)


def test_related_tags(spark):
    tags = [("v1", 'Pop|"Live" '), ("v1", "pop|2021"), ("v2", "live|POP|live"), ("v3", "pop"), ("v4", "[None]"), ("v5", None), ("v6", "||")]
    rows = [("XX", v, day(1), 1, t, 1, 1, 1, 1) for v, t in tags]
    got = sorted(tuple(r) for r in relations.related_tags(chart(spark, rows * 2)).collect())
    assert got == [
        ("2021", 1, "live", 1, 1 / 2), ("2021", 2, "pop", 1, 1 / 3),
        ("live", 1, "pop", 2, 2 / 3), ("live", 2, "2021", 1, 1 / 2),
        ("pop", 1, "live", 2, 2 / 3), ("pop", 2, "2021", 1, 1 / 3),
    ]
    assert relations.related_tags(chart(spark, rows), n=1).count() == 3
    assert relations.related_tags(chart(spark, [])).count() == 0


def test_chart_spread_between_countries(spark):
    places = [("XX", "a", 1), ("XX", "a", 9), ("YY", "a", 3), ("XX", "b", 1), ("YY", "b", 6), ("XX", "c", 2), ("YY", "c", 2), ("XX", "d", 4), ("ZZ", "e", 1)]
    rows = [(c, v, day(d), 1, None, 1, 1, 1, 1) for c, v, d in places]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in relations.chart_spread_between_countries(chart(spark, rows + rows[:3])).collect()}
    assert got[("XX", "YY")] == (3, 3 / 4, 2, 3.5) and got[("YY", "XX")] == (3, 1.0, 0, None)
    assert got[("XX", "ZZ")] == got[("ZZ", "YY")] == (0, 0.0, 0, None) and len(got) == 6
    assert relations.chart_spread_between_countries(chart(spark, rows[:2])).count() == 0


def test_place_engagement_correlation(spark):
    # Likes fall with the place but for one tie; all other ratios are equal or undefined.
    places = [(1, 40), (2, 30), (3, 30), (4, 10), (None, 90)]
    rows = [("XX", f"v{p}", day(2), p, None, 100, likes, 0, 5) for p, likes in places]
    got = {r.measure: (r.month, r.places, r.correlation) for r in relations.place_engagement_correlation(chart(spark, rows * 2)).collect()}
    assert got == {
        "likes_to_views_ratio": (day(1), 4, -0.948683),
        "dislikes_to_views_ratio": (day(1), 4, None),
        "comments_to_views_ratio": (day(1), 4, None),
    }


def test_place_engagement_correlation_keeps_groups_apart_and_leaves_out_unknown_ones(spark):
    # Likes fall with the place in one month, rise in the next and are equal in a third.
    likes = {1: lambda p: 90 - p, 2: lambda p: 10 + p, 3: lambda p: 7}
    rows = [("XX", f"v{p}", dt.date(2021, m, 5), p, None, 100, f(p), 0, None) for m, f in likes.items() for p in range(1, 40)]
    rows += [(None, "a", day(2), 1, None, 100, 5, 0, None), ("XX", "a", None, 1, None, 100, 5, 0, None), ("XX", None, dt.date(2021, 1, 6), 40, None, 100, 5, 0, None)]
    found = relations.place_engagement_correlation(chart(spark, rows).repartition(5)).where("measure = 'likes_to_views_ratio'")
    assert sorted((r.country, r.month.month, r.places, r.correlation) for r in found.collect()) == [("XX", 1, 40, -1.0), ("XX", 2, 39, 1.0), ("XX", 3, 39, None)]


def test_place_engagement_correlation_joins_no_places_to_each_other(spark, sf001):
    plan = relations.place_engagement_correlation(chart_places(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    # The one join left brings each sorted partition its first position.
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1
