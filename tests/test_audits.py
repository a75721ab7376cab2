"""Chart audits on a small made-up chart with gaps, repeats and ties."""

from __future__ import annotations

import datetime as dt

import pytest

from vidcharts.operators import  trends

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)

# country, day, video, channel, channel title, category, ranking
ROWS = [
    ("XX", D1, "v1", "c1", "One", "10", 1),
    ("XX", D1, "v2", "c1", "One", "20", 2),
    ("XX", D1, "v2", "c1", "One", "20", 4),   # the same video twice, place 3 missing
    ("XX", D1, "v3", "c2", "Two", None, 4),   # place 4 held twice
    ("XX", D1, "v4", "c2", "Two", "10", None),
    ("XX", D2, "v1", "c1", "One ", "10", 60),  # a renamed channel (edge space)
    ("XX", D2, "v1", "c9", "Nine", "10", 60),  # a tie on the last day's best place
    ("YY", D1, "v1", "c1", "One", "10", 3),
    ("YY", D3, "v5", "c3", "Three", "30", None),
]


@pytest.fixture(scope="module")
def chart(spark):
    return spark.createDataFrame(
        ROWS, "country string, trending_date date, video_id string, channel_id string, channel_title string, "
        "category_id string, ranking int",
    )


def test_rank_movement_and_category_share(chart):
    moves = {(r.country, r.video_id, r.trending_date): r for r in trends.rank_movement(chart).collect()}
    second = moves[("XX", "v1", D2)]
    assert (second.ranking, second.previous_day, second.previous_ranking, second.change) == (60, D1, 1, -59)
    share = {(r.country, r.trending_date, r.category_id): r.share for r in trends.category_daily_share(chart).collect()}
    assert share[("XX", D1, "10")] == 0.25 and share[("XX", D1, None)] == 0.25 and share[("XX", D1, "20")] == 0.5
