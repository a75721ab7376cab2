"""Text outputs read back exactly: reports with awkward titles, metrics doubles, leaderboard lines."""

from __future__ import annotations

import datetime as dt


def test_chart_table_round_trips_awkward_titles(spark, tmp_path):
    from vidcharts.schemas import CHART_SCHEMA
    from vidcharts.sources.catalog import TSV_OPTIONS, register_external_table

    # Made-up chart rows whose titles hold a tab, a line break, quotes and edge spaces.
    base = ("abcdefghijk", None, dt.datetime(2024, 1, 1, 10, 0, 0), "UC" + "q" * 22, "Chan", "10",
            dt.date(2024, 1, 2), "a|b", 1, 2, 3, 4, "t", False, True, 1, "XX")
    titles = ["tab\there", "two\nlines", '"opens a quote', " edge ", "", None]
    rows = [(base[0], t) + base[2:] for t in titles]
    df = spark.createDataFrame(rows, CHART_SCHEMA)
    path = str(tmp_path / "chart")
    df.write.mode("overwrite").options(**TSV_OPTIONS).csv(path)
    table = register_external_table(spark, "awkward_chart", path, CHART_SCHEMA, "csv", TSV_OPTIONS)
    got = sorted((r.title is None, r.title or "") for r in table.collect())
    want = sorted((t is None, t or "") for t in titles)
    assert got == want


def test_a_table_can_lie_in_a_folder_with_an_apostrophe(spark, tmp_path):
    from vidcharts.sources.catalog import register_external_table

    path = str(tmp_path / "o'b")
    spark.range(3).write.parquet(path)
    assert register_external_table(spark, "apostrophe", path, None, "parquet").count() == 3
    spark.sql("DROP TABLE apostrophe")
