"""The keyed upsert table and the per-country reporting job."""

from __future__ import annotations

import datetime as dt

from compare import normalise
from vidcharts.operators.cleaning import stage_counters
from vidcharts.operators.dedupe import dedupe_max_counters
from vidcharts.operators.engagement import engagement_metrics, engagement_report
from vidcharts.plans import jobs, upsert
from vidcharts.sources.tables import trend_rows


def test_merges_are_order_free_and_reruns_change_nothing(spark, sf0001, tmp_path):
    raw = trend_rows(spark, sf0001)
    table = str(tmp_path / "table")
    late = raw.where("substring(source_file, 4, 10) > '2021-06-30'")
    assert upsert.merge_deliveries(late, table)
    assert upsert.merge_deliveries(raw, table)
    assert not upsert.merge_deliveries(raw, table)
    expected = dedupe_max_counters(stage_counters(raw))
    assert normalise(upsert.snapshot_table(spark, table).collect()) == normalise(expected.collect())
    ledger = upsert.merged_files(spark, table)
    assert ledger.count() == ledger.select("source_file").distinct().count() == raw.select("source_file").distinct().count()


def _stage_times(out):
    return {p: p.stat().st_mtime_ns for p in (out / "metrics_job").glob("*/_SUCCESS")}


def _file_times(folder):
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in folder.rglob("*") if p.is_file()}


def _report_lines(folder):
    lines = {}
    for path in sorted((folder / "reports").rglob("part-*")):
        lines.setdefault(str(path.parent.relative_to(folder)), []).extend(path.read_text().splitlines())
    return lines


def test_compaction_keeps_the_table_and_later_merges(spark, sf0001, tmp_path):
    raw = trend_rows(spark, sf0001)
    table = str(tmp_path / "table")
    early = raw.where("substring(source_file, 4, 10) <= '2021-06-30'")
    upsert.merge_deliveries(early.where("country = 'BR'"), table)
    upsert.merge_deliveries(early, table)
    base = upsert.compact(spark, table)
    assert base.endswith("base_id=1")
    upsert.merge_deliveries(raw, table)
    expected = normalise(dedupe_max_counters(stage_counters(raw)).collect())
    assert normalise(upsert.snapshot_table(spark, table).collect()) == expected
    assert upsert.compact(spark, table).endswith("base_id=2")
    assert normalise(upsert.snapshot_table(spark, table).collect()) == expected
    assert not upsert.merge_deliveries(raw, table)
    # After a compaction only the base is opened.
    assert all("/bases/base_id=2/" in f for f in upsert.snapshot_table(spark, table).inputFiles())


def _record(video, channel, category, counters):
    link = f"https://img.vidthumbs.invalid/vi/{video}/default.jpg"
    day = "2021-01-02T00:00:00Z"
    return [video, f"Title {video[0]}", day, channel, channel[-1], category, day, "[None]", *counters, link, "False", "False"]


def test_a_report_goes_where_the_caller_says(spark, sf0001, tmp_path):
    out = str(tmp_path / "channels")
    for _ in range(2):
        report = jobs.channel_total_report(spark, sf0001, out_dir=out)
    assert spark.read.text(f"{out}/report").count() == report.count()
