"""Properties that hold on the real tables, whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import normalise
from vidcharts.operators import dedupe
from vidcharts.operators.cleaning import stage_counters
from vidcharts.operators.engagement import engagement_metrics
from vidcharts.plans import jobs
from vidcharts.sources.tables import trend_rows


def test_max_policy_is_idempotent_and_ignores_partitioning(spark, sf001):
    staged = stage_counters(trend_rows(spark, sf001))
    once = dedupe.dedupe_max_counters(staged)
    twice = dedupe.dedupe_max_counters(once.withColumn("source_file", F.lit("f")).withColumn("line_no", F.lit(0)))
    shuffled = dedupe.dedupe_max_counters(staged.repartition(13, "line_no").sortWithinPartitions(F.rand(7)))
    base = normalise(once.collect())
    assert normalise(twice.collect()) == base
    assert normalise(shuffled.collect()) == base


def test_audit_groups_minus_undefined_equal_metrics_rows(spark, sf001):
    raw = trend_rows(spark, sf001)
    audit = {r.country: r.groups - r.groups_non_finite for r in jobs.ingest_audit(spark, sf001).collect()}
    metrics = dict(engagement_metrics(stage_counters(raw)).groupBy("country").count().collect())
    assert {k: v for k, v in audit.items() if v} == metrics


def test_every_csv_line_is_accepted_or_quarantined_once(spark, sf001):
    accepted = jobs.parse_snapshot_lines(spark, sf001).select("file_name", "line_no")
    rejected = jobs.quarantine_bad_lines(spark, sf001).select("file_name", "line_no")
    lines = spark.read.parquet(f"{sf001}/source_lines.parquet").where(F.col("file_name").endswith(".csv"))
    assert accepted.join(rejected, ["file_name", "line_no"]).count() == 0
    assert accepted.count() + rejected.count() == lines.count()


def test_top_rows_equal_the_report_head(spark, sf001):
    head = jobs.top_engagement_rows(spark, sf001, n=20)
    report = jobs.engagement_report(spark, sf001).where("report_position <= 20")
    assert normalise(head.collect()) == normalise(report.collect())
