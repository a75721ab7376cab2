"""Physical plans: pushdown, pruning, no Python in the hot path, no cartesian products."""

from __future__ import annotations

from vidcharts.operators import  dedupe
from vidcharts.operators.cleaning import stage_all_counters, stage_counters
from vidcharts.sources.tables import trend_rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_never_reads_descriptions(spark, sf001):
    plan = plan_of(stage_counters(trend_rows(spark, sf001)))
    assert "description" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_sequential_rule_uses_one_batched_python_step_after_one_shuffle(spark, sf001):
    plan = plan_of(dedupe.dedupe_sequential(stage_counters(trend_rows(spark, sf001))))
    assert "MapInArrow" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    plan = plan_of(dedupe.dedupe_max_counters(stage_counters(trend_rows(spark, sf001))))
    assert "partial_max" in plan


def test_policy_comparison_counts_and_folds_scrapes_after_one_shuffle(spark, sf001):
    plan = plan_of(dedupe.dedupe_policy_diff(stage_counters(trend_rows(spark, sf001))))
    assert plan.count("Exchange hashpartitioning") == 2 and "partial_max" in plan  # the other one is of partial winners
