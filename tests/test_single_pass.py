"""Queries read the bars once, besides the pass that validates contracts."""

from __future__ import annotations

import pytest

from barstats.operators import daily, sessions
from barstats.plans import tables


def test_one_pass_gives_both_rollups(spark, sf_small):
    bars = tables.bars(spark, sf_small)
    both = sessions.days_and_sessions(bars)
    days, parts = both.where("whole_day = 1"), both.where("whole_day = 0")
    assert sorted(daily.finished_days(days).collect()) == sorted(daily.daily_ohlcv(bars).collect())
    assert sorted(sessions.finished_sessions(parts).collect()) == sorted(sessions.session_rollup(bars).collect())


@pytest.mark.parametrize("name", [
    "contract_overlay", "monthly_evolution", "metric_thresholds", "post_streak_probabilities", "rule_book",
    "session_regression", "weekday_class_counts", "contract_correlation", "key_insights", "forecast_contexts"])
def test_result_plan_reads_only_the_shared_rollup(spark, sf_small, name):
    plan = getattr(tables, name)(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "bar_range_sum" in plan or "LogicalRDD" in plan
    assert "line_no" not in plan
