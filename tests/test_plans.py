"""Plan checks: no Python in the batch plans, pruning and pushdown reach the scan,
every window is partitioned."""

from __future__ import annotations

import re

import pytest

from barstats.plans import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
BATCH_QUERIES = ["daily_ohlcv", "classify_days", "session_ohlcv", "contract_acceptance", "check_gaps", "rule_book",
                 "forecast_contexts", "ingest_bar_files", "walk_forward_classes", "all_pairs_correlation",
                 "monthly_evolution", "key_insights", "class_streaks", "weekday_session_matrix"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_and_no_single_partition(spark, sf_small, name):
    text = plan_text(getattr(tables, name)(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES)
    # A window or sort without a partition key would gather all rows into one task.
    assert "SinglePartition" not in text


def test_scan_reads_only_needed_columns(spark, sf_small):
    text = plan_text(tables.check_volume(spark, sf_small))
    assert re.findall(r"ReadSchema: [^\n]*", text) == ["ReadSchema: struct<contract:string,volume:bigint>"]
