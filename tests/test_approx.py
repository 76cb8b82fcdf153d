"""Approximate queries stay within their stated error of the exact ones."""

from __future__ import annotations

import math
import os

import pytest

from barstats.plans import tables


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_thresholds_within_rank_error(spark, data):
    exact = {(r.contract, r.metric): r for r in tables.metric_thresholds(spark, data).collect()}
    approx = {(r.contract, r.metric): r for r in tables.approx_metric_thresholds(spark, data).collect()}
    assert exact.keys() == approx.keys()
    days = tables.days(spark, data).collect()
    for (contract, metric), a in approx.items():
        e = exact[(contract, metric)]
        xs = sorted(getattr(r, metric) for r in days if r.contract == contract and getattr(r, metric) is not None)
        n = len(xs)
        assert (a.n_values, a.min, a.max) == (e.n_values, e.min, e.max)
        assert a.mean == pytest.approx(e.mean, rel=1e-9)
        assert (a.std is None and e.std is None) or a.std == pytest.approx(e.std, rel=1e-9)
        for col, p in (("p33_33", 0.3333), ("p50", 0.5), ("p66_67", 0.6667), ("p75", 0.75), ("p90", 0.9)):
            lo = max(0, math.floor((p - 0.01) * (n - 1)))
            hi = min(n - 1, math.ceil((p + 0.01) * (n - 1)))
            assert xs[lo] <= getattr(a, col) <= xs[hi]


def test_approx_summary_within_five_percent(spark, data):
    exact = {r.contract: r for r in tables.dataset_summary(spark, data).collect()}
    approx = {r.contract: r for r in tables.approx_dataset_summary(spark, data).collect()}
    assert exact.keys() == approx.keys()
    for c, a in approx.items():
        e = exact[c]
        assert (a.n_rows, a.first_ts, a.last_ts, a.lowest_low, a.highest_high, a.total_volume) == (
            e.n_rows, e.first_ts, e.last_ts, e.lowest_low, e.highest_high, e.total_volume)
        assert abs(a.n_dates - e.n_dates) <= math.ceil(0.05 * e.n_dates) and a.n_dates >= 1
