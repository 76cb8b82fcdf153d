"""Volume profiles, price gaps and lead and lag: worked examples and their laws, on made-up bars."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barstats.operators.enrich import enrich_bars
from barstats.operators.leadlag import hourly_moves, pair_lead_lag
from barstats.operators.ticks import price_gaps, volume_profile
from barstats.schemas import CONTRACT_PAIRS, TICK_SIZES
from tests.conftest import bars_df

START = dt.datetime(2025, 1, 6, 10)


@pytest.fixture(scope="module")
def ticks(spark):
    return spark.createDataFrame(
        [(1, "A", 5.0), (2, "A", 0.5), (3, "A", None), (4, "A", 0.0), (5, "a", 1.0), (6, "B ", 1.0), (7, "C", 0.25)], TICK_SIZES)


def test_volume_is_spread_over_the_levels_of_a_bar(spark, ticks):
    rows = [("A", 1, START, 2000.0, 2001.0, 2000.0, 2000.5, 9), ("A", 2, START, 2000.5, 2000.5, 2000.5, 2000.5, 4),
            ("A", 3, START, 2000.0, None, 2000.0, 2000.0, 5), ("A", 4, START, 2000.0, 2003.0, 2003.0, 2003.0, 0),
            ("A", 5, None, 2004.0, 2004.0, 2004.0, 2004.0, 1), ("B", 1, START, 2000.0, 2000.0, 2000.0, 2000.0, 1)]
    found = {r["level"]: (r["price"], r["volume"], r["n_bars"]) for r in volume_profile(enrich_bars(bars_df(spark, rows)), ticks).collect()}
    assert found == {4000: (2000.0, 3.0, 1), 4001: (2000.5, 7.0, 2), 4002: (2001.0, 3.0, 1), 4008: (2004.0, 1.0, 1)}


def test_volumes_add_up_even_after_very_large_bars(spark, ticks):
    rng = random.Random(2)
    rows = [("C", i, START, 2000.0, low + rng.randint(0, 900) / 4, low, 2000.0, rng.choice([1, 7, 10**12]))
            for i in range(300) for low in [rng.randint(8000, 9000) / 4]]
    found = volume_profile(enrich_bars(bars_df(spark, rows)), ticks).collect()
    assert sum(r["volume"] for r in found) == pytest.approx(sum(r[7] for r in rows), rel=1e-12)
    level = found[-1]
    expected = sum(r[7] / (4 * (r[4] - r[5]) + 1) for r in rows if 4 * r[5] <= level["level"] <= 4 * r[4])
    assert level["volume"] == pytest.approx(expected, rel=1e-12)


def test_gaps_cross_midnight_and_ignore_repeats(spark, ticks):
    at = lambda hours: START + dt.timedelta(hours=hours)
    rows = [("A", 1, at(0), 2000.0, 2002.0, 1999.0, 2001.0, 1), ("A", 2, at(1), 2001.0, 2002.0, 1999.0, 2000.0, 1),
            ("A", 3, at(1), 2001.5, 2002.0, 1999.0, 2000.0, 1),  # the same time again: the later line counts
            ("A", 4, at(18), 1999.0, 2002.0, 1999.0, None, 1), ("A", 5, at(19), 2000.0, 2002.0, 1999.0, 2000.0, 1),
            ("A", 6, at(45), 2000.0, 2002.0, 1999.0, 2000.0, 1), ("C", 1, at(0), 2000.0, 2002.0, 1999.0, 2000.0, 1)]
    expected = {("A", "EUROPE", 1, 1, 50.0), ("A", "EUROPE", 0, 1, 50.0), ("A", "ASIA", -2, 1, 100.0)}
    for given in (rows, rows[::-1] + rows[2:5]):
        found = price_gaps(enrich_bars(bars_df(spark, given).repartition(3)), ticks)
        assert {tuple(r) for r in found.collect()} == expected


def test_swapping_a_pair_negates_the_lag(spark):
    rng = random.Random(3)
    price, rows = 20000.0, []
    moves = [rng.randint(-40, 40) / 4 for _ in range(60)]
    for i, move in enumerate(moves):
        price += move
        for name, shift in (("A", 0), ("B", 2)):  # B does the same two hours later
            rows.append((name, i, START + dt.timedelta(hours=i + shift, minutes=rng.randint(0, 59)), price, price, price, price, 1))
    rows += [("A", 900, START + dt.timedelta(hours=90), 1500.0, 1500.0, 1500.0, 1500.0, 1)]  # no hour beside it: no move
    pairs = spark.createDataFrame([(1, "A", "B"), (2, "B", "A"), (3, "A", "A"), (4, "A", "unknown")], CONTRACT_PAIRS)
    found = {(r["pair_id"], r["lag"]): (r["n"], r["r"]) for r in pair_lead_lag(hourly_moves(bars_df(spark, rows)), pairs).collect()}
    assert len(found) == 21 and {k[0] for k in found} == {1, 2, 3}
    assert found[1, 2] == (59, pytest.approx(1.0)) and found[3, 0] == (59, pytest.approx(1.0))
    for lag in range(-3, 4):
        assert found[1, lag][0] == found[2, -lag][0] and found[1, lag][1] == pytest.approx(found[2, -lag][1])


def test_lags_without_shared_hours_have_no_row(spark):
    rows = [(name, i, START + dt.timedelta(hours=i + shift), 2000.0, 2000.0, 2000.0, 2000.0, 1)
            for name, shift in (("A", 0), ("B", 2)) for i in range(2)]
    pairs = spark.createDataFrame([(1, "A", "B")], CONTRACT_PAIRS)
    assert [tuple(r) for r in pair_lead_lag(hourly_moves(bars_df(spark, rows)), pairs).collect()] == [(1, "A", "B", 2, 1, None)]
