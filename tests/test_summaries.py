"""Expected values worked out by hand for session, month, contract and report tables.

All days and sessions here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barstats.operators import contracts as C
from barstats.operators import daily as D
from barstats.operators import monthly as M
from barstats.operators import reports as R
from barstats.operators import sessions as N
from tests.test_examples import day_rows

MONDAY = dt.date(2025, 1, 6)
ASIA, EUROPE, NY = [10, 20, 30, 40], [20, 40, 60, 80], [40, 30, 20, 10]
PAIRS = "pair_id bigint, contract_a string, contract_b string"


@pytest.fixture(scope="module")
def sessions(spark):
    """Four days; every session starts from the same low, so the widest one spans the day."""
    rows = [("X", MONDAY + dt.timedelta(days=i), name, 1000.0 + r, 1000.0, r, 2.0 * r, 2, 4, float(r))
            for name, ranges in (("ASIA", ASIA), ("EUROPE", EUROPE), ("NY", NY)) for i, r in enumerate(ranges)]
    return spark.createDataFrame(rows, "contract string, trade_date date, session string, high double, low double, "
                                       "volume bigint, bar_range_sum double, n_bars bigint, n_ranges bigint, "
                                       "session_range double")


@pytest.fixture(scope="module")
def session_classes(spark):
    names = ["SIDEWAYS", "SIDEWAYS", "INTERMEDIATE", "STRONG"]
    return spark.createDataFrame([("X", MONDAY + dt.timedelta(days=i), c) for i, c in enumerate(names)],
                                 "contract string, trade_date date, day_class string")


@pytest.fixture(scope="module")
def classified(spark):
    """Two weeks: three SIDEWAYS days, three STRONG ones (the last an outlier), four INTERMEDIATE."""
    return D.classify_days(day_rows(spark, [100, 110, 120, 300, 310, 900, 200, 210, 220, 230]))


def test_session_distribution(sessions):
    got = {r.session: tuple(r)[2:] for r in N.session_distribution(N.session_range_share(sessions), sessions).collect()}
    # ASIA's shares of the day are 25, 50, 50 and 50 percent.
    assert got["ASIA"] == (25.0, 12.91, 10.0, 40.0, 43.75, 12.5, 25.0, 2.0)
    assert got["EUROPE"][4:6] == (87.5, 25.0)


def test_dominant_session_share(sessions):
    got = {(r.session, r.n_days, r.pct) for r in N.dominant_session_share(N.dominant_session(sessions)).collect()}
    assert got == {("EUROPE", 3, 75.0), ("NY", 1, 25.0)}


def test_session_ranges_by_class(sessions, session_classes):
    ranges = {(r.day_class, r.session): tuple(r)[3:]
              for r in N.session_range_by_class(sessions, session_classes).collect()}
    assert ranges[("SIDEWAYS", "ASIA")] == (15.0, 7.07, 2, 15.0)
    assert ranges[("STRONG", "EUROPE")] == (80.0, None, 1, 80.0)
    bars = {(r.day_class, r.session): tuple(r)[3:]
            for r in D.bar_range_by_class_session(sessions, session_classes).collect()}
    assert len(bars) == 9 and bars[("SIDEWAYS", "ASIA")] == (7.5, 60.0, 8)


def test_session_pivot_and_lines(sessions):
    pivot = N.session_range_pivot(sessions)
    assert [tuple(r)[2:] for r in pivot.orderBy("trade_date").collect()] == list(zip(ASIA, EUROPE, NY))
    lines = {r.x_session: tuple(r)[3:] for r in N.session_regression(pivot).collect()}
    assert lines["ASIA"] == pytest.approx((4, 2, 0, 1, 10, 40, 20, 80))
    assert lines["EUROPE"] == pytest.approx((4, -0.5, 50, -1, 20, 80, 40, 10))


def test_session_correlations(sessions):
    pairs = {(r.source, r.target): tuple(r)[3:]
             for r in N.session_correlations(N.session_range_pivot(sessions), sessions).collect()}
    assert pairs == {("ASIA", "EUROPE"): (1.0, "STRONG", "POSITIVE", 4), ("EUROPE", "NY"): (-1.0, "STRONG", "NEGATIVE", 4),
                     ("ASIA", "NY"): (-1.0, "STRONG", "NEGATIVE", 4)}
    # Day ranges are 40, 40, 60 and 80: r = 700 / sqrt(500 * 1100) for ASIA.
    whole = {r.session: r.r for r in N.session_day_correlations(N.session_range_share(sessions)).collect()}
    assert whole == {"ASIA": 0.944, "EUROPE": 0.944, "NY": -0.944}


def test_correlation_labels_at_their_bounds(spark):
    r = F.col("r")
    rows = spark.createDataFrame([(x,) for x in (0.71, 0.7, -0.41, 0.4, 0.21, -0.2, 0.0)], "r double").select(
        N.strength_label(r), N.sign_label(r), C.similarity_label(r)).collect()
    assert [tuple(x) for x in rows] == [
        ("STRONG", "POSITIVE", "SIMILAR"), ("MODERATE", "POSITIVE", "MODERATE"), ("MODERATE", "NEGATIVE", "MODERATE"),
        ("WEAK", "POSITIVE", "INDEPENDENT"), ("WEAK", "POSITIVE", "INDEPENDENT"), ("NONE", "NEGATIVE", "INDEPENDENT"),
        ("NONE", "NEGATIVE", "INDEPENDENT")]


def test_activity_by_weekday_and_contract(sessions):
    matrix = {r.weekday: tuple(r)[2:] for r in R.weekday_session_matrix(sessions).collect()}
    assert matrix["Monday"] == (5.0, 10.0, 20.0) and matrix["Friday"] == (None, None, None)
    assert tuple(C.contract_session_activity(sessions).first()) == ("X", 50.0, 100.0, 50.0)


def test_top_days(spark, classified):
    got = [(r.rank, r.trade_date.day, r.day_range) for r in D.top_days(classified).orderBy("rank").collect()]
    assert got == [(1, 13, 900), (2, 10, 310), (3, 9, 300), (4, 17, 230), (5, 16, 220)]
    equal = D.top_days(D.classify_days(day_rows(spark, [50] * 6))).orderBy("rank").collect()
    assert [r.trade_date.day for r in equal] == [6, 7, 8, 9, 10]


def test_weekday_counts(spark, classified):
    table = {r.weekday: tuple(r)[2:] for r in D.weekday_class_table(classified).collect()}
    assert table["Monday"] == (1, 0, 1, 2, 50.0, 50.0) and table["Friday"] == (1, 1, 0, 2, 50.0, 0.0)
    long = {(r.weekday, r.day_class): r.n_days for r in R.weekday_class_counts(classified).collect()}
    assert len(long) == 15 and long[("Monday", "INTERMEDIATE")] == 0 and long[("Thursday", "STRONG")] == 1
    # A contract without SIDEWAYS or INTERMEDIATE days has no rows for them.
    flat = R.weekday_class_counts(D.classify_days(day_rows(spark, [50] * 6))).collect()
    assert {(r.weekday, r.day_class, r.n_days) for r in flat} == {
        ("Monday", "STRONG", 2), *((d, "STRONG", 1) for d in ("Tuesday", "Wednesday", "Thursday", "Friday"))}


def test_executive_summary_and_timeline(classified):
    assert tuple(R.executive_summary(classified).first()) == (
        "X", MONDAY, dt.date(2025, 1, 17), 10, 3, 4, 3, 30.0, 40.0, 30.0, 1, 10.0, 270.0, 900.0)
    assert [r.trade_date.day for r in R.class_timeline(classified, ["STRONG"]).collect()] == [9, 10, 13]
    assert R.class_timeline(classified).count() == 10


def test_range_histogram(spark):
    bins = {r.bin: (r.lower, r.upper, r.n_days)
            for r in R.range_histogram(D.classify_days(day_rows(spark, [0, 10, 29.5, 30]))).collect()}
    assert bins == {1: (0, 1, 1), 11: (10, 11, 1), 30: (29, 30, 2)}


def test_key_insights(classified, sessions):
    shares = N.session_range_share(sessions)
    got = R.key_insights(
        D.weekday_class_table(classified), N.dominant_session_share(N.dominant_session(sessions)),
        N.session_correlations(N.session_range_pivot(sessions), sessions), N.session_day_correlations(shares)).collect()
    # Three weekdays tie at half their days, and three correlations at a strength of 1.
    assert [tuple(r) for r in got] == [("X", "Monday", 50.0, "EUROPE", 75.0, "ASIA-EUROPE", 1.0)]


def test_months_from_days(spark):
    months = M.monthly_stats(D.classify_days(day_rows(spark, [100, 200, 300, 400], start=dt.date(2025, 1, 30))))
    got = months.orderBy("month_start").collect()
    assert [(r.month_name, r.year, r.range_mean, r.range_min, r.range_max, r.n_days, r.strong_days, r.strong_pct)
            for r in got] == [("January", 2025, 150, 100, 200, 2, 0, 0), ("February", 2025, 350, 300, 400, 2, 1, 50)]
    assert got[0].range_std == pytest.approx(70.7106781)
    fitted = M.monthly_evolution(months, M.monthly_trend(months)).orderBy("month_start").collect()
    assert [(r.position, r.fitted, r.strong_band) for r in fitted] == [(0, 150, "LOW"), (1, 350, "HIGH")]


def test_overlay_and_picks(spark):
    a = day_rows(spark, [100, 200, 300], start=dt.date(2025, 1, 1), contract="A", weekdays_only=False)
    b = day_rows(spark, [150, 50, 25], start=dt.date(2025, 1, 2), contract="B", weekdays_only=False)
    both = D.classify_days(a.unionByName(b.withColumn("volume", F.lit(20).cast("bigint"))))
    pairs = spark.createDataFrame([(1, "A", "B"), (2, "A", "absent")], PAIRS)
    overlay = C.contract_overlay(both, pairs).orderBy("trade_date").collect()
    assert [(r.pair_id, r.trade_date.day, r.range_a, r.range_b) for r in overlay] == [
        (1, 1, 100, None), (1, 2, 200, 150), (1, 3, 300, 50), (1, 4, None, 25)]
    # Neither has an outlier, so the name decides.
    assert tuple(C.contract_picks(C.contract_metrics(both)).first()) == ("A", "A", "B")
