"""Small worked examples with known answers, one per semantic trap."""

from __future__ import annotations

import datetime as dt

import pytest

from barstats.operators import contracts as C
from barstats.operators import daily as D
from barstats.operators import monthly as M
from barstats.operators import quality as V
from barstats.operators import reports as R
from barstats.operators import sessions as N
from barstats.operators.enrich import enrich_bars
from barstats.plans.ingest import accepted_bars, ingest_lines
from barstats.sources.bars import parse_bar_lines
from tests.conftest import bars_df, lines_df

# One Monday across every session boundary; Buenos Aires clock (made up for the test).
DAY_ACROSS_SESSIONS = [
    "20250106 020000;20000;20010;19995;20005;10",
    "20250106 055900;20005;20020;20000;20015;20",
    "20250106 060000;20015;20040;20010;20030;30",
    "20250106 135900;20030;20035;19980;19990;40",
    "20250106 140000;19990;20000;19970;19975;50",
    "20250106 205900;19975;19985;19960;19980;60",
    "20250106 210000;19980;19990;19960;19985;70",
    "20250107 015900;19985;20012;19984;20010;80",
]

# Faulty bars: warnings and every kind of error (made up for the test).
FAULTY = [
    "20250106 100000;20000;20010;19990;20005;10",
    "20250106 100000;20000;20010;19990;20005;10",
    "20250106 100500;;20010;19990;20005;0",
    "20250106 101100;20000;20010;999;20005;10",
    "20250106 101200;20000;50001;19990;20005;-1",
    "20250106 101300;20000;19990;20010;20005;10",
    "20250106 101400;1000;50000;1000;50000;10",
]


def raw_from(spark, files):
    return parse_bar_lines(lines_df(spark, files)).drop("corrupt")


def day_rows(spark, ranges, start=dt.date(2025, 1, 6), contract="X", weekdays_only=True):
    """Made-up day rows with given ranges on consecutive weekdays (or calendar days)."""
    rows, d = [], start
    for r in ranges:
        while weekdays_only and d.weekday() >= 5:
            d += dt.timedelta(days=1)
        rows.append((contract, d, 20000.0, 20000.0 + r, 20000.0, 20000.0, 10, float(r), 1, float(r), 0.0, 0.0,
                     "FLAT", None, d.strftime("%A")))
        d += dt.timedelta(days=1)
    schema = ("contract string, trade_date date, open double, high double, low double, close double, volume bigint, "
              "bar_range_sum double, n_bars bigint, day_range double, change double, change_pct double, "
              "direction string, volatility double, weekday string")
    return spark.createDataFrame(rows, schema)


def test_day_across_sessions(spark):
    bars = enrich_bars(raw_from(spark, {"F1.txt": DAY_ACROSS_SESSIONS}))
    times = [r.ts.strftime("%H:%M") for r in bars.orderBy("line_no").collect()]
    assert times == ["00:00", "03:59", "04:00", "11:59", "12:00", "18:59", "19:00", "23:59"]
    day = D.daily_ohlcv(bars).collect()
    assert len(day) == 1
    d = day[0]
    assert (d.trade_date, d.weekday) == (dt.date(2025, 1, 6), "Monday")
    assert (d.open, d.high, d.low, d.close, d.volume, d.bar_range_sum, d.n_bars) == (
        20000, 20040, 19960, 20010, 360, 233, 8)
    assert (d.day_range, d.direction) == (80, "UP")
    assert d.volatility == pytest.approx(19.226098, abs=1e-6)
    ses = {r.session: r for r in N.session_ohlcv(bars).collect()}
    assert [(s.open, s.high, s.low, s.close, s.volume, s.bar_range_sum, s.n_bars, s.session_range, s.direction)
            for s in (ses["ASIA"], ses["EUROPE"], ses["NY"])] == [
        (20000, 20020, 19960, 20010, 180, 93, 4, 60, "UP"),
        (20015, 20040, 19980, 19990, 70, 85, 2, 60, "DOWN"),
        (19990, 20000, 19960, 19980, 110, 55, 2, 40, "DOWN"),
    ]
    full = N.session_rollup(bars)
    shares = {r.session: r.share for r in N.session_range_share(full).collect()}
    assert shares == {"ASIA": 75.0, "EUROPE": 75.0, "NY": 50.0}
    assert N.dominant_session(full).first().session == "ASIA"
    gaps = {r.gap: r.mean for r in N.session_open_gaps(full).collect()}
    assert gaps == {"EUROPE_ASIA": 15.0, "NY_EUROPE": -25.0}


def test_time_zones(spark):
    cases = [
        ("20250106 013000", dt.datetime(2025, 1, 5, 23, 30), "ASIA"),
        ("20250309 035900", dt.datetime(2025, 3, 9, 1, 59), "ASIA"),
        ("20250309 040000", dt.datetime(2025, 3, 9, 3, 0), "ASIA"),
        ("20250707 103000", dt.datetime(2025, 7, 7, 9, 30), "EUROPE"),
        ("20251102 023000", dt.datetime(2025, 11, 2, 1, 30), "ASIA"),
        ("20251102 033000", dt.datetime(2025, 11, 2, 1, 30), "ASIA"),
    ]
    lines = [f"{t};20000;20001;19999;20000;1" for t, _, _ in cases]
    raw = raw_from(spark, {"Z.txt": lines})
    for tz in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        got = [(r.ts, r.session) for r in enrich_bars(raw).orderBy("line_no").collect()]
        assert got == [(ts, s) for _, ts, s in cases]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Two source times mapping to one New York time are not duplicates.
    assert V.check_duplicates(V.time_profile(raw)).count() == 0


def test_classes_outliers_streaks(spark):
    days = day_rows(spark, [100, 110, 120, 300, 310, 900, 200, 210, 220, 230])
    t = D.metric_thresholds(days, ("day_range",)).first()
    assert (t.p33_33, t.p50, t.p66_67, t.p75, t.p90) == pytest.approx((199.976, 215, 230.021, 282.5, 369))
    assert (t.mean, t.std) == pytest.approx((270, 233.095116))
    cl = D.classify_days(days)
    classes = [r.day_class for r in cl.orderBy("trade_date").collect()]
    assert classes == ["SIDEWAYS"] * 3 + ["STRONG"] * 3 + ["INTERMEDIATE"] * 4
    assert [r.day_range for r in cl.where("is_outlier").collect()] == [900.0]
    streaks = D.class_streaks(cl).orderBy("start_date").collect()
    assert [(s.day_class, s.length) for s in streaks] == [("SIDEWAYS", 3), ("STRONG", 3), ("INTERMEDIATE", 4)]
    assert streaks[1].start_date.weekday() == 3 and streaks[1].end_date.weekday() == 0  # spans a weekend
    m = R.range_markers(cl).first()
    assert (m.q33, m.q67) == pytest.approx((197.6, 232.1))


def classified_from(spark, letters: str):
    """Made-up classified days from a string of class letters, one day each."""
    names = {"S": "STRONG", "I": "INTERMEDIATE", "L": "SIDEWAYS"}
    rows = [("X", dt.date(2025, 1, 1) + dt.timedelta(days=i), names[c]) for i, c in enumerate(letters)]
    return spark.createDataFrame(rows, "contract string, trade_date date, day_class string")


def test_months(spark):
    # Made-up monthly statistics.
    rows = [("X", dt.date(2025, m, 1), mean, f"m{m}", 2025, 5, 1, 20.0, 10.0, 0) for m, mean in
            zip(range(1, 6), [100.0, 300.0, 300.0, 300.0, 200.0])]
    months = spark.createDataFrame(rows, "contract string, month_start date, range_mean double, month_name string, "
                                         "year int, n_days bigint, strong_days bigint, strong_pct double, "
                                         "volatility_mean double, outliers bigint")
    ranks = [r.volatility_rank for r in M.monthly_ranking(months).orderBy("month_start").collect()]
    assert ranks == [5, 2, 2, 2, 4]
    t = M.monthly_trend(months).first()
    assert t.slope == pytest.approx(20) and t.intercept == pytest.approx(200) and t.trend == "RISING"
    v = M.monthly_variability(months).first()
    assert v.cv_pct == pytest.approx(37.2678, abs=1e-4) and v.variability == "HIGH"
    e = M.monthly_extremes(months).first()
    assert (e.widest_month, e.narrowest_month) == (dt.date(2025, 2, 1), dt.date(2025, 1, 1))


def test_two_contracts(spark):
    a = day_rows(spark, [100, 200, 300, 400], start=dt.date(2025, 1, 1), contract="A", weekdays_only=False)
    b = day_rows(spark, [100, 100, 250, 50], start=dt.date(2025, 1, 2), contract="B", weekdays_only=False)
    cl = D.classify_days(a.unionByName(b))
    pairs = spark.createDataFrame([(1, "A", "B")], "pair_id bigint, contract_a string, contract_b string")
    r = C.contract_ratios(C.contract_metrics(cl), pairs).first()
    assert (r.range_ratio, r.range_leader, r.range_multiple) == (2.0, "A", 2.0)
    c = C.contract_correlation(cl, pairs).first()
    assert (c.n_shared, c.similarity) == (3, "SIMILAR") and c.r == pytest.approx(0.866025, abs=1e-6)
    assert C.contract_overlay(cl, pairs).count() == 5
    allp = C.all_pairs_correlation(cl).first()
    assert (allp.contract_a, allp.contract_b, allp.n_shared) == ("A", "B", 3)


def test_faulty_bars(spark):
    raw = raw_from(spark, {"BAD.txt": FAULTY, "GOOD.txt": DAY_ACROSS_SESSIONS})
    prof, timing = V.value_profile(raw), V.time_profile(raw)
    nulls = {(r.contract, r.column_name): r.n_nulls for r in V.check_nulls(prof).collect()}
    assert nulls == {("BAD", "open"): 1}
    assert [(r.n_rows, r.n_times) for r in V.check_duplicates(timing).collect()] == [(2, 1)]
    assert [(r.contract, r.n_gaps, r.max_gap_minutes) for r in V.check_gaps(timing).where("contract = 'BAD'").collect()] \
        == [("BAD", 1, 6.0)]
    bounds = {(r.column_name, r.bound): r.observed for r in V.check_price_bounds(prof).collect()}
    assert bounds == {("low", "MIN"): 999.0, ("high", "MAX"): 50001.0}
    assert [(r.n_rows, r.min_volume) for r in V.check_volume(prof).collect()] == [(1, -1)]
    assert [r.n_rows for r in V.check_high_low(prof).collect()] == [1]
    assert sorted((r.column_name, r.n_rows) for r in V.check_containment(prof).collect()) == [("close", 1), ("open", 1)]
    verdict = {r.contract: r for r in V.contract_acceptance(raw).collect()}
    assert verdict["BAD"].accepted is False
    assert verdict["BAD"].errors == ["CONTAINMENT", "HIGH_LOW", "PRICE_BOUNDS", "VOLUME"]
    assert verdict["BAD"].warnings == ["DUPLICATES", "GAPS", "NULLS"]
    assert verdict["GOOD"].accepted is True
    assert {r.contract for r in accepted_bars(raw).collect()} == {"GOOD"}
    first_three = raw_from(spark, {"BAD.txt": FAULTY[:3]})
    assert V.contract_acceptance(first_three).first().accepted is True


def test_malformed_text(spark, scratch):
    files = {"AAA 03-26.Last.txt": [DAY_ACROSS_SESSIONS[0], "bad;1;2;3;4;5", "20250106 113300;20000;20001"]}
    parsed = parse_bar_lines(lines_df(spark, files)).collect()
    assert {r.contract for r in parsed} == {"AAA 03-26.Last"}
    assert sum(r.corrupt for r in parsed) == 2
    ing = ingest_lines(lines_df(spark, files))
    assert ing.verdicts.first().errors == ["CORRUPT_LINES"] and ing.bars.count() == 0


def test_dirty_line_forms(spark):
    # Made-up lines in the dirty forms export files come in.
    lines = ["﻿20250106 020000;20000;20010;19995;20005;10\r", "   20250106 020500;20000.5;20010;19995;20005;7  ",
             "20250106 021000;;20010;19995;20005;", "", "Date;Open;High;Low;Close;Volume",
             "20250106 021500;20000,5;20010;19995;20005;1", "2025-01-06 02:20:00;20000;20010;19995;20005;1",
             "20250230 010000;20000;20010;19995;20005;1", "20250106 022500;20000;20010;19995;20005;1;9",
             "20250106 101060;20000;20010;19995;20005;1", "20250106 023000;20000;20010;19995;20005;99999999999999999999"]
    rows = parse_bar_lines(lines_df(spark, {"D.txt": lines})).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 2, 3, 5, 6, 7, 8, 9, 10, 11]
    assert [r.corrupt for r in rows] == [False] * 3 + [True] * 7
    assert rows[1].open == 20000.5 and rows[2].open is None and rows[2].volume is None
    assert all(r.open is None and r.ts_local is None for r in rows[3:])


def test_far_off_years_leave_other_contracts_alone(spark):
    # Made-up bars: one contract holds a bar in year 1 and one in 2070.
    good = [("A", i, dt.datetime(2025, 1, 6, 12, i), 20000.0 + i, 20010.0, 19990.0, 20001.0 + i, 1) for i in (1, 2)]
    far = [("B", i, dt.datetime(year, 6, 1, 12), 20000.0, 20010.0, 19990.0, 20001.0, 1) for i, year in ((1, 1), (2, 2070))]
    for rollup in (D.daily_ohlcv, N.session_ohlcv):
        alone = rollup(enrich_bars(bars_df(spark, good))).collect()
        both = rollup(enrich_bars(bars_df(spark, good + far)))
        assert both.where("contract = 'A'").collect() == alone
        assert both.where("contract = 'B'").count() == 2
        assert "SortAggregate" not in both._jdf.queryExecution().toString()


def test_first_and_last_follow_source_order(spark):
    # Made-up file: a repeated time with different values, and a late row re-sent at the end.
    raw = bars_df(spark, [
        ("X", 1, dt.datetime(2025, 1, 6, 12, 0), 20001.0, 20010.0, 19990.0, 20002.0, 1),
        ("X", 2, dt.datetime(2025, 1, 6, 12, 0), 20003.0, 20010.0, 19990.0, 20004.0, 1),
        ("X", 3, dt.datetime(2025, 1, 6, 12, 5), 20005.0, 20010.0, 19990.0, None, 1),
        ("X", 4, dt.datetime(2025, 1, 6, 11, 55), 20007.0, 20010.0, 19990.0, 20008.0, 1),
    ])
    day = D.daily_ohlcv(enrich_bars(raw)).first()
    assert (day.open, day.close, day.n_bars) == (20007.0, 20004.0, 4)


WEEKDAY_P = "contract string, weekday string, n_days long, prob_strong double, prob_intermediate double, prob_sideways double"
FOLLOW = ("contract string, leader string, follower string, leader_p75 double, follower_median double, n long, "
          "probability double")
STREAKS = "contract string, pattern string, outcome string, n long, hits long, probability double"


def pattern_tables(spark):
    """Made-up pattern tables: contract X with every kind, contract Y with weekdays only."""
    weekdays = [("X", "Monday", 10, 70.0, 20.0, 10.0), ("X", "Tuesday", 10, 40.0, 40.0, 20.0),
                ("X", "Friday", 10, 10.0, 30.0, 60.0), ("Y", "Monday", 10, 20.0, 50.0, 30.0)]
    follow = [("X", "EUROPE", "NY", 50.0, 80.0, 8, 75.0), ("X", "ASIA", "EUROPE", 30.0, 40.0, 8, 62.5)]
    return (spark.createDataFrame(weekdays, WEEKDAY_P), spark.createDataFrame(follow, FOLLOW),
            spark.createDataFrame([("X", "AFTER_2_SIDEWAYS", "STRONG", 4, 3, 75.0)], STREAKS))


def test_monthly_session_shares(spark):
    bars = enrich_bars(raw_from(spark, {"F1.txt": DAY_ACROSS_SESSIONS}))
    got = M.monthly_session_shares(N.session_rollup(bars)).first()
    assert (got.asia_share, got.europe_share, got.ny_share) == pytest.approx((93 / 233 * 100, 85 / 233 * 100,
                                                                               55 / 233 * 100))


def test_rule_book_backtest_matches_brute_force(spark):
    import random

    from barstats.operators.walkforward import rule_book_backtest

    # Made-up walk-forward classes on calendar days, some days unclassified.
    rng = random.Random(7)
    start = dt.date(2025, 1, 6)
    rows = []
    for i in range(160):
        d = start + dt.timedelta(days=i)
        cls = None if rng.random() < 0.1 else rng.choice(["STRONG", "STRONG", "INTERMEDIATE", "SIDEWAYS", "SIDEWAYS"])
        rows.append(("X", d, cls))
    walk = spark.createDataFrame(rows, "contract string, trade_date date, day_class string")
    got = {(r.kind, r.prediction): (r.n_fired, r.hits) for r in rule_book_backtest(walk).collect()}

    def r1(x):
        return round(x * 10) / 10 if abs(x * 10 - round(x * 10)) != 0.5 else float(int(x * 10 // 2 * 2)) / 10

    days = [(d, c) for _, d, c in rows if c is not None]
    want: dict = {}
    for i, (d, c) in enumerate(days):
        earlier = [e for e in days[:i]]
        name = d.strftime("%A")
        if name not in ("Saturday", "Sunday"):
            same = [ec for ed, ec in earlier if ed.strftime("%A") == name]
            n = len(same)
            s_share = r1(100.0 * same.count("STRONG") / n) if n else 0.0
            l_share = r1(100.0 * same.count("SIDEWAYS") / n) if n else 0.0
            pred = "STRONG" if s_share >= 45 else "SIDEWAYS" if l_share >= 45 else None
            if pred:
                f, h = want.get(("WEEKDAY", pred), (0, 0))
                want[("WEEKDAY", pred)] = (f + 1, h + (pred == c))
        for prior, outcome in (("SIDEWAYS", "STRONG"), ("STRONG", "SIDEWAYS")):
            if i >= 2 and days[i - 1][1] == prior and days[i - 2][1] == prior:
                occ = [days[j][1] for j in range(2, i) if days[j - 1][1] == prior and days[j - 2][1] == prior]
                if len(occ) >= 4 and r1(100.0 * occ.count(outcome) / len(occ)) >= 50:
                    f, h = want.get(("STREAK", outcome), (0, 0))
                    want[("STREAK", outcome)] = (f + 1, h + (outcome == c))
    assert {k for k, _ in want} == {"WEEKDAY", "STREAK"}
    assert got == want
