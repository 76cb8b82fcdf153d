"""Streams over bars delivered in parts end where the batch queries do, across a restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barstats.operators import daily as D
from barstats.operators import sessions as N
from barstats.operators.quality import contract_acceptance
from barstats.plans import tables
from barstats.plans.ingest import accepted_bars
from barstats.streaming import bars as SB
from barstats.streaming.changelog import batch_writer, latest
from tests.compare import differences
from tests.conftest import bars_df


def same(a, b) -> bool:
    return not differences(a.collect(), a.columns, [tuple(r) for r in b.select(*a.columns).collect()], a.columns)


def land(df, landing, part, n):
    tagged = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    tagged.where(F.col("_p") == part).drop("_p").coalesce(1).write.mode("append").parquet(landing)


def test_bar_streams_match_batch_after_restart(spark, sf_small, scratch):
    raw = tables.raw_bars(spark, sf_small)
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    for parts in ([0, 1], [2]):
        for p in parts:
            land(raw, landing, p, 3)
        for q in SB.start_bar_streams(spark, landing, out, ck):
            q.awaitTermination()
    bars = accepted_bars(raw)
    assert same(D.daily_ohlcv(bars), SB.current_days(spark, out))
    assert same(N.session_ohlcv(bars), SB.current_sessions(spark, out))
    assert same(contract_acceptance(raw), SB.current_verdicts(spark, out))


def test_a_late_error_withdraws_a_contract(spark, scratch):
    # A made-up bar, then the same bar again with a negative volume.
    good = spark.createDataFrame(
        [("X", 1, "2025-01-06 10:00:00", 20000.0, 20001.0, 19999.0, 20000.0, 5)],
        "contract string, line_no bigint, ts string, open double, high double, low double, close double, volume bigint",
    ).select("contract", "line_no", F.col("ts").cast("timestamp_ntz").alias("ts_local"), "open", "high", "low",
             "close", "volume")
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    good.write.mode("append").parquet(landing)
    for q in SB.start_bar_streams(spark, landing, out, ck):
        q.awaitTermination()
    assert SB.current_days(spark, out).count() == 1
    good.withColumn("volume", F.lit(-1).cast("bigint")).withColumn("line_no", F.lit(2).cast("bigint")).write.mode(
        "append").parquet(landing)
    for q in SB.start_bar_streams(spark, landing, out, ck):
        q.awaitTermination()
    assert SB.current_days(spark, out).count() == 0
    assert SB.current_verdicts(spark, out).first().errors == ["VOLUME"]
    changes = [(r.accepted, r.errors) for r in SB.verdict_changes(spark, out).orderBy("batch_id").collect()]
    assert changes == [(True, []), (False, ["VOLUME"])]


def test_a_new_warning_is_logged(spark, scratch):
    # Made-up bars: the later one lacks its opening price.
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    for minute, price in ((0, 20000.0), (1, None)):
        at = dt.datetime(2025, 1, 6, 10, minute)
        bars_df(spark, [("X", minute + 1, at, price, 20001.0, 19999.0, 20000.0, 5)]).write.mode("append").parquet(landing)
        SB.start_value_checks(SB.read_bar_stream(spark, landing), f"{out}/values", ck).awaitTermination()
    changes = [(r.accepted, r.warnings) for r in SB.verdict_changes(spark, out).orderBy("batch_id").collect()]
    assert changes == [(True, []), (True, ["NULLS"])]


def test_a_warning_about_times_in_the_last_batch_is_logged(spark, scratch):
    # Made-up bars: the second comes an hour after the first, the third at the same time as the second.
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    for line, hour in ((1, 10), (2, 11), (3, 11)):
        at = dt.datetime(2025, 1, 6, hour)
        bars_df(spark, [("X", line, at, 20000.0, 20001.0, 19999.0, 20000.0, 5)]).write.mode("append").parquet(landing)
        SB.start_timing_checks(SB.read_bar_stream(spark, landing), f"{out}/timing", ck).awaitTermination()
    assert [r.warnings for r in SB.timing_changes(spark, out).orderBy("batch_id").collect()] == [["GAPS"], ["DUPLICATES", "GAPS"]]


def test_reading_a_changelog_takes_no_longer_after_many_batches(spark, scratch):
    log, schema, expected = f"{scratch}/log", "key bigint, value bigint", {}
    write = batch_writer(log, ["key"], every=4)
    files = []
    for n in range(19):
        rows = [(n % 3, n), (10 + n % 2, -n)]
        expected |= dict(rows)
        write(spark.createDataFrame(rows, schema).coalesce(1), n)
        now = latest(spark, log, spark.createDataFrame([], schema).schema, ["key"])
        assert {r.key: r.value for r in now.collect()} == expected
        files.append(len(now.inputFiles()))
    assert max(files[8:]) <= max(files[4:8]) <= 4 + 8
    # A replayed batch sees only what came before it.
    earlier = latest(spark, log, now.schema, ["key"], before=2)
    assert {r.key: r.value for r in earlier.collect()} == {0: 0, 10: 0, 1: 1, 11: -1}
