"""Streaming ingestion of bars: verdicts, day and session roll-ups kept current.

Rows may arrive in any order, late and repeated, and none is dropped for lateness: there
is no watermark, because a late bar must still update its day. State is one row per
(contract, trade date) or (contract, trade date, session) for the roll-ups, one row per
contract for value checks, and one sorted set of source times per (contract, source date)
for the duplicate and gap checks, so no state ever holds a contract's whole history.

Every stream writes its changes through the exactly-once changelog sink, and restarts
from its checkpoint. The ``current_*`` functions read the latest state as tables; days
and sessions of a contract are published only while its verdict accepts it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from barstats.operators.daily import DAY_COLUMNS, ohlcv_aggregates, with_change
from barstats.operators.enrich import enrich_bars
from barstats.operators.quality import link_days, value_profile, verdicts
from barstats.operators.sessions import SESSION_COLUMNS
from barstats.schemas import ACCEPTANCE, RAW_BARS
from barstats.settings import DEFAULT, Settings
from barstats.streaming.changelog import batch_writer, latest

EPOCH = dt.datetime(1970, 1, 1)

DAY_STATE = StructType(
    [
        StructField("contract", StringType()), StructField("trade_date", DateType()),
        StructField("open", DoubleType()), StructField("high", DoubleType()), StructField("low", DoubleType()),
        StructField("close", DoubleType()), StructField("volume", LongType()),
        StructField("bar_range_sum", DoubleType()), StructField("n_bars", LongType()),
        StructField("volatility", DoubleType()),
    ]
)
SESSION_STATE = StructType(
    [
        StructField("contract", StringType()), StructField("trade_date", DateType()),
        StructField("session", StringType()),
        StructField("open", DoubleType()), StructField("high", DoubleType()), StructField("low", DoubleType()),
        StructField("close", DoubleType()), StructField("volume", LongType()),
        StructField("bar_range_sum", DoubleType()), StructField("n_bars", LongType()),
        StructField("last_ts", TimestampNTZType()),
    ]
)
TIMING_STATE = StructType([StructField("ts_us", ArrayType(LongType())), StructField("counts", ArrayType(LongType()))])
DAY_TIMING = StructType(
    [
        StructField("contract", StringType()), StructField("src_date", DateType()),
        StructField("first_us", LongType()), StructField("last_us", LongType()),
        StructField("dup_rows", LongType()), StructField("dup_times", LongType()),
        StructField("gaps", LongType()), StructField("max_gap", DoubleType()),
    ]
)
TIME_WARNINGS = StructType([StructField("contract", StringType()), StructField("warnings", ArrayType(StringType()))])


def read_bar_stream(spark: SparkSession, landing: str, max_files: int = 1) -> DataFrame:
    """Typed bars landing as Parquet files in a folder, read as a stream."""
    return spark.readStream.schema(RAW_BARS).option("maxFilesPerTrigger", max_files).parquet(landing)


def _start(df: DataFrame, handle, checkpoint: str, available_now: bool):
    w = df.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_daily(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                settings: Settings = DEFAULT):
    """Keep each (contract, trade date) roll-up current; first and last go by source order."""
    days = enrich_bars(stream, settings).groupBy("contract", "trade_date").agg(
        *ohlcv_aggregates(), F.stddev_samp("close").alias("volatility")
    )
    return _start(days, batch_writer(out, ["contract", "trade_date"]), checkpoint, available_now)


def start_sessions(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                   settings: Settings = DEFAULT):
    s = enrich_bars(stream, settings).groupBy("contract", "trade_date", "session").agg(
        *ohlcv_aggregates(), F.max("ts_local").alias("last_ts"))
    return _start(s, batch_writer(out, ["contract", "trade_date", "session"]), checkpoint, available_now)


def start_value_checks(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                       settings: Settings = DEFAULT):
    """Fused per-contract value checks (nulls, bounds, volume, high/low, containment).

    Each batch also writes, to ``<out>_verdicts``, the verdict of every contract whose
    verdict changed in that batch: update mode hands over each touched contract's whole
    current state, so its verdict is known without reading the others. Warnings about times
    are left to ``start_timing_checks``, which logs its own.
    """
    write = batch_writer(out, ["contract"])
    verdict_log = f"{out.rstrip('/')}_verdicts"
    log = batch_writer(verdict_log, ["contract"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        write(batch, batch_id)
        untimed = spark.createDataFrame([], "contract string, dup_rows bigint, n_gaps bigint")
        now = verdicts(batch, untimed, settings).select(*ACCEPTANCE.fieldNames())
        log(_changed(now, latest(spark, verdict_log, ACCEPTANCE, ["contract"], before=batch_id),
                     ["accepted", "errors", "warnings"]), batch_id)
        batch.unpersist()

    return _start(value_profile(stream, settings), handle, checkpoint, available_now)


def _changed(now: DataFrame, before: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``now`` for contracts that ``before`` lacks or has with other values in ``columns``."""
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ["contract", *columns]]
    return now.alias("n").join(before.alias("b"), reduce(and_, same), "left_anti")


def verdict_changes(spark: SparkSession, out: str) -> DataFrame:
    """Every change of acceptance, errors or warnings about values, with the batch that found it.

    Changes in the warnings about times are in ``timing_changes``.
    """
    return spark.read.schema(StructType(list(ACCEPTANCE.fields) + [StructField("batch_id", LongType())])).parquet(
        f"{out.rstrip('/')}/values_verdicts"
    )


def timing_changes(spark: SparkSession, out: str) -> DataFrame:
    """Every change in a contract's warnings about repeated times and gaps, with the batch that found it."""
    return spark.read.schema(StructType([*TIME_WARNINGS.fields, StructField("batch_id", LongType())])).parquet(
        f"{out.rstrip('/')}/timing_warnings"
    )


def _timing_update(gap_minutes: float):
    def update(key, batches, state):
        contract, src_date = key
        if state.exists:
            ts_us, counts = state.get
            seen = pd.Series(np.asarray(counts, dtype="int64"), index=np.asarray(ts_us, dtype="int64"))
        else:
            seen = pd.Series(dtype="int64")
        for pdf in batches:
            seen = seen.add(pdf["ts_us"].value_counts(), fill_value=0).astype("int64")
        seen = seen.sort_index()
        ts = seen.index.to_numpy(dtype="int64")
        cnt = seen.to_numpy(dtype="int64")
        steps = np.diff(ts) / 60_000_000.0
        big = steps[steps > gap_minutes]
        state.update((ts.tolist(), cnt.tolist()))
        yield pd.DataFrame(
            {
                "contract": [contract], "src_date": [src_date],
                "first_us": [int(ts[0])], "last_us": [int(ts[-1])],
                "dup_rows": [int(cnt[cnt > 1].sum())], "dup_times": [int((cnt > 1).sum())],
                "gaps": [int(big.size)], "max_gap": [float(big.max()) if big.size else None],
            }
        )

    return update


def start_timing_checks(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                        settings: Settings = DEFAULT):
    """Repeated source times and gaps, as sorted distinct times per (contract, source date).

    Each batch also writes, to ``<out>_warnings``, the warnings of every contract for which they changed.
    """
    timed = stream.where(F.col("ts_local").isNotNull()).select(
        "contract",
        F.to_date("ts_local").alias("src_date"),
        F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("ts_local")).alias("ts_us"),
    )
    days = timed.groupBy("contract", "src_date").applyInPandasWithState(
        _timing_update(float(settings.gap_minutes)), DAY_TIMING, TIMING_STATE, "update",
        GroupStateTimeout.NoTimeout,
    )
    write = batch_writer(out, ["contract", "src_date"])
    warning_log = f"{out.rstrip('/')}_warnings"
    log = batch_writer(warning_log, ["contract"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write(batch, batch_id)
        touched = spark.read.schema(DAY_TIMING).parquet(f"{out.rstrip('/')}/batch_id={batch_id}").select("contract")
        timing = _timing(spark, out, settings, touched.distinct(), before=batch_id + 1)
        found = F.array(F.when(F.col("dup_rows") > 0, "DUPLICATES"), F.when(F.col("n_gaps") > 0, "GAPS"))
        now = timing.select("contract", F.array_compact(found).alias("warnings"))
        before = latest(spark, warning_log, TIME_WARNINGS, ["contract"], before=batch_id)
        # A contract's warnings only grow, so one without any has no change to log.
        log(_changed(now.where(F.size("warnings") > 0), before, ["warnings"]), batch_id)

    return _start(days, handle, checkpoint, available_now)


def start_bar_streams(spark: SparkSession, landing: str, out: str, checkpoint: str, available_now: bool = True,
                      max_files: int = 1, settings: Settings = DEFAULT) -> list:
    """Start the four bar streams over one landing folder; returns the running queries."""
    starts = {
        "days": start_daily, "sessions": start_sessions, "values": start_value_checks,
        "timing": start_timing_checks,
    }
    return [
        fn(read_bar_stream(spark, landing, max_files), f"{out}/{name}", f"{checkpoint}/{name}", available_now,
           settings)
        for name, fn in starts.items()
    ]


def _timing(spark: SparkSession, timing_out: str, settings: Settings, contracts: DataFrame | None = None,
            before: int | None = None) -> DataFrame:
    days = latest(spark, timing_out, DAY_TIMING, ["contract", "src_date"], before)
    if contracts is not None:
        days = days.join(contracts, "contract", "left_semi")
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    days = days.select(
        "contract", "src_date",
        F.timestamp_add("MICROSECOND", F.col("first_us"), epoch).alias("first_ts"),
        F.timestamp_add("MICROSECOND", F.col("last_us"), epoch).alias("last_ts"),
        "dup_rows", "dup_times", "gaps", "max_gap",
    )
    return link_days(days, settings)


def current_verdicts(spark: SparkSession, out: str, settings: Settings = DEFAULT) -> DataFrame:
    values = spark.read.parquet(f"{out}/values")
    profile = latest(spark, f"{out}/values", StructType([f for f in values.schema.fields if f.name != "batch_id"]),
                     ["contract"])
    return verdicts(profile, _timing(spark, f"{out}/timing", settings), settings)


def _accepted(spark: SparkSession, out: str, settings: Settings) -> DataFrame:
    return current_verdicts(spark, out, settings).where(F.col("accepted")).select("contract")


def current_days(spark: SparkSession, out: str, settings: Settings = DEFAULT) -> DataFrame:
    state = latest(spark, f"{out}/days", DAY_STATE, ["contract", "trade_date"])
    days = with_change(state, "day_range").withColumn("weekday", F.date_format("trade_date", "EEEE"))
    return days.join(_accepted(spark, out, settings), "contract", "left_semi").select(*DAY_COLUMNS)


def current_sessions(spark: SparkSession, out: str, settings: Settings = DEFAULT) -> DataFrame:
    return session_state(spark, out, settings).select(*SESSION_COLUMNS)


def session_state(spark: SparkSession, out: str, settings: Settings) -> DataFrame:
    state = latest(spark, f"{out}/sessions", SESSION_STATE, ["contract", "trade_date", "session"])
    s = with_change(state, "session_range")
    return s.join(_accepted(spark, out, settings), "contract", "left_semi")
