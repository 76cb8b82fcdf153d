"""The trading day so far: each contract's latest day, its sessions and its class against earlier days.

The board is read from the state that the bar streams keep, so late bars correct earlier days and,
with them, the thresholds of the latest one. A contract that its checks reject leaves the board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barstats.operators.common import join_small
from barstats.operators.sessions import session_range_pivot
from barstats.operators.walkforward import walk_forward_classes
from barstats.settings import DEFAULT, Settings
from barstats.streaming.bars import current_days, session_state


def live_board(spark: SparkSession, out: str, settings: Settings = DEFAULT) -> DataFrame:
    """One row per accepted contract, from the streams of ``start_bar_streams`` over ``out``."""
    days = current_days(spark, out, settings)
    latest = days.groupBy("contract").agg(F.max("trade_date").alias("trade_date"))
    sessions = session_state(spark, out, settings)
    now = sessions.groupBy("contract").agg(F.max_by("session", "last_ts").alias("session"))
    ranges = session_range_pivot(join_small(sessions, latest, ["contract", "trade_date"], "left_semi"))
    classes = walk_forward_classes(days, settings).select("contract", "trade_date", "t1", "t2", "day_class")
    board = join_small(days, latest, ["contract", "trade_date"], "left_semi").join(now, "contract")
    return board.join(ranges, ["contract", "trade_date"]).join(classes, ["contract", "trade_date"]).select(
        "contract", "trade_date", "session", F.col("close").alias("last_price"), "day_range", "change", "direction", "volume",
        "asia_range", "europe_range", "ny_range", "t1", "t2", "day_class")
