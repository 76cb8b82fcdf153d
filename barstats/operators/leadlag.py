"""Which contract of a pair moves first: correlation of hourly moves at shifted hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barstats.functions.expr import pearson


def hourly_moves(bars: DataFrame) -> DataFrame:
    """(contract, hour, move): the change of the last close from one clock hour to the next.

    ``hour`` counts clock hours of the source time. Hours without a close, and those after one, have
    no move.
    """
    hour = F.unix_date(F.to_date("ts_local")) * 24 + F.hour("ts_local")
    closes = bars.where(F.col("close").isNotNull()).groupBy("contract", hour.alias("hour")).agg(
        F.max(F.struct("ts_local", "line_no", "close"))["close"].alias("close"))
    by_hour = Window.partitionBy("contract").orderBy("hour")
    before = F.when(F.lag("hour").over(by_hour) == F.col("hour") - 1, F.lag("close").over(by_hour))
    return closes.select("contract", "hour", (F.col("close") - before).alias("move")).where(F.col("move").isNotNull())


def pair_lead_lag(moves: DataFrame, pairs: DataFrame, most: int = 3) -> DataFrame:
    """For each pair and lag, the correlation of a's moves with b's so many hours later.

    A positive lag means that a leads. ``n`` counts the hours at which both moved; lags without
    any have no row, nor do pairs with an unknown contract. ``r`` is null where either side is constant.
    """
    lags = F.explode(F.sequence(F.lit(-most), F.lit(most))).alias("lag")
    a = moves.select(F.col("contract").alias("contract_a"), F.col("hour").alias("hour_a"), F.col("move").alias("move_a"))
    b = moves.select(F.col("contract").alias("contract_b"), F.col("hour").alias("hour_b"), F.col("move").alias("move_b"))
    shifted = pairs.join(a, "contract_a").select("*", lags).withColumn("hour_b", F.col("hour_a") + F.col("lag"))
    return shifted.join(b, ["contract_b", "hour_b"]).groupBy("pair_id", "contract_a", "contract_b", "lag").agg(
        F.count("*").alias("n"), pearson("move_a", "move_b").alias("r"))
