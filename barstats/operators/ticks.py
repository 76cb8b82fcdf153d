"""Analyses in ticks, the smallest price steps: volume at each price level and jumps between bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barstats.functions.expr import pct
from barstats.operators.common import join_small


def latest_tick_sizes(entries: DataFrame) -> DataFrame:
    """(contract, tick_size): the last usable entry of each contract, names compared exactly."""
    return entries.where(F.col("tick_size") > 0).groupBy("contract").agg(F.max_by("tick_size", "entry_id").alias("tick_size"))


def level_of(price: str) -> F.Column:
    """The whole number of ticks nearest to a price."""
    return F.floor(F.col(price) / F.col("tick_size") + 0.5)


def volume_profile(bars: DataFrame, tick_sizes: DataFrame) -> DataFrame:
    """Volume and bars at each price level, a bar's volume spread evenly from its low to its high.

    A bar adds its share where it begins and takes it away above its high; running sums over the
    levels give the rest, so a wide bar costs two rows. Shares are decimals, since sums of floating
    point numbers would leave traces of shares taken away again. Bars without low, high or volume
    count nowhere, and neither do contracts without a tick size.
    """
    used = join_small(bars.where(F.col("low").isNotNull() & F.col("high").isNotNull() & (F.col("volume") != 0)),
                      latest_tick_sizes(tick_sizes), "contract")
    spread = used.select("contract", level_of("low").alias("first"), (level_of("high") + 1).alias("end"), "volume", "tick_size")
    share = F.col("volume").cast("decimal(20,6)") / (F.col("end") - F.col("first")).cast("decimal(10,0)")
    events = spread.select("contract", "tick_size", F.inline(F.array(
        F.struct(F.col("first").alias("level"), share.alias("change"), F.lit(1).alias("bars")),
        F.struct(F.col("end").alias("level"), (-share).alias("change"), F.lit(-1).alias("bars")))))
    steps = events.groupBy("contract", "tick_size", "level").agg(F.sum("change").alias("change"), F.sum("bars").alias("bars"))
    upward = Window.partitionBy("contract").orderBy("level")
    so_far = upward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = steps.select(
        "contract", "tick_size", "level", F.lead("level").over(upward).alias("next"),
        F.sum("change").over(so_far).cast("double").alias("volume"), F.sum("bars").over(so_far).alias("n_bars")).where("n_bars > 0")
    levels = stretches.withColumn("level", F.explode(F.sequence("level", F.col("next") - 1)))
    return levels.select("contract", "level", (F.col("level") * F.col("tick_size")).alias("price"), "volume", "n_bars")


def price_gaps(bars: DataFrame, tick_sizes: DataFrame) -> DataFrame:
    """How often price steps by how many ticks from one bar's close to the next bar's open, by session.

    Bars with the same time count as one: the last line, then the greatest close and open. Bars are
    ordered within a day; the step from each day to the next comes from a table of days.
    """
    timed = join_small(bars, latest_tick_sizes(tick_sizes), "contract").groupBy("contract", "ts_local").agg(
        F.max(F.struct("line_no", "close", "open", "session", "tick_size")).alias("bar"))
    bar = timed.select("contract", "ts_local", F.to_date("ts_local").alias("day"), "bar.open", "bar.close", "bar.session", "bar.tick_size")
    in_day = Window.partitionBy("contract", "day").orderBy("ts_local")
    inner = bar.withColumn("before", F.lag("close").over(in_day)).withColumn("place", F.row_number().over(in_day))
    days = inner.groupBy("contract", "day").agg(
        F.max(F.when(F.col("place") == 1, F.struct("open", "session", "tick_size"))).alias("first"),
        F.max_by("close", "ts_local").alias("close"))
    by_day = Window.partitionBy("contract").orderBy("day")
    across = days.select("contract", "first.*", F.lag("close").over(by_day).alias("before"))
    steps = inner.where("place > 1").select("contract", "open", "session", "tick_size", "before").unionByName(across)
    ticks = F.floor((F.col("open") - F.col("before")) / F.col("tick_size") + 0.5)
    counts = steps.select("contract", "session", ticks.alias("ticks")).where(F.col("ticks").isNotNull()).groupBy(
        "contract", "session", "ticks").agg(F.count("*").alias("n_steps"))
    return counts.withColumn("pct", pct("n_steps", F.sum("n_steps").over(Window.partitionBy("contract", "session"))))
