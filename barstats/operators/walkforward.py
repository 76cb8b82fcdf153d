"""Out-of-sample views: classes from earlier days only, and a day-by-day forecast replay.

Both use growing window frames ordered by date within a contract (one row per day), so
appending later days never changes earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barstats.functions.expr import pct, rnd
from barstats.operators.daily import class_of
from barstats.settings import DAY_CLASSES, DEFAULT, WEEKDAYS, Settings


def walk_forward_classes(days: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Classify each day against the terciles of strictly earlier days of its contract."""
    prior = Window.partitionBy("contract").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    x = F.col("day_range")
    d = days.select(
        "contract", "trade_date", "day_range",
        F.count(x).over(prior).alias("n_prior"),
        F.percentile(x, F.array(F.lit(settings.class_low), F.lit(settings.class_high))).over(prior).alias("t"),
    )
    enough = F.col("n_prior") >= settings.walk_forward_min_days
    t1, t2 = F.when(enough, F.col("t")[0]), F.when(enough, F.col("t")[1])
    return d.select(
        "contract", "trade_date", F.col("n_prior").cast("bigint"), t1.alias("t1"), t2.alias("t2"),
        "day_range", F.when(enough, class_of(x, F.col("t")[0], F.col("t")[1])).alias("day_class"),
    )


def forecast_backtest(walk: DataFrame) -> DataFrame:
    """Replay the weekday forecast with earlier same-weekday days only and score it.

    The forecast for a day is the class with the highest rounded share among earlier days
    of the same weekday (ties STRONG, INTERMEDIATE, SIDEWAYS; STRONG when there are none).
    """
    d = walk.where(F.col("day_class").isNotNull()).withColumn("weekday", F.date_format("trade_date", "EEEE"))
    d = d.where(F.col("weekday").isin(list(WEEKDAYS)))
    prior = Window.partitionBy("contract", "weekday").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n = F.count(F.lit(1)).over(prior)
    shares = [
        F.coalesce(rnd(pct(F.sum(F.when(F.col("day_class") == c, 1).otherwise(0)).over(prior),
                           F.when(n > 0, n)), 1), F.lit(0.0)).alias(c)
        for c in DAY_CLASSES
    ]
    s = d.select("contract", "day_class", *shares)
    best = F.greatest(*[F.col(c) for c in DAY_CLASSES])
    predicted = F.when(F.col("STRONG") == best, "STRONG").when(F.col("INTERMEDIATE") == best, "INTERMEDIATE").otherwise(
        "SIDEWAYS"
    )
    scored = s.select("contract", (predicted == F.col("day_class")).alias("hit"))
    agg = scored.groupBy("contract").agg(F.count(F.lit(1)).alias("n_forecasts"), F.count_if("hit").alias("hits"))
    return agg.select("contract", F.col("n_forecasts").cast("bigint"), F.col("hits").cast("bigint"),
                      pct("hits", "n_forecasts").alias("hit_rate"))


def rule_book_backtest(walk: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Replay the weekday and streak rules day by day from earlier days only, and score them.

    Classes are the walk-forward ones, so nothing looks ahead. On each day with a class:
    the weekday rule fires when, among earlier days of the same weekday (Monday to Friday),
    the rounded STRONG share is at least the weekday cut-off (predicting STRONG), or else
    the SIDEWAYS share is (predicting SIDEWAYS); a streak rule fires when the two previous
    classified days are both SIDEWAYS (or both STRONG) and, among earlier occurrences of
    that pattern, at least the minimum number exist and the rounded share of the outcome
    reaches the streak cut-off. One row per contract, kind and prediction that fired at
    least once: n_fired, hits, and the unrounded hit rate.
    """
    s = settings
    d = walk.where(F.col("day_class").isNotNull()).withColumn("weekday", F.date_format("trade_date", "EEEE"))
    by_weekday = Window.partitionBy("contract", "weekday").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_wk = F.count(F.lit(1)).over(by_weekday)

    def share(cls: str) -> F.Column:
        hits = F.sum(F.when(F.col("day_class") == cls, 1).otherwise(0)).over(by_weekday)
        return F.coalesce(rnd(pct(hits, F.when(n_wk > 0, n_wk)), 1), F.lit(0.0))

    days = Window.partitionBy("contract").orderBy("trade_date")
    d = d.select(
        "contract", "trade_date", "weekday", "day_class",
        share("STRONG").alias("wk_strong"), share("SIDEWAYS").alias("wk_sideways"),
        F.lag("day_class", 1).over(days).alias("p1"), F.lag("day_class", 2).over(days).alias("p2"),
    )
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    streak_cols = []
    for name, prior, outcome in (("AFTER_2_SIDEWAYS", "SIDEWAYS", "STRONG"), ("AFTER_2_STRONG", "STRONG", "SIDEWAYS")):
        occurs = (F.col("p1") == prior) & (F.col("p2") == prior)
        n = F.sum(F.when(occurs, 1).otherwise(0)).over(earlier)
        hits = F.sum(F.when(occurs & (F.col("day_class") == outcome), 1).otherwise(0)).over(earlier)
        fires = occurs & (n >= s.streak_min_cases) & (rnd(pct(hits, F.when(n > 0, n)), 1) >= s.streak_rule_min)
        streak_cols.append(F.when(F.coalesce(fires, F.lit(False)), F.lit(outcome)).alias(f"s_{name}"))
    d = d.select("*", *streak_cols)
    weekday_pred = F.when(F.col("wk_strong") >= s.weekday_rule_min, "STRONG").when(
        F.col("wk_sideways") >= s.weekday_rule_min, "SIDEWAYS"
    )
    fired = d.select(
        "contract", "day_class",
        F.explode(F.array(
            F.struct(F.lit("WEEKDAY").alias("kind"),
                     F.when(F.col("weekday").isin(list(WEEKDAYS)), weekday_pred).alias("prediction")),
            F.struct(F.lit("STREAK").alias("kind"), F.col("s_AFTER_2_SIDEWAYS").alias("prediction")),
            F.struct(F.lit("STREAK").alias("kind"), F.col("s_AFTER_2_STRONG").alias("prediction")),
        )).alias("r"),
    ).select("contract", "day_class", "r.kind", "r.prediction").where(F.col("prediction").isNotNull())
    agg = fired.groupBy("contract", "kind", "prediction").agg(
        F.count(F.lit(1)).alias("n_fired"), F.count_if(F.col("prediction") == F.col("day_class")).alias("hits")
    )
    return agg.select("contract", "kind", "prediction", F.col("n_fired").cast("bigint"),
                      F.col("hits").cast("bigint"), pct("hits", "n_fired").alias("hit_rate"))
