"""Monthly statistics of classified days, their ranking, trend, extremes and variability.

Classes are not recomputed per month: a month's STRONG days are those of the contract's
whole-history classification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barstats.functions.expr import pct
from barstats.settings import DEFAULT, SESSION_NAMES, Settings


def monthly_stats(classified: DataFrame) -> DataFrame:
    m = classified.withColumn("month_start", F.trunc("trade_date", "month"))
    agg = m.groupBy("contract", "month_start").agg(
        F.avg("day_range").alias("range_mean"),
        F.stddev_samp("day_range").alias("range_std"),
        F.min("day_range").alias("range_min"),
        F.max("day_range").alias("range_max"),
        F.count("day_range").alias("n_days"),
        F.avg("volatility").alias("volatility_mean"),
        F.count_if(F.col("day_class") == "STRONG").alias("strong_days"),
        F.count_if(F.col("is_outlier")).alias("outliers"),
    )
    n = F.when(F.col("n_days") > 0, F.col("n_days"))
    return agg.select(
        "contract", "month_start", "range_mean", "range_std", "range_min", "range_max",
        F.col("n_days").cast("bigint"), "volatility_mean", F.col("strong_days").cast("bigint"),
        F.col("outliers").cast("bigint"), pct("strong_days", n).alias("strong_pct"),
        pct("outliers", n).alias("outlier_pct"),
        F.date_format("month_start", "MMMM").alias("month_name"),
        F.year("month_start").alias("year"),
    )


def monthly_ranking(months: DataFrame) -> DataFrame:
    """Descending rank by mean day range; tied months share their average position, truncated."""
    w = Window.partitionBy("contract").orderBy(F.desc_nulls_last("range_mean"))
    ties = F.count(F.lit(1)).over(Window.partitionBy("contract", "range_mean"))
    rank = F.floor(F.rank().over(w) + (ties - 1) / F.lit(2.0)).cast("int")
    return months.select(
        "contract", "month_start", "year", "month_name", "n_days", "range_mean", "strong_days",
        "strong_pct", "volatility_mean", "outliers",
        F.when(F.col("range_mean").isNotNull(), rank).alias("volatility_rank"),
    )


def _positioned(months: DataFrame) -> DataFrame:
    w = Window.partitionBy("contract").orderBy("month_start")
    ranked = months.where(F.col("range_mean").isNotNull()).withColumn(
        "position", (F.row_number().over(w) - 1).cast("int")
    )
    return ranked


def monthly_trend(months: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Least-squares slope of monthly mean range on month position 0..n-1 (n >= 2)."""
    p = _positioned(months)
    y, x = F.col("range_mean"), F.col("position").cast("double")
    agg = p.groupBy("contract").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x)).alias("slope"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    ).where(F.col("n_months") >= 2)
    t = settings.trend_slope
    return agg.select(
        "contract", F.col("n_months").cast("bigint"), "slope",
        (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"),
        F.when(F.col("slope") > t, "RISING").when(F.col("slope") < -t, "FALLING").otherwise("STABLE").alias("trend"),
        F.abs("slope").alias("magnitude"),
    )


def monthly_extremes(months: DataFrame) -> DataFrame:
    """Widest and narrowest month by mean range; ties go to the earlier month."""
    m = months.where(F.col("range_mean").isNotNull())
    info = F.struct("month_start", "month_name", "range_mean")
    agg = m.groupBy("contract").agg(
        F.min_by(info, F.struct(-F.col("range_mean"), F.col("month_start"))).alias("w"),
        F.min_by(info, F.struct(F.col("range_mean"), F.col("month_start"))).alias("n"),
    )
    return agg.select(
        "contract",
        F.col("w.month_start").alias("widest_month"), F.col("w.month_name").alias("widest_name"),
        F.col("w.range_mean").alias("widest_value"),
        F.col("n.month_start").alias("narrowest_month"), F.col("n.month_name").alias("narrowest_name"),
        F.col("n.range_mean").alias("narrowest_value"),
    )


def monthly_variability(months: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    agg = months.groupBy("contract").agg(
        F.count("range_mean").alias("n_months"),
        F.stddev_samp("range_mean").alias("sd"),
        F.avg("range_mean").alias("mean"),
    )
    cv = pct("sd", F.when(F.col("mean") != 0, F.col("mean")))
    s = settings
    return agg.select(
        "contract", F.col("n_months").cast("bigint"), cv.alias("cv_pct"),
    ).withColumn(
        "variability",
        F.when(F.col("cv_pct") > s.cv_high, "HIGH").when(F.col("cv_pct") > s.cv_moderate, "MODERATE").otherwise("LOW"),
    )


def monthly_evolution(months: DataFrame, trend: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per month: mean and std of range, the fitted trend value and a STRONG-share band."""
    pos = _positioned(months).select("contract", "month_start", "position")
    j = months.join(pos, ["contract", "month_start"], "left").join(
        trend.select("contract", "slope", "intercept"), "contract", "left"
    )
    s = settings
    return j.select(
        "contract", "month_start", "range_mean", "range_std", "position",
        F.when(F.col("range_mean").isNotNull(), F.col("intercept") + F.col("slope") * F.col("position")).alias(
            "fitted"
        ),
        F.when(F.col("strong_pct") >= s.strong_band_high, "HIGH")
        .when(F.col("strong_pct") >= s.strong_band_moderate, "MODERATE")
        .otherwise("LOW")
        .alias("strong_band"),
    )


def monthly_session_shares(sessions: DataFrame) -> DataFrame:
    """Per contract and month, each session's share of the month's total bar range.

    Read from the session roll-up: the sum of bar ranges of one session over the month, as
    a percentage of the sum over all sessions. Null when the month's total is zero or
    unknown. Shows whether activity moves between sessions over time.
    """
    m = sessions.withColumn("month_start", F.trunc("trade_date", "month"))
    agg = m.groupBy("contract", "month_start").agg(
        F.sum("bar_range_sum").alias("total"),
        *[F.sum(F.when(F.col("session") == s, F.col("bar_range_sum"))).alias(s) for s in SESSION_NAMES],
    )
    total = F.when(F.col("total") != 0, F.col("total"))
    return agg.select(
        "contract", "month_start",
        *[F.coalesce(pct(s, total), F.when(total.isNotNull(), F.lit(0.0))).alias(f"{s.lower()}_share")
          for s in SESSION_NAMES],
    )
