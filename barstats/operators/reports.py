"""The tables behind the report views: matrices, histograms, markers, summaries, insights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barstats.functions.expr import ordinal, pct, percentile_at
from barstats.operators.daily import per_weekday, weekday_class_counts_wide, weekday_class_table
from barstats.operators.sessions import dominant_session, dominant_session_share
from barstats.settings import DAY_CLASSES, DEFAULT, SESSION_NAMES, WEEKDAYS, Settings


def _mean_bar_range(session: str):
    def build(on_day: F.Column) -> F.Column:
        held = on_day & (F.col("session") == session)
        return F.try_divide(F.sum(F.when(held, F.col("bar_range_sum"))),
                            F.sum(F.when(held, F.col("n_ranges"))).cast("double"))

    return build


def weekday_session_matrix(sessions: DataFrame) -> DataFrame:
    """Mean bar range by weekday (Monday to Friday) and session, per contract.

    Read from the session roll-up (sum and count of bar ranges per session) rather than
    from bars, as one aggregate per contract.
    """
    s = sessions.withColumn("weekday", F.date_format("trade_date", "EEEE"))
    m = per_weekday(s, {n.lower(): _mean_bar_range(n) for n in SESSION_NAMES})
    return m.select("contract", "weekday", "asia", "europe", "ny")


def range_histogram(classified: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Counts of day ranges in equal-width bins from each contract's minimum to maximum."""
    n = settings.histogram_bins
    wc = Window.partitionBy("contract")
    j = classified.where(F.col("day_range").isNotNull()).select(
        "contract", "day_range", F.min("day_range").over(wc).alias("lo"), F.max("day_range").over(wc).alias("hi")
    )
    width = F.col("hi") - F.col("lo")
    bin_ = F.when(
        width > 0, F.least(F.floor(F.lit(float(n)) * (F.col("day_range") - F.col("lo")) / width) + 1, F.lit(n))
    ).otherwise(F.lit(1)).cast("int")
    agg = j.groupBy("contract", bin_.alias("bin"), "lo", "hi").agg(F.count(F.lit(1)).alias("n_days"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(n))
    return agg.select(
        "contract", "bin",
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        (F.col("lo") + F.col("bin") * w).alias("upper"),
        "n_days",
    )


def range_markers(classified: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    lo, hi = settings.marker_fractions
    agg = classified.where(F.col("day_range").isNotNull()).groupBy("contract").agg(
        percentile_at("day_range", [lo, hi]).alias("q"), F.avg("day_range").alias("mean")
    )
    return agg.select("contract", F.col("q")[0].alias("q33"), F.col("q")[1].alias("q67"), "mean")


def class_timeline(classified: DataFrame, classes=None) -> DataFrame:
    chosen = list(classes) if classes is not None else list(DAY_CLASSES)
    return (
        classified.where(F.col("day_class").isin(chosen))
        .select("contract", "trade_date", "weekday", "day_class", "day_range", "change_pct", "direction",
                "volatility", "is_outlier")
        .orderBy("contract", "trade_date")
    )


def weekday_class_counts(classified: DataFrame) -> DataFrame:
    """Long-form weekday-by-class counts for the classes each contract has at least once."""
    wide = weekday_class_counts_wide(classified)
    present = classified.select("contract", "day_class").distinct()
    long = wide.select(
        "contract", "weekday",
        F.explode(F.array(*[F.struct(F.lit(c).alias("day_class"), F.col(c.lower()).alias("n_days"))
                            for c in DAY_CLASSES])).alias("x"),
    ).select("contract", "weekday", "x.day_class", "x.n_days")
    return long.join(present, ["contract", "day_class"], "left_semi").select(
        "contract", "weekday", "day_class", "n_days"
    )


def executive_summary(classified: DataFrame) -> DataFrame:
    agg = classified.groupBy("contract").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("day_class") == "STRONG").alias("strong_days"),
        F.count_if(F.col("day_class") == "INTERMEDIATE").alias("intermediate_days"),
        F.count_if(F.col("day_class") == "SIDEWAYS").alias("sideways_days"),
        F.count_if(F.col("is_outlier")).alias("outliers"),
        F.avg("day_range").alias("range_mean"),
        F.max("day_range").alias("range_max"),
    )
    return agg.select(
        "contract", "first_date", "last_date", F.col("n_days").cast("bigint"),
        F.col("strong_days").cast("bigint"), F.col("intermediate_days").cast("bigint"),
        F.col("sideways_days").cast("bigint"),
        pct("strong_days", "n_days").alias("strong_pct"),
        pct("intermediate_days", "n_days").alias("intermediate_pct"),
        pct("sideways_days", "n_days").alias("sideways_pct"),
        F.col("outliers").cast("bigint"), pct("outliers", "n_days").alias("outlier_pct"),
        "range_mean", "range_max",
    )


def best_weekday(weekday_table: DataFrame) -> DataFrame:
    """(contract, b): the weekday with the largest share ``p`` of STRONG days; ties go to the earlier one."""
    return weekday_table.where(F.col("total") > 0).select(
        "contract", "weekday", (F.col("strong") / F.col("total") * F.lit(100.0)).alias("p"),
        ordinal("weekday", WEEKDAYS).alias("o"),
    ).groupBy("contract").agg(F.min_by(F.struct("weekday", "p"), F.struct(-F.col("p"), F.col("o"))).alias("b"))


def top_session(dominant_share: DataFrame) -> DataFrame:
    """(contract, s): the session that dominates most days, with its share ``pct``."""
    return dominant_share.groupBy("contract").agg(
        F.min_by(F.struct("session", "pct"),
                 F.struct(-F.col("n_days"), ordinal("session", SESSION_NAMES))).alias("s")
    )


def contract_report(classified: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per contract: its span and classes of days, best weekday, top session and latest class."""
    latest = classified.groupBy("contract").agg(F.max_by("day_class", "trade_date").alias("latest_class"))
    return (
        executive_summary(classified)
        .join(best_weekday(weekday_class_table(classified)), "contract", "left")
        .join(top_session(dominant_session_share(dominant_session(sessions))), "contract", "left")
        .join(latest, "contract")
        .select("contract", "first_date", "last_date", "n_days", "strong_days", "intermediate_days", "sideways_days", "outliers",
                "range_mean", "range_max", F.col("b.weekday").alias("best_weekday"), F.col("s.session").alias("top_session"), "latest_class")
    )


def key_insights(weekday_table: DataFrame, dominant_share: DataFrame, correlations: DataFrame,
                 day_correlations: DataFrame) -> DataFrame:
    """Best weekday for STRONG days, most often dominant session, strongest correlation."""
    wk, ses = best_weekday(weekday_table), top_session(dominant_share)
    pair_order = [f"{a}-{b}" for a, b in (("ASIA", "EUROPE"), ("EUROPE", "NY"), ("ASIA", "NY"))]
    day_order = [f"{s}-DAY" for s in SESSION_NAMES]
    labels = pair_order + day_order
    corr = correlations.select("contract", F.concat_ws("-", "source", "target").alias("label"), "r").unionByName(
        day_correlations.select("contract", F.concat(F.col("session"), F.lit("-DAY")).alias("label"), "r")
    ).where(F.col("r").isNotNull())
    top = corr.groupBy("contract").agg(
        F.min_by(F.struct("label", "r"), F.struct(-F.abs("r"), ordinal("label", labels))).alias("c")
    )
    contracts = weekday_table.select("contract").distinct()
    out = contracts.join(wk, "contract", "left").join(ses, "contract", "left").join(top, "contract", "left")
    return out.select(
        "contract", F.col("b.weekday").alias("best_weekday"), F.col("b.p").alias("best_weekday_pct"),
        F.col("s.session").alias("top_session"), F.col("s.pct").alias("top_session_pct"),
        F.col("c.label").alias("top_corr"), F.col("c.r").alias("top_corr_r"),
    )
