"""Session roll-up (ASIA, EUROPE, NY per New York date) and the session analyses.

A date's ASIA session joins its 00:00-03:59 and 19:00-23:59 bars: the trade date is the
New York calendar date, and the session is a clock-time label, not a gap-based window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barstats.functions.expr import ordinal, pct, pearson, percentile_at, rnd
from barstats.operators.daily import ohlcv_aggregates, with_change
from barstats.settings import SESSION_NAMES

SESSION_COLUMNS = [
    "contract", "trade_date", "session", "open", "high", "low", "close", "volume",
    "bar_range_sum", "n_bars", "session_range", "change", "change_pct", "direction",
]

PAIRS = (("ASIA", "EUROPE"), ("EUROPE", "NY"), ("ASIA", "NY"))


def session_rollup(bars: DataFrame) -> DataFrame:
    """Session roll-up that also keeps ``n_ranges``, the count of non-null bar ranges."""
    return finished_sessions(bars.groupBy("contract", "trade_date", "session").agg(
        *ohlcv_aggregates(), F.count("bar_range").alias("n_ranges")
    ))


def finished_sessions(sessions: DataFrame) -> DataFrame:
    """Session rows with their range and change."""
    return with_change(sessions, "session_range").select(*SESSION_COLUMNS, "n_ranges")


def days_and_sessions(bars: DataFrame) -> DataFrame:
    """Both roll-ups from one pass over the bars; ``whole_day`` is 1 on day rows, else 0."""
    day = [F.col("contract"), F.col("trade_date")]
    return bars.groupingSets([day, [*day, F.col("session")]], *day, F.col("session")).agg(
        F.grouping("session").alias("whole_day"), *ohlcv_aggregates(),
        F.stddev_samp("close").alias("volatility"), F.count("bar_range").alias("n_ranges"))


def session_ohlcv(bars: DataFrame) -> DataFrame:
    return session_rollup(bars).select(*SESSION_COLUMNS)


def session_range_share(sessions: DataFrame) -> DataFrame:
    """Session range as a share of the day range (greatest high less least low of the day)."""
    w = Window.partitionBy("contract", "trade_date")
    day_range = F.max("high").over(w) - F.min("low").over(w)
    out = sessions.select("contract", "trade_date", "session", "session_range", day_range.alias("day_range"))
    return out.withColumn(
        "share", pct("session_range", F.when(F.col("day_range") != 0, F.col("day_range")))
    )


def session_distribution(shares: DataFrame, sessions: DataFrame) -> DataFrame:
    j = shares.join(
        sessions.select("contract", "trade_date", "session", "volume", "n_bars"),
        ["contract", "trade_date", "session"],
    )
    agg = j.groupBy("contract", "session").agg(
        F.avg("session_range").alias("range_mean"),
        F.stddev_samp("session_range").alias("range_std"),
        F.min("session_range").alias("range_min"),
        F.max("session_range").alias("range_max"),
        F.avg("share").alias("share_mean"),
        F.stddev_samp("share").alias("share_std"),
        F.avg("volume").alias("volume_mean"),
        F.avg("n_bars").alias("bars_mean"),
    )
    cols = ["range_mean", "range_std", "range_min", "range_max", "share_mean", "share_std",
            "volume_mean", "bars_mean"]
    return agg.select("contract", "session", *[rnd(c, 2).alias(c) for c in cols])


def dominant_session(sessions: DataFrame) -> DataFrame:
    """The widest session of each day; ties go to ASIA, then EUROPE, then NY."""
    w = Window.partitionBy("contract", "trade_date").orderBy(
        F.desc("session_range"), ordinal("session", SESSION_NAMES)
    )
    return (
        sessions.where(F.col("session_range").isNotNull())
        .withColumn("rk", F.row_number().over(w))
        .where(F.col("rk") == 1)
        .select("contract", "trade_date", "session", "session_range")
    )


def dominant_session_share(dominant: DataFrame) -> DataFrame:
    per = dominant.groupBy("contract", "session").agg(F.count(F.lit(1)).alias("n_days"))
    total = F.sum("n_days").over(Window.partitionBy("contract"))
    return per.select("contract", "session", "n_days", rnd(pct("n_days", total), 1).alias("pct"))


def session_range_by_class(sessions: DataFrame, classified: DataFrame) -> DataFrame:
    j = sessions.join(classified.select("contract", "trade_date", "day_class"),
                      ["contract", "trade_date"], "left")
    agg = j.groupBy("contract", "day_class", "session").agg(
        F.avg("session_range").alias("range_mean"),
        F.stddev_samp("session_range").alias("range_std"),
        F.count(F.lit(1)).alias("n_sessions"),
        F.avg("volume").alias("volume_mean"),
    )
    return agg.select(
        "contract", "day_class", "session", rnd("range_mean", 2).alias("range_mean"),
        rnd("range_std", 2).alias("range_std"), "n_sessions", rnd("volume_mean", 2).alias("volume_mean"),
    )


def session_pivot(sessions: DataFrame, value: str, suffix: str) -> DataFrame:
    """One row per contract and date, one column per session; pivot values are fixed."""
    return (
        sessions.groupBy("contract", "trade_date")
        .pivot("session", list(SESSION_NAMES))
        .agg(F.max(value))
        .select(
            "contract", "trade_date",
            *[F.col(s).alias(f"{s.lower()}{suffix}") for s in SESSION_NAMES],
        )
    )


def session_range_pivot(sessions: DataFrame) -> DataFrame:
    return session_pivot(sessions, "session_range", "_range")


def strength_label(r: F.Column) -> F.Column:
    a = F.abs(r)
    return F.when(a > 0.7, "STRONG").when(a > 0.4, "MODERATE").when(a > 0.2, "WEAK").otherwise("NONE")


def sign_label(r: F.Column) -> F.Column:
    return F.when(r > 0, "POSITIVE").otherwise("NEGATIVE")


def session_correlations(pivot: DataFrame, sessions: DataFrame) -> DataFrame:
    """Pearson r of same-date ranges for each session pair, with strength and sign.

    Pairs where either session never occurs in the contract have no row.
    """
    aggs = []
    for a, b in PAIRS:
        x, y = F.col(f"{a.lower()}_range"), F.col(f"{b.lower()}_range")
        aggs += [
            pearson(x, y).alias(f"r_{a}_{b}"),
            F.count_if(x.isNotNull() & y.isNotNull()).alias(f"n_{a}_{b}"),
        ]
    per = pivot.groupBy("contract").agg(*aggs)
    stacked = per.select(
        "contract",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("source"), F.lit(b).alias("target"),
                        F.col(f"r_{a}_{b}").alias("r"), F.col(f"n_{a}_{b}").alias("n_pairs"),
                    )
                    for a, b in PAIRS
                ]
            )
        ).alias("x"),
    ).select("contract", "x.*")
    present = sessions.select("contract", "session").distinct()
    out = (
        stacked.join(present.withColumnRenamed("session", "source"), ["contract", "source"], "left_semi")
        .join(present.withColumnRenamed("session", "target"), ["contract", "target"], "left_semi")
    )
    r = rnd("r", 3)
    return out.select(
        "contract", "source", "target", r.alias("r"), strength_label(r).alias("strength"),
        sign_label(r).alias("sign"), F.col("n_pairs").cast("bigint").alias("n_pairs"),
    )


def session_day_correlations(shares: DataFrame) -> DataFrame:
    agg = shares.groupBy("contract", "session").agg(
        pearson("session_range", "day_range").alias("r"),
        F.count_if(F.col("session_range").isNotNull() & F.col("day_range").isNotNull()).alias("n_pairs"),
    )
    r = rnd("r", 3)
    return agg.select(
        "contract", "session", r.alias("r"), strength_label(r).alias("strength"),
        sign_label(r).alias("sign"), F.col("n_pairs").cast("bigint").alias("n_pairs"),
    )


def session_open_gaps(sessions: DataFrame) -> DataFrame:
    """Open-to-open gaps, EUROPE less ASIA and NY less EUROPE, per contract."""
    opens = session_pivot(sessions, "open", "_open")
    gaps = opens.select(
        "contract",
        F.explode(
            F.array(
                F.struct(F.lit("EUROPE_ASIA").alias("gap"), (F.col("europe_open") - F.col("asia_open")).alias("v")),
                F.struct(F.lit("NY_EUROPE").alias("gap"), (F.col("ny_open") - F.col("europe_open")).alias("v")),
            )
        ).alias("x"),
    ).select("contract", "x.gap", "x.v").where(F.col("v").isNotNull())
    agg = gaps.groupBy("contract", "gap").agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        percentile_at("v", [0.25, 0.5, 0.75]).alias("q"),
        F.max("v").alias("max"),
    )
    return agg.select(
        "contract", "gap", "n", "mean", "std", "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max",
    )


def session_regression(pivot: DataFrame) -> DataFrame:
    """Least-squares lines of EUROPE on ASIA and NY on EUROPE over complete pairs."""
    parts = []
    for xs, ys in (("ASIA", "EUROPE"), ("EUROPE", "NY")):
        x, y = F.col(f"{xs.lower()}_range"), F.col(f"{ys.lower()}_range")
        both = pivot.where(x.isNotNull() & y.isNotNull())
        agg = both.groupBy("contract").agg(
            F.count(F.lit(1)).alias("n"),
            F.try_divide(F.regr_sxy(y, x), F.when(F.regr_sxx(y, x) != 0, F.regr_sxx(y, x))).alias("slope"),
            F.avg(x).alias("mx"),
            F.avg(y).alias("my"),
            pearson(x, y).alias("r"),
            F.min(x).alias("x_min"),
            F.max(x).alias("x_max"),
        )
        parts.append(
            agg.select(
                "contract", F.lit(xs).alias("x_session"), F.lit(ys).alias("y_session"), "n", "slope",
                (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"), "r", "x_min", "x_max",
            )
        )
    out = parts[0].unionByName(parts[1])
    return out.select(
        "contract", "x_session", "y_session", "n", "slope", "intercept", "r", "x_min", "x_max",
        (F.col("intercept") + F.col("slope") * F.col("x_min")).alias("y_at_min"),
        (F.col("intercept") + F.col("slope") * F.col("x_max")).alias("y_at_max"),
    )
