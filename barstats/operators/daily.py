"""Daily roll-up, day classes, streaks and the tables derived from classified days.

Only ``daily_ohlcv`` and ``bar_range_by_class_session`` read bars; the rest read at most a
few rows per contract and day. Windows over days are partitioned by contract and hold one
row per trading day, so even a decades-long contract fits one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barstats.functions.expr import (
    bar_order,
    direction,
    first_value,
    last_value,
    pct,
    percentile_at,
    rnd,
    weekday_name,
)
from barstats.settings import DAY_CLASSES, DEFAULT, WEEKDAYS, Settings

DAY_COLUMNS = [
    "contract", "trade_date", "open", "high", "low", "close", "volume", "bar_range_sum",
    "n_bars", "day_range", "change", "change_pct", "direction", "volatility", "weekday",
]
CLASSIFIED_COLUMNS = DAY_COLUMNS + ["day_class", "is_outlier"]


def ohlcv_aggregates() -> list:
    """Aggregates shared by the day and session roll-ups; bars are ordered by (ts_local, line_no)."""
    return [
        first_value("open", bar_order()).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_value("close", bar_order()).alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.sum("bar_range").alias("bar_range_sum"),
        F.count(F.lit(1)).alias("n_bars"),
    ]


def with_change(df: DataFrame, range_name: str) -> DataFrame:
    change = F.col("close") - F.col("open")
    return df.select(
        "*",
        (F.col("high") - F.col("low")).alias(range_name),
        change.alias("change"),
        F.try_divide(change, F.when(F.col("open") != 0, F.col("open"))).alias("change_pct_raw"),
    ).withColumn("change_pct", F.col("change_pct_raw") * F.lit(100.0)).drop("change_pct_raw").withColumn(
        "direction", direction("change")
    )


def daily_ohlcv(bars: DataFrame) -> DataFrame:
    """One row per contract and New York trade date; volatility is the std of closes."""
    return finished_days(bars.groupBy("contract", "trade_date").agg(
        *ohlcv_aggregates(), F.stddev_samp("close").alias("volatility")
    ))


def finished_days(days: DataFrame) -> DataFrame:
    """Day rows with their range, change and weekday."""
    days = with_change(days, "day_range").withColumn("weekday", weekday_name("trade_date"))
    return days.select(*DAY_COLUMNS)


def metric_thresholds(days: DataFrame, metrics=("day_range", "volatility"),
                      settings: Settings = DEFAULT) -> DataFrame:
    """Exact percentiles, extremes, mean and sample std of daily metrics per contract."""
    fr = settings.threshold_fractions
    parts = []
    for m in metrics:
        x = F.col(m)
        part = (
            days.where(x.isNotNull())
            .groupBy("contract")
            .agg(
                F.count(x).alias("n_values"),
                percentile_at(x, fr).alias("p"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
            )
            .select(
                "contract",
                F.lit(m).alias("metric"),
                "n_values",
                *[F.col("p")[i].alias(n) for i, n in enumerate(["p33_33", "p50", "p66_67", "p75", "p90"])],
                "min", "max", "mean", "std",
            )
        )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_metric_thresholds(days: DataFrame, metrics=("day_range", "volatility"),
                             accuracy: int = 10_000, settings: Settings = DEFAULT) -> DataFrame:
    """``metric_thresholds`` with Greenwald-Khanna percentiles (rank error 1/accuracy).

    The sketch has a fixed size per group, where the exact percentile keeps every distinct
    value; use it for very long histories or very many metrics.
    """
    fr = settings.threshold_fractions
    parts = []
    for m in metrics:
        x = F.col(m)
        parts.append(
            days.where(x.isNotNull())
            .groupBy("contract")
            .agg(
                F.count(x).alias("n_values"),
                F.percentile_approx(x, [float(p) for p in fr], accuracy).alias("p"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
            )
            .select(
                "contract",
                F.lit(m).alias("metric"),
                "n_values",
                *[F.col("p")[i].alias(n) for i, n in enumerate(["p33_33", "p50", "p66_67", "p75", "p90"])],
                "min", "max", "mean", "std",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_of(x: F.Column, t1: F.Column, t2: F.Column) -> F.Column:
    """STRONG at or above t2, INTERMEDIATE at or above t1, else SIDEWAYS (null included)."""
    return F.when(x >= t2, "STRONG").when(x >= t1, "INTERMEDIATE").otherwise("SIDEWAYS")


def classify_days(days: DataFrame, metric: str = "day_range", settings: Settings = DEFAULT) -> DataFrame:
    """Day classes from the terciles of the contract's whole history, and upper outliers.

    The per-contract statistics are windows over the contract's day rows (one row per
    trading day), so the day roll-up feeding them is computed once.
    """
    x = F.col(metric)
    wc = Window.partitionBy("contract")
    t = percentile_at(x, [settings.class_low, settings.class_high]).over(wc)
    d = days.select(*DAY_COLUMNS, t.alias("t"), F.avg(x).over(wc).alias("mean_x"),
                    F.stddev_samp(x).over(wc).alias("std_x"))
    return d.select(
        *DAY_COLUMNS,
        class_of(x, F.col("t")[0], F.col("t")[1]).alias("day_class"),
        F.coalesce(x > F.col("mean_x") + F.lit(settings.outlier_sigmas) * F.col("std_x"), F.lit(False)).alias(
            "is_outlier"
        ),
    )


def per_weekday(df: DataFrame, measures: dict) -> DataFrame:
    """One aggregate per contract with each measure per weekday, exploded to five rows.

    ``measures`` maps an output name to a function that, given the condition "row is on
    this weekday", returns an aggregate column. Every contract with a row gets Monday to
    Friday, without a separate contract list or a join.
    """
    aggs = [build(F.col("weekday") == d).alias(f"{i}_{name}")
            for i, d in enumerate(WEEKDAYS) for name, build in measures.items()]
    wide = df.groupBy("contract").agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i).alias("weekday_no"), F.lit(d).alias("weekday"),
                 *[F.col(f"{i}_{name}").alias(name) for name in measures])
        for i, d in enumerate(WEEKDAYS)
    ])
    return wide.select("contract", F.explode(rows).alias("r")).select("contract", "r.*")


def _class_count(cls: str):
    return lambda on_day: F.count_if(on_day & (F.col("day_class") == cls))


def weekday_class_counts_wide(classified: DataFrame) -> DataFrame:
    counts = per_weekday(classified, {c.lower(): _class_count(c) for c in DAY_CLASSES})
    return counts.select(
        "contract", "weekday", "weekday_no", *[F.col(c.lower()).cast("bigint").alias(c.lower()) for c in DAY_CLASSES]
    ).withColumn("total", F.col("strong") + F.col("intermediate") + F.col("sideways"))


def weekday_class_table(classified: DataFrame) -> DataFrame:
    """Class counts per weekday, Monday to Friday, zero-filled, with STRONG and SIDEWAYS shares."""
    w = weekday_class_counts_wide(classified)
    return w.select(
        "contract", "weekday", "strong", "intermediate", "sideways", "total",
        rnd(pct("strong", F.when(F.col("total") > 0, F.col("total"))), 1).alias("strong_pct"),
        rnd(pct("sideways", F.when(F.col("total") > 0, F.col("total"))), 1).alias("sideways_pct"),
    )


def class_streaks(classified: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Maximal runs of one class over consecutive day rows, at least ``min_streak`` long."""
    w = Window.partitionBy("contract").orderBy("trade_date")
    changed = F.when(
        F.lag("day_class").over(w).eqNullSafe(F.col("day_class")), F.lit(0)
    ).otherwise(F.lit(1))
    runs = classified.select("contract", "trade_date", "day_class", changed.alias("chg")).withColumn(
        "run", F.sum("chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        runs.groupBy("contract", "run")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.first("day_class").alias("day_class"),
            F.count(F.lit(1)).cast("int").alias("length"),
        )
        .where(F.col("length") >= settings.min_streak)
        .select("contract", "start_date", "end_date", "day_class", "length")
    )


def class_distribution(classified: DataFrame) -> DataFrame:
    """Days and unrounded share per class, zero-filled, with the contract's outlier count."""
    per = classified.groupBy("contract").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_outlier")).alias("n_outliers"),
        *[F.count_if(F.col("day_class") == c).alias(c) for c in DAY_CLASSES],
    )
    stacked = per.select(
        "contract", "n", "n_outliers",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("day_class"), F.col(c).alias("n_days")) for c in DAY_CLASSES])
        ).alias("x"),
    )
    return stacked.select(
        "contract",
        F.col("x.day_class").alias("day_class"),
        F.col("x.n_days").cast("bigint").alias("n_days"),
        pct("x.n_days", "n").alias("pct"),
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
    )


def top_days(classified: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The k widest days per contract; ties go to the earlier date."""
    w = Window.partitionBy("contract").orderBy(F.desc("day_range"), F.asc("trade_date"))
    return (
        classified.where(F.col("day_range").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= settings.top_k)
        .select("contract", F.col("rank").cast("int"), "trade_date", "day_range", "change_pct",
                "direction", "volatility")
    )


def bar_range_by_class_session(sessions: DataFrame, classified: DataFrame) -> DataFrame:
    """Mean, sum and count of individual bar ranges per day class and session.

    Joined at session level (one row per contract, date and session, carrying the sum and
    count of bar ranges) instead of at bar level, so the join touches a few rows per day.
    """
    j = sessions.join(classified.select("contract", "trade_date", "day_class"),
                      ["contract", "trade_date"], "inner")
    agg = j.groupBy("contract", "day_class", "session").agg(
        F.sum("bar_range_sum").alias("s"), F.sum("n_ranges").cast("bigint").alias("n_ranges")
    )
    return agg.select(
        "contract", "day_class", "session",
        rnd(F.try_divide(F.col("s"), F.when(F.col("n_ranges") > 0, F.col("n_ranges").cast("double"))), 2).alias(
            "range_mean"
        ),
        rnd(F.coalesce(F.col("s"), F.lit(0.0)), 2).alias("range_sum"),
        "n_ranges",
    )


