"""Validation of raw bars per contract.

Nothing here removes or repairs a row: the checks report findings, and one error rejects
a contract's whole file, while warnings pass.

Two passes cover every check. ``value_profile`` is one grouped aggregate per contract
(partial aggregation before the shuffle, so a contract with a third of all rows costs one
row per map task). ``time_profile`` orders bars by source time for the duplicate and gap
checks, but only within (contract, source date), then links consecutive days on a
day-level table, so no task ever holds a contract's whole history.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barstats.settings import DEFAULT, Settings

PRICES = ("open", "high", "low", "close")
VALUE_COLUMNS = ("ts_local",) + PRICES + ("volume",)

# Names of failing checks, as they appear in a contract's verdict.
ERROR_CHECKS = ("CONTAINMENT", "HIGH_LOW", "NULL_TIME", "PRICE_BOUNDS", "VOLUME")
WARNING_CHECKS = ("DUPLICATES", "GAPS", "NULLS")


def bar_faults(settings: Settings = DEFAULT) -> F.Column:
    """The errors that a single bar has, sorted; comparisons with null find none."""
    low, high = F.lit(settings.price_min), F.lit(settings.price_max)
    outside = [(F.col(c) < low) | (F.col(c) > high) for c in PRICES]
    apart = [(F.col(c) > F.col("high")) | (F.col(c) < F.col("low")) for c in ("open", "close")]
    faults = {
        "CONTAINMENT": (apart[0].eqNullSafe(True) | apart[1].eqNullSafe(True)) & settings.check_containment,
        "HIGH_LOW": (F.col("high") < F.col("low")) & settings.check_high_low,
        "NULL_TIME": F.col("ts_local").isNull(),
        "PRICE_BOUNDS": reduce(or_, [c.eqNullSafe(True) for c in outside]),
        "VOLUME": F.col("volume") < F.lit(settings.min_volume),
    }
    return F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in faults.items()]))


def value_profile(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per contract: row count, null counts, price extremes and rule-breaking counts."""
    lo, hi = F.lit(settings.price_min), F.lit(settings.price_max)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in VALUE_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nulls_{c}"))
    for c in PRICES:
        aggs += [
            F.min(c).alias(f"min_{c}"),
            F.max(c).alias(f"max_{c}"),
            F.count_if(F.col(c) < lo).alias(f"below_{c}"),
            F.count_if(F.col(c) > hi).alias(f"above_{c}"),
        ]
    aggs += [
        F.count_if(F.col("volume") < F.lit(settings.min_volume)).alias("neg_volume"),
        F.min("volume").alias("min_volume"),
        F.count_if(F.col("high") < F.col("low")).alias("high_below_low"),
        F.count_if((F.col("open") > F.col("high")) | (F.col("open") < F.col("low"))).alias(
            "open_outside"
        ),
        F.count_if((F.col("close") > F.col("high")) | (F.col("close") < F.col("low"))).alias(
            "close_outside"
        ),
    ]
    return raw.groupBy("contract").agg(*aggs)


def _step_minutes(prev: F.Column, cur: F.Column) -> F.Column:
    return F.timestamp_diff("MICROSECOND", prev, cur).cast("double") / F.lit(60_000_000.0)


def time_profile(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per contract: repeated source times and steps longer than the gap threshold.

    Rows with a null time are left out. Equal times give zero steps. Input order and
    line numbers do not matter.
    """
    gap = F.lit(float(settings.gap_minutes))
    timed = raw.where(F.col("ts_local").isNotNull()).select(
        "contract", "ts_local", F.to_date("ts_local").alias("src_date")
    )
    w = Window.partitionBy("contract", "src_date").orderBy("ts_local")
    prev, nxt = F.lag("ts_local").over(w), F.lead("ts_local").over(w)
    stepped = timed.select(
        "contract",
        "src_date",
        "ts_local",
        _step_minutes(prev, F.col("ts_local")).alias("step"),
        ((prev == F.col("ts_local")) | (nxt == F.col("ts_local"))).alias("is_dup"),
        ((nxt == F.col("ts_local")) & (prev.isNull() | (prev != F.col("ts_local")))).alias(
            "starts_dup"
        ),
    )
    days = stepped.groupBy("contract", "src_date").agg(
        F.min("ts_local").alias("first_ts"),
        F.max("ts_local").alias("last_ts"),
        F.count_if(F.col("is_dup")).alias("dup_rows"),
        F.count_if(F.col("starts_dup")).alias("dup_times"),
        F.count_if(F.col("step") > gap).alias("gaps"),
        F.max(F.when(F.col("step") > gap, F.col("step"))).alias("max_gap"),
    )
    return link_days(days, settings)


def link_days(days: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Contract timing from day summaries, adding the step from each day to the next.

    ``days`` holds per (contract, src_date): first_ts, last_ts, dup_rows, dup_times, and
    gaps and max_gap within the day. Only one row per day is ordered per contract.
    """
    gap = F.lit(float(settings.gap_minutes))
    wd = Window.partitionBy("contract").orderBy("src_date")
    linked = days.withColumn("cross", _step_minutes(F.lag("last_ts").over(wd), F.col("first_ts")))
    return linked.groupBy("contract").agg(
        F.sum("dup_rows").alias("dup_rows"),
        F.sum("dup_times").alias("dup_times"),
        (F.sum("gaps") + F.count_if(F.col("cross") > gap)).alias("n_gaps"),
        F.greatest(F.max("max_gap"), F.max(F.when(F.col("cross") > gap, F.col("cross")))).alias(
            "max_gap_minutes"
        ),
    )


def check_nulls(profile: DataFrame) -> DataFrame:
    """One row per contract and column holding nulls; a null time is an error."""
    stacked = profile.select(
        "contract",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"nulls_{c}").alias("n_nulls"))
                    for c in VALUE_COLUMNS
                ]
            )
        ).alias("x"),
    )
    return stacked.select(
        "contract",
        F.col("x.column_name").alias("column_name"),
        F.when(F.col("x.column_name") == "ts_local", "ERROR").otherwise("WARNING").alias("severity"),
        F.col("x.n_nulls").alias("n_nulls"),
    ).where(F.col("n_nulls") > 0)


def check_price_bounds(profile: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """A row per contract, price column and breached bound, with the extreme value."""
    rows = []
    for c in PRICES:
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit("MIN").alias("bound"),
                F.col(f"min_{c}").alias("observed"),
                F.col(f"below_{c}").alias("n_rows"),
                (F.col(f"min_{c}") < F.lit(settings.price_min)).alias("hit"),
            )
        )
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit("MAX").alias("bound"),
                F.col(f"max_{c}").alias("observed"),
                F.col(f"above_{c}").alias("n_rows"),
                (F.col(f"max_{c}") > F.lit(settings.price_max)).alias("hit"),
            )
        )
    return (
        profile.select("contract", F.explode(F.array(*rows)).alias("x"))
        .where(F.col("x.hit"))
        .select("contract", "x.column_name", "x.bound", "x.observed", "x.n_rows")
    )


def check_volume(profile: DataFrame) -> DataFrame:
    return profile.where(F.col("neg_volume") > 0).select(
        "contract", F.col("neg_volume").alias("n_rows"), "min_volume"
    )


def check_high_low(profile: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    out = profile.where(F.col("high_below_low") > 0)
    if not settings.check_high_low:
        out = out.where(F.lit(False))
    return out.select("contract", F.col("high_below_low").alias("n_rows"))


def check_containment(profile: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    out = profile.select(
        "contract",
        F.explode(
            F.array(
                F.struct(F.lit("open").alias("column_name"), F.col("open_outside").alias("n_rows")),
                F.struct(F.lit("close").alias("column_name"), F.col("close_outside").alias("n_rows")),
            )
        ).alias("x"),
    ).select("contract", "x.column_name", "x.n_rows")
    out = out.where(F.col("n_rows") > 0)
    if not settings.check_containment:
        out = out.where(F.lit(False))
    return out


def check_duplicates(timing: DataFrame) -> DataFrame:
    return timing.where(F.col("dup_rows") > 0).select(
        "contract", F.col("dup_rows").alias("n_rows"), F.col("dup_times").alias("n_times")
    )


def check_gaps(timing: DataFrame) -> DataFrame:
    return timing.where(F.col("n_gaps") > 0).select("contract", "n_gaps", "max_gap_minutes")


def findings(profile: DataFrame, timing: DataFrame, settings: Settings = DEFAULT,
             corrupt: DataFrame | None = None) -> DataFrame:
    """A row per contract, failed check and column, with its count and offending value.

    A contract is accepted exactly when none of its rows is an ERROR. ``corrupt`` counts the
    unreadable lines of text files as (contract, n_corrupt).
    """
    def found(check: str, column: str, severity: str, n, observed=None) -> F.Column:
        value = F.lit(None) if observed is None else F.col(observed)
        return F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), F.lit(severity).alias("severity"),
                        F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("n_rows"), value.cast("double").alias("observed"))

    rows = [found("NULL_TIME", "ts_local", "ERROR", "nulls_ts_local"), found("VOLUME", "volume", "ERROR", "neg_volume", "min_volume")]
    rows += [found("PRICE_MIN", c, "ERROR", f"below_{c}", f"min_{c}") for c in PRICES]
    rows += [found("PRICE_MAX", c, "ERROR", f"above_{c}", f"max_{c}") for c in PRICES]
    if settings.check_high_low:
        rows.append(found("HIGH_LOW", "high", "ERROR", "high_below_low"))
    if settings.check_containment:
        rows += [found("CONTAINMENT", c, "ERROR", f"{c}_outside") for c in ("open", "close")]
    rows += [found("NULLS", c, "WARNING", f"nulls_{c}") for c in PRICES + ("volume",)]
    rows += [found("DUPLICATES", "ts_local", "WARNING", "dup_rows"), found("GAPS", "ts_local", "WARNING", "n_gaps", "max_gap_minutes")]
    out = profile.join(timing, "contract", "left").select("contract", F.inline(F.array(*rows))).where(F.col("n_rows") > 0)
    if corrupt is None:
        return out
    return out.unionByName(corrupt.select("contract", F.inline(F.array(found("CORRUPT", "line", "ERROR", "n_corrupt")))))


def verdicts(profile: DataFrame, timing: DataFrame, settings: Settings = DEFAULT,
             extra_errors: DataFrame | None = None) -> DataFrame:
    """One verdict per contract: sorted failing error and warning checks, and acceptance.

    ``extra_errors`` may name further failing checks per contract (for example corrupt
    text lines), as rows of (contract, check).
    """
    p = profile.join(timing, "contract", "left")
    price_bad = None
    for c in PRICES:
        cond = (F.col(f"min_{c}") < F.lit(settings.price_min)) | (
            F.col(f"max_{c}") > F.lit(settings.price_max)
        )
        price_bad = cond if price_bad is None else price_bad | cond
    contained = (F.col("open_outside") + F.col("close_outside")) > 0
    high_low = F.col("high_below_low") > 0
    errors = [
        F.when(contained & F.lit(settings.check_containment), F.lit("CONTAINMENT")),
        F.when(high_low & F.lit(settings.check_high_low), F.lit("HIGH_LOW")),
        F.when(F.col("nulls_ts_local") > 0, F.lit("NULL_TIME")),
        F.when(F.coalesce(price_bad, F.lit(False)), F.lit("PRICE_BOUNDS")),
        F.when(F.col("neg_volume") > 0, F.lit("VOLUME")),
    ]
    value_nulls = sum(F.col(f"nulls_{c}") for c in PRICES + ("volume",))
    warnings = [
        F.when(F.coalesce(F.col("dup_rows"), F.lit(0)) > 0, F.lit("DUPLICATES")),
        F.when(F.coalesce(F.col("n_gaps"), F.lit(0)) > 0, F.lit("GAPS")),
        F.when(value_nulls > 0, F.lit("NULLS")),
    ]
    out = p.select(
        "contract",
        F.array_compact(F.array(*errors)).alias("errors"),
        F.array_compact(F.array(*warnings)).alias("warnings"),
        "n_rows",
    )
    if extra_errors is not None:
        extra = extra_errors.groupBy("contract").agg(F.collect_set("check").alias("extra"))
        out = out.join(extra, "contract", "left").withColumn(
            "errors",
            F.array_sort(F.array_distinct(F.concat("errors", F.coalesce("extra", F.array().cast("array<string>"))))),
        ).drop("extra")
    return out.select(
        "contract",
        (F.size("errors") == 0).alias("accepted"),
        F.array_sort("errors").alias("errors"),
        F.array_sort("warnings").alias("warnings"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def contract_acceptance(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Verdict per contract from both profiles of the raw bars."""
    return verdicts(value_profile(raw, settings), time_profile(raw, settings), settings)


def dataset_summary(bars: DataFrame) -> DataFrame:
    """Rows, New York time span, trading dates, price extremes and volume per contract."""
    return bars.groupBy("contract").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("trade_date").alias("n_dates"),
        F.min("low").alias("lowest_low"),
        F.max("high").alias("highest_high"),
        F.sum("volume").cast("bigint").alias("total_volume"),
    )


def approx_dataset_summary(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``dataset_summary`` with a HyperLogLog count of trade dates.

    ``rsd`` is the relative standard deviation of the sketch. A distinct count needs a
    second shuffle keyed by the counted value; the sketch folds into the one partial
    aggregate, which matters for very large bar stores.
    """
    return bars.groupBy("contract").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.greatest(F.approx_count_distinct("trade_date", rsd), F.lit(1)).cast("bigint").alias("n_dates"),
        F.min("low").alias("lowest_low"),
        F.max("high").alias("highest_high"),
        F.sum("volume").cast("bigint").alias("total_volume"),
    )


def session_bar_counts(bars: DataFrame) -> DataFrame:
    return bars.groupBy("contract", "session").agg(F.count(F.lit(1)).alias("n_bars"))
