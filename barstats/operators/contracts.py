"""Comparison across contracts: per-contract metrics, pair ratios, correlation and overlay.

Pair operators take a table of requested pairs, so any number of contracts can be
compared; each pair is answered under its own id, repeated and reversed pairs included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barstats.functions.expr import pct, pearson
from barstats.settings import SESSION_NAMES


def contract_metrics(classified: DataFrame) -> DataFrame:
    agg = classified.groupBy("contract").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("day_class") == "STRONG").alias("strong_days"),
        F.count_if(F.col("day_class") == "SIDEWAYS").alias("sideways_days"),
        F.avg("day_range").alias("range_mean"),
        F.max("day_range").alias("range_max"),
        F.min("day_range").alias("range_min"),
        F.avg("volatility").alias("volatility_mean"),
        F.count_if(F.col("is_outlier")).alias("outliers"),
        F.avg("volume").alias("volume_mean"),
    )
    return agg.select(
        "contract", F.col("n_days").cast("bigint"), F.col("strong_days").cast("bigint"),
        pct("strong_days", "n_days").alias("strong_pct"), F.col("sideways_days").cast("bigint"),
        pct("sideways_days", "n_days").alias("sideways_pct"), "range_mean", "range_max", "range_min",
        "volatility_mean", F.col("outliers").cast("bigint"), "volume_mean",
    )


def contract_session_activity(sessions: DataFrame) -> DataFrame:
    """Per session, the sum of bar ranges over the contract's number of trade dates."""
    agg = sessions.groupBy("contract").agg(
        F.count_distinct("trade_date").alias("n_dates"),
        *[F.sum(F.when(F.col("session") == s, F.col("bar_range_sum"))).alias(s) for s in SESSION_NAMES],
    )
    return agg.select(
        "contract",
        *[F.coalesce(F.try_divide(F.col(s), F.col("n_dates").cast("double")), F.lit(0.0)).alias(
            f"{s.lower()}_activity") for s in SESSION_NAMES],
    )


def _leader(ratio: F.Column, a: F.Column, b: F.Column):
    ok = ratio.isNotNull() & (ratio != 0)
    leader = F.when(ok, F.when(ratio > 1, a).otherwise(b))
    multiple = F.when(ok, F.when(ratio > 1, ratio).otherwise(F.lit(1.0) / ratio))
    return leader, multiple


def _pairs_with(pairs: DataFrame, metrics: DataFrame) -> DataFrame:
    a = metrics.select([F.col(c).alias(f"a_{c}") for c in metrics.columns])
    b = metrics.select([F.col(c).alias(f"b_{c}") for c in metrics.columns])
    return pairs.join(a, pairs.contract_a == a.a_contract).join(b, pairs.contract_b == b.b_contract)


def contract_ratios(metrics: DataFrame, pairs: DataFrame) -> DataFrame:
    j = _pairs_with(pairs, metrics)
    range_ratio = F.try_divide(F.col("a_range_mean"), F.col("b_range_mean"))
    volume_ratio = F.try_divide(F.col("a_volume_mean"), F.col("b_volume_mean"))
    j = j.select(
        "pair_id", "contract_a", "contract_b", range_ratio.alias("range_ratio"),
        F.try_divide(F.col("a_strong_pct"), F.col("b_strong_pct")).alias("strong_pct_ratio"),
        volume_ratio.alias("volume_ratio"),
        F.abs(F.col("a_strong_pct") - F.col("b_strong_pct")).alias("strong_pct_diff"),
    )
    rl, rm = _leader(F.col("range_ratio"), F.col("contract_a"), F.col("contract_b"))
    vl, vm = _leader(F.col("volume_ratio"), F.col("contract_a"), F.col("contract_b"))
    return j.select(
        "pair_id", "contract_a", "contract_b", "range_ratio", "strong_pct_ratio", "volume_ratio",
        "strong_pct_diff", rl.alias("range_leader"), rm.alias("range_multiple"),
        vl.alias("volume_leader"), vm.alias("volume_multiple"),
    )


def similarity_label(r: F.Column) -> F.Column:
    a = F.abs(r)
    return F.when(a > 0.7, "SIMILAR").when(a > 0.4, "MODERATE").otherwise("INDEPENDENT")


def _ranges(classified: DataFrame) -> DataFrame:
    return classified.select("contract", "trade_date", "day_range")


def contract_correlation(classified: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pearson r of day ranges on the dates both contracts share with a non-null range."""
    r = _ranges(classified).where(F.col("day_range").isNotNull())
    a = r.select(F.col("contract").alias("contract_a"), "trade_date", F.col("day_range").alias("x"))
    b = r.select(F.col("contract").alias("contract_b"), "trade_date", F.col("day_range").alias("y"))
    j = pairs.join(a, "contract_a").join(b, ["contract_b", "trade_date"])
    agg = j.groupBy("pair_id", "contract_a", "contract_b").agg(
        F.count(F.lit(1)).alias("n_shared"), pearson("x", "y").alias("r")
    )
    return agg.select("pair_id", "contract_a", "contract_b", F.col("n_shared").cast("bigint"), "r",
                      similarity_label(F.col("r")).alias("similarity"))


def contract_overlay(classified: DataFrame, pairs: DataFrame) -> DataFrame:
    """Both contracts' day ranges on one date axis, dates of either contract kept.

    Written as a union of the two sides and one aggregate per (pair, date) instead of a
    full outer join, so each side is read once and shuffled once.
    """
    r = _ranges(classified)
    a = pairs.join(r.withColumnRenamed("contract", "contract_a"), "contract_a").select(
        "pair_id", "trade_date", F.col("day_range").alias("range_a"),
        F.lit(None).cast("double").alias("range_b"),
    )
    b = pairs.join(r.withColumnRenamed("contract", "contract_b"), "contract_b").select(
        "pair_id", "trade_date", F.lit(None).cast("double").alias("range_a"),
        F.col("day_range").alias("range_b"),
    )
    both = a.unionByName(b)
    agg = both.groupBy("pair_id", "trade_date").agg(
        F.max("range_a").alias("range_a"), F.max("range_b").alias("range_b"),
    )
    # Keep only pairs whose two contracts are both classified.
    present = classified.select("contract").distinct()
    ok = pairs.join(present.withColumnRenamed("contract", "contract_a"), "contract_a", "left_semi").join(
        present.withColumnRenamed("contract", "contract_b"), "contract_b", "left_semi"
    ).select("pair_id")
    return agg.join(ok, "pair_id", "left_semi").select("pair_id", "trade_date", "range_a", "range_b")


def contract_picks(metrics: DataFrame) -> DataFrame:
    """Widest mean range, fewest outliers and highest mean volume; ties by contract name."""
    def best(key: F.Column) -> F.Column:
        return F.min_by(F.col("contract"), F.when(key.isNotNull(), F.struct(key, F.col("contract"))))

    return metrics.agg(
        best(-F.col("range_mean")).alias("widest_contract"),
        best(F.col("outliers")).alias("fewest_outliers_contract"),
        best(-F.col("volume_mean")).alias("top_volume_contract"),
    )


def all_pairs_correlation(classified: DataFrame) -> DataFrame:
    """Day-range correlation for every pair of contracts sharing dates (a < b).

    An equi-join on trade date: each date holds one row per contract trading that day.
    Output grows with the square of the number of contracts, so pass a pair table to
    ``contract_correlation`` when only some pairs matter.
    """
    r = _ranges(classified).where(F.col("day_range").isNotNull())
    a = r.select(F.col("contract").alias("contract_a"), "trade_date", F.col("day_range").alias("x"))
    b = r.select(F.col("contract").alias("contract_b"), "trade_date", F.col("day_range").alias("y"))
    j = a.join(b, "trade_date").where(F.col("contract_a") < F.col("contract_b"))
    agg = j.groupBy("contract_a", "contract_b").agg(
        F.count(F.lit(1)).alias("n_shared"), pearson("x", "y").alias("r")
    )
    return agg.select("contract_a", "contract_b", F.col("n_shared").cast("bigint"), "r",
                      similarity_label(F.col("r")).alias("similarity"))
