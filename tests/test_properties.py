"""Laws that hold whatever the data: partitioning, other contracts, zones, sums."""

from __future__ import annotations

from pyspark.sql import functions as F

from barstats.operators import daily as D
from barstats.operators import sessions as N
from barstats.plans import tables
from barstats.plans.ingest import accepted_bars
from tests.compare import differences


def same(a, b):
    return not differences(a.collect(), a.columns, [tuple(r) for r in b.collect()], b.columns)


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    raw = tables.raw_bars(spark, sf_small)
    shuffled = raw.repartition(7, F.rand(seed=3))
    assert same(D.classify_days(D.daily_ohlcv(accepted_bars(raw))),
                D.classify_days(D.daily_ohlcv(accepted_bars(shuffled))))


def test_other_contracts_do_not_change_a_contract(spark, sf_small):
    raw = tables.raw_bars(spark, sf_small)
    one = raw.select("contract").distinct().orderBy("contract").first()[0]
    alone = D.classify_days(D.daily_ohlcv(accepted_bars(raw.where(F.col("contract") == one))))
    within = D.classify_days(D.daily_ohlcv(accepted_bars(raw))).where(F.col("contract") == one)
    assert same(alone, within)


def test_session_totals_add_up_to_days(spark, sf_small):
    bars = tables.bars(spark, sf_small)
    days = D.daily_ohlcv(bars)
    per_day = N.session_ohlcv(bars).groupBy("contract", "trade_date").agg(
        F.sum("volume").alias("v"), F.sum("n_bars").alias("n"))
    j = days.join(per_day, ["contract", "trade_date"], "full")
    assert j.where((F.col("volume") != F.col("v")) | (F.col("n_bars") != F.col("n")) | F.col("v").isNull()).count() == 0
    summary = tables.dataset_summary(spark, sf_small)
    tot = summary.join(days.groupBy("contract").agg(F.sum("volume").alias("v")), "contract")
    assert tot.where(F.col("total_volume") != F.col("v")).count() == 0


def test_class_counts_add_up(spark, sf_small):
    cl = tables.classified(spark, sf_small)
    dist = D.class_distribution(cl).groupBy("contract").agg(F.sum("n_days").alias("n"))
    per = cl.groupBy("contract").count()
    assert dist.join(per, "contract").where(F.col("n") != F.col("count")).count() == 0


def test_results_do_not_depend_on_session_zone(spark, sf_small):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    far = tables.session_ohlcv(spark, sf_small).collect()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    near = tables.session_ohlcv(spark, sf_small)
    assert not differences(near.collect(), near.columns, [tuple(r) for r in far], near.columns)
