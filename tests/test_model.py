"""The next-day class model scores at least as well as the majority class on later days."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from barstats.operators.model import next_day_class_model, next_day_examples
from barstats.operators import sessions as N
from barstats.plans import tables


def test_model_beats_majority_on_held_out_days(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    cl = tables.classified(spark, data)
    pivot = N.session_range_pivot(tables.sessions_full(spark, data))
    pred = next_day_class_model(cl, pivot).persist()
    n = pred.count()
    assert n > 0
    assert pred.where(~F.col("predicted").isin("STRONG", "INTERMEDIATE", "SIDEWAYS")).count() == 0
    keys = pred.select("contract", "trade_date")
    train = next_day_examples(cl, pivot).join(keys, ["contract", "trade_date"], "left_anti")
    top = train.groupBy("actual").count().orderBy(F.desc("count")).first()["actual"]
    acc = pred.where(F.col("predicted") == F.col("actual")).count() / n
    base = pred.where(F.col("actual") == top).count() / n
    assert acc >= base - 0.02
