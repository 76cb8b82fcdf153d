"""A next-day class model: learn tomorrow's day class from today's day and session statistics.

Each example is a contract's day d with a next trading day; its label is that next day's
class. Features use day d only (ranges, change, volatility, class, session ranges) plus
the next day's weekday; ranges are scaled by the day's open, so that contracts at different
price levels share one model. Per contract, the last 20 % of examples by date (at least one)
are held out; one multinomial logistic regression is fit on every contract's other examples
with Spark ML and predicts the held-out ones.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barstats.functions.expr import ordinal
from barstats.settings import DAY_CLASSES, WEEKDAYS

HOLDOUT = 0.2


def _class_name(idx: F.Column) -> F.Column:
    out = None
    for i, c in enumerate(DAY_CLASSES):
        out = F.when(idx == i, c) if out is None else out.when(idx == i, c)
    return out


def next_day_examples(classified: DataFrame, pivot: DataFrame) -> DataFrame:
    """One example per contract day that has a next day, with features and label."""
    w = Window.partitionBy("contract").orderBy("trade_date")
    d = classified.join(pivot, ["contract", "trade_date"], "left")
    # One day's values only, so that an example never depends on earlier history.
    scale = F.abs("open") / 100

    def scaled(c: str) -> F.Column:
        return F.coalesce(F.try_divide(F.col(c), scale), F.lit(0.0))

    ex = d.select(
        "contract", "trade_date",
        scaled("day_range").alias("f_range"),
        scaled("asia_range").alias("f_asia"),
        scaled("europe_range").alias("f_europe"),
        scaled("ny_range").alias("f_ny"),
        F.coalesce(F.col("change_pct"), F.lit(0.0)).alias("f_change"),
        F.coalesce(F.try_divide(F.col("volatility"), scale), F.lit(0.0)).alias("f_vol"),
        *[(F.col("day_class") == c).cast("double").alias(f"f_is_{c.lower()}") for c in DAY_CLASSES],
        F.lead("trade_date").over(w).alias("next_date"),
        F.lead("day_class").over(w).alias("actual"),
    ).where(F.col("next_date").isNotNull())
    nxt = F.date_format("next_date", "EEEE")
    ex = ex.select("*", *[(nxt == day).cast("double").alias(f"f_next_{day[:3].lower()}") for day in WEEKDAYS])
    return ex.withColumn("label", ordinal("actual", DAY_CLASSES).cast("double"))


def _split(ex: DataFrame, holdout: float) -> DataFrame:
    """Mark each contract's last ``holdout`` share of examples (at least one) as held out."""
    w = Window.partitionBy("contract")
    back = F.row_number().over(Window.partitionBy("contract").orderBy(F.desc("trade_date")))
    n_test = F.greatest(F.floor(F.count(F.lit(1)).over(w) * F.lit(holdout)), F.lit(1))
    return ex.withColumn("held_out", back <= n_test)


def _fit(train: DataFrame, features: list[str]):
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    lr = LogisticRegression(family="multinomial", maxIter=100, regParam=0.01, elasticNetParam=0.0)
    return assembler, lr.fit(assembler.transform(train))


def next_day_class_model(classified: DataFrame, pivot: DataFrame, holdout: float = HOLDOUT) -> DataFrame:
    ex = _split(next_day_examples(classified, pivot), holdout).persist()
    features = [c for c in ex.columns if c.startswith("f_")]
    train = ex.where(~F.col("held_out")).drop("held_out")
    test = ex.where(F.col("held_out"))

    assembler, model = _fit(train, features)
    pred = model.transform(assembler.transform(test)).select("contract", "trade_date", "actual", "prediction")
    return pred.select("contract", "trade_date", "actual", _class_name(F.col("prediction").cast("int")).alias("predicted"))
