"""Answering forecast requests as they arrive.

The pattern tables are computed once from the stored bar history and written next to the
answers, so every micro-batch joins its requests to small, already materialized tables
instead of recomputing them from bars. Each batch's answers go to the exactly-once
changelog; a request id is answered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barstats.operators.patterns import (
    forecast,
    post_streak_probabilities,
    session_follow_through,
    weekday_probabilities,
)
from barstats.schemas import FORECAST_REQUESTS, PREDICTIONS
from barstats.streaming.changelog import batch_writer, latest
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

ANSWERS = StructType(
    [
        StructField("context_id", LongType()), StructField("contract", StringType()),
        StructField("as_of_date", DateType()), StructField("weekday", StringType()),
        StructField("as_of_time", StringType()), StructField("predictions", PREDICTIONS),
    ]
)


def write_pattern_tables(classified: DataFrame, pivot: DataFrame, path: str) -> None:
    classified.write.mode("overwrite").parquet(f"{path}/classified")
    weekday_probabilities(classified).write.mode("overwrite").parquet(f"{path}/weekday")
    session_follow_through(pivot).write.mode("overwrite").parquet(f"{path}/follow")
    post_streak_probabilities(classified).write.mode("overwrite").parquet(f"{path}/streaks")


def read_request_stream(spark: SparkSession, landing: str, max_files: int = 1) -> DataFrame:
    return spark.readStream.schema(FORECAST_REQUESTS).option("maxFilesPerTrigger", max_files).parquet(landing)


def start_forecast_answers(spark: SparkSession, stream: DataFrame, patterns: str, out: str, checkpoint: str,
                           available_now: bool = True):
    write = batch_writer(out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        cl = spark.read.parquet(f"{patterns}/classified")
        answers = forecast(
            batch, spark.read.parquet(f"{patterns}/weekday"), spark.read.parquet(f"{patterns}/follow"),
            spark.read.parquet(f"{patterns}/streaks"), cl,
        )
        write(answers, batch_id)

    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_answers(spark: SparkSession, out: str) -> DataFrame:
    return latest(spark, out, ANSWERS, ["context_id"])
