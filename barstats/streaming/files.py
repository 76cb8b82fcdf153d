"""Streaming ingestion of export files: each landing file is parsed, validated and stored.

Export files must land whole (every line of an export file in the same landing file), so
a micro-batch always validates complete files. Each batch writes its verdicts to the
changelog and its accepted contracts to the bar store with partition overwrite; a batch
replayed after a restart rewrites the same partitions and the same changelog folder, so
no row is lost or repeated. A file delivered again replaces its contract's rows if it is
accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barstats.plans.ingest import ingest_lines
from barstats.schemas import ACCEPTANCE, BAR_LINES
from barstats.settings import DEFAULT, Settings
from barstats.sources.store import write_bar_store
from barstats.streaming.changelog import latest


def read_line_stream(spark: SparkSession, landing: str, max_files: int = 1) -> DataFrame:
    return spark.readStream.schema(BAR_LINES).option("maxFilesPerTrigger", max_files).parquet(landing)


def start_file_ingest(stream: DataFrame, store: str, findings: str, checkpoint: str,
                      available_now: bool = True, settings: Settings = DEFAULT):
    def handle(batch: DataFrame, batch_id: int) -> None:
        ing = ingest_lines(batch, settings, to_store=True)
        ing.verdicts.write.mode("overwrite").parquet(f"{findings.rstrip('/')}/batch_id={batch_id}")
        write_bar_store(ing.bars, store)

    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_file_verdicts(spark: SparkSession, findings: str) -> DataFrame:
    """The latest verdict of every delivered contract."""
    return latest(spark, findings, ACCEPTANCE, ["contract"])
