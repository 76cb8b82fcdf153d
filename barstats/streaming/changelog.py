"""Exactly-once changelog sink for streaming aggregations.

A streaming query in update mode emits, per micro-batch, the rows whose state changed.
Each batch is written to its own folder ``batch_id=<n>`` with overwrite, so a batch that
Spark replays after a restart replaces its own earlier attempt instead of adding to it.
The current table is the latest row of every key across batches.

So that reading it doesn't take longer with every batch, some batches also store the current table
beside the changelog, in ``<path>_snapshots/upto=<n>``. Readers take the newest one and the batches
after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from barstats.sources.folders import exists, numbered

#: Batches from one snapshot of a changelog to the next.
SNAPSHOT_EVERY = 16


def batch_writer(path: str, keys: list[str] | None = None, every: int = SNAPSHOT_EVERY):
    """A ``foreachBatch`` function writing each micro-batch to its own folder.

    With ``keys``, each ``every``-th batch also stores the latest row of every key.
    """
    root = path.rstrip("/")

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        snapshot = f"{root}_snapshots/upto={batch_id}"
        # A replayed batch holds the same rows, so a snapshot that was finished stays.
        if keys and (batch_id + 1) % every == 0 and not exists(df.sparkSession, f"{snapshot}/_SUCCESS"):
            latest(df.sparkSession, root, df.schema, keys, before=batch_id + 1).write.mode("overwrite").parquet(snapshot)

    return write


def latest(spark: SparkSession, path: str, schema: StructType, keys: list[str],
           before: int | None = None) -> DataFrame:
    """The latest row of every key in a changelog folder (an empty table if none yet).

    ``before`` limits the read to batches with a smaller id, so a batch being replayed
    never sees its own earlier attempt. Batches still being written are left out.
    """
    root = path.rstrip("/")

    def finished(folder: str, name: str, n: int) -> bool:
        return (before is None or n < before) and exists(spark, f"{folder}/{name}={n}/_SUCCESS")

    snapshots = reversed(numbered(spark, f"{root}_snapshots", "upto"))
    since = next((n for n in snapshots if finished(f"{root}_snapshots", "upto", n)), -1)
    batches = [n for n in numbered(spark, root, "batch_id") if n > since and finished(root, "batch_id", n)]
    full = StructType([*schema.fields, StructField("batch_id", LongType())])
    df = spark.createDataFrame([], full)
    if batches:
        df = spark.read.schema(full).option("basePath", root).parquet(*[f"{root}/batch_id={n}" for n in batches])
    if since >= 0:
        stored = spark.read.schema(schema).parquet(f"{root}_snapshots/upto={since}")
        df = df.unionByName(stored.withColumn("batch_id", F.lit(since).cast("bigint")))
    values = [c for c in schema.fieldNames() if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return agg.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
