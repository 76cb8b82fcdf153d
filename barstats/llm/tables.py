"""Helpers shared by the operators: saved intermediate tables and rows grouped in Arrow."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barstats.sources.scratch import scratch_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Cuts the lineage and survives lost executors. The folder stays until the cluster clears
    its checkpoint folder, because results built on it are read later.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def widened(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` with further columns, given as in a table definition."""
    return StructType(df.schema.fields + StructType.fromDDL(columns).fields)


def finite_vector(column: str) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    return (F.size(column) > 0) & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def usable_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, vector) of the rows whose vector is filled with finite numbers only."""
    return df.filter(F.col(id_column).isNotNull() & finite_vector(vector_column)).select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as rows of a matrix; shorter lists are filled with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0))
    if len(flat) == width * len(lengths):
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def block_pairs(rows: DataFrame, key: str, member: str, block: int) -> DataFrame:
    """Deal the members of each group to pairs of blocks, so that no task gets a large group.

    A group of up to ``block`` rows stays whole. A larger one is cut into blocks by a hash of
    ``member``; every pair of its blocks is one unit of work (``left_block``, ``right_block``),
    so that each pair of members meets exactly once: inside a block where both are equal,
    else across the two blocks. ``own_block`` tells which side a row is on.
    """
    large = rows.groupBy(key).count().filter(F.col("count") > block).select(
        key, F.ceil(F.col("count") / block).cast("int").alias("n_blocks"))
    return (
        rows.join(large, key, "left")
        .withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1)))
        .withColumn("own_block", F.pmod(F.xxhash64(member), "n_blocks").cast("int"))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("left_block", F.least("own_block", "other_block"))
        .withColumn("right_block", F.greatest("own_block", "other_block"))
        .drop("n_blocks", "other_block")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Arrow batches sorted by ``keys``, cut anew so that no group lies in two tables."""
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        starts = group_starts(table, keys)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]).combine_chunks()
        held = table.slice(starts[-1])
    if held is not None:
        yield held.combine_chunks()


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """The first row of each run of equal keys."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
