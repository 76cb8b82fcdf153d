"""From export files, or from a bar store, to every report table in one call."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from barstats.plans.ingest import ingest_lines, store_ingested
from barstats.plans.jobs import full_analysis
from barstats.schemas import CONTRACT_PAIRS
from barstats.sources.bars import read_export_files
from barstats.sources.store import read_bar_store


def analyze_store(spark: SparkSession, store: str, out: str, contracts: list[str] | None = None) -> DataFrame:
    """Write every report table of the stored ``contracts`` (all, if None) under ``out``.

    Only the partitions of the contracts named are read, and each two of them are compared;
    without a list none are. Returns the tables written, with their row counts.
    """
    pairs = [(i, a, b) for i, (a, b) in enumerate(combinations(contracts or [], 2), 1)]
    return full_analysis(spark, read_bar_store(spark, store, contracts), spark.createDataFrame(pairs, CONTRACT_PAIRS), out)


def analyze_export_files(spark: SparkSession, paths: str | list[str], store: str, out: str,
                         contracts: list[str] | None = None) -> DataFrame:
    """Add the accepted contracts of export text files to ``store``, then analyse the store.

    What is wrong with a file is written to ``findings`` under ``out``, and a summary of each
    accepted one to ``ingested_csv``. Otherwise as ``analyze_store``.
    """
    store_ingested(ingest_lines(read_export_files(spark, paths), to_store=True), store, f"{out}/findings", f"{out}/ingested_csv")
    return analyze_store(spark, store, out, contracts)
