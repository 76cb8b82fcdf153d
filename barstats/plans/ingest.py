"""Ingestion: validate each contract, reject faulty contracts whole, enrich the rest.

The verdict table (one row per contract) is the only thing joined back to the bars, and it
is broadcast behind a measured size bound, so the bars are never shuffled for the filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barstats.operators.common import keep_contracts
from barstats.operators.enrich import enrich_bars
from barstats.operators.quality import findings, time_profile, value_profile, verdicts
from barstats.settings import DEFAULT, Settings
from barstats.sources.bars import corrupt_lines, line_counts, parse_bar_lines
from barstats.sources.export import export_csv
from barstats.sources.scratch import checkpoint_dir, scratch_dir
from barstats.sources.store import read_bar_store, write_bar_store
from barstats.operators.quality import dataset_summary


@dataclass
class Ingested:
    verdicts: DataFrame
    bars: DataFrame
    findings: DataFrame
    #: Lines and corrupt lines of each text file, by contract.
    lines: DataFrame | None = None


def profiles(raw: DataFrame, settings: Settings, to_store: bool) -> tuple[DataFrame, DataFrame]:
    """The value and time profiles of each contract, one row each.

    ``to_store`` computes them once, for callers that store the findings besides the bars;
    others need only part of them, and leave the rest to be pruned.
    """
    found = value_profile(raw, settings), time_profile(raw, settings)
    if not to_store:
        return found
    checkpoint_dir(raw.sparkSession)
    return found[0].checkpoint(), found[1].checkpoint()


def accept_and_enrich(raw: DataFrame, settings: Settings = DEFAULT,
                      extra_errors: DataFrame | None = None, to_store: bool = False) -> Ingested:
    """Verdicts per contract and the enriched bars of accepted contracts (repeats kept)."""
    profile, timing = profiles(raw, settings, to_store)
    v = verdicts(profile, timing, settings, extra_errors)
    accepted = keep_contracts(raw, v.where(F.col("accepted")))
    return Ingested(v, enrich_bars(accepted, settings), findings(profile, timing, settings))


def accepted_bars(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return accept_and_enrich(raw, settings).bars


def ingest_history(raw: DataFrame, settings: Settings = DEFAULT, to_store: bool = False) -> Ingested:
    """Typed bars: every contract is validated; errors reject it, warnings pass."""
    return accept_and_enrich(raw, settings, to_store=to_store)


def ingest_lines(lines: DataFrame, settings: Settings = DEFAULT, to_store: bool = False) -> Ingested:
    """Raw export lines: parse, then validate; a corrupt line is one more error.

    ``to_store`` parses each line once and saves the result, which all of the steps then read.
    """
    parsed = parse_bar_lines(lines)
    if to_store:
        path = scratch_dir(lines.sparkSession, "parsed")
        parsed.write.parquet(path)
        parsed = lines.sparkSession.read.schema(parsed.schema).parquet(path)
    n_corrupt = corrupt_lines(parsed)
    corrupt = n_corrupt.select("contract", F.lit("CORRUPT_LINES").alias("check"))
    good = parsed.where(~F.col("corrupt")).drop("corrupt")
    # Contracts whose every line is corrupt still need a verdict row.
    profile, timing = profiles(good, settings, to_store)
    v = verdicts(profile, timing, settings, corrupt)
    missing = corrupt.join(v, "contract", "left_anti").select(
        "contract", F.lit(False).alias("accepted"), F.array(F.lit("CORRUPT_LINES")).alias("errors"),
        F.array().cast("array<string>").alias("warnings"), F.lit(0).cast("bigint").alias("n_rows"),
    )
    v = v.unionByName(missing)
    accepted = keep_contracts(good, v.where(F.col("accepted")))
    return Ingested(v, enrich_bars(accepted, settings), findings(profile, timing, settings, n_corrupt), line_counts(parsed))


def store_ingested(ing: Ingested, store: str | None = None, findings: str | None = None,
                   summary: str | None = None) -> None:
    """Write accepted bars (replacing those contracts), every finding and the per-contract summary."""
    bars = ing.bars
    if store is not None:
        write_bar_store(bars, store)
        stored = read_bar_store(bars.sparkSession, store)
        bars = keep_contracts(stored, ing.verdicts.where(F.col("accepted")))
    if findings is not None:
        ing.findings.write.mode("overwrite").parquet(findings)
    if summary is not None:
        export_csv(dataset_summary(bars), summary, per_contract=False)
