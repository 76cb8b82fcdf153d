"""Export text files go in, and report tables and CSV files come out."""

from __future__ import annotations

import csv
import re
from pathlib import Path

import pytest

from barstats.plans.runs import analyze_export_files, analyze_store

FIRST, SECOND, BROKEN = "AAA 03-26.Last", "BBB 03-26.Last", "CCC 03-26.Last"


def export_text(ranges) -> str:
    """Made-up bars: one in each session of consecutive days, all of a day's with the same range."""
    return "".join(f"202501{13 + i} {clock};20000;{20000 + r};20000;20000;5\n"
                   for i, r in enumerate(ranges) for clock in ("100000", "150000", "220000"))


def csv_rows(folder: Path) -> list[dict]:
    return [row for path in sorted(folder.rglob("*.csv")) for row in csv.DictReader(path.open(encoding="utf-8"))]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("exports")
    (root / "in").mkdir()
    for name, text in ((FIRST, export_text([100, 200, 300, 400])), (SECOND, export_text([400, 100, 250, 50])),
                       (BROKEN, export_text([100]) + "not a bar\n")):
        (root / "in" / f"{name}.txt").write_text(text, encoding="utf-8")
    written = analyze_export_files(spark, str(root / "in"), str(root / "store"), str(root / "out"), [FIRST, SECOND])
    return root, {r.table_name: r.n_rows for r in written.collect()}


def test_every_table_is_written(spark, run):
    root, n_rows = run
    expected = {
        "dataset_summary": 2, "session_bar_counts": 6, "classify_days": 8, "metric_thresholds": 2, "class_distribution": 6,
        "top_days": 8, "session_ohlcv": 24, "session_distribution": 6, "dominant_session": 8, "session_correlations": 6,
        "weekday_probabilities": 10, "monthly_ranking": 2, "monthly_evolution": 2, "contract_comparison": 2,
        "contract_ratios": 1, "contract_correlation": 1, "contract_overlay": 4, "contract_picks": 1,
        "executive_summary": 2, "key_insights": 2}
    assert {name: n_rows[name] for name in expected} == expected
    counts = spark.read.parquet(str(root / "out/session_bar_counts")).collect()
    assert {(r.contract, r.session, r.n_bars) for r in counts} == {
        (c, s, 4) for c in (FIRST, SECOND) for s in ("ASIA", "EUROPE", "NY")}
    days = spark.read.parquet(str(root / "out/days/classified")).where(f"contract = '{FIRST}'").orderBy("trade_date")
    assert [r.day_class for r in days.collect()] == ["SIDEWAYS", "INTERMEDIATE", "INTERMEDIATE", "STRONG"]


def test_csv_files(run):
    root, _ = run
    months = csv_rows(root / "out/months/months_csv")
    assert {(r["contract"], r["month_name"], r["range_mean"]) for r in months} == {
        (FIRST, "January", "250.0"), (SECOND, "January", "200.0")}
    assert len(list((root / "out/contracts/comparison_csv").glob("*.csv"))) == 1
    assert {r["contract"]: r["n_days"] for r in csv_rows(root / "out/contracts/comparison_csv")} == {FIRST: "4", SECOND: "4"}
    assert len(csv_rows(root / "out/days/days_csv")) == 8
