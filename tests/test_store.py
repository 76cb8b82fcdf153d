"""The bar store and file sources: round trips, merges, restarts, exports."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from barstats.plans import tables
from barstats.sources.bars import parse_bar_lines, read_export_files
from tests.compare import differences
from tests.test_examples import DAY_ACROSS_SESSIONS


def same(a, b) -> bool:
    return not differences(a.collect(), a.columns, [tuple(r) for r in b.select(*a.columns).collect()], a.columns)


def test_text_files_read_with_line_numbers(spark, scratch):
    folder = f"{scratch}/landed"
    os.makedirs(folder)
    name = "AAA 03-26.Last+x.txt"
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write("\r\n".join(DAY_ACROSS_SESSIONS[:3]) + "\r\n")
    lines = read_export_files(spark, folder)
    rows = lines.orderBy("line_no").collect()
    assert [(r.file_name, r.line_no) for r in rows] == [(name, 1), (name, 2), (name, 3)]
    parsed = parse_bar_lines(lines).collect()
    assert {r.contract for r in parsed} == {"AAA 03-26.Last+x"} and not any(r.corrupt for r in parsed)


def test_missing_text_path_raises(spark, scratch):
    try:
        read_export_files(spark, f"{scratch}/nothing-here").collect()
    except Exception as err:
        assert "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)
    else:
        raise AssertionError("a missing path must raise")


def test_day_analysis_of_chosen_contracts(spark, sf_small):
    days = tables.classified(spark, sf_small)
    name = days.agg(F.min("contract")).first()[0]
    assert same(days.where(F.col("contract") == name), tables.analyze_days(spark, sf_small, [name]))


def test_union_contracts_names_each_table(spark, sf_small):
    from barstats.sources.bars import union_contracts

    raw = tables.raw_bars(spark, sf_small)
    names = [r.contract for r in raw.select("contract").distinct().collect()]
    parts = {n: raw.where(F.col("contract") == n).drop("contract") for n in names}
    gathered = union_contracts(parts)
    assert gathered.columns == raw.columns
    assert same(raw, gathered)


def test_large_text_file_is_split_and_numbered_exactly(spark, scratch):
    folder = f"{scratch}/big"
    os.makedirs(folder)
    # Made-up export lines, enough to span many small splits.
    lines = [f"20250106 {h:02d}{m:02d}00;20000;20001;19999;20000;{i}" for i, (h, m) in
             enumerate((h, m) for h in range(24) for m in range(60))]
    with open(os.path.join(folder, "BIG.txt"), "w", newline="") as fh:
        fh.write("\r\n".join(lines) + "\r\n")
    with open(os.path.join(folder, "SMALL.txt"), "w", newline="") as fh:
        fh.write("\n".join(lines[:5]))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 10
        rows = read_export_files(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = sorted((r.line_no, r.line) for r in rows if r.file_name == "BIG.txt")
    assert [n for n, _ in big] == list(range(1, len(lines) + 1))
    assert [line.rstrip("\r") for _, line in big] == lines
    small = sorted((r.line_no, r.line) for r in rows if r.file_name == "SMALL.txt")
    assert small == [(i + 1, line) for i, line in enumerate(lines[:5])]
