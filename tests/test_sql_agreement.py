"""Every query with a SQL statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from barstats.plans import sql, tables
from tests.compare import differences

INPUTS = ("bar_history", "bar_files", "forecast_requests", "contract_pairs", "tick_sizes")
# Queries stated in SQL whose Spark side is a library function of (spark, data_dir).
NAMES = sorted(n for n in sql.all_sql() if hasattr(tables, n))


def duck(data_dir: str):
    con = duckdb.connect()
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_dir, name):
    df = getattr(tables, name)(spark, data_dir)
    rel = duck(data_dir).execute(sql.all_sql()[name])
    got = differences(df.collect(), df.columns, rel.fetchall(), [d[0] for d in rel.description])
    assert not got, "\n".join(got)
