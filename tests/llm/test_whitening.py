"""Whitening against known spectra and a direct computation, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from barstats.llm.spectral import principal_components
from barstats.llm.whitening import deviation, fit_whitening

SCHEMA = "vec_id long, vector array<long>, whitened string"


@pytest.mark.parametrize("spectrum", [
    [2.0], [1.0, 2.0], [3, 3, 3, 1, 1, 0], [2, 2, 2, 2], [1e6, 1e3, 1, 1e-3, 0, 0], [1.0, 2.0, 3.0], list(range(1, 60))])
def test_components_of_known_spectra(spectrum):
    rng = np.random.default_rng(3)
    basis, _ = np.linalg.qr(rng.standard_normal((len(spectrum), len(spectrum))))
    values, vectors = principal_components(basis * np.array(spectrum, float) @ basis.T)
    assert np.allclose(values, sorted(spectrum, reverse=True), rtol=0, atol=1e-14 * max(spectrum) * len(spectrum))
    assert np.allclose(vectors.T @ vectors, np.eye(len(spectrum)), atol=1e-13)
    assert np.allclose(vectors * values @ vectors.T, basis * np.array(spectrum, float) @ basis.T, atol=1e-13 * max(spectrum))


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(4)
    rows = (rng.standard_normal((500, 6)) @ rng.standard_normal((6, 6)) * 50 + 1_000_000).astype(int)
    rows[:, 5] = 7  # a dimension without variance has no component
    rows[100:200] = rows[100]
    df = spark.createDataFrame([(None if i == 3 else i, x.tolist(), "x") for i, x in enumerate(rows)], SCHEMA).repartition(7)
    model = fit_whitening(df, components=4)
    found = model.apply(df).withColumn("deviation", deviation(F.col("vector"), model)).collect()
    white = np.array([r["whitened"] for r in found])
    assert white.shape == (500, 4) and sum(r["vec_id"] is None for r in found) == 1
    assert np.allclose(white.T @ white / 500, np.eye(4), atol=1e-9) and model.identity_error(df) < 1e-9
    values = np.linalg.eigvalsh(np.cov(rows.T, bias=True))[::-1]
    assert np.allclose(model.explained, values[:4] / values.sum(), rtol=1e-9)
    total = rows.sum(axis=0)
    assert {r["vec_id"]: r["deviation"] for r in found if r["vec_id"]} == {
        i: int(((500 * x - total) ** 2).sum()) for i, x in enumerate(rows) if i not in (0, 3)}
    assert fit_whitening(df).directions.shape == (6, 5)


def test_tables_without_variance(spark):
    for rows in ([], [(1, [5, 5], "x")], [(1, [5, 5], "x"), (2, [5, 5], "x")]):
        df = spark.createDataFrame(rows, SCHEMA)
        model = fit_whitening(df)
        found = model.apply(df).withColumn("deviation", deviation(F.col("vector"), model)).collect()
        assert [(r["whitened"], r["deviation"]) for r in found] == [([], 0)] * len(rows) and model.identity_error(df) == 0
