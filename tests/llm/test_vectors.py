"""Vector operators against brute force, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from barstats.llm import near_vectors, nearest_vectors
from barstats.llm.components import components

SCHEMA = "vec_id long, embedding array<double>, score string, component string"
ODD = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [0.0, 0.0]]


def vectors_df(spark, rows, odd_from):
    """Vectors with ids from 0, then ones that can't be compared, and columns named like results."""
    given = [(i, [float(x) for x in row], "s", "c") for i, row in enumerate(rows)]
    return spark.createDataFrame(given + [(odd_from + i, x, "s", "c") for i, x in enumerate(ODD)], SCHEMA)


def test_nearest_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((300, 8)) / 3
    rows[100:180] = rows[7]  # many ties
    rows[0] = 0.001  # a query that scales to zeros
    df = vectors_df(spark, rows, 1000)
    found = nearest_vectors.nearest(df, df.filter("vec_id % 10 = 0"), k=5).collect()
    whole = np.vstack([np.floor(256 * rows), np.zeros((1, 8))]).astype(np.int64)
    ids = np.r_[np.arange(300), 1005]  # the zero vector takes part
    expected = set()
    for i in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        expected |= {(int(ids[i]), r, int(ids[j]), int(scores[j])) for r, j in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_threshold_search_stops_early_and_is_exact():
    rng = np.random.default_rng(6)
    vectors = np.floor(rng.exponential(20, (4000, 3))).astype(np.float32)
    lists = nearest_vectors.SortedLists(np.arange(4000), vectors)
    for i in range(20):
        ids, scores = lists.best(i, vectors[i], 5)
        expected = vectors @ vectors[i]
        order = [j for j in np.lexsort((np.arange(4000), -expected)) if j != i][:5]
        assert ids.tolist() == order and scores.tolist() == expected[order].tolist()


def test_huge_components_stay_exact():
    assert nearest_vectors.exact_type(np.array([[2.0**30]]), np.array([[2.0**30]])) is object


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 40)  # the large group is cut into pairs of blocks
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((60, 16))
    rows = np.vstack([centres, centres[:20] + rng.normal(0, 0.05, (20, 16)), centres[3] + rng.normal(0, 0.05, (150, 16)),
                      np.repeat(centres[5:6], 30, axis=0), centres[8:9] * 3])
    found = {r["vec_id"]: r for r in near_vectors.near_duplicates(vectors_df(spark, rows, 1000)).collect()}
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = units @ units.T >= 0.9
    component = np.arange(len(rows))
    for _ in rows:
        component = np.where(links, component, len(rows)).min(axis=1)
    assert [found[i]["n_links"] for i in range(len(rows))] == (links.sum(axis=1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(len(rows))] == component.tolist()
    assert all(found[i]["kept"] == (component[i] == i) for i in range(len(rows)))
    assert all((r["n_links"], r["component_id"], r["kept"]) == (0, i, True) for i, r in found.items() if i >= 1000)
    assert len(found) == len(rows) + len(ODD)


@pytest.mark.parametrize("mean_cosine, share", [(0.0, 1.0), (0.7, 1.0), (0.8, 0.33)])
def test_passes_find_planted_pairs_where_vectors_crowd(mean_cosine, share):
    """The signatures of all passes, without Spark: partners at a cosine of 0.91 stand within a window."""
    rng = np.random.default_rng(1)
    rows = rng.standard_normal((20_000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    crowd = int(share * len(rows))
    rows[:crowd] = np.sqrt(1 - mean_cosine) * rows[:crowd] + np.sqrt(mean_cosine) * np.eye(64)[0]
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    away = rng.standard_normal((500, 64))
    away -= (away * rows[:500]).sum(axis=1, keepdims=True) * rows[:500]
    partners = 0.91 * rows[:500] + np.sqrt(1 - 0.91**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    groups = np.array_split(rows[rng.permutation(len(rows))], 5)
    counts = sum(near_vectors.trials(group, len(rows), 0.9) for group in groups)
    found = np.zeros(500, dtype=bool)
    for k in range(near_vectors.passes_for(counts, len(rows))):
        cuts = np.mean([near_vectors.medians(group, k) for group in groups], axis=0)
        signs = near_vectors.signature(np.vstack([rows, partners]), k, cuts)
        place = np.argsort(np.argsort(signs, kind="stable"))
        found |= np.abs(place[:500] - place[len(rows):]) <= near_vectors.WINDOW
    assert found.mean() >= 0.98


def test_cuts_and_passes_are_measured_on_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "GROUP", 100)
    rows = np.random.default_rng(2).standard_normal((1000, 8)) + 1
    values = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, vector array<double>")
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    for k, cuts in enumerate(near_vectors.measured(values, 1000, 0.9, 8)[:3]):
        above = (units @ near_vectors.directions(k, 8) > cuts).mean(axis=0)
        assert np.abs(above - 0.5).max() < 0.03


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_vectors.near_duplicates(empty).count() == 0
    assert nearest_vectors.nearest(empty, empty).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 540)]
    edges = spark.createDataFrame(chain[::-1] + star + [(7, 7), (9, 8), (8, 9)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 540)} | {8: 8, 9: 8}
