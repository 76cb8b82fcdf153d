"""Exact search for the vectors with the highest inner products, by a threshold algorithm.

In each block of candidates every dimension has a list of them sorted by its component. For a
query all lists are read from the end that raises the score; what they show is scored in full.
The components at the places reached bound the score of every candidate not yet seen: once the
bound is below the kth best score, the rest can't be among the k best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barstats.llm.tables import matrix, usable_vectors

CANDIDATES, QUERIES = 8192, 1024
FOUND = "query_id long, vec_id long, score long"


class SortedLists:
    """A block of candidates with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best candidates other than ``query_id``, ties to smaller ids."""
        n = len(self.ids)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        rising, falling = query[up], query[down]
        seen = np.zeros(n, dtype=bool)
        best_ids = np.array([], dtype=np.int64)
        best = np.array([], dtype=self.vectors.dtype)
        depth, step = 0, max(16, n // 64)
        while depth < n:
            reach = min(n, depth + step)
            fresh = np.zeros(n, dtype=bool)
            fresh[self.order[n - reach: n - depth, up]] = True
            fresh[self.order[depth:reach, down]] = True
            if reach == n:
                fresh[:] = True  # candidates that no list ranks, for a query of zeros
            rows = np.flatnonzero(fresh & ~seen)
            seen |= fresh
            scores = self.vectors[rows] @ query
            rows, scores = rows[(own := self.ids[rows] != query_id)], scores[own]
            if len(best) == k:
                rows, scores = rows[(good := scores >= best[-1])], scores[good]
            elif len(scores) > k:
                rows, scores = rows[(good := scores >= np.partition(scores, -k)[-k])], scores[good]
            best_ids, best = np.r_[best_ids, self.ids[rows]], np.r_[best, scores]
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
            depth, step = reach, step * 2
            if depth < n and len(best) == k:
                bound = self.sorted[n - 1 - depth, up] @ rising + self.sorted[depth, down] @ falling
                if bound < best[-1]:
                    break
        return best_ids, best


def exact_type(candidates: np.ndarray, queries: np.ndarray) -> type:
    """A number type in which all inner products of these whole numbers are exact."""
    most = float(np.abs(candidates).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, candidates.shape[1])
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else object


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best vectors for each query, itself excluded.

    Components are first turned into floor(``scale`` * x), so scores are whole numbers and the
    same on every machine; equal scores rank by vec_id. Vectors that are null, empty or hold
    null or non-finite components take no part. A shorter vector counts as filled with zeros.
    Fewer than ``k`` rows come back where there are fewer candidates, none for empty tables.
    Scores beyond the range of a long stop at its ends. Repeated rows are candidates each.
    """
    def whole(df: DataFrame) -> DataFrame:
        return usable_vectors(df, id_column, vector_column).withColumn(
            "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))

    candidates, asked = whole(vectors), whole(queries)
    blocks = max(1, -(-candidates.count() // CANDIDATES))
    query_blocks = max(1, -(-asked.count() // QUERIES))
    units = blocks * query_blocks
    unit = (F.col("block") * query_blocks + F.col("query_block")).alias("unit")
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    own = lambda n, name: F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(name)
    left = candidates.select("*", own(blocks, "block"), every(query_blocks, "query_block")).select(unit, "vec_id", "vector")
    right = asked.select("*", own(query_blocks, "query_block"), every(blocks, "block")).select(unit, "vec_id", "vector")

    def search(block: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if block.num_rows and wanted.num_rows:
            a, q = matrix(block["vector"]), matrix(wanted["vector"])
            width = max(a.shape[1], q.shape[1])
            a, q = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, q))
            kind = exact_type(a, q)
            if kind is object:
                a, q = (np.array([[int(x) for x in row] for row in m], dtype=object) for m in (a, q))
            lists = SortedLists(block["vec_id"].to_numpy(), a.astype(kind))
            for query_id, query in zip(wanted["vec_id"].to_pylist(), q.astype(kind)):
                ids, scores = lists.best(query_id, query, k)
                found.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.array([], dtype=np.int64)] * 3
        limit = 2**63 - 1
        scores = [max(-limit - 1, min(limit, int(x))) for x in columns[2]]
        return pa.table({"query_id": columns[0].astype(np.int64), "vec_id": columns[1].astype(np.int64), "score": pa.array(scores, pa.int64())})

    near = left.repartition(units, "unit").groupBy("unit").cogroup(
        right.repartition(units, "unit").groupBy("unit")).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
