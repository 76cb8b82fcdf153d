"""Near-duplicate embeddings, found by sorting along random projections.

Each pass cuts many random projections at their medians and orders all vectors by the sides on
which they lie. Vectors at a small angle share most sides and so tend to stand close: every vector
is compared with those in its own and the next block of the order. Passes differ in their
projections. Their number is measured on all vectors, so that few pairs are missed at any size of the
table, also where vectors crowd together. Verified pairs join into groups; inside each group, links
are then counted exactly, so that a group larger than a window loses none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barstats.llm.components import components, forest, merged
from barstats.llm.tables import block_pairs, group_starts, matrix, saved, usable_vectors, whole_groups

WINDOW = 256
BLOCK = 1024
BITS = 62
MISS = 0.01
SEED = 20
#: Medians and the number of passes are measured on all vectors, in groups of about this many, dealt by a hash.
GROUP = 4096
TRIALS = 48


def unit_rows(column: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """The vectors scaled to length 1; scaled to their largest part first, against overflow."""
    rows = matrix(column)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows if width is None else np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


def directions(k: int, width: int) -> np.ndarray:
    """The random directions of pass ``k``, as columns."""
    return np.random.default_rng([SEED, k]).standard_normal((width, BITS))


def medians(units: np.ndarray, k: int) -> np.ndarray:
    """Where to cut the projections of pass ``k`` so that each part holds half of ``units``."""
    return np.median(units @ directions(k, units.shape[1]), axis=0) if len(units) else np.zeros(BITS)


def signature(units: np.ndarray, k: int, cuts: np.ndarray) -> np.ndarray:
    """The sides of all cuts on which each vector lies, the first one as highest bit."""
    return (units @ directions(k, units.shape[1]) > cuts) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def groups_of(rows: int) -> int:
    return max(1, ceil(rows / GROUP))


def trials(units: np.ndarray, rows: int, min_cosine: float) -> np.ndarray:
    """How often pairs just at ``min_cosine`` come to stand within a window, in trial passes over a group.

    Each vector gets a made-up partner at that cosine. Entry n counts the vectors that stood near
    theirs in n of TRIALS passes; the last entry counts all cases within twice the distance. Where
    vectors crowd together, more of them lie between the two. Of ``rows`` vectors in all, the group
    has its share within a window, but 4 at least.
    """
    away = np.random.default_rng(SEED).standard_normal(units.shape)
    away -= (away * units).sum(axis=1, keepdims=True) * units
    length = np.linalg.norm(away, axis=1, keepdims=True)
    partners = min_cosine * units + np.sqrt(1 - min_cosine**2) * away / np.where(length > 0, length, 1)
    seen = max(WINDOW / groups_of(rows), 4.0)
    near, nearer = 0, np.zeros(len(units), dtype=np.int64)
    for k in range(TRIALS):
        cuts = medians(units, k)
        signs = signature(units, k, cuts)
        order = np.sort(signs)
        apart = np.abs(np.searchsorted(order, signature(partners, k, cuts)) - np.searchsorted(order, signs))
        near += int((apart <= 2 * seen).sum())
        nearer += apart <= seen
    return np.r_[np.bincount(nearer, minlength=TRIALS + 1), near]


def passes_for(counts: np.ndarray, rows: int) -> int:
    """Passes after which pairs are missed with a chance below MISS, from the summed ``trials`` of all groups.

    A window of a very large table is too small to be seen in a group; the chance is then carried on
    from the windows that can be seen.
    """
    vectors, near = counts[:-1], counts[-1]
    if vectors.sum() < 2:
        return 1
    times = np.arange(TRIALS + 1)
    found = (times + 0.5) / (TRIALS + 1)
    reach = WINDOW / groups_of(rows)
    found *= min(1.0, vectors @ times / max(1, near)) ** log2(max(reach, 4.0) / reach)
    passes = 1
    while np.average((1 - found) ** passes, weights=vectors) > MISS:
        passes += 1
    return passes


def measured(values: DataFrame, rows: int, min_cosine: float, width: int) -> list[np.ndarray]:
    """The cuts of every pass that is needed: medians over all vectors, as means over groups of them."""
    dealt = values.select(F.pmod(F.xxhash64(F.lit(SEED), "vec_id"), F.lit(groups_of(rows))).alias("part"), "vector")

    def summed(measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum over all groups of a row of numbers for each."""
        def numbers(group: pa.Table) -> pa.Table:
            found = measure(unit_rows(group["vector"], width))
            return pa.table({"place": np.arange(len(found)), "value": found.astype(np.float64)})

        found = dealt.groupBy("part").applyInArrow(numbers, "place long, value double").groupBy("place").agg(
            F.sum("value").alias("value")).toArrow().sort_by("place")
        return found["value"].to_numpy()

    if not rows:
        return [np.zeros(BITS)]
    passes = passes_for(summed(lambda units: trials(units, rows, min_cosine)), rows)
    total = summed(lambda units: len(units) * np.concatenate([medians(units, k) for k in range(passes)]))
    return list((total / rows).reshape(passes, BITS))


def signatures(values: DataFrame, cuts: list[np.ndarray], width: int) -> DataFrame:
    """For each pass a row with the sides of its cuts on which the vector lies."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_rows(batch["vector"], width)
            for k, own in enumerate(cuts):
                signs = signature(units, k, own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(signs), k, dtype=np.int32)), pa.array(signs), batch["vec_id"], batch["vector"]],
                    ["pass", "signature", "vec_id", "vector"])

    return values.select("vec_id", "vector").mapInArrow(rows, "pass int, signature long, vec_id long, vector array<double>")


def neighbour_edges(values: DataFrame, min_cosine: float, cuts: list[np.ndarray], width: int) -> DataFrame:
    """Edges (a, b) that connect the pairs found in the windows of all passes."""
    order = ["pass", "signature", "vec_id"]
    ordered = saved(
        signatures(values, cuts, width).repartitionByRange(*order).sortWithinPartitions(*order)
        .select("vec_id", "vector", F.monotonically_increasing_id().alias("place")), "ordered")
    # Places count from 0 in each partition; the sizes of the partitions before it are added.
    part = F.shiftright("place", 33)
    before = ordered.groupBy(part.alias("part")).count().select(
        "part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    block = ((F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("before")) / WINDOW).cast("long")
    dealt = ordered.join(F.broadcast(before), part == F.col("part")).withColumn("own", block).select(
        F.explode(F.array("own", F.col("own") - 1)).alias("block"), "own", "vec_id", "vector")

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["block"]):
            cuts = np.r_[group_starts(table, ["block"]), table.num_rows]
            units, ids = unit_rows(table["vector"]), table["vec_id"].to_numpy()
            own = table["own"].to_numpy() == table["block"].to_numpy()
            for a, b in zip(cuts, cuts[1:]):
                rows = np.flatnonzero(own[a:b])
                left, right = np.nonzero(units[a:b][rows] @ units[a:b].T >= min_cosine)
                if len(left) > len(rows):
                    parents, children = forest(merged(np.arange(b - a), rows[left], right), ids[a:b])
                    yield pa.RecordBatch.from_arrays([pa.array(parents), pa.array(children)], ["a", "b"])

    return dealt.repartition("block").sortWithinPartitions("block").mapInArrow(edges, "a long, b long")


def link_counts(members: DataFrame, min_cosine: float) -> DataFrame:
    """(vec_id, others): how many vectors of its component each one links with, copies counted."""
    unit = ["component", "left_block", "right_block"]

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, unit):
            cuts = np.r_[group_starts(table, unit), table.num_rows]
            units, ids, copies = unit_rows(table["vector"]), table["vec_id"].to_numpy(), table["copies"].to_numpy()
            own, left, right = (table[c].to_numpy() for c in ("own_block", "left_block", "right_block"))
            others = np.zeros(len(ids), dtype=np.int64)
            for a, b in zip(cuts, cuts[1:]):
                linked = units[a:b] @ units[a:b].T >= min_cosine
                if left[a] != right[a]:
                    linked &= own[a:b, None] != own[None, a:b]
                np.fill_diagonal(linked, False)
                others[a:b] = linked @ copies[a:b]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(others)], ["vec_id", "others"])

    dealt = block_pairs(members, "component", "vec_id", BLOCK)
    return dealt.repartition(*unit).sortWithinPartitions(*unit).select(
        *unit, "own_block", "vec_id", "copies", "vector").mapInArrow(
        counts, "vec_id long, others long").groupBy("vec_id").agg(F.sum("others").alias("others"))


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.9, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept): one row per vector.

    Vectors link at a cosine of ``min_cosine`` or more, in double precision. ``component_id``
    is the smallest vec_id reachable by links, itself included; that vector is the one kept.
    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing and are kept. Equal vectors are compared once and all counted. A shorter vector
    counts as filled with zeros. A row without id keeps a null id and links with nothing.
    """
    nonzero = usable_vectors(vectors, id_column, vector_column).filter(F.exists("vector", lambda x: x != 0))
    keyed = nonzero.withColumn("high", F.xxhash64("vector")).withColumn("low", F.xxhash64(F.lit(SEED), "vector"))
    values = saved(keyed.groupBy("high", "low").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")
    size = values.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    cuts = measured(values, size[0], min_cosine, size[1])
    found = components(neighbour_edges(values, min_cosine, cuts, size[1]))
    members = values.join(found, values.vec_id == found.node).select("component", "vec_id", "copies", "vector")
    classes = (
        values.drop("vector").join(link_counts(members, min_cosine), "vec_id", "left")
        .join(found, F.col("vec_id") == F.col("node"), "left")
        .select("high", "low", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
    )
    linked = keyed.select("vec_id", "high", "low").join(classes, ["high", "low"]).select("vec_id", "n_links", "component_id")
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"))
    return rows.join(linked.distinct(), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"))
