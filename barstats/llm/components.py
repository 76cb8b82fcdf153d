"""Connected components of a graph held as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barstats.llm.tables import saved

FAN_OUT = 16


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that ``edges`` (a, b) names.

    ``component`` is the smallest node reachable. In each round every component joins the
    smallest component that touches it, and two steps of such joins are followed at once, so
    that long chains need few rounds. Loops and repeated edges are allowed; an empty edge
    table gives an empty result.
    """
    both = saved(
        edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))).filter("a <> b").distinct(), "edges")
    labels = saved(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        .select("node", F.least("node", "b").alias("component")), "labels")
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("b"), F.col("component").alias("near")), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        )
        touched = labels.join(near, "node").withColumn("near", F.least("near", "component"))
        joins = touched.groupBy("component").agg(F.min("near").alias("target"))
        further = joins.select(F.col("component").alias("target"), F.col("target").alias("beyond"))
        joins = joins.join(further, "target").select("component", "beyond")
        moved = saved(
            labels.join(joins, "component")
            .select("node", F.col("beyond").alias("component"), (F.col("beyond") != F.col("component")).alias("moved")),
            "labels")
        labels = moved.select("node", "component")
        if moved.filter("moved").isEmpty():
            return labels


def merged(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``labels`` (each row's group) after joining the groups of rows ``left`` and ``right``."""
    labels = labels.copy()
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        low, high = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        np.minimum.at(labels, high, low)
        while (labels != (jumped := labels[labels])).any():
            labels = jumped


def forest(labels: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (as two columns of ``ids``) that connect the rows of equal label.

    Each row but a group's first is tied to an earlier one, in a tree in which no row has more
    than FAN_OUT followers: short paths, and no node with a great many edges.
    """
    order = np.argsort(labels, kind="stable")
    grouped = labels[order]
    first = np.flatnonzero(np.r_[True, grouped[1:] != grouped[:-1]]) if len(order) else order
    start = np.repeat(first, np.diff(np.r_[first, len(order)]))
    place = np.arange(len(order)) - start
    child = np.flatnonzero(place > 0)
    parent = start[child] + (place[child] - 1) // FAN_OUT
    return ids[order[parent]], ids[order[child]]
