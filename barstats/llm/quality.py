"""Quality scores of texts from statistics of their characters and words.

Random Fourier features of the statistics stand in for a Gaussian kernel. A ridge regression on
them is fitted from normal equations that tasks sum over their rows; isotonic regression then
turns its output into the share of good texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barstats.llm.tables import saved
from barstats.llm.toxicity import labelled

SAMPLE = 20_000
FEATURES = 256
RIDGE = 1e-3
SUMS = 8
SEED = 7
#: The score from which a text is kept.
THRESHOLD = 0.3
#: Classes of bytes whose shares are statistics: upper case, lower case, digits, beyond ASCII, and signs apart.
CLASSES = [range(65, 91), range(97, 123), range(48, 58), range(128, 256), b" ", b"\n", b".", b",", b"!", b"|",
           b"#$%&*+/<=>@\\^_`{}~", b"\"'()-:;?[]"]
IN_CLASS = np.array([[b in c for c in CLASSES] for b in range(256)], dtype=np.float64)


def statistics(text: str | None) -> np.ndarray:
    """Sizes, shares of byte classes, and repetition of words and lines; all 0 for an empty text."""
    if not text:
        return np.zeros(len(CLASSES) + 7)
    data = text.encode("utf-8", "replace")
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    return np.r_[
        counts @ IN_CLASS / len(data), np.log1p(len(data)), np.log1p(len(words)), len(text) / n / 10,
        len(set(words)) / n, sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines), counts.max() / len(data)]


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; ``predict`` takes rows of statistics."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(SEED)
        directions = rng.standard_normal((rows.shape[1], FEATURES)) * np.sqrt(1 / rows.shape[1])
        phases = rng.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos(np.clip((rows - self.mean) / self.scale, -8, 8) @ directions + phases)
        return np.c_[waves * np.sqrt(2 / FEATURES), np.ones(len(rows))]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights, self.raw, self.calibrated)

    def score(self, text: Column) -> Column:
        """The score of a text column, from 0 to 1."""
        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            return pd.Series(self.predict(np.array([statistics(x) for x in texts]).reshape(len(texts), -1)))

        return scores(text)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """A classifier from ``labels`` (doc_id, quality 0/1) and their texts in ``docs``.

    Reads at most ``sample`` labelled texts. Without any, every text scores 1, so that no
    text is lost to an unfitted model.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(x.as_py()).tolist() for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch["label"]], ["x", "label"])

    texts = labelled(docs, labels, "quality", sample)
    rows = saved(texts.mapInArrow(measured, "x array<double>, label long"), "statistics")
    width = len(statistics(""))
    moments = rows.select(F.count("*"), *(f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(width))).first()
    if not moments[0]:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(FEATURES + 1), np.zeros(1), np.ones(1))
    mean, scale = np.array(moments[1: width + 1]), np.array(moments[width + 1:])
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0), np.zeros(FEATURES + 1), np.zeros(1), np.ones(1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(np.array(batch["x"].to_pylist()).reshape(-1, width))
            total += z.T @ np.c_[z, batch["label"].to_numpy()]
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = [np.frombuffer(r["total"]) for r in rows.repartition(SUMS).mapInArrow(sums, "total binary").collect()]
    total = np.sum(parts, axis=0).reshape(FEATURES + 1, FEATURES + 2)
    weights = np.linalg.solve(total[:, :-1] + RIDGE * moments[0] / FEATURES * np.eye(FEATURES + 1), total[:, -1])

    @F.pandas_udf("double")
    def raw(x: pd.Series) -> pd.Series:
        return pd.Series(model.features(np.stack(x.to_list()).reshape(-1, width)) @ weights)

    curve = IsotonicRegression(featuresCol="raw").fit(rows.select(raw("x").alias("raw"), F.col("label").cast("double")))
    return QualityModel(model.mean, model.scale, weights, curve.boundaries.toArray(), curve.predictions.toArray())


def quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, score, predicted) of every row of ``docs``: 1 where the score reaches ``threshold``.

    Null and empty texts are scored like any other. Repeated rows and null doc_ids are kept as
    they are; other columns are not read.
    """
    return docs.select(F.col("doc_id").cast("long"), model.score(docs["text"]).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
