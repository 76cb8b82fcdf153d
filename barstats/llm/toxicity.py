"""Toxicity of texts by a weighted lexicon, matched in one pass over disguised spellings too.

Texts are folded first: case, letters of other scripts that look Latin, and digits and signs
written for letters. An Aho-Corasick automaton then finds all terms at once. The score is the
weight of the terms found, less that of harmless phrases around them, against the length.

Terms are whole words or word beginnings. A short built-in list is completed from labelled
texts by all words that occur almost only in toxic ones. Of the word beginnings that do, those are
taken that explain the most toxic texts which no earlier term explains.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log2
from unicodedata import category

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barstats.llm.tables import saved

#: Insults that are weighed from the start, as whole words.
INSULTS = ("idiot", "moron", "scum", "stupid", "loser", "pathetic", "worthless", "disgusting")
#: Harmless phrases that hold a term.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "sore loser rule", "pond scum")
#: Letters of other scripts that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ј": "j", "ѕ": "s",
    "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "ԁ": "d", "ɡ": "g", "ⅼ": "l",
    "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ι": "i", "κ": "k", "ν": "v", "τ": "t", "υ": "u",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}
#: Invisible characters that can stand inside a word.
INVISIBLE = "­​‌‍⁠﻿"


class Folding(dict):
    """A table for str.translate that completes itself: what isn't part of a word becomes a space."""

    def __missing__(self, code: int) -> int | str:
        self[code] = code if category(chr(code))[0] in "LNM" else " "
        return self[code]


FOLD = Folding(
    {i: " " for i in range(128) if not chr(i).isalnum()}
    | {0xFF41 + i: chr(97 + i) for i in range(26)}
    | {ord(k): v for k, v in LOOKALIKES.items()}
    | {ord(x): None for x in INVISIBLE}
)
STEMS = range(4, 8)
SAMPLE = 20_000
MOST_TERMS = 3_000
#: Fewer toxic texts than this can share a random word by chance.
MIN_TEXTS = 5
MIN_PURITY = 0.95
#: The score at which a text counts as toxic.
THRESHOLD = 0.7


def fold(text: str) -> str:
    """Lower case without disguises; a space before and after every word."""
    return f" {text.lower().translate(FOLD)} "


def terms_of(text: str) -> set[str]:
    """The words of a text (" word ") and their beginnings (" wor")."""
    words = set(fold(text).split())
    return {f" {word} " for word in words} | {f" {word[:n]}" for word in words for n in STEMS if len(word) > n}


@dataclass(frozen=True)
class Lexicon:
    """Weights of terms, harmless phrases, and the density at which a text is toxic."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    toxic_density: float = 0.1

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, weight)
        for phrase in self.exceptions:
            inside = sum(weight for term, weight in self.weights.items() if term in f" {phrase} ")
            if inside:
                found.add_word(f" {phrase} ", -inside)
        found.make_automaton()
        return found

    def density(self, text: Column) -> Column:
        """Weight found in a text column for each doubling of the text's length in characters."""
        def weigh(text: str | None, automaton: ahocorasick.Automaton) -> float:
            if not text:
                return 0.0
            return max(0.0, sum(weight for _, weight in automaton.iter(fold(text)))) / log2(2 + len(text))

        @F.pandas_udf("double")
        def densities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            automaton = self.automaton()
            for texts in batches:
                yield pd.Series([weigh(text, automaton) for text in texts], dtype=float)

        return densities(text)

    def score(self, text: Column) -> Column:
        """The score of a text column: 0 without a match, THRESHOLD at ``toxic_density``, below 1."""
        half = self.toxic_density * (1 / THRESHOLD - 1)
        return 1 - half / (self.density(text) + half)


def labelled(docs: DataFrame, labels: DataFrame, column: str, sample: int) -> DataFrame:
    """Texts of up to ``sample`` labelled documents, chosen by a hash of doc_id, as (text, label)."""
    chosen = labels.filter(F.col(column).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(column).cast("long").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(sample)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """A lexicon from ``labels`` (doc_id, toxic 0/1) and their texts in ``docs``.

    Reads at most ``sample`` labelled texts and weighs the MOST_TERMS most frequent terms; all that
    reaches the driver is bounded by these.
    Without labels the built-in insults are the lexicon.
    """
    texts = saved(labelled(docs, labels, "toxic", sample), "labelled")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                (toxic if label else clean).update(terms_of(text or ""))
            terms = list(toxic | clean)
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in (toxic, clean))],
                ["term", "toxic", "clean"])

    totals = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    rate = F.col("toxic") / F.lit(max(1, n_toxic))
    counts = texts.mapInArrow(counted, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    candidates = counts.filter(F.col("toxic") >= MIN_TEXTS).filter(
        rate >= MIN_PURITY * (rate + F.col("clean") / F.lit(max(1, n_clean)))).orderBy(
        F.desc(F.col("toxic") - F.col("clean")), F.desc(F.length("term")), "term").limit(MOST_TERMS).collect()
    odds = {r["term"]: log((r["toxic"] + 0.5) / (n_toxic + 1)) - log((r["clean"] + 0.5) / (n_clean + 1)) for r in candidates}
    # An insult that no labelled text holds weighs as much as the clearest term.
    clearest = max(odds.values(), default=1.0)
    weights = {f" {word} ": odds.get(f" {word} ", clearest) for word in INSULTS} | {
        term: weight for term, weight in odds.items() if term.endswith(" ")} | {
        term: odds[term] for term in explaining(texts, list(odds))}
    lexicon = Lexicon(weights)
    found = texts.select(lexicon.density(texts["text"]), F.col("label").cast("double")).collect()
    return Lexicon(weights, toxic_density=best_cut(np.array(found, dtype=float).reshape(-1, 2)))


def explaining(texts: DataFrame, terms: list[str]) -> list[str]:
    """Terms that occur in toxic texts without any term chosen before, most frequent first."""
    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for i, term in enumerate(terms):
            automaton.add_word(term, i)
        automaton.make_automaton()
        for batch in batches:
            found = [sorted({i for _, i in automaton.iter(fold(x.as_py() or ""))}) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], ["terms"])

    if not terms:
        return []
    open_texts = [set(r["terms"]) for r in texts.filter("label = 1").select("text").mapInArrow(present, "terms array<int>").collect()]
    chosen = []
    while True:
        counts = Counter(i for found in open_texts for i in found)
        # Of equally frequent terms the first candidate: the purest and most specific.
        best = max(counts, key=lambda i: (counts[i], -i), default=None)
        if best is None or counts[best] < MIN_TEXTS:
            return chosen
        chosen.append(terms[best])
        open_texts = [found for found in open_texts if best not in found]


def best_cut(found: np.ndarray) -> float:
    """The density that parts toxic rows (density, 1) from clean ones with the fewest errors."""
    if not len(found):
        return Lexicon.toxic_density
    values, label = found[np.argsort(found[:, 0], kind="stable")].T
    # A cut before row i misses the toxic rows before it and accuses the clean ones from it on.
    errors = np.r_[0, np.cumsum(label == 1)] + np.r_[np.cumsum((label == 0)[::-1])[::-1], 0]
    edges = np.r_[0, values, values[-1] * 2]
    # Nearer to the clean side: a new text may hold one term where the labelled ones hold several.
    cuts = edges[:-1] + (edges[1:] - edges[:-1]) / 8
    usable = (edges[1:] > edges[:-1]) & (cuts > 0)
    return float(cuts[usable][np.argmin(errors[usable])]) if usable.any() else Lexicon.toxic_density


def toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score, predicted) of every row of ``docs``: 1 where the score is 0.7 or more.

    Null and empty texts score 0. Repeated rows and null doc_ids are kept as they are; other
    columns are not read.
    """
    return docs.select(F.col("doc_id").cast("long"), lexicon.score(docs["text"]).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
