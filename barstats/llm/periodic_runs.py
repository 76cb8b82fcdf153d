"""Maximal periodic runs of words in a text: passages that repeat the same words over and over.

Every word becomes a number, and all texts of a batch are searched together. Runs with periods of
up to three words are found by comparing each word with the ones just before it. Longer periods
are proposed by synchronising sets, one for each power of two T: of the words' T-word contexts,
those are selected whose hash is the smallest around, so that equal passages are marked at equal
places. Inside a run of period q, T <= q < 2T, a marked place and the next one with the same
2T-word context are exactly q words apart. Each proposal is checked by comparing words and is
extended as far as it goes. Contexts that repeat with a short period themselves are never
selected: they tie with each other and hold no longer period.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barstats.llm.tables import widened

#: A run repeats its period at least so often and has at least so many words.
MIN_PERIODS = 4
MIN_WORDS = 6
#: Periods found by direct comparison.
SHORT = 3
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD], dtype=np.uint64)
#: Texts of a batch are searched together up to so many bytes; a longer one is searched alone.
BATCH_BYTES = 8 << 20


def least(period: int) -> int:
    """The fewest words that make a run."""
    return max(MIN_WORDS, MIN_PERIODS * period)


def joined_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of contexts made of two halves."""
    mixed = (left ^ (left >> np.uint64(31))) * MIX[0] + (right ^ (right >> np.uint64(29))) * MIX[1]
    return (mixed ^ (mixed >> np.uint64(32))) * MIX[2]


def smallest_around(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, from each place on; ``width`` is above 1."""
    span, found = 1, values
    while 2 * span < width:
        found = np.minimum(found[:-span], found[span:])
        span *= 2
    return np.minimum(found[: len(values) - width + 1], found[width - span: width - span + len(values) - width + 1])


def same_for(words: np.ndarray, period: int) -> np.ndarray:
    """For each place how many words from it on equal the one ``period`` later, without a break."""
    same = np.r_[words[:-period] == words[period:], np.zeros(min(period, len(words)), dtype=bool)]
    breaks = np.flatnonzero(~same)
    return breaks[np.searchsorted(breaks, np.arange(len(same)))] - np.arange(len(same))


def matching(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements two views share; the longer they match, the larger the steps."""
    at, step, most = 0, 64, min(len(left), len(right))
    while at < most:
        differ = left[at: min(at + step, most)] != right[at: min(at + step, most)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return most


def smallest_period(words: np.ndarray, period: int) -> bool:
    """Whether a run's words have no shorter period; one would divide ``period``."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            shorter = period // factor
            if (words[:-shorter] == words[shorter:]).all():
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def short_runs(words: np.ndarray, same: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of runs whose period is at most SHORT."""
    for period, matches in enumerate(same, 1):
        starts = np.flatnonzero((matches >= least(period) - period) & np.r_[True, matches[:-1] == 0])
        for start in starts.tolist():
            length = int(matches[start]) + period
            if smallest_period(words[start: start + length], period):
                yield start, length, period


def proposals(words: np.ndarray, same: list[np.ndarray], longest: int) -> Iterator[tuple[int, int]]:
    """(place, period) pairs that may belong to runs with a period above SHORT."""
    with np.errstate(over="ignore"):
        context, size = words.astype(np.uint64) * MIX[2], 1
        # A run has four periods, each of at least ``size`` words.
        while MIN_PERIODS * size <= longest:
            double = joined_hash(context[:-size], context[size:])
            if 2 * size > SHORT + 1:
                values = context.copy()
                if size > 2 * SHORT:
                    for period, matches in enumerate(same, 1):
                        values[matches[: len(values)] >= size - period] = np.iinfo(np.uint64).max
                low = smallest_around(values, size + 1)
                places = np.arange(len(low))
                marked = ((values[: len(low)] == low) | (values[size: size + len(low)] == low)) & (low < np.iinfo(np.uint64).max)
                places = places[marked]
                order = places[np.argsort(double[places], kind="stable")]
                period = order[1:] - order[:-1]
                found = (double[order[1:]] == double[order[:-1]]) & (period >= max(size, SHORT + 1)) & (period < 2 * size)
                yield from zip(order[:-1][found].tolist(), period[found].tolist())
            context, size = double, size * 2


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence of numbers, by start, then period.

    ``longest`` bounds the length of a run, where the sequence consists of texts parted by
    numbers that occur once.
    """
    if len(words) < MIN_WORDS:
        return []
    same = [same_for(words, period) for period in range(1, min(SHORT, len(words) - 1) + 1)]
    found = set(short_runs(words, same))
    ends: dict[int, int] = {}
    for place, period in sorted(proposals(words, same, longest)):
        if place < ends.get(period, 0):
            continue
        after = matching(words[place:], words[place + period:])
        before = matching(words[:place][::-1], words[: place + period][::-1])
        ends[period] = place + after + 1
        length = before + after + period
        if length >= least(period) and smallest_period(words[place - before: place - before + length], period):
            found.add((place - before, length, period))
    return sorted(found)


def without_repetition(n_words: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which words stay if every run keeps only its first period."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) == 0


def searched(texts: list[str | None]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """The runs of each text and its words less their repetitions, joined by single spaces."""
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    split = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts]
    sizes = np.array([len(words) for words in split])
    starts = np.r_[0, np.cumsum(sizes + 1)]
    every = np.empty(starts[-1], dtype=np.int64)
    for i, words in enumerate(split):
        every[starts[i]: starts[i + 1] - 1] = [number[word] for word in words]
    every[starts[1:] - 1] = -1 - np.arange(len(split))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
    found = find_runs(every, int(sizes.max(initial=0)))
    owners = np.searchsorted(starts, [start for start, _, _ in found], side="right") - 1
    for owner, (start, length, period) in zip(owners.tolist(), found):
        runs[owner].append((start - int(starts[owner]), length, period))
    for words, own in zip(split, runs):
        if own:
            keep = without_repetition(len(words), own)
            words = [word for word, stays in zip(words, keep.tolist()) if stays]
        yield own, b" ".join(words).decode("utf-8", "surrogatepass")


def groups_by_size(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Consecutive texts of up to BATCH_BYTES characters together."""
    group: list[str | None] = []
    size = 0
    for text in texts:
        if group and size + len(text or "") > BATCH_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text or "")
    if group:
        yield group


def periodic_runs(docs: DataFrame, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the periodic runs of ``text`` and the text without their repetitions.

    Words are what stands between ASCII white space. A run is a stretch of words in which words
    ``period`` apart are equal, with at least MIN_PERIODS periods and MIN_WORDS words, that no
    neighbouring word continues; ``period`` is the smallest one. ``runs`` lists (start, length,
    period) in words from 0, by start, then period. ``collapsed`` joins the words by single
    spaces, less those that any run holds after its first period. Null and empty texts have no
    runs and an empty ``collapsed``. Columns with the names of the new ones are replaced.
    """
    rows = docs.drop(runs, collapsed)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            found = [pair for group in groups_by_size(batch["text"].to_pylist()) for pair in searched(group)]
            spans = [[dict(zip(("start", "length", "period"), run)) for run in own] for own, _ in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(spans, kind), pa.array([text for _, text in found], pa.string())],
                [*batch.schema.names, runs, collapsed])

    return rows.mapInArrow(search, widened(
        rows, f"`{runs}` array<struct<start: long, length: long, period: long>>, `{collapsed}` string"))
