"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A document's fingerprint has a bit set where more than half of its shingles' hashes have it.
Two fingerprints within ``max_bits`` of each other agree on at least two of ``max_bits + 2``
parts, so every pair of parts is a search key, and each close pair shares one. Rows under a
key are compared bit-sliced: bit planes are stored vertically, one word holds the same bit of
64 rows, and counters made of such words add up 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barstats.llm.components import components, forest, merged
from barstats.llm.tables import block_pairs, group_starts, saved, whole_groups

BITS = 64
BLOCK = 2048
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: The bits set in each byte value, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, unsigned.

    Only A-Z are lower-cased and only ASCII white space splits words. A text with fewer words
    than a shingle is hashed whole; one without words (or a null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=seed), shingles), dtype="<u8")
    by_byte = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row of ``docs``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), shingle_words) for x in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, fingerprint long")


def planes(values: np.ndarray) -> np.ndarray:
    """Bit planes: row b holds bit b of all values, 64 of them to a word, zero-filled."""
    padded = np.zeros(-(-len(values) // 64) * 64, dtype="<u8")
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def close_at(columns: np.ndarray, apart: np.ndarray, lag: int, max_bits: int) -> np.ndarray:
    """Rows i whose value is within ``max_bits`` of that of row i + ``lag``.

    ``apart``: packed bits of the rows that are not to be compared. The counters start so high
    that a distance above ``max_bits`` carries out of the top one; blocks of 64 rows in which
    every row has done so are abandoned.
    """
    places = int(max_bits).bit_length()
    start = (1 << places) - 1 - max_bits
    words = np.flatnonzero(apart != FULL)
    over = apart[words]
    counters = [np.full(len(words), FULL if start >> i & 1 else 0, dtype=np.uint64) for i in range(places)]
    skip, bits = divmod(lag, 64)
    for bit in range(BITS):
        plane = columns[bit]
        other = plane[words + skip] >> np.uint64(bits)
        if bits:
            other |= plane[words + skip + 1] << np.uint64(64 - bits)
        carry = plane[words] ^ other
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        over |= carry
        if bit % 8 == 7:
            live = over != FULL
            if not live.all():
                words, over, counters = words[live], over[live], [c[live] for c in counters]
            if not len(words):
                break
    bits_left = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, place = np.nonzero(bits_left)
    return words[row] * 64 + place


def linked(values: np.ndarray, groups: np.ndarray, max_bits: int) -> np.ndarray:
    """Label the rows so that close values of one group share a label; groups are sorted."""
    labels = np.arange(len(values))
    rows, lag = labels, 1
    while len(rows):
        own = groups[rows]
        starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        sizes = np.diff(np.r_[starts, len(own)])
        rows = rows[np.repeat(sizes > lag, sizes)]
        if not len(rows):
            break
        own, n = groups[rows], -(-len(rows) // 64) * 64
        # Two words more, so that a lagged read never passes the end.
        columns = np.pad(planes(values[rows]), ((0, 0), (0, lag * 8 // 64 + 2)))
        for step in range(lag, min(lag * 8, int(sizes.max()))):
            apart = np.ones(n, dtype=bool)
            apart[: len(own) - step] = own[step:] != own[:-step]
            close = close_at(columns, np.packbits(apart, bitorder="little").view("<u8"), step, max_bits)
            if len(close):
                labels = merged(labels, rows[close], rows[close + step])
        lag *= 8
    return labels


def near_duplicates(docs: DataFrame, max_bits: int = 2, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): one row per document.

    Documents link where their fingerprints differ in ``max_bits`` bits or fewer;
    ``component_id`` is the smallest doc_id reachable by links, itself included. Equal
    fingerprints are compared once, as one value. Null texts and texts without words have
    fingerprint 0 and link like any other. A row without doc_id keeps a null doc_id and takes
    the component of its fingerprint. Other columns of ``docs`` are not read.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    values = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    edges = close_edges(values.filter("first_id is not null"), max_bits)
    found = components(edges)
    classes = values.join(found, values.first_id == found.node, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def close_edges(values: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) between first_ids that connect all values within ``max_bits``."""
    parts = max_bits + 2
    cuts = [BITS * i // parts for i in range(parts + 1)]
    masks = [sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in pair) for pair in combinations(range(parts), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    keyed = block_pairs(values.withColumn("key", F.explode(keys)), "key", "fingerprint", BLOCK)
    unit = ["key", "left_block", "right_block"]

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, unit):
            starts = group_starts(table, unit)
            groups = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, table.num_rows]))
            labels = linked(table["fingerprint"].to_numpy().view(np.uint64), groups, max_bits)
            a, b = forest(labels, table["first_id"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return keyed.repartition(*unit).sortWithinPartitions(*unit).select(*unit, "fingerprint", "first_id").mapInArrow(
        edges, "a long, b long")
