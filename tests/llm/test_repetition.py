"""Suffix arrays, repeated substrings and periodic runs against brute force, on made-up texts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from barstats.llm import periodic_runs, repeated_lines, repeated_substrings
from barstats.llm.suffix_array import common_prefixes, eight_bytes, first_owners, suffix_order

DOCS = "doc_id long, text string, removed string, runs string, version long"


def docs_df(spark, rows):
    """Documents with columns named like results."""
    return spark.createDataFrame([(i, text, "x", "y", 7) for i, text in rows], DOCS)


def test_suffixes_are_sorted_and_know_their_common_prefixes():
    rng = np.random.default_rng(0)
    for _ in range(400):
        text = rng.integers(0, rng.choice([1, 2, 3, 256]), rng.integers(0, 150)).astype(np.uint8)
        text[len(text) // 2:][: len(text) // 3] = text[: len(text[len(text) // 2:][: len(text) // 3])]
        data, depth, words = text.tobytes(), int(rng.choice([5, 12, 20])), eight_bytes(text)
        order = suffix_order(text, words, depth)
        keys = [data[i: i + depth].ljust(depth, b"\0") for i in order]
        assert sorted(order.tolist()) == list(range(len(text))) and keys == sorted(keys)
        shared = common_prefixes(order, words, depth)
        for k in range(1, len(order)):
            if max(order[k - 1], order[k]) + depth <= len(data):
                assert (shared[k] == depth) == (keys[k - 1] == keys[k])
        starts = np.arange(max(0, len(text) - depth + 1))
        owners = rng.integers(0, 9, len(starts))
        first: dict[bytes, int] = {}
        for i in starts:
            first[data[i: i + depth]] = min(first.get(data[i: i + depth], 9), owners[i])
        assert first_owners(text, starts, owners, depth).tolist() == [first[data[i: i + depth]] for i in starts]


def order(doc_id: int | None, text: str | None) -> int:
    return repeated_substrings.UNNAMED + (xxhash.xxh64_intdigest(text or "", seed=42) >> 2) if doc_id is None else doc_id


def kept_by_brute_force(docs: list[tuple[int | None, str | None]], width: int) -> list[bytes]:
    known: dict[bytes, int] = {}
    # Rows without an id come last, by a hash of their text.
    keyed = [(order(i, text), (text or "").encode()) for i, text in docs]
    for i, text in keyed:
        for at in range(len(text) - width + 1):
            known[text[at: at + width]] = min(known.get(text[at: at + width], i), i)
    out = []
    for i, text in keyed:
        gone = set()
        for at in range(len(text) - width + 1):
            if known[text[at: at + width]] < i:
                gone.update(range(at, at + width))
        out.append(bytes(c for k, c in enumerate(text) if k not in gone))
    return out


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    prose = ["".join(rng.choices("abc def é中\n", k=rng.randint(0, 400))) for _ in range(60)]
    passage = "a passage that stands in very many of the documents, with its own beginning and end "
    rows = [(i, text[: len(text) // 2] + (passage if i % 3 == 0 else "") + text[len(text) // 2:]) for i, text in enumerate(prose)]
    rows += [(100 + i, prose[i % 4]) for i in range(40)]
    rows += [(200, None), (201, ""), (202, "short"), (203, "a" * 5000), (204, "a" * 700), (205, "nul\0" * 40), (206, "nul\0" * 30),
             (None, prose[0]), (None, "no id " * 30), (None, "no id " * 30), (207, prose[1]), (207, prose[2]), (207, prose[2])]
    return rows


def test_repeated_substrings_equal_brute_force(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(repeated_substrings, "BUCKET_BYTES", 5000)
    monkeypatch.setattr(repeated_substrings, "ARRAY_BYTES", 3000)
    monkeypatch.setattr(repeated_substrings, "TILE", 1500)
    monkeypatch.setattr(repeated_substrings, "SLICE_BYTES", 4000)
    monkeypatch.setattr(repeated_substrings, "LOT", 50)
    found = repeated_substrings.without_repeated_substrings(docs_df(spark, odd_texts).repartition(5)).collect()
    by_row = lambda row: (row[0] is None, row[0] or 0, row[1] or "", row[2])
    expected = [(i, text, kept) for (i, text), kept in zip(odd_texts, kept_by_brute_force(odd_texts, 50))]
    assert sorted(((r["doc_id"], r["text"], bytes(r["kept"])) for r in found), key=by_row) == sorted(expected, key=by_row)
    for r in found:
        text, ends = (r["text"] or "").encode(), [-1] + [s["start"] + s["length"] for s in r["removed"]]
        assert all(s["start"] > end for s, end in zip(r["removed"], ends))
        assert sum(s["length"] for s in r["removed"]) == len(text) - len(r["kept"])
        assert all(s["first_doc_id"] is None or s["first_doc_id"] < order(r["doc_id"], r["text"]) for s in r["removed"])


def runs_by_brute_force(words: list) -> list[tuple[int, int, int]]:
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            shorter = any(words[start: start + length - p] == words[start + p: start + length] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not shorter:
                found.add((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def test_periodic_runs_equal_brute_force(spark):
    rng = random.Random(1)
    rows: list[tuple[int | None, str | None]] = [(None, None), (None, "la la la la la la"), (0, ""), (1, " \n\t"), (2, "ha " * 40_000)]
    for i in range(3, 500):
        words = rng.choices("abcdefghijklmnop"[: rng.choice([1, 2, 3, 16])], k=rng.randint(0, 110))
        if len(words) > 8:
            start = rng.randrange(len(words))
            period = rng.randint(1, 1 + (len(words) - start) // rng.randint(3, 8))
            for k in range(start + period, min(len(words), start + period * rng.randint(3, 7) + rng.randint(0, period))):
                words[k] = words[k - period]
        rows.append((i, rng.choice([" ", "\n ", "\t"]).join(words)))
    found = periodic_runs.periodic_runs(docs_df(spark, rows + rows[:3])).collect()
    assert len(found) == len(rows) + 3
    for r in found:
        if r["doc_id"] == 2:
            assert [tuple(x) for x in r["runs"]] == [(0, 40_000, 1)] and r["collapsed"] == "ha"
            continue
        words = (r["text"] or "").encode().split()
        runs = runs_by_brute_force(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(x) for x in r["runs"]] == runs
        assert r["collapsed"].encode() == b" ".join(word for k, word in enumerate(words) if k not in gone)


def test_tables_without_rows(spark):
    empty = docs_df(spark, []).limit(0)
    assert repeated_substrings.without_repeated_substrings(empty).count() == 0
    assert periodic_runs.periodic_runs(empty).count() == 0


def test_parts_of_texts_take_little_memory():
    texts = pa.array(["\n".join(f"line {i} of text {k} differs" for i in range(200)) for k in range(100)])
    tracemalloc.start()
    parts = repeated_lines.part_columns(texts, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert parts.shape == (7, 20_000)
    assert peak < 200 * parts.shape[1]
