"""Text operators against brute force and other libraries, on small made-up documents."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barstats.llm import (
    licenses, packing, quality, repeated_lines, simhash, token_counts, toxicity, word_encoding)
from barstats.llm.byte_bpe import vocabulary_path
from barstats.llm.queries import held_out, toxic_lexicon

DOCS = "doc_id long, text string, score double, removed string, version long"
LONG = "the quick fox " * 20_000
# Made-up texts: null, empty, white space in all places, special strings, other scripts, very long.
ODD = [None, "", " ", "a", "  two  spaces ", "tab\t and \n line", "end\n", "x<|endoftext|>y", "nul\0 byte", "it's WE'LL",
       "中文 é 🙂 ½", "a" * 3000, "  " * 200, LONG, "same text here", "same text here"]


def docs_df(spark, texts):
    """Documents with ids from 0, a row without id, and columns named like results."""
    return spark.createDataFrame([(i, x, 0.5, "x", 7) for i, x in enumerate(texts)] + [(None, "no id", 0.5, "x", 7)], DOCS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path(None))


def test_token_ids_counts_and_round_trip(spark, tokenizer):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices(" \n\tab1é中'!.🙂", k=rng.randint(1, 40))) for _ in range(200)]
    docs = docs_df(spark, texts)
    counts, digests = by_id(token_counts.token_counts(docs, limit=5)), by_id(word_encoding.round_trip_digests(docs))
    coded = word_encoding.encode(docs)
    ids, back = by_id(coded), by_id(word_encoding.decode(coded))
    assert len(counts) == len(digests) == len(ids) == len(texts) + 1
    for i, text in enumerate(texts):
        text = text or ""
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids[i]["ids"] == expected
        assert (counts[i]["n_bytes"], counts[i]["n_tokens"]) == (len(text.encode()), len(expected))
        assert counts[i]["over_limit"] == (len(expected) > 5)
        assert digests[i]["n_tokens"] == len(expected)
        assert digests[i]["ids_sha256"] == sha256(",".join(map(str, expected)).encode()).hexdigest()
        assert digests[i]["decoded_sha256"] == sha256(text.encode()).hexdigest()
        assert back[i]["text"] == text


def test_packed_sequences_hold_all_tokens_once(spark, tokenizer):
    texts = ODD + [f"short text {i} " * (i % 60 + 1) for i in range(120)]
    capacity = 256
    packed = packing.packed(docs_df(spark, texts), capacity=capacity, end_id=2)
    rows = packed.withColumn("ids_crc32", packing.ids_crc32(packed["ids"])).filter("doc_id is not null").collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], []).append(r)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own)))
        assert sum(r["length"] for r in own) == len(ids)
        assert all(r["length"] == capacity for r in own[1:])
        for r in own:
            part = ids[r["start"]: r["start"] + r["length"]]
            assert r["ids"] == part
            assert r["ids_crc32"] == crc32(np.array(part, dtype="<u4").tobytes())
    assert all(sum(n for _, n in parts) <= capacity for parts in sequences.values())


def test_rows_without_id_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 20)
    docs = spark.createDataFrame([(None, "same text")] * 200, "doc_id long, text string")
    shards = [r["sequence_id"] >> 32 for r in packing.packed(docs).collect()]
    assert len(shards) == 200 and max(shards.count(x) for x in set(shards)) < 60


def test_pack_leaves_no_gaps_and_little_room():
    lengths = np.r_[np.random.default_rng(1).integers(1, 1024, 20_000), np.full(50, 1024), np.full(300, 342)]
    sequence, offset = packing.pack(lengths, 1024)
    order = np.lexsort((offset, sequence))
    new = np.r_[True, np.diff(sequence[order]) > 0]
    ends = offset[order] + lengths[order]
    assert (offset[order] == np.where(new, 0, np.r_[0, ends[:-1]])).all() and ends.max() <= 1024
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 1024
    assert len(packing.pack(np.array([], dtype=np.int64), 1024)[0]) == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), seed=42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices("abcdefgh", k=60)) for _ in range(12)]
    near = [" ".join([*x.split()[:-1], "ends"]) for x in base for _ in range(2)] + [x + f" {i}" for i, x in enumerate(base)]
    texts = ODD + base + near
    rows = by_id(simhash.near_duplicates(docs_df(spark, texts)))
    prints = [plain_fingerprint(x) for x in texts]
    assert [int(rows[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    component = list(range(len(texts)))
    for _ in texts:  # spread the smallest id along links until nothing changes
        component = [min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2) for a in prints]
    assert [rows[i]["component_id"] for i in range(len(texts))] == component


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 6])
def test_bit_sliced_distances_equal_popcounts(max_bits):
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**63, 700).astype(np.uint64)
    values[300:] = values[rng.integers(0, 300, 400)] ^ (np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64))
    groups = np.sort(rng.integers(0, 4, 700))
    close = (np.bitwise_count(values[:, None] ^ values) <= max_bits) & (groups[:, None] == groups)
    expected = np.arange(700)
    for _ in range(700):
        lower = np.where(close, expected, 700).min(axis=1)
        if (lower == expected).all():
            break
        expected = lower
    assert (simhash.linked(values, groups, max_bits) == expected).all()


def test_repeated_lines_keep_the_first(spark):
    texts = ["one two three\nonly here at all", "ONE  two three\nkept line of zero", "kept line of zero", None, "", "hi\nhi", LONG]
    found = repeated_lines.without_repeats(docs_df(spark, texts))
    assert sorted(found.columns) == ["doc_id", "removed", "score", "text", "version"]
    rows = by_id(found)
    assert [rows[i]["text"] for i in range(7)] == [texts[0], "kept line of zero", "", None, "", "hi\nhi", LONG]
    assert [tuple(x) for x in rows[1]["removed"]] == [(0, 14, 0)] and [tuple(x) for x in rows[2]["removed"]] == [(0, 17, 1)]
    assert rows[0]["removed"] is None and rows[0]["version"] == 7


def test_repeated_passages_inside_lines_go(spark):
    rng = random.Random(5)
    said = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(9)) + "." for _ in range(7)]
    passage, unmarked = " ".join(said), " ".join(f"u{rng.randrange(10**6)}" for _ in range(120))
    changed = passage.replace(said[3], "one sentence differs here.")
    texts = [passage, f"Own start. {passage} Own end.", changed, f"{said[0]} Short quotes stay.", unmarked, f"before {unmarked} after"]
    rows = by_id(repeated_lines.without_repeats(docs_df(spark, texts)))
    assert [rows[i]["text"] for i in range(5)] == [passage, "Own start. Own end.", "one sentence differs here.", texts[3], unmarked]
    assert len(rows[5]["text"].split()) < 50 and rows[5]["text"].startswith("before")
    assert {x["first_doc_id"] for x in rows[1]["removed"]} == {0}


def test_repeated_lines_without_spaces_go(spark):
    line, thai = "这一行文字在每个文件里都重复出现", "ข้อความนี้ปรากฏซ้ำในทุกเอกสาร"
    texts = [f"{line}\n{thai}\n目录", f"{line}\n{thai}\n目录\n另一个文件的内容"]
    rows = by_id(repeated_lines.without_repeats(docs_df(spark, texts)))
    assert rows[0]["text"] == texts[0] and rows[1]["text"] == "目录\n另一个文件的内容"


def test_license_labels_and_places(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "x\nALL rights,\nreserved all Rights reserved", "Released under the MIT License.",
             "under the license", "This work is licensed under the GNU General Public License, version 3.", "éall rights reserved", None, LONG]
    rows = by_id(licenses.license_scan(docs_df(spark, texts)))
    short = [tuple(rows[i])[1:] for i in range(8)]
    assert short == [
        (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0", 1.0), (7, 2, 1, 4, "reserved", "reserved", 1.0), (5, 0, None, None, "", "mit", 1.0),
        (3, 0, None, None, "", "", 0.0), (12, 1, 7, 7, "gpl", "gpl,gpl-3.0", 1.0), (3, 0, None, None, "", "", 0.0),
        (0, 0, None, None, "", "", 0.0), (60_000, 0, None, None, "", "", 0.0)]


def test_line_that_holds_nine_tenths_of_a_template_is_found(spark):
    words = [f"w{i}" for i in range(20)]
    rng = random.Random(8)
    texts = [" ".join([*rng.sample(words, rng.randint(12, 20)), *rng.choices(["other", "words"], k=5)]) for _ in range(80)]
    rows = by_id(licenses.license_scan(docs_df(spark, texts), templates=[("own", " ".join(words))]))
    for i, text in enumerate(texts):
        share = len(set(text.split()) & set(words)) / 20
        assert (rows[i]["labels"] == "own") == (share >= 0.9) and rows[i]["score"] == (share if share >= 0.9 else 0)


def test_toxicity_learns_terms_and_sees_through_disguise(spark):
    # Made-up insult "zorgle" with endings, so that only its beginning recurs.
    clean = [f"good plain words number {i} of text" for i in range(60)]
    toxic = [f"you {('zorgle' + end)} go {i}" for i, end in enumerate(["a", "bo", "ci", "du"] * 5)]
    docs = docs_df(spark, clean + toxic)
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(0, 80)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels)
    tests = ["new zorglexy here", "an 1d10t", "аn idiоt with Cyrillic letters", "id­iot", "plain text", None, "", "idiotic ideas"]
    rows = by_id(toxicity.toxicity(docs_df(spark, tests), lexicon))
    assert [rows[i]["predicted"] for i in range(8)] == [1, 1, 1, 1, 0, 0, 0, 0]
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_any_sign_or_space_ends_a_word(spark):
    # Made-up insults beside signs and spaces beyond ASCII.
    texts = ["“idiot”", "you—idiot—you", "idiot…", "an\u00a0idiot\u00a0here", "idiotés", "idio\u0301t"]
    rows = by_id(toxicity.toxicity(docs_df(spark, texts), toxicity.Lexicon({" idiot ": 3.0})))
    assert [rows[i]["score"] > 0 for i in range(6)] == [True] * 4 + [False] * 2


def test_harmless_phrases_are_excused(spark):
    lexicon = toxicity.Lexicon({" trash ": 2.0}, exceptions=("trash can",))
    rows = by_id(toxicity.toxicity(docs_df(spark, ["a trash can", "what trash", "trash can trash"]), lexicon))
    assert [r["score"] > 0 for r in (rows[0], rows[1], rows[2])] == [False, True, True]


def test_models_without_labels_lose_no_text(spark):
    docs = docs_df(spark, ODD)
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert {r["predicted"] for r in quality.quality(docs, quality.fit_quality(docs, none)).collect()} == {1}
    assert {r["predicted"] for r in toxicity.toxicity(docs, toxicity.learn_lexicon(docs, none)).collect()} == {0}


def test_empty_table_gives_empty_results(spark):
    empty = spark.createDataFrame([], DOCS)
    for f in (token_counts.token_counts, word_encoding.round_trip_digests, simhash.near_duplicates,
              repeated_lines.without_repeats, licenses.license_scan, packing.packed):
        assert f(empty).count() == 0


@pytest.mark.parametrize("name, column, least", [("quality", "quality", 0.95), ("toxicity", "toxic", 0.9)])
def test_held_out_labels_are_predicted(spark, data_root, name, column, least):
    from barstats.llm import queries

    data = os.path.join(data_root, "sf0.1")
    rows = getattr(queries, f"document_{name}")(spark, data).join(queries.table(spark, data, "labels"), "doc_id").filter("held_out")
    right, n = rows.selectExpr(f"avg(cast(predicted = {column} as int))", "count(*)").first()
    assert n > 300 and right >= least


@pytest.mark.parametrize("label, text", [
    # As these notices stand at the top of source files, wrapped and with comment signs.
    ("mpl-2.0", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not\n * distributed */"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated\n\ndocumentation files (the"),
    ("bsd", "# Redistribution and use in source and binary forms, with or\n# without modification, are permitted provided\n# that the following conditions\n# are met:"),
    ("cc0-1.0", "To the extent possible under law,\nthe author has waived all copyright\nand related or neighboring\nrights to this work."),
])
def test_wrapped_notices_are_found(spark, label, text):
    before, after = "some words before " * 7, " and words after it" * 30
    rows = by_id(licenses.license_scan(docs_df(spark, [text, before + text + after, "the rights of the work and of any person, free in law " * 9])))
    assert [rows[i]["labels"].split(",") for i in range(3)] == [[label], [label], [""]] and rows[1]["score"] >= 0.9


def test_toxic_texts_that_were_held_out_are_caught(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet")) for name in ("documents", "labels"))
    found = toxicity.toxicity(docs, toxic_lexicon(docs, labels)).join(labels, "doc_id").filter(held_out(3, 1) & F.col("toxic").isNotNull())
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) >= 0.88 and counts.get((0, 1), 0) <= 5
