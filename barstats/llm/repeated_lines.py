"""Removal of lines and passages that repeat an earlier one, within a document or across documents."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from struct import Struct
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barstats.llm.packs import bucket_of, packed, runs_of, unpacked
from barstats.llm.tables import whole_groups

DIGEST = Struct(">qq")
SPANS = "array<struct<start: long, length: long, first_doc_id: long>>"
#: The end of a sentence and the white space after it; the full stops of some scripts need none.
SENTENCE_END = re.compile(r"[.!?…]+[\"'”’»)\]]*\s+|[。！？]+[”’」』）]*\s*")
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese letters: no spaces stand between their words.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
UNSPACED_LETTER = re.compile(f"[{UNSPACED}]")
WORD = re.compile(rf"\s*(?:[{UNSPACED}]|[^\s{UNSPACED}]+)\s*")
#: A sentence of more words is cut further.
LONG_SENTENCE = 25
#: Repeated parts this close in characters make one run: a line break or an empty line lies between.
BREAK = 2
#: Texts whose parts are packed together, and bytes of text for each bucket of parts.
ROWS = 2_500
BUCKET_BYTES = 8 << 20
#: Rows without doc_id are numbered from here on, by a hash of their text.
UNNAMED = 2**62


def n_words(words: list[str]) -> int:
    """The length of a text in words, given its parts between white space.

    Two letters of a script without spaces count as a word, and so do 20 characters of anything.
    """
    text = "".join(words)
    unspaced = 0 if text.isascii() else len(UNSPACED_LETTER.findall(text)) // 2
    return max(len(words), unspaced, len(text) // 20)


def sentences(line: str) -> Iterator[str]:
    """The sentences of a line, which make up all of it.

    Long ones are cut after certain words, about one in eight. These depend on the word alone, so
    that equal passages are cut alike whatever stands around them.
    """
    start = 0
    for end in [*(m.end() for m in SENTENCE_END.finditer(line)), len(line)]:
        sentence, start = line[start:end], end
        if len(sentence) > 2 * LONG_SENTENCE and n_words(sentence.split()) > LONG_SENTENCE:
            held = ""
            for word in WORD.findall(sentence):
                held += word
                if crc32(word.strip().lower().encode("utf-8", "replace")) % 8 == 0:
                    yield held
                    held = ""
            sentence = held
        if sentence:
            yield sentence


def part_digests(text: str, min_words: int) -> Iterator[tuple[int, int, int, bool, int, int]]:
    """Offset, length, words, whether it is a whole line, and 128-bit digest of lines and sentences.

    Lines with fewer than ``min_words`` words are left out. Parts are equal if their words are,
    whatever their case and white space.
    """
    def row(start: int, part: str, words: list[str], whole: bool) -> tuple[int, int, int, bool, int, int]:
        high, low = DIGEST.unpack(xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace")))
        return start, len(part), n_words(words), whole, high, low

    start = 0
    for line in text.split("\n"):
        words = line.lower().split()
        if words and n_words(words) >= min_words:
            yield row(start, line, words, True)
            parts, at = list(sentences(line)), start
            for part in parts if len(parts) > 1 else []:
                if words := part.lower().split():
                    yield row(at, part, words, False)
                at += len(part)
        start += len(line) + 1


def part_columns(texts: pa.Array, min_words: int) -> np.ndarray:
    """The number of its text and the ``part_digests`` of every part, a column of numbers each."""
    # There are very many parts: a tuple for each would take several times the memory.
    parts = array("q")
    for row, text in enumerate(texts):
        for part in part_digests(text.as_py() or "", min_words):
            parts.extend((row, *part))
    return np.array(parts, dtype=np.int64).reshape(-1, 7).T


#: How many bytes each column of a block takes for an entry.
PACKED = {"high": 8, "low": 4, "rows": 4, "starts": 5, "lengths": 5, "words": 5, "whole": 1, "first": 8}
BLOCKS = ["bucket", "known", "docs", "versions", *PACKED]


def part_blocks(docs: DataFrame, min_words: int, buckets: int) -> DataFrame:
    """The lines of ``docs`` (doc, version, text) and the sentences of longer ones, packed by the bucket of their digest.

    Of equal parts in a batch only the earliest, and the earliest whole line, must be looked up.
    The others are ``known`` to repeat ``first``, and go to any bucket.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, versions = (batch[c].to_numpy() for c in ("doc", "version"))
            for a in range(0, batch.num_rows, ROWS):
                row, *parts = part_columns(batch["text"][a: a + ROWS], min_words)
                if len(row):
                    yield pack(docs, versions, row + a, *parts)

    def pack(docs, versions, row, start, length, words, whole, high, low) -> pa.RecordBatch:
        low &= 2**32 - 1
        doc, version = docs[row], versions[row]
        order, later, line, first = compared(high, low, doc, version, start, whole)
        known = np.zeros(len(row), dtype=bool)
        known[order] = later & (line == whole[order].astype(bool))
        told = np.zeros(len(row), dtype=np.int64)
        told[order] = np.where(known[order], first, 0)
        target = np.where(known, buckets + row % buckets, bucket_of(high, buckets))
        by = np.argsort(target, kind="stable")
        columns = {"high": high, "low": low, "starts": start, "lengths": length, "words": words, "whole": whole, "first": told}
        out = []
        for part in np.split(by, runs_of(target[by])[1:]):
            texts, index = np.unique(row[part], return_inverse=True)
            again = bool(known[part[0]])
            # Known parts need no digest, the others no document that they repeat.
            packs = {name: b"" if name in (("high", "low") if again else ("first",)) else packed(x[part], PACKED[name]) for name, x in columns.items()}
            packs["rows"] = packed(index, PACKED["rows"])
            out.append((int(target[part[0]] % buckets), again, docs[texts].tobytes(), versions[texts].tobytes(), *(packs[name] for name in PACKED)))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], BLOCKS)

    return docs.select("doc", "version", "text").mapInArrow(
        blocks, "bucket long, known boolean, " + ", ".join(f"{name} binary" for name in BLOCKS[2:]))


def compared(high, low, doc, version, start, whole) -> tuple[np.ndarray, ...]:
    """Parts by digest and place: their order, whether each repeats an earlier part, and an earlier line, and the document of that one."""
    order = np.lexsort((version, start, doc, low, high))
    high, low, doc, version, start, whole = (x[order] for x in (high, low, doc, version, start, whole))
    cuts = runs_of(high, low)
    size = np.diff(np.r_[cuts, len(order)])
    first = np.repeat(cuts, size)
    line = np.repeat(np.minimum.reduceat(np.where(whole > 0, np.arange(len(order)), len(order)), cuts), size) if len(cuts) else first
    line = np.where(whole > 0, line, first)
    elsewhere = lambda other: (doc != doc[other]) | (start != start[other]) | (version != version[other])
    after_line = (whole > 0) & elsewhere(line)
    return order, elsewhere(first), after_line, np.where(after_line, doc[line], doc[first])


def repeated_parts(blocks: DataFrame, buckets: int) -> DataFrame:
    """The parts that repeat an earlier one, each with a document that has it before."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket"]):
            packs = [dict(zip(BLOCKS, (x.as_py() for x in row))) for row in zip(*(table[c] for c in BLOCKS))]
            for pack in packs:
                if pack["known"]:
                    row = read(pack)
                    yield found(row, row["whole"] > 0, row["first"])
            rows = [read(pack) for pack in packs if not pack["known"]]
            if rows:
                row = {name: np.concatenate([x[name] for x in rows]) for name in rows[0]}
                order, later, line, first = compared(*(row[c] for c in ("high", "low", "doc", "version", "starts", "whole")))
                yield found({name: x[order][later] for name, x in row.items() if len(x)}, line[later], first[later])

    def read(pack: dict) -> dict[str, np.ndarray]:
        row = {name: unpacked(pack[name], size) for name, size in PACKED.items()}
        index = row.pop("rows")
        return row | {name: np.frombuffer(pack[f"{name}s"], dtype=np.int64)[index] for name in ("doc", "version")}

    def found(row: dict, line: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (row["doc"], row["version"], row["starts"], row["lengths"], row["words"], line, first)],
            ["doc", "version", "start", "length", "words", "line", "first_doc_id"])

    return blocks.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(
        search, "doc long, version long, start long, length long, words long, line boolean, first_doc_id long")


def removable(parts: list[dict], min_run: int) -> list[dict]:
    """Of a document's repeated parts the lines, and the sentences in runs of ``min_run`` words or more."""
    runs, end, line_end = [], -BREAK - 1, 0
    # A line comes before its own first sentence, and its sentences go with it.
    for part in sorted(parts, key=lambda x: (x["start"], not x["line"])):
        if part["start"] < line_end:
            continue
        if part["start"] > end + BREAK:
            runs.append([])
        runs[-1].append(part)
        end = part["start"] + part["length"]
        line_end = end if part["line"] else line_end
    long = [sum(part["words"] for part in run) >= min_run for run in runs]
    return [part for run, whole in zip(runs, long) for part in run if part["line"] or whole]


def removed_spans(repeated: DataFrame, min_run: int) -> DataFrame:
    """(doc, version, spans) from the repeated ``parts`` of each document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "first_doc_id")]))
        for batch in batches:
            spans = [[{k: None if k == "first_doc_id" and part[k] >= UNNAMED else part[k] for k in ("start", "length", "first_doc_id")}
                      for part in removable(parts, min_run)] or None
                     for parts in (x.as_py() for x in batch["parts"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], batch["version"], pa.array(spans, kind)], ["doc", "version", "spans"])

    return repeated.mapInArrow(rows, f"doc long, version long, spans {SPANS}").filter("spans is not null")


def without_spans(text: Column, starts: Column, lengths: Column) -> Column:
    """A text without the given spans, none of which crosses a line break; emptied lines go."""
    def cut(text: str, spans: list[tuple[int, int]]) -> str:
        kept, start, k = [], 0, 0
        for line in text.split("\n"):
            end, at, left = start + len(line), start, []
            while k < len(spans) and spans[k][0] < end:
                left.append(text[at: spans[k][0]])
                at = sum(spans[k])
                k += 1
            if not left:
                kept.append(line)
            elif (rest := "".join([*left, text[at:end]])).strip():
                kept.append(rest.rstrip() if at == end else rest)
            start = end + 1
        return "\n".join(kept)

    @F.pandas_udf("string")
    def texts_cut(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([text if at is None or text is None else cut(text, list(zip(at.tolist(), n.tolist())))
                          for text, at, n in zip(texts, starts, lengths)], dtype=object)

    return texts_cut(text, starts, lengths)


def without_repeats(docs: DataFrame, min_words: int = 3, removed: str = "removed", min_run: int = 12) -> DataFrame:
    """``docs`` with every line and passage removed from ``text`` that repeats an earlier one.

    Inside lines that differ, repeated sentences go where they make a run of ``min_run`` words or
    more, so that a passage goes whatever stands around it. The earliest line or sentence is the
    one in the smallest doc_id (null last), there the first. A column named by ``removed`` lists
    the removed lines and sentences as (start, length, first_doc_id), with offsets in
    characters of the text as it was; ``first_doc_id`` is a document that has the part before, and
    null if that one has no id. The column is null where nothing was removed. Lines with fewer
    than ``min_words`` words, such as headings, stay; in scripts without spaces two letters
    count as a word. Rows equal in doc_id and text count as
    one document, so all of them keep their first lines. Null and empty texts stay as they
    are, and so do all other columns, unless one has the name of the new one: it is replaced.
    """
    unnamed = UNNAMED + F.shiftrightunsigned(F.xxhash64("text"), 2)
    rows = docs.drop(removed)
    doc, version = F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("doc"), F.xxhash64("text").alias("version")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    later = repeated_parts(part_blocks(rows.select(doc, version, "text"), min_words, buckets), buckets)
    spans = removed_spans(later.groupBy("doc", "version").agg(
        F.collect_set(F.struct("start", "length", "words", "line", "first_doc_id")).alias("parts")), min_run)
    found = rows.select(doc, version, F.struct("*").alias("row")).join(spans.alias("r"), ["doc", "version"], "left")
    text = without_spans(F.col("row.text"), F.col("r.spans.start"), F.col("r.spans.length"))
    return found.select(F.col("row").withField("text", text).alias("row"), F.col("r.spans").alias(removed)).select(
        "row.*", f"`{removed}`")
