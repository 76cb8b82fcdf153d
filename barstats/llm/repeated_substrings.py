"""Removal of passages, to the byte, that an earlier document already has.

A passage counts as repeated where a string of WIDTH bytes also starts in a document with a
smaller doc_id. To let equal strings meet without moving every suffix of every text, texts are cut
into segments: of each WIDTH-byte window, the KEY bytes with the smallest hash are its anchor, and
neighbouring windows with one anchor make a segment. Equal windows have equal anchors.

1. Anchors, packed into a few bytes each, are dealt to buckets by value. Only segments whose anchor
   occurs in two documents or more can repeat anything.
2. Of equal segments in a batch of texts only the earliest is looked up; the others repeat it. Segments
   with the same anchor are put into one suffix array, in which equal windows are neighbours, and
   each window learns its earliest document.
3. What starts earlier elsewhere is removed.

A passage that very many documents share is thus one entry per batch of texts, never one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barstats.llm.packs import bucket_of, packed, runs_of, unpacked
from barstats.llm.suffix_array import eight_bytes, first_owners
from barstats.llm.tables import whole_groups, widened

WIDTH = 50
KEY = 16
#: Texts are hashed in pieces of so many bytes; a segment never crosses from one to the next.
TILE = 1 << 20
#: A segment has at most so many windows.
MOST_WINDOWS = 200
#: Bytes of text for each bucket of anchors.
BUCKET_BYTES = 16 << 20
#: Segments are cut from texts in lots of this many.
LOT = 30_000
#: A batch of texts is handled in slices of about this many bytes.
SLICE_BYTES = 12 << 20
#: Segments are sorted in suffix arrays of about this many bytes, which fit a processor's cache.
ARRAY_BYTES = 256 << 10
#: Rows without doc_id are numbered from here on, by a hash of their text.
UNNAMED = 2**62
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD], dtype=np.uint64)


def window_anchors(text: np.ndarray, width: int) -> np.ndarray:
    """The smallest hash of KEY bytes within each window of ``width`` bytes, by the window's start."""
    words = eight_bytes(text)
    count = len(text) - KEY + 1
    hashes = words[:count] * MIX[0] ^ (words[8: count + 8] * MIX[1] >> np.uint64(7))
    hashes *= MIX[2]
    hashes ^= hashes >> np.uint64(32)
    hashes *= MIX[0]
    span, low, keys = 1, hashes, width - KEY + 1
    while 2 * span <= keys:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = keys - span
    # Smallest hashes are small numbers; multiplied, they are spread over all of them again.
    return np.minimum(low[: len(low) - rest], low[rest:]) * MIX[1]


def segments(text: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, windows, anchor) of the segments of joined texts, each of which stops at one of ``ends``."""
    found = []
    for begin in range(0, max(0, len(text) - width + 1), TILE):
        low = window_anchors(text[begin: begin + TILE + width - 1], width)
        inside = ends[(ends > begin) & (ends < begin + len(low) + width)] - begin
        new = np.r_[True, low[1:] != low[:-1]]
        new[inside[inside < len(low)]] = True
        # Windows that begin less than ``width`` bytes before an end cross it.
        over = np.maximum(inside - width + 1, 0)
        new[over[over < len(low)]] = True
        starts = np.flatnonzero(new)
        windows = np.diff(np.r_[starts, len(low)])
        if (windows > MOST_WINDOWS).any():
            pieces = -(-windows // MOST_WINDOWS)
            place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts, last = np.repeat(starts, pieces) + MOST_WINDOWS * place, np.repeat(starts + windows, pieces)
            windows = np.minimum(MOST_WINDOWS, last - starts)
        whole = begin + starts + width <= ends[np.minimum(np.searchsorted(ends, begin + starts, side="right"), len(ends) - 1)]
        found.append((begin + starts[whole], windows[whole], low[starts[whole]]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a column and where each one ends."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    joined = np.frombuffer(data, dtype=np.uint8)[offsets[0]: offsets[-1]] if data else np.zeros(0, np.uint8)
    return joined, offsets[1:] - offsets[0]


def anchors_at(text: np.ndarray, begins: np.ndarray, width: int) -> np.ndarray:
    """The anchors of the windows that start at ``begins``, which rise."""
    cuts = runs_of(begins // TILE)
    found = [window_anchors(text[part[0]: part[-1] + width], width)[part - part[0]] for part in np.split(begins, cuts[1:]) if len(part)]
    return np.concatenate([np.zeros(0, dtype=np.uint64), *found])


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut where their texts fill SLICE_BYTES."""
    for batch in batches:
        _, ends = text_bytes(batch["row"].field("text"))
        cuts = runs_of(ends // SLICE_BYTES)
        for a, b in zip(cuts, np.r_[cuts[1:], len(ends)]):
            yield batch.slice(a, b - a)


PACKED = {"anchors": 6, "docs": 8, "starts": 5, "windows": 1}


def anchor_blocks(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    """(bucket, known, anchors, docs, starts, windows): the segments of many texts, packed by bucket.

    Of an anchor that several texts of a batch hold, one entry without windows is sent to its
    bucket; the segments themselves are ``known`` to share it and go to any bucket. ``docs`` holds
    steps between neighbours.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches)):
            text, ends = text_bytes(batch["row"].field("text"))
            starts, windows, anchors = segments(text, ends, width)
            if not len(starts):
                continue
            row = np.searchsorted(ends, starts, side="right")
            docs, anchors = batch["doc"].to_numpy()[row], anchors.view(np.int64)
            order = np.lexsort((docs, anchors))
            first = runs_of(anchors[order])
            last = np.r_[first[1:], len(order)]
            several = docs[order[first]] != docs[order[last - 1]]
            known = np.empty(len(order), dtype=bool)
            known[order] = np.repeat(several, last - first)
            own = bucket_of(anchors, buckets)
            told = order[first[several]]
            entry = np.r_[np.arange(len(order)), told]
            target = np.r_[np.where(known, buckets + (row + number) % buckets, own), own[told]]
            by = np.argsort(target, kind="stable")
            entry, target = entry[by], target[by]
            columns = {"anchors": anchors[entry], "docs": docs[entry], "starts": (starts - np.r_[0, ends][row])[entry],
                       "windows": np.r_[windows, np.zeros(len(told), np.int64)][by]}
            cuts = runs_of(target)
            parts = {name: [packed(np.diff(x, prepend=0) if name == "docs" else x, PACKED[name]) for x in np.split(values, cuts[1:])]
                     for name, values in columns.items()}
            yield pa.RecordBatch.from_arrays(
                [pa.array(target[cuts] % buckets), pa.array(target[cuts] >= buckets), *(pa.array(x, pa.binary()) for x in parts.values())],
                ["bucket", "known", *parts])

    return texts.mapInArrow(blocks, "bucket long, known boolean, anchors binary, docs binary, starts binary, windows binary")


def shared_segments(blocks: DataFrame, buckets: int) -> DataFrame:
    """(doc, starts, windows), packed: each text's segments whose anchor several documents hold."""
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket"]):
            columns = {name: [unpacked(x.as_py(), size) for x in table[name]] for name, size in PACKED.items()}
            known = np.repeat(table["known"].to_numpy(), [len(x) for x in columns["docs"]])
            docs = np.concatenate([np.cumsum(x) for x in columns["docs"]])
            anchors, starts, windows = (np.concatenate(columns[name]) for name in ("anchors", "starts", "windows"))
            order = np.lexsort((docs, anchors, known))
            first = runs_of(known[order], anchors[order])
            last = np.r_[first[1:], len(order)]
            several = (docs[order[first]] != docs[order[last - 1]]) | (np.minimum.reduceat(windows[order], first) == 0)
            chosen = order[np.repeat(several, last - first) | known[order]]
            chosen = chosen[windows[chosen] > 0]
            # Documents are dealt to as many parts as there are buckets, and gathered there.
            part = bucket_of(docs[chosen].view(np.uint64) * MIX[0], buckets)
            by = np.lexsort((docs[chosen], part))
            chosen, part = chosen[by], part[by]
            cuts = runs_of(part)
            rows = [[packed(np.diff(docs[x], prepend=0), 8), packed(starts[x], 5), packed(windows[x], 1)] for x in np.split(chosen, cuts[1:]) if len(x)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[cuts]), *(pa.array(x, pa.binary()) for x in zip(*rows))], ["part", "docs", "starts", "windows"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["part"]):
            docs = np.concatenate([np.cumsum(unpacked(x.as_py(), 8)) for x in table["docs"]])
            starts, windows = (np.concatenate([unpacked(x.as_py(), n) for x in table[c]]) for c, n in (("starts", 5), ("windows", 1)))
            order = np.lexsort((starts, docs))
            cuts = runs_of(docs[order])
            own = np.split(order, cuts[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[order][cuts]), pa.array([packed(starts[x], 5) for x in own]), pa.array([packed(windows[x], 1) for x in own])],
                ["doc", "starts", "windows"])

    parts = blocks.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(
        shared, "part long, docs binary, starts binary, windows binary")
    return parts.repartition(buckets, "part").sortWithinPartitions("part").mapInArrow(gather, "doc long, starts binary, windows binary")


def segment_blocks(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    """Segments cut from the texts at their ``starts``, packed by the bucket of their anchor.

    Columns: bucket, segments (one after another), and for each its windows, place in ``docs``
    and start. ``docs`` and ``versions`` tell the texts. Segments that an earlier text of the batch
    holds too need no search: they are packed without bytes, in any bucket, as ``found`` in that one.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, ends = text_bytes(batch["row"].field("text"))
            begins = np.r_[0, ends[:-1]]
            docs = batch["doc"].to_numpy()
            versions = np.array([text_version(text[a:b]) for a, b in zip(begins, ends)], dtype=np.int64)
            sizes = [len(x.as_py()) for x in batch["windows"]]
            row = np.repeat(np.arange(len(sizes)), sizes)
            start, windows = (np.concatenate([unpacked(x.as_py(), n) for x in batch[c]]) for c, n in (("starts", 5), ("windows", 1)))
            # Rows that share a doc_id share their places, which one of the texts may not have.
            held = begins[row] + start + windows + width - 1 <= ends[row]
            order = np.flatnonzero(held)[np.argsort(docs[row[held]], kind="stable")]
            earliest: dict[bytes, int] = {}
            for lot in np.split(order, range(LOT, len(order), LOT)):
                yield from pack(text, begins, docs, versions, row[lot], start[lot], windows[lot], earliest)

    def pack(text, begins, docs, versions, row, start, windows, earliest) -> Iterator[pa.RecordBatch]:
        if not len(row):
            return
        size = windows + width - 1
        offsets = np.r_[0, np.cumsum(size)]
        joined = text[np.arange(offsets[-1]) + np.repeat(begins[row] + start - offsets[:-1], size)]
        data = joined.tobytes()
        first = np.array([earliest.setdefault(data[a:b], doc) for a, b, doc in
                          zip(offsets[:-1].tolist(), offsets[1:].tolist(), docs[row].tolist())], dtype=np.int64)
        found = first < docs[row]
        bucket = np.where(found, buckets + row % buckets, bucket_of(anchors_at(joined, offsets[:-1], width), buckets))
        by = np.argsort(bucket, kind="stable")
        cuts = runs_of(bucket[by])
        rows = []
        for part in np.split(by, cuts[1:]):
            known = bool(found[part[0]])
            texts, index = np.unique(row[part], return_inverse=True)
            rows.append((int(bucket[part[0]] % buckets), known, b"" if known else b"".join(data[offsets[i]: offsets[i + 1]] for i in part),
                         packed(windows[part], 1), packed(index, 4), packed(start[part], 5), packed(np.diff(docs[texts], prepend=0), 8), packed(versions[texts], 5),
                         first[part].tobytes() if known else b""))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], SEGMENT_BLOCKS)

    return texts.mapInArrow(cut, "bucket long, known boolean, " + ", ".join(f"{name} binary" for name in SEGMENT_BLOCKS[2:]))


SEGMENT_BLOCKS = ["bucket", "known", "segments", "windows", "rows", "starts", "docs", "versions", "found"]


def repeated_spans(blocks: DataFrame, width: int, buckets: int) -> DataFrame:
    """(doc, version, start, length, first_doc): the parts of segments that start in an earlier document too."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket"]):
            packs = [{name: x.as_py() for name, x in zip(SEGMENT_BLOCKS, row)} for row in zip(*(table[c] for c in SEGMENT_BLOCKS))]
            for pack in packs:
                if pack["known"]:
                    doc, version, start, windows = unpack(pack)
                    yield spans(doc, version, start, windows, np.frombuffer(pack["found"], dtype=np.int64))
            packs = [pack for pack in packs if not pack["known"]]
            if packs:
                doc, version, start, windows = (np.concatenate(x) for x in zip(*map(unpack, packs)))
                text = np.frombuffer(b"".join(pack["segments"] for pack in packs), dtype=np.uint8)
                yield from arrays(text, doc, version, start, windows)

    def unpack(pack: dict) -> tuple[np.ndarray, ...]:
        row = unpacked(pack["rows"], 4)
        return (np.cumsum(unpacked(pack["docs"], 8))[row], unpacked(pack["versions"], 5)[row],
                unpacked(pack["starts"], 5), unpacked(pack["windows"], 1))

    def arrays(text, doc, version, start, windows) -> Iterator[pa.RecordBatch]:
        size = windows + width - 1
        begins = np.cumsum(size) - size
        anchors = anchors_at(text, begins, width)
        order = np.argsort(anchors, kind="stable")
        groups = runs_of(anchors[order])
        # Whole groups, so that equal windows are in one array, but small arrays.
        place = np.cumsum(size[order])[np.r_[groups[1:], len(order)] - 1]
        for part in np.split(order, groups[runs_of(place // ARRAY_BYTES)][1:]):
            if len(part) > 1:
                yield sorted_spans(text, doc[part], version[part], start[part], windows[part], begins[part], size[part])

    def sorted_spans(text, doc, version, start, windows, begins, size) -> pa.RecordBatch:
        data = [text[a: a + n].tobytes() for a, n in zip(begins.tolist(), size.tolist())]
        # Equal segments stand in the array once, for their earliest document.
        number: dict[bytes, int] = {}
        same = np.array([number.setdefault(x, len(number)) for x in data])
        earliest = np.full(len(number), np.iinfo(np.int64).max)
        np.minimum.at(earliest, same, doc)
        count = np.array([len(x) - width + 1 for x in number])
        owner = np.repeat(np.arange(len(number)), count)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        joined = np.frombuffer(b"".join(number), dtype=np.uint8)
        first = first_owners(joined, offset + np.repeat(np.cumsum(count + width - 1) - count - width + 1, count), earliest[owner], width)
        # Back to every segment: its windows are those of the distinct one.
        row = np.repeat(np.arange(len(doc)), windows)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        first = first[(np.cumsum(count) - count)[same][row] + offset]
        early = first < doc[row]
        row, offset, first = row[early], offset[early], first[early]
        cuts = runs_of(row, first, offset - np.arange(len(offset)))
        row, offset, length = row[cuts], offset[cuts], np.diff(np.r_[cuts, len(row)])
        return spans(doc[row], version[row], start[row] + offset, length, first[cuts])

    def spans(doc, version, start, windows, first) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (doc, version, start, windows + width - 1, first)], ["doc", "version", "start", "length", "first_doc"])

    return blocks.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(
        search, "doc long, version long, start long, length long, first_doc long")


def text_version(text: np.ndarray | bytes) -> int:
    """Tells apart the texts of rows that share a doc_id."""
    return xxhash.xxh64_intdigest(text) >> 24


def joined_spans(spans: list[dict]) -> list[dict]:
    """Overlapping and touching spans as one, with the smallest of their documents."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda x: x["start"]):
        end = span["start"] + span["length"]
        if out and span["start"] <= out[-1]["start"] + out[-1]["length"]:
            out[-1]["length"] = max(out[-1]["start"] + out[-1]["length"], end) - out[-1]["start"]
            out[-1]["first_doc_id"] = min(out[-1]["first_doc_id"], span["first_doc"])
        else:
            out.append({"start": span["start"], "length": span["length"], "first_doc_id": span["first_doc"]})
    return out


def without_spans(text: bytes, spans: list[dict]) -> bytes:
    kept, at = [], 0
    for span in spans:
        kept.append(text[at: span["start"]])
        at = span["start"] + span["length"]
    return b"".join([*kept, text[at:]])


def texts_cut(joined: DataFrame, removed: str, kept: str) -> DataFrame:
    """Rows (row, spans) with their own spans cut from the text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "first_doc_id")]))
        for batch in batches:
            left, gone = [], []
            for value, spans in zip(batch["row"].field("text"), batch["spans"].to_pylist()):
                text = (value.as_py() or "").encode()
                version = text_version(text) if spans else 0
                gone.append(joined_spans([x for x in spans or [] if x["version"] == version]))
                left.append(without_spans(text, gone[-1]))
                for span in gone[-1]:
                    if span["first_doc_id"] >= UNNAMED:
                        span["first_doc_id"] = None
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(gone, kind), pa.array(left, pa.binary())], ["row", "removed", "kept"])

    rows = joined.select("row", "spans")
    schema = widened(rows.select("row"), "removed array<struct<start: long, length: long, first_doc_id: long>>, kept binary")
    return rows.mapInArrow(cut, schema).select("row.*", F.col("removed").alias(removed), F.col("kept").alias(kept))


def without_repeated_substrings(docs: DataFrame, width: int = WIDTH, removed: str = "removed", kept: str = "kept") -> DataFrame:
    """``docs`` with what is left of each ``text``, in bytes, and the spans removed from it.

    Every byte goes that a string of ``width`` bytes covers which also starts in a document with a
    smaller doc_id; strings overlap, and all are judged on the texts as given. ``removed`` lists
    the maximal spans (start, length, first_doc_id) in bytes of the UTF-8 text, ``kept`` holds the
    other bytes, which may break off inside a character. A null text counts as empty. Rows without
    doc_id follow all others, in the order of a hash of their text. Rows that share a doc_id don't
    repeat each other. ``width`` is at least KEY, and every doc_id below UNNAMED. Columns with the
    names of the new ones are replaced.
    """
    unnamed = UNNAMED + F.shiftrightunsigned(F.xxhash64("text"), 2)
    # Both joins below read the same rows in the same partitions, so that texts move only once.
    texts = docs.drop(removed, kept).select(
        F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("doc"), F.struct("*").alias("row"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    shared = shared_segments(anchor_blocks(texts, width, buckets), buckets)
    found = repeated_spans(segment_blocks(texts.join(shared, "doc"), width, buckets), width, buckets)
    spans = found.groupBy("doc").agg(F.collect_list(F.struct("version", "start", "length", "first_doc")).alias("spans"))
    return texts_cut(texts.join(spans, "doc", "left"), removed, kept)
