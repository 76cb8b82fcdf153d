"""Packing of tokenised documents into sequences of fixed length with little padding.

A document that is longer than a sequence is cut; every other one stays whole. Pieces above a
third of a sequence are matched first, at most two to a sequence, the largest with the largest
that still fits. Smaller ones then go, largest first, to the fullest sequence that has room.
Pieces are dealt at random to shards that are packed side by side: a shard has so many pieces
that it wastes about one sequence, whatever the number of shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barstats.llm.byte_bpe import vocabulary_path, word_ids
from barstats.llm.tables import saved

SHARD_PIECES = 20_000
#: Token ids that go to Spark at once.
BATCH_IDS = 2_000_000
PIECES = "doc_id long, piece int, start long, length long, ids array<int>"


class Gaps:
    """Sequences by the room they have left; the tightest that fits is found at once."""

    def __init__(self, capacity: int):
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.filled = 0  # bit r is set if a sequence has room r

    def put(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self.filled |= 1 << room

    def take(self, length: int) -> tuple[int, int] | None:
        """The sequence with the least room of at least ``length``, and that room."""
        fits = self.filled >> length
        if not fits:
            return None
        room = length + (fits & -fits).bit_length() - 1
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.filled ^= 1 << room
        return sequence, room


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each length, none above ``capacity``."""
    order = np.argsort(-lengths, kind="stable").tolist()
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    sizes, n_sequences = lengths.tolist(), 0
    large = [i for i in order if 3 * sizes[i] > capacity]
    # Large pieces by length, so that the largest one fitting a gap is found at once.
    waiting = Gaps(capacity)
    for i in reversed(large):
        waiting.put(i, capacity - sizes[i])
    gaps, placed = Gaps(capacity), bytearray(len(sizes))
    for i in large:
        if placed[i]:
            continue
        room = capacity - sizes[i]
        waiting_at = waiting.by_room[room]
        waiting_at.remove(i) if waiting_at[-1] != i else waiting_at.pop()
        if not waiting_at:
            waiting.filled ^= 1 << room
        placed[i] = 1
        sequence[i] = n_sequences
        if partner := waiting.take(sizes[i]):
            j = partner[0]
            placed[j] = 1
            sequence[j], offset[j] = n_sequences, sizes[i]
            room -= sizes[j]
        gaps.put(n_sequences, room)
        n_sequences += 1
    for i in order[len(large):]:
        found = gaps.take(sizes[i])
        if found is None:
            found = n_sequences, capacity
            n_sequences += 1
        sequence[i], room = found
        offset[i] = capacity - room
        gaps.put(found[0], room - sizes[i])
    return sequence, offset


def document_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """The pieces that documents are cut into, with their token ids."""
    def table_of(places: list[tuple[int | None, int, int, int]], ids: list[bytes]) -> pa.RecordBatch:
        doc_ids, pieces, starts, lengths = zip(*places)
        # Pieces follow one another without gaps, so their lengths cut the joined ids.
        cuts = pa.array(np.r_[0, np.cumsum(lengths)], pa.int32())
        lists = pa.ListArray.from_arrays(cuts, pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), lists],
            ["doc_id", "piece", "start", "length", "ids"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(vocabulary_path(tokenizer))
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            places, held, n_held = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = b"".join([*table.values_of(text.as_py() or ""), end])
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                places += [(doc_id, k, a, b - a) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                held.append(ids)
                n_held += n
                if n_held >= BATCH_IDS:
                    yield table_of(places, held)
                    places, held, n_held = [], [], 0
            if places:
                yield table_of(places, held)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, PIECES)


def ids_crc32(ids: Column) -> Column:
    """A checksum of each list of token ids, as unsigned 32-bit numbers in little-endian order."""
    @F.arrow_udf("long")
    def checksums(lists: pa.Array) -> pa.Array:
        values, cuts = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_pylist()
        return pa.array([crc32(values[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64())

    return checksums(ids)


def packed(docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset) of every piece.

    ``ids`` are the piece's token ids: those of a sequence_id, joined in the order of ``offset``,
    are a training sequence. A document is its text's token ids and ``end_id``. One of more than ``capacity`` tokens is
    cut into pieces of ``capacity``, the first of which may be shorter. ``start`` counts the
    document's tokens before the piece, ``offset`` those before it in its sequence. Null and
    empty texts are one piece that holds ``end_id`` alone. Repeated rows are packed each; a
    null doc_id stays null. An empty table gives no rows. Other columns are not read.
    """
    pieces = saved(document_pieces(docs, capacity, end_id, tokenizer).withColumn("row", F.monotonically_increasing_id()), "pieces")
    shards = max(1, -(-pieces.count() // SHARD_PIECES))

    def shard(table: pa.Table) -> pa.Table:
        sequence, offset = pack(table["length"].to_numpy(), capacity)
        first = table["shard"][0].as_py() << 32 if table.num_rows else 0
        return pa.table({"row": table["row"], "sequence_id": sequence + first, "offset": offset})

    dealt = pieces.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"))
    places = dealt.groupBy("shard").applyInArrow(shard, "row long, sequence_id long, offset long")
    return pieces.join(places, "row").drop("row")
