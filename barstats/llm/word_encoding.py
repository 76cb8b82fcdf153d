"""Encoding and decoding of whole texts through tables of distinct words and of pieces.

Texts are split into words; a table of distinct words holds each word's token ids once; the
ids join back to the texts by the words' positions. Decoding joins every id to the bytes of
its piece. Both joins are lookups by position in Arrow columns inside a task, since an exchange
of all word places would move several times the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barstats.llm.byte_bpe import WordIds, vocabulary, vocabulary_path, word_ids, words_of

#: Texts are taken in slices of about so many characters, one long text at least.
SLICE = 4_000_000


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts (null: empty) of the rows, in slices of about SLICE characters."""
    for batch in batches:
        start, size, texts = 0, 0, []
        for i, text in enumerate(batch["text"], 1):
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= SLICE or i == batch.num_rows:
                yield batch["doc_id"].slice(start, i - start), texts
                start, size, texts = i, 0, []


def encode_texts(texts: list[str], table: WordIds) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words' token ids, the distinct word at each place, and each text's first place."""
    parts = [words_of(text) for text in texts]
    coded = pa.array(chain.from_iterable(parts), pa.large_string()).dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    if any(word[-1:].isspace() for word in distinct):
        # White space before a space: such a text is one unit, encoded whole.
        parts = [[text] if any(word[-1:].isspace() for word in words) else words for text, words in zip(texts, parts)]
        coded = pa.array(chain.from_iterable(parts), pa.large_string()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
    ids = [table.measure(word) if word[-1:].isspace() else table[word] for word in distinct]
    places = coded.indices.to_numpy()
    ends = np.r_[0, np.cumsum([len(words) for words in parts], dtype=np.int64)]
    return ids, places, ends


def encoded(texts: list[str], table: WordIds) -> pa.LargeListArray:
    """The token ids of each text."""
    ids, places, ends = encode_texts(texts, table)
    lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
    words = pa.LargeListArray.from_arrays(np.r_[0, lengths.cumsum()], pa.array(np.frombuffer(b"".join(ids), dtype="<u4")))
    return pa.LargeListArray.from_arrays(np.r_[0, lengths[places].cumsum()][ends], words.take(pa.array(places)).flatten())


def joined(parts: pa.Array, places: np.ndarray, ends: np.ndarray) -> list[memoryview]:
    """The bytes of ``parts`` at ``places``, joined between one of ``ends`` and the next."""
    taken = parts.take(pa.array(places))
    _, offsets, data = taken.buffers()
    cuts = np.frombuffer(offsets, dtype=np.int64)[ends].tolist() if len(taken) else [0] * len(ends)
    view = memoryview(data or b"")
    return [view[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def piece_table(path: str) -> pa.Array:
    return pa.array(vocabulary(path).pieces(), pa.large_binary())


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, ids) of every row of ``docs``: the token ids of its whole text.

    A special string inside a text is one token; no others are added. Null and empty texts
    have an empty list. Repeated rows and null doc_ids are kept as they are; other columns are
    not read. ``tokenizer`` is the path of a byte-level vocabulary file on the executors.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(vocabulary_path(tokenizer))
        for doc_ids, texts in slices(batches):
            ids = encoded(texts, table).cast(pa.large_list(pa.int32())).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([doc_ids, ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, ids array<int>")


def decode(coded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, text) of every row of ``coded`` (doc_id, ids), special tokens included.

    Bytes that are not valid UTF-8 become replacement characters; null ids give an empty text.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_table(vocabulary_path(tokenizer))
        for batch in batches:
            ends = np.r_[0, pc.list_value_length(batch["ids"]).fill_null(0).to_numpy().cumsum(dtype=np.int64)]
            texts = [str(x, "utf-8", "replace") for x in joined(pieces, batch["ids"].flatten().to_numpy(), ends)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return coded.select("doc_id", F.col("ids").cast("array<int>")).mapInArrow(rows, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): each text encoded and decoded again.

    The first digest is of the decimal ids joined by commas, the second of the decoded text in
    UTF-8, so that two runs or two tokenizers can be compared without storing ids. Rows are
    treated as in ``encode``.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = vocabulary_path(tokenizer)
        table, pieces = word_ids(path), piece_table(path)
        for doc_ids, texts in slices(batches):
            ids, places, ends = encode_texts(texts, table)
            numbers = [np.frombuffer(x, dtype="<u4") for x in ids]
            counts = np.array([len(x) for x in numbers], dtype=np.int64)
            n_tokens = np.diff(np.r_[0, counts[places].cumsum()][ends])
            # Each distinct word's ids are written, and join their pieces, once.
            written = pa.array([b"".join(b"%d," % i for i in x.tolist()) for x in numbers], pa.large_binary())
            flat = np.concatenate(numbers) if numbers else np.array([], dtype="<u4")
            spelled = pa.array([bytes(x) for x in joined(pieces, flat, np.r_[0, counts.cumsum()])], pa.large_binary())
            yield pa.RecordBatch.from_arrays([
                doc_ids, pa.array(n_tokens),
                pa.array([sha256(x[:-1]).hexdigest() for x in joined(written, places, ends)], pa.string()),
                pa.array([sha256(str(x, "utf-8", "replace").encode()).hexdigest() for x in joined(spelled, places, ends)], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

