"""Token counts of whole texts by byte-pair merging, without making token ids.

The bytes of a word are the first symbols. A heap holds the adjacent pairs that the vocabulary
merges, by rank; linked lists hold the neighbours. The lowest pair is merged until none is
left: the count is the number of first symbols less the number of merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barstats.llm.byte_bpe import PATTERN, WordTable, vocabulary, vocabulary_path


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left once no adjacent pair can be merged."""
    n = left = len(symbols)
    heap = [(rank, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
    if not heap:
        return n
    heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        if j >= n or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two has been merged since
        symbols[i] += symbols[j]
        symbols[j] = ""
        left -= 1
        k = after[i] = after[j]
        after[j] = n
        if k < n:
            before[k] = i
            if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                heappush(heap, (rank, i))
        if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
            heappush(heap, (rank, h))
    return left


class WordCounts(WordTable[int]):
    """The number of tokens of each distinct word."""

    def __init__(self, path: str):
        words = vocabulary(path)
        self.ranks = {(a.decode("latin-1"), b.decode("latin-1")): i for i, (a, b) in enumerate(words.merges)}
        self.split = regex.compile(PATTERN).findall
        self.special = regex.compile("|".join(map(regex.escape, words.special)) or r"(?!)")

    def measure(self, text: str) -> int:
        plain = self.special.split(text)
        return len(plain) - 1 + sum(
            merged_length(list(chunk.encode().decode("latin-1")), self.ranks) for part in plain for chunk in self.split(part))


@lru_cache(maxsize=2)
def word_counts(path: str) -> WordCounts:
    """The table of this Python process, kept from task to task."""
    return WordCounts(path)


def token_counts(docs: DataFrame, limit: int = 512, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row of ``docs``.

    ``n_bytes`` counts UTF-8 bytes. A special string inside a text is one token. Null and
    empty texts have none. Repeated rows and null doc_ids are kept as they are; other columns
    are not read. ``tokenizer`` is the path of a byte-level vocabulary file on the executors.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_counts(vocabulary_path(tokenizer))
        for batch in batches:
            counts = [sum(table.values_of(text)) if (text := x.as_py()) else 0 for x in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(np.array(counts, dtype=np.int64))], ["doc_id", "n_bytes", "n_tokens"])

    read = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return read.mapInArrow(rows, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
