"""Byte-level byte-pair vocabularies, and tables of values kept for each distinct word.

A tokenizer's split pattern never joins a space to what stands before it, unless that is white
space too. So a text falls apart, before each such space, into words whose tokens don't depend
on each other, and what is known of a word once serves all its places.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from typing import Generic, TypeVar

#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.json"
#: A table of distinct words holds so many at most, and starts anew beyond them.
MOST_WORDS = 600_000
LONGEST_WORD = 64

Value = TypeVar("Value")


def vocabulary_path(path: str | None) -> str:
    """``path``, or the standard vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The pieces, merges and special strings of a tokenizer file, as bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        letters = byte_letters()
        spell = lambda piece: bytes(letters[x] for x in piece)
        self.special = {x["content"]: x["id"] for x in data["added_tokens"]}
        self.ids = {spell(k): v for k, v in data["model"]["vocab"].items() if k not in self.special}
        merges = (m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"])
        self.merges = [(spell(a), spell(b)) for a, b in merges]

    def pieces(self) -> list[bytes]:
        """The bytes of each id."""
        named = self.ids | {k.encode(): v for k, v in self.special.items()}
        out = [b""] * (max(named.values()) + 1)
        for piece, i in named.items():
            out[i] = piece
        return out


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def words_of(text: str) -> list[str]:
    """The words of a text, each with the space before it; joined, they are the text."""
    return [text] if "\0" in text else text.replace(" ", "\0 ").split("\0")


class Uneven(Exception):
    """White space stands before a space, so the text can't be taken word by word."""


class WordTable(dict, Generic[Value]):
    """What ``measure`` gives for each distinct word."""

    def measure(self, text: str) -> Value:
        raise NotImplementedError

    def __missing__(self, word: str) -> Value:
        if word[-1:].isspace():
            raise Uneven
        value = self.measure(word)
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = value
        return value

    def values_of(self, text: str) -> list[Value]:
        """The values of a text's words in order, or of the whole text where it is uneven."""
        try:
            return list(map(self.__getitem__, words_of(text)))
        except Uneven:
            return [self.measure(text)]


class WordIds(WordTable[bytes]):
    """Token ids of each distinct word as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        import tiktoken

        words = vocabulary(path)
        ids = [words.ids[a + b] for a, b in words.merges]
        if ids != sorted(ids):
            raise ValueError("ids must rise in the order of merges")
        self.special = set(words.special)
        coder = tiktoken.Encoding(
            os.path.basename(path), pat_str=PATTERN, mergeable_ranks=words.ids, special_tokens=words.special)
        self.encode = coder.encode_to_numpy

    def measure(self, text: str) -> bytes:
        return self.encode(text, allowed_special=self.special).astype("<u4").tobytes()


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The table of this Python process, kept from task to task."""
    return WordIds(path)
