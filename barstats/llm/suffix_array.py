"""Suffix arrays by two-stage sorting, and the windows of bytes that a text holds twice.

A suffix is either smaller or larger than the one that follows it. Only the smaller ones are
sorted by comparing bytes. A scan over the first letters, in order, then puts every larger one
into place: it stands among those of its first letter in the order of their followers.
"""

from __future__ import annotations

import numpy as np


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """For each place the next eight bytes as one number that sorts like them; zeros follow the end."""
    padded = np.r_[text, np.zeros(8, dtype=np.uint8)]
    out = np.empty(len(text), dtype=np.uint64)
    for shift in range(min(8, len(text))):
        count = -(-(len(text) - shift) // 8)
        whole = np.r_[padded[shift:], np.zeros(8, dtype=np.uint8)][: 8 * count]
        out[shift::8] = whole.view(">u8")
    return out


def below_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last is larger than the empty one."""
    ends = np.r_[np.flatnonzero(text[1:] != text[:-1]), len(text) - 1]
    smaller = np.r_[text[ends[:-1]] < text[ends[:-1] + 1], False]
    return np.repeat(smaller, np.diff(np.r_[-1, ends]))


def sort_directly(starts: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the ``depth`` bytes from each on; only ties look further than eight."""
    order = starts[np.argsort(words[starts], kind="stable")]
    new = np.r_[True, words[order[1:]] != words[order[:-1]]] if len(order) else np.zeros(0, dtype=bool)
    for at in range(8, depth, 8):
        tied = np.flatnonzero(~new | ~np.r_[new[1:], True])
        if not len(tied):
            break
        group = np.cumsum(new)[tied]
        places = order[tied] + at
        key = np.where(places < len(words), words[np.minimum(places, len(words) - 1)], np.uint64(0))
        inner = np.lexsort((key, group))
        order[tied], key = order[tied][inner], key[inner]
        new[tied] = np.r_[True, (group[1:] != group[:-1]) | (key[1:] != key[:-1])]
    return order


def suffix_order(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """All places of ``text`` in the order of the ``depth`` bytes from each on."""
    if not len(text):
        return np.zeros(0, dtype=np.int64)
    smaller = below_next(text)
    direct = sort_directly(np.flatnonzero(smaller), words, depth)
    cuts = np.searchsorted(text[direct], np.arange(257))
    # The last suffix follows from the empty one, the smallest of all.
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger[text[-1]].append(np.array([len(text) - 1]))
    out = []
    for letter in range(256):
        wave = np.concatenate(larger[letter]) if larger[letter] else np.zeros(0, dtype=np.int64)
        scanned = [wave]
        while len(wave):
            before = wave[wave > 0] - 1
            wave = before[(text[before] == letter) & ~smaller[before]]
            scanned.append(wave)
        bucket = np.concatenate([*scanned, direct[cuts[letter]: cuts[letter + 1]]])
        if not len(bucket):
            continue
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > letter) & ~smaller[before]]
        before = before[np.argsort(text[before], kind="stable")]
        first = np.flatnonzero(np.r_[True, text[before[1:]] != text[before[:-1]]]) if len(before) else []
        for part in np.split(before, first[1:]) if len(before) else []:
            larger[text[part[0]]].append(part)
    return np.concatenate(out)


def common_prefixes(order: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes, up to ``depth``, each suffix in ``order`` shares with the one before it; 0 for the first."""
    shared = np.zeros(len(order), dtype=np.int64)
    alike = np.arange(1, len(order))
    for at in range(0, depth, 8):
        left, right = order[alike - 1] + at, order[alike] + at
        inside = (left < len(words)) & (right < len(words))
        alike, left, right = alike[inside], left[inside], right[inside]
        differ = words[left] ^ words[right]
        shared[alike] += sum((differ < np.uint64(1 << bits)).astype(np.int64) for bits in range(0, 64, 8))
        alike = alike[differ == 0]
    return np.minimum(shared, depth)


def first_owners(text: np.ndarray, starts: np.ndarray, owners: np.ndarray, width: int) -> np.ndarray:
    """For each place in ``starts`` the smallest of ``owners`` among those with the same ``width`` bytes."""
    words = eight_bytes(text)
    index = np.full(len(text), -1)
    index[starts] = np.arange(len(starts))
    order = suffix_order(text, words, width)
    order = order[index[order] >= 0]
    groups = np.flatnonzero(common_prefixes(order, words, width) < width)
    out = np.empty(len(starts), dtype=owners.dtype)
    if len(order):
        rows = index[order]
        out[rows] = np.repeat(np.minimum.reduceat(owners[rows], groups), np.diff(np.r_[groups, len(order)]))
    return out
