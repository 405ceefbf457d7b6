"""Hashes of the words of a text, computed on whole arrays of bytes."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np

# Longest stretch of text hashed at once, so that one huge document needs a
# bounded amount of working memory.
BLOCK = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(BLOCK, b, np.uint64))])
                 for b in (BASE, BASE_INVERSE))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def word_bounds(in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], in_word, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, given the text's bytes and the words' bounds."""
    powers, inverses = _powers()
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        first = starts[done]
        upto = max(np.searchsorted(ends, first + BLOCK, side="right"), done + 1)
        block = data[first:min(ends[upto - 1], first + BLOCK)]
        sums = np.concatenate([np.zeros(1, np.uint64),
                               np.cumsum(BYTE_VALUES[block] * powers[:len(block)])])
        low = starts[done:upto] - first
        high = np.minimum(ends[done:upto] - first, len(block))
        hashes[done:upto] = (sums[high] - sums[low]) * inverses[low]
        if ends[upto - 1] - first > BLOCK:
            # A single word longer than a block is hashed by its own bytes.
            digest = hashlib.blake2b(data[first:ends[upto - 1]].tobytes(), digest_size=8).digest()
            hashes[upto - 1] = int.from_bytes(digest, "little")
        done = upto
    return mix(hashes)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words; none if there are fewer."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for offset in range(size):
        total = total * BASE + words[offset:offset + count]
    return mix(total)


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of words, given bounds that count words."""
    steps = np.full(len(words) + 1, BASE, dtype=np.uint64)
    back = np.full(len(words) + 1, BASE_INVERSE, dtype=np.uint64)
    steps[0] = back[0] = 1
    powers, inverses = np.cumprod(steps), np.cumprod(back)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1])])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


_ASCII_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def plain_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words regardless of case and punctuation: (hashes, starts, ends, bytes).

    Words are runs of letters and digits; every character beyond ASCII counts
    as a letter. Bounds count bytes.
    """
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    starts, ends = word_bounds(_ASCII_WORD[data])
    return word_hashes(_FOLDED[data], starts, ends), starts, ends, data
