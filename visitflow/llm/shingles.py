"""Hashed word shingles of texts, computed with whole-array operations."""

from __future__ import annotations

import numpy as np

WORDS = 5
_rng = np.random.default_rng(20240301)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _rng.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_SEGMENT = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]))


_UP, _DOWN = _powers(_BASE, _SEGMENT), _powers(pow(_BASE, -1, 2**64), _SEGMENT)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word: A-Z lower-cased, cut at ASCII white space."""
    clean = b" ".join(text.encode("utf-8", "surrogatepass").lower().split())
    parts, begin = [], 0
    while begin < len(clean):
        end = len(clean) if len(clean) - begin <= _SEGMENT else clean.rfind(b" ", begin, begin + _SEGMENT)
        if end <= begin:  # one word longer than a segment
            end = clean.find(b" ", begin + 1)
            end = len(clean) if end < 0 else end
            parts.append(_long_word(clean[begin:end]))
        else:
            parts.append(_segment_hashes(np.frombuffer(clean, np.uint8, end - begin, begin)))
        begin = end + 1
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _segment_hashes(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _UP[: len(data)], out=sums[1:])
    gaps = np.flatnonzero(data == 32)
    first, last = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
    return mix((sums[last] - sums[first]) * _DOWN[first])


def _long_word(word: bytes) -> np.ndarray:
    total = np.zeros(1, np.uint64)
    for i in range(0, len(word), _SEGMENT):
        total = mix(total + _segment_hashes(np.frombuffer(word[i : i + _SEGMENT], np.uint8)))
    return total


def shingle_set(text: str) -> np.ndarray:
    """The sorted distinct hashes of the text's five-word shingles.

    A text of one to four words is one shingle; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    if len(words) < WORDS:
        return mix((words * _PLACE[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    n = len(words) - WORDS + 1
    total = words[:n] * _PLACE[0]
    for j in range(1, WORDS):
        total += words[j : j + n] * _PLACE[j]
    return np.unique(mix(total))
