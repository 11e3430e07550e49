"""Hashes of words and word shingles, computed for a whole text at once.

A text's UTF-8 bytes are hashed word by word with one polynomial sum over the
byte array, so no Python object is made for a word. Words are runs of anything
but ASCII white space (0x20 and 0x09 to 0x0D), with A-Z lower-cased.
"""

from __future__ import annotations

import numpy as np

SEGMENT_BYTES = 1 << 20
_SPACES = (0x20, *range(0x09, 0x0E))


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 2**64 - 1, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(_SPACES)] = 0
    return values


_VALUES = _byte_values()
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(_SPACES)] = False
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, SEGMENT_BYTES), _powers(_INVERSE, SEGMENT_BYTES)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers, at least, of a fixed odd base and of its inverse modulo 2**64."""
    if n > len(_UP):
        return _powers(_BASE, n), _powers(_INVERSE, n)
    return _UP, _DOWN


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _segments(data: bytes):
    """Cut after white space, so that no word is split and memory stays bounded
    unless a single word is longer than a segment."""
    at = 0
    while len(data) - at > SEGMENT_BYTES:
        end = max(data.rfind(bytes([s]), at, at + SEGMENT_BYTES) for s in _SPACES) + 1
        if end <= at:
            found = [i for s in _SPACES if (i := data.find(bytes([s]), at)) >= 0]
            end = min(found, default=len(data) - 1) + 1
        yield data[at:end]
        at = end
    yield data[at:]


def word_hashes(text: bytes | None) -> np.ndarray:
    """One 64-bit hash for each word of the UTF-8 text, in order; none for NULL."""
    parts = []
    for segment in _segments(text or b""):
        data = np.frombuffer(segment, dtype=np.uint8)
        word = _IS_WORD[data]
        starts = np.flatnonzero(word[1:] & ~word[:-1]) + 1
        if len(data) and word[0]:
            starts = np.concatenate(([0], starts))
        if len(starts):
            up, down = powers(len(data))
            sums = np.add.reduceat(_VALUES[data] * up[: len(data)], starts)
            parts.append(mix(sums * down[starts]))
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)


def shingle_set(text: bytes | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words. A shorter text has
    its whole word sequence as the only one; a text without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + words[k : len(words) - size + 1 + k]
    return np.unique(mix(runs))
