"""Words, rolling word hashes and minimisers, shared by the text operators.

A word is a run of characters other than the six ASCII white-space characters,
with A-Z in lower case. Hashes of words and of word sequences do not depend on
the machine or the process that computes them.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def words(text: str | None) -> list[bytes]:
    """Lower-cased words of a whole text as UTF-8; none for null."""
    return text.encode().lower().split() if text else []


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, by start position; empty for shorter texts."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out *= _STEP
        out += hashes[i : i + n]
    out ^= out >> np.uint64(32)
    out *= _MIX
    out ^= out >> np.uint64(32)
    return out


def window_minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every ``window`` neighbouring hashes, by start position, where the smallest one is."""
    if len(hashes) < window:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return views.argmin(axis=1) + np.arange(len(views))


def minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of every ``window`` neighbouring ones.

    The choice depends on content alone, so two texts that share a run covering
    a whole window share its position. A sequence shorter than the window has one.
    """
    if len(hashes) == 0:
        return np.empty(0, np.int64)
    if len(hashes) <= window:
        return np.array([int(hashes.argmin())])
    return np.unique(window_minimisers(hashes, window))
