"""Shingle sets of documents as sorted 48-bit numbers, and signatures that find similar sets.

Two sets x and y are similar when ``100 * |x & y| >= percent * |x | y|``.
All functions here work on NumPy arrays inside a task.
"""

from __future__ import annotations

import numpy as np

# Bytes of a shingle where sets are stored.
WIDTH_BYTES = 6
# Hash cells by which the frequency of shingles is told; a power of two.
CELLS = 1 << 20
# Signatures that similar sets have in common at least, or all they share if that is less.
COMMON = 5

_WORD_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingles of one document, sorted.

    A document with fewer than ``width`` words has its whole sequence as its
    only shingle; one without words has none.
    """
    n = len(word_hashes)
    if not n:
        return np.empty(0, np.uint64)
    w = word_hashes.view(np.uint64)
    size = min(width, n)
    total = np.zeros(n - size + 1, np.uint64)
    for i in range(size):
        total += w[i : n - size + 1 + i] * np.uint64(_WORD_FACTORS[i % 5] + 2 * (i // 5))
    return np.unique(mix(total) >> np.uint64(64 - 8 * WIDTH_BYTES))


def pack(shingles: np.ndarray) -> bytes:
    """A set as bytes, without the two high bytes of each number, which are zero."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WIDTH_BYTES].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // WIDTH_BYTES, 8), np.uint8)
    if packed:
        wide[:, :WIDTH_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, WIDTH_BYTES)
    return wide.view("<u8").ravel()


def cells(shingles: np.ndarray) -> np.ndarray:
    """The hash cell of each shingle."""
    return (shingles & np.uint64(CELLS - 1)).astype(np.int64)


def signatures(shingles: np.ndarray, percent: int, frequency: np.ndarray) -> np.ndarray:
    """The rarest shingles of a set, so many that similar sets have at least ``COMMON`` of them in common.

    Sets are put in one order for all documents, by the frequency of a
    shingle's cell and then by number.  Of a set of n shingles a similar one
    has at least ``percent`` in a hundred; all but the last few of these can
    come after the signatures.  What a passage adds to many documents is
    frequent and comes last; documents that share no more than it don't meet.
    """
    n = len(shingles)
    if not n:
        return shingles
    least = -(-percent * n // 100)
    return shingles[np.argsort(frequency[cells(shingles)], kind="stable")[: n - least + COMMON]]
