"""64-bit hashes of many stretches of a text at once."""

from __future__ import annotations

import numpy as np
import xxhash

SPREAD = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(29)

# Bytes read at a time, those of them that belong to a stretch with so many left, and how many are read this way.
WORD = 8
MASKS = np.array([2 ** (8 * n) - 1 for n in range(WORD + 1)], "u8")
SHORT = 4 * WORD


def mixed(keys: np.ndarray, others: np.ndarray | np.uint64) -> np.ndarray:
    """One number of two, in which every bit depends on both."""
    keys = (keys ^ (keys >> SHIFT)) * SPREAD + others
    return (keys ^ (keys >> SHIFT)) * SPREAD


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``data[start:end]``, which depends on nothing but its bytes."""
    padded = np.frombuffer(data + bytes(WORD), "u1")
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    found = mixed(windows[starts] & MASKS[np.minimum(lengths, WORD)], lengths.astype("u8"))
    for at in range(WORD, SHORT, WORD):
        more = np.flatnonzero(lengths > at)
        part = windows[starts[more] + at] & MASKS[np.minimum(lengths[more] - at, WORD)]
        found[more] = mixed(found[more], part)
    for k in np.flatnonzero(lengths > SHORT).tolist():
        found[k] = xxhash.xxh64_intdigest(data[starts[k] : ends[k]])
    return found


def find_sorted(known: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each asked key stands or belongs among the sorted known ones, and whether it is there."""
    at = np.searchsorted(known, asked)
    hit = at < len(known)
    hit[hit] = known[at[hit]] == asked[hit]
    return at, hit
