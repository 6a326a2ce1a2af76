"""A minimal perfect hash over a fixed set of 64-bit keys: n keys get the numbers 0 to n-1, in a few bits a key.

Each level is a bit array twice as long as the keys it is offered. A key that falls on
a bit of its own stays there, and the others go on to the next level. A key's number is
the count of set bits before its own.
"""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEP = 0x9E3779B97F4A7C15


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    x = (keys ^ np.uint64(level * _STEP & (1 << 64) - 1)) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return ((x >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[list[int], bytes]:
    """Level sizes and packed bits for distinct keys (uint64); equal keys raise ``ValueError``."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("keys of a perfect hash must differ")
    sizes, levels = [], []
    while len(keys):
        size = -(-2 * len(keys) // 8) * 8
        places = _places(keys, len(sizes), size)
        alone = np.bincount(places, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        keys = keys[~alone[places]]
    return sizes, np.packbits(np.concatenate(levels or [np.zeros(0, bool)])).tobytes()


def numbers(sizes: list[int], bits: bytes, keys: np.ndarray) -> np.ndarray:
    """The number of each key. Keys outside the set get any number, or -1."""
    flags = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
    before = np.concatenate([[0], np.cumsum(flags)])
    out, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        places = base + _places(keys[left], level, size)
        hit = flags[places]
        out[left[hit]] = before[places[hit]]
        left = left[~hit]
        base += size
    return out
