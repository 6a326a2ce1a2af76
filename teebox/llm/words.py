"""Word positions and hashes of one text, computed on whole byte arrays.

Words are runs of bytes other than the ASCII white space characters
``\\t \\n \\v \\f \\r`` and space. Hashes are polynomials modulo 2**64 over
random byte values, so a hash of any run of words comes from two prefix sums.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.Generator(np.random.PCG64(20240211))
_BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse modulo 2**64; grown on demand."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 1 << 16)
        ones = np.ones(size, np.uint64)
        ones[1:] = _BASE
        _powers = np.cumprod(ones, dtype=np.uint64)
        ones[1:] = _INVERSE
        _inverse_powers = np.cumprod(ones, dtype=np.uint64)
    return _powers[:n], _inverse_powers[:n]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each run ``values[start:end]`` that depends on the values alone, not on the place."""
    powers, inverse = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * inverse[starts])


def word_bounds(data: np.ndarray, is_break: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in a byte array."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~is_break[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each word."""
    return run_hashes(_BYTE_VALUE[data], starts, ends)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash for each window of ``width`` consecutive words; none if there are fewer words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    starts = np.arange(n)
    return run_hashes(hashes, starts, starts + width)
