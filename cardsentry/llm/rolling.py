"""Hashes of substrings from running sums, for whole arrays at once."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# One fixed random number for each byte value.
_BYTES = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 64, 256, np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(1 << n.bit_length(), base)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums that :func:`substring_hash` needs; ``values`` are bytes or 64-bit hashes."""
    numbers = _BYTES[values] if values.dtype == np.uint8 else values
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(numbers * _power(len(values))[0], out=sums[1:])
    return sums


def substring_hash(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hash of each piece ``[start, end)``: equal pieces have equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * _power(len(sums))[1][start])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
