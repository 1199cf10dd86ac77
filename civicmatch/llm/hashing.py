"""Hashes of the words of a text, computed for a whole text at a time."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64, for 2**bits positions."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full((1 << bits) - 1, b, "u8")]) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    values = (values ^ (values >> np.uint64(32))) * _SPREAD
    values = (values ^ (values >> np.uint64(32))) * _SPREAD
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end) of `data`; equal bytes, equal hashes."""
    power, inverse = _powers(max(12, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum((data + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def run_hashes(words: list[str], length: int = 1) -> np.ndarray:
    """Hashes of all runs of `length` successive words, in order; words hold no blanks."""
    if len(words) < length:
        return np.zeros(0, "u8")
    data = np.frombuffer((" ".join(words) + " ").encode(), np.uint8)
    blanks = np.flatnonzero(data == 32)
    starts = np.r_[0, blanks[:-1] + 1]
    return span_hashes(data, starts[:len(words) - length + 1], blanks[length - 1:])
