"""Hashes of words and of every run of ``k`` words in a text, computed for all places of a text at once."""

from __future__ import annotations

import numpy as np

#: Base of the rolling hashes; odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: A random number for each byte, and which bytes separate words.
BYTES = np.random.default_rng(11).integers(1, 1 << 64, 256, np.uint64)
BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))

POWERS = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    if len(POWERS[base]) < n:
        steps = np.full(2 * n, base, np.uint64)
        steps[0] = 1
        POWERS[base] = np.cumprod(steps)
    return POWERS[base][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with all bits spread over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def stretch_hashes(values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Rabin-Karp hashes of the stretches ``values[start:end]``.

    A hash is the difference of two prefix sums of ``value * BASE**i``, moved
    back by the power of its start, all modulo 2**64.
    """
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(BASE, n), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, n + 1)[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order; the words are those of ``text.split()``."""
    codes = np.frombuffer(text, np.uint8)
    borders = np.flatnonzero(np.diff(BLANK[codes], prepend=True, append=True))
    return stretch_hashes(BYTES[codes], borders[::2], borders[1::2])


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` of the given word hashes, by position; none if there are fewer words."""
    if len(words) < k:
        return np.zeros(0, np.uint64)
    return stretch_hashes(words, slice(0, len(words) - k + 1), slice(k, None))
