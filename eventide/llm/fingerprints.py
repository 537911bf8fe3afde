"""Vectorised hashes of words, word shingles and byte strings of one text."""

from __future__ import annotations

import numpy as np

#: Odd 64-bit multipliers: BASE of the polynomial over bytes, the others mix finished hashes.
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_powers = {int(BASE): np.ones(1, np.uint64), int(INVERSE): np.ones(1, np.uint64)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; kept per process, grown by doubling."""
    known = _powers[int(base)]
    while len(known) < n:
        known = np.concatenate([known, known * (known[-1:] * base)])
        _powers[int(base)] = known
    return known[:n]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * MIX_A
    hashes = (hashes ^ (hashes >> np.uint64(27))) * MIX_B
    return hashes ^ (hashes >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of every prefix of a byte array, the empty one first."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return sums


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """One hash for each string of width bytes, by start position."""
    n = len(sums) - width
    if n <= 0:
        return np.zeros(0, np.uint64)
    return mixed((sums[width:] - sums[:n]) * powers(INVERSE, n))


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each of the strings between starts and ends, their lengths included."""
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words, which ASCII white space separates."""
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray) -> np.ndarray:
    return span_hashes(prefix_sums(data), *word_bounds(data))


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of size lower-cased words; a shorter text is one run."""
    data = lowered(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8))
    words = word_hashes(data)
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    runs = np.full(n, size, np.uint64)
    for i in range(size):
        runs = mixed(runs * BASE + words[i : i + n])
    return np.unique(runs)
