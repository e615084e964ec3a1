"""Vectorised hashing of words and windows over Arrow text columns (NumPy, no per-row Python).

All hashes are sums of random byte codes times powers of an odd multiplier modulo 2**64.
Two independent seeds together give 128 bits where equality of hashes decides a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
CHUNK_BYTES = 2 << 20

# Bytes of words cut at blanks, and of words made of letters (every byte outside ASCII counts as one).
NON_BLANK = np.ones(256, bool)
NON_BLANK[list(WHITESPACE)] = False
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def seeded(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Random codes of the 256 byte values and an odd multiplier for ``seed``."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, 2**64, 256, np.uint64), rng.integers(0, 2**64, 1, np.uint64) | np.uint64(1)


def powers(base: np.ndarray, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.repeat(base, max(n, 1))
    out[0] = 1
    return np.multiply.accumulate(out)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of whole rows of about ``limit`` bytes each.

    Yields the first row number, the rows' bytes and their offsets (one more than rows).
    Nulls have no bytes.  A row longer than the limit forms a run of its own.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray,
               word_bytes: np.ndarray = NON_BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word (run of ``word_bytes``), and the first word of each row."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~inside))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """One 64-bit hash for each word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    codes, base = seeded(seed)
    lengths = ends - starts
    begin = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum()), dtype=np.int64) - np.repeat(begin, lengths)
    letters = data[place + np.repeat(starts, lengths)]
    values = codes[letters] * powers(base, int(lengths.max()))[place]
    return mix(np.add.reduceat(values, begin) + lengths.astype(np.uint64))


def window_hashes(values: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values, by doubling the run length."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    _, base = seeded(seed)
    out, done, run, size, power = None, 0, values.astype(np.uint64, copy=False), 1, base
    n = len(values) - width + 1
    while True:
        if width & size:
            part = run[done:done + n]
            out = part.copy() if out is None else out * power + part
            done += size
        if 2 * size > width:
            return mix(out)
        run = run[:-size] * power + run[size:]
        size, power = 2 * size, power * power


ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def row_windows(data: np.ndarray, offsets: np.ndarray, width: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside each row, and the first run of each row.

    A row of fewer words, but not none, has one run: all its words.
    """
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends, seed)
    counts = np.diff(first)
    runs = np.maximum(counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(runs)))
    place = np.arange(begin[-1]) - np.repeat(begin[:-1], runs) + np.repeat(first[:-1], runs)
    # Zeros stand for the words that the last rows lack; a short row mixes in its own length.
    padded = window_hashes(np.concatenate((words, np.zeros(width, np.uint64))), width, seed + 1)
    out = padded[place]
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        out[begin[row]] = window_hashes(words[first[row]:first[row + 1]], int(counts[row]), seed + 2 + int(counts[row]))[0]
    return out, begin
