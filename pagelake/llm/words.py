"""Word and n-gram hashes of whole Arrow text columns, computed with numpy.

Texts are read as UTF-8 bytes straight from the Arrow buffers.  A word is a
run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; with ``lower`` the letters A-Z count as a-z.  NULL texts count
as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_blocks(texts, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: (first row, row after the last, bytes, offsets)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8) if len(texts) else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


class Hasher:
    """Hashes of any byte runs of one block: equal runs have equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = powers(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=self.total[1:])

    def runs(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return (self.total[stops] - self.total[starts]) * self.inverse[starts]

    def grams(self, n: int) -> np.ndarray:
        """The hash of the n bytes from each position on."""
        return (self.total[n:] - self.total[:-n]) * self.inverse[:-n]


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each text's words begin in that list.

    ``between`` marks the bytes that belong to no word.
    """
    inside = ~between[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True  # words end where a text ends
    before = np.concatenate(([False], inside[:-1])) & ~cut[:-1] if len(data) else inside
    after = np.concatenate((inside[1:], [False])) & ~cut[1:] if len(data) else inside
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words begin in that list."""
    starts, stops, bounds = word_spans(data, offsets, between)
    return mix(Hasher(LOWER[data] if lower else data).runs(starts, stops)), bounds


def shingles(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive words; a shorter text with words gives one shingle of them all."""
    at = np.arange(len(words))
    ends = np.repeat(bounds[1:], np.diff(bounds))
    out = np.zeros(len(words), np.uint64)
    for k in range(n):
        part = (words[k:] + np.uint64(k + 1)) * np.uint64(BASE + 2 * k)
        part[at[k:] >= ends[:len(part)]] = 0
        out[:len(part)] += part
    starts = np.repeat(bounds[:-1], np.diff(bounds))
    kept = (at + n <= ends) | (at == starts)
    return mix(out[kept]), np.concatenate(([0], np.cumsum(kept)))[bounds]


def by_text(function, values: np.ndarray, bounds: np.ndarray, empty) -> np.ndarray:
    """Reduce each text's values with a numpy ufunc; texts without values get ``empty``."""
    out = np.full(len(bounds) - 1, empty, values.dtype)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = function.reduceat(values, bounds[full])
    return out
