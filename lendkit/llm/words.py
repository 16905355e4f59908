"""Word positions and word hashes of Arrow text columns, computed with numpy.

Both word rules used in this package are decided byte by byte in UTF-8, so
texts are scanned as byte arrays: ``SPACED`` words are runs without ASCII
white space, ``ALPHANUMERIC`` words are runs of ASCII letters, digits and
non-ASCII characters. ASCII capitals can be folded while hashing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
SEGMENT_BYTES = 1 << 20

SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@lru_cache(maxsize=None)
def byte_codes(fold: bool) -> np.ndarray:
    """A 64-bit code per byte; with ``fold``, capitals get the code of their small letter."""
    codes = mix(np.arange(1, 257, dtype=U64) * U64(BASE))
    if fold:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


@lru_cache(maxsize=8)
def _powers(base: int, exponent: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << exponent
    inverse = pow(base, -1, 1 << 64)
    out = []
    for b in (base, inverse):
        p = np.full(n, b, U64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 (at least) of an odd base modulo 2**64, and of its inverse."""
    return _powers(base, max(16, int(n - 1).bit_length() if n > 1 else 1))


def _sums(values: np.ndarray, base: int) -> np.ndarray:
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers(base, len(values) + 1)[0][: len(values)], out=sums[1:])
    return sums


def rolling(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each k consecutive words, in order; ``len(hashes) - k + 1`` of them."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, U64)
    if k <= 8:
        acc = hashes[:n].copy()
        for j in range(1, k):
            acc = acc * U64(WORD_BASE) + hashes[j : n + j]
        return mix(acc)
    sums = _sums(hashes, WORD_BASE)
    return mix((sums[k:] - sums[:n]) * powers(WORD_BASE, n)[1][:n])


@dataclass
class Words:
    """Words of consecutive rows: byte spans, hashes, and each row's first word."""

    first_row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.offsets))


def scan(data: np.ndarray, bounds: np.ndarray, rule: np.ndarray, fold: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans and hashes of the words in ``data``; no word crosses a value of ``bounds``."""
    inside = rule[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[bounds] = True
    edge[0] = edge[-1] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    kept = inside[starts] if len(data) else np.zeros(0, bool)
    starts, ends = starts[kept], ends[kept]
    sums = _sums(byte_codes(fold)[data], BASE)
    hashes = (sums[ends] - sums[starts]) * powers(BASE, len(data) + 1)[1][starts]
    return starts, ends, mix(hashes + (ends - starts).astype(U64) * U64(WORD_BASE))


def _segments(data: np.ndarray, rule: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a long byte array between words, so that work arrays stay small."""
    begin = 0
    while begin < len(data):
        size, end = SEGMENT_BYTES, begin
        while end == begin:
            stop = min(len(data), begin + size)
            gaps = np.flatnonzero(~rule[data[begin:stop]]) if stop < len(data) else [stop - begin - 1]
            end = begin + int(gaps[-1]) + 1 if len(gaps) else begin
            size *= 2
        yield begin, end
        begin = end


def word_slices(texts: pa.Array, rule: np.ndarray, fold: bool) -> Iterator[Words]:
    """Words of a text column, a few rows at a time (about a megabyte, or one row); null has none."""
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SEGMENT_BYTES, "right")) - 1)
        part = data[offsets[row] : offsets[last]]
        bounds = offsets[row : last + 1] - offsets[row]
        if last == row + 1 and len(part) > SEGMENT_BYTES:
            found = [(b, *scan(part[b:e], np.zeros(0, np.int64), rule, fold)) for b, e in _segments(part, rule)]
            starts, ends = (np.concatenate([x[0] + x[i] for x in found]) for i in (1, 2))
            hashes = np.concatenate([x[3] for x in found])
        else:
            starts, ends, hashes = scan(part, bounds, rule, fold)
        yield Words(row, part, starts, ends, hashes, np.append(np.searchsorted(starts, bounds[:-1]), len(starts)))
        row = last
