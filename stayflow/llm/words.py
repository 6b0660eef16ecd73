"""Words and word windows of many texts at once, hashed with numpy on UTF-8 bytes.

Spark hands a task batches of rows; these helpers turn a batch into flat arrays
(one entry per word, with the row it belongs to), so that no Python code runs per
word. Only the ASCII letters are lower-cased; every byte of a multi-byte character
counts as part of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BYTES = np.arange(256)
#: Letters, digits and non-ASCII characters.
ALPHANUMERIC = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
#: Everything but ASCII white space.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of text hashed at once; a single longer text is hashed whole.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@cache
def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit constants that depend only on ``seed``."""
    return mix(np.arange(1, n + 1, dtype=U64) * U64(0x9E3779B97F4A7C15) + U64(seed)) | U64(1)


_BYTE_CODES = constants(256, 1)
_BASE, _INVERSE = U64(0x5851F42D4C957F2D), U64(pow(0x5851F42D4C957F2D, -1, 1 << 64))
_powers = [np.ones(1, U64), np.ones(1, U64)]


def _position_powers(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(n, base, U64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors, dtype=U64)
    return _powers


class Words(NamedTuple):
    """Words of consecutive texts. ``first[i]`` to ``first[i + 1]`` are the words of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of about ``limit`` bytes: (first row, end row, bytes, offsets)."""
    data, offsets = text_bytes(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """Find and hash the words: longest runs of ``word_bytes`` within one text."""
    size = len(data)
    if lower:
        data = LOWER[data]
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < size)]
    opens[edges], closes[edges - 1] = inside[edges], inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    power, inverse = _position_powers(size + 1)
    sums = np.zeros(size + 1, U64)
    np.cumsum(_BYTE_CODES[data] * power[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(U64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive entries (empty if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0 or not size:
        return np.empty(0, U64)
    total = np.zeros(n, U64)
    for i, factor in enumerate(constants(size, 77 + size)):
        total += hashes[i:i + n] * factor
    return mix(total)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct windows of one text's words; a shorter text is one window as a whole."""
    return distinct(windows(hashes, min(size, len(hashes))))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
