"""Word and shingle hashes of many texts at once, on NumPy arrays.

Words are runs of bytes other than space and 0x09-0x0D, with A-Z folded to
lower case. All functions work on one byte array that holds several texts end
to end and on the offsets where each begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256, dtype=np.uint64)
BYTE_CODES = mix(_BYTES + np.uint64(0x51ED27))
_FOLDED = BYTE_CODES.copy()
_FOLDED[65:91] = BYTE_CODES[97:123]
#: Bytes that words are made of: all but white space; or letters and digits only, so that punctuation doesn't count.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
ALPHANUMERIC = (_BYTES >= 128) | np.isin(_BYTES, [*range(48, 58), *range(65, 91), *range(97, 123)])
_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the rolling hash's base, or of its inverse modulo 2^64."""
    key = "back" if inverse else "step"
    if key not in _powers or len(_powers[key]) < n:
        out = np.full(max(n, 1 << 16), _BACK if inverse else _STEP)
        out[0] = 1
        _powers[key] = np.cumprod(out)
    return _powers[key][:n]


def rolling(codes: np.ndarray) -> np.ndarray:
    """Prefix sums s with span_hash(s, i, j) depending only on codes[i:j]."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes)), out=out[1:])
    return out


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (sums[end] - sums[start]) * powers(len(sums), inverse=True)[start]


def text_slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of the column in slices of about max_bytes; nulls are empty texts.

    A longer text makes a slice of its own: texts are never cut.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray,
          made_of: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, hash) of every word, and the index of each text's first word (one more entry than texts)."""
    inside = made_of[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    before[filled] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return start, end, mix(span_hash(rolling(_FOLDED[data]), start, end)), np.searchsorted(start, offsets)


def shingles(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive words within a text, and where each text's shingles begin.

    A text of fewer than n words gives one shingle of its whole sequence; one without words gives none.
    """
    count = np.diff(first)
    kept = np.where(count >= n, count - n + 1, (count > 0).astype(count.dtype))
    begin = np.concatenate([[0], np.cumsum(kept)])
    at = np.repeat(first[:-1] - begin[:-1], kept) + np.arange(begin[-1])
    size = np.repeat(np.minimum(count, n), kept)
    total = size.astype(np.uint64)
    for j in range(n):
        there = np.minimum(at + j, max(len(hashes) - 1, 0))
        total = total + np.where(j < size, hashes[there] * _PLACES[j], np.uint64(0))
    return mix(total), begin
