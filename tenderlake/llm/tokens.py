"""Vectorised splitting and hashing of UTF-8 texts inside Arrow batches.

Texts arrive as Arrow columns. The helpers here look at their bytes as numpy
arrays, so that words, word windows and counts of a whole batch are found
without a Python loop over documents or words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer single text is one piece of its own.
PIECE_BYTES = 1 << 16

_BYTES = np.arange(256)
#: Everything but the ASCII white space characters 0x20 and 0x09 to 0x0D.
NOT_SPACE = (_BYTES != 0x20) & ((_BYTES < 0x09) | (_BYTES > 0x0D))
#: ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_WINDOW_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


@dataclass
class Words:
    """Words of a piece of a batch: spans in ``data``, and where each document's words begin."""

    data: np.ndarray
    text_at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Words per document."""
        return np.diff(self.first)


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of bounded size: first row, end row, bytes, offsets."""
    data, at = utf8_bytes(column)
    row, rows = 0, len(at) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + piece_bytes, "right")) - 1)
        yield row, end, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def looked_up(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``table[data]`` for a table of 256 small numbers; ``bytes.translate`` is the quickest way."""
    return np.frombuffer(data.tobytes().translate(table.astype(np.uint8).tobytes()), np.uint8)


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case and all others as they are."""
    return looked_up(data, _LOWER)


def split_words(data: np.ndarray, text_at: np.ndarray, inside: np.ndarray = NOT_SPACE) -> Words:
    """Find the runs of bytes that ``inside`` allows; no word crosses from one text to the next."""
    mark = looked_up(data, inside).view(bool)
    begins, ends = mark.copy(), mark.copy()
    begins[1:] &= ~mark[:-1]
    ends[:-1] &= ~mark[1:]
    edge = text_at[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = mark[edge]
    ends[edge - 1] = mark[edge - 1]
    start = np.flatnonzero(begins)
    return Words(data, text_at, start, np.flatnonzero(ends) + 1, np.searchsorted(start, text_at))


def mixed(value: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    value = (value ^ (value >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return value ^ (value >> np.uint64(32))


def _grow_powers(size: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < size:
        steps = np.full(max(size, PIECE_BYTES + 1), _BASE)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = np.uint64(pow(int(_BASE), -1, 2**64))
        _inverse_powers = np.cumprod(steps, dtype=np.uint64)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, from one running sum over the data."""
    _grow_powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.multiply(data, _powers[: len(data)]), out=total[1:])
    return mixed((total[end] - total[start]) * _inverse_powers[start] + (end - start).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return span_hashes(words.data, words.start, words.end)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words and where each document's windows begin.

    A document of fewer words, but not none, has one window: all its words.
    """
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(n)])
    begin = np.repeat(first[:-1] - at[:-1], n) + np.arange(at[-1])
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    rolled = np.zeros(len(hashes) + 1, np.uint64)
    for k in range(size):
        rolled *= _WINDOW_STEP
        rolled += padded[k : k + len(rolled)]
    out = rolled[begin]
    for doc in np.flatnonzero((counts > 0) & (counts < size)):
        short = 0
        for value in hashes[first[doc] : first[doc + 1]].tolist():
            short = (short * int(_WINDOW_STEP) + value) % 2**64
        out[at[doc]] = short
    return mixed(out), at


def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring offsets; an empty stretch sums to 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64 if values.dtype.kind in "bui" else np.float64)])
    return total[at[1:]] - total[at[:-1]]


def owners(at: np.ndarray) -> np.ndarray:
    """For every element between the offsets, the number of the stretch it lies in."""
    return np.repeat(np.arange(len(at) - 1), np.diff(at))
