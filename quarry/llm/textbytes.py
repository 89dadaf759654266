"""Words and word shingles of Arrow text columns, computed on raw UTF-8 bytes with numpy.

A word is a run of ASCII letters, digits and bytes of non-ASCII characters; ASCII letters
are lower-cased. Words are named by 64-bit hashes. Texts are processed in slices of about
a megabyte, so memory follows the slice (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
IS_WORD = (((LOWER >= 97) & (LOWER <= 122)) | ((LOWER >= 48) & (LOWER <= 57)) | (LOWER >= 128))

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(LOWER.astype(np.uint64) + np.uint64(1))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE)], dtype=np.uint64)
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE_INVERSE)],
                                   dtype=np.uint64)
        return self.up, self.down


_POWERS = _Powers()


class RunHashes:
    """Hashes of any runs of bytes of ``data``: equal for equal bytes, wherever they stand.

    ``values`` gives the number that stands for each byte, so bytes may count as equal.
    """

    def __init__(self, data: np.ndarray, values: np.ndarray) -> None:
        up, self._down = _POWERS.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[:len(data)], out=self._sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start]
                   + (end - start).astype(np.uint64))


@dataclass
class TextSlice:
    """Consecutive rows of a batch: ``data[bounds[i]:bounds[i + 1]]`` is the text of row i."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Views of a string column in slices of about ``max_bytes``; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offset_buffer, value_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    values = np.frombuffer(value_buffer, np.uint8) if value_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield TextSlice(row, values[offsets[row]:offsets[end]],
                        offsets[row:end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Words of a slice in text order: byte spans, hashes and the row each belongs to."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row: np.ndarray
    per_row: np.ndarray


def words_of(part: TextSlice) -> Words:
    """Every word of every text of a slice; words never cross texts."""
    data, bounds = part.data, part.bounds
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), none, np.zeros(part.rows, np.int64))
    inside = IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = bounds[:-1][bounds[:-1] < n]
    begins[cuts] = inside[cuts]
    start = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    end = np.flatnonzero(ends) + 1
    hashes = RunHashes(data, _BYTE_VALUES).between(start, end)
    first = np.searchsorted(start, bounds)
    per_row = np.diff(first)
    return Words(start, end, hashes, np.repeat(np.arange(part.rows), per_row), per_row)


def shingles_of(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words; a shorter text, if not empty, is one shingle."""
    n = len(words.hash)
    if n == 0:
        return words.row, words.hash
    multiplier = np.uint64(0xD6E8FEB86659FD93)
    rolled = np.zeros(n, np.uint64)
    for i in range(size):
        shifted = np.zeros(n, np.uint64)
        shifted[:max(n - i, 0)] = words.hash[i:]
        rolled = rolled * multiplier + shifted
    last_of_row = np.cumsum(words.per_row)[words.row]
    whole = np.arange(n) + size <= last_of_row
    rows, hashes = words.row[whole], mix(rolled[whole])
    short = np.flatnonzero((words.per_row > 0) & (words.per_row < size))
    if len(short):
        firsts = np.cumsum(words.per_row)[short] - words.per_row[short]
        value = np.zeros(len(short), np.uint64)
        for i in range(size):
            held = i < words.per_row[short]
            value = np.where(held, value * multiplier + words.hash[np.minimum(firsts + i, n - 1)],
                             value)
        rows = np.concatenate([rows, short])
        hashes = np.concatenate([hashes, mix(value + words.per_row[short].astype(np.uint64))])
    return rows, hashes


def strings_of(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A string column over concatenated UTF-8 bytes."""
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)),
                                       pa.py_buffer(np.ascontiguousarray(data)))
