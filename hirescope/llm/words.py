"""Vectorised word splitting and hashing over the UTF-8 bytes of Arrow text columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Texts are processed in small slices, so memory follows the
longest single text, not the batch. Hashes are 64-bit and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)  # the low n bytes of a little-endian word


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Texts:
    """Rows first..first+len-1 of a text column: their bytes, and offsets of each row."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of at most slice_bytes, or one text if that is longer; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Words of some texts in order. bounds[i]:bounds[i + 1] are the words of text i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_words(texts: Texts, lower: bool = False) -> Words:
    """Find and hash the words; lower folds A-Z to a-z before hashing."""
    data = texts.data
    if lower:
        data = data + np.uint8(32) * ((data - np.uint8(ord("A"))) < 26)
    inside = (data != 0x20) & ((data - np.uint8(0x09)) >= 5)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    firsts = texts.offsets[:-1][texts.offsets[:-1] < texts.offsets[1:]]
    opens[firsts] = inside[firsts]
    closes[firsts[1:] - 1] = inside[firsts[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(starts, ends, hash_spans(data, starts, ends), np.searchsorted(starts, texts.offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span, eight at a time over all spans that are still that long."""
    eights = np.ndarray((len(data),), dtype="<u8", buffer=np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    left = ends - starts
    hashes = left.astype(np.uint64)
    todo, at = np.arange(len(starts)), starts
    while len(todo):
        size = left[todo]
        hashes[todo] = mix(hashes[todo] * _BASE + (eights[at] & _KEEP[np.minimum(size, 8)]))
        longer = size > 8
        todo, at = todo[longer], at[longer] + 8
        left[todo] -= 8
    return hashes


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of `size` consecutive word hashes of one text; a shorter text is one run."""
    if not len(words):
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        runs = runs * _BASE + words[k : k + len(runs)]
    return mix(runs + np.uint64(size))
