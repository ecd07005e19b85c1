"""Words and their hashes for whole Arrow batches of texts, with NumPy.

Tasks read texts as Arrow batches. The functions here find the words of all
texts of a batch at once and give every word, line or window of words a
64-bit name that depends on its bytes alone, so that all tasks name equal
texts alike. Work is done in slices of bounded size, whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_U = np.uint64


def _byte_set(*codes: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


WHITE_SPACE = _byte_set(0x20, *range(0x09, 0x0E))
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(kind: str, n: int) -> np.ndarray:
    """The first n powers of the hash base ("up") or of its inverse ("down"), modulo 2**64."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Weighted running sums from which span_names reads the name of any span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers("up", len(values)), out=sums[1:])
    return sums


def span_names(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit name per span [start, end): equal sequences have equal names, wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers("down", len(sums))[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """The words of a slice of texts. Text i has the words first[i] to first[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self)), self.n_words)

    def word_names(self) -> np.ndarray:
        return span_names(prefix_sums(_BYTE_VALUES[self.data]), self.starts, self.ends)

    def window_starts(self, size: int) -> np.ndarray:
        """First words of all windows of size consecutive words of one text."""
        at = np.arange(len(self.starts))
        return at[at + size <= np.repeat(self.first[1:], self.n_words)]

    def per_text(self, of_words: np.ndarray) -> np.ndarray:
        """Sum over the words of each text."""
        sums = np.concatenate([[0], np.cumsum(of_words)])
        return sums[self.first[1:]] - sums[self.first[:-1]]

    def bytes_per_text(self, of_bytes: np.ndarray) -> np.ndarray:
        """Sum over the bytes of each text."""
        sums = np.concatenate([[0], np.cumsum(of_bytes)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> Texts:
    """Split texts, given as joined UTF-8 bytes and their bounds, at separator bytes."""
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    bound = np.zeros(len(data) + 1, bool)
    bound[offsets] = True
    opens[1:] &= ~inside[:-1] | bound[1:-1]
    closes[:-1] &= ~inside[1:] | bound[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Texts(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def text_slices(texts: pa.Array, lower: bool = False, separators: np.ndarray = WHITE_SPACE) -> Iterator[tuple[int, Texts]]:
    """The batch's texts in slices of about SLICE_BYTES (one text at least), each with its first row. Null reads as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        part = data[offsets[row]:offsets[end]]
        yield row, find_words(LOWER_ASCII[part] if lower else part, offsets[row:end + 1] - offsets[row], separators)
        row = end


def covered(n: int, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Which of n words lie in a window that begins at one of the starts."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    return np.cumsum(steps[:-1]) > 0


def lists_of(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column and each row's bounds in them. A null list is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths)])


def join_words(x: Texts, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    n = x.per_text(keep)
    kept = np.flatnonzero(keep)
    last = np.zeros(len(kept), bool)
    last[np.cumsum(n)[n > 0] - 1] = True
    steps = np.zeros(len(x.data) + 2, np.int8)
    np.add.at(steps, x.starts[kept], 1)
    np.add.at(steps, x.ends[kept] + ~last, -1)
    data = x.data.copy()
    data[x.ends[kept[~last]]] = 0x20
    inside = np.cumsum(steps[:-2], dtype=np.int8) > 0
    sizes = np.concatenate([[0], np.cumsum(inside)])[x.offsets]
    return pa.LargeStringArray.from_buffers(len(x), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[inside])).cast(pa.string())
