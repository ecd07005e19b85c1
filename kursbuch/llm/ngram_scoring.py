"""Language-model scores from log-frequency Bloom filters of word pairs.

A token's probability mixes how often it follows the token before it with how
often it stands anywhere (Dirichlet smoothing):

    P(b | a) = (n(a b) + PRIOR * P(b)) / (n(a) + PRIOR)
    P(b)     = (n(b) + 0.5) / (all tokens + 0.5 * (distinct tokens + 1))

Every text ends with a mark, which also stands before its first word.

Tokens are dealt into cells by the hash of their name. A cell holds its words
with exact counts, and a Bloom filter of all pairs that end in one of them. The
filter keeps pair counts rounded down to powers of STEP: a pair of level q is
entered q times, each time with another number, and read by probing level after
level until one is missing. Every word and every pair of the training texts is
counted and held.

Cells travel with the tasks, at most ``part_bytes`` of them at a time. A larger
model is sent in several parts, with one pass over the texts for each; a pass
adds up what its cells know of each text. So memory is bounded, and the work
grows with the number of parts: give workers with more memory larger parts.

Null texts read as empty; an empty text is its end mark alone. Without training
documents every word is unseen. Repeated rows are scored and counted each on
its own. Several parts tell rows apart by their place, so the table must come in
the same order each time it is read, as files do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kursbuch.llm.text import Texts, mix, text_slices
from kursbuch.storage import materialize

PRIOR = 500.0
STEP = 2 ** 0.5
BITS_PER_ENTRY, PROBES = 10, 6
CELL_BYTES = 1 << 22  # text that one cell stands for
PART_BYTES = 1 << 26
MOST_WAITING = 1 << 21  # tokens that a task counts at once
END = np.uint64(0x51ED270B27F6C1A5)
_U = np.uint64


def token_names(x: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Names of all tokens, an end after each text's words, and the bounds of each text."""
    bounds = x.first + np.arange(len(x) + 1)
    names = np.full(bounds[-1], END)
    names[np.arange(len(x.starts)) + x.owner()] = x.word_names()
    return names, bounds


def pair_names(names: np.ndarray) -> np.ndarray:
    """32-bit name of each token together with the one before it; before a text's first word stands an end."""
    before = np.concatenate([[END], names[:-1]])[:len(names)]
    return (mix(before * _U(3) + mix(names)) >> _U(32)).astype(np.uint32)


def cell_of(names: np.ndarray, cells: int) -> np.ndarray:
    return mix(names ^ _U(0xA0761D6478BD642F)) % _U(cells)


def levels(counts: np.ndarray) -> np.ndarray:
    """How many powers of STEP, from 1 on, a count reaches."""
    return np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64) + 1


def _entries(pairs: np.ndarray, level: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and step of the probes for pairs at a level, both still to be taken modulo the filter's bits."""
    entry = mix(pairs.astype(np.uint64) * _U(0x9E3779B1) + np.asarray(level, np.uint64))
    return entry, (entry >> _U(32)) | _U(1)


def _summed(names: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names, ascending, with the sums of their counts."""
    order = np.argsort(names)
    names, counts = names[order], counts[order]
    first = np.flatnonzero(np.append(True, names[1:] != names[:-1])[:len(names)])
    return names[first], np.add.reduceat(counts, first) if len(first) else counts


def _blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each stretch between bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def count_by_cell(docs: DataFrame, cells: int) -> DataFrame:
    """Counts of words and pairs, packed: a row for each cell of each stretch of MOST_WAITING tokens."""
    def pack(names: np.ndarray, pairs: np.ndarray) -> pa.RecordBatch:
        words, word_counts = np.unique(names, return_counts=True)
        own = cell_of(words, cells)
        order = np.argsort(own, kind="stable")
        keys, pair_counts = np.unique(cell_of(names, cells) << _U(32) | pairs, return_counts=True)
        found = np.unique(own)
        word_bounds = np.append(np.searchsorted(own[order], found), len(own))
        pair_bounds = np.append(np.searchsorted(keys >> _U(32), found), len(keys))
        return pa.RecordBatch.from_arrays(
            [pa.array(found.astype(np.int64)), _blobs(words[order], word_bounds), _blobs(word_counts[order].astype(np.uint32), word_bounds),
             _blobs(keys.astype(np.uint32), pair_bounds), _blobs(pair_counts.astype(np.uint32), pair_bounds)],
            ["cell", "words", "word_counts", "pairs", "pair_counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, x in text_slices(batch.column(0), lower=True):
                names, _ = token_names(x)
                waiting.append((names, pair_names(names)))
                if sum(len(names) for names, _ in waiting) >= MOST_WAITING:
                    yield pack(*map(np.concatenate, zip(*waiting)))
                    waiting = []
        if waiting:
            yield pack(*map(np.concatenate, zip(*waiting)))

    return docs.select(F.col("text").cast("string")).mapInArrow(
        count, "cell long, words binary, word_counts binary, pairs binary, pair_counts binary")


def build_cell(key: tuple, rows: pa.Table) -> pa.Table:
    """One cell's words with their counts, and the filter of its pairs."""
    column = lambda name, kind: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
    words, counts = _summed(column("words", np.uint64), column("word_counts", np.uint32).astype(np.int64))
    pairs, pair_counts = _summed(column("pairs", np.uint32), column("pair_counts", np.uint32).astype(np.int64))
    level = levels(pair_counts)
    entries = np.repeat(pairs, level)
    nth = np.arange(len(entries)) - np.repeat(np.cumsum(level) - level, level) + 1
    marks = np.zeros(-(-len(entries) * BITS_PER_ENTRY // 8) * 8, np.uint8)
    place, step = _entries(entries, nth)
    for _ in range(PROBES):
        marks[place % _U(max(len(marks), 1))] = 1
        place += step
    return pa.table({"cell": [key[0].as_py()], "n_words": [len(words)], "n_tokens": [int(counts.sum())],
                     "words": [words.tobytes()], "counts": [counts.tobytes()], "filter": [np.packbits(marks, bitorder="little").tobytes()]})


@dataclass
class ModelPart:
    """Neighbouring cells from ``first`` on: all their words, and their filters end to end."""

    first: int
    cells: int
    words: np.ndarray
    counts: np.ndarray
    filters: np.ndarray
    starts: np.ndarray

    @classmethod
    def load(cls, rows: pa.Table, first: int, last: int, cells: int) -> ModelPart:
        column = lambda name, kind: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
        words = column("words", np.uint64)
        order = np.argsort(words)
        sizes = np.zeros(last - first + 1, np.int64)
        sizes[rows.column("cell").to_numpy() - first] = [len(f.as_py()) for f in rows.column("filter")]
        return cls(first, cells, words[order], column("counts", np.int64)[order], column("filter", np.uint8),
                   np.concatenate([[0], np.cumsum(sizes)]) * 8)

    def holds(self, names: np.ndarray) -> np.ndarray:
        own = cell_of(names, self.cells).astype(np.int64) - self.first
        return (own >= 0) & (own < len(self.starts) - 1)

    def word_counts(self, names: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(names), np.int64)
        at = np.minimum(np.searchsorted(self.words, names), len(self.words) - 1)
        return np.where(self.words[at] == names, self.counts[at], 0)

    def pair_counts(self, names: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """The least count of the highest level at which the filter of a token's cell holds its pair; 0 for none."""
        _, first, back = np.unique(mix(names) + pairs, return_index=True, return_inverse=True)
        names, pairs = names[first], pairs[first]
        own = cell_of(names, self.cells).astype(np.int64) - self.first
        start, bits = self.starts[own], (self.starts[own + 1] - self.starts[own]).astype(np.uint64)
        found = np.zeros(len(names), np.int64)
        left, level = np.flatnonzero(bits), 1
        while len(left):
            place, step = _entries(pairs[left], level)
            for _ in range(PROBES):
                at = start[left] + (place % bits[left]).astype(np.int64)
                held = (self.filters[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
                left, place, step = left[held], place[held] + step[held], step[held]
            found[left] = level
            level += 1
        found = found[back]
        return np.where(found > 0, np.ceil(STEP ** (found - 1) - 1e-9), 0)


def partial_scores(docs: DataFrame, part: ModelPart, total: float) -> DataFrame:
    """What one part of the model adds to each document's counts and scores. ``total`` is the smoothed number of tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(part)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = shared.value
        for batch in batches:
            for row, x in text_slices(batch.column(2), lower=True):
                names, bounds = token_names(x)
                own = part.holds(names)
                owner = np.repeat(np.arange(len(x)), np.diff(bounds))[own]
                names, pairs = names[own], pair_names(names)[own]
                counts = part.word_counts(names)
                share = (counts + 0.5) / total
                base = np.log10(share)
                model = base + np.log10(1 + part.pair_counts(names, pairs) / (PRIOR * share)) - np.log10(1 + counts / PRIOR)
                sums = lambda values: np.bincount(owner, values, minlength=len(x))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(x)), batch.column(1).slice(row, len(x)), pa.array(np.bincount(owner, minlength=len(x))),
                     pa.array(sums(counts > 0).astype(np.int64)), pa.array(sums(base)), pa.array(sums(model))],
                    ["row", "doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(score, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double"), "scores")
    shared.destroy()
    return scored


def score_documents(docs: DataFrame, trained_on: Column, part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per document: n_tokens, n_known, train_tokens, base_score and score.

    ``trained_on`` says which rows the counts are taken from. The base score is
    the smoothed word frequency of each token; the score is the model's.
    """
    training = docs.where(trained_on)
    cells = 1 + (training.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0) // CELL_BYTES
    model = materialize(count_by_cell(training, cells).groupBy("cell").applyInArrow(
        build_cell, "cell long, n_words long, n_tokens long, words binary, counts binary, filter binary"), "model")
    size = (F.octet_length("words") + F.octet_length("counts") + F.octet_length("filter")).alias("size")
    sizes = {r.cell: r for r in model.select("cell", "n_words", "n_tokens", size).collect()}
    tokens = sum(r.n_tokens for r in sizes.values())
    total = tokens + 0.5 * (sum(r.n_words for r in sizes.values()) + 1)

    parts, first, held = [], 0, 0
    for cell in range(cells):
        own = sizes[cell].size if cell in sizes else 0
        if held and held + own > part_bytes:
            parts.append((first, cell - 1))
            first, held = cell, 0
        held += own
    parts.append((first, cells - 1))
    scored = None
    for first, last in parts:
        rows = model.where(F.col("cell").between(first, last)).orderBy("cell").select("cell", "words", "counts", "filter").toArrow()
        found = partial_scores(docs, ModelPart.load(rows, first, last, cells), total)
        scored = found if scored is None else scored.unionByName(found)
    return scored.groupBy("row", "doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]).select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
