"""Substring dedup by recompression.

Recompression shortens a word sequence in rounds: runs of one symbol and chosen
pairs of neighbours become new symbols. A new symbol's name is a hash of what it
stands for, so all tasks name equal parts alike. Which neighbours pair up depends
on the two symbols alone, so equal passages get equal symbols inside, whatever
surrounds them.

Each window of words is known by one of the symbols that it fixes entirely. One
aggregation over all documents counts these symbols. A window whose symbol
occurs once can't be repeated; only the others are compared as a whole, and a
word is removed if a window that covers it has stood earlier: in a smaller
``doc_id``, or further up in the same document.

Null texts have no words. Texts shorter than a window stay as they are. Rows
without a ``doc_id`` come last; rows with the same one follow each other as read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kursbuch.llm.text import Texts, covered, join_words, lists_of, mix, prefix_sums, span_names, text_slices

ROUNDS = 4
SYMBOL_REACH = 9  # most words that may decide on a symbol by which windows are known
NOWHERE = 1 << 40
_U = np.uint64


def recompress(x: Texts, names: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols' lengths in words after some rounds, and the words [low, high) that decide on each."""
    owner = x.owner()
    low = np.arange(len(names))
    high, size = low + 1, np.ones(len(names), np.int64)
    for step in range(rounds):
        n = len(names)
        joined = np.zeros(n + 1, bool)
        neighbours = np.zeros(n + 1, bool)
        neighbours[1:-1] = owner[1:] == owner[:-1]
        if step % 2 == 0:
            joined[1:-1] = neighbours[1:-1] & (names[1:] == names[:-1])
        else:
            opens = (mix(names + _U(step)) & _U(1)).astype(bool)
            joined[1:-1] = neighbours[1:-1] & opens[:-1] & ~opens[1:]
        first = np.flatnonzero(~joined[:-1])
        last = np.append(first[1:], n) - 1
        # Words that decide: those of the parts, and of the neighbours that were looked at.
        before = np.where(neighbours[first], low[first - 1], -NOWHERE)
        after = np.where(neighbours[last + 1], high[np.minimum(last + 1, n - 1)], NOWHERE)
        if step % 2:
            pair = last > first
            before = np.where(pair | opens[first], low[first], before)
            after = np.where(pair | ~opens[first], high[last], after)
            named = mix(names[first] * _U(3) + mix(names[last]))
        else:
            named = mix(names[first] + mix((last - first).astype(_U)))
        low, high = np.minimum(before, low[first]), np.maximum(after, high[last])
        names = np.where(last > first, named, names[first])
        size = np.add.reduceat(size, first) if n else size
        owner = owner[first]
    return size, low, high


def known_windows(x: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows known by one symbol: its name, the first window and how many follow each other."""
    names, n = x.word_names(), len(x.starts)
    size, low, high = recompress(x, names)
    reach = min(SYMBOL_REACH, window)
    fit = (size > 1) & (high - low <= reach)
    low, high = low[fit], high[fit]
    best = np.full(n, ~_U(0))
    np.minimum.at(best, low, span_names(prefix_sums(names), low, high) >> _U(1))
    # The smallest name, and its first place, within the starts that fit into each window.
    place, width, target = np.arange(n), 1, window - reach + 1
    while width < target:
        shift = min(width, target - width)
        better = np.zeros(n, bool)
        better[:n - shift] = best[shift:] < best[:n - shift]
        at = np.flatnonzero(better)
        new_best, new_place = best[at + shift], place[at + shift]
        best, place = best.copy(), place.copy()
        best[at], place[at] = new_best, new_place
        width += shift
    starts = x.window_starts(window)
    starts = starts[best[starts] != ~_U(0)]
    begins = np.flatnonzero(np.append(True, (np.diff(place[starts]) != 0) | (np.diff(starts) != 1))[:len(starts)])
    return best[starts[begins]], starts[begins], np.diff(np.append(begins, len(starts)))


def open_windows(x: Texts, single: np.ndarray, window: int) -> np.ndarray:
    """First words of the windows that no single symbol rules out. ``single`` has start * 64 + count per run."""
    ruled_out = np.zeros(len(x.starts) + 1, np.int64)
    np.add.at(ruled_out, single // 64, 1)
    np.add.at(ruled_out, single // 64 + single % 64, -1)
    starts = x.window_starts(window)
    return starts[np.cumsum(ruled_out)[starts] == 0]


def _in_slice(values: np.ndarray, bounds: np.ndarray, row: int, x: Texts, unit: int) -> np.ndarray:
    """Listed places of a slice's texts, moved from each text's own count of words to the slice's."""
    own = bounds[row:row + len(x) + 1]
    return values[own[0]:own[-1]] + np.repeat(x.first[:-1] * unit, np.diff(own))


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """One row per document: n_words, n_removed and the ``text`` that is left, its words joined by one space."""
    # Later steps read the texts of this one exchange again.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string")).repartition("row")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, x in text_slices(batch.column(2)):
                names, starts, counts = known_windows(x, window)
                owner = np.searchsorted(x.first, starts, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.view(np.int64)), pa.array(ids[row + owner]),
                     pa.array((starts - x.first[owner]) * 64 + counts)], ["symbol", "row", "run"])

    single = (rows.mapInArrow(name, "symbol long, row long, run long").groupBy("symbol")
              .agg(F.count("*").alias("n"), F.max("row").alias("row"), F.max("run").alias("run")).where("n = 1")
              .groupBy("row").agg(F.collect_list("run").alias("single")))
    known = rows.join(single, "row", "left").select("row", "doc_id", "text", "single")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            docs_ = pc.fill_null(batch.column(1), np.iinfo(np.int64).max).to_numpy()
            values, bounds = lists_of(batch.column(3))
            for row, x in text_slices(batch.column(2)):
                starts = open_windows(x, _in_slice(values, bounds, row, x, 64), window)
                if len(starts):
                    owner = np.searchsorted(x.first, starts, side="right") - 1
                    names = span_names(prefix_sums(x.word_names()), starts, starts + window)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names.view(np.int64)), pa.array(docs_[row + owner]), pa.array(ids[row + owner]),
                         pa.array(starts - x.first[owner])], ["passage", "doc_id", "row", "start"])

    first = (known.mapInArrow(compare, "passage long, doc_id long, row long, start long").groupBy("passage")
             .agg(F.min(F.struct("doc_id", "row", "start")).alias("first"))
             .groupBy("first.row").agg(F.collect_list("first.start").alias("first")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            single_runs, first_starts = lists_of(batch.column(2)), lists_of(batch.column(3))
            for row, x in text_slices(batch.column(1)):
                starts = open_windows(x, _in_slice(*single_runs, row, x, 64), window)
                again = starts[~np.isin(starts, _in_slice(*first_starts, row, x, 1))]
                gone = covered(len(x.starts), again, window)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(x)), pa.array(x.n_words), pa.array(x.per_text(gone)), join_words(x, ~gone)],
                    ["doc_id", "n_words", "n_removed", "text"])

    return (known.join(first, "row", "left").select("doc_id", "text", "single", "first")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string"))
