"""Quality rules: an isolation forest over the rule statistics of documents.

Each text is reduced to a few counts (words, symbols, repeated lines, repeated
word windows, upper-case letters ...). For each statistic a forest splits the
documents at random; one that few splits separate from the others is anomalous.
Every statistic has trees of its own, so that a document which one statistic
sets apart isn't hidden by the others. The scores at which documents are
rejected come from labelled rows.

Null texts read as empty. A text without words is rejected by the base rules.
Rows are judged one by one, so repeated rows get the same verdict and rows
without a ``doc_id`` are judged too. Without labelled rows of both kinds no
threshold can be set, and only the base rules reject.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kursbuch.llm.text import Texts, _byte_set, covered, mix, prefix_sums, span_names, text_slices, _BYTE_VALUES
from kursbuch.storage import materialize

SYMBOLS = _byte_set(*b"#*$%&|<>")
UPPER = _byte_set(*range(ord("A"), ord("Z") + 1))
LOWER = _byte_set(*range(ord("a"), ord("z") + 1))
PUNCTUATION = _byte_set(*b"!?.,;:\"'()[]{}-_/\\=+~^@`")
WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_lower", "n_punctuation", "n_distinct_words")
COUNTS_SCHEMA = ", ".join(f"{c} long" for c in COUNTS)


def repeat_counts(x: Texts, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words inside word windows that occur twice or more, and distinct words."""
    owner = x.owner()
    salt = mix(np.arange(len(x), dtype=np.uint64))
    at = x.window_starts(WINDOW)
    keys = span_names(prefix_sums(names), at, at + WINDOW) ^ salt[owner[at]]
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    distinct = np.unique(names ^ salt[owner], return_index=True)[1]
    return (x.per_text(covered(len(names), at[again], WINDOW)),
            np.bincount(owner[distinct], minlength=len(x)))


def line_counts(x: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines with a word, and those of them equal to an earlier line."""
    breaks = np.flatnonzero(x.data == 10)
    starts = np.unique(np.concatenate([x.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(x.data)]
    ends = np.append(starts[1:], len(x.data))[:len(starts)]
    ends -= (x.data[ends - 1] == 10) if len(ends) else 0
    filled = np.searchsorted(x.starts, starts) < np.searchsorted(x.starts, ends)
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(x.offsets, starts, side="right") - 1
    keys = span_names(prefix_sums(_BYTE_VALUES[x.data]), starts, ends) ^ mix(owner.astype(np.uint64))
    firsts = np.unique(keys, return_index=True)[1]
    lines = np.bincount(owner, minlength=len(x))
    return lines, lines - np.bincount(owner[firsts], minlength=len(x))


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of every text of an Arrow array."""
    parts: dict[str, list[np.ndarray]] = {c: [np.zeros(0, np.int64)] for c in COUNTS}
    for _, x in text_slices(texts):
        in_words = np.zeros(len(x.data) + 1, np.int64)
        np.add.at(in_words, x.starts, 1)
        np.add.at(in_words, x.ends, -1)
        chars = (np.cumsum(in_words[:-1]) > 0) & ((x.data & 0xC0) != 0x80)
        repeated, distinct = repeat_counts(x, x.word_names())
        lines, dup_lines = line_counts(x)
        found = (x.n_words, x.bytes_per_text(chars), x.bytes_per_text(SYMBOLS[x.data]), dup_lines, repeated, lines,
                 x.bytes_per_text(UPPER[x.data]), x.bytes_per_text(LOWER[x.data]),
                 x.bytes_per_text(PUNCTUATION[x.data]), distinct)
        for name, values in zip(COUNTS, found):
            parts[name].append(values.astype(np.int64))
    return {c: np.concatenate(v) for c, v in parts.items()}


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Size-free ratios, one row per document and one column per statistic."""
    c = {k: v.astype(np.float32) for k, v in counts.items()}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.stack([
        c["n_symbols"] / words, c["word_chars"] / words, c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
        c["n_repeat_words"] / words, c["n_upper"] / chars, c["n_lower"] / chars, c["n_punctuation"] / words,
        np.log1p(words) * (1 - c["n_distinct_words"] / words)], axis=1)


def base_failed(counts: dict[str, np.ndarray], min_words: int = 10, max_repeat_percent: int = 20) -> np.ndarray:
    """Too short, or too many of its words stand in repeated windows."""
    return ((counts["n_words"] < min_words)
            | (100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]))


def _mean_path(n: float) -> float:
    """Mean depth at which a random binary search tree of n points ends."""
    return 0.0 if n <= 1 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


@dataclass
class IsolationForest:
    """Random split trees over one statistic.

    A tree cuts the line into intervals, each with the number of splits that
    lead to it, so the mean path length of all trees is a step function.
    """

    edges: np.ndarray
    paths: np.ndarray
    norm: float

    @classmethod
    def fit(cls, points: np.ndarray, trees: int, tree_rows: int, seed: int = 0) -> IsolationForest:
        rng = np.random.default_rng(seed)
        rows = min(tree_rows, len(points))
        limit = int(np.ceil(np.log2(max(rows, 2)))) + 2
        grown = []
        for _ in range(trees):
            splits, paths, todo = [], [], [(np.sort(rng.choice(points, rows, replace=False)), 0, np.inf)]
            while todo:
                own, depth, bound = todo.pop()
                if depth < limit and own[0] < own[-1]:
                    split = rng.uniform(own[0], own[-1])
                    left = np.searchsorted(own, split, side="right")
                    if 0 < left < len(own):
                        todo += [(own[left:], depth + 1, bound), (own[:left], depth + 1, split)]
                        continue
                splits.append(bound)
                paths.append(depth + _mean_path(len(own)))
            grown.append((np.array(splits[:-1]), np.array(paths)))
        edges = np.unique(np.concatenate([splits for splits, _ in grown]))
        probes = np.append(edges, np.inf)
        return cls(edges, sum(paths[np.searchsorted(splits, probes)] for splits, paths in grown) / trees,
                   max(_mean_path(rows), 1e-9))

    def score(self, values: np.ndarray) -> np.ndarray:
        """Anomaly of each value, from near 0 (ordinary) to 1 (isolated at once)."""
        return np.exp2(-self.paths[np.searchsorted(self.edges, values)] / self.norm)


@dataclass
class QualityModel:
    """One forest per statistic, and the score above which it rejects a document."""

    forests: list[IsolationForest]
    thresholds: np.ndarray

    def scores(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        points = features(counts)
        return np.stack([f.score(points[:, i]) for i, f in enumerate(self.forests)], axis=1)

    def judge(self, counts: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Base failure, highest anomaly score and final verdict (true: keep) per document."""
        failed = base_failed(counts)
        if not self.forests:
            return failed, np.zeros(len(failed)), ~failed
        scores = self.scores(counts)
        return failed, scores.max(1), ~failed & (scores <= self.thresholds).all(1)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and the COUNTS of every row's whole text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_texts(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts.values())], ["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string")).mapInArrow(
        count, f"doc_id long, {COUNTS_SCHEMA}")


def _scored(counts: DataFrame, model: QualityModel) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS}
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *map(pa.array, model.judge(own))],
                [*batch.schema.names, "base_failed", "score", "kept"])

    others = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counts.schema)
    return counts.mapInArrow(score, f"{others}, base_failed boolean, score double, kept boolean")


def _score_counts(known: DataFrame, model: QualityModel, steps: int) -> DataFrame:
    """How many labelled rows that pass the base rules have each score, by quality and statistic."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = {c: batch.column(c).to_numpy() for c in COUNTS}
            passed = ~base_failed(own)
            quality = batch.column("quality").to_numpy()[passed].astype(np.int64)
            step = np.floor(model.scores(own)[passed] * steps).astype(np.int64)
            kinds = (np.arange(step.shape[1]) * 2 + (quality == 1)[:, None]) * (steps + 1) + step
            found, n = np.unique(kinds, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["kind", "n"])

    return known.mapInArrow(count, "kind long, n long").groupBy("kind").agg(F.sum("n").alias("n"))


def fit_quality_model(counts: DataFrame, labels: DataFrame, *, sample_rows: int = 20_000, trees: int = 60,
                      tree_rows: int = 64, max_good_rejected: float = 0.0005, steps: int = 2000) -> QualityModel:
    """Grow the forests on labelled rows and set their thresholds from all labelled rows.

    The forests see about ``sample_rows`` rows, chosen by the hash of their id. Each statistic's threshold is the lowest score that rejects
    at most ``max_good_rejected`` of all good rows; a statistic that rejects no
    more bad rows than good ones is left out.
    """
    quality = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    known = counts.join(quality, "doc_id")
    parts = 1_000_000
    share = min(parts, parts * sample_rows // max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < share).select(*COUNTS).toPandas()
    own = {c: sample[c].to_numpy(np.int64) for c in COUNTS}
    points = features(own)[~base_failed(own)]
    if not len(points):
        return QualityModel([], np.zeros(0))
    model = QualityModel([IsolationForest.fit(p, trees, tree_rows, seed) for seed, p in enumerate(points.T)],
                         np.full(points.shape[1], np.inf))
    table = np.zeros(points.shape[1] * 2 * (steps + 1))
    for row in _score_counts(known, model, steps).collect():
        table[row.kind] = row.n
    bad, good = np.moveaxis(table.reshape(-1, 2, steps + 1), 1, 0)
    above = lambda rows: rows[:, ::-1].cumsum(1)[:, ::-1]
    for i, (rejected_bad, rejected_good) in enumerate(zip(above(bad), above(good))):
        step = int(np.argmax(np.append(rejected_good, 0) <= max_good_rejected * rejected_good[0]))
        if rejected_good[0] and step <= steps and rejected_bad[step] > rejected_good[step]:
            model.thresholds[i] = np.nextafter(step / steps, 0)
    return model


def quality_verdicts(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: its counts, ``base_failed``, anomaly ``score`` and ``kept``."""
    counts = materialize(text_counts(docs, text), "text_counts")
    return _scored(counts, fit_quality_model(counts, labels))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the base rules and the forest accept, unchanged."""
    model = fit_quality_model(materialize(text_counts(docs), "text_counts"), labels)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.judge(count_texts(batch.column(at)))[2]))

    return docs.mapInArrow(keep, docs.schema)
