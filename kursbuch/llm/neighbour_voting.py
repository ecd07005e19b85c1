"""A quality classifier: the most similar labelled texts vote on each document.

A text is counted by its pairs of neighbouring bytes, where capitals, digits and
bytes outside ASCII count as one kind each, and by words that repeat the word
before them. A truncated singular value decomposition of these counts, weighted
by how rare each term is, gives a latent space in which texts of one making lie
together. The labelled texts' vectors travel with the tasks. For each document,
in blocks, the cosines with all of them are computed, and the labels of the
nearest are averaged by similarity.

The model is fitted on ``label_rows`` labelled documents at most, chosen by the
hash of their id, and the space on ``basis_rows`` of them. Every document is
scored by its whole text. Neighbours that tie all vote. Null texts read as empty;
an empty text is near nothing and gets the share of good labels, or 0.5 where
there are none. Repeated rows get equal scores. An id with several labels counts
as bad if one of them says so; one with several texts is learned from the first
in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kursbuch.llm.text import Texts, text_slices
from kursbuch.storage import materialize

BLOCK = 256
KINDS = 64
TERMS = KINDS * KINDS + 1
REPEAT_WEIGHT = 5


def _byte_kinds() -> np.ndarray:
    """One kind for each lower-case letter, punctuation mark and the line break; one each for all capitals, digits, other bytes and spaces."""
    own = [c for c in range(0x21, 0x7F) if not chr(c).isdigit() and not chr(c).isupper()] + [0x0A]
    kinds = np.zeros(256, np.int64)
    kinds[own] = np.arange(len(own)) + 4
    kinds[ord("A"):ord("Z") + 1], kinds[ord("0"):ord("9") + 1], kinds[0x80:] = 1, 2, 3
    return kinds


BYTE_KINDS = _byte_kinds()


def term_counts(x: Texts) -> Iterator[np.ndarray]:
    """How often each term stands in each text, in blocks of BLOCK texts."""
    names, owner = x.word_names(), x.owner()
    again = np.zeros(len(names), bool)
    again[1:] = (names[1:] == names[:-1]) & (owner[1:] == owner[:-1])
    repeats = x.per_text(again)
    for at in range(0, len(x), BLOCK):
        bounds = x.offsets[at:at + BLOCK + 1]
        n, kinds = len(bounds) - 1, BYTE_KINDS[x.data[bounds[0]:bounds[-1]]]
        text = np.repeat(np.arange(n), np.diff(bounds))
        pairs = (text[1:] * TERMS + kinds[:-1] * KINDS + kinds[1:])[text[1:] == text[:-1]]
        counts = np.bincount(pairs, minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)
        counts[:, -1] = REPEAT_WEIGHT * repeats[at:at + BLOCK]
        yield counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class LatentSpace:
    """Weight of each term, and the directions along which labelled texts differ most."""

    rarity: np.ndarray
    axes: np.ndarray

    @staticmethod
    def weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
        return _unit(np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) * rarity)

    @classmethod
    def fit(cls, counts: np.ndarray, dimensions: int) -> LatentSpace:
        rarity = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
        return cls(rarity, np.linalg.svd(cls.weigh(counts, rarity), full_matrices=False)[2][:dimensions].T)

    def vectors(self, x: Texts) -> Iterator[np.ndarray]:
        """Unit vectors of the texts, in blocks; texts without terms have none and are zero."""
        return (_unit(self.weigh(counts, self.rarity) @ self.axes) for counts in term_counts(x))


@dataclass
class Voters:
    """Labelled texts as points of the latent space."""

    space: LatentSpace | None
    points: np.ndarray
    good: np.ndarray
    neighbours: int

    def scores(self, x: Texts) -> np.ndarray:
        """Share of good labels among the nearest of all voters, by similarity."""
        if not len(self.good):
            return np.full(len(x), 0.5)
        found = []
        for vectors in self.space.vectors(x):
            cosines = vectors @ self.points.T
            k = min(self.neighbours, len(self.good))
            least = np.partition(cosines, -k, axis=1)[:, -k, None]
            votes = np.where(cosines >= np.maximum(least - 1e-6, 0), cosines, 0)
            weight = votes.sum(1)
            found.append(np.where(weight > 0, votes @ self.good / np.maximum(weight, 1e-9), self.good.mean()))
        return np.clip(np.concatenate(found), 0, 1).astype(np.float64)


def fit_voters(docs: DataFrame, labels: DataFrame, *, label_rows: int = 8000, basis_rows: int = 1000, dimensions: int = 16,
               neighbours: int = 7) -> Voters:
    """Learn from the documents that ``labels`` (doc_id, quality) marks as good (1) or bad (0)."""
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(label_rows))
    known = materialize(docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
                        .groupBy("doc_id", "quality").agg(F.min("text").alias("text")), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in text_slices(batch.column(0)):
                for counts in term_counts(x):
                    yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in counts], pa.binary())], ["counts"])

    basis = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(basis_rows).select("text").mapInArrow(count, "counts binary").toArrow()
    if not len(basis):
        return Voters(None, np.zeros((0, dimensions)), np.zeros(0), neighbours)
    space = LatentSpace.fit(np.frombuffer(b"".join(basis.column(0).to_pylist()), np.float32).reshape(-1, TERMS), dimensions)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, x in text_slices(batch.column(1)):
                points = pa.array([p.tobytes() for block in space.vectors(x) for p in block], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(x)), points], ["good", "point"])

    placed = known.select((F.col("quality") == 1).cast("float").alias("good"), "text").mapInArrow(place, "good float, point binary").toArrow()
    points = np.frombuffer(b"".join(placed.column(1).to_pylist()), np.float32).reshape(len(placed), -1)
    return Voters(space, points, placed.column(0).to_numpy(), neighbours)


def score_quality(docs: DataFrame, voters: Voters) -> DataFrame:
    """``doc_id`` and the ``score`` of every document, from 0 (bad) to 1 (good)."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, x in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(x)), pa.array(shared.value.scores(x))], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
