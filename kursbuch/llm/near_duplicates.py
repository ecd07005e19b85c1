"""Near-duplicate documents by circulant MinHash.

A document is the set of its distinct word shingles. Two permutations of the
64-bit numbers give all coordinates of its signature: one scrambles the set once,
the other is shifted by one more step for each coordinate. Documents with equal
sets are one node. Nodes that share a band of coordinates and look alike by
their signatures are gathered into clusters, and within a cluster links are
confirmed on the full sets.

Texts without words (null, empty, white space) are linked with nothing. Rows
that share a ``doc_id`` count as one document. Rows without one can't name a
group; they are left alone and kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kursbuch.llm.components import connected_components
from kursbuch.llm.text import Texts, mix, prefix_sums, span_names, text_slices
from kursbuch.storage import materialize

SHINGLE = 5
BANDS, BAND_ROWS = 32, 4
COORDINATES = BANDS * BAND_ROWS
# Signatures of sets at the limit of 0.75 agree in 96 of 128 coordinates, give or take 5.
LEAST_AGREEMENT = 0.6
BLOCK_ROWS = 4096
BLOCK_SHINGLES = 1 << 21
_U = np.uint64
_SHIFTS = (np.arange(COORDINATES, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))[:, None]
_FACTOR = _U(0xD6E8FEB86659FD93)


def shingle_sets(x: Texts, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Sorted names of each text's distinct shingles; a shorter text is one shingle."""
    sums = prefix_sums(x.word_names())
    for first, end in zip(x.first[:-1], x.first[1:]):
        starts = np.arange(first, max(end - size + 1, first + (end > first)))
        yield np.unique(span_names(sums, starts, np.minimum(starts + size, end)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of the second permutation, shifted once more for each coordinate, over the scrambled set."""
    scrambled, least = mix(shingles ^ _U(0x5851F42D4C957F2D)), np.full(COORDINATES, ~_U(0))
    for at in range(0, len(scrambled), 512):
        y = scrambled[None, at:at + 512] + _SHIFTS
        y ^= y >> _U(32)
        y *= _FACTOR
        y ^= y >> _U(32)
        y *= _FACTOR
        np.minimum(least, y.min(1), out=least)
    return least


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, set size, two names of the whole set, band names and the coordinates' low bytes."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, x in text_slices(batch.column(1), lower=True):
                sets = list(shingle_sets(x))
                coordinates = np.array([signature(s) for s in sets]).reshape(len(sets), BANDS, BAND_ROWS)
                bands = mix(coordinates[..., 0] + np.arange(BANDS, dtype=np.uint64))
                for i in range(1, BAND_ROWS):
                    bands = mix(bands * _U(3) + coordinates[..., i])
                marks = (coordinates & _U(255)).astype(np.uint8).reshape(len(sets), -1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(x)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([s.sum(dtype=np.uint64) for s in sets], pa.uint64()).view(pa.int64()),
                     pa.array([mix(s).sum(dtype=np.uint64) for s in sets], pa.uint64()).view(pa.int64()),
                     pa.ListArray.from_arrays(np.arange(0, len(sets) * BANDS + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
                     pa.array([m.tobytes() for m in marks], pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "marks"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, marks binary")


def in_blocks(members: DataFrame, group: str, parts: str, spread: str) -> DataFrame:
    """Deal large groups out over blocks, so that each pair of members meets in at least one.

    ``parts`` is the number of parts that a group is cut into; each block holds two of them.
    """
    own = F.pmod(F.xxhash64(spread), F.col(parts)).cast("int")
    others = F.sequence(F.lit(0), F.greatest(F.col(parts) - 1, F.lit(0)).cast("int"))
    partner = F.filter(others, lambda other: (F.col(parts) == 1) | (other != own))
    return (members.withColumn("other", F.explode(partner))
            .withColumn("block", F.xxhash64(group, F.least(own, "other"), F.greatest(own, "other")))
            .drop("other", parts))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of each block, which follow each other; the block is the first column."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, own in groupby(rows, key=lambda row: row[0]):
        yield list(own)


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], ["a", "b"])


def alike_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block (block, node, marks): a forest that joins all nodes whose signatures look alike."""
    found: list[tuple[int, int]] = []
    for rows in _blocks(batches):
        marks = np.frombuffer(b"".join(r[2] for r in rows), np.uint8).reshape(len(rows), -1)
        waiting = np.arange(len(rows))
        while len(waiting):
            reached, waiting = [waiting[0]], waiting[1:]
            while reached and len(waiting):
                at = reached.pop()
                alike = (marks[waiting] == marks[at]).sum(1) >= LEAST_AGREEMENT * COORDINATES
                found += [(rows[at][1], rows[i][1]) for i in waiting[alike]]
                reached += list(waiting[alike])
                waiting = waiting[~alike]
        if len(found) >= 10_000:
            yield _edges(found)
            found = []
    yield _edges(found)


def confirmed_edges(percent: int):
    """Per block (block, node, shingles): edges that join all nodes linked through full sets."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            sizes = np.array([len(r[2]) // 8 for r in rows])
            names, shingles = np.unique(np.frombuffer(b"".join(r[2] for r in rows), np.uint64), return_inverse=True)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            waiting, found = np.arange(len(rows)), []
            pool, owner = shingles, np.repeat(waiting, sizes)
            marked = np.zeros(len(names), bool)
            reached: list[int] = []
            while len(waiting):
                if not reached:
                    root = waiting[0]
                    reached, waiting = [root], waiting[1:]
                at = reached.pop()
                own = shingles[bounds[at]:bounds[at + 1]]
                marked[own] = True
                shared = np.bincount(owner[marked[pool]], minlength=len(rows))[waiting]
                marked[own] = False
                linked = 100 * shared >= percent * (sizes[at] + sizes[waiting] - shared)
                if linked.any():
                    found += [(rows[root][1], rows[i][1]) for i in waiting[linked]]
                    reached += list(waiting[linked])
                    waiting = waiting[~linked]
                    left = np.zeros(len(rows), bool)
                    left[waiting] = True
                    pool, owner = pool[left[owner]], owner[left[owner]]
            yield _edges(found)
    return confirm


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: n_shingles, the smallest ``doc_id`` reachable over links, and ``kept``.

    Two documents are linked if their shingle sets share ``percent`` of their union.
    """
    signed = materialize(signatures(docs), "signatures")
    nodes = materialize(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"), F.first("marks").alias("marks")), "nodes")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select(
        "band", F.ceil(F.col("n") / BLOCK_ROWS).alias("parts"))
    members = in_blocks(banded.join(shared, "band").join(nodes.select("node", "marks"), "node"), "band", "parts", "node")
    alike = (members.select("block", "node", "marks").repartition("block").sortWithinPartitions("block")
             .mapInArrow(alike_edges, "a long, b long"))
    clusters = connected_components(alike)

    sized = clusters.join(nodes.select("node", "n_shingles", "set_a"), "node")
    parts = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    clustered = sized.join(parts, "component").select("node", "component", "parts", F.col("set_a").alias("node_set"))

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, x in text_slices(batch.column(0), lower=True):
                sets = list(shingle_sets(x))
                own = batch.slice(row, len(x))
                same = pa.array([s.sum(dtype=np.uint64) for s in sets], pa.uint64()).view(pa.int64()).to_numpy() == own.column(4).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [own.column(1), own.column(2), own.column(3), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["node", "component", "parts", "shingles"]).filter(pa.array(same))

    sets = (docs.select(F.col("doc_id").alias("node"), F.col("text").cast("string").alias("text")).join(clustered, "node")
            .select("text", "node", "component", "parts", "node_set")
            .mapInArrow(spell_out, "node long, component long, parts long, shingles binary"))
    links = (in_blocks(sets, "component", "parts", "node").select("block", "node", "shingles")
             .repartition("block").sortWithinPartitions("block").mapInArrow(confirmed_edges(percent), "a long, b long"))
    groups = connected_components(links)

    component = nodes.join(groups, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "set_a", "set_b").join(component, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents that stand for their group of near duplicates, unchanged."""
    repeated = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)
