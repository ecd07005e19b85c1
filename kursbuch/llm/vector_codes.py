"""Compress vectors to short codes, exactly in integers.

Components are scaled and rounded down to integers, and each vector is cut into
equal consecutive parts. Every part position has a codebook, improved over
several rounds: each part goes to its nearest entry, and each entry moves to the
mean of its parts. A vector's code is its parts' entries.

Nearest entries are found on the Walsh-Hadamard transforms of zero-padded parts
and entries. These keep distances up to a factor, the padded length, and gather
most of a difference in the first coefficients. Squared differences are added up
in order of sequency, and an entry is out once its sum exceeds the whole distance
of another.

Vectors that are null or hold null or non-finite components are dropped. Shorter
vectors are read as if zeros followed. Equal distances go to the lower entry,
repeated rows get equal codes, and an empty table gives empty codebooks. Tasks
send back one sum for each component of each entry, whatever they read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kursbuch.llm.text import lists_of
from kursbuch.storage import materialize

SLICE_ROWS = 4096


def integer_vectors(vectors: DataFrame, vector: str = "embedding", scale: int = 4096) -> DataFrame:
    """The rows whose vector is whole and finite, with ``components`` as scaled integers, written once for all rounds."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    components = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return materialize(vectors.where(F.col(vector).isNotNull() & finite).withColumn("components", components).drop(vector), "vectors")


def walsh_transform(x: np.ndarray) -> np.ndarray:
    """Transform along the last axis, padded to a power of two, with coefficients by rising number of sign changes."""
    size = 1 << (x.shape[-1] - 1).bit_length()
    x = np.concatenate([x, np.zeros((*x.shape[:-1], size - x.shape[-1]), np.int64)], axis=-1)
    signs = np.ones((1, 1), np.int8)
    for step in (1 << np.arange(size.bit_length() - 1)):
        pairs = x.reshape(*x.shape[:-1], -1, 2, step)
        low, high = pairs[..., 0, :], pairs[..., 1, :]
        x = np.stack([low + high, low - high], axis=-2).reshape(x.shape)
        signs = np.block([[signs, signs], [signs, -signs]])
    return x[..., np.argsort((signs[:, 1:] != signs[:, :-1]).sum(1))]


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the transformed entries for each transformed part, and the squared distance between the two."""
    sums = (x[:, :1] - entries[:, 0]) ** 2
    bound = ((x - entries[sums.argmin(1)]) ** 2).sum(1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    for i in range(1, x.shape[1]):
        sums += (x[row, i] - entries[entry, i]) ** 2
        left = sums <= bound[row]
        row, entry, sums = row[left], entry[left], sums[left]
    least = np.minimum.reduceat(sums, np.searchsorted(row, np.arange(len(x)))) if len(x) else sums
    best = np.flatnonzero(sums == least[row])
    # The last assignment to a row counts, so the lowest entry comes last.
    found = np.zeros(len(x), np.int64)
    found[row[best[::-1]]] = entry[best[::-1]]
    return found, least // x.shape[1]


def _parts_of(column: pa.ListArray, parts: int, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Slices of the rows' components as an array (rows, parts, width), each with its first row."""
    values, bounds = lists_of(column)
    for at in range(0, len(column), SLICE_ROWS):
        own = bounds[at:at + SLICE_ROWS + 1]
        sizes = np.diff(own)
        filled = np.zeros((len(sizes), parts * width), np.int64)
        filled[np.arange(parts * width) < sizes[:, None]] = values[own[0]:own[-1]]
        yield at, filled.reshape(-1, parts, width)


def _assign(x: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every part of every row."""
    parts, _, width = codebooks.shape
    largest = int(max(np.abs(x).max(initial=0), np.abs(codebooks).max()))
    if 2 * width * width * (2 * largest) ** 2 >= 1 << 63:
        raise ValueError(f"component {largest} is too large for exact distances in 64 bits")
    found = [nearest(walsh_transform(x[:, p]), walsh_transform(codebooks[p])) for p in range(parts)]
    return np.stack([entry for entry, _ in found], axis=1), np.stack([distance for _, distance in found], axis=1)


def fit_codebooks(vectors: DataFrame, *, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks (part, entry, component) for integer vectors, starting from those with the smallest ``vec_id``."""
    size = vectors.agg(F.max(F.size("components"))).first()[0]
    if not size:
        return np.zeros((parts, 0, 0), np.int64)
    width = -(-size // parts)
    first = (vectors.select("vec_id", "components").orderBy(F.col("vec_id").asc_nulls_last(), "components").limit(entries)
             .select("components").toArrow().column(0).combine_chunks())
    codebooks = np.concatenate([x for _, x in _parts_of(first, parts, width)]).transpose(1, 0, 2).copy()

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(codebooks), np.zeros_like(codebooks)
            for batch in batches:
                for _, x in _parts_of(batch.column(0), parts, width):
                    found, _ = _assign(x, codebooks)
                    for p in range(parts):
                        np.add.at(sums[p], found[:, p], x[:, p])
                        counts[p] += np.bincount(found[:, p], minlength=codebooks.shape[1])[:, None]
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used]), pa.array(counts.ravel()[used])],
                                             ["place", "total", "n"])

        moved = (vectors.select("components").mapInArrow(add_up, "place long, total long, n long").groupBy("place")
                 .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect())
        codebooks = codebooks.copy()
        for row in moved:
            codebooks.flat[row.place] = int(row.total) // row.n
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Each integer vector's ``code`` (two hex digits a part) and ``error``, its squared distance from what the code stands for."""
    parts, _, width = codebooks.shape

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _parts_of(batch.column(0), parts, width):
                found, distances = _assign(x, codebooks)
                codes = pa.array([row.tobytes().hex() for row in found.astype(np.uint8)], pa.string())
                rest = batch.slice(at, len(x)).columns[1:]
                yield pa.RecordBatch.from_arrays([*rest, codes, pa.array(distances.sum(1))], names)

    rest = vectors.drop("components", "code", "error")
    names = [*rest.columns, "code", "error"]
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return vectors.select("components", *rest.columns).mapInArrow(write, f"{types}, code string, error long")
