"""Vector codes against a plain search in Python integers; all vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from kursbuch.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows, parts=8, entries=16, rounds=6):
    """Codebooks, and code and error of each vector, by comparing every part with every entry."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v, *_ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v in kept[:entries]] for p in range(parts)]

    def find(part, book):
        distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for _, v in kept:
                own[find(cut(v, p), book)[0]].append(cut(v, p))
            books[p] = [[sum(c) // len(members) for c in zip(*members)] if members else entry for entry, members in zip(book, own)]
    found = {i: [find(cut(v, p), books[p]) for p in range(parts)] for i, v in kept}
    return books, {i: ("".join(f"{k:02x}" for k, _ in f), sum(d for _, d in f)) for i, f in found.items()}


@pytest.mark.parametrize("size", [8, 24, 64])
def test_codes_equal_a_full_search(spark, size):
    rng = random.Random(size)
    centres = [[np.float32(rng.gauss(0, 0.2)) for _ in range(size)] for _ in range(5)]
    rows = [(i, [float(np.float32(c + rng.gauss(0, 0.02))) for c in rng.choice(centres)], i % 3, None) for i in range(150)]
    rows += [(200 + i, rows[3][1], None, None) for i in range(40)]  # repeated vectors fill an entry and leave ties
    rows += [(-1, None, 1, None), (-2, [None] * size, 1, None), (-3, [float("nan")] * size, 1, None), (-4, [float("inf")] * size, 1, None)]
    rng.shuffle(rows)
    vectors = vector_codes.integer_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    codebooks = vector_codes.fit_codebooks(vectors)
    books, want = brute_force(rows)
    assert codebooks.tolist() == books
    assert {r.vec_id: (r.code, r.error) for r in vector_codes.encode(vectors, codebooks).collect()} == want


def test_transform_keeps_distances_and_orders_sign_changes():
    x = np.random.default_rng(0).integers(-999, 999, (20, 6))
    y = vector_codes.walsh_transform(x)
    assert y.shape == (20, 8) and ((y ** 2).sum(1) == 8 * (x ** 2).sum(1)).all()
    signs = vector_codes.walsh_transform(np.eye(8, dtype=np.int64)).T
    assert [(np.diff(row) != 0).sum() for row in signs] == list(range(8))


def test_ties_few_rows_short_vectors_and_empty_tables(spark):
    rows = [(2, [0.5] * 8, None, "x"), (1, [0.5] * 8, None, "x"), (3, [], 1, None), (None, [0.25] * 3, 1, None)]
    vectors = vector_codes.integer_vectors(spark.createDataFrame(rows, SCHEMA))
    codebooks = vector_codes.fit_codebooks(vectors)
    got = {r.vec_id: (r.code, r.error) for r in vector_codes.encode(vectors, codebooks).collect()}
    assert codebooks.shape == (8, 4, 1)
    assert got == {1: ("00" * 8, 0), 2: ("00" * 8, 0), 3: ("02" * 8, 0), None: ("03" * 3 + "02" * 5, 0)}
    empty = vector_codes.integer_vectors(spark.createDataFrame([], SCHEMA))
    assert vector_codes.encode(empty, vector_codes.fit_codebooks(empty)).count() == 0
    large = vector_codes.integer_vectors(spark.createDataFrame([(1, [400_000.0] * 64, 1, None)], SCHEMA))
    with pytest.raises(Exception, match="too large"):
        vector_codes.fit_codebooks(large)
