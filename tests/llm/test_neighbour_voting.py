"""Votes of similar texts: held-out accuracy on the test tables, and odd rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from kursbuch.llm import neighbour_voting, queries
from kursbuch.llm.text import text_slices

SCHEMA = "doc_id long, text string, score string"


def test_held_out_labels_are_predicted(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = queries.quality_scores(spark, root).where("held_out").collect()
    good = np.array([r.score for r in rows if labels.get(r.doc_id) == 1])
    bad = np.array([r.score for r in rows if labels.get(r.doc_id) == 0])
    assert len(bad) > 50 and (good >= 0.3).mean() > 0.99 and (bad < 0.3).mean() > 0.95
    assert (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2 > 0.99


def test_scores_equal_a_vote_counted_one_by_one():
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["Ab", "c1", "d!", "e e", "ß"]) for _ in range(rng.randint(1, 30))) for _ in range(600)]
    (_, x), = text_slices(pa.array(texts))
    counts = np.concatenate(list(neighbour_voting.term_counts(x)))
    assert counts[:, :-1].sum(1).tolist() == [len(t.encode()) - 1 for t in texts]
    repeats = [sum(a == b for a, b in zip(t.split(), t.split()[1:])) for t in texts]
    assert counts[:, -1].tolist() == [neighbour_voting.REPEAT_WEIGHT * n for n in repeats]
    space = neighbour_voting.LatentSpace.fit(counts[:100], 4)
    points = np.concatenate(list(space.vectors(x)))
    good = (np.arange(50) % 3 > 0).astype(np.float32)
    got = neighbour_voting.Voters(space, points[:50], good, 5).scores(x)
    for own, score in zip(points, got):
        cosines = sorted(((float(own @ p), g) for p, g in zip(points[:50], good)), reverse=True)
        nearest = [(max(c, 0), g) for c, g in cosines if c >= cosines[4][0] - 1e-6]
        assert score == pytest.approx(sum(c * g for c, g in nearest) / sum(c for c, _ in nearest), abs=1e-4)


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, "plain words", "x"), (1, "plain words", "x"), (2, "!!! ###", "x"), (3, None, "x"), (4, "", "x"), (None, "plain text", "x"),
            (5, "plain " * 100_000, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (2, 1), (7, 1), (None, 0), (3, None)], "doc_id long, quality int")
    voters = neighbour_voting.fit_voters(docs, labels, neighbours=1)
    got = sorted(((r.doc_id or 0, r.score) for r in neighbour_voting.score_quality(docs, voters).collect()))
    assert got == [(0, 1), (1, 1), (1, 1), (2, 0), (3, 0.5), (4, 0.5), (5, 1)]
    assert neighbour_voting.score_quality(docs.limit(0), voters).count() == 0
    unlabelled = neighbour_voting.fit_voters(docs, labels.limit(0))
    assert {r.score for r in neighbour_voting.score_quality(docs, unlabelled).collect()} == {0.5}
