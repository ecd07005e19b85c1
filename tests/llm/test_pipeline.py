"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import corpus_pipeline
from kursbuch.sources.tables import read_table


def test_every_stage_acts_on_what_the_one_before_kept(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    documents = read_table(spark, root, "documents")
    docs, left = documents, {r.doc_id: r.text for r in documents.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, root), "stage")
        assert docs.columns == documents.columns
        kept = {r.doc_id: r.text for r in docs.collect()}
        assert kept.keys() <= left.keys() and kept != left and len(kept) > len(left) / 2, name
        if name != "line dedup":
            assert all(left[i] == text for i, text in kept.items()), name
        left = kept
    mix = corpus_pipeline.STAGES[-1][1](spark, docs, root).collect()
    assert {r.doc_id for r in mix} <= left.keys()
    assert all(r.text in left[r.doc_id] for r in mix)
