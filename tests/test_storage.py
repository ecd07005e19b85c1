"""Materialized frames: same rows back, a new folder per call, nothing removed."""

from __future__ import annotations

from kursbuch.storage import fresh_dir, materialize, shared_root


def test_materialize_round_trip_in_a_fresh_shared_folder(spark):
    df = spark.createDataFrame([(1, "a", 0.5), (2, None, None), (2, None, None)],
                               "k bigint, s string, x double")
    a = materialize(df, "roundtrip")
    b = materialize(df, "roundtrip")
    assert sorted(a.collect(), key=str) == sorted(df.collect(), key=str)
    assert a.schema == df.schema
    fa, fb = a.inputFiles(), b.inputFiles()
    assert fa and fb and not set(fa) & set(fb)
    root = shared_root(spark)
    assert all(root.split(":", 1)[-1].lstrip("/") in f for f in fa + fb)
    # the first folder is still readable after the second write
    assert a.count() == 3


def test_fresh_dir_names_differ(spark):
    assert fresh_dir(spark, "x") != fresh_dir(spark, "x")
