"""Versioned tables: emptied partitions, stopped writes and many small appends."""

from __future__ import annotations


from kursbuch.sources import versioned as v


def test_emptied_partitions_disappear_and_others_stay(spark, scratch):
    frame = lambda rows: spark.createDataFrame(rows, "x int, k string")
    read = lambda: sorted(tuple(r) for r in v.read_merged(spark, scratch, "k", "x int").collect())
    assert read() == []
    v.write_merged(frame([(1, "a"), (2, "b"), (3, "c d")]), scratch, "k", {"a", "b", "c d"})
    v.write_merged(frame([(4, "b")]), scratch, "k", {"a", "b"})
    assert read() == [(3, "c d"), (4, "b")]
    # A write that stops before its list of partitions is published doesn't count.
    v.write_step(frame([(5, "b")]), scratch, partition_by=["k"])
    assert read() == [(3, "c d"), (4, "b")]
    v.write_merged(frame([]), scratch, "k", {"b", "c d"})
    assert read() == []
    v.write_merged(frame([(6, "b")]), scratch, "k", {"b"})
    assert read() == [(6, "b")]


def test_many_appends_are_read_from_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(v, "FOLDERS_TO_JOIN", 10)
    for i in range(23):
        v.append_step(spark.createDataFrame([(i,)] * 2, "x int"), scratch)
        if i == 10:
            # A join that stopped half-way has no success marker.
            spark.createDataFrame([(99,)], "x int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
                .parquet(f"{scratch}/joined=1-11-half")
    assert sorted(r.x for r in v.read_appended(spark, scratch, "x int").collect()) == sorted([*range(23)] * 2)
    assert [(a, b) for a, b, _ in v._appended_folders(spark, scratch)] == [(1, 10), (11, 20), (21, 21), (22, 22), (23, 23)]



def test_folders_of_one_size_are_joined_again(spark, scratch):
    rows = spark.createDataFrame([(1,)], "x int")
    for first in range(1, 91, 10):
        rows.write.parquet(f"{scratch}/joined={first}-{first + 9}-made")
    for step in range(91, 100):
        rows.write.parquet(f"{scratch}/step={step}")
    v.append_step(rows, scratch)
    assert [(a, b) for a, b, _ in v._appended_folders(spark, scratch)] == [(1, 100)]
    assert v.read_appended(spark, scratch, "x int").count() == 19
