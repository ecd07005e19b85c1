"""Global row numbers against a sort in plain Python (rows are made up)."""

from __future__ import annotations

import random

from kursbuch.operators.ordering import number_rows
from kursbuch.plans import rates


def test_numbers_follow_the_order_in_every_group(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", None, "é"]), rng.randint(0, 9) or None, i) for i in range(900)] + [("hot", i, i) for i in range(2000)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "g string, a int, b int").repartition(7)
    order = lambda r: tuple((x is not None, x or 0) for x in r[1:3])
    want = {(g, *r[1:3], n) for g in {r[0] for r in rows} for n, r in enumerate(sorted((r for r in rows if r[0] == g), key=order), 1)}
    assert {tuple(r) for r in number_rows(frame, ["a", "b"], within=["g"]).collect()} == want
    got = number_rows(frame, ["b", "a", "g"], name="n").orderBy("n").collect()
    assert [r.n for r in got] == list(range(1, len(rows) + 1)) and [r.b for r in got] == sorted(r[2] for r in rows)
    assert number_rows(frame.limit(0), ["a"]).count() == 0


def test_preview_numbers_all_published_rows(spark, data_dir):
    rows = rates.preview_rows(spark, f"{data_dir}/odd").collect()
    tables = {name: [r for r in rows if r.table_name == name] for name in rates.PREVIEWED}
    assert sum(map(len, tables.values())) == len(rows) and len(tables["calendar"]) == 29_220
    for own in tables.values():
        own.sort(key=lambda r: r.row_no)
        assert own and [r.row_no for r in own] == list(range(1, len(own) + 1))
        assert [(r.series, r.day) for r in own] == sorted((r.series, r.day) for r in own)
    equities = rates.prices.equities_daily(spark.read.parquet(f"{data_dir}/odd/quotes.parquet"))
    assert sorted(r.cells[:1] for r in tables["equities_daily"]) == sorted([str(r[0])] for r in equities.collect())
