"""Jobs that publish tables and files, run twice."""

from __future__ import annotations

import pytest

from kursbuch.plans import rates, readings
from kursbuch.sources import sinks

from .helpers import duck


def test_warehouse_tables_are_the_same_after_a_rebuild(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first, second = ({r.table_name: r.n_rows for r in rates.warehouse_build(spark, root).collect()} for _ in range(2))
    assert first == second and set(first) == set(rates.WAREHOUSE_TABLES) and first["calendar"] == 29220
    assert first["staged_yields"] == rates.stage_yields(spark, root).count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_series_export_returns_distinct_readings(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    for _ in range(2):
        got = sorted((r.run_id, r.ts, r.value is None, r.value or 0.0) for r in readings.export_series_by_run(spark, root).collect())
    want = duck(root).execute("SELECT DISTINCT run_id, ts, value IS NULL, coalesce(value, 0) FROM readings ORDER BY ALL").fetchall()
    assert got == want


def test_readers_see_only_the_latest_export(spark, scratch):
    for n in (5, 3):
        sinks.export_csv(spark.range(n), scratch)
    assert sinks.read_csv_export(spark, sinks.latest_export(spark, scratch), "id long").count() == 3


def test_calendar_counts_the_priced_tickers_of_each_day(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {r.date_actual: r.n_priced for r in rates.dim_date(spark, root).collect()}
    want = dict(duck(root).execute("SELECT CAST(quote_ts AS DATE), count(DISTINCT upper(trim(ticker))) FROM quotes "
                                   "WHERE close_eur IS NOT NULL GROUP BY 1").fetchall())
    assert len(got) == 29220 and {d: n for d, n in got.items() if n} == want
