"""The readings stream against the batch baseline, with readings in any order (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from kursbuch.operators.models import seasonal_baseline
from kursbuch.streaming.readings import READINGS_SCHEMA, merge_readings, read_scored_readings, run_readings_stream

from .helpers import assert_same

PARAMS = ("run_id string, trend_slope double, cycle_amplitude double, cycle_period_hours double, "
          "hourly_amp double, daily_amp double, weekly_amp double, monthly_amp double")


def _params(spark):
    return spark.createDataFrame([("a", 0.1, 2.0, 50.0, 1.0, 0.5, 0.3, 0.2), ("b", 0.2, 1.0, 30.0, 0.0, 1.0, 0.1, 0.4)],
                                 PARAMS)


def _rows(run, hours):
    return [(run, dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), None if h == 7 else float(h)) for h in hours]


def _same_as_batch(spark, got, rows):
    want = seasonal_baseline(spark.createDataFrame(rows, READINGS_SCHEMA), _params(spark))
    assert_same(got.toPandas(), want.toPandas())


def test_late_repeated_and_earlier_readings_equal_the_batch_result(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    deliveries = [
        _rows("a", [5, 6, 9]) + _rows("b", [2, 3]),
        _rows("a", [7, 8, 9, 9]) + _rows("without parameters", [1]),   # late and repeated
        _rows("a", [1, 20]) + _rows("b", [2, 1]),                      # both runs start earlier than thought
    ]
    seen = []
    for rows in deliveries:
        seen += rows
        spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        _same_as_batch(spark, run_readings_stream(spark, landing, _params(spark), table, ckpt), seen)
    _same_as_batch(spark, run_readings_stream(spark, landing, _params(spark), table, ckpt), seen)


def test_a_batch_applied_again_changes_nothing(spark, scratch):
    first, second = _rows("a", [5, 6, 9]), _rows("a", [2, 7])
    for rows in (first, second, second, first):
        merge_readings(spark.createDataFrame(rows, READINGS_SCHEMA), _params(spark), scratch)
    _same_as_batch(spark, read_scored_readings(spark, scratch), first + second)
