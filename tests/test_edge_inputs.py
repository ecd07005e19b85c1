"""Hand-worked cases of unusual but valid input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kursbuch.functions.parsing import canonical_ticker
from kursbuch.operators import calendar, rates, risk, rolling
from kursbuch.operators.backtest import backtest_from_months


def test_turnover_is_zero_after_a_total_loss(spark):
    rows = [(1, dt.date(2024, m, 1), "A", 1, 1000.0, 10.0, [(dt.date(2024, m, 2), r)]) for m, r in ((1, 0.1), (2, -1.0), (3, 0.5))]
    months = spark.createDataFrame(rows, "portfolio_id long, m date, ticker string, n_members long, start_cash double, tc_bps double, "
                                         "days array<struct<dt: date, r: double>>")
    assert [r.turnover for r in backtest_from_months(months).orderBy("dt").collect()] == [0.0, 0.0, 0.0]


def test_white_space_of_any_kind_around_a_ticker_is_removed(spark):
    rows = spark.createDataFrame([("\tabc.x \r\n",), ("A B",), (None,)], "t string").select(canonical_ticker("t")).collect()
    assert [r[0] for r in rows] == ["ABC.X", "A B", None]


def test_files_outside_the_manifest_cannot_fail_yield_staging(spark):
    lines = [("a.csv", 9, "2024-01", "1,5", ""), ("other.csv", 9, "2024-01", "1,5", ""), ("other.csv", 10, "2024-01", "2,5", "")]
    lines = spark.createDataFrame(lines, "file_name string, line_no int, period string, value string, flag string")
    manifest = spark.createDataFrame([("a.csv", "s", "c", "1", 1.0)],
                                     "file_name string, series_key string, curve string, tenor_label string, tenor_years double")
    assert [r.yield_pct for r in rates.stage_yields(lines, manifest).collect()] == [1.5]
    twice = lines.unionByName(lines.where("file_name = 'a.csv'").withColumn("line_no", F.lit(11)))
    with pytest.raises(Exception, match="2024-01"):
        rates.stage_yields(twice, manifest).collect()


def test_var_grid_takes_any_number_of_levels_and_refuses_bad_ones(spark):
    daily = spark.createDataFrame([(1, 0.01), (1, -0.02)], "portfolio_id long, r_port double")
    levels = spark.range(10_001).select(F.col("id").alias("level_id"), ((F.col("id") + 1) / 10_003).alias("alpha"))
    assert risk.var_confidence_grid(daily, levels).count() == 10_001
    with pytest.raises(ValueError, match="1 confidence"):
        risk.var_confidence_grid(daily, spark.createDataFrame([(1, 1.0)], "level_id long, alpha double"))


def test_days_far_outside_the_standard_calendar_have_a_profile(spark):
    daily = spark.createDataFrame([(1, dt.date(9999, 12, 31), 0.1, 0.0)],
                                  "portfolio_id long, dt date, r_port double, cost_applied double")
    assert calendar.workday_return_profile(daily).first().n_days == 1


def test_rolling_sharpe_uses_rates_still_in_the_window(spark):
    days = [dt.date(2025, 12, 30) + dt.timedelta(days=i) for i in range(10)]
    daily = spark.createDataFrame([(1, d, 0.01 * i) for i, d in enumerate(days)], "portfolio_id long, dt date, r_port double")
    rate = spark.createDataFrame([("EU", days[0], 2.52)], "area string, dt date, rate_pct double")
    got = rolling.rolling_sharpe(daily, rate, spark.createDataFrame([(1, "EU")], "portfolio_id long, rate_area string"), n=5)
    rf = [r.rf_d for r in got.orderBy("dt").collect()]
    assert rf[:5] == pytest.approx([0.0001] * 5) and rf[5:] == [None] * 5
