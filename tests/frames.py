"""Builders of small input tables for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

QUOTES_SCHEMA = "ticker string, quote_ts timestamp_ntz, close_eur double, loaded_at timestamp_ntz, batch_id bigint"
PORTFOLIOS_SCHEMA = ("portfolio_id bigint, name string, start_cash double, tc_bps double, rf_annual double, "
                     "start_date date, end_date date, rate_area string")
HOLDINGS_SCHEMA = "portfolio_id bigint, ticker string, added_at timestamp_ntz"


def ts(day: str, hh: int = 17, mm: int = 30) -> dt.datetime:
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, hh, mm)


def quotes(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (ticker, day, close) or (ticker, quote_ts, close, loaded_at, batch_id)."""
    full = []
    for r in rows:
        if len(r) == 3:
            t, day, close = r
            full.append((t, ts(day), close, ts(day, 20, 0), 1))
        else:
            full.append(r)
    return spark.createDataFrame(full, QUOTES_SCHEMA)


def portfolios(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (portfolio_id, start_cash, tc_bps, rf_annual, start_date, end_date)."""
    full = [(p, f"p{p}", c, tc, rf, s, e, "AR1") for p, c, tc, rf, s, e in rows]
    return spark.createDataFrame(full, PORTFOLIOS_SCHEMA)


def holdings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame([(p, t, dt.datetime(2020, 1, 1)) for p, t in rows], HOLDINGS_SCHEMA)
