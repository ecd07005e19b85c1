"""Shared lazy inputs of the jobs that read one folder of landed tables.

``Inputs`` declares each derived frame once (clean prices, returns, the
backtest, the reporting fact, daily rates, ...).  Nothing is computed until
a job asks for a result; a job that needs several outputs of the same
backtest builds them from the same plan objects.

The daily returns are materialized (written once as Parquet below the
shared checkpoint folder and read back) when a job first asks for them:
most jobs read them from several branches, and this way the landed feed is
scanned and de-duplicated once per job.  The written rows also survive the
loss of the executors that computed them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kursbuch.operators import backtest as bt
from kursbuch.operators import measures, prices, rates
from kursbuch.sources.tables import read_table
from kursbuch.storage import materialize


class Inputs:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def quotes(self) -> DataFrame:
        return self.table("quotes")

    @cached_property
    def prices(self) -> DataFrame:
        return prices.clean_daily_prices(self.quotes)

    @cached_property
    def returns(self) -> DataFrame:
        return materialize(prices.daily_returns(self.prices), "returns")

    @cached_property
    def held_returns(self) -> DataFrame:
        """Daily returns of the tickers that a portfolio holds."""
        return materialize(prices.daily_returns(bt.held_prices(self.prices, self.holdings)), "held_returns")

    @cached_property
    def holdings(self) -> DataFrame:
        return self.table("holdings")

    @cached_property
    def portfolios(self) -> DataFrame:
        return self.table("portfolios")

    @cached_property
    def backtest(self) -> bt.Backtest:
        return bt.Backtest(self.held_returns, self.holdings, self.portfolios)

    @cached_property
    def stored_daily(self) -> DataFrame:
        """The daily backtest with N and turnover, written once for jobs that read it from several branches."""
        return materialize(self.backtest.daily_with_months, "daily")

    @cached_property
    def fact(self) -> DataFrame:
        return measures.portfolio_daily_fact(self.backtest.daily_with_months, self.portfolios)

    @cached_property
    def stored_fact(self) -> DataFrame:
        """The fact, written once for jobs that read it from several branches."""
        return materialize(self.fact, "fact")

    @cached_property
    def rate_days(self) -> DataFrame:
        return rates.rate_daily(self.table("policy_rates"))

    @cached_property
    def staged_yields(self) -> DataFrame:
        return rates.stage_yields(self.table("series_lines"), self.table("series_files"))
