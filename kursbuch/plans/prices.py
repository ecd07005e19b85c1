"""Jobs over the price feed: clean daily prices, returns and per-ticker analytics.

Each job takes the Spark session and the folder holding the landed tables and
returns a DataFrame; jobs that publish a table write it as a new version in
the warehouse folder of that source and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kursbuch.operators import prices as px
from kursbuch.operators import history, risk, rolling
from kursbuch.plans.inputs import Inputs
from kursbuch.sources import sinks
from kursbuch.sources.versioned import read_replaced, write_step
from kursbuch.storage import warehouse_dir


def clean_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """Clean the feed and publish the daily prices table (a full refresh per run)."""
    table = f"{warehouse_dir(spark, root)}/daily_prices"
    write_step(Inputs(spark, root).prices, table)
    return read_replaced(spark, table)


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Publish every version of each daily price with the landing times between which it was valid."""
    table = f"{warehouse_dir(spark, root)}/price_history"
    write_step(history.price_history(Inputs(spark, root).quotes), table)
    return read_replaced(spark, table)


def equities_daily(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the typed equities table with cent prices."""
    table = f"{warehouse_dir(spark, root)}/equities_daily"
    write_step(px.equities_daily(Inputs(spark, root).quotes), table)
    return read_replaced(spark, table)


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).returns


def ticker_universe(spark: SparkSession, root: str) -> DataFrame:
    return px.ticker_universe(Inputs(spark, root).prices)


def price_coverage(spark: SparkSession, root: str) -> DataFrame:
    return px.price_coverage(Inputs(spark, root).prices)


def batch_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return px.batch_quality_report(Inputs(spark, root).quotes)


def price_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return px.price_drawdown(Inputs(spark, root).prices)


def monthly_returns_by_ticker(spark: SparkSession, root: str) -> DataFrame:
    return px.monthly_returns_by_ticker(Inputs(spark, root).returns)


def return_histogram(spark: SparkSession, root: str) -> DataFrame:
    return px.return_histogram(Inputs(spark, root).returns, width=0.005)


def approx_distinct_tickers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return px.approx_distinct_tickers_by_month(Inputs(spark, root).prices)


def approx_var_by_ticker(spark: SparkSession, root: str) -> DataFrame:
    return risk.approx_var_by_ticker(Inputs(spark, root).returns)


def ticker_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return risk.ticker_risk_summary(i.returns, i.prices)


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    return rolling.rolling_volatility(Inputs(spark, root).returns, n=60)


def rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    return rolling.rolling_mean(Inputs(spark, root).returns, n=60)


def rolling_var(spark: SparkSession, root: str) -> DataFrame:
    return rolling.rolling_var(Inputs(spark, root).returns, n=252, p=0.05)


def rolling_es(spark: SparkSession, root: str) -> DataFrame:
    return rolling.rolling_es(Inputs(spark, root).returns, n=252, p=0.05)


def cumulative_log_return(spark: SparkSession, root: str) -> DataFrame:
    return rolling.cumulative_log_return(Inputs(spark, root).returns)


def trading_day_risk_by_ticker(spark: SparkSession, root: str) -> DataFrame:
    r = Inputs(spark, root).returns
    return rolling.trading_day_risk(r, ["ticker"], r="r", rf_annual=0.02).select(
        "ticker", "dt", "vol_60d", "sharpe_60d", "var95_252", "es95_252")


RETURNS_EXPORT_SCHEMA = "Date date, Ticker string, Return double"


def export_returns_csv(spark: SparkSession, root: str) -> DataFrame:
    """Publish all daily returns as headed CSV (Date,Ticker,Return) and read it back."""
    target = f"{warehouse_dir(spark, root)}/exports/returns_csv"
    r = Inputs(spark, root).returns
    out = sinks.export_csv(r.select(r.dt.alias("Date"), r.ticker.alias("Ticker"), r.r.alias("Return")), target)
    return sinks.read_csv_export(spark, out, RETURNS_EXPORT_SCHEMA)
