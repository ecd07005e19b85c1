"""Portfolio report jobs: macro context, risk at every level, drawdowns, attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kursbuch.operators import backtest as bt
from kursbuch.operators import dependence, history, projection, reports
from kursbuch.plans.inputs import Inputs
from kursbuch.storage import materialize


def portfolio_with_curve(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.portfolio_with_curve(i.stored_fact, i.portfolios, i.table("policy_rates"), i.staged_yields)


def historical_risk_grid(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.historical_risk_grid(i.backtest.daily, i.table("alpha_levels"))


def date_range_report(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.date_range_report(i.fact, i.portfolios)


def drawdown_episodes(spark: SparkSession, root: str) -> DataFrame:
    return reports.drawdown_episodes(Inputs(spark, root).fact)


def returns_by_calendar_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.returns_by_calendar_period(Inputs(spark, root).fact)


def var_backtest(spark: SparkSession, root: str) -> DataFrame:
    return reports.var_backtest(Inputs(spark, root).fact)


def lost_basket_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.lost_basket_days(Inputs(spark, root).backtest.requested_months)


def return_attribution(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    months = materialize(i.backtest.months, "member_months")
    return reports.return_attribution(months, bt.backtest_from_months(months), i.portfolios)


def month_spine(spark: SparkSession, root: str) -> DataFrame:
    return reports.month_spine(Inputs(spark, root).staged_yields)


def member_correlations(spark: SparkSession, root: str) -> DataFrame:
    return dependence.member_correlations(Inputs(spark, root).backtest.months)


def yield_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return dependence.yield_sensitivity(i.backtest.daily, i.staged_yields, curve="CV000AAA")


def benchmark_comparison(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return dependence.benchmark_comparison(i.backtest.daily, i.prices, i.portfolios, benchmark="ZXBX.IX")


def basket_risk_mix(spark: SparkSession, root: str) -> DataFrame:
    return dependence.basket_risk_mix(Inputs(spark, root).backtest.months)


def value_projection(spark: SparkSession, root: str) -> DataFrame:
    return projection.value_projection(Inputs(spark, root).backtest.daily)


def restated_month_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each portfolio's monthly return as its month end saw it, beside today's."""
    i = Inputs(spark, root)
    held = bt.held_prices(history.price_history(i.quotes), i.holdings)
    first = history.first_reports(held, i.holdings, i.portfolios)
    return history.restated_month_returns(first, i.backtest.daily)
