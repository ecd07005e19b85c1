"""Portfolio jobs: backtests, the headline summary and the reporting measures.

All portfolios of the ``portfolios`` table run in one plan.  The main
dashboard job, ``portfolio_summary``, cleans the feed, backtests every
portfolio and publishes the daily backtest, the monthly turnover and the
summary tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbuch.functions import formatting as fmt
from kursbuch.operators import backtest as bt
from kursbuch.operators import calendar as cal
from kursbuch.operators import measures, models, risk, rolling
from kursbuch.plans.inputs import Inputs
from kursbuch.sources import sinks
from kursbuch.sources.versioned import read_replaced, write_step
from kursbuch.storage import warehouse_dir


def backtest_daily(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).backtest.daily


def monthly_turnover(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).backtest.turnover


def summary_of(i: Inputs) -> DataFrame:
    return risk.portfolio_summary(i.stored_daily, bt.turnover_from_daily(i.stored_daily), i.portfolios, alpha=0.95)


def portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard job: publish daily backtest, monthly turnover and the summary.

    The daily backtest is written first, with each month's turnover on its
    rows; the turnover table and the summary are computed from the written
    table, so the wide member-day rows are built once.
    """
    wh = warehouse_dir(spark, root)
    i = Inputs(spark, root)
    write_step(i.backtest.daily_with_months, f"{wh}/backtest_daily")
    stored = read_replaced(spark, f"{wh}/backtest_daily")
    write_step(bt.turnover_from_daily(stored), f"{wh}/monthly_turnover")
    daily = stored.select(*bt.DAILY_COLUMNS)
    turnover = read_replaced(spark, f"{wh}/monthly_turnover")
    write_step(risk.portfolio_summary(daily, turnover, i.portfolios), f"{wh}/portfolio_summary")
    return read_replaced(spark, f"{wh}/portfolio_summary")


def var_confidence_grid(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return risk.var_confidence_grid(i.backtest.daily, i.table("alpha_levels"))


def portfolio_daily_fact(spark: SparkSession, root: str) -> DataFrame:
    """Build the reporting fact and publish it partitioned by year for date pruning."""
    table = f"{warehouse_dir(spark, root)}/portfolio_daily_fact"
    fact = Inputs(spark, root).fact
    write_step(fact.withColumn("year", F.year("dt")), table, partition_by=["year"])
    return read_replaced(spark, table).drop("year")


def kpi_strip(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return measures.kpi_strip(i.stored_daily, i.portfolios)


def portfolio_with_macro(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return measures.portfolio_with_macro(i.fact, i.portfolios, i.rate_days)


def asset_exposure(spark: SparkSession, root: str) -> DataFrame:
    return bt.asset_exposure(Inputs(spark, root).backtest.kept)


def top_weights(spark: SparkSession, root: str) -> DataFrame:
    return bt.top_weights(Inputs(spark, root).backtest.kept, k=5)


def latest_rows(spark: SparkSession, root: str) -> DataFrame:
    return bt.latest_rows(Inputs(spark, root).backtest.daily, n=10)


def garch_volatility(spark: SparkSession, root: str) -> DataFrame:
    return models.garch_volatility(Inputs(spark, root).backtest.daily, min_obs=300)


def period_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures.period_measures(Inputs(spark, root).fact)


def period_measures_by_grain(spark: SparkSession, root: str) -> DataFrame:
    """The period measures per month, per year and over each portfolio's whole history."""
    return measures.period_measures_by_grain(Inputs(spark, root).fact)


def selection_anchors(spark: SparkSession, root: str) -> DataFrame:
    return measures.selection_anchors(Inputs(spark, root).fact)


def selected_return(spark: SparkSession, root: str) -> DataFrame:
    return measures.selected_return(Inputs(spark, root).fact)


def ytd_return(spark: SparkSession, root: str) -> DataFrame:
    return measures.ytd_return(Inputs(spark, root).fact)


def calendar_cagr(spark: SparkSession, root: str) -> DataFrame:
    return measures.calendar_cagr(Inputs(spark, root).fact)


def yoy_return(spark: SparkSession, root: str) -> DataFrame:
    return measures.yoy_return(Inputs(spark, root).fact)


def sharpe_trend(spark: SparkSession, root: str) -> DataFrame:
    return measures.sharpe_trend(Inputs(spark, root).fact)


def risk_alerts(spark: SparkSession, root: str) -> DataFrame:
    return measures.risk_alerts(Inputs(spark, root).backtest.daily)


def trailing_period_returns(spark: SparkSession, root: str) -> DataFrame:
    return measures.trailing_period_returns(Inputs(spark, root).backtest.daily)


def rolling_sharpe(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return rolling.rolling_sharpe(i.backtest.daily, i.rate_days, i.portfolios, n=60)


def workday_return_profile(spark: SparkSession, root: str) -> DataFrame:
    """Backtest returns on working days against German holidays and weekends."""
    return cal.workday_return_profile(Inputs(spark, root).backtest.daily)


def basket_membership_check(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return bt.basket_membership_check(i.holdings, i.backtest)


def format_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Report-card strings from the summary and the KPI strip."""
    i = Inputs(spark, root)
    s = summary_of(i)
    k = i.stored_daily.groupBy("portfolio_id").agg(F.max("dt").alias("as_of"))
    j = s.join(k, "portfolio_id", "left")
    return j.select(
        "portfolio_id",
        fmt.euros(F.col("final_equity")).alias("final_equity_txt"),
        fmt.percent(F.col("total_return")).alias("total_return_txt"),
        fmt.percent(F.col("cagr")).alias("cagr_txt"),
        fmt.percent(F.col("ann_vol")).alias("ann_vol_txt"),
        fmt.ratio(F.col("ann_sharpe")).alias("sharpe_txt"),
        fmt.percent(F.col("max_drawdown")).alias("max_drawdown_txt"),
        fmt.percent(F.col("var_norm")).alias("var_norm_txt"),
        fmt.percent(F.col("es_hist")).alias("es_hist_txt"),
        fmt.as_of(F.col("as_of")).alias("as_of_txt"),
    )


def pivot_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each basket's complete-day returns side by side, by member ticker."""
    return bt.pivot_returns(Inputs(spark, root).backtest.kept)


FACT_EXPORT_COLUMNS = (("dt", "Date", "date"), ("port_value", "PortValue", "double"),
                       ("port_ret", "PortRet", "double"), ("drawdown", "Drawdown", "double"),
                       ("vol_60d", "Vol60D", "double"), ("sharpe_60d", "Sharpe60D", "double"),
                       ("var95_252", "VaR95_252", "double"), ("es95_252", "ES95_252", "double"))


def export_portfolio_daily_csv(spark: SparkSession, root: str) -> DataFrame:
    """Publish the reporting fact as headed CSV, one folder per portfolio, and read it back."""
    target = f"{warehouse_dir(spark, root)}/exports/portfolio_daily_csv"
    fact = Inputs(spark, root).fact
    cols = [F.col(src).alias(dst) for src, dst, _ in FACT_EXPORT_COLUMNS]
    out = sinks.export_csv(fact.select("portfolio_id", *cols), target, partition_by=["portfolio_id"])
    schema = ", ".join(f"{dst} {t}" for _, dst, t in FACT_EXPORT_COLUMNS) + ", portfolio_id bigint"
    back = sinks.read_csv_export(spark, out, schema)
    return back.select("portfolio_id", *[dst for _, dst, _ in FACT_EXPORT_COLUMNS])
