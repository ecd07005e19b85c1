"""The daily calendar dimension and joins of facts to it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbuch.functions.calendar import calendar_columns

CALENDAR_START = "1970-01-01"
CALENDAR_END = "2049-12-31"


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
             partitions: int | None = None) -> DataFrame:
    """The 39-column calendar from ``start`` through ``end`` (both inclusive)."""
    d0 = _dt.date.fromisoformat(start)
    n = (_dt.date.fromisoformat(end) - d0).days + 1
    if n <= 0:
        raise ValueError(f"calendar from {start} to {end} has {n} days")
    days = spark.range(0, n, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    d = F.date_add(F.lit(d0), F.col("id").cast("int"))
    return days.select(*calendar_columns(d))


def with_priced_tickers(calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """The calendar with ``n_priced``, the tickers that have a price on each day: 0 where no market was open."""
    priced = prices.groupBy(F.col("dt").alias("date_actual")).agg(F.count("*").alias("n_priced"))
    return calendar.join(priced, "date_actual", "left").select(*calendar.columns, F.coalesce("n_priced", F.lit(0)).cast("bigint").alias("n_priced"))


def facts_by_calendar(fact: DataFrame, calendar: DataFrame, date_col: str = "dt") -> DataFrame:
    """Many-to-one join of daily facts to the attributes of a calendar table."""
    return fact.join(calendar, fact[date_col] == calendar["date_actual"], "left")


def calendar_of(dates: DataFrame, column: str = "dt") -> DataFrame:
    """The calendar's columns for every distinct date of a table, however far apart they are."""
    return dates.select(F.col(column)).where(F.col(column).isNotNull()).distinct().select(*calendar_columns(F.col(column)))


def workday_return_profile(daily: DataFrame) -> DataFrame:
    """Returns on working days against holidays and weekends, per portfolio."""
    is_workday = calendar_columns(F.col("dt"))[-1]
    return daily.select("portfolio_id", "r_port", "cost_applied", is_workday).groupBy("portfolio_id", "is_workday").agg(
        F.count("*").alias("n_days"),
        F.avg("r_port").alias("mean_ret"),
        F.sum("cost_applied").alias("total_cost"),
    )
