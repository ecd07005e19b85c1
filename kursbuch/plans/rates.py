"""Rates warehouse jobs: staged yields, the wide curve, daily policy rates, the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbuch.operators import calendar as cal
from kursbuch.operators import prices, rates
from kursbuch.operators.ordering import number_rows
from kursbuch.plans.inputs import Inputs
from kursbuch.sources.series_files import scan_series_folder
from kursbuch.sources import sinks
from kursbuch.sources.versioned import read_replaced, write_step
from kursbuch.storage import warehouse_dir


def stage_yields(spark: SparkSession, root: str) -> DataFrame:
    """Stage all landed yield lines and publish the staged table."""
    table = f"{warehouse_dir(spark, root)}/staged_yields"
    write_step(Inputs(spark, root).staged_yields, table)
    return read_replaced(spark, table)


def yield_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Publish the landed lines that staging drops, with the reason, as a quarantine table."""
    table = f"{warehouse_dir(spark, root)}/yield_rejects"
    i = Inputs(spark, root)
    write_step(rates.rejected_lines(i.table("series_lines"), i.table("series_files")), table)
    return read_replaced(spark, table)


def yield_curve_fit(spark: SparkSession, root: str) -> DataFrame:
    return rates.fit_yield_curves(Inputs(spark, root).staged_yields)


def yield_curve_wide(spark: SparkSession, root: str) -> DataFrame:
    """Stage the tenors, then build and publish the wide curve from the staged table."""
    wh = warehouse_dir(spark, root)
    write_step(Inputs(spark, root).staged_yields, f"{wh}/staged_yields")
    curve = rates.yield_curve_wide(read_replaced(spark, f"{wh}/staged_yields"))
    write_step(curve, f"{wh}/yield_curve")
    return read_replaced(spark, f"{wh}/yield_curve")


def yields_long(spark: SparkSession, root: str) -> DataFrame:
    return rates.yields_long(rates.yield_curve_wide(Inputs(spark, root).staged_yields))


def yield_slope(spark: SparkSession, root: str) -> DataFrame:
    return rates.yield_slope(Inputs(spark, root).staged_yields, long_years=10.0, short_years=1.0)


def rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Fill policy rates to every calendar day and publish the daily rate table."""
    table = f"{warehouse_dir(spark, root)}/rate_daily"
    write_step(Inputs(spark, root).rate_days, table)
    return read_replaced(spark, table)


def latest_rate(spark: SparkSession, root: str) -> DataFrame:
    return rates.latest_rate(Inputs(spark, root).rate_days)


def rate_change_mom(spark: SparkSession, root: str) -> DataFrame:
    return rates.rate_change_mom(rates.latest_rate(Inputs(spark, root).rate_days))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The standard calendar, 1970 to 2049, with the number of tickers priced on each day."""
    return cal.with_priced_tickers(cal.dim_date(spark), Inputs(spark, root).prices)


def ingest_series_files(spark: SparkSession, folder: str, manifest: DataFrame, table: str) -> DataFrame:
    """Stage a folder of raw yield files in one scan and publish the staged table.

    Files that are not in the manifest are ignored (inner join on file name).
    """
    write_step(rates.stage_yields(scan_series_folder(spark, folder), manifest), table)
    return read_replaced(spark, table)


WAREHOUSE_TABLES = ("staged_yields", "yield_curve", "rate_daily", "calendar")


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild staged yields, the wide curve, daily rates and the calendar.

    Each table is published as a new complete version, so a rerun, or a rerun
    after a failure part-way, leaves the same four tables.  The curve is built
    from the staged table written in the same run.  Returns each table's row
    count as read back.
    """
    wh = warehouse_dir(spark, root)
    i = Inputs(spark, root)
    write_step(i.staged_yields, f"{wh}/staged_yields")
    staged = read_replaced(spark, f"{wh}/staged_yields")
    write_step(rates.yield_curve_wide(staged), f"{wh}/yield_curve")
    write_step(i.rate_days, f"{wh}/rate_daily")
    write_step(cal.dim_date(spark), f"{wh}/calendar")
    counts = [read_replaced(spark, f"{wh}/{name}").select(F.lit(name).alias("table_name"),
                                                          F.count("*").alias("n_rows"))
              .groupBy("table_name").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
              for name in WAREHOUSE_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Published tables with the columns that name and date their rows; the calendar is one series.
PREVIEWED = {"equities_daily": ("ticker", "dt"), "staged_yields": ("series_key", "obs_month"), "yield_curve": ("curve", "month"),
             "rate_daily": ("area", "dt"), "calendar": (None, "date_actual")}


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the warehouse, read every published table back and number its rows by series and day."""
    wh = warehouse_dir(spark, root)
    write_step(prices.equities_daily(Inputs(spark, root).quotes), f"{wh}/equities_daily")
    warehouse_build(spark, root)
    rows = None
    for name, (series, day) in PREVIEWED.items():
        table = read_replaced(spark, f"{wh}/{name}")
        part = table.select(F.lit(name).alias("table_name"), (F.col(series) if series else F.lit("")).alias("series"),
                            F.col(day).cast("date").alias("day"), F.array(*[F.col(c).cast("string") for c in table.columns]).alias("cells"))
        rows = part if rows is None else rows.unionByName(part)
    return number_rows(rows, ["series", "day"], within=["table_name"]).select("table_name", "row_no", "series", "day", "cells")


def export_macro_csv(spark: SparkSession, root: str) -> DataFrame:
    """Publish daily policy rates by area and yields by curve as headed CSV, and read both back."""
    target = f"{warehouse_dir(spark, root)}/exports"
    i = Inputs(spark, root)
    policy = i.rate_days.select("area", F.col("dt").alias("Date"), F.col("rate_pct").alias("PolicyRate_pct"))
    yields = rates.yields_long(rates.yield_curve_wide(i.staged_yields)).select(
        "curve", F.col("month").alias("Date"), F.col("tenor_years").alias("TenorY"), F.col("yield_pct").alias("Yield_pct"))
    policy_out = sinks.export_csv(policy.repartition("area"), f"{target}/rate_daily", partition_by=["area"])
    yields_out = sinks.export_csv(yields.repartition("curve"), f"{target}/yields_long", partition_by=["curve"])
    policy = sinks.read_csv_export(spark, policy_out, "Date date, PolicyRate_pct double, area string")
    yields = sinks.read_csv_export(spark, yields_out, "Date date, TenorY double, Yield_pct double, curve string")
    return policy.select(F.lit("rate_daily").alias("export"), F.col("area").alias("series"), "Date", F.lit(0.0).alias("TenorY"),
                         F.col("PolicyRate_pct").alias("Pct")).unionByName(
        yields.select(F.lit("yields_long").alias("export"), F.col("curve").alias("series"), "Date", "TenorY", F.col("Yield_pct").alias("Pct")))
