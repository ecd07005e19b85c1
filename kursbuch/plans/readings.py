"""Jobs over hourly simulated runs: coverage, seasonal baseline, AR(1) filter, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbuch.operators import models
from kursbuch.sources import sinks
from kursbuch.sources.tables import read_table
from kursbuch.storage import warehouse_dir


def seasonal_baseline(spark: SparkSession, root: str) -> DataFrame:
    return models.seasonal_baseline(read_table(spark, root, "readings"), read_table(spark, root, "run_params"))


def ar1_filter(spark: SparkSession, root: str) -> DataFrame:
    params = read_table(spark, root, "run_params")
    scored = models.seasonal_baseline(read_table(spark, root, "readings"), params)
    return models.ar1_filter(scored, params)


def run_spikes(spark: SparkSession, root: str) -> DataFrame:
    params = read_table(spark, root, "run_params")
    return models.run_spikes(models.seasonal_baseline(read_table(spark, root, "readings"), params), params)


def run_coverage(readings: DataFrame, run_params: DataFrame) -> DataFrame:
    """Missing hours, repeated rows and missing values of every run."""
    per_hour = readings.groupBy("run_id", "ts").agg(
        F.count("*").alias("copies"), F.max(F.col("value").isNull().cast("int")).alias("is_null")
    )
    per_run = per_hour.groupBy("run_id").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count("*").alias("n_hours"),
        F.sum("is_null").cast("bigint").alias("n_null"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    known = run_params.select("run_id", F.lit(True).alias("has_params"))
    span = F.expr("timestampdiff(HOUR, first_ts, last_ts)") + 1
    return per_run.join(known, "run_id", "left").select(
        "run_id", "n_rows", "n_hours", (F.col("n_rows") - F.col("n_hours")).alias("n_repeats"),
        "n_null", "first_ts", "last_ts", (span - F.col("n_hours")).cast("bigint").alias("n_missing_hours"),
        F.coalesce("has_params", F.lit(False)).alias("has_params"),
    )


def run_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return run_coverage(read_table(spark, root, "readings"), read_table(spark, root, "run_params"))


# Reference SQL (DuckDB) for the coverage of every run.
RUN_COVERAGE_SQL = """
WITH h AS (SELECT run_id, ts, count(*) AS copies, max(CAST(value IS NULL AS INTEGER)) AS is_null
           FROM readings GROUP BY 1, 2),
r AS (SELECT run_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_hours,
             CAST(sum(is_null) AS BIGINT) AS n_null, min(ts) AS first_ts, max(ts) AS last_ts FROM h GROUP BY 1)
SELECT r.run_id, n_rows, n_hours, n_rows - n_hours AS n_repeats, n_null, first_ts, last_ts,
       CAST(date_diff('hour', first_ts, last_ts) + 1 - n_hours AS BIGINT) AS n_missing_hours,
       p.run_id IS NOT NULL AS has_params
FROM r LEFT JOIN run_params p USING (run_id)
"""

SERIES_EXPORT_SCHEMA = "timestamp timestamp_ntz, value double, run_id string"


def export_series_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Publish each run's hourly series as its own headed CSV folder plus a parameter manifest.

    Rows are range-partitioned by (run_id, ts), so a long run is written by
    several tasks, each file in time order; the manifest is one small file.
    Returns the series read back, with run_id taken from the folder names.
    """
    target = f"{warehouse_dir(spark, root)}/exports/series_by_run"
    rows = read_table(spark, root, "readings").select("run_id", "ts", "value").distinct()
    ordered = rows.repartitionByRange("run_id", "ts").sortWithinPartitions("run_id", "ts")
    out = sinks.export_csv(ordered.select("run_id", F.col("ts").alias("timestamp"), "value"),
                           f"{target}/series", partition_by=["run_id"])
    sinks.export_csv(read_table(spark, root, "run_params").coalesce(1), f"{target}/manifest")
    back = sinks.read_csv_export(spark, out, SERIES_EXPORT_SCHEMA)
    return back.select("run_id", F.col("timestamp").alias("ts"), "value")
