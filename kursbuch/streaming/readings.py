"""Hourly readings as a stream, scored against their run's seasonal baseline.

Each micro-batch appends its scored rows as one step of a table.  Readings may
arrive in any order and more than once:

- a (run_id, ts) that the table already holds is not written again;
- the baseline counts whole hours from a run's first reading, so when an
  earlier one arrives, the run's stored rows are scored again from the new
  start and appended.  Every row carries the start it was scored with, and
  readers take the rows of the start in force.

A step is written before the starts of its batch, and rows already scored from
the start in force are left out, so applying a batch again after a stop adds
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbuch.operators.models import score_readings
from kursbuch.sources.versioned import append_step, read_appended

READINGS_SCHEMA = "run_id string, ts timestamp_ntz, value double"
_SCORED_SCHEMA = ("run_id string, ts timestamp_ntz, t bigint, value double, baseline double, residual double, "
                  "run_start timestamp_ntz")
_STARTS_SCHEMA = "run_id string, run_start timestamp_ntz"


def _run_starts(spark: SparkSession, table: str) -> DataFrame:
    rows = read_appended(spark, f"{table}/starts", _STARTS_SCHEMA)
    return rows.groupBy("run_id").agg(F.min("run_start").alias("run_start"))


def merge_readings(batch: DataFrame, run_params: DataFrame, table: str) -> None:
    """Append one batch of readings to the scored table; applying it twice changes nothing."""
    spark = batch.sparkSession
    arrivals = batch.select("run_id", "ts", "value").dropDuplicates(["run_id", "ts"])
    known = _run_starts(spark, table).withColumnRenamed("run_start", "known_start")
    spans = arrivals.groupBy("run_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    starts = spans.join(known, "run_id", "left").select(
        "run_id", F.least("first_ts", "known_start").alias("run_start"), "first_ts", "last_ts",
        F.coalesce(F.col("first_ts") < F.col("known_start"), F.lit(False)).alias("moved"))
    lo, hi, any_moved = starts.agg(F.min("first_ts"), F.max("last_ts"), F.max("moved")).first()
    if lo is None:
        return
    stored = read_appended(spark, f"{table}/scored", _SCORED_SCHEMA)
    if any_moved:
        again = stored.join(starts.where("moved"), "run_id", "left_semi").select("run_id", "ts", "value")
        arrivals = arrivals.unionByName(again).dropDuplicates(["run_id", "ts"])
    else:
        # Only stored rows of the arrivals' time span can repeat them; the scan skips the rest.
        stored = stored.where(F.col("ts").between(F.lit(lo), F.lit(hi)))
    in_force = starts.select("run_id", "run_start")
    fresh = arrivals.join(in_force, "run_id").join(
        stored.select("run_id", "ts", "run_start"), ["run_id", "ts", "run_start"], "left_anti")
    scored = score_readings(fresh.withColumnRenamed("run_start", "_start"), run_params)
    append_step(scored.join(in_force, "run_id"), f"{table}/scored")
    append_step(in_force, f"{table}/starts")


def read_scored_readings(spark: SparkSession, table: str) -> DataFrame:
    """Every reading once, scored from its run's first reading so far."""
    scored = read_appended(spark, f"{table}/scored", _SCORED_SCHEMA)
    return scored.join(_run_starts(spark, table), ["run_id", "run_start"], "left_semi").drop("run_start")


def run_readings_stream(spark: SparkSession, landing: str, run_params: DataFrame, table: str,
                        checkpoint: str, files_per_trigger: int = 500) -> DataFrame:
    """Score every landed readings file not yet consumed; return the table's current rows."""
    stream = (spark.readStream.schema(READINGS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing))
    query = (stream.writeStream.foreachBatch(lambda batch, _: merge_readings(batch, run_params, table))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return read_scored_readings(spark, table)
