"""Headed CSV exports for reporting tools.

Exports are written as versions of their target folder (see
``kursbuch.sources.versioned``): a rerun publishes a new complete version and
readers take the newest one, so an export is replaced without deleting
anything and a failed export never shows half-written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kursbuch.sources.versioned import complete_steps, next_step


def export_csv(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as headed CSV (no index column) as the next version of ``target``.

    Returns the folder of the written version.
    """
    spark = df.sparkSession
    out = f"{target.rstrip('/')}/step={next_step(spark, target)}"
    writer = df.write.mode("errorifexists").option("header", True).option("dateFormat", "yyyy-MM-dd")
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(out)
    return out


def latest_export(spark: SparkSession, target: str) -> str:
    """Folder of the newest complete version of an export."""
    steps = complete_steps(spark, target)
    if not steps:
        raise FileNotFoundError(f"no complete export in {target}")
    return f"{target.rstrip('/')}/step={steps[-1]}"


def read_csv_export(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a headed CSV export back with an explicit schema (partition columns included)."""
    return spark.read.option("header", True).option("dateFormat", "yyyy-MM-dd").schema(schema).csv(folder)
