"""Raw yield files: a folder of semicolon-separated text files.

Each file starts with a byte-order mark and metadata lines, then holds one
``period;value;flag`` line per month.  The whole folder is one text scan; the
file name of every line comes from the scan's ``_metadata`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_series_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file as (file_name, period, value, flag)."""
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.split(F.col("value"), ";", 3).alias("f")
    )
    return lines.select(
        "file_name",
        F.element_at("f", 1).alias("period"),
        F.coalesce(F.get(F.col("f"), 1), F.lit("")).alias("value"),
        F.coalesce(F.get(F.col("f"), 2), F.lit("")).alias("flag"),
    )
