"""Readers for the landed tables.

Each table is one Parquet dataset named ``<root>/<name>.parquet``.  Readers
only declare the scan; column pruning and filters are pushed into it by
Catalyst when the caller selects or filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table."""
    return spark.read.parquet(table_path(root, name))


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> None:
    """Fail early, naming the input, when a required column is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing column(s) {missing}; has {df.columns}")
