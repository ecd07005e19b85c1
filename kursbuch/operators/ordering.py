"""Row numbers in a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kursbuch.storage import materialize


def number_rows(rows: DataFrame, order: Sequence[str], within: Sequence[str] = (), name: str = "row_no") -> DataFrame:
    """Number the rows from 1 without gaps in the order of columns, NULL first, anew for each value of ``within``.

    The rows are dealt out by range and sorted where they land, so that a group
    of any size spreads over tasks. A row's number is its place among its
    group's rows in its own range plus the group's rows in all ranges before;
    only these counts, one for each group and range, are added up in order.
    Rows equal in all these columns are numbered in any order.
    """
    keys = [*within, *order]
    stored = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_place")), "numbered")
    earlier = Window.partitionBy(*(within or [F.lit(0)])).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy(*within, "_range").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    shift = counts.select(*[F.col(c).alias(f"_of_{i}") for i, c in enumerate(within)], F.col("_range").alias("_counted"),
                          (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    same = F.col("_range") == F.col("_counted")
    for i, c in enumerate(within):
        same &= F.col(c).eqNullSafe(F.col(f"_of_{i}"))
    return stored.join(shift, same).select(*rows.columns, (F.col("_place") + F.col("_shift")).alias(name))
