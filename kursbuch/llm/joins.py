"""Joins that hold when a few keys stand in a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_FREQUENT = 10_000


def look_up(rows: DataFrame, values: DataFrame, key: str, uses: str) -> DataFrame:
    """Left join of ``rows`` to ``values``, which has each key once and counts in ``uses`` the rows that have it.

    Keys with more than 1 / MOST_FREQUENT of all rows, so at most MOST_FREQUENT
    keys, travel with the tasks. The others are too rare to fill one. Both
    frames are read twice.
    """
    total = values.agg(F.sum(uses)).first()[0] or 0
    frequent = F.col(uses) * MOST_FREQUENT > total
    common, rare = F.broadcast(values.where(frequent).drop(uses)), values.where(~frequent).drop(uses)
    others = rows.join(common.select(key), key, "left_anti")
    return rows.join(common, key).unionByName(others.join(rare, key, "left"))
