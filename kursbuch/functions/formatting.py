"""Display strings for report cards.

``format_number`` rounds half-even from the double's exact binary value and
groups thousands with ','; a NULL figure gives a NULL string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def euros(x: Column) -> Column:
    """Whole euros with thousands grouping, e.g. '€1,072'."""
    return F.concat(F.lit("€"), F.format_number(x, 0))


def percent(x: Column, places: int = 2) -> Column:
    """A fraction as a percentage with two decimals, e.g. '2.11%'."""
    return F.concat(F.format_number(x * 100, places), F.lit("%"))


def ratio(x: Column, places: int = 2) -> Column:
    return F.format_number(x, places)


def as_of(d: Column) -> Column:
    return F.concat(F.lit("As of: "), F.date_format(d, "yyyy-MM-dd"))
