"""Parsing of landed text values (German-locale yields, month periods, cents)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A month period: exactly four digits, a dash and two digits.  ``\z`` anchors
# at the very end, so a trailing newline does not match.
MONTH_PERIOD_PATTERN = r"^[0-9]{4}-[0-9]{2}\z"
# A yield value: optional minus, digits, optionally one '.' or ',' and digits.
DECIMAL_VALUE_PATTERN = r"^-?[0-9]+([.,][0-9]+)?\z"


def canonical_ticker(c: Column | str) -> Column:
    """Instrument code as stored: upper case, no surrounding white space."""
    return F.upper(F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" \t\n\v\f\r")))


def is_month_period(s: Column) -> Column:
    return s.rlike(MONTH_PERIOD_PATTERN)


def is_decimal_value(s: Column) -> Column:
    return s.rlike(DECIMAL_VALUE_PATTERN)


def parse_month(s: Column) -> Column:
    """``YYYY-MM`` to the first day of that month; NULL when the month is not 01..12."""
    year = F.substring(s, 1, 4).cast("int")
    month = F.substring(s, 6, 2).cast("int")
    return F.when(is_month_period(s) & month.between(1, 12), F.make_date(year, month, F.lit(1)))


def parse_decimal_comma(s: Column) -> Column:
    """``6,70`` or ``6.70`` to 6.70 (no thousands separators)."""
    return F.translate(s, ",", ".").try_cast("double")


def round_to_cents(x: Column) -> Column:
    """Round to two places, halves away from zero, stored as decimal(18,2)."""
    return (F.round(x * 100) / 100).cast("decimal(18,2)")


def month_key(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")
