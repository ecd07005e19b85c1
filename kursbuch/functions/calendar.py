"""Calendar attributes of a date column, including German public holidays.

All parts are Column expressions over one date column, so a calendar of any
length is one projection.  Spark's ``date_format`` has no ISO-week or
Sunday-week patterns, so week numbers are computed arithmetically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-date public holidays as (month, day): New Year, Labour Day, German
# Unity Day, Christmas Day and Boxing Day.
FIXED_HOLIDAYS = ((1, 1), (5, 1), (10, 3), (12, 25), (12, 26))
# Movable holidays as day offsets from Easter Sunday: Good Friday, Easter
# Sunday, Easter Monday, Ascension Day and Whit Monday.
EASTER_OFFSETS = (-2, 0, 1, 39, 50)


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian computus)."""
    y = year.cast("int")
    a = F.pmod(y, F.lit(19))
    b = F.floor(y / 100)
    c = F.pmod(y, F.lit(100))
    d = F.floor(b / 4)
    e = F.pmod(b, F.lit(4))
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = F.floor(c / 4)
    k = F.pmod(c, F.lit(4))
    l_ = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    n = h + l_ - 7 * m + 114
    month = F.floor(n / 31)
    day = F.pmod(n, F.lit(31)) + 1
    return F.make_date(y, month.cast("int"), day.cast("int"))


def iso_weekday(d: Column) -> Column:
    """Monday = 1 .. Sunday = 7."""
    return F.weekday(d) + 1


def iso_year(d: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week(d: Column) -> Column:
    return F.weekofyear(d)


def day_suffix(d: Column) -> Column:
    """Day of month with its English ordinal suffix: 1st, 2nd, 3rd, 4th, 11th, 21st."""
    dom = F.dayofmonth(d)
    suffix = (F.when(dom.isin(11, 12, 13), "th")
              .when(dom % 10 == 1, "st")
              .when(dom % 10 == 2, "nd")
              .when(dom % 10 == 3, "rd")
              .otherwise("th"))
    return F.concat(dom.cast("string"), suffix)


def sunday_week_of_next_day(d: Column) -> Column:
    """Sunday-start week number (00..53) of the following day."""
    e = F.date_add(d, 1)
    return F.floor((F.dayofyear(e) + 7 - F.dayofweek(e)) / 7).cast("int")


def week_of_month(d: Column) -> Column:
    """Monday-start week of the month, 1 for the week holding the 1st."""
    first = F.trunc(d, "month")
    return (F.floor((F.dayofmonth(d) + iso_weekday(first) - 2) / 7) + 1).cast("int")


def is_fixed_holiday(d: Column) -> Column:
    return (F.month(d) * 100 + F.dayofmonth(d)).isin([m * 100 + dd for m, dd in FIXED_HOLIDAYS])


def is_easter_holiday(d: Column, easter: Column) -> Column:
    return F.datediff(d, easter).isin(list(EASTER_OFFSETS))


def calendar_columns(d: Column) -> list[Column]:
    """The 39 calendar attributes of a date column, in table order."""
    two_digit_year = F.date_format(d, "yy")
    q = F.quarter(d)
    iso_w = iso_week(d)
    iso_y = iso_year(d)
    iso_w2 = F.lpad(iso_w.cast("string"), 2, "0")
    dow = iso_weekday(d)
    easter = easter_sunday(F.year(d))
    holiday = is_fixed_holiday(d) | F.coalesce(is_easter_holiday(d, easter), F.lit(False))
    first_q = F.trunc(d, "quarter")
    first_y = F.trunc(d, "year")
    return [
        F.date_format(d, "yyyyMMdd").cast("int").alias("id"),
        d.alias("date_actual"),
        (F.unix_date(d).cast("bigint") * 86400).alias("epoch_seconds"),
        day_suffix(d).alias("day_suffix"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.alias("day_of_week_iso"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.datediff(d, first_q) + 1).alias("day_of_quarter"),
        F.dayofyear(d).alias("day_of_year"),
        week_of_month(d).alias("week_of_month"),
        sunday_week_of_next_day(d).alias("week_of_year"),
        F.format_string("%d-W%02d-%d", iso_y, iso_w, dow).alias("week_of_year_iso"),
        F.month(d).alias("month_actual"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_abbreviated"),
        q.alias("quarter_actual"),
        F.concat(F.lit("Q"), q.cast("string")).alias("quarter_name"),
        F.year(d).alias("year_actual"),
        F.date_sub(d, dow - 1).alias("first_day_of_week"),
        F.date_add(d, 7 - dow).alias("last_day_of_week"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        first_q.alias("first_day_of_quarter"),
        F.date_sub(F.add_months(first_q, 3), 1).alias("last_day_of_quarter"),
        first_y.alias("first_day_of_year"),
        F.date_sub(F.add_months(first_y, 12), 1).alias("last_day_of_year"),
        F.date_format(d, "MMyyyy").alias("mmyyyy"),
        F.date_format(d, "MMddyyyy").alias("mmddyyyy"),
        F.concat(iso_y.cast("string"), iso_w2).alias("yyyyww"),
        F.date_format(d, "MM/yy").alias("month_year_label"),
        F.concat(F.lit("Q"), q.cast("string"), F.lit("/"), two_digit_year).alias("quarter_year_label"),
        (F.year(d) * 10 + q).alias("quarter_year_sort"),
        F.concat(iso_w2, F.lit("/"), two_digit_year).alias("iso_week_year_label"),
        F.concat(F.lit("KW"), iso_w2, F.lit("/"), two_digit_year).alias("kw_label"),
        (iso_y * 100 + iso_w).alias("iso_week_year_sort"),
        (F.year(d) * 100 + F.month(d)).alias("month_year_sort"),
        (dow >= 6).alias("weekend_indr"),
        holiday.alias("is_holiday"),
        ((dow <= 5) & ~holiday).alias("is_workday"),
    ]
