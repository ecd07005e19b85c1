"""The calendar dimension against Python's own date arithmetic."""

from __future__ import annotations

import datetime as dt

import pytest
from dateutil.easter import easter

from kursbuch.operators.calendar import dim_date


def expected_row(d: dt.date) -> dict:
    iso_y, iso_w, iso_d = d.isocalendar()
    e = easter(d.year)
    holiday = (d.month, d.day) in {(1, 1), (5, 1), (10, 3), (12, 25), (12, 26)} or \
        (d - e).days in (-2, 0, 1, 39, 50)
    first = d.replace(day=1)
    q_first = dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
    nxt = d + dt.timedelta(days=1)
    dom = d.day
    suffix = "th" if dom in (11, 12, 13) else {1: "st", 2: "nd", 3: "rd"}.get(dom % 10, "th")
    return {
        "id": int(d.strftime("%Y%m%d")), "date_actual": d,
        "epoch_seconds": (d - dt.date(1970, 1, 1)).days * 86400,
        "day_suffix": f"{dom}{suffix}", "day_name": d.strftime("%A"), "day_of_week_iso": iso_d,
        "day_of_quarter": (d - q_first).days + 1, "day_of_year": d.timetuple().tm_yday,
        "week_of_month": (dom + first.isoweekday() - 2) // 7 + 1,
        "week_of_year": int(nxt.strftime("%U")),
        "week_of_year_iso": f"{iso_y}-W{iso_w:02d}-{iso_d}",
        "month_name": d.strftime("%B"), "month_name_abbreviated": d.strftime("%b"),
        "quarter_name": f"Q{(d.month - 1) // 3 + 1}",
        "first_day_of_week": d - dt.timedelta(days=iso_d - 1),
        "last_day_of_week": d + dt.timedelta(days=7 - iso_d),
        "mmyyyy": d.strftime("%m%Y"), "mmddyyyy": d.strftime("%m%d%Y"), "yyyyww": f"{iso_y}{iso_w:02d}",
        "month_year_label": d.strftime("%m/%y"),
        "quarter_year_label": f"Q{(d.month - 1) // 3 + 1}/{d.strftime('%y')}",
        "iso_week_year_label": f"{iso_w:02d}/{d.strftime('%y')}", "kw_label": f"KW{iso_w:02d}/{d.strftime('%y')}",
        "iso_week_year_sort": iso_y * 100 + iso_w, "month_year_sort": d.year * 100 + d.month,
        "quarter_year_sort": d.year * 10 + (d.month - 1) // 3 + 1,
        "weekend_indr": iso_d >= 6, "is_holiday": holiday, "is_workday": iso_d <= 5 and not holiday,
    }


@pytest.fixture(scope="module")
def calendar(spark):
    return {r.date_actual: r.asDict() for r in dim_date(spark).collect()}


def test_full_span_has_39_columns_and_29220_days(spark, calendar):
    assert len(dim_date(spark).columns) == 39
    assert len(calendar) == 29220
    assert min(calendar) == dt.date(1970, 1, 1) and max(calendar) == dt.date(2049, 12, 31)


def test_every_day_matches_python(calendar):
    for d, row in calendar.items():
        want = expected_row(d)
        got = {k: row[k] for k in want}
        assert got == want, d


@pytest.mark.parametrize("day, wom, woy, iso, kw, hol, work", [
    ("2021-01-01", 1, 0, "2020-W53-5", "KW53/21", True, False),
    ("2024-01-06", 1, 1, "2024-W01-6", "KW01/24", False, False),
    ("2024-02-29", 5, 8, "2024-W09-4", "KW09/24", False, True),
    ("2024-03-29", 5, 12, "2024-W13-5", "KW13/24", True, False),
    ("2024-12-30", 6, 52, "2025-W01-1", "KW01/24", False, True),
    ("2024-12-31", 6, 0, "2025-W01-2", "KW01/24", False, True),
])
def test_edge_dates(calendar, day, wom, woy, iso, kw, hol, work):
    r = calendar[dt.date.fromisoformat(day)]
    assert (r["week_of_month"], r["week_of_year"], r["week_of_year_iso"], r["kw_label"],
            r["is_holiday"], r["is_workday"]) == (wom, woy, iso, kw, hol, work)


@pytest.mark.parametrize("sunday", ["2008-03-23", "2024-03-31", "2038-04-25"])
def test_easter_sundays_are_holidays(calendar, sunday):
    d = dt.date.fromisoformat(sunday)
    assert calendar[d]["is_holiday"] and calendar[d + dt.timedelta(days=1)]["is_holiday"]
    assert calendar[d + dt.timedelta(days=39)]["is_holiday"]


def test_ascension_on_labour_day_2008(calendar):
    assert calendar[dt.date(2008, 5, 1)]["is_holiday"]
