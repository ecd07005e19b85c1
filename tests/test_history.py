"""Prices and monthly returns as they were known at a time (quotes are made up)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from kursbuch.operators import backtest as bt
from kursbuch.operators import history as hi
from kursbuch.operators import prices as px
from kursbuch.plans import reports

from . import frames
from .helpers import assert_same, duck


def first_report_by_brute_force(con, month_ends):
    """The whole backtest again for every month end, over the quotes that had landed by then."""
    out = {}
    con.execute("ALTER VIEW quotes RENAME TO all_quotes")
    for m, end in month_ends:
        con.execute(f"CREATE OR REPLACE VIEW quotes AS SELECT * FROM all_quotes WHERE loaded_at < '{end}'")
        rows = con.execute(f"WITH {bt.BACKTEST_CTES_SQL} SELECT portfolio_id, count(*), product(1 + r_port) - 1 FROM daily "
                           f"WHERE m = '{m}' GROUP BY 1").fetchall()
        out |= {(p, m): (n, g) for p, n, g in rows}
    return out


def month_ends(first: int, last: int):
    return [(dt.date(y, m, 1), dt.date(y + m // 12, m % 12 + 1, 1)) for y in range(first, last + 1) for m in range(1, 13)]


def compare(got, first, now):
    assert {(r.portfolio_id, r.m) for r in got} == set(first) | set(now)
    for r in got:
        for (n, g), days, value in ((first.get((r.portfolio_id, r.m), (0, None)), r.first_days, r.first_return),
                                    (now.get((r.portfolio_id, r.m), (0, None)), r.now_days, r.now_return)):
            assert days == n and (value is None if g is None else value == pytest.approx(g, abs=1e-10)), r
        if None in (r.first_return, r.now_return):
            assert r.change is None
        else:
            assert r.change == pytest.approx(r.now_return - r.first_return, abs=2e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_reports_equal_a_backtest_at_every_month_end(spark, data_dir, folder):
    got = reports.restated_month_returns(spark, f"{data_dir}/{folder}").collect()
    con = duck(f"{data_dir}/{folder}")
    now = {(p, m): (n, g) for p, m, n, g in con.execute(
        f"WITH {bt.BACKTEST_CTES_SQL} SELECT portfolio_id, m, count(*), product(1 + r_port) - 1 FROM daily GROUP BY 1, 2").fetchall()}
    compare(got, first_report_by_brute_force(con, month_ends(2012, 2025)), now)


def test_first_reports_with_gaps_late_members_zeros_and_restatements(spark):
    rng = random.Random(11)
    rows = []
    for ticker in "ABCD":
        for i in range(0, 420, 3):
            day = dt.datetime(2020, 1, 1, 17) + dt.timedelta(i)
            if (ticker == "B" and day.month in (4, 5, 9)) or (ticker == "D" and i < 200):
                continue
            for _ in range(1 + (rng.random() < 0.1)):
                late = rng.choice([0, 0, 0, 0, 20, 70, 200])
                rows.append((ticker, day, rng.choice([0.0, *[50 + rng.random()] * 20]), day + dt.timedelta(late, rng.random() * 9999), 1))
    quotes = frames.quotes(spark, rows)
    portfolios = frames.portfolios(spark, [(1, 100.0, 50.0, 0.0, None, None), (2, 100.0, 10.0, 0.0, dt.date(2020, 2, 10), dt.date(2020, 11, 20)),
                                           (3, 100.0, None, 0.0, None, None)])
    holdings = frames.holdings(spark, [(1, "A"), (1, "b "), (2, "A"), (2, "C"), (2, "D"), (3, "B"), (3, "missing")])
    returns = px.daily_returns(px.clean_daily_prices(quotes))
    got = hi.restated_month_returns(hi.first_reports(hi.price_history(quotes), holdings, portfolios),
                                    bt.backtest_daily(returns, holdings, portfolios)).collect()
    import duckdb
    con = duckdb.connect()
    for name, table in (("quotes", quotes), ("portfolios", portfolios), ("holdings", holdings)):
        con.register(f"{name}_rows", table.toArrow())
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_rows")
    now = {(p, m): (n, g) for p, m, n, g in con.execute(
        f"WITH {bt.BACKTEST_CTES_SQL} SELECT portfolio_id, m, count(*), product(1 + r_port) - 1 FROM daily GROUP BY 1, 2").fetchall()}
    first = first_report_by_brute_force(con, month_ends(2020, 2021))
    assert first != now
    compare(got, first, now)


def test_prices_of_a_moment_come_from_their_history(spark, data_dir):
    moment = dt.datetime(2019, 3, 5, 12)
    con = duck(f"{data_dir}/odd")
    got = hi.prices_at(hi.price_history(spark.read.parquet(f"{data_dir}/odd/quotes.parquet")), moment).toPandas()
    con.execute("ALTER VIEW quotes RENAME TO all_quotes")
    con.execute(f"CREATE VIEW quotes AS SELECT * FROM all_quotes WHERE loaded_at <= '{moment}'")
    assert len(got) > 0
    assert_same(got, con.execute(px.CLEAN_DAILY_PRICES_SQL).df())
