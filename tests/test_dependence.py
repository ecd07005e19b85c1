"""Correlations and risk of baskets, and published macro data (rows are made up)."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from kursbuch.operators import dependence as dp
from kursbuch.plans import rates


def test_correlations_do_not_depend_on_how_a_basket_is_cut(spark, monkeypatch):
    rng = random.Random(4)
    r = {f"T{t:02d}": [rng.gauss(0, 1) if t else 0.5 for _ in range(40)] for t in range(30)}
    day = lambda i: dt.date(2024, 1 + i // 20, 1 + i % 20)
    rows = [(1, t, day(20 * m), 30, rng.sample([(day(i), x[i]) for i in range(20 * m, 20 * m + 20)], 20)) for t, x in r.items() for m in (0, 1)]
    months = spark.createDataFrame(rows, "portfolio_id long, ticker string, m date, n_members long, days array<struct<dt: date, r: double>>")
    for size in (256, 7):
        monkeypatch.setattr(dp, "MEMBERS_PER_BLOCK", size)
        got = {(c.ticker_a, c.ticker_b): c.corr for c in dp.member_correlations(months).collect()}
        assert len(got) == 30 * 29 / 2 and all(a < b for a, b in got)
        for (a, b), corr in got.items():
            assert corr is None if a == "T00" else corr == pytest.approx(np.corrcoef(r[a], r[b])[0, 1])


def test_yield_sensitivity_of_months_that_are_all_equal(spark):
    month = lambda i: dt.date(2020, i + 1, 1)
    yields = {0.5: [1.0, 1.5, 2.0, 2.5], 1.0: [1.0, 1.5, 2.5, 2.5]}
    staged = spark.createDataFrame([("C", t, month(i), y) for t, ys in yields.items() for i, y in enumerate(ys)],
                                   "curve string, tenor_years double, obs_month date, yield_pct double")
    returns = {1: [0.1, 0.2, 0.4, 0.1], 2: [0.1, 0.0, 0.0, 0.0]}
    daily = spark.createDataFrame([(p, month(i), r) for p, rs in returns.items() for i, r in enumerate(rs)],
                                  "portfolio_id long, dt date, r_port double")
    got = {(r.portfolio_id, r.tenor_years): (r.n_months, r.slope, r.corr) for r in dp.yield_sensitivity(daily, staged, "C").collect()}
    assert got[1, 0.5] == (3, None, None) and got[2, 0.5] == (3, None, None)
    assert got[1, 5.0] == (0, None, None)
    assert got[1, 1.0] == (3, pytest.approx(0.3), pytest.approx(np.corrcoef([0.5, 1.0, 0.0], [0.2, 0.4, 0.1])[0, 1]))
    assert got[2, 1.0] == (3, pytest.approx(0.0), None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_macro_export_returns_the_rows_of_both_tables(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = sorted(tuple(r) for r in rates.export_macro_csv(spark, root).collect())
    want = [("rate_daily", r.area, r.dt, 0.0, r.rate_pct) for r in rates.rate_daily(spark, root).collect()]
    want += [("yields_long", r.curve, r.month, r.tenor_years, r.yield_pct) for r in rates.yields_long(spark, root).collect()]
    assert got == sorted(want)


def member_months(spark, baskets):
    """Complete member months of baskets {portfolio_id: returns by member}, 20 days a month."""
    rows = []
    for portfolio_id, returns in baskets.items():
        for i, series in enumerate(returns):
            days = [(dt.date(2020 + d // 240, 1 + d // 20 % 12, 1 + d % 20), float(r)) for d, r in enumerate(series)]
            for m in range(0, len(days), 20):
                rows.append((portfolio_id, f"T{i:02d}", days[m][0].replace(day=1), len(returns), days[m:m + 20]))
    return spark.createDataFrame(rows, "portfolio_id long, ticker string, m date, n_members long, days array<struct<dt: date, r: double>>")


def test_risk_mix_of_odd_baskets(spark):
    rng = np.random.default_rng(8)
    market = rng.normal(0, 0.01, 100)
    baskets = {
        1: market * rng.uniform(0.3, 1.5, (12, 1)) + rng.normal(0, 0.004, (12, 100)),
        2: rng.normal(0, 0.01, (3, 100)).repeat(2, 0),                      # every member twice
        3: np.vstack([market, -market, market * 2]),                        # a perfect hedge
        4: np.vstack([np.full(100, 0.001), market]),                        # a member that never varies
        5: market[None, :],
        6: rng.normal(0, 0.01, (30, 30)),                                   # as many members as days: no rows
        7: np.zeros((2, 50)),
    }
    got = dp.basket_risk_mix(member_months(spark, baskets)).toPandas().sort_values(["portfolio_id", "ticker"])
    assert set(got.portfolio_id) == {1, 2, 3, 4, 5, 7}
    for portfolio_id, rows in got.groupby("portfolio_id"):
        returns = baskets[portfolio_id]
        vol = lambda x: np.sqrt(252) * np.std(x, ddof=1, axis=-1)
        weights, lowest = rows.min_weight.to_numpy(), rows.min_vol.iloc[0]
        assert (rows.n_days == returns.shape[1]).all() and np.allclose(rows.member_vol, vol(returns), atol=1e-12)
        assert np.allclose(rows.equal_vol, vol(returns.mean(0)), atol=1e-12)
        assert (weights >= 0).all() and weights.sum() == pytest.approx(1) and vol(weights @ returns) == pytest.approx(lowest, abs=1e-9)
        # The lowest variance is reached where no member's covariance with the mix is below the mix's own variance.
        cov = np.atleast_2d(np.cov(returns))
        assert (cov @ weights).min() >= weights @ cov @ weights * (1 - 1e-6) - 1e-20
        if rows.equal_vol.iloc[0] < 1e-9:
            assert rows.risk_share.isna().all()
        else:
            assert rows.risk_share.sum() == pytest.approx(1)
    assert got[got.portfolio_id.isin([3, 4, 7])].min_vol.max() < 1e-9
