"""Projected values against exact chances, and fitted curves against a solver (rows are made up)."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from kursbuch.operators import projection
from kursbuch.operators import rates as rt
from kursbuch.plans import rates

DAILY = "portfolio_id long, dt date, r_port double, equity double"


def project(spark, returns, start=100.0):
    rows = [(p, dt.date(2024, 1, 1) + dt.timedelta(i), r, start * math.prod(1 + x for x in series[:i + 1]))
            for p, series in returns.items() for i, r in enumerate(series)]
    return {(r.portfolio_id, r.days): r for r in projection.value_projection(spark.createDataFrame(rows, DAILY)).collect()}


def test_projection_of_two_returns_has_binomial_chances(spark):
    up, down = 0.03, -0.02
    got = project(spark, {1: [up, down, down]})
    for days in projection.HORIZONS:
        row = got[1, days]
        chances = [math.comb(days, k) * (1 / 3) ** k * (2 / 3) ** (days - k) for k in range(days + 1)]
        values = [row.start_value * (1 + up) ** k * (1 + down) ** (days - k) for k in range(days + 1)]
        assert row.mean_value == pytest.approx(sum(c * v for c, v in zip(chances, values)))
        assert row.loss_prob == pytest.approx(sum(c for c, v in zip(chances, values) if v < row.start_value), abs=0.02)
        for level, q in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert sum(c for c, v in zip(chances, values) if v < q * (1 - 1e-9)) <= level + 0.02
            assert sum(c for c, v in zip(chances, values) if v <= q * (1 + 1e-9)) >= level - 0.02


def test_projection_of_odd_series(spark):
    got = project(spark, {1: [0.0], 2: [-1.0, 0.5], 3: [0.01] * 3})
    assert got[1, 252].p05 == got[1, 252].p95 == 100 and got[1, 252].loss_prob == 0
    assert got[2, 21].start_value == got[2, 21].p95 == got[2, 21].loss_prob == 0
    assert got[3, 63].p05 == pytest.approx(100 * 1.01 ** 66) and got[3, 63].loss_prob == 0


def test_projection_scales_with_the_start(spark):
    series = {5: np.random.default_rng(2).normal(0, 0.01, 60).tolist()}
    small, large = project(spark, series), project(spark, series, 700.0)
    for key, row in small.items():
        assert row.p05 <= row.p50 <= row.p95 and large[key].p50 == pytest.approx(7 * row.p50)
        assert large[key].loss_prob == pytest.approx(row.loss_prob, abs=1e-3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_curve_fit_equals_least_squares(spark, data_dir, folder):
    got = {(r.curve, r.month): r for r in rates.yield_curve_fit(spark, f"{data_dir}/{folder}").collect()}
    months = rates.stage_yields(spark, f"{data_dir}/{folder}").where("tenor_years > 0").toPandas().groupby(["curve", "obs_month"])

    def loadings(t):
        t = np.atleast_1d(np.asarray(t, float)) * rt.CURVE_DECAY
        f = (1 - np.exp(-t)) / t
        return np.column_stack([np.ones(len(t)), f, f - np.exp(-t)])

    n = 0
    for key, rows in months:
        tenors = set(rows.tenor_years)
        if len(tenors) < 4 or min(tenors) > 1 or max(tenors) < 10:
            assert key not in got
            continue
        n += 1
        row, best = got[key], np.linalg.lstsq(loadings(rows.tenor_years), rows.yield_pct.to_numpy(), rcond=None)[0]
        assert row.n_tenors == len(tenors) and np.allclose([row.level, row.slope, row.curvature], best, rtol=1e-8, atol=1e-9)
        fitted = loadings([0.25, 2, 10]) @ best
        assert np.allclose([row.yield_3m_pct, row.yield_2y_pct, row.yield_10y_pct], fitted, atol=1e-9)
        assert row.slope_10y_2y_bp == pytest.approx((fitted[2] - fitted[1]) * 100, abs=1e-6)
    assert n == len(got) > 0
