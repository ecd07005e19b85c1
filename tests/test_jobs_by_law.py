"""Jobs whose result SQL cannot state, checked by brute force, round trips and laws.

Each job runs on the small scale folder and on the folder of odd rows; the
expected values are recomputed here in pandas or NumPy from the job's own
inputs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kursbuch.operators import backtest as bt
from kursbuch.operators import models as md
from kursbuch.plans import portfolio, prices
from kursbuch.plans.inputs import Inputs

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_var_is_an_observed_loss_near_the_exact_rank(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = prices.approx_var_by_ticker(spark, root).toPandas().set_index("ticker")
    r = prices.daily_returns(spark, root).toPandas()
    assert set(got.index) == set(r["ticker"])
    for ticker, g in r.groupby("ticker"):
        losses = np.sort(-g["r"].to_numpy())
        n = len(losses)
        row = got.loc[ticker]
        assert row["n"] == n
        v = row["var_hist_approx"]
        assert v in set(losses)
        # rank error of the summary is at most n / accuracy (accuracy 1000), plus one for rounding
        rank = np.searchsorted(losses, v, side="left")
        exact_rank = math.ceil(0.95 * n) - 1
        assert abs(rank - exact_rank) <= n / 1000 + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_tickers_close_to_exact(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = prices.approx_distinct_tickers_by_month(spark, root).toPandas()
    p = prices.clean_daily_prices(spark, root).toPandas()
    p["m"] = pd.to_datetime(p["dt"]).dt.to_period("M").dt.start_time.dt.date
    exact = p.groupby("m").agg(n=("ticker", "nunique"), rows=("ticker", "size"))
    got["m"] = pd.to_datetime(got["m"]).dt.date
    got = got.set_index("m").sort_index()
    assert list(got.index) == list(exact.index)
    assert (got["n_rows"] == exact["rows"]).all()
    assert (abs(got["n_tickers_approx"] - exact["n"]) <= np.maximum(1, 0.05 * exact["n"])).all()


def _loop_variance(x, mu, omega, a, b):
    s2 = np.empty(len(x))
    s2[0] = np.var(x, ddof=1)
    for t in range(1, len(x)):
        s2[t] = omega + a * (x[t - 1] - mu) ** 2 + b * s2[t - 1]
    return s2


def test_garch_variance_scan_equals_the_plain_recursion():
    rng = np.random.default_rng(7)
    x = rng.normal(0.0, 1.0, 500)
    np.testing.assert_allclose(md.garch_variance(x, 0.1, 0.05, 0.1, 0.85),
                               _loop_variance(x, 0.1, 0.05, 0.1, 0.85), rtol=1e-10)


def test_garch_fit_recovers_known_parameters():
    # a made-up GARCH(1,1) path with known parameters
    rng = np.random.default_rng(42)
    mu, omega, a, b, n = 0.05, 0.05, 0.08, 0.90, 4000
    x, s2 = np.empty(n), omega / (1 - a - b)
    e_prev = 0.0
    for t in range(n):
        s2 = omega + a * e_prev ** 2 + b * s2 if t else s2
        e_prev = math.sqrt(s2) * rng.standard_normal()
        x[t] = mu + e_prev
    f_mu, f_omega, f_a, f_b = md.fit_garch(x)
    assert f_omega > 0 and f_a >= 0 and f_b >= 0 and f_a + f_b < 1
    assert abs(f_a - a) < 0.04 and abs(f_b - b) < 0.06 and abs(f_mu - mu) < 0.05
    # the fit is at least as likely as the true parameters
    def nll(p):
        s = md.garch_variance(x, *p)
        e = x - p[0]
        return 0.5 * float(np.sum(np.log(2 * math.pi) + np.log(s) + e * e / s))
    assert nll((f_mu, f_omega, f_a, f_b)) <= nll((mu, omega, a, b)) + 1e-6


@pytest.mark.parametrize("folder", FOLDERS)
def test_garch_job_rows_and_recursion(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = portfolio.garch_volatility(spark, root).toPandas()
    daily = portfolio.backtest_daily(spark, root).toPandas()
    daily = daily[daily["r_port"].notna()]
    counts = daily.groupby("portfolio_id").size()
    fitted = set(counts[counts >= 300].index)
    assert set(got["portfolio_id"]) == fitted
    for pid in sorted(fitted)[:3]:
        d = daily[daily["portfolio_id"] == pid].sort_values("dt")
        g = got[got["portfolio_id"] == pid].sort_values("dt")
        assert list(g["dt"]) == list(d["dt"])
        x = 100.0 * d["r_port"].to_numpy()
        want = np.sqrt(_loop_variance(x, *md.fit_garch(x))) / 100.0
        np.testing.assert_allclose(g["cond_vol"].to_numpy(), want, rtol=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_workday_profile_equals_pandas_group_by(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = portfolio.workday_return_profile(spark, root).toPandas()
    daily = portfolio.backtest_daily(spark, root).toPandas()
    from kursbuch.operators import calendar as cal
    days = cal.dim_date(spark).select("date_actual", "is_workday").toPandas()
    j = daily.merge(days, left_on="dt", right_on="date_actual", how="left")
    want = j.groupby(["portfolio_id", "is_workday"], dropna=False).agg(
        n_days=("dt", "size"), mean_ret=("r_port", "mean"), total_cost=("cost_applied", "sum")).reset_index()
    got = got.sort_values(["portfolio_id", "is_workday"]).reset_index(drop=True)
    want = want.sort_values(["portfolio_id", "is_workday"]).reset_index(drop=True)
    assert list(got["portfolio_id"]) == list(want["portfolio_id"])
    assert list(got["is_workday"]) == list(want["is_workday"])
    assert list(got["n_days"]) == list(want["n_days"])
    np.testing.assert_allclose(got["mean_ret"], want["mean_ret"], rtol=1e-9, atol=1e-15)
    np.testing.assert_allclose(got["total_cost"], want["total_cost"], rtol=1e-9, atol=1e-15)
    # calendar flags: every weekend day is a non-working day
    weekend = pd.to_datetime(daily["dt"]).dt.weekday >= 5
    assert not j.loc[weekend.to_numpy(), "is_workday"].any()


@pytest.mark.parametrize("folder", FOLDERS)
def test_format_kpis_strings_read_back_to_the_summary(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    txt = portfolio.format_kpis(spark, root).toPandas().set_index("portfolio_id")
    i = Inputs(spark, root)
    s = portfolio.summary_of(i).toPandas().set_index("portfolio_id")
    assert set(txt.index) == set(s.index)
    for pid, row in s.iterrows():
        t = txt.loc[pid]
        assert t["final_equity_txt"].startswith("€")
        assert float(t["final_equity_txt"][1:].replace(",", "")) == pytest.approx(row["final_equity"], abs=0.5)
        assert float(t["total_return_txt"].rstrip("%").replace(",", "")) == pytest.approx(
            100 * row["total_return"], abs=0.005 + 1e-9)
        if row["ann_sharpe"] is None or pd.isna(row["ann_sharpe"]):
            assert t["sharpe_txt"] is None
        else:
            assert float(t["sharpe_txt"].replace(",", "")) == pytest.approx(row["ann_sharpe"], abs=0.005 + 1e-9)
        assert t["as_of_txt"].startswith("As of: ")


@pytest.mark.parametrize("folder", FOLDERS)
def test_returns_csv_export_round_trip(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    back = prices.export_returns_csv(spark, root).toPandas()
    r = prices.daily_returns(spark, root).toPandas()
    want = r.rename(columns={"dt": "Date", "ticker": "Ticker", "r": "Return"})[["Date", "Ticker", "Return"]]
    key = ["Ticker", "Date"]
    back = back.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert list(back["Ticker"]) == list(want["Ticker"])
    assert [str(d) for d in back["Date"]] == [str(d) for d in want["Date"]]
    np.testing.assert_allclose(back["Return"], want["Return"], rtol=1e-15)


@pytest.mark.parametrize("folder", FOLDERS)
def test_portfolio_fact_csv_export_round_trip(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    back = portfolio.export_portfolio_daily_csv(spark, root).toPandas()
    fact = portfolio.portfolio_daily_fact(spark, root).toPandas()
    assert len(back) == len(fact)
    back = back.sort_values(["portfolio_id", "Date"]).reset_index(drop=True)
    fact = fact.sort_values(["portfolio_id", "dt"]).reset_index(drop=True)
    assert list(back["portfolio_id"]) == list(fact["portfolio_id"])
    for src, dst in (("port_value", "PortValue"), ("port_ret", "PortRet"), ("es95_252", "ES95_252")):
        np.testing.assert_allclose(back[dst].astype(float), fact[src].astype(float), rtol=1e-15)


@pytest.mark.parametrize("folder", FOLDERS)
def test_pivot_returns_melts_back_to_the_kept_rows(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    wide = portfolio.pivot_returns(spark, root)
    kept = Inputs(spark, root).backtest.kept.select("portfolio_id", "ticker", "dt", "r").toPandas()
    long = wide.select("portfolio_id", "dt", F.explode("returns").alias("ticker", "r")).toPandas()
    key = ["portfolio_id", "ticker", "dt"]
    long = long.sort_values(key).reset_index(drop=True)
    kept = kept.sort_values(key).reset_index(drop=True)
    assert long[key].astype(str).values.tolist() == kept[key].astype(str).values.tolist()
    np.testing.assert_array_equal(long["r"].to_numpy(), kept["r"].to_numpy())


def test_pivot_returns_fails_on_a_repeated_date_and_ticker(spark):
    rows = spark.createDataFrame(
        [(1, "A.X", "2024-01-02", 0.01), (1, "A.X", "2024-01-02", 0.02), (1, "B.X", "2024-01-02", 0.0)],
        "portfolio_id bigint, ticker string, dt string, r double").withColumn("dt", F.to_date("dt"))
    with pytest.raises(Exception, match="repeated date and ticker"):
        bt.pivot_returns(rows).collect()


def test_melt_prices_drops_empty_cells_and_keeps_dotted_names(spark):
    wide = spark.createDataFrame(
        [(1, "2024-01-02", 10.0, None), (1, "2024-01-03", None, None), (2, "2024-01-02", 5.5, 7.25)],
        "portfolio_id bigint, Date string, `A.XE` double, `ZXBX.IX` double")
    got = sorted(tuple(r) for r in bt.melt_prices(wide, ["portfolio_id"], "Date").collect())
    assert got == [(1, "2024-01-02", "A.XE", 10.0), (2, "2024-01-02", "A.XE", 5.5),
                   (2, "2024-01-02", "ZXBX.IX", 7.25)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_trading_day_risk_equals_the_rolling_figures_on_the_last_day(spark, data_dir, folder):
    from kursbuch.operators import rolling

    r = Inputs(spark, f"{data_dir}/{folder}").returns
    cols = ["ticker", "dt", "vol_60d", "sharpe_60d", "var95_252", "es95_252"]
    last = F.max("dt").over(Window.partitionBy("ticker"))
    every_row = rolling.trading_day_risk(r, ["ticker"]).withColumn("_last", last) \
        .where(F.col("dt") == F.col("_last")).select(*cols).toPandas()
    got = rolling.latest_trading_day_risk(r, ["ticker"]).select(*cols).toPandas()
    key = ["ticker"]
    got = got.sort_values(key).reset_index(drop=True)
    every_row = every_row.sort_values(key).reset_index(drop=True)
    assert list(got["ticker"]) == list(every_row["ticker"])
    assert [str(d) for d in got["dt"]] == [str(d) for d in every_row["dt"]]
    for c in cols[2:]:
        np.testing.assert_allclose(got[c].astype(float), every_row[c].astype(float), rtol=1e-9, atol=1e-15)
