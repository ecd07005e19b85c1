"""The equal-weight backtest on a worked example, its edge cases and its laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kursbuch.operators import backtest as bt
from kursbuch.operators import prices as px
from kursbuch.operators import risk

from .frames import holdings, portfolios, quotes

# Two made-up tickers: A rises 10% twice with a drop, B falls 10% then recovers.
WORKED = [
    ("A", "2024-01-29", 100.0), ("B", "2024-01-29", 100.0),
    ("A", "2024-01-30", 110.0), ("B", "2024-01-30", 100.0),
    ("A", "2024-01-31", 121.0), ("B", "2024-01-31", 90.0),
    ("A", "2024-02-01", 108.9), ("B", "2024-02-01", 90.0),
    ("A", "2024-02-02", 114.345), ("B", "2024-02-02", 99.0),
]


def run(spark, rows, members, params):
    q = quotes(spark, rows)
    b = bt.Backtest(px.daily_returns(px.clean_daily_prices(q)), holdings(spark, members),
                    portfolios(spark, params))
    return b


def test_worked_example(spark):
    b = run(spark, WORKED, [(1, "A"), (1, "b ")], [(1, 1000.0, 10.0, 0.02, None, None)])
    daily = {r.dt.isoformat(): r for r in b.daily.collect()}
    assert sorted(daily) == ["2024-01-30", "2024-01-31", "2024-02-01", "2024-02-02"]
    assert daily["2024-01-30"].equity == pytest.approx(1050.0)
    assert daily["2024-01-31"].r_port == pytest.approx(0.0, abs=1e-12)
    assert daily["2024-02-01"].cost_applied == pytest.approx(0.000146919, abs=1e-9)
    assert daily["2024-02-01"].r_port == pytest.approx(-0.050146919, abs=1e-9)
    assert daily["2024-02-02"].equity == pytest.approx(1072.146665, abs=1e-6)
    s = risk.portfolio_summary(b.daily, b.turnover, portfolios(spark, [(1, 1000.0, 10.0, 0.02, None, None)])) \
        .collect()[0]
    expected = dict(final_equity=1072.146665, total_return=0.021092062, cagr=2.724677614,
                    ann_vol=0.880950214, ann_sharpe=5.330317198, max_drawdown=-0.050146919,
                    var_norm=0.072567302, var_hist=0.042624882, es_hist=0.050146919,
                    avg_turnover=0.146919431)
    for k, v in expected.items():
        assert getattr(s, k) == pytest.approx(v, abs=1e-6 if k == "final_equity" else 1e-9), k


def test_turnover_counts_both_sides_and_first_month_is_free(spark):
    b = run(spark, WORKED, [(1, "A"), (1, "B")], [(1, 1000.0, 10.0, 0.02, None, None)])
    t = {r.m.isoformat(): (r.month_index, r.turnover) for r in b.turnover.collect()}
    assert t["2024-01-01"] == (1, 0.0)
    assert t["2024-02-01"][0] == 2
    assert t["2024-02-01"][1] == pytest.approx(0.31 / 2.11)


def test_missing_cost_means_ten_basis_points(spark):
    b = run(spark, WORKED, [(1, "A"), (1, "B")], [(1, 1000.0, None, 0.02, None, None)])
    costs = [r.cost_applied for r in b.daily.collect() if r.cost_applied]
    assert costs == [pytest.approx(10 / 10000 * 0.31 / 2.11)]


def test_incomplete_days_are_dropped_and_n_counts_members_with_data(spark):
    rows = [r for r in WORKED if not (r[0] == "B" and r[1] == "2024-01-31")]
    b = run(spark, rows, [(1, "A"), (1, "B"), (1, "NOPE")], [(1, 1000.0, 10.0, 0.02, None, None)])
    days = sorted(r.dt.isoformat() for r in b.daily.collect())
    # B's return on 2024-02-01 bridges the gap, 2024-01-31 has only A.
    assert days == ["2024-01-30", "2024-02-01", "2024-02-02"]
    assert {r.n_members for r in b.kept.collect()} == {2}


def test_date_bounds_cut_after_returns(spark):
    b = run(spark, WORKED, [(1, "A"), (1, "B")],
            [(1, 1000.0, 10.0, 0.02, dt.date(2024, 1, 31), dt.date(2024, 2, 1))])
    d = {r.dt.isoformat(): r for r in b.daily.collect()}
    assert sorted(d) == ["2024-01-31", "2024-02-01"]
    # the first selected day keeps its return from the day before the bound
    assert d["2024-01-31"].r_port == pytest.approx(0.0, abs=1e-12)


def test_empty_selection_and_no_common_day_give_no_rows(spark):
    b = run(spark, WORKED, [(1, "A"), (1, "B")], [(1, 1000.0, 10.0, 0.02, dt.date(2030, 1, 1), None)])
    assert b.daily.count() == 0
    disjoint = [("A", "2024-01-29", 1.0), ("A", "2024-01-30", 2.0), ("B", "2024-02-05", 1.0),
                ("B", "2024-02-06", 2.0)]
    b = run(spark, disjoint, [(1, "A"), (1, "B")], [(1, 1000.0, 10.0, 0.02, None, None)])
    assert b.daily.count() == 0


def test_zero_price_gives_no_return_and_single_return_summary(spark):
    rows = [("A", "2024-01-29", 0.0), ("A", "2024-01-30", 5.0), ("A", "2024-01-31", 6.0)]
    r = px.daily_returns(px.clean_daily_prices(quotes(spark, rows))).collect()
    assert [(x.dt.isoformat(), x.r) for x in r] == [("2024-01-31", pytest.approx(0.2))]
    b = run(spark, rows, [(1, "A")], [(1, 1000.0, 10.0, 0.02, None, None)])
    s = risk.portfolio_summary(b.daily, b.turnover, portfolios(spark, [(1, 1000.0, 10.0, 0.02, None, None)]))
    s = s.collect()[0]
    assert s.ann_vol is None and s.var_norm is None and s.ann_sharpe is None
    assert s.avg_turnover == 0.0 and s.total_return == 0.0


def test_constant_prices_have_no_sharpe(spark):
    rows = [(t, d, 50.0) for t in "AB" for d in ("2024-03-01", "2024-03-04", "2024-03-05")]
    b = run(spark, rows, [(1, "A"), (1, "B")], [(1, 1000.0, 10.0, 0.02, None, None)])
    s = risk.portfolio_summary(b.daily, b.turnover, portfolios(spark, [(1, 1000.0, 10.0, 0.02, None, None)]))
    s = s.collect()[0]
    assert s.ann_vol == 0.0 and s.ann_sharpe is None and s.max_drawdown == 0.0


def test_laws_on_the_feed(spark, data_dir):
    from kursbuch.plans.inputs import Inputs

    i = Inputs(spark, f"{data_dir}/odd")
    b = i.backtest
    t = b.turnover.agg(F.min("turnover"), F.max("turnover")).first()
    assert 0.0 <= t[0] and t[1] <= 2.0
    assert b.daily.transform(risk.with_drawdown).agg(F.max("drawdown")).first()[0] <= 1e-15
    s = risk.portfolio_summary(b.daily, b.turnover, i.portfolios)
    assert s.where(F.col("es_hist") < F.col("var_hist") - 1e-15).count() == 0
    w = bt.asset_exposure(b.kept).groupBy("portfolio_id", "m").agg(F.sum("avg_weight").alias("s"))
    assert w.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_same_result_alone_as_in_a_batch(spark):
    rows = WORKED + [("C", r[1], r[2] * 2) for r in WORKED if r[0] == "A"]
    members = [(1, "A"), (1, "B"), (2, "A"), (2, "C"), (2, "B")]
    params = [(1, 1000.0, 10.0, 0.02, None, None), (2, 5000.0, 25.0, 0.01, None, None)]
    together = {(r.portfolio_id, r.dt): r.equity for r in run(spark, rows, members, params).daily.collect()}
    alone = {(r.portfolio_id, r.dt): r.equity
             for r in run(spark, rows, members[:2], params[:1]).daily.collect()}
    for k, v in alone.items():
        assert together[k] == pytest.approx(v, rel=1e-12)


def test_scaling_prices_leaves_returns_unchanged(spark):
    base = px.daily_returns(px.clean_daily_prices(quotes(spark, WORKED))).collect()
    scaled = px.daily_returns(px.clean_daily_prices(quotes(spark, [(t, d, p * 7.5) for t, d, p in WORKED])))
    s = {(r.ticker, r.dt): r.r for r in scaled.collect()}
    for r in base:
        assert s[(r.ticker, r.dt)] == pytest.approx(r.r, rel=1e-12, abs=1e-15)


def test_pivot_fails_on_repeated_date_and_ticker(spark):
    long = spark.createDataFrame([(1, "A", dt.date(2024, 1, 2), 0.1), (1, "A", dt.date(2024, 1, 2), 0.2)],
                                 "portfolio_id bigint, ticker string, dt date, r double")
    with pytest.raises(Exception, match="repeated date and ticker"):
        bt.pivot_returns(long).collect()


def test_a_very_large_basket_is_dealt_out_by_month(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=d) for d in range(0, 360, 5)]
    returns = spark.createDataFrame([(f"T{t}", d, 0.01) for t in range(60) for d in days if t or d.day != 1],
                                    "ticker string, dt date, r double")
    months = bt.complete_months(bt.member_months(returns, bt.basket_members(holdings(spark, [(1, f"t{t} ") for t in range(60)])),
                                                 bt.portfolio_parameters(portfolios(spark, [(1, 1000.0, 0.0, 0.02, None, None)]))))
    assert {(r.n_members, len(r.days)) for r in months.where("m = '2024-01-01'").collect()} == {(60, 6)}
    daily = bt.backtest_from_months(months)
    assert daily.count() == sum(d.day != 1 for d in days)
    assert daily.agg(F.max("equity")).first()[0] == pytest.approx(1000 * 1.01 ** daily.count())
