"""Trailing-window risk measures.

Two kinds of frame exist:

- calendar-day frames, ``dt - (n - 1)`` days through ``dt`` over the observed
  rows only (a range frame on the day number), with no minimum length;
- trading-day frames, the last ``n`` rows, NULL until the frame is full.

Every window is partitioned by the series key, so a frame never crosses a
series and the work spreads over series.  Quantile and shortfall read one
sorted frame that moves along the series: each step adds a return and drops
those that leave, so no frame is collected or sorted anew.  A series has at
most one row per calendar day, which bounds what a task holds.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kursbuch.functions.stats import TRADING_DAYS, mean_at_or_below, sorted_quantile

SQRT_DAYS = TRADING_DAYS ** 0.5


def calendar_frame(by: Sequence[str], n: int, order: str = "dt"):
    """Rows of the same series dated ``order - (n - 1)`` days through ``order``."""
    return Window.partitionBy(*by).orderBy(F.unix_date(F.col(order))).rangeBetween(-(n - 1), 0)


def row_frame(by: Sequence[str], n: int, order: str = "dt"):
    """The last ``n`` rows of the series up to the current one."""
    return Window.partitionBy(*by).orderBy(order).rowsBetween(-(n - 1), 0)


def rolling_volatility(returns: DataFrame, by: Sequence[str] = ("ticker",), n: int = 60,
                       r: str = "r") -> DataFrame:
    """Population sd of returns over n calendar days, annualized (one row gives 0)."""
    w = calendar_frame(by, n)
    return returns.select(*by, "dt", (F.stddev_pop(r).over(w) * SQRT_DAYS).alias(f"vol_{n}d"))


def rolling_mean(returns: DataFrame, by: Sequence[str] = ("ticker",), n: int = 60,
                 r: str = "r") -> DataFrame:
    """Mean return over n calendar days."""
    w = calendar_frame(by, n)
    return returns.select(*by, "dt", F.avg(r).over(w).alias(f"mean_{n}d"))


def sliding_tails(places: list[int], values: list[float | None], n: int, p: float) -> list[tuple]:
    """For each row, the number k, the p-quantile and the mean at or below it of the values at its last n places.

    Places ascend; missing values don't count. The quantile interpolates linearly at p * (k - 1).
    """
    frame: list[float] = []
    tails, first = [], 0
    for place, value in zip(places, values):
        while places[first] <= place - n:
            if values[first] is not None:
                del frame[bisect_left(frame, values[first])]
            first += 1
        if value is not None:
            insort(frame, value)
        if not frame:
            tails.append((0, None, None))
            continue
        at = p * (len(frame) - 1)
        low = frame[math.floor(at)]
        q = low + (frame[math.ceil(at)] - low) * (at - math.floor(at))
        worst = frame[:bisect_right(frame, q)]
        tails.append((len(frame), q, sum(worst) / len(worst)))
    return tails


def with_tails(rows: DataFrame, by: Sequence[str], n: int, p: float, r: str, calendar_days: bool) -> DataFrame:
    """Adds _k, _q and _es of ``sliding_tails`` over the last n calendar days or the last n rows."""
    def add(series: pa.Table) -> pa.Table:
        series = series.sort_by("dt")
        places = series.column("dt").cast(pa.int32()).to_pylist() if calendar_days else list(range(len(series)))
        tails = zip(*sliding_tails(places, series.column(r).to_pylist(), n, p))
        for name, kind, values in zip(("_k", "_q", "_es"), (pa.int64(), pa.float64(), pa.float64()), tails):
            series = series.append_column(name, pa.array(values, kind))
        return series

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.groupBy(*by).applyInArrow(add, f"{types}, _k bigint, _q double, _es double")


def rolling_var(returns: DataFrame, by: Sequence[str] = ("ticker",), n: int = 252,
                p: float = 0.05, r: str = "r") -> DataFrame:
    """Historical one-day VaR as a (negative) return over n calendar days."""
    t = with_tails(returns.select(*by, "dt", r), by, n, p, r, calendar_days=True)
    return t.select(*by, "dt", F.col("_k").alias("k"), F.col("_q").alias(f"var_{n}d"))


def rolling_es(returns: DataFrame, by: Sequence[str] = ("ticker",), n: int = 252,
               p: float = 0.05, r: str = "r") -> DataFrame:
    """Mean return at or below the frame's own p-quantile, over n calendar days."""
    t = with_tails(returns.select(*by, "dt", r), by, n, p, r, calendar_days=True)
    return t.select(*by, "dt", F.col("_q").alias(f"var_{n}d"), F.col("_es").alias(f"es_{n}d"))


def trading_day_risk(returns: DataFrame, by: Sequence[str], r: str = "r",
                     rf_annual: Column | float = 0.02, vol_n: int = 60, tail_n: int = 252,
                     p: float = 0.05) -> DataFrame:
    """Trading-day vol and Sharpe (last vol_n rows) and VaR and ES (last tail_n rows).

    Adds vol_60d, sharpe_60d, var95_252, es95_252 to ``returns``; each is NULL
    until its frame is full.  The sample sd is used.  ``rf_annual`` is a
    literal or a column of the input.
    """
    rf = rf_annual if isinstance(rf_annual, Column) else F.lit(float(rf_annual))
    wv = row_frame(by, vol_n)
    full_v = F.count(r).over(wv) == vol_n
    out = returns.withColumn("_vol", F.when(full_v, F.stddev_samp(r).over(wv) * SQRT_DAYS)) \
        .withColumn("_mean", F.avg(r).over(wv))
    full = F.col("_k") == tail_n
    return with_tails(out, by, tail_n, p, r, calendar_days=False).withColumn("vol_60d", F.col("_vol")) \
        .withColumn("sharpe_60d", F.when(F.col("_vol") > 0,
                                         (F.col("_mean") * TRADING_DAYS - rf) / F.col("_vol"))) \
        .withColumn("var95_252", F.when(full, F.col("_q"))) \
        .withColumn("es95_252", F.when(full, F.col("_es"))) \
        .drop("_vol", "_mean", "_k", "_q", "_es")


def latest_trading_day_risk(returns: DataFrame, by: Sequence[str], r: str = "r",
                            rf_annual: Column | float = 0.02, vol_n: int = 60, tail_n: int = 252,
                            p: float = 0.05, order: str = "dt") -> DataFrame:
    """``trading_day_risk``'s four figures on each series' last row only.

    Returns (*by, order, vol_60d, sharpe_60d, var95_252, es95_252) with the
    same values as ``trading_day_risk`` on the last row.  Rows are numbered
    from the end of each series and only the last ``max(vol_n, tail_n)`` enter
    one aggregation per series, so one frame is sorted per series instead of
    one per row.
    """
    rf = rf_annual if isinstance(rf_annual, Column) else F.lit(float(rf_annual))
    k = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(order)))
    tail = returns.withColumn("_k", k).where(F.col("_k") <= max(vol_n, tail_n))
    in_vol = F.when(F.col("_k") <= vol_n, F.col(r))
    agg = tail.groupBy(*by).agg(
        F.max(order).alias(order),
        F.count(in_vol).alias("_n"),
        F.stddev_samp(in_vol).alias("_sd"),
        F.avg(in_vol).alias("_mean"),
        F.max(rf).alias("_rf"),
        F.sort_array(F.collect_list(F.when(F.col("_k") <= tail_n, F.col(r)))).alias("_all"),
    )
    out = agg.withColumn("_vol", F.when(F.col("_n") == vol_n, F.col("_sd") * SQRT_DAYS)) \
        .withColumn("_tail", F.when(F.size("_all") == tail_n, F.col("_all")))
    out = out.withColumn("_q", sorted_quantile(F.col("_tail"), p))
    return out.select(
        *by, order,
        F.col("_vol").alias("vol_60d"),
        F.when(F.col("_vol") > 0, (F.col("_mean") * TRADING_DAYS - F.col("_rf")) / F.col("_vol")).alias("sharpe_60d"),
        F.col("_q").alias("var95_252"),
        mean_at_or_below(F.col("_tail"), F.col("_q")).alias("es95_252"),
    )


def cumulative_log_return(returns: DataFrame, by: Sequence[str] = ("ticker",), r: str = "r") -> DataFrame:
    """exp(sum of ln(1 + r)) - 1 from the series start, skipping r <= -1."""
    w = Window.partitionBy(*by).orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    logs = F.sum(F.when(F.col(r) > -1, F.log1p(F.col(r)))).over(w)
    return returns.select(*by, "dt", F.expm1(F.coalesce(logs, F.lit(0.0))).alias("cum_return"))


def rolling_sharpe(daily: DataFrame, rate_days: DataFrame, portfolios: DataFrame,
                   n: int = 60) -> DataFrame:
    """Calendar-window Sharpe of each portfolio against its area's mean policy rate.

    ``rate_days`` is the daily policy rate (area, dt, rate_pct).  The rate's
    window mean is computed once per area and day, also for the days after the
    last rate whose window still holds one, then attached to portfolio
    days by an equi-join on (area, dt), so no portfolio window reads the rate
    table.  sharpe_raw keeps the daily-mean-over-annualized-vol scale;
    sharpe_ann = 252 * sharpe_raw.
    """
    w = calendar_frame(["portfolio_id"], n)
    stats = daily.select(
        "portfolio_id", "dt",
        F.avg("r_port").over(w).alias("mean_60d"),
        (F.stddev_pop("r_port").over(w) * SQRT_DAYS).alias("vol_60d"),
    )
    last = rate_days.groupBy("area").agg(F.max("dt").alias("last"))
    after = last.select("area", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", n))).alias("dt"),
                        F.lit(None).cast("double").alias("rate_pct"))
    area_mean = rate_days.select("area", "dt", "rate_pct").unionByName(after).select(
        "area", "dt", F.avg("rate_pct").over(calendar_frame(["area"], n)).alias("rate_mean")
    )
    areas = portfolios.select("portfolio_id", "rate_area")
    out = stats.join(areas, "portfolio_id", "left").join(
        area_mean, (F.col("rate_area") == F.col("area")) & (stats["dt"] == area_mean["dt"]), "left"
    )
    rf_d = F.col("rate_mean") / 100.0 / TRADING_DAYS
    out = out.select(stats["portfolio_id"], stats["dt"], "mean_60d", "vol_60d", rf_d.alias("rf_d"))
    raw = F.when((F.col("vol_60d") > 0) & F.col("rf_d").isNotNull(),
                 (F.col("mean_60d") - F.col("rf_d")) / F.col("vol_60d"))
    return out.withColumn("sharpe_raw", raw).withColumn("sharpe_ann", F.col("sharpe_raw") * TRADING_DAYS)


def _ticker_window_sql(select: str, window: str) -> str:
    from kursbuch.operators.prices import PRICE_CTES_SQL

    return f"WITH {PRICE_CTES_SQL} SELECT {select} FROM returns WINDOW w AS ({window})"


_DAYS_60 = "PARTITION BY ticker ORDER BY dt RANGE BETWEEN INTERVAL 59 DAYS PRECEDING AND CURRENT ROW"
_DAYS_252 = "PARTITION BY ticker ORDER BY dt RANGE BETWEEN INTERVAL 251 DAYS PRECEDING AND CURRENT ROW"

# Reference SQL (DuckDB) for the 60-calendar-day annualized volatility per ticker.
ROLLING_VOLATILITY_SQL = _ticker_window_sql("ticker, dt, stddev_pop(r) OVER w * sqrt(252) AS vol_60d", _DAYS_60)

# Reference SQL (DuckDB) for the 60-calendar-day mean return per ticker.
ROLLING_MEAN_SQL = _ticker_window_sql("ticker, dt, avg(r) OVER w AS mean_60d", _DAYS_60)

# Reference SQL (DuckDB) for the 252-calendar-day historical VaR per ticker.
ROLLING_VAR_SQL = _ticker_window_sql(
    "ticker, dt, count(*) OVER w AS k, quantile_cont(r, 0.05) OVER w AS var_252d", _DAYS_252)

# Reference SQL (DuckDB) for the 252-calendar-day expected shortfall per ticker.
ROLLING_ES_SQL = f"""SELECT ticker, dt, var_252d, list_avg(list_filter(frame, lambda x: x <= var_252d)) AS es_252d
FROM ({_ticker_window_sql("ticker, dt, quantile_cont(r, 0.05) OVER w AS var_252d, list(r) OVER w AS frame",
                          _DAYS_252)})"""

# Reference SQL (DuckDB) for the compounded log return per ticker.
CUMULATIVE_LOG_RETURN_SQL = _ticker_window_sql(
    "ticker, dt, exp(coalesce(sum(CASE WHEN r > -1 THEN ln(1 + r) END) OVER w, 0)) - 1 AS cum_return",
    "PARTITION BY ticker ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")


def _trading_day_risk_sql(key: str, r: str, rf: str, source: str, extra: str = "") -> str:
    """Trading-day vol, Sharpe, VaR and ES over ``source`` (used by the reference SQL only)."""
    return f"""
SELECT *, CASE WHEN vol_60d > 0 THEN (252 * mean_60 - {rf}) / vol_60d END AS sharpe_60d,
       list_avg(list_filter(tail, lambda x: x <= var95_252)) AS es95_252
FROM (
  SELECT {key}, dt, {extra}
         CASE WHEN count({r}) OVER w60 = 60 THEN stddev_samp({r}) OVER w60 * sqrt(252) END AS vol_60d,
         avg({r}) OVER w60 AS mean_60,
         CASE WHEN count({r}) OVER w252 = 252 THEN quantile_cont({r}, 0.05) OVER w252 END AS var95_252,
         CASE WHEN count({r}) OVER w252 = 252 THEN list({r}) OVER w252 END AS tail
  FROM {source}
  WINDOW w60 AS (PARTITION BY {key} ORDER BY dt ROWS BETWEEN 59 PRECEDING AND CURRENT ROW),
         w252 AS (PARTITION BY {key} ORDER BY dt ROWS BETWEEN 251 PRECEDING AND CURRENT ROW))
"""


def _trading_day_risk_by_ticker_sql() -> str:
    from kursbuch.operators.prices import PRICE_CTES_SQL

    inner = _trading_day_risk_sql("ticker", "r", "0.02", "returns")
    return (f"WITH {PRICE_CTES_SQL} SELECT ticker, dt, vol_60d, sharpe_60d, var95_252, es95_252 "
            f"FROM ({inner})")


# Reference SQL (DuckDB) for trailing trading-day risk per ticker.
TRADING_DAY_RISK_BY_TICKER_SQL = _trading_day_risk_by_ticker_sql()


def _rolling_sharpe_sql() -> str:
    from kursbuch.operators.backtest import BACKTEST_CTES_SQL
    from kursbuch.operators.rates import RATE_DAILY_SQL

    return f"""WITH {BACKTEST_CTES_SQL}, rd AS ({RATE_DAILY_SQL}),
st AS (SELECT portfolio_id, dt, avg(r_port) OVER w AS mean_60d, stddev_pop(r_port) OVER w * sqrt(252) AS vol_60d
       FROM daily WINDOW w AS (PARTITION BY portfolio_id ORDER BY dt
                              RANGE BETWEEN INTERVAL 59 DAYS PRECEDING AND CURRENT ROW)),
rf AS (SELECT s.portfolio_id, s.dt, avg(rd.rate_pct) / 100 / 252 AS rf_d
       FROM st s JOIN portfolios p USING (portfolio_id)
       JOIN rd ON rd.area = p.rate_area AND rd.dt BETWEEN s.dt - 59 AND s.dt GROUP BY 1, 2),
o AS (SELECT s.*, rf.rf_d, CASE WHEN s.vol_60d > 0 AND rf.rf_d IS NOT NULL
                                 THEN (s.mean_60d - rf.rf_d) / s.vol_60d END AS sharpe_raw
      FROM st s LEFT JOIN rf USING (portfolio_id, dt))
SELECT portfolio_id, dt, mean_60d, vol_60d, rf_d, sharpe_raw, 252 * sharpe_raw AS sharpe_ann FROM o"""


# Reference SQL (DuckDB) for the calendar-window Sharpe against the policy rate.
ROLLING_SHARPE_SQL = _rolling_sharpe_sql()
