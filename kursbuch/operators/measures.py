"""Reporting measures over the daily portfolio fact.

The fact has one row per portfolio and kept day.  A "selection" is the rows a
report looks at (here: all of a portfolio's rows), a "cell" is the grain a
figure is shown at (day, month, year or the whole selection).  Measures are
plain aggregates at the cell's grain or windows partitioned by portfolio;
date offsets (one year back, five days back) join on the shifted date, never
on row positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kursbuch.functions.parsing import month_key
from kursbuch.functions.stats import TRADING_DAYS, sorted_quantile
from kursbuch.operators.risk import with_drawdown
from kursbuch.operators.rolling import calendar_frame, latest_trading_day_risk, trading_day_risk

DRAWDOWN_LIMIT = -0.15
VAR_LIMIT = -0.02
DRAWDOWN_MESSAGE = "⚠︎ Drawdown > 15%"
VAR_MESSAGE = "⚠︎ 1-day VaR worse than -2%"
BANNER_SEPARATOR = "   •   "
TREND_UP, TREND_DOWN, TREND_FLAT = "▲", "▼", "•"


def portfolio_daily_fact(daily: DataFrame, portfolios: DataFrame) -> DataFrame:
    """The reporting fact: value, return, drawdown, trailing trading-day risk, target weight.

    ``daily`` is the daily backtest with ``n_members``.
    """
    rf = portfolios.select("portfolio_id", F.col("rf_annual").cast("double").alias("rf_annual"))
    d = with_drawdown(daily).join(rf, "portfolio_id", "left")
    d = d.select("portfolio_id", "dt", F.col("equity").alias("port_value"),
                 F.col("r_port").alias("port_ret"), "drawdown", "rf_annual", "n_members")
    risk = trading_day_risk(d, ["portfolio_id"], r="port_ret", rf_annual=F.col("rf_annual"))
    return risk.select(
        "portfolio_id", "dt", "port_value", "port_ret", "drawdown", "vol_60d", "sharpe_60d",
        "var95_252", "es95_252", (1.0 / F.col("n_members")).alias("weight_each"),
    )


def ytd_return(fact: DataFrame) -> DataFrame:
    """Return since the portfolio's first observation of the calendar year."""
    w = Window.partitionBy("portfolio_id", F.year("dt")).orderBy("dt")
    y0 = F.first("port_value").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return fact.select("portfolio_id", "dt", (F.try_divide(F.col("port_value"), y0) - 1).alias("ytd"))


def _cagr(value, base, years_exponent):
    return F.pow(F.try_divide(value, base), years_exponent) - 1


def trading_day_cagr(daily: DataFrame) -> DataFrame:
    """(last / first) ^ (252 / rows) - 1 and the minimum drawdown per portfolio."""
    d = with_drawdown(daily)
    return d.groupBy("portfolio_id").agg(
        F.count("*").alias("n"), F.min_by("equity", "dt").alias("first_e"),
        F.max_by("equity", "dt").alias("last_e"), F.min("drawdown").alias("max_drawdown"),
    ).select(
        "portfolio_id",
        _cagr(F.col("last_e"), F.col("first_e"), F.lit(float(TRADING_DAYS)) / F.col("n")).alias("cagr"),
        "max_drawdown",
    )


def kpi_strip(daily: DataFrame, portfolios: DataFrame) -> DataFrame:
    """One dashboard row per portfolio: YTD, CAGR, max drawdown and the latest trailing risk.

    Equal to reading the reporting fact on each portfolio's last day, but the
    trailing figures are computed for that day only (see
    ``latest_trading_day_risk``) and the YTD return from one aggregate per
    portfolio and year, so no per-row window arrays are built.
    """
    rf = portfolios.select("portfolio_id", F.col("rf_annual").cast("double").alias("rf_annual"))
    risk = latest_trading_day_risk(
        daily.join(rf, "portfolio_id", "left").select("portfolio_id", "dt", "r_port", "rf_annual"),
        ["portfolio_id"], r="r_port", rf_annual=F.col("rf_annual"))
    by_year = daily.groupBy("portfolio_id", F.year("dt").alias("y")).agg(
        (F.try_divide(F.max_by("equity", "dt"), F.min_by("equity", "dt")) - 1).alias("ytd"))
    ytd = by_year.groupBy("portfolio_id").agg(F.max_by("ytd", "y").alias("ytd"))
    return risk.join(ytd, "portfolio_id", "left").join(trading_day_cagr(daily), "portfolio_id", "left").select(
        "portfolio_id", F.col("dt").alias("as_of"), "ytd", "cagr", "max_drawdown",
        "vol_60d", "sharpe_60d", "var95_252", "es95_252",
    )


def period_measures(fact: DataFrame) -> DataFrame:
    """Monthly roll-up: peak value and mean return, drawdown and trailing risk."""
    return fact.groupBy("portfolio_id", month_key("dt").alias("m")).agg(*_period_aggregates())


def _period_aggregates() -> list:
    return [
        F.count("*").alias("n_days"),
        F.max("port_value").alias("port_value"),
        F.avg("port_ret").alias("avg_ret"),
        F.avg("drawdown").alias("avg_drawdown"),
        F.avg("vol_60d").alias("avg_vol_60d"),
        F.avg("sharpe_60d").alias("avg_sharpe_60d"),
        F.avg("var95_252").alias("avg_var95_252"),
        F.avg("es95_252").alias("avg_es95_252"),
    ]


def period_measures_by_grain(fact: DataFrame) -> DataFrame:
    """The monthly roll-up's measures at month, year and whole-history grain in one pass.

    One row per (portfolio_id, grain, period_start): grain ``month`` and
    ``year`` cells start on the first day of the month or year, the ``all``
    cell (the portfolio's whole history) has a NULL period_start.  A
    ``rollup`` expands each fact row into its three cells and aggregates
    them map-side before one shuffle; the cross-portfolio total is dropped.
    """
    cells = fact.select(
        "portfolio_id", F.trunc("dt", "year").alias("y"), month_key("dt").alias("m"),
        "port_value", "port_ret", "drawdown", "vol_60d", "sharpe_60d", "var95_252", "es95_252",
    )
    rolled = cells.rollup("portfolio_id", "y", "m").agg(F.grouping_id().alias("_level"), *_period_aggregates())
    grain = F.when(F.col("_level") == 0, "month").when(F.col("_level") == 1, "year").otherwise("all")
    return rolled.where(F.col("_level") < 7).select(
        "portfolio_id", grain.alias("grain"), F.coalesce("m", "y").alias("period_start"),
        "n_days", "port_value", "avg_ret", "avg_drawdown", "avg_vol_60d", "avg_sharpe_60d",
        "avg_var95_252", "avg_es95_252",
    )


def _monthly_cells(fact: DataFrame) -> DataFrame:
    """Per (portfolio, month): last date, last value, peak value; plus the selection start."""
    cells = fact.groupBy("portfolio_id", month_key("dt").alias("m")).agg(
        F.max("dt").alias("as_of"),
        F.max_by("port_value", "dt").alias("last_value"),
        F.max("port_value").alias("peak_value"),
        F.min("dt").alias("first_dt"),
        F.min_by("port_value", "dt").alias("first_value"),
    )
    w = Window.partitionBy("portfolio_id").orderBy("m").rowsBetween(Window.unboundedPreceding,
                                                                     Window.unboundedFollowing)
    return cells.withColumn("d0", F.first("first_dt").over(w)).withColumn(
        "v0", F.first("first_value").over(w))


def selection_anchors(fact: DataFrame) -> DataFrame:
    """Selection start date and value, and each month's as-of date."""
    return _monthly_cells(fact).select("portfolio_id", "m", "d0", "v0", "as_of")


def selected_return(fact: DataFrame) -> DataFrame:
    """Return from the selection start to each month's peak and to its last value."""
    c = _monthly_cells(fact)
    base = F.when(F.col("v0") != 0, F.col("v0"))
    return c.select(
        "portfolio_id", "m",
        ((F.col("peak_value") - base) / base).alias("return_peak"),
        ((F.col("last_value") - base) / base).alias("return_last"),
    )


def calendar_cagr(fact: DataFrame) -> DataFrame:
    """Calendar-day CAGR over the whole selection, to the peak and to the last value."""
    s = fact.groupBy("portfolio_id").agg(
        F.min("dt").alias("d0"), F.max("dt").alias("d1"),
        F.min_by("port_value", "dt").alias("v0"), F.max_by("port_value", "dt").alias("v1"),
        F.max("port_value").alias("peak"),
    )
    days = F.datediff("d1", "d0")
    ok = (days > 0) & F.col("v0").isNotNull() & (F.col("v0") != 0)
    expo = F.lit(365.0) / days
    return s.select(
        "portfolio_id", "d0", "d1", days.alias("days"),
        F.when(ok, _cagr(F.col("v1"), F.col("v0"), expo)).alias("cagr_last"),
        F.when(ok, _cagr(F.col("peak"), F.col("v0"), expo)).alias("cagr_peak"),
    )


def value_at_offset(fact: DataFrame, value: str, shifted, name: str) -> DataFrame:
    """The value of the same portfolio on the shifted date, NULL when that date has no row."""
    past = fact.select("portfolio_id", F.col("dt").alias("_d_past"), F.col(value).alias(name))
    cur = fact.withColumn("_d_past", shifted)
    return cur.join(past, ["portfolio_id", "_d_past"], "left").drop("_d_past")


def yoy_return(fact: DataFrame) -> DataFrame:
    """Change against the value on exactly the same date a year earlier."""
    j = value_at_offset(fact, "port_value", F.add_months(F.col("dt"), -12), "v_ly")
    return j.select("portfolio_id", "dt", (F.try_divide(F.col("port_value"), F.col("v_ly")) - 1).alias("yoy"))


def sharpe_trend(fact: DataFrame, days: int = 5, band: float = 0.05) -> DataFrame:
    """Arrow for the move of the 60-day Sharpe ratio against ``days`` calendar days earlier."""
    j = value_at_offset(fact, "sharpe_60d", F.date_sub(F.col("dt"), days), "prev")
    now, prev = F.col("sharpe_60d"), F.col("prev")
    trend = (F.when(now.isNull() | prev.isNull(), TREND_FLAT)
             .when(now > prev + band, TREND_UP)
             .when(now < prev - band, TREND_DOWN)
             .otherwise(TREND_FLAT))
    return j.select("portfolio_id", "dt", trend.alias("trend"))


def risk_alerts(daily: DataFrame, n: int = 252, p: float = 0.05) -> DataFrame:
    """Drawdown and VaR flags with a banner of the messages of the true alerts.

    The VaR is taken over the n calendar days ending on each portfolio's last
    day only, so only that tail is collected, in the same pass as the drawdown.
    """
    last = F.max("dt").over(Window.partitionBy("portfolio_id"))
    d = with_drawdown(daily).withColumn("_last", last)
    in_tail = F.col("dt") >= F.date_sub(F.col("_last"), n - 1)
    per = d.groupBy("portfolio_id").agg(
        F.min("drawdown").alias("max_drawdown"),
        F.sort_array(F.collect_list(F.when(in_tail, F.col("r_port")))).alias("_tail"),
    ).withColumn("latest_var", sorted_quantile(F.col("_tail"), p))
    dd = F.coalesce(F.col("max_drawdown") < DRAWDOWN_LIMIT, F.lit(False))
    va = F.coalesce(F.col("latest_var") < VAR_LIMIT, F.lit(False))
    banner = F.concat_ws(BANNER_SEPARATOR, F.when(dd, F.lit(DRAWDOWN_MESSAGE)), F.when(va, F.lit(VAR_MESSAGE)))
    return per.select("portfolio_id", "max_drawdown", "latest_var", dd.alias("dd_alert"),
                      va.alias("var_alert"), banner.alias("banner"))


# Trailing spans and their length in months (None: the whole history).
TRAILING_SPANS = (("1M", 1), ("3M", 3), ("1Y", 12), ("ALL", None))


def trailing_period_returns(daily: DataFrame) -> DataFrame:
    """Compounded return over the last 1, 3 and 12 months and the whole history."""
    last = F.max("dt").over(Window.partitionBy("portfolio_id"))
    d = daily.withColumn("_last", last)
    aggs = []
    for label, months in TRAILING_SPANS:
        inside = F.lit(True) if months is None else F.col("dt") >= F.add_months(F.col("_last"), -months)
        aggs.append(F.struct(
            F.lit(label).alias("span"),
            F.count(F.when(inside, 1)).alias("n_days"),
            (F.coalesce(F.product(F.when(inside, 1 + F.col("r_port"))), F.lit(1.0)) - 1).alias("span_return"),
        ).alias(label))
    per = d.groupBy("portfolio_id").agg(*aggs)
    return per.select("portfolio_id", F.inline(F.array(*[F.col(s) for s, _ in TRAILING_SPANS])))


def portfolio_with_macro(fact: DataFrame, portfolios: DataFrame, rate_days: DataFrame) -> DataFrame:
    """Each fact row with the policy rate in force for its portfolio's area on that day."""
    areas = portfolios.select("portfolio_id", "rate_area")
    f = fact.select("portfolio_id", "dt", "port_value", "port_ret").join(areas, "portfolio_id", "left")
    r = rate_days.select(F.col("area").alias("rate_area"), "dt", F.col("rate_pct").alias("policy_rate_pct"))
    return f.join(r, ["rate_area", "dt"], "left").select(
        "portfolio_id", "dt", "port_value", "port_ret", "rate_area", "policy_rate_pct"
    )


def _fact_ctes_sql() -> str:
    from kursbuch.operators.backtest import BACKTEST_CTES_SQL
    from kursbuch.operators.rolling import _trading_day_risk_sql

    base = """(SELECT d.portfolio_id, d.dt, d.equity AS port_value, d.r_port AS port_ret,
        d.equity / max(d.equity) OVER (PARTITION BY d.portfolio_id ORDER BY d.dt ROWS UNBOUNDED PRECEDING) - 1
          AS drawdown, CAST(p.rf_annual AS DOUBLE) AS rf_annual
      FROM daily d LEFT JOIN portfolios p USING (portfolio_id))"""
    risk = _trading_day_risk_sql("portfolio_id", "port_ret", "rf_annual", base,
                                 extra="port_value, port_ret, drawdown, rf_annual,")
    return f"""{BACKTEST_CTES_SQL},
fact AS (
  SELECT f.portfolio_id, f.dt, f.port_value, f.port_ret, f.drawdown, f.vol_60d, f.sharpe_60d,
         f.var95_252, f.es95_252, 1.0 / nm.n AS weight_each
  FROM ({risk}) f LEFT JOIN nm USING (portfolio_id))"""


FACT_CTES_SQL = _fact_ctes_sql()

# Reference SQL (DuckDB) for the daily reporting fact.
PORTFOLIO_DAILY_FACT_SQL = f"WITH {FACT_CTES_SQL} SELECT * FROM fact"

# Reference SQL (DuckDB) for the monthly roll-up of the fact.
PERIOD_MEASURES_SQL = f"""WITH {FACT_CTES_SQL}
SELECT portfolio_id, CAST(date_trunc('month', dt) AS DATE) AS m, count(*) AS n_days,
       max(port_value) AS port_value, avg(port_ret) AS avg_ret, avg(drawdown) AS avg_drawdown,
       avg(vol_60d) AS avg_vol_60d, avg(sharpe_60d) AS avg_sharpe_60d,
       avg(var95_252) AS avg_var95_252, avg(es95_252) AS avg_es95_252
FROM fact GROUP BY 1, 2"""

_PERIOD_COLUMNS_SQL = """count(*) AS n_days, max(port_value) AS port_value, avg(port_ret) AS avg_ret,
       avg(drawdown) AS avg_drawdown, avg(vol_60d) AS avg_vol_60d, avg(sharpe_60d) AS avg_sharpe_60d,
       avg(var95_252) AS avg_var95_252, avg(es95_252) AS avg_es95_252"""

# Reference SQL (DuckDB) for the period measures at month, year and whole-history grain.
PERIOD_MEASURES_BY_GRAIN_SQL = f"""WITH {FACT_CTES_SQL}
SELECT portfolio_id, 'month' AS grain, CAST(date_trunc('month', dt) AS DATE) AS period_start, {_PERIOD_COLUMNS_SQL}
FROM fact GROUP BY 1, 2, 3
UNION ALL
SELECT portfolio_id, 'year', CAST(date_trunc('year', dt) AS DATE), {_PERIOD_COLUMNS_SQL}
FROM fact GROUP BY 1, 2, 3
UNION ALL
SELECT portfolio_id, 'all', CAST(NULL AS DATE), {_PERIOD_COLUMNS_SQL}
FROM fact GROUP BY 1, 2, 3"""

_CELLS_SQL = """cells AS (
  SELECT portfolio_id, CAST(date_trunc('month', dt) AS DATE) AS m, max(dt) AS as_of,
         arg_max(port_value, dt) AS last_value, max(port_value) AS peak_value FROM fact GROUP BY 1, 2),
anchor AS (SELECT portfolio_id, min(dt) AS d0, arg_min(port_value, dt) AS v0 FROM fact GROUP BY 1)"""

# Reference SQL (DuckDB) for the selection anchors per portfolio and month.
SELECTION_ANCHORS_SQL = f"""WITH {FACT_CTES_SQL}, {_CELLS_SQL}
SELECT c.portfolio_id, c.m, a.d0, a.v0, c.as_of FROM cells c JOIN anchor a USING (portfolio_id)"""

# Reference SQL (DuckDB) for the return from the selection start to each month.
SELECTED_RETURN_SQL = f"""WITH {FACT_CTES_SQL}, {_CELLS_SQL}
SELECT c.portfolio_id, c.m, (c.peak_value - a.v0) / nullif(a.v0, 0) AS return_peak,
       (c.last_value - a.v0) / nullif(a.v0, 0) AS return_last
FROM cells c JOIN anchor a USING (portfolio_id)"""

# Reference SQL (DuckDB) for the year-to-date return.
YTD_RETURN_SQL = f"""WITH {FACT_CTES_SQL}
SELECT portfolio_id, dt, port_value / nullif(first_value(port_value) OVER (
         PARTITION BY portfolio_id, year(dt) ORDER BY dt ROWS UNBOUNDED PRECEDING), 0) - 1 AS ytd
FROM fact"""

# Reference SQL (DuckDB) for the calendar-day CAGR over the selection.
CALENDAR_CAGR_SQL = f"""WITH {FACT_CTES_SQL},
s AS (SELECT portfolio_id, min(dt) AS d0, max(dt) AS d1, arg_min(port_value, dt) AS v0,
             arg_max(port_value, dt) AS v1, max(port_value) AS peak FROM fact GROUP BY 1)
SELECT portfolio_id, d0, d1, CAST(d1 - d0 AS INTEGER) AS days,
       CASE WHEN d1 - d0 > 0 AND v0 <> 0 THEN pow(v1 / v0, 365.0 / (d1 - d0)) - 1 END AS cagr_last,
       CASE WHEN d1 - d0 > 0 AND v0 <> 0 THEN pow(peak / v0, 365.0 / (d1 - d0)) - 1 END AS cagr_peak
FROM s"""

# Reference SQL (DuckDB) for the year-over-year change.
YOY_RETURN_SQL = f"""WITH {FACT_CTES_SQL}
SELECT f.portfolio_id, f.dt, f.port_value / nullif(l.port_value, 0) - 1 AS yoy
FROM fact f LEFT JOIN fact l ON l.portfolio_id = f.portfolio_id
  AND l.dt = CAST(f.dt - INTERVAL 1 YEAR AS DATE)"""

# Reference SQL (DuckDB) for the 60-day Sharpe trend arrow.
SHARPE_TREND_SQL = f"""WITH {FACT_CTES_SQL}
SELECT f.portfolio_id, f.dt,
       CASE WHEN f.sharpe_60d IS NULL OR p.sharpe_60d IS NULL THEN '{TREND_FLAT}'
            WHEN f.sharpe_60d > p.sharpe_60d + 0.05 THEN '{TREND_UP}'
            WHEN f.sharpe_60d < p.sharpe_60d - 0.05 THEN '{TREND_DOWN}' ELSE '{TREND_FLAT}' END AS trend
FROM fact f LEFT JOIN fact p ON p.portfolio_id = f.portfolio_id AND p.dt = f.dt - 5"""

# Reference SQL (DuckDB) for the KPI strip.
KPI_STRIP_SQL = f"""WITH {FACT_CTES_SQL},
y AS (SELECT portfolio_id, dt, port_value / nullif(first_value(port_value) OVER (
        PARTITION BY portfolio_id, year(dt) ORDER BY dt ROWS UNBOUNDED PRECEDING), 0) - 1 AS ytd FROM fact),
last AS (SELECT f.* , y.ytd FROM fact f JOIN y USING (portfolio_id, dt)
         QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY dt DESC) = 1),
g AS (SELECT portfolio_id, pow(arg_max(port_value, dt) / nullif(arg_min(port_value, dt), 0), 252.0 / count(*)) - 1
             AS cagr, min(drawdown) AS max_drawdown FROM fact GROUP BY 1)
SELECT l.portfolio_id, l.dt AS as_of, l.ytd, g.cagr, g.max_drawdown, l.vol_60d, l.sharpe_60d,
       l.var95_252, l.es95_252
FROM last l JOIN g USING (portfolio_id)"""

# Reference SQL (DuckDB) for the drawdown and VaR alerts.
RISK_ALERTS_SQL = f"""WITH {FACT_CTES_SQL},
l AS (SELECT portfolio_id, max(dt) AS last_dt, min(drawdown) AS max_drawdown FROM fact GROUP BY 1),
v AS (SELECT f.portfolio_id, quantile_cont(f.port_ret, 0.05) AS latest_var FROM fact f JOIN l USING (portfolio_id)
      WHERE f.dt >= l.last_dt - 251 GROUP BY 1)
SELECT portfolio_id, max_drawdown, latest_var, coalesce(max_drawdown < -0.15, false) AS dd_alert,
       coalesce(latest_var < -0.02, false) AS var_alert,
       concat_ws('{BANNER_SEPARATOR}', CASE WHEN max_drawdown < -0.15 THEN '{DRAWDOWN_MESSAGE}' END,
                 CASE WHEN latest_var < -0.02 THEN '{VAR_MESSAGE}' END) AS banner
FROM l JOIN v USING (portfolio_id)"""

# Reference SQL (DuckDB) for the trailing-span returns.
TRAILING_PERIOD_RETURNS_SQL = f"""WITH {FACT_CTES_SQL},
l AS (SELECT portfolio_id, max(dt) AS last_dt FROM daily GROUP BY 1),
spans(span, k) AS (VALUES ('1M', 1), ('3M', 3), ('1Y', 12), ('ALL', NULL))
SELECT d.portfolio_id, s.span, count(*) AS n_days, product(1 + d.r_port) - 1 AS span_return
FROM daily d JOIN l USING (portfolio_id), spans s
WHERE s.k IS NULL OR d.dt >= CAST(l.last_dt - to_months(s.k) AS DATE)
GROUP BY 1, 2"""

# Reference SQL (DuckDB) for the prevailing policy rate on each fact day.
def _portfolio_with_macro_sql() -> str:
    from kursbuch.operators.rates import RATE_DAILY_SQL

    return f"""WITH {FACT_CTES_SQL}, rd AS ({RATE_DAILY_SQL})
SELECT f.portfolio_id, f.dt, f.port_value, f.port_ret, p.rate_area, rd.rate_pct AS policy_rate_pct
FROM fact f LEFT JOIN portfolios p USING (portfolio_id)
LEFT JOIN rd ON rd.area = p.rate_area AND rd.dt = f.dt"""


PORTFOLIO_WITH_MACRO_SQL = _portfolio_with_macro_sql()
