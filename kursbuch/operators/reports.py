"""Reports over the daily portfolio fact and the backtest.

Each report is an aggregate or a window per portfolio.  A portfolio's fact has
at most one row per calendar day, which bounds what one window partition or
one array of returns holds, however many portfolios there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kursbuch.functions.parsing import month_key
from kursbuch.functions.stats import mean_at_or_above, sorted_quantile
from kursbuch.operators.backtest import BACKTEST_CTES_SQL, with_day_counts
from kursbuch.operators.measures import FACT_CTES_SQL
from kursbuch.operators.rates import CURVE_TENORS, STAGE_YIELDS_SQL, monthly_policy_rates, yield_curve_wide
from kursbuch.operators.risk import confidence_levels

UNDER_WATER = -1e-9
LOSS_TOLERANCE = 1e-12


def in_force(days: DataFrame, events: DataFrame, values: list[str], by: str) -> DataFrame:
    """The latest non-NULL value of each column on or before each day.

    ``days`` (by, dt) are distinct; ``events`` (by, dt, values) hold one row
    per series and date.  A series contributes one row per date at most.
    """
    asked = days.select(by, "dt", F.lit(True).alias("_asked"))
    w = Window.partitionBy(by).orderBy("dt").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = asked.unionByName(events.select(by, "dt", *values), allowMissingColumns=True)
    filled = both.select(by, "dt", "_asked", *[F.last(v, ignorenulls=True).over(w).alias(v) for v in values])
    return filled.where("_asked").drop("_asked")


def portfolio_with_curve(fact: DataFrame, portfolios: DataFrame, policy_rates: DataFrame, staged_yields: DataFrame,
                         curve: str = "CV000AAA", lag_months: int = 1) -> DataFrame:
    """The fact with the policy rate and the curve's four yields known on each day.

    A month's yields are month-end values, so they count from ``lag_months``
    after the month's first day.  A tenor's missing months take its last value.
    """
    yields = [name for _, name in CURVE_TENORS]
    f = fact.join(portfolios.select("portfolio_id", "rate_area"), "portfolio_id", "left")
    policy = monthly_policy_rates(policy_rates).select(
        F.col("area").alias("rate_area"), F.col("month_start").alias("dt"), F.col("rate_pct").alias("policy_rate_pct"))
    policy_days = in_force(f.where("rate_area IS NOT NULL").select("rate_area", "dt").distinct(), policy,
                           ["policy_rate_pct"], "rate_area")
    wide = yield_curve_wide(staged_yields.where(F.col("curve") == curve)).withColumn(
        "dt", F.add_months("month", lag_months))
    yield_days = in_force(fact.select("dt").distinct().withColumn("curve", F.lit(curve)), wide, yields, "curve")
    return f.join(policy_days, ["rate_area", "dt"], "left").join(yield_days.drop("curve"), "dt", "left").select(
        *fact.columns, "rate_area", "policy_rate_pct", *yields)


def historical_risk_grid(daily: DataFrame, levels: DataFrame) -> DataFrame:
    """Historical one-day VaR and expected shortfall of every portfolio at every confidence level.

    A level outside (0, 1) fails the job.
    """
    losses = daily.groupBy("portfolio_id").agg(F.sort_array(F.collect_list(-F.col("r_port"))).alias("losses"))
    with_var = losses.withColumn("all", F.lit(1)).join(confidence_levels(levels), "all").withColumn(
        "cells", F.transform("levels", lambda lv: F.struct(
            lv.level_id.alias("level_id"), lv.alpha.alias("alpha"),
            sorted_quantile(F.col("losses"), lv.alpha).alias("var_hist"))))
    return with_var.select("portfolio_id", F.inline(F.transform("cells", lambda c: F.struct(
        c.level_id.alias("level_id"), c.alpha.alias("alpha"), c.var_hist.alias("var_hist"),
        mean_at_or_above(F.col("losses"), c.var_hist - LOSS_TOLERANCE).alias("es_hist")))))


def date_range_report(fact: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Return and calendar growth between each portfolio's own start and end date.

    A missing bound is the portfolio's first or last day.  A start date without
    a value, such as a weekend, leaves the figures NULL.
    """
    f = fact.join(portfolios.select("portfolio_id", "start_date", "end_date"), "portfolio_id")
    s = f.groupBy("portfolio_id", "start_date", "end_date").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.min_by("port_value", "dt").alias("first_value"),
        F.max(F.when(F.col("dt") == F.col("start_date"), F.col("port_value"))).alias("start_value"),
        F.max_by("port_value", "dt").alias("v_last"), F.max("port_value").alias("v_peak"),
    ).select(
        "portfolio_id", F.coalesce("start_date", "first_dt").alias("d0"), F.coalesce("end_date", "last_dt").alias("d1"),
        F.when(F.col("start_date").isNull(), F.col("first_value")).otherwise(F.col("start_value")).alias("v0"),
        "v_last", "v_peak")
    days = F.datediff("d1", "d0")

    def growth(value: str):
        ratio = F.try_divide(F.col(value), F.col("v0"))
        return F.when((days > 0) & (ratio >= 0), F.pow(ratio, F.lit(365.0) / days) - 1)

    return s.select(
        "portfolio_id", "d0", "d1", "v0", "v_last", "v_peak",
        F.try_divide(F.col("v_last") - F.col("v0"), F.col("v0")).alias("return_last"),
        F.try_divide(F.col("v_peak") - F.col("v0"), F.col("v0")).alias("return_peak"),
        growth("v_last").alias("cagr_last"), growth("v_peak").alias("cagr_peak"))


def drawdown_episodes(fact: DataFrame) -> DataFrame:
    """Every unbroken run of days below an earlier peak, from peak through trough to recovery."""
    w = Window.partitionBy("portfolio_id").orderBy("dt")
    under = F.coalesce(F.col("drawdown") < UNDER_WATER, F.lit(False))
    days = fact.select("portfolio_id", "dt", "drawdown", under.alias("under")).withColumns({
        "before": F.lag("dt").over(w), "after": F.lead("dt").over(w),
        "begins": (F.col("under") & ~F.lag("under", 1, False).over(w)).cast("int")})
    days = days.withColumn("episode_no", F.sum("begins").over(w).cast("int")).where("under")
    return days.groupBy("portfolio_id", "episode_no").agg(
        F.min_by("before", "dt").alias("peak_dt"),
        F.min(F.struct("drawdown", "dt")).getField("dt").alias("trough_dt"),
        F.max_by("after", "dt").alias("recovery_dt"),
        F.min("drawdown").alias("depth"),
        F.count("*").alias("n_days"))


def returns_by_calendar_period(fact: DataFrame) -> DataFrame:
    """Return, closing value and worst drawdown per quarter and per ISO week."""
    iso_week = F.extract(F.lit("YEAROFWEEK"), "dt").cast("int") * 100 + F.weekofyear("dt")
    cells = fact.select("portfolio_id", "dt", "port_value", "port_ret", "drawdown", F.inline(F.array(
        F.struct(F.lit("quarter").alias("grain"), (F.year("dt") * 10 + F.quarter("dt")).alias("period")),
        F.struct(F.lit("iso_week").alias("grain"), iso_week.alias("period")))))
    return cells.groupBy("portfolio_id", "grain", "period").agg(
        F.count("*").alias("n_days"), F.max("dt").alias("last_dt"), F.max_by("port_value", "dt").alias("port_value"),
        (F.product(1 + F.col("port_ret")) - 1).alias("period_return"), F.min("drawdown").alias("worst_drawdown"))


def var_backtest(fact: DataFrame) -> DataFrame:
    """How often and how badly a day's return fell below the value at risk of the day before."""
    w = Window.partitionBy("portfolio_id").orderBy("dt")
    f = fact.select("portfolio_id", "dt", "port_ret", F.lag("var95_252").over(w).alias("forecast"))
    f = f.withColumn("breach", F.coalesce(F.col("port_ret") < F.col("forecast"), F.lit(False)))
    # Breaches on consecutive rows share the number of quiet rows before them.
    f = f.withColumn("quiet", F.count(F.when(~F.col("breach"), 1)).over(w))
    runs = f.groupBy("portfolio_id", "quiet").agg(
        F.count("forecast").alias("n_tested"), F.count(F.when(F.col("breach"), 1)).alias("n_breaches"),
        F.min(F.when(F.col("breach"), F.col("port_ret") - F.col("forecast"))).alias("worst_excess"),
        F.max(F.when(F.col("breach"), F.col("dt"))).alias("last_breach"))
    return runs.groupBy("portfolio_id").agg(
        F.sum("n_tested").alias("n_tested"), F.sum("n_breaches").alias("n_breaches"),
        F.try_divide(F.sum("n_breaches"), F.sum("n_tested")).alias("breach_rate"),
        F.min("worst_excess").alias("worst_excess"), F.max("last_breach").alias("last_breach"),
        F.max("n_breaches").alias("max_run"))


def lost_basket_days(months: DataFrame) -> DataFrame:
    """Per member of the requested member months, the days its missing return cost the portfolio, alone or with others.

    Missing days are counted as the portfolio's days less the member's own, so
    no row is made for a day without a return.
    """
    same_day = Window.partitionBy("portfolio_id", "dt")
    rows = with_day_counts(months).withColumn("first_of_day", F.col("ticker") == F.min("ticker").over(same_day))
    full, one_short = F.col("n_day") == F.col("n_members"), F.col("n_day") == F.col("n_members") - 1
    first = F.col("first_of_day")
    per = rows.groupBy("portfolio_id", "ticker").agg(
        F.count("*").alias("own"), F.count(F.when(one_short, 1)).alias("own_short"),
        F.count(F.when(first, 1)).alias("days"), F.count(F.when(first & full, 1)).alias("kept"),
        F.count(F.when(first & one_short, 1)).alias("short"))
    basket = Window.partitionBy("portfolio_id")
    return per.select(
        "portfolio_id", "ticker", F.sum("days").over(basket).alias("n_candidate"),
        F.sum("kept").over(basket).alias("n_kept"),
        (F.sum("days").over(basket) - F.col("own")).alias("n_missing"),
        (F.sum("short").over(basket) - F.col("own_short")).alias("n_sole"))


def return_attribution(member_months: DataFrame, daily: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Each member's and the rebalancing cost's part in a portfolio's monthly result, in euros and as a share.

    ``member_months`` are the complete ones: in a month all members have the same days as the portfolio's daily backtest.
    A month's opening values therefore meet each member's returns as one array.
    """
    w = Window.partitionBy("portfolio_id").orderBy("dt")
    cash = portfolios.select("portfolio_id", F.col("start_cash").cast("double").alias("start_cash"))
    days = daily.join(cash, "portfolio_id").select(
        "portfolio_id", "dt", "m", "cost_applied",
        F.coalesce(F.lag("equity").over(w), F.col("start_cash")).alias("opening"))
    months = days.groupBy("portfolio_id", "m").agg(
        F.sort_array(F.collect_list(F.struct("dt", "opening")))["opening"].alias("openings"),
        F.sum(-F.col("opening") * F.col("cost_applied")).alias("pnl_eur")).withColumn("month_opening", F.col("openings")[0])
    gains = F.zip_with(F.sort_array("days"), "openings", lambda d, opening: opening * (d.r / F.col("n_members")))
    members = member_months.join(months.drop("pnl_eur"), ["portfolio_id", "m"]).select(
        "portfolio_id", "m", "ticker", F.aggregate(gains, F.lit(0.0), lambda total, gain: total + gain).alias("pnl_eur"), "month_opening")
    cost = months.drop("openings").withColumns({"part": F.lit("cost"), "ticker": F.lit("")})
    return members.withColumn("part", F.lit("member")).unionByName(cost).select(
        "portfolio_id", "m", "part", "ticker", "pnl_eur",
        F.try_divide(F.col("pnl_eur"), F.col("month_opening")).alias("contribution"))


def month_spine(staged_yields: DataFrame) -> DataFrame:
    """The distinct months of each curve in which any tenor of the wide curve has a row."""
    tenors = [t for t, _ in CURVE_TENORS]
    return staged_yields.where(F.col("tenor_years").isin(tenors)).select(
        "curve", F.col("obs_month").alias("month")).distinct()


def _latest_yield_sql(tenor: float, name: str) -> str:
    return f"""(SELECT arg_max(y.yield_pct, y.obs_month) FROM staged y WHERE y.curve = 'CV000AAA'
      AND y.tenor_years = {tenor} AND y.obs_month + INTERVAL 1 MONTH <= d.dt) AS {name}"""


# Reference SQL (DuckDB) for the fact with policy rate and yields.
PORTFOLIO_WITH_CURVE_SQL = f"""WITH {FACT_CTES_SQL}, staged AS ({STAGE_YIELDS_SQL}),
yd AS (SELECT d.dt, {', '.join(_latest_yield_sql(t, n) for t, n in CURVE_TENORS)}
       FROM (SELECT DISTINCT dt FROM fact) d),
pr AS (SELECT area, month_start, arg_max(rate_pct, (published_at, rate_pct)) AS rate_pct
       FROM policy_rates WHERE rate_pct IS NOT NULL GROUP BY 1, 2)
SELECT f.*, p.rate_area, pr.rate_pct AS policy_rate_pct, yd.* EXCLUDE (dt)
FROM fact f LEFT JOIN portfolios p USING (portfolio_id) LEFT JOIN yd ON yd.dt = f.dt
ASOF LEFT JOIN pr ON pr.area = p.rate_area AND pr.month_start <= f.dt"""

# Reference SQL (DuckDB) for historical risk at every confidence level.
HISTORICAL_RISK_GRID_SQL = f"""WITH {BACKTEST_CTES_SQL},
ranked AS (SELECT portfolio_id, -r_port AS loss, row_number() OVER (PARTITION BY portfolio_id ORDER BY -r_port) - 1 AS i,
                  count(*) OVER (PARTITION BY portfolio_id) AS n FROM daily),
v AS (SELECT r.portfolio_id, a.level_id, a.alpha,
             sum(r.loss * greatest(0, 1 - abs(r.i - a.alpha * (r.n - 1)))) AS var_hist
      FROM ranked r, alpha_levels a GROUP BY 1, 2, 3)
SELECT v.portfolio_id, v.level_id, v.alpha, v.var_hist, avg(r.loss) AS es_hist
FROM v JOIN ranked r ON r.portfolio_id = v.portfolio_id AND r.loss >= v.var_hist - 1e-12 GROUP BY 1, 2, 3, 4"""

# Reference SQL (DuckDB) for return and growth between a portfolio's own dates.
DATE_RANGE_REPORT_SQL = f"""WITH {FACT_CTES_SQL},
b AS (SELECT f.portfolio_id, coalesce(any_value(p.start_date), min(f.dt)) AS d0,
             coalesce(any_value(p.end_date), max(f.dt)) AS d1,
             arg_max(f.port_value, f.dt) AS v_last, max(f.port_value) AS v_peak
      FROM fact f JOIN portfolios p USING (portfolio_id) GROUP BY 1),
s AS (SELECT b.*, f.port_value AS v0, nullif(f.port_value, 0) AS base, b.d1 - b.d0 AS days
      FROM b LEFT JOIN fact f ON f.portfolio_id = b.portfolio_id AND f.dt = b.d0)
SELECT portfolio_id, d0, d1, v0, v_last, v_peak, (v_last - v0) / base AS return_last, (v_peak - v0) / base AS return_peak,
       CASE WHEN days > 0 AND v_last / base >= 0 THEN pow(v_last / base, 365.0 / days) - 1 END AS cagr_last,
       CASE WHEN days > 0 AND v_peak / base >= 0 THEN pow(v_peak / base, 365.0 / days) - 1 END AS cagr_peak
FROM s"""

# Reference SQL (DuckDB) for drawdown episodes: runs of rows whose number less their rank under water is constant.
DRAWDOWN_EPISODES_SQL = f"""WITH {FACT_CTES_SQL},
n AS (SELECT portfolio_id, dt, drawdown, row_number() OVER (PARTITION BY portfolio_id ORDER BY dt) AS i FROM fact),
u AS (SELECT *, i - row_number() OVER (PARTITION BY portfolio_id ORDER BY dt) AS g FROM n WHERE drawdown < -1e-9),
e AS (SELECT portfolio_id, g, min(i) AS i0, max(i) AS i1, min(drawdown) AS depth, count(*) AS n_days,
             arg_min(dt, (drawdown, dt)) AS trough_dt FROM u GROUP BY 1, 2)
SELECT e.portfolio_id, CAST(row_number() OVER (PARTITION BY e.portfolio_id ORDER BY i0) AS INTEGER) AS episode_no,
       a.dt AS peak_dt, e.trough_dt, z.dt AS recovery_dt, e.depth, e.n_days
FROM e LEFT JOIN n a ON a.portfolio_id = e.portfolio_id AND a.i = e.i0 - 1
       LEFT JOIN n z ON z.portfolio_id = e.portfolio_id AND z.i = e.i1 + 1"""

# Reference SQL (DuckDB) for returns by quarter and ISO week.
RETURNS_BY_CALENDAR_PERIOD_SQL = f"""WITH {FACT_CTES_SQL},
c AS (SELECT *, 'quarter' AS grain, year(dt) * 10 + quarter(dt) AS period FROM fact
      UNION ALL SELECT *, 'iso_week', isoyear(dt) * 100 + weekofyear(dt) FROM fact)
SELECT portfolio_id, grain, CAST(period AS INTEGER) AS period, count(*) AS n_days, max(dt) AS last_dt,
       arg_max(port_value, dt) AS port_value, product(1 + port_ret) - 1 AS period_return, min(drawdown) AS worst_drawdown
FROM c GROUP BY 1, 2, 3"""

# Reference SQL (DuckDB) for breaches of the trailing value at risk.
VAR_BACKTEST_SQL = f"""WITH {FACT_CTES_SQL},
n AS (SELECT portfolio_id, dt, port_ret, lag(var95_252) OVER (PARTITION BY portfolio_id ORDER BY dt) AS fc,
             row_number() OVER (PARTITION BY portfolio_id ORDER BY dt) AS i FROM fact),
b AS (SELECT *, i - row_number() OVER (PARTITION BY portfolio_id ORDER BY dt) AS g FROM n WHERE port_ret < fc),
longest AS (SELECT portfolio_id, max(c) AS max_run FROM (SELECT portfolio_id, g, count(*) AS c FROM b GROUP BY 1, 2) GROUP BY 1)
SELECT n.portfolio_id, count(fc) AS n_tested, count(*) FILTER (port_ret < fc) AS n_breaches,
       count(*) FILTER (port_ret < fc) / nullif(count(fc), 0) AS breach_rate,
       min(port_ret - fc) FILTER (port_ret < fc) AS worst_excess, max(dt) FILTER (port_ret < fc) AS last_breach,
       coalesce(any_value(longest.max_run), 0) AS max_run
FROM n LEFT JOIN longest USING (portfolio_id) GROUP BY 1"""

# Reference SQL (DuckDB) for lost basket days, from every member on every candidate day.
LOST_BASKET_DAYS_SQL = f"""WITH {BACKTEST_CTES_SQL},
g AS (SELECT t.portfolio_id, t.ticker, nd.dt, nd.c, nm.n, mr.dt IS NULL AS missing
      FROM (SELECT DISTINCT portfolio_id, ticker FROM mr) t JOIN nm USING (portfolio_id) JOIN nd USING (portfolio_id)
      LEFT JOIN mr ON mr.portfolio_id = t.portfolio_id AND mr.ticker = t.ticker AND mr.dt = nd.dt)
SELECT portfolio_id, ticker, count(*) AS n_candidate, count(*) FILTER (c = n) AS n_kept,
       count(*) FILTER (missing) AS n_missing, count(*) FILTER (missing AND c = n - 1) AS n_sole
FROM g GROUP BY 1, 2"""

# Reference SQL (DuckDB) for the monthly return attribution.
RETURN_ATTRIBUTION_SQL = f"""WITH {BACKTEST_CTES_SQL},
o AS (SELECT d.*, coalesce(lag(d.equity) OVER (PARTITION BY d.portfolio_id ORDER BY d.dt), p.start_cash) AS opening
      FROM daily d JOIN params p USING (portfolio_id)),
mo AS (SELECT portfolio_id, m, arg_min(opening, dt) AS month_opening FROM o GROUP BY 1, 2),
parts AS (
  SELECT k.portfolio_id, k.m, 'member' AS part, k.ticker, sum(o.opening * k.r / k.n) AS pnl_eur
  FROM kept k JOIN o USING (portfolio_id, dt) GROUP BY 1, 2, 3, 4
  UNION ALL SELECT portfolio_id, m, 'cost', '', sum(-opening * cost_applied) FROM o GROUP BY 1, 2)
SELECT parts.*, pnl_eur / nullif(month_opening, 0) AS contribution FROM parts JOIN mo USING (portfolio_id, m)"""

# Reference SQL (DuckDB) for the months of each wide curve.
MONTH_SPINE_SQL = f"""WITH staged AS ({STAGE_YIELDS_SQL})
SELECT DISTINCT curve, obs_month AS month FROM staged WHERE tenor_years IN (0.5, 1, 5, 10)"""
