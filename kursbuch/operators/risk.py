"""Full-history return and risk figures per series.

A series is a portfolio's daily backtest or a ticker's daily returns.  Each
figure is one aggregate per series; exact quantiles and the expected
shortfall come from one sorted array of the series' returns, so a series is
read once.  A daily series holds at most one row per calendar day, which
bounds the array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kursbuch.functions.stats import (
    TRADING_DAYS,
    mean_at_or_above,
    normal_quantile,
    sorted_quantile,
)

SQRT_DAYS = TRADING_DAYS ** 0.5


def _drawdown(equity: str, by: str, order: str = "dt") -> Column:
    w = Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return F.try_divide(F.col(equity), F.max(equity).over(w)) - 1


def with_drawdown(daily: DataFrame, by: str = "portfolio_id") -> DataFrame:
    """Adds ``drawdown`` = equity / running peak of equity - 1."""
    return daily.withColumn("drawdown", _drawdown("equity", by))


def portfolio_summary(daily: DataFrame, turnover: DataFrame, portfolios: DataFrame,
                      alpha: float = 0.95) -> DataFrame:
    """The ten headline figures of every backtested portfolio.

    ``daily`` is the backtest (portfolio_id, dt, r_port, equity),
    ``turnover`` the monthly turnover, ``portfolios`` supplies rf_annual.
    """
    z = normal_quantile(F.lit(alpha))
    d = with_drawdown(daily)
    per = d.groupBy("portfolio_id").agg(
        F.count("*").alias("n"),
        F.min_by("equity", "dt").alias("first_e"),
        F.max_by("equity", "dt").alias("last_e"),
        F.avg("r_port").alias("mean_r"),
        F.stddev_samp("r_port").alias("sd_r"),
        F.min("drawdown").alias("max_drawdown"),
        F.sort_array(F.collect_list(-F.col("r_port"))).alias("losses"),
    )
    avg_turn = turnover.groupBy("portfolio_id").agg(
        F.coalesce(F.avg(F.when(F.col("month_index") > 1, F.col("turnover"))), F.lit(0.0)).alias(
            "avg_turnover"
        )
    )
    rf = portfolios.select("portfolio_id", F.col("rf_annual").cast("double").alias("rf_annual"))
    s = per.join(rf, "portfolio_id", "left").join(avg_turn, "portfolio_id", "left")
    ann_vol = F.col("sd_r") * SQRT_DAYS
    var_hist = sorted_quantile(F.col("losses"), alpha)
    s = s.withColumn("ann_vol", ann_vol).withColumn("var_hist", var_hist)
    return s.select(
        "portfolio_id",
        F.col("last_e").alias("final_equity"),
        (F.try_divide(F.col("last_e"), F.col("first_e")) - 1).alias("total_return"),
        (F.pow(F.try_divide(F.col("last_e"), F.col("first_e")), F.lit(float(TRADING_DAYS)) / F.col("n")) - 1)
        .alias("cagr"),
        "ann_vol",
        F.when(F.col("ann_vol") > 0,
               (F.col("mean_r") * TRADING_DAYS - F.col("rf_annual")) / F.col("ann_vol")).alias("ann_sharpe"),
        "max_drawdown",
        (z * F.col("sd_r") - F.col("mean_r")).alias("var_norm"),
        "var_hist",
        mean_at_or_above(F.col("losses"), F.col("var_hist")).alias("es_hist"),
        F.coalesce(F.col("avg_turnover"), F.lit(0.0)).alias("avg_turnover"),
    )


def confidence_levels(levels: DataFrame) -> DataFrame:
    """All levels as one row: ``all`` = 1 to join on, and the array ``levels`` of (level_id, alpha).

    A level outside (0, 1) fails the job; only the number of such levels comes
    to the driver.
    """
    levels = levels.select(F.col("level_id").cast("bigint").alias("level_id"),
                           F.col("alpha").cast("double").alias("alpha"))
    bad = levels.where(~F.coalesce((F.col("alpha") > 0) & (F.col("alpha") < 1), F.lit(False)))
    if n_bad := bad.count():
        raise ValueError(f"{n_bad} confidence levels don't lie strictly between 0 and 1")
    return levels.groupBy(F.lit(1).alias("all")).agg(F.collect_list(F.struct("level_id", "alpha")).alias("levels"))


def var_confidence_grid(daily: DataFrame, levels: DataFrame) -> DataFrame:
    """Parametric one-day VaR of every portfolio at every confidence level.

    A level outside (0, 1) fails the job.  All levels travel as one array row
    that is joined to each portfolio's moments.
    """
    moments = daily.groupBy("portfolio_id").agg(
        F.count("*").alias("n"), F.avg("r_port").alias("mean_r"), F.stddev_samp("r_port").alias("sd_r")
    ).where(F.col("n") >= 2)
    per_level = moments.withColumn("all", F.lit(1)).join(confidence_levels(levels), "all").select(
        "portfolio_id", "mean_r", "sd_r", F.explode("levels").alias("lv"))
    return per_level.select(
        "portfolio_id",
        F.col("lv.level_id").alias("level_id"),
        F.col("lv.alpha").alias("alpha"),
        (normal_quantile(F.col("lv.alpha")) * F.col("sd_r") - F.col("mean_r")).alias("var_norm"),
    )


def ticker_risk_summary(returns: DataFrame, prices: DataFrame, rf: float = 0.02,
                        alpha: float = 0.95) -> DataFrame:
    """Full-history return and risk profile of every ticker."""
    z = normal_quantile(F.lit(alpha))
    per = returns.groupBy("ticker").agg(
        F.count("*").alias("n"),
        F.avg("r").alias("mean_r"),
        F.stddev_samp("r").alias("sd_r"),
        F.sort_array(F.collect_list(-F.col("r"))).alias("losses"),
    )
    dd = prices.withColumn("drawdown", _drawdown("price", "ticker")).groupBy("ticker").agg(
        F.min("drawdown").alias("max_drawdown")
    )
    s = per.join(dd, "ticker", "left")
    s = s.withColumn("ann_vol", F.col("sd_r") * SQRT_DAYS).withColumn(
        "var_hist", sorted_quantile(F.col("losses"), alpha)
    )
    ann_mu = F.col("mean_r") * TRADING_DAYS
    return s.select(
        "ticker",
        "n",
        ann_mu.alias("ann_mu"),
        "ann_vol",
        F.when(F.col("ann_vol") > 0, (ann_mu - F.lit(rf)) / F.col("ann_vol")).alias("sharpe"),
        "max_drawdown",
        (z * F.col("sd_r") - F.col("mean_r")).alias("var_norm"),
        "var_hist",
        mean_at_or_above(F.col("losses"), F.col("var_hist")).alias("es_hist"),
    )


def approx_var_by_ticker(returns: DataFrame, alpha: float = 0.95, accuracy: int = 1000) -> DataFrame:
    """Approximate historical VaR per ticker in one pass (Greenwald-Khanna summary).

    The result is an actual loss of the ticker whose rank is within n/accuracy
    of the exact rank; memory per ticker is bounded by the accuracy, not by n.
    """
    return returns.groupBy("ticker").agg(
        F.count("*").alias("n"),
        F.percentile_approx(-F.col("r"), alpha, accuracy).alias("var_hist_approx"),
    )


# The terms that the inverse normal approximation needs for every row of ``levels`` (DuckDB).
_QUANTILE_TERMS_SQL = """SELECT *, sqrt(-2 * ln(alpha)) AS ql, sqrt(-2 * ln(1 - alpha)) AS qh, alpha - 0.5 AS qm,
              (alpha - 0.5) * (alpha - 0.5) AS rr FROM {levels}"""


def _normal_quantile_sql(p: str) -> str:
    """The inverse normal approximation as a DuckDB expression of ``p``."""
    from kursbuch.functions.stats import ACKLAM_A, ACKLAM_B, ACKLAM_C, ACKLAM_D, ACKLAM_P_LOW

    def horner(coefs, x):
        acc = repr(coefs[0])
        for c in coefs[1:]:
            acc = f"({acc}) * {x} + {c!r}"
        return acc

    tail_lo = f"({horner(ACKLAM_C, 'ql')}) / (({horner(ACKLAM_D, 'ql')}) * ql + 1)"
    tail_hi = f"-({horner(ACKLAM_C, 'qh')}) / (({horner(ACKLAM_D, 'qh')}) * qh + 1)"
    mid = f"({horner(ACKLAM_A, 'rr')}) * qm / (({horner(ACKLAM_B, 'rr')}) * rr + 1)"
    return (f"CASE WHEN {p} < {ACKLAM_P_LOW} THEN {tail_lo} WHEN {p} > 1 - {ACKLAM_P_LOW} THEN {tail_hi} "
            f"ELSE {mid} END")


def _portfolio_summary_sql(alpha: float = 0.95) -> str:
    from kursbuch.operators.backtest import BACKTEST_CTES_SQL

    z = f"(SELECT {_normal_quantile_sql('alpha')} FROM ({_QUANTILE_TERMS_SQL.format(levels=f'(SELECT {alpha} AS alpha)')}))"
    return f"""
WITH {BACKTEST_CTES_SQL},
dd AS (SELECT *, equity / max(equity) OVER (PARTITION BY portfolio_id ORDER BY dt
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown FROM daily),
per AS (
  SELECT portfolio_id, count(*) AS n, arg_min(equity, dt) AS first_e, arg_max(equity, dt) AS last_e,
         avg(r_port) AS mean_r, stddev_samp(r_port) AS sd_r, min(drawdown) AS max_drawdown,
         quantile_cont(-r_port, {alpha}) AS var_hist
  FROM dd GROUP BY 1),
es AS (SELECT d.portfolio_id, avg(-d.r_port) AS es_hist FROM daily d JOIN per p USING (portfolio_id)
       WHERE -d.r_port >= p.var_hist GROUP BY 1),
turn AS (SELECT portfolio_id, coalesce(avg(CASE WHEN month_index > 1 THEN turnover END), 0.0) AS avg_turnover
         FROM turnover GROUP BY 1)
SELECT p.portfolio_id, p.last_e AS final_equity, p.last_e / nullif(p.first_e, 0) - 1 AS total_return,
       pow(p.last_e / nullif(p.first_e, 0), 252.0 / p.n) - 1 AS cagr,
       p.sd_r * sqrt(252) AS ann_vol,
       CASE WHEN p.sd_r * sqrt(252) > 0 THEN (p.mean_r * 252 - f.rf_annual) / (p.sd_r * sqrt(252)) END AS ann_sharpe,
       p.max_drawdown, {z} * p.sd_r - p.mean_r AS var_norm, p.var_hist, e.es_hist,
       coalesce(t.avg_turnover, 0.0) AS avg_turnover
FROM per p LEFT JOIN portfolios f USING (portfolio_id) LEFT JOIN es e USING (portfolio_id)
LEFT JOIN turn t USING (portfolio_id)
"""


# Reference SQL (DuckDB) for the ten headline figures of every portfolio.
PORTFOLIO_SUMMARY_SQL = _portfolio_summary_sql()


def _ticker_risk_summary_sql(alpha: float = 0.95) -> str:
    from kursbuch.operators.prices import PRICE_CTES_SQL

    z = f"(SELECT {_normal_quantile_sql('alpha')} FROM ({_QUANTILE_TERMS_SQL.format(levels=f'(SELECT {alpha} AS alpha)')}))"
    return f"""WITH {PRICE_CTES_SQL},
dd AS (SELECT ticker, min(price / nullif(peak, 0) - 1) AS max_drawdown FROM (
         SELECT ticker, price, max(price) OVER (PARTITION BY ticker ORDER BY dt ROWS UNBOUNDED PRECEDING) AS peak
         FROM prices) GROUP BY 1),
per AS (SELECT ticker, count(*) AS n, avg(r) AS mean_r, stddev_samp(r) AS sd_r,
               quantile_cont(-r, {alpha}) AS var_hist FROM returns GROUP BY 1),
es AS (SELECT r.ticker, avg(-r.r) AS es_hist FROM returns r JOIN per p USING (ticker)
       WHERE -r.r >= p.var_hist GROUP BY 1)
SELECT p.ticker, p.n, 252 * p.mean_r AS ann_mu, sqrt(252) * p.sd_r AS ann_vol,
       CASE WHEN sqrt(252) * p.sd_r > 0 THEN (252 * p.mean_r - 0.02) / (sqrt(252) * p.sd_r) END AS sharpe,
       d.max_drawdown, {z} * p.sd_r - p.mean_r AS var_norm, p.var_hist, e.es_hist
FROM per p LEFT JOIN dd d USING (ticker) LEFT JOIN es e USING (ticker)"""


# Reference SQL (DuckDB) for the full-history risk profile of every ticker.
TICKER_RISK_SUMMARY_SQL = _ticker_risk_summary_sql()


def _var_confidence_grid_sql() -> str:
    from kursbuch.operators.backtest import BACKTEST_CTES_SQL

    return f"""WITH {BACKTEST_CTES_SQL},
lv AS ({_QUANTILE_TERMS_SQL.format(levels="(SELECT level_id, CAST(alpha AS DOUBLE) AS alpha FROM alpha_levels)")}),
z AS (SELECT level_id, alpha, {_normal_quantile_sql('alpha')} AS z FROM lv),
mom AS (SELECT portfolio_id, avg(r_port) AS mean_r, stddev_samp(r_port) AS sd_r FROM daily
        GROUP BY 1 HAVING count(*) >= 2)
SELECT m.portfolio_id, z.level_id, z.alpha, z.z * m.sd_r - m.mean_r AS var_norm FROM mom m, z"""


# Reference SQL (DuckDB) for parametric VaR at every confidence level.
VAR_CONFIDENCE_GRID_SQL = _var_confidence_grid_sql()
