"""How returns move together: between members, with yields and with a benchmark."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kursbuch.functions.parsing import month_key
from kursbuch.functions.stats import TRADING_DAYS
from kursbuch.operators.backtest import BACKTEST_CTES_SQL
from kursbuch.operators.rates import CURVE_TENORS, STAGE_YIELDS_SQL

MEMBERS_PER_BLOCK = 256
SAME_YIELD_CHANGE = 1e-9
LEAST_TRACKING_ERROR = 1e-9
LEAST_VOLATILITY = 1e-9


def correlate_block(key: tuple, rows: pa.Table) -> pa.Table:
    """Correlation of every pair of members that a block (portfolio_id, low, high) brings together.

    Rows (ticker, own, m, r) hold a member's returns of one month; all members of a portfolio have the same days.
    """
    portfolio_id, low, high = (k.as_py() for k in key)
    rows = rows.sort_by([("ticker", "ascending"), ("m", "ascending")])
    names, first, inverse = np.unique(np.array(rows.column("ticker").to_pylist(), object), return_index=True, return_inverse=True)
    returns = rows.column("r").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(names), -1)
    part = rows.column("own").to_numpy()[first]
    moves = returns.max(1) > returns.min(1)
    unit = returns - returns.mean(1, keepdims=True)
    unit /= np.where(moves, np.sqrt((unit ** 2).sum(1)), 1)[:, None]
    a, b = np.triu_indices(len(names), 1)
    # A pair from one part alone belongs to that part's own block.
    here = (part[a] != part[b]) | (low == high)
    a, b = a[here], b[here]
    return pa.table({
        "portfolio_id": pa.array(np.full(len(a), portfolio_id)), "ticker_a": pa.array(names[a], pa.string()),
        "ticker_b": pa.array(names[b], pa.string()), "n_days": pa.array(np.full(len(a), returns.shape[1])),
        "corr": pa.array((unit @ unit.T)[a, b], mask=~(moves[a] & moves[b]))})


def member_correlations(months: DataFrame) -> DataFrame:
    """Correlation of the daily returns of every pair of members, over the portfolio's complete days.

    ``months`` are the complete member months.  A basket is cut into parts of
    some MEMBERS_PER_BLOCK members, and each task correlates two parts, so a
    basket of any size spreads over tasks.
    """
    parts = F.ceil(F.col("n_members") / MEMBERS_PER_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("ticker"), parts).cast("int")
    returns = F.transform(F.sort_array("days"), lambda d: d.r)
    rows = months.select("portfolio_id", "ticker", "m", returns.alias("r"), parts.alias("parts"), own.alias("own"))
    partner = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = rows.withColumn("other", partner).select(
        "portfolio_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "ticker", "own", "m", "r")
    return rows.groupBy("portfolio_id", "low", "high").applyInArrow(
        correlate_block, "portfolio_id bigint, ticker_a string, ticker_b string, n_days bigint, corr double")


def lowest_variance_weights(cov: np.ndarray) -> np.ndarray:
    """Weights of at least 0 with sum 1 that give the lowest variance.

    Members join the mix one by one, always the one that lowers the variance fastest.  After each, the best mix of the
    joined members is solved exactly; members whose weight would turn negative leave.
    """
    w = np.zeros(len(cov))
    w[np.argmin(np.diag(cov))] = 1.0
    while True:
        slope = cov @ w
        variance, new = w @ slope, int(np.argmin(slope))
        if w[new] > 0 or variance - slope[new] <= 1e-12 * variance:
            return w
        joined = np.append(np.flatnonzero(w), new)
        while True:
            k = len(joined)
            system = np.ones((k + 1, k + 1))
            # In units of the variance, so that all entries are of one size.
            system[:k, :k], system[k, k] = cov[np.ix_(joined, joined)] / variance, 0.0
            best = np.linalg.lstsq(system, np.append(np.zeros(k), 1.0), rcond=None)[0][:k]
            if (best > 0).all():
                break
            old = w[joined]
            out = best <= 0
            step = np.min(old[out] / (old[out] - best[out] + (old[out] == best[out])))
            mixed = old + step * (best - old)
            stays = mixed > 1e-15
            stays[np.flatnonzero(out)[np.argmin(mixed[out])]] = False
            w[joined] = np.where(stays, mixed, 0.0)
            joined = joined[stays]
        moved = np.zeros(len(cov))
        moved[joined] = best / best.sum()
        if moved @ cov @ moved >= variance:
            return w / w.sum()
        w = moved


def mix_basket(rows: pa.Table) -> pa.Table:
    """Risk figures of every member of one basket; rows (portfolio_id, ticker, m, r) hold its returns of one month."""
    rows = rows.sort_by([("ticker", "ascending"), ("m", "ascending")])
    names = np.unique(np.array(rows.column("ticker").to_pylist(), object))
    returns = rows.column("r").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(names), -1)
    n, n_days = returns.shape
    moves = returns - returns.mean(1, keepdims=True)
    moves[returns.max(1) == returns.min(1)] = 0.0

    def volatility(series: np.ndarray) -> np.ndarray:
        return np.sqrt(TRADING_DAYS * (series ** 2).sum(-1) / (n_days - 1))

    basket = moves.mean(0)
    equal_vol = volatility(basket)
    share = moves @ basket / (n * (basket @ basket)) if equal_vol >= LEAST_VOLATILITY else None
    weights = lowest_variance_weights(moves @ moves.T / (n_days - 1))
    return pa.table({
        "portfolio_id": pa.array([rows.column("portfolio_id")[0].as_py()] * n, pa.int64()), "ticker": pa.array(names, pa.string()),
        "n_days": pa.array(np.full(n, n_days)), "member_vol": pa.array(volatility(moves)), "equal_vol": pa.array(np.full(n, equal_vol)),
        "risk_share": pa.nulls(n, pa.float64()) if share is None else pa.array(share),
        "min_vol": pa.array(np.full(n, volatility(weights @ moves))), "min_weight": pa.array(weights)})


def basket_risk_mix(months: DataFrame) -> DataFrame:
    """What each member adds to its basket's volatility, and the fixed weights that would have kept it lowest.

    ``months`` are the complete member months.  Baskets need more complete days than members, which also bounds what one
    task holds: with n days, fewer than n members.  Larger baskets are dropped before their returns are gathered.
    """
    cells = F.sum(F.size("days")).over(Window.partitionBy("portfolio_id"))
    rows = months.withColumn("cells", cells).where("cells > CAST(n_members AS BIGINT) * n_members")
    returns = F.transform(F.sort_array("days"), lambda d: d.r)
    return rows.select("portfolio_id", "ticker", "m", returns.alias("r")).groupBy("portfolio_id").applyInArrow(
        mix_basket, "portfolio_id bigint, ticker string, n_days bigint, member_vol double, equal_vol double, risk_share double, "
        "min_vol double, min_weight double")


def yield_changes(staged: DataFrame, curve: str) -> DataFrame:
    """Change of each main tenor's yield against the calendar month before: tenor_years, m, dy."""
    rows = staged.where((F.col("curve") == curve) & F.col("tenor_years").isin([t for t, _ in CURVE_TENORS]))
    by_month = Window.partitionBy("tenor_years").orderBy("obs_month")
    follows = F.lag("obs_month").over(by_month) == F.add_months("obs_month", -1)
    change = F.when(follows, F.col("yield_pct") - F.lag("yield_pct").over(by_month))
    return rows.select("tenor_years", F.col("obs_month").alias("m"), change.alias("dy")).where("dy IS NOT NULL")


def yield_sensitivity(daily: DataFrame, staged: DataFrame, curve: str) -> DataFrame:
    """Slope and correlation of each portfolio's monthly return on monthly changes of four yields of a curve."""
    tenors = F.explode(F.array(*[F.lit(t) for t, _ in CURVE_TENORS]))
    months = daily.groupBy("portfolio_id", month_key("dt").alias("m")).agg((F.product(1 + F.col("r_port")) - 1).alias("g"))
    pairs = months.withColumn("tenor_years", tenors).join(yield_changes(staged, curve), ["tenor_years", "m"], "left")
    g = F.when(F.col("dy").isNotNull(), F.col("g"))
    varied = F.max("dy") - F.min("dy") > SAME_YIELD_CHANGE
    # F.corr divides by zero when all values are equal, even inside a condition that leaves these groups out.
    corr = F.try_divide(F.covar_pop(g, F.col("dy")), F.stddev_pop("dy") * F.stddev_pop(g))
    return pairs.groupBy("portfolio_id", "tenor_years").agg(
        F.count("dy").alias("n_months"), F.when(varied, F.regr_slope("g", "dy")).alias("slope"),
        F.when(varied & (F.max(g) > F.min(g)), corr).alias("corr"))


def benchmark_comparison(daily: DataFrame, prices: DataFrame, portfolios: DataFrame, benchmark: str) -> DataFrame:
    """Return, beta, alpha, tracking error and information ratio of each portfolio against a ticker.

    Both are measured from one common day to the next: a day on which the
    portfolio has a value and the benchmark a price.
    """
    index = prices.where(F.col("ticker") == benchmark).select("dt", "price")
    by_day = Window.partitionBy("portfolio_id").orderBy("dt")
    # The portfolio's other days stay, without a price, so that every portfolio keeps a row.
    days = daily.select("portfolio_id", "dt", "equity").join(index, "dt", "left")
    before = F.last(F.when(F.col("price").isNotNull(), F.struct("equity", "price")), ignorenulls=True).over(
        by_day.rowsBetween(Window.unboundedPreceding, -1))
    pairs = days.withColumn("before", before).withColumn("counts", F.expr("price IS NOT NULL AND before.equity != 0 AND before.price != 0"))
    pairs = pairs.select("portfolio_id", F.when(F.col("counts"), F.col("equity") / F.col("before.equity") - 1).alias("p"),
                         F.when(F.col("counts"), F.col("price") / F.col("before.price") - 1).alias("b"))
    stats = pairs.groupBy("portfolio_id").agg(
        F.count("p").alias("n"), (F.product(1 + F.col("p")) - 1).alias("port_return"), (F.product(1 + F.col("b")) - 1).alias("bench_return"),
        F.when(F.max("b") > F.min("b"), F.covar_samp("p", "b") / F.var_samp("b")).alias("beta"),
        F.avg("p").alias("mean_p"), F.avg("b").alias("mean_b"),
        (F.stddev_samp(F.col("p") - F.col("b")) * TRADING_DAYS ** 0.5).alias("tracking_error"))
    some = F.col("n") > 0
    rf = portfolios.select("portfolio_id", F.col("rf_annual").cast("double").alias("rf"))
    alpha = TRADING_DAYS * (F.col("mean_p") - F.col("beta") * F.col("mean_b")) - (1 - F.col("beta")) * F.col("rf")
    return stats.join(rf, "portfolio_id", "left").select(
        "portfolio_id", "n", F.when(some, F.col("port_return")).alias("port_return"), F.when(some, F.col("bench_return")).alias("bench_return"),
        "beta", alpha.alias("alpha"), "tracking_error",
        F.when(F.col("tracking_error") > LEAST_TRACKING_ERROR,
               TRADING_DAYS * (F.col("mean_p") - F.col("mean_b")) / F.col("tracking_error")).alias("info_ratio"))


# Reference SQL (DuckDB) for the correlations of all pairs of members.
MEMBER_CORRELATIONS_SQL = f"""WITH {BACKTEST_CTES_SQL}
SELECT a.portfolio_id, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_days,
       CASE WHEN max(a.r) > min(a.r) AND max(b.r) > min(b.r) THEN corr(a.r, b.r) END AS corr
FROM kept a JOIN kept b ON a.portfolio_id = b.portfolio_id AND a.dt = b.dt AND a.ticker < b.ticker GROUP BY 1, 2, 3"""

# Reference SQL (DuckDB) for the slopes of monthly returns on yield changes.
YIELD_SENSITIVITY_SQL = f"""WITH {BACKTEST_CTES_SQL},
g AS (SELECT portfolio_id, m, product(1 + r_port) - 1 AS g FROM daily GROUP BY 1, 2),
staged AS (SELECT * FROM ({STAGE_YIELDS_SQL}) WHERE curve = 'CV000AAA'),
dy AS (SELECT a.tenor_years, a.obs_month AS m, a.yield_pct - b.yield_pct AS dy FROM staged a
       JOIN staged b ON a.tenor_years = b.tenor_years AND b.obs_month = a.obs_month - INTERVAL 1 MONTH),
pairs AS (SELECT g.portfolio_id, t.tenor_years, dy.dy, CASE WHEN dy.dy IS NOT NULL THEN g.g END AS g
          FROM g CROSS JOIN (VALUES (0.5::DOUBLE), (1), (5), (10)) t(tenor_years)
          LEFT JOIN dy ON dy.m = g.m AND dy.tenor_years = t.tenor_years)
SELECT portfolio_id, tenor_years, count(dy) AS n_months,
       CASE WHEN max(dy) - min(dy) > 1e-9 THEN regr_slope(g, dy) END AS slope,
       CASE WHEN max(dy) - min(dy) > 1e-9 AND max(g) > min(g) THEN corr(g, dy) END AS corr
FROM pairs GROUP BY 1, 2"""

# Reference SQL (DuckDB) for the comparison with the benchmark.
BENCHMARK_COMPARISON_SQL = f"""WITH {BACKTEST_CTES_SQL},
c AS (SELECT d.portfolio_id, d.dt, d.equity, x.price FROM daily d JOIN prices x ON x.dt = d.dt AND x.ticker = 'ZXBX.IX'),
l AS (SELECT *, lag(equity) OVER w AS e0, lag(price) OVER w AS x0 FROM c WINDOW w AS (PARTITION BY portfolio_id ORDER BY dt)),
s AS (SELECT portfolio_id, equity / e0 - 1 AS p, price / x0 - 1 AS b FROM l WHERE e0 <> 0 AND x0 <> 0),
t AS (SELECT portfolio_id, count(*) AS n, product(1 + p) - 1 AS port_return, product(1 + b) - 1 AS bench_return,
             CASE WHEN max(b) > min(b) THEN covar_samp(p, b) / var_samp(b) END AS beta, avg(p) AS mp, avg(b) AS mb,
             sqrt(252) * stddev_samp(p - b) AS tracking_error FROM s GROUP BY 1)
SELECT i.portfolio_id, coalesce(n, 0) AS n, port_return, bench_return, beta,
       252 * (mp - beta * mb) - (1 - beta) * f.rf_annual AS alpha, tracking_error,
       CASE WHEN tracking_error > 1e-9 THEN 252 * (mp - mb) / tracking_error END AS info_ratio
FROM (SELECT DISTINCT portfolio_id FROM daily) i LEFT JOIN t USING (portfolio_id) LEFT JOIN portfolios f USING (portfolio_id)"""
