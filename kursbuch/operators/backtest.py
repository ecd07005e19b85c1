"""Equal-weight portfolio backtests with monthly turnover costs.

Portfolios are data: ``portfolios`` holds each backtest's cash, cost, risk-free
rate and optional date bounds, ``holdings`` its requested members.  One plan
runs every portfolio at once.

Semantics, per portfolio:

- members are the distinct requested tickers, upper-cased and trimmed;
- their daily returns are cut to [start_date, end_date] (a NULL bound is open);
- N counts members with a return left, and only days on which all N have a
  return are kept;
- the daily gross return is the plain mean of the N returns (the weights are
  1/N on every day);
- from the second month on, the first kept day of a month pays
  ``tc_bps / 10000 * turnover``, where turnover is the two-sided distance of
  the previous month's drifted weights from 1/N;
- equity is ``start_cash * cumprod(1 + r_port)``.

Plan shape.  The expensive intermediate is one row per (portfolio, member,
day).  Until the last step it is kept as one row per (portfolio, member,
month) with the month's days in an array, some twenty times fewer rows.
Members meet returns on (ticker, month), so a ticker held by a large share of
all portfolios spreads over one join key per month.  N is a small aggregate
over these rows.  They are then shuffled once, by (portfolio, month), where
complete days, drifted weights and daily means are all found; a basket of any
size spreads over as many tasks as it has months.  What leaves this step is the
daily table, N times smaller, which carries N and each month's turnover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kursbuch.functions.parsing import canonical_ticker, month_key
from kursbuch.operators.prices import PRICE_CTES_SQL

DEFAULT_TC_BPS = 10.0


def basket_members(holdings: DataFrame) -> DataFrame:
    """Distinct (portfolio_id, ticker) with the ticker in canonical form."""
    return holdings.select("portfolio_id", canonical_ticker("ticker").alias("ticker")).distinct()


def held_prices(prices: DataFrame, holdings: DataFrame) -> DataFrame:
    """The prices of tickers that a portfolio holds; a backtest needs no others."""
    return prices.join(basket_members(holdings), "ticker", "left_semi")


def portfolio_parameters(portfolios: DataFrame) -> DataFrame:
    """Backtest arguments per portfolio; a missing cost means the 10 bp default."""
    return portfolios.select(
        "portfolio_id",
        F.col("start_cash").cast("double").alias("start_cash"),
        F.coalesce(F.col("tc_bps").cast("double"), F.lit(DEFAULT_TC_BPS)).alias("tc_bps"),
        F.col("rf_annual").cast("double").alias("rf_annual"),
        "start_date",
        "end_date",
    )


def member_months(returns: DataFrame, members: DataFrame, params: DataFrame) -> DataFrame:
    """Every member's returns inside its portfolio's date bounds, a row for each month.

    Columns: portfolio_id, ticker, m, start_cash, tc_bps, days (array of dt and r).
    """
    by_month = returns.groupBy("ticker", month_key("dt").alias("m")).agg(F.collect_list(F.struct("dt", "r")).alias("days"))
    span = returns.groupBy("ticker").agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    lo = F.greatest(F.col("first_dt"), F.coalesce(F.col("start_date"), F.col("first_dt")))
    hi = F.least(F.col("last_dt"), F.coalesce(F.col("end_date"), F.col("last_dt")))
    months = (
        members.join(params, "portfolio_id")
        .join(span, "ticker")
        .where(lo <= hi)
        .select(
            "portfolio_id", "ticker", "start_cash", "tc_bps", lo.alias("lo"), hi.alias("hi"),
            F.explode(F.sequence(month_key(lo), month_key(hi), F.expr("INTERVAL 1 MONTH"))).alias("m"),
        )
    )
    in_bounds = F.filter("days", lambda d: d.dt.between(F.col("lo"), F.col("hi")))
    return months.join(by_month, ["ticker", "m"]).select(
        "portfolio_id", "ticker", "m", "start_cash", "tc_bps", in_bounds.alias("days")).where(F.size("days") > 0)


def member_counts(months: DataFrame) -> DataFrame:
    """N, the members with a return inside the bounds, per portfolio."""
    return months.select("portfolio_id", "ticker").distinct().groupBy("portfolio_id").agg(F.count("*").alias("n_members"))


def complete_months(months: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """The member months cut to the days on which every one of the portfolio's N members has a return.

    Adds ``n_members`` (N), which is counted over these months unless ``counts`` gives it.  A month's days are held as bits of a number, so
    those that all members share are one bitwise aggregate.
    """
    all_members = Window.partitionBy("portfolio_id", "m")
    own = F.expr("aggregate(days, 0L, (seen, d) -> seen | shiftleft(1L, day(d.dt)))")
    shared = F.when(F.count("*").over(all_members) == F.col("n_members"), F.bit_and("own").over(all_members))
    counts = member_counts(months) if counts is None else counts
    return (months.join(counts, "portfolio_id").withColumn("own", own).withColumn("shared", shared)
            .where("shared != 0")
            .withColumn("days", F.expr("filter(days, d -> (shared & shiftleft(1L, day(d.dt))) != 0)"))
            .drop("own", "shared"))


def member_days(months: DataFrame) -> DataFrame:
    """One row per member and day of the member months."""
    return months.select(*[c for c in months.columns if c != "days"], F.inline("days"))


def with_day_counts(months: DataFrame) -> DataFrame:
    """Member days with ``n_day``, the members with a return on that day, and ``n_members`` (N)."""
    n_day = F.count("*").over(Window.partitionBy("portfolio_id", "dt"))
    return member_days(months.join(member_counts(months), "portfolio_id")).withColumn("n_day", n_day)


DAILY_COLUMNS = ("portfolio_id", "dt", "r_port", "equity", "m", "cost_applied")


def gross_days(months: DataFrame) -> DataFrame:
    """Each kept day's mean return of the members, with the drift of its month, from the complete member months.

    The drift is the distance of the members' grown weights from 1/N.  A basket
    that has lost everything has no weights left to drift: its drift is 0.
    """
    growth = F.expr("aggregate(days, 1D, (g, d) -> g * (1 + d.r))")
    weight = F.try_divide(F.col("growth"), F.sum("growth").over(Window.partitionBy("portfolio_id", "m")))
    moved = F.coalesce(F.abs(weight - 1.0 / F.col("n_members")), F.lit(0.0))
    # Every member has a row on each kept day, so each day's sum is the whole month's drift.
    return member_days(months.withColumn("growth", growth).withColumn("moved", moved)).groupBy(
        "portfolio_id", "m", "dt", "start_cash", "tc_bps", "n_members").agg(F.avg("r").alias("r_gross"), F.sum("moved").alias("drift"))


def backtest_from_months(months: DataFrame) -> DataFrame:
    """Daily net return and equity from the complete member months."""
    return backtest_from_days(gross_days(months))


def backtest_from_days(gross: DataFrame) -> DataFrame:
    """Daily net return and equity from the gross days.

    Besides DAILY_COLUMNS the result carries ``n_members`` and the month's
    ``month_index`` and ``turnover``.  The first month has turnover 0; a later
    one pays for the drift of the previous month with kept days.
    """
    by_day = Window.partitionBy("portfolio_id").orderBy("dt")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    opens = ~F.col("m").eqNullSafe(F.lag("m").over(by_day))
    daily = gross.withColumns({"opens": opens, "before": F.lag("drift", 1, 0.0).over(by_day)}).withColumns({
        "month_index": F.count(F.when(F.col("opens"), 1)).over(so_far).cast("int"),
        "turnover": F.last(F.when(F.col("opens"), F.col("before")), ignorenulls=True).over(so_far)})
    cost = F.when(F.col("opens"), F.col("tc_bps") / 10000.0 * F.col("turnover")).otherwise(0.0)
    daily = daily.withColumn("cost_applied", cost).withColumn("r_port", F.col("r_gross") - F.col("cost_applied"))
    equity = F.col("start_cash") * F.product(1 + F.col("r_port")).over(so_far)
    return daily.withColumn("equity", equity).select(*DAILY_COLUMNS, "month_index", "turnover", "n_members")


def turnover_from_daily(daily_with_months: DataFrame) -> DataFrame:
    """Turnover per (portfolio, month with kept days), from the daily backtest that carries it."""
    return daily_with_months.groupBy("portfolio_id", "m").agg(
        F.max("month_index").alias("month_index"), F.max("turnover").alias("turnover"))


class Backtest:
    """All pieces of one backtest run, sharing one plan.

    ``daily``     (portfolio_id, dt, r_port, equity, m, cost_applied)
    ``daily_with_months``  ``daily`` plus N and the month's month_index and turnover
    ``turnover``  (portfolio_id, m, month_index, turnover)
    ``kept``      the complete-day member rows (portfolio_id, ticker, dt, m, r, n_members)
    ``months``    the member months that ``kept`` is made of
    ``requested_months``  the member months before incomplete days are dropped
    ``members``   requested members in canonical form
    ``params``    the portfolio arguments
    """

    def __init__(self, returns: DataFrame, holdings: DataFrame, portfolios: DataFrame):
        self.members = basket_members(holdings)
        self.params = portfolio_parameters(portfolios)
        self.requested_months = member_months(returns, self.members, self.params)
        self.months = complete_months(self.requested_months)
        self.kept = member_days(self.months)
        self.daily_with_months = backtest_from_months(self.months)
        self.turnover = turnover_from_daily(self.daily_with_months)
        self.daily = self.daily_with_months.select(*DAILY_COLUMNS)


def backtest_daily(returns: DataFrame, holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Daily return and equity curve of every portfolio."""
    return Backtest(returns, holdings, portfolios).daily


def monthly_turnover(returns: DataFrame, holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Monthly two-sided turnover of every portfolio."""
    return Backtest(returns, holdings, portfolios).turnover


def basket_membership_check(holdings: DataFrame, run: Backtest) -> DataFrame:
    """Validate each requested member: known, priced inside the bounds, in the basket."""
    requests = holdings.groupBy("portfolio_id", canonical_ticker("ticker").alias("ticker")).agg(
        F.count("*").alias("n_requests")
    )
    priced = run.requested_months.select("portfolio_id", "ticker").distinct().withColumn("has_returns", F.lit(True))
    in_basket = run.kept.select("portfolio_id", "ticker").distinct().withColumn("in_basket", F.lit(True))
    return (
        requests.join(priced, ["portfolio_id", "ticker"], "left")
        .join(in_basket, ["portfolio_id", "ticker"], "left")
        .select(
            "portfolio_id",
            "ticker",
            "n_requests",
            F.coalesce("has_returns", F.lit(False)).alias("has_returns"),
            F.coalesce("in_basket", F.lit(False)).alias("in_basket"),
        )
    )


def member_weights(kept: DataFrame) -> DataFrame:
    """Target weight of each member on each kept day (1/N)."""
    return kept.select("portfolio_id", "dt", "m", "ticker", (1.0 / F.col("n_members")).alias("weight"))


def asset_exposure(kept: DataFrame) -> DataFrame:
    """Mean target weight per (portfolio, month, member) over the month's kept days."""
    return member_weights(kept).groupBy("portfolio_id", "m", "ticker").agg(
        F.avg("weight").alias("avg_weight"), F.count("*").alias("n_days")
    )


def top_weights(kept: DataFrame, k: int = 5) -> DataFrame:
    """The k largest member weights of each portfolio on its last kept day."""
    w = member_weights(kept)
    last = F.max("dt").over(Window.partitionBy("portfolio_id"))
    w = w.withColumn("last_dt", last).where(F.col("dt") == F.col("last_dt"))
    rank = F.row_number().over(
        Window.partitionBy("portfolio_id").orderBy(F.desc("weight"), F.asc("ticker"))
    )
    return w.select("portfolio_id", rank.alias("rank"), "ticker", "weight", "dt").where(
        F.col("rank") <= k
    )


def latest_rows(daily: DataFrame, n: int = 10) -> DataFrame:
    """The last n daily rows of every portfolio, rank 1 for the latest day."""
    rank = F.row_number().over(Window.partitionBy("portfolio_id").orderBy(F.desc("dt")))
    return daily.select(
        "portfolio_id", rank.alias("rank"), "dt", "r_port", "equity", "m", "cost_applied"
    ).where(F.col("rank") <= n)


def pivot_returns(long_returns: DataFrame) -> DataFrame:
    """Each basket's returns side by side: one row per (portfolio_id, dt) with a map from ticker to return.

    ``long_returns`` holds (portfolio_id, ticker, dt, r), e.g. the complete-day
    member rows.  A row is as wide as its basket, however many tickers all
    baskets hold together.  A repeated (portfolio, date, ticker) fails the job.
    """
    days = long_returns.groupBy("portfolio_id", "dt").agg(F.sort_array(F.collect_list(F.struct("ticker", "r"))).alias("cells"))
    tickers = F.col("cells.ticker")
    checked = F.when(F.size(F.array_distinct(tickers)) == F.size(tickers), F.col("cells")).otherwise(
        F.raise_error(F.lit("repeated date and ticker in a basket")).cast(days.schema["cells"].dataType))
    return days.select("portfolio_id", "dt", F.map_from_entries(checked).alias("returns"))


def melt_basket_days(days: DataFrame, values: str) -> DataFrame:
    """Basket days with a map from ticker to price back to long rows (ids, Ticker, Close_EUR) without empty cells."""
    ids = [c for c in days.columns if c != values]
    # With explode, Spark would first build each map a second time, to see whether it is empty.
    return days.select(*ids, F.explode_outer(values).alias("Ticker", "Close_EUR")).where(F.col("Close_EUR").isNotNull())


def melt_prices(wide: DataFrame, id_columns: list[str], date_column: str = "Date") -> DataFrame:
    """Wide closes (one column per ticker) to long (ids, Date, Ticker, Close_EUR) without empty cells."""
    value_columns = [c for c in wide.columns if c not in id_columns and c != date_column]
    long = wide.unpivot([*id_columns, date_column], [f"`{c}`" for c in value_columns], "Ticker", "Close_EUR")
    return long.where(F.col("Close_EUR").isNotNull()).select(*id_columns, date_column, "Ticker", "Close_EUR")


# Reference SQL (DuckDB): the backtest's building blocks as common table
# expressions over the ``quotes``, ``holdings`` and ``portfolios`` views.
BACKTEST_CTES_SQL = PRICE_CTES_SQL + """,
members AS (SELECT DISTINCT portfolio_id, upper(trim(ticker)) AS ticker FROM holdings),
params AS (SELECT portfolio_id, CAST(start_cash AS DOUBLE) AS start_cash,
                  coalesce(CAST(tc_bps AS DOUBLE), 10.0) AS tc_bps, start_date, end_date FROM portfolios),
mr AS (
  SELECT p.portfolio_id, r.ticker, r.dt, CAST(date_trunc('month', r.dt) AS DATE) AS m, r.r,
         p.start_cash, p.tc_bps
  FROM members mb JOIN params p USING (portfolio_id) JOIN returns r ON r.ticker = mb.ticker
  WHERE (p.start_date IS NULL OR r.dt >= p.start_date) AND (p.end_date IS NULL OR r.dt <= p.end_date)),
nm AS (SELECT portfolio_id, count(DISTINCT ticker) AS n FROM mr GROUP BY 1),
nd AS (SELECT portfolio_id, dt, count(*) AS c FROM mr GROUP BY 1, 2),
kept AS (SELECT mr.*, nm.n FROM mr JOIN nm USING (portfolio_id) JOIN nd USING (portfolio_id, dt) WHERE nd.c = nm.n),
gm AS (SELECT portfolio_id, m, ticker, n, product(1 + r) AS growth FROM kept GROUP BY ALL),
gw AS (SELECT *, growth / nullif(sum(growth) OVER (PARTITION BY portfolio_id, m), 0) AS w FROM gm),
drift AS (SELECT portfolio_id, m, coalesce(sum(abs(w - 1.0 / n)), 0.0) AS drift FROM gw GROUP BY 1, 2),
turnover AS (
  SELECT portfolio_id, m,
         CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY m) AS INTEGER) AS month_index,
         lag(drift, 1, 0.0) OVER (PARTITION BY portfolio_id ORDER BY m) AS turnover FROM drift),
gross AS (SELECT portfolio_id, dt, m, start_cash, tc_bps, avg(r) AS r_gross FROM kept GROUP BY ALL),
g2 AS (SELECT *, min(dt) OVER (PARTITION BY portfolio_id, m) AS first_dt FROM gross),
costed AS (
  SELECT g2.portfolio_id, g2.dt, g2.m, g2.start_cash, g2.r_gross,
         CASE WHEN g2.dt = g2.first_dt THEN g2.tc_bps / 10000.0 * t.turnover ELSE 0.0 END AS cost_applied
  FROM g2 JOIN turnover t USING (portfolio_id, m)),
daily AS (
  SELECT portfolio_id, dt, r_gross - cost_applied AS r_port,
         start_cash * product(1 + (r_gross - cost_applied)) OVER (
           PARTITION BY portfolio_id ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity,
         m, cost_applied
  FROM costed)
"""

# Reference SQL (DuckDB) for the daily backtest of every portfolio.
BACKTEST_DAILY_SQL = f"WITH {BACKTEST_CTES_SQL} SELECT portfolio_id, dt, r_port, equity, m, cost_applied FROM daily"

# Reference SQL (DuckDB) for the monthly turnover of every portfolio.
MONTHLY_TURNOVER_SQL = f"WITH {BACKTEST_CTES_SQL} SELECT portfolio_id, m, month_index, turnover FROM turnover"

# Reference SQL (DuckDB) for the mean target weight per member and month.
ASSET_EXPOSURE_SQL = f"""WITH {BACKTEST_CTES_SQL}
SELECT portfolio_id, m, ticker, avg(1.0 / n) AS avg_weight, count(*) AS n_days FROM kept GROUP BY 1, 2, 3"""

# Reference SQL (DuckDB) for the largest weights on each portfolio's last day.
TOP_WEIGHTS_SQL = f"""WITH {BACKTEST_CTES_SQL},
last AS (SELECT k.*, 1.0 / k.n AS weight FROM kept k
         QUALIFY dt = max(dt) OVER (PARTITION BY portfolio_id))
SELECT portfolio_id, CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY weight DESC, ticker) AS INTEGER)
       AS rank, ticker, weight, dt FROM last QUALIFY rank <= 5"""

# Reference SQL (DuckDB) for the last ten backtest rows.
LATEST_ROWS_SQL = f"""WITH {BACKTEST_CTES_SQL}
SELECT portfolio_id, CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY dt DESC) AS INTEGER) AS rank,
       dt, r_port, equity, m, cost_applied FROM daily QUALIFY rank <= 10"""

# Reference SQL (DuckDB) for the basket membership check.
BASKET_MEMBERSHIP_CHECK_SQL = f"""WITH {BACKTEST_CTES_SQL},
req AS (SELECT portfolio_id, upper(trim(ticker)) AS ticker, count(*) AS n_requests FROM holdings GROUP BY 1, 2),
priced AS (SELECT DISTINCT portfolio_id, ticker FROM mr),
inb AS (SELECT DISTINCT portfolio_id, ticker FROM kept)
SELECT r.portfolio_id, r.ticker, r.n_requests, p.ticker IS NOT NULL AS has_returns, b.ticker IS NOT NULL AS in_basket
FROM req r LEFT JOIN priced p USING (portfolio_id, ticker) LEFT JOIN inb b USING (portfolio_id, ticker)"""
