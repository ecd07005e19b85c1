"""What was known when: versions of daily prices, and monthly returns as first reported.

Quotes land late and are restated.  ``price_history`` keeps every price a day
has had with the time between which it was valid; ``prices_at`` reads the
prices of any moment from it.

``first_reports`` runs the backtest of every month as its month end saw it.
Running all backtests anew for each of some 170 months would read the whole
history as often.  Instead a ticker's returns of one month are kept in
versions, each valid for a span of month ends (nearly all have one or two), and
the backtest of a month end takes only two months in the versions valid then: the
month itself and the one before, whose drifted weights set the turnover cost.
Where a portfolio had no complete day in the month before, its earlier months are
added.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kursbuch.functions.parsing import canonical_ticker
from kursbuch.functions.stats import nan_to_null
from kursbuch.operators import backtest as bt
from kursbuch.storage import materialize

SAME_RETURN = 1e-9
EPOCH = dt.date(1970, 1, 1)


def price_history(quotes: DataFrame) -> DataFrame:
    """Every price that each (ticker, day) has had: version_no, price, valid_from, valid_to (null: still valid).

    At any landing time the greatest (quote_ts, loaded_at, close) landed so far wins, as in the clean daily prices.
    Quotes that land together are reduced to their greatest before the shuffle.
    """
    close = nan_to_null(F.col("close_eur"))
    landed = quotes.where(close.isNotNull()).groupBy(
        canonical_ticker("ticker").alias("ticker"), F.to_date("quote_ts").alias("dt"), "loaded_at",
    ).agg(F.max(F.struct("quote_ts", "loaded_at", close.alias("price"))).alias("best"))
    by_landing = Window.partitionBy("ticker", "dt").orderBy("loaded_at")
    valid = F.max("best").over(by_landing.rowsBetween(Window.unboundedPreceding, 0))["price"]
    prices = landed.select("ticker", "dt", "loaded_at", valid.alias("price"))
    starts = prices.withColumn("before", F.lag("price").over(by_landing)).where("before IS NULL OR before != price")
    return starts.select("ticker", "dt", F.row_number().over(by_landing).cast("bigint").alias("version_no"), "price",
                         F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_landing).alias("valid_to"))


def prices_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The daily prices (ticker, dt, price) as they were known at a moment, quotes landing then included."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("ticker", "dt", "price")


def month_number(d) -> F.Column:
    """Months since January 1970."""
    return (F.year(d) - EPOCH.year) * 12 + F.month(d) - 1


RETURN_VERSIONS = "ticker string, m int, known_from int, known_to int, days array<struct<dt: date, r: double>>"


def version_returns(rows: pa.Table) -> pa.Table:
    """One ticker's daily returns by month, in a version for each span of month ends that saw the same.

    Rows (ticker, dt, m, price, known_from, known_to) hold one row per day and version; ``known_to`` is exclusive and null
    for the last.  A day's return is measured from the latest day before it that was known at the time.
    """
    rows = rows.sort_by("dt")
    dates = rows.column("dt").combine_chunks()
    days, first, place = np.unique(dates.cast(pa.int32()).to_numpy(), return_index=True, return_inverse=True)
    start = rows.column("known_from").to_numpy()
    ends = np.arange(start.min(), start.max() + 1)
    stop = rows.column("known_to").fill_null(int(ends[-1]) + 1).to_numpy()
    price = np.full((len(days), len(ends)), np.nan)
    for i, a, b, p in zip(place, start - ends[0], stop - ends[0], rows.column("price").to_numpy()):
        price[i, a:b] = p
    seen = np.maximum.accumulate(np.where(np.isnan(price), -1, np.arange(len(days))[:, None]), axis=0)
    before = np.vstack([np.full((1, len(ends)), -1), seen[:-1]])
    base = np.where(before >= 0, np.take_along_axis(price, np.maximum(before, 0), axis=0), np.nan)
    r = price / np.where(base == 0, np.nan, base) - 1

    months, month_start = np.unique(rows.column("m").to_numpy()[first], return_index=True)
    month_stop = [*month_start[1:], len(days)]
    changed = (r[:, 1:] != r[:, :-1]) & ~(np.isnan(r[:, 1:]) & np.isnan(r[:, :-1]))
    changed = np.logical_or.reduceat(changed, month_start, axis=0) if len(ends) > 1 else np.zeros((len(months), 0), bool)
    out, sizes, kept_days, kept_returns = [], [0], [], []
    for q, a, b, changes in zip(months, month_start, month_stop, changed):
        cuts = [0, *(np.flatnonzero(changes) + 1)]
        for lo, hi in zip(cuts, [*cuts[1:], None]):
            there = ~np.isnan(r[a:b, lo])
            if there.any():
                out.append((int(q), int(ends[lo]), None if hi is None else int(ends[hi])))
                sizes.append(sizes[-1] + int(there.sum()))
                kept_days.append(days[a:b][there])
                kept_returns.append(r[a:b, lo][there])
    flat = pa.StructArray.from_arrays(
        [pa.array(np.concatenate([*kept_days, np.empty(0, np.int32)]).astype(np.int32)).cast(pa.date32()),
         pa.array(np.concatenate([*kept_returns, np.empty(0)]))], ["dt", "r"])
    m, known_from, known_to = ([o[i] for o in out] for i in range(3))
    return pa.table({"ticker": pa.array([rows.column("ticker")[0].as_py()] * len(out), pa.string()),
                     "m": pa.array(m, pa.int32()), "known_from": pa.array(known_from, pa.int32()),
                     "known_to": pa.array(known_to, pa.int32()), "days": pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), flat)})


def return_versions(history: DataFrame) -> DataFrame:
    """Monthly returns of every ticker in versions by month end (RETURN_VERSIONS); months are counted from 1970.

    A ticker holds a few rows per calendar day at most, as only prices that a month end saw count.
    """
    spans = history.select("ticker", "dt", month_number("dt").alias("m"), "price", month_number("valid_from").alias("known_from"),
                           month_number("valid_to").alias("known_to")).where("known_to IS NULL OR known_from < known_to")
    return spans.groupBy("ticker").applyInArrow(version_returns, RETURN_VERSIONS)


def member_versions(versions: DataFrame, members: DataFrame, params: DataFrame) -> DataFrame:
    """The return versions of every portfolio's members, cut to its date bounds.

    Members meet versions on (ticker, month), so a ticker held by many portfolios spreads over its months.
    """
    span = versions.groupBy("ticker").agg(F.min("m").alias("first_m"), F.max("m").alias("last_m"))
    lo = F.greatest("first_m", F.coalesce(month_number("start_date"), "first_m"))
    hi = F.least("last_m", F.coalesce(month_number("end_date"), "last_m"))
    months = members.join(params, "portfolio_id").join(span, "ticker").where(lo <= hi).withColumn("m", F.explode(F.sequence(lo, hi)))
    in_bounds = F.filter("days", lambda d: F.coalesce(d.dt >= F.col("start_date"), F.lit(True)) & F.coalesce(d.dt <= F.col("end_date"), F.lit(True)))
    return months.join(versions, ["ticker", "m"]).select(
        "portfolio_id", "ticker", "m", "known_from", "known_to", "start_cash", "tc_bps", in_bounds.alias("days")).where(F.size("days") > 0)


def known_at(month_end) -> F.Column:
    return (F.col("known_from") <= month_end) & (F.col("known_to").isNull() | (F.col("known_to") > month_end))


def member_counts_at(versions: DataFrame) -> DataFrame:
    """N as each month end of a portfolio saw it: portfolio_id, seen, n_members.

    A member counts from the first version that still holds; before it, only versions replaced since can count.
    """
    lasting = F.min(F.when(F.col("known_to").isNull(), F.col("known_from")))
    replaced = F.collect_set(F.when(F.col("known_to").isNotNull(), F.struct("known_from", "known_to")))
    members = versions.groupBy("portfolio_id", "ticker").agg(lasting.alias("lasting"), replaced.alias("replaced"))
    month_ends = versions.select("portfolio_id", F.col("m").alias("seen")).distinct()
    counts = F.coalesce(F.col("seen") >= F.col("lasting"), F.lit(False)) | F.exists(
        "replaced", lambda v: (v.known_from <= F.col("seen")) & (v.known_to > F.col("seen")))
    return members.join(month_ends, "portfolio_id").where(counts).groupBy("portfolio_id", "seen").agg(F.count("*").alias("n_members"))


def first_reports(history: DataFrame, holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Daily returns of each month as its month end saw them: portfolio_id, m, dt, r_port."""
    versions = materialize(member_versions(return_versions(history), bt.basket_members(holdings), bt.portfolio_parameters(portfolios)),
                           "member_versions")
    counts = materialize(member_counts_at(versions), "member_counts")

    latest = month_number("m") == F.col("portfolio_id.seen")

    def complete(views: DataFrame) -> DataFrame:
        """Gross days of the views; each month end of a portfolio is a backtest of its own.

        Of the months before the latest only the last day is kept, as it carries the month's drift.
        """
        run = F.struct("portfolio_id", "seen")
        months = views.select(run.alias("portfolio_id"), "ticker", F.add_months(F.lit(EPOCH), F.col("m")).alias("m"), "start_cash", "tc_bps", "days")
        days = bt.gross_days(bt.complete_months(months, counts.select(run.alias("portfolio_id"), "n_members")))
        last = F.max("dt").over(Window.partitionBy("portfolio_id", "m"))
        return days.withColumn("last", last).where(latest | (F.col("dt") == F.col("last"))).drop("last")

    seen = F.explode(F.array("m", F.col("m") + 1))
    recent = materialize(complete(versions.withColumn("seen", seen).where(known_at(F.col("seen")))), "recent_days")
    alone = recent.groupBy("portfolio_id").agg(F.bool_and(latest).alias("alone")).where("alone").select("portfolio_id.*")
    earlier = complete(versions.join(alone, "portfolio_id").where((F.col("m") < F.col("seen") - 1) & known_at(F.col("seen"))))
    daily = bt.backtest_from_days(recent.unionByName(earlier))
    return daily.where(latest).select("portfolio_id.portfolio_id", "m", "dt", "r_port")


def restated_month_returns(first: DataFrame, now: DataFrame) -> DataFrame:
    """Monthly returns as first reported beside today's; ``first`` and ``now`` hold daily returns (portfolio_id, m, r_port)."""
    def monthly(daily: DataFrame, name: str) -> DataFrame:
        return daily.groupBy("portfolio_id", "m").agg(F.count("*").alias(f"{name}_days"), (F.product(1 + F.col("r_port")) - 1).alias(f"{name}_return"))

    change = F.col("now_return") - F.col("first_return")
    return monthly(first, "first").join(monthly(now, "now"), ["portfolio_id", "m"], "full").select(
        "portfolio_id", "m", F.coalesce("first_days", F.lit(0)).cast("bigint").alias("first_days"),
        F.coalesce("now_days", F.lit(0)).cast("bigint").alias("now_days"), "first_return", "now_return",
        F.when(F.abs(change) < SAME_RETURN, 0.0).otherwise(change).alias("change"))


# Reference SQL (DuckDB) for all versions of each daily price.
PRICE_HISTORY_SQL = """
WITH q AS (SELECT DISTINCT upper(trim(ticker)) AS ticker, CAST(quote_ts AS DATE) AS dt, quote_ts, loaded_at, close_eur
           FROM quotes WHERE close_eur IS NOT NULL AND NOT isnan(close_eur)),
t AS (SELECT DISTINCT ticker, dt, loaded_at AS landed FROM q),
v AS (SELECT t.ticker, t.dt, t.landed, arg_max(q.close_eur, (q.quote_ts, q.loaded_at, q.close_eur)) AS price
      FROM t JOIN q ON q.ticker = t.ticker AND q.dt = t.dt AND q.loaded_at <= t.landed GROUP BY ALL),
l AS (SELECT *, lag(price) OVER (PARTITION BY ticker, dt ORDER BY landed) AS before FROM v),
s AS (SELECT * FROM l WHERE before IS NULL OR before <> price)
SELECT ticker, dt, row_number() OVER w AS version_no, price, landed AS valid_from, lead(landed) OVER w AS valid_to
FROM s WINDOW w AS (PARTITION BY ticker, dt ORDER BY landed)"""
