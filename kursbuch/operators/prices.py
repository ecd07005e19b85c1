"""From the landed price feed to clean daily prices and returns.

The feed lands dirty: tickers in mixed case with padding, restated quotes in
later batches, exact repeats of whole batches, late rows and one index that
arrives as intraday ticks.  Every operator here works per (ticker, day), so an
instrument with far more rows than the others (the tick-by-tick index) is
spread over its days instead of landing in one task, and the choice of the
valid quote is a partial aggregate that is combined map-side before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kursbuch.functions.parsing import canonical_ticker, month_key, round_to_cents
from kursbuch.functions.stats import nan_to_null
from kursbuch.sources.tables import require_columns

QUOTE_COLUMNS = ("ticker", "quote_ts", "close_eur", "loaded_at")


def quotes_by_day(quotes: DataFrame) -> DataFrame:
    """The quotes that have a close, each with its day: ticker, dt, quote_ts, loaded_at, price and any further columns."""
    require_columns(quotes, QUOTE_COLUMNS, "price feed")
    close = nan_to_null(F.col("close_eur"))
    others = [c for c in quotes.columns if c not in QUOTE_COLUMNS]
    return quotes.where(close.isNotNull()).select(
        canonical_ticker("ticker").alias("ticker"), F.to_date("quote_ts").alias("dt"), "quote_ts", "loaded_at", close.alias("price"), *others)


def latest_daily_quotes(quotes: DataFrame) -> DataFrame:
    """The winning quote of every (ticker, day), with the key that made it win.

    Among rows with a close, the greatest (quote_ts, loaded_at, close_eur)
    wins: the last tick of the day, in its latest restatement.  Exact repeats
    and batch boundaries cannot change a maximum.  Columns: ticker, dt,
    quote_ts, loaded_at, price.
    """
    require_columns(quotes, QUOTE_COLUMNS, "price feed")
    close = nan_to_null(F.col("close_eur"))
    rows = quotes.where(close.isNotNull()).select(
        canonical_ticker("ticker").alias("ticker"),
        F.to_date("quote_ts").alias("dt"),
        F.struct(F.col("quote_ts"), F.col("loaded_at"), close.alias("price")).alias("k"),
    )
    best = rows.groupBy("ticker", "dt").agg(F.max("k").alias("k"))
    return best.select("ticker", "dt", "k.quote_ts", "k.loaded_at", "k.price")


def clean_daily_prices(quotes: DataFrame) -> DataFrame:
    """One adjusted close per ticker and trading day (ticker, dt, price)."""
    return latest_daily_quotes(quotes).select("ticker", "dt", "price")


def equities_daily(quotes: DataFrame) -> DataFrame:
    """Typed equity table: the day's chosen close rounded to cents.

    Unlike ``clean_daily_prices`` a missing close is not skipped: the latest
    quote of the day is chosen first and its close may be NULL (a non-NULL
    close wins a remaining tie).  Rows with an empty ticker are dropped.
    Columns: dt, ticker, price_close_eur decimal(18,2).
    """
    require_columns(quotes, QUOTE_COLUMNS, "price feed")
    close = nan_to_null(F.col("close_eur"))
    rows = quotes.select(
        canonical_ticker("ticker").alias("ticker"),
        F.to_date("quote_ts").alias("dt"),
        F.struct(F.col("quote_ts"), F.col("loaded_at"), close.isNotNull().alias("has_close"),
                 close.alias("close")).alias("k"),
    ).where(F.col("ticker") != "")
    best = rows.groupBy("ticker", "dt").agg(F.max("k").alias("k"))
    return best.select("dt", "ticker", round_to_cents(F.col("k.close")).alias("price_close_eur"))


def daily_returns(prices: DataFrame) -> DataFrame:
    """Simple return from each observed day to the next, per ticker.

    Gaps are bridged (the previous row may be days back).  The first row of a
    ticker and rows after a zero price give no return.  Columns: dt, ticker,
    price, r.  The window is partitioned by ticker and holds one row per day.
    """
    w = Window.partitionBy("ticker").orderBy("dt")
    with_prev = prices.select("ticker", "dt", "price", F.lag("price").over(w).alias("prev"))
    return with_prev.where(F.col("prev").isNotNull() & (F.col("prev") != 0)).select(
        "dt", "ticker", "price", (F.col("price") / F.col("prev") - 1).alias("r")
    )


def ticker_universe(prices: DataFrame) -> DataFrame:
    """Distinct tickers with at least one usable price, ordered."""
    return prices.select("ticker").distinct().orderBy("ticker")


def price_coverage(prices: DataFrame) -> DataFrame:
    """Days of clean history per ticker with its first and last date."""
    return prices.groupBy("ticker").agg(
        F.count("*").alias("n_days"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
    )


def batch_quality_report(quotes: DataFrame) -> DataFrame:
    """Row counts and kinds of dirt per landed batch.

    Exact copies are collapsed first (one row with a copy count), so repeats,
    nulls, zeros and lateness are counted from the collapsed rows.  A revision
    is a distinct row whose canonical ticker and quote time were already
    landed with an earlier ``loaded_at``.
    """
    require_columns(quotes, QUOTE_COLUMNS + ("batch_id",), "price feed")
    copies = quotes.groupBy("batch_id", "ticker", "quote_ts", "loaded_at", "close_eur").agg(
        F.count("*").alias("copies")
    )
    first_landing = F.min("loaded_at").over(
        Window.partitionBy(canonical_ticker("ticker"), F.col("quote_ts"))
    )
    copies = copies.withColumn("first_loaded", first_landing)
    c = F.col("copies")
    return copies.groupBy("batch_id").agg(
        F.sum(c).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("close_eur").isNull(), c)), F.lit(0)).alias("n_null_price"),
        F.coalesce(F.sum(F.when(F.col("close_eur") == 0, c)), F.lit(0)).alias("n_zero_price"),
        F.coalesce(
            F.sum(F.when(F.to_date("loaded_at") > F.to_date("quote_ts"), c)), F.lit(0)
        ).alias("n_late"),
        F.sum(c - 1).alias("n_repeat"),
        F.count(F.when(F.col("loaded_at") > F.col("first_loaded"), 1)).alias("n_revision"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).select(
        "batch_id",
        *[F.col(n).cast("bigint").alias(n) for n in
          ("n_rows", "n_null_price", "n_zero_price", "n_late", "n_repeat", "n_revision")],
        "first_loaded_at", "last_loaded_at",
    )


def price_drawdown(prices: DataFrame) -> DataFrame:
    """Running peak of each ticker's price and the drawdown from it."""
    w = Window.partitionBy("ticker").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max("price").over(w)
    return prices.select("ticker", "dt", "price", peak.alias("peak")).withColumn(
        "drawdown", F.try_divide(F.col("price"), F.col("peak")) - 1
    )


def monthly_returns_by_ticker(returns: DataFrame) -> DataFrame:
    """Calendar-month compounded return per ticker: product(1 + r) - 1."""
    return returns.groupBy("ticker", month_key("dt").alias("m")).agg(
        F.count("*").alias("n_days"), (F.product(1 + F.col("r")) - 1).alias("g")
    )


def return_histogram(returns: DataFrame, width: float = 0.005) -> DataFrame:
    """Trading days per left-closed return bin of fixed width, per ticker."""
    b = F.floor(F.col("r") / F.lit(width)).cast("bigint")
    return returns.groupBy("ticker", b.alias("bin")).agg(F.count("*").alias("n_days")).select(
        "ticker", "bin", (F.col("bin") * F.lit(width)).alias("bin_low"), "n_days"
    )


def approx_distinct_tickers_by_month(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of tickers priced per month, with the exact row count."""
    return prices.groupBy(month_key("dt").alias("m")).agg(
        F.approx_count_distinct("ticker", rsd).cast("bigint").alias("n_tickers_approx"),
        F.count("*").alias("n_rows"),
    )


# Reference SQL (DuckDB) for the clean daily prices over a ``quotes`` view.
CLEAN_DAILY_PRICES_SQL = """
SELECT ticker, dt, k.price AS price FROM (
  SELECT upper(trim(ticker)) AS ticker, CAST(quote_ts AS DATE) AS dt,
         max({'quote_ts': quote_ts, 'loaded_at': loaded_at, 'price': close_eur}) AS k
  FROM quotes WHERE close_eur IS NOT NULL AND NOT isnan(close_eur)
  GROUP BY 1, 2)
"""

# Reference SQL (DuckDB): clean prices and daily returns as common table expressions.
PRICE_CTES_SQL = f"""
prices AS ({CLEAN_DAILY_PRICES_SQL}),
lagged AS (SELECT dt, ticker, price,
                  lag(price) OVER (PARTITION BY ticker ORDER BY dt) AS prev FROM prices),
returns AS (SELECT dt, ticker, price, price / prev - 1 AS r FROM lagged
            WHERE prev IS NOT NULL AND prev <> 0)
"""

# Reference SQL (DuckDB) for daily returns, built on the clean prices.
DAILY_RETURNS_SQL = f"WITH {PRICE_CTES_SQL} SELECT dt, ticker, price, r FROM returns"

# Reference SQL (DuckDB) for the ticker universe.
TICKER_UNIVERSE_SQL = f"WITH {PRICE_CTES_SQL} SELECT DISTINCT ticker FROM prices"

# Reference SQL (DuckDB) for the clean price coverage per ticker.
PRICE_COVERAGE_SQL = f"""WITH {PRICE_CTES_SQL}
SELECT ticker, count(*) AS n_days, min(dt) AS first_dt, max(dt) AS last_dt FROM prices GROUP BY 1"""

# Reference SQL (DuckDB) for the drawdown of every ticker's price.
PRICE_DRAWDOWN_SQL = f"""WITH {PRICE_CTES_SQL},
peaks AS (SELECT ticker, dt, price,
                 max(price) OVER (PARTITION BY ticker ORDER BY dt ROWS UNBOUNDED PRECEDING) AS peak
          FROM prices)
SELECT ticker, dt, price, peak, price / nullif(peak, 0) - 1 AS drawdown FROM peaks"""

# Reference SQL (DuckDB) for calendar-month returns per ticker.
MONTHLY_RETURNS_BY_TICKER_SQL = f"""WITH {PRICE_CTES_SQL}
SELECT ticker, CAST(date_trunc('month', dt) AS DATE) AS m, count(*) AS n_days, product(1 + r) - 1 AS g
FROM returns GROUP BY 1, 2"""

# Reference SQL (DuckDB) for the return histogram (bins of 0.005).
RETURN_HISTOGRAM_SQL = f"""WITH {PRICE_CTES_SQL},
b AS (SELECT ticker, CAST(floor(r / 0.005) AS BIGINT) AS bin FROM returns)
SELECT ticker, bin, bin * 0.005 AS bin_low, count(*) AS n_days FROM b GROUP BY 1, 2"""

# Reference SQL (DuckDB) for the typed equities table.
EQUITIES_DAILY_SQL = """
SELECT dt, ticker,
       CAST(round(k.close * 100) / 100 AS DECIMAL(18,2)) AS price_close_eur FROM (
  SELECT upper(trim(ticker)) AS ticker, CAST(quote_ts AS DATE) AS dt,
         max({'quote_ts': quote_ts, 'loaded_at': loaded_at,
              'has_close': close_eur IS NOT NULL, 'close': close_eur}) AS k
  FROM quotes WHERE upper(trim(ticker)) <> '' GROUP BY 1, 2)
"""

# Reference SQL (DuckDB) for the per-batch quality report.
BATCH_QUALITY_REPORT_SQL = """
WITH copies AS (
  SELECT batch_id, ticker, quote_ts, loaded_at, close_eur, count(*) AS copies
  FROM quotes GROUP BY ALL),
marked AS (
  SELECT *, min(loaded_at) OVER (PARTITION BY upper(trim(ticker)), quote_ts) AS first_loaded
  FROM copies)
SELECT batch_id,
       CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(CASE WHEN close_eur IS NULL THEN copies END), 0) AS BIGINT) AS n_null_price,
       CAST(coalesce(sum(CASE WHEN close_eur = 0 THEN copies END), 0) AS BIGINT) AS n_zero_price,
       CAST(coalesce(sum(CASE WHEN CAST(loaded_at AS DATE) > CAST(quote_ts AS DATE)
                              THEN copies END), 0) AS BIGINT) AS n_late,
       CAST(sum(copies - 1) AS BIGINT) AS n_repeat,
       CAST(count(CASE WHEN loaded_at > first_loaded THEN 1 END) AS BIGINT) AS n_revision,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM marked GROUP BY batch_id
"""
