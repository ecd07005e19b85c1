"""Yield curves and policy rates.

Landed yield files arrive as lines (period;value;flag) with metadata lines on
top and German decimal commas.  Staging keeps valid month observations and
tags them with curve and tenor from the file manifest; the wide curve aligns
four tenors per month with one conditional aggregate (no self-joins).  Policy
rates are monthly and are carried forward to every calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kursbuch.functions.parsing import (
    is_decimal_value,
    is_month_period,
    month_key,
    parse_decimal_comma,
    parse_month,
)

# Tenors of the wide curve in years, with their column names ('05' is half a year).
CURVE_TENORS = ((0.5, "yield_05y_pct"), (1.0, "yield_1y_pct"), (5.0, "yield_5y_pct"),
                (10.0, "yield_10y_pct"))


def observations(lines: DataFrame) -> DataFrame:
    """Valid month observations of raw series lines: file_name, obs_month, yield_pct."""
    valid = is_month_period(F.col("period")) & is_decimal_value(F.col("value"))
    return lines.where(valid).select(
        "file_name",
        parse_month(F.col("period")).alias("obs_month"),
        parse_decimal_comma(F.col("value")).alias("yield_pct"),
    ).where(F.col("obs_month").isNotNull())


def fail_on_repeated_month(obs: DataFrame) -> DataFrame:
    """Fail the job if one file keeps the same month twice, instead of choosing.

    The check is a filter, so column pruning cannot drop it.
    """
    n = F.count("*").over(Window.partitionBy("file_name", "obs_month"))
    message = F.concat(F.lit("month kept twice in one file: "), F.col("file_name"), F.lit(" "),
                       F.col("obs_month").cast("string"))
    return obs.withColumn("_n", n).where(
        F.when(F.col("_n") > 1, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    ).drop("_n")


def stage_yields(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Valid, parsed observations tagged with series, curve and tenor.

    Columns: series_key, curve, tenor_label, tenor_years, obs_month, yield_pct.
    The manifest join is an ordinary equi-join; adaptive execution turns it
    into a broadcast when the manifest proves small at run time.
    """
    files = manifest.select("file_name", "series_key", "curve", "tenor_label",
                            F.col("tenor_years").cast("double").alias("tenor_years"))
    obs = fail_on_repeated_month(observations(lines.join(files.select("file_name"), "file_name", "left_semi")))
    return obs.join(files, "file_name").select(
        "series_key", "curve", "tenor_label", "tenor_years", "obs_month", "yield_pct"
    )


def yield_curve_wide(staged: DataFrame) -> DataFrame:
    """One row per (curve, month) with the 0.5, 1, 5 and 10 year yields.

    Months are those where any of the four tenors has a row.  Two series of
    the same curve and tenor in one month fail the job.
    """
    tenors = [t for t, _ in CURVE_TENORS]
    rows = staged.where(F.col("tenor_years").isin(tenors))
    cells = []
    for tenor, name in CURVE_TENORS:
        hit = F.col("tenor_years") == tenor
        n = F.count(F.when(hit, 1))
        value = F.max(F.when(hit, F.col("yield_pct")))
        message = F.lit(f"two series for tenor {tenor} in one curve and month")
        cells.append(F.when(n > 1, F.raise_error(message).cast("double")).otherwise(value).alias(name))
    return rows.groupBy("curve", F.col("obs_month").alias("month")).agg(*cells)


def yields_long(curve: DataFrame) -> DataFrame:
    """The wide curve as (curve, month, tenor_years, yield_pct), NULL cells dropped."""
    cells = F.array(*[
        F.struct(F.lit(t).alias("tenor_years"), F.col(name).alias("yield_pct")) for t, name in CURVE_TENORS
    ])
    return curve.select("curve", "month", F.inline(cells)).where(F.col("yield_pct").isNotNull())


def yield_slope(staged: DataFrame, long_years: float = 10.0, short_years: float = 1.0) -> DataFrame:
    """Yearly slope per curve: (mean long yield - mean short yield) in basis points."""
    rows = staged.where(F.col("tenor_years").isin(long_years, short_years))
    long_mean = F.avg(F.when(F.col("tenor_years") == long_years, F.col("yield_pct")))
    short_mean = F.avg(F.when(F.col("tenor_years") == short_years, F.col("yield_pct")))
    return rows.groupBy("curve", F.year("obs_month").alias("year")).agg(
        ((long_mean - short_mean) * 100).alias("slope_bp")
    )


def monthly_policy_rates(policy_rates: DataFrame) -> DataFrame:
    """Latest publication of each (area, month); NULL rates ignored."""
    rows = policy_rates.where(F.col("rate_pct").isNotNull())
    best = rows.groupBy("area", "month_start").agg(
        F.max(F.struct("published_at", "rate_pct")).alias("k")
    )
    return best.select("area", "month_start", F.col("k.rate_pct").alias("rate_pct"))


def rate_daily(policy_rates: DataFrame, end: str = "2025-12-31") -> DataFrame:
    """Every calendar day of each area from its first rate to ``end``, with the rate in force.

    A monthly rate holds from its month_start through the day before the
    area's next month with a rate; the last one holds through ``end``.
    """
    monthly = monthly_policy_rates(policy_rates)
    nxt = F.lead("month_start").over(Window.partitionBy("area").orderBy("month_start"))
    end_d = F.to_date(F.lit(end))
    spans = monthly.withColumn("_until", F.coalesce(F.date_sub(nxt, 1), end_d)) \
        .where(F.col("month_start") <= end_d) \
        .withColumn("_until", F.least(F.col("_until"), end_d))
    return spans.select(
        "area", F.explode(F.sequence("month_start", "_until")).alias("dt"), "rate_pct"
    )


def latest_rate(rate_days: DataFrame) -> DataFrame:
    """Rate in force on the last day of each month that has a rate row, per area."""
    return rate_days.groupBy("area", month_key("dt").alias("m")).agg(
        F.max_by("rate_pct", "dt").alias("rate_pct")
    )


def rate_change_mom(latest: DataFrame) -> DataFrame:
    """Change against the calendar month before, in percentage points (NULL without it)."""
    w = Window.partitionBy("area").orderBy("m")
    prev_m = F.lag("m").over(w)
    prev_rate = F.lag("rate_pct").over(w)
    change = F.when(prev_m == F.add_months(F.col("m"), -1), F.col("rate_pct") - prev_rate)
    return latest.select("area", "m", "rate_pct", change.alias("change_pp"))


HEADING_LINES = 8


def rejected_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines after a file's heading that ``stage_yields`` drops, as landed, with the first reason that applies.

    Reasons: ``unknown_file`` (not in the manifest), ``bad_period`` (not a month), ``no_value`` (missing, empty
    or ``.``) and ``bad_value`` (any other text that isn't a plain number).
    """
    known = manifest.select("file_name", F.lit(True).alias("known")).distinct()
    reason = (
        F.when(F.col("known").isNull(), "unknown_file")
        .when(parse_month(F.col("period")).isNull(), "bad_period")
        .when(F.coalesce("value", F.lit("")).isin("", "."), "no_value")
        .when(~is_decimal_value(F.col("value")), "bad_value")
    )
    return lines.where(F.col("line_no") > HEADING_LINES).join(known, "file_name", "left").select(
        "file_name", "line_no", "period", "value", "flag", reason.alias("reason")).where(F.col("reason").isNotNull())


# Decay of the fitted curve per year: its hump lies near two and a half years.
CURVE_DECAY = 0.7308


def fit_yield_curves(staged: DataFrame) -> DataFrame:
    """Level, slope and curvature of each curve and month by least squares, and the yields they give at 3 months, 2 and 10 years.

    A month needs four different tenors, one of at most 1 year and one of at least 10.  The three coefficients follow
    from variances and covariances, so the fit is one aggregation that is combined before its shuffle.
    """
    def loadings(t):
        decay = F.exp(-CURVE_DECAY * t)
        f = (1 - decay) / (CURVE_DECAY * t)
        return f, f - decay

    f, h = loadings(F.col("tenor_years"))
    rows = staged.where(F.col("tenor_years") > 0).select("curve", F.col("obs_month").alias("month"), "tenor_years",
                                                         F.col("yield_pct").alias("y"), f.alias("f"), h.alias("h"))
    sums = rows.groupBy("curve", "month").agg(
        F.size(F.collect_set("tenor_years")).cast("bigint").alias("n_tenors"), F.min("tenor_years").alias("shortest"),
        F.max("tenor_years").alias("longest"), *[F.avg(c).alias(f"mean_{c}") for c in "yfh"],
        *[F.covar_pop(a, b).alias(a + b) for a, b in ("ff", "hh", "fh", "fy", "hy")],
    ).where("n_tenors >= 4 AND shortest <= 1 AND longest >= 10")
    fit = sums.withColumn("det", F.expr("ff * hh - fh * fh")).withColumns({
        "slope": F.expr("(fy * hh - hy * fh) / det"), "curvature": F.expr("(hy * ff - fy * fh) / det"),
    }).withColumn("level", F.expr("mean_y - slope * mean_f - curvature * mean_h"))

    def fitted(years: float):
        f, h = loadings(F.lit(years))
        return F.col("level") + F.col("slope") * f + F.col("curvature") * h

    return fit.select(
        "curve", "month", "n_tenors", "level", "slope", "curvature", fitted(0.25).alias("yield_3m_pct"), fitted(2.0).alias("yield_2y_pct"),
        fitted(10.0).alias("yield_10y_pct"), ((fitted(10.0) - fitted(2.0)) * 100).alias("slope_10y_2y_bp"))


# Reference SQL (DuckDB) for staged yields over ``series_lines`` and ``series_files`` views.
STAGE_YIELDS_SQL = r"""
SELECT f.series_key, f.curve, f.tenor_label, CAST(f.tenor_years AS DOUBLE) AS tenor_years,
       make_date(CAST(substr(l.period, 1, 4) AS INT), CAST(substr(l.period, 6, 2) AS INT), 1) AS obs_month,
       CAST(replace(l.value, ',', '.') AS DOUBLE) AS yield_pct
FROM series_lines l JOIN series_files f USING (file_name)
WHERE regexp_full_match(l.period, '[0-9]{4}-[0-9]{2}')
  AND regexp_full_match(l.value, '-?[0-9]+([.,][0-9]+)?')
  AND CAST(substr(l.period, 6, 2) AS INT) BETWEEN 1 AND 12
"""

# Reference SQL (DuckDB) for the daily policy rate.
RATE_DAILY_SQL = """
WITH monthly AS (
  SELECT area, month_start, arg_max(rate_pct, (published_at, rate_pct)) AS rate_pct
  FROM policy_rates WHERE rate_pct IS NOT NULL GROUP BY area, month_start),
spans AS (
  SELECT area, month_start, rate_pct,
         coalesce(lead(month_start) OVER (PARTITION BY area ORDER BY month_start) - 1,
                  DATE '2025-12-31') AS until
  FROM monthly)
SELECT area, CAST(d AS DATE) AS dt, rate_pct
FROM spans, LATERAL unnest(generate_series(month_start, until, INTERVAL 1 DAY)) t(d)
"""

# Reference SQL (DuckDB) for the wide curve (half-year, 1, 5 and 10 years).
YIELD_CURVE_WIDE_SQL = f"""WITH staged AS ({STAGE_YIELDS_SQL})
SELECT curve, obs_month AS month,
       max(CASE WHEN tenor_years = 0.5 THEN yield_pct END) AS yield_05y_pct,
       max(CASE WHEN tenor_years = 1 THEN yield_pct END) AS yield_1y_pct,
       max(CASE WHEN tenor_years = 5 THEN yield_pct END) AS yield_5y_pct,
       max(CASE WHEN tenor_years = 10 THEN yield_pct END) AS yield_10y_pct
FROM staged WHERE tenor_years IN (0.5, 1, 5, 10) GROUP BY 1, 2"""

# Reference SQL (DuckDB) for the long curve of the four wide tenors.
YIELDS_LONG_SQL = f"""WITH staged AS ({STAGE_YIELDS_SQL})
SELECT curve, obs_month AS month, tenor_years, yield_pct FROM staged WHERE tenor_years IN (0.5, 1, 5, 10)"""

# Reference SQL (DuckDB) for the yearly 10y-1y slope in basis points.
YIELD_SLOPE_SQL = f"""WITH staged AS ({STAGE_YIELDS_SQL})
SELECT curve, CAST(year(obs_month) AS INTEGER) AS year,
       (avg(CASE WHEN tenor_years = 10 THEN yield_pct END) - avg(CASE WHEN tenor_years = 1 THEN yield_pct END))
         * 100 AS slope_bp
FROM staged WHERE tenor_years IN (10, 1) GROUP BY 1, 2"""

# Reference SQL (DuckDB) for the rate in force at each month end.
LATEST_RATE_SQL = f"""WITH rd AS ({RATE_DAILY_SQL})
SELECT area, CAST(date_trunc('month', dt) AS DATE) AS m, arg_max(rate_pct, dt) AS rate_pct FROM rd GROUP BY 1, 2"""

# Reference SQL (DuckDB) for the month-over-month rate change.
RATE_CHANGE_MOM_SQL = f"""WITH lr AS ({LATEST_RATE_SQL})
SELECT a.area, a.m, a.rate_pct, a.rate_pct - b.rate_pct AS change_pp
FROM lr a LEFT JOIN lr b ON b.area = a.area AND b.m = CAST(a.m - INTERVAL 1 MONTH AS DATE)"""

# Reference SQL (DuckDB) for the landed lines that staging drops.
YIELD_REJECTS_SQL = r"""
SELECT file_name, line_no, period, value, flag, reason FROM (
  SELECT l.*, CASE
      WHEN file_name NOT IN (SELECT file_name FROM series_files) THEN 'unknown_file'
      WHEN period IS NULL OR NOT regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'bad_period'
      WHEN value IS NULL OR value IN ('', '.') THEN 'no_value'
      WHEN NOT regexp_full_match(value, '-?[0-9]+([.,][0-9]+)?') THEN 'bad_value' END AS reason
  FROM series_lines l WHERE line_no > 8)
WHERE reason IS NOT NULL"""
