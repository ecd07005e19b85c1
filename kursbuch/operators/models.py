"""Per-series models: seasonal baseline, AR(1) recursion and GARCH(1,1) volatility.

The seasonal baseline is a closed-form Column expression.  The two
recursions are sequential by nature; they run in pandas on Arrow batches, but
never on a whole series at once where the series can be long:

- the AR(1) recursion is split into blocks (calendar months).  Each block is
  solved with a zero start, the carries between blocks are a short
  recursion over block summaries, and a final projection adds each block's
  carry back (``y = local + phi^k * carry``);
- a GARCH fit needs the whole series of one portfolio; a daily series holds
  at most one row per calendar day, which bounds the group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TWO_PI = 2 * math.pi


def affine_scan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """y[i] = a[i] * y[i-1] + b[i] with y[-1] = 0, by recursive doubling (vectorized)."""
    y = np.asarray(b, dtype="float64").copy()
    a = np.asarray(a, dtype="float64").copy()
    n, d = len(y), 1
    while d < n:
        y[d:] = y[d:] + a[d:] * y[:-d]
        a[d:] = a[d:] * a[:-d]
        d *= 2
    return y


# ---------------------------------------------------------------- seasonal baseline

def seasonal_baseline(readings: DataFrame, run_params: DataFrame) -> DataFrame:
    """Baseline (trend plus five sine terms) and residual of every distinct reading.

    t counts whole hours from the run's earliest reading.  The run start is a
    partial aggregate joined back on run_id, so a run with very many readings
    is not gathered into one window partition.
    """
    rows = readings.select("run_id", "ts", "value").distinct()
    starts = rows.groupBy("run_id").agg(F.min("ts").alias("_start"))
    return baseline_from_starts(rows, starts, run_params)


def baseline_expression() -> F.Column:
    """Trend plus five sines of the run parameters at whole-hour offset ``t``.

    The hourly and daily terms both have a 24-hour period (the daily term
    takes ``t mod 168``); both amplitudes are kept.
    """
    tt = F.col("t").cast("double")

    def wave(amp: str, phase, period) -> F.Column:
        return F.col(amp) * F.sin(F.lit(TWO_PI) * phase / period)

    return (
        F.col("trend_slope") * tt
        + wave("cycle_amplitude", tt, F.col("cycle_period_hours"))
        + wave("hourly_amp", F.pmod(F.col("t"), F.lit(24)).cast("double"), F.lit(24.0))
        + wave("daily_amp", F.pmod(F.col("t"), F.lit(168)).cast("double"), F.lit(24.0))
        + wave("weekly_amp", F.pmod(F.col("t"), F.lit(168)).cast("double"), F.lit(168.0))
        + wave("monthly_amp", F.pmod(F.col("t"), F.lit(720)).cast("double"), F.lit(720.0))
    )


def score_readings(rows: DataFrame, run_params: DataFrame) -> DataFrame:
    """Baseline and residual of readings that carry their run start in ``_start``."""
    j = rows.join(run_params, "run_id")
    j = j.withColumn("t", F.expr("timestampdiff(HOUR, _start, ts)").cast("bigint"))
    return j.select("run_id", "ts", "t", "value", baseline_expression().alias("baseline")).withColumn(
        "residual", F.col("value") - F.col("baseline")
    )


def baseline_from_starts(rows: DataFrame, starts: DataFrame, run_params: DataFrame) -> DataFrame:
    """The baseline of readings given each run's start time."""
    return score_readings(rows.join(starts, "run_id"), run_params)


# ---------------------------------------------------------------- AR(1) recursion

def _block_scan(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts")
    phi = float(pdf["phi"].iloc[0])
    y = affine_scan(np.full(len(pdf), phi), pdf["x"].to_numpy())
    return pd.DataFrame({
        "run_id": pdf["run_id"].to_numpy(), "ts": pdf["ts"].to_numpy(), "block": pdf["block"].to_numpy(),
        "residual": pdf["residual"].to_numpy(), "local": y,
        "pos": np.arange(1, len(pdf) + 1, dtype="int64"),
    })


def _carry_scan(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("block")
    phi = float(pdf["phi"].iloc[0])
    # end of block k = phi^len_k * carry_k + local_end_k; carry_{k+1} = end of block k
    decay = np.power(phi, pdf["n"].to_numpy().astype("float64"))
    ends = affine_scan(decay, pdf["local_end"].to_numpy())
    carry = np.concatenate([[0.0], ends[:-1]])
    return pd.DataFrame({"run_id": pdf["run_id"].to_numpy(), "block": pdf["block"].to_numpy(), "carry": carry})


def ar1_filter(scored: DataFrame, run_params: DataFrame) -> DataFrame:
    """y[0] = 0, y[i] = phi * y[i-1] + residual[i] over each run's non-null residuals in time order.

    ``scored`` holds (run_id, ts, residual); phi is the run's ar_coef.
    """
    rows = scored.where(F.col("residual").isNotNull()).select("run_id", "ts", "residual")
    first = rows.groupBy("run_id").agg(F.min("ts").alias("_first"))
    phi = run_params.select("run_id", F.col("ar_coef").cast("double").alias("phi"))
    rows = rows.join(first, "run_id").join(phi, "run_id").select(
        "run_id", "ts", "residual", "phi", F.date_trunc("month", "ts").alias("block"),
        F.when(F.col("ts") == F.col("_first"), F.lit(0.0)).otherwise(F.col("residual")).alias("x"),
    )
    local = rows.groupBy("run_id", "block").applyInPandas(
        _block_scan, "run_id string, ts timestamp_ntz, block timestamp_ntz, residual double, "
                     "local double, pos bigint")
    summary = local.groupBy("run_id", "block").agg(
        F.count("*").alias("n"), F.max_by("local", "ts").alias("local_end")
    ).join(phi, "run_id")
    carries = summary.groupBy("run_id").applyInPandas(
        _carry_scan, "run_id string, block timestamp_ntz, carry double")
    out = local.join(carries, ["run_id", "block"]).join(phi, "run_id")
    y = F.col("local") + F.pow(F.col("phi"), F.col("pos").cast("double")) * F.col("carry")
    return out.select("run_id", "ts", "residual", y.alias("y"))


# ---------------------------------------------------------------- spikes

HOUR_MICROS = 3_600_000_000
# Beyond this exponent a probability is 0 or 1 in double precision anyway.
LARGEST_EXPONENT = 700.0


def run_spikes(scored: DataFrame, run_params: DataFrame) -> DataFrame:
    """Readings that more likely hold an added spike than noise: run_id, ts, value, deviation, probability.

    ``scored`` are the readings with their ``residual``.  A reading is compared with what the readings an hour
    before and after let expect of an AR(1) series (``deviation``).  The probability weighs a spike of the run's
    size, up or down, against none.  Readings meet their neighbours within a day, to which the
    hours next to it are copied, so a very long run spreads over its days.
    """
    means = scored.groupBy("run_id").agg(F.avg("residual").alias("mean"))
    params = run_params.where("noise_std != 0").select(
        "run_id", F.col("ar_coef").alias("phi"), F.abs("spike_magnitude").alias("size"), F.col("spike_prob").alias("p"),
        (F.col("noise_std") ** 2 / (1 + F.col("ar_coef") ** 2)).alias("v"))
    rows = scored.join(means.join(params, "run_id"), "run_id")
    hour = F.expr("INTERVAL 1 HOUR")
    days = F.array_distinct(F.array(F.to_date(F.col("ts") - hour), F.to_date("ts"), F.to_date(F.col("ts") + hour)))
    rows = rows.select("run_id", "ts", "value", "phi", "size", "p", "v", (F.col("residual") - F.col("mean")).alias("x"),
                       F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', ts)").alias("at"), F.explode(days).alias("day"))
    by_time = Window.partitionBy("run_id", "day").orderBy("at")
    near = F.max("x").over(by_time.rangeBetween(-HOUR_MICROS, -HOUR_MICROS)) + F.max("x").over(by_time.rangeBetween(HOUR_MICROS, HOUR_MICROS))
    rows = rows.withColumn("deviation", F.col("x") - F.col("phi") * near / (1 + F.col("phi") ** 2)).where((F.to_date("ts") == F.col("day")) & F.col("deviation").isNotNull())

    def likelihood(direction: int):
        exponent = (direction * F.col("size") * F.col("deviation") - F.col("size") ** 2 / 2) / F.col("v")
        return F.exp(F.greatest(F.least(exponent, F.lit(LARGEST_EXPONENT)), F.lit(-LARGEST_EXPONENT)))

    spike = F.col("p") / 2 * (likelihood(1) + likelihood(-1))
    return rows.select("run_id", "ts", "value", "deviation", (spike / (spike + 1 - F.col("p"))).alias("probability")).where("probability > 0.5")


# ---------------------------------------------------------------- GARCH(1,1)

SCAN_BLOCK = 64


def decay_scan(b: float, x: np.ndarray) -> np.ndarray:
    """y[t] = b * y[t-1] + x[t] with y[-1] = 0 along the last axis, by matrix products over blocks."""
    n = x.shape[-1]
    size = min(SCAN_BLOCK, n)
    blocks = np.zeros((*x.shape[:-1], -(-n // size) * size))
    blocks[..., :n] = x
    blocks = blocks.reshape(*x.shape[:-1], -1, size)
    powers = b ** np.arange(size + 1)
    lag = np.arange(size)[:, None] - np.arange(size)
    y = blocks @ np.where(lag >= 0, powers[np.maximum(lag, 0)], 0.0).T
    if y.shape[-2] > 1:
        carry = decay_scan(powers[size], y[..., -1])
        y[..., 1:, :] += powers[1:] * carry[..., :-1, None]
    return y.reshape(*x.shape[:-1], -1)[..., :n]


def garch_variance(x: np.ndarray, mu: float, omega: float, a: float, b: float) -> np.ndarray:
    """s2[0] = sample variance of x; s2[t] = omega + a * e[t-1]^2 + b * s2[t-1]."""
    return decay_scan(b, np.concatenate([[np.var(x, ddof=1)], omega + a * (x[:-1] - mu) ** 2]))


def _unpack(theta: np.ndarray) -> tuple[float, float, float, float]:
    """(mu, omega, a, b) from unbounded numbers: a + b and a's share of it are logistic."""
    mu, log_omega, u_s, u_p = theta
    s = 1.0 / (1.0 + math.exp(-u_s))
    p = 1.0 / (1.0 + math.exp(-u_p))
    return float(mu), math.exp(log_omega), s * p, s * (1.0 - p)


def garch_loss(theta: np.ndarray, x: np.ndarray) -> tuple[float, np.ndarray]:
    """Negative log-likelihood, and each day's derivative of it by the four unbounded parameters."""
    if not np.all(np.isfinite(theta)) or np.abs(theta[1:]).max() > 50:
        return math.inf, np.zeros((4, len(x)))
    mu, omega, a, b = _unpack(theta)
    e = x - mu
    s2 = garch_variance(x, mu, omega, a, b)
    if not np.all(s2 > 0):
        return math.inf, np.zeros((4, len(x)))
    steps = np.zeros((4, len(x)))
    steps[:, 1:] = -2 * a * e[:-1], np.ones(len(x) - 1), e[:-1] ** 2, s2[:-1]
    by_mu, by_omega, by_a, by_b = 0.5 * (1 / s2 - e * e / s2 ** 2) * decay_scan(b, steps)
    s, p = a + b, a / (a + b)
    slopes = np.stack([by_mu - e / s2, by_omega * omega, (1 - s) * (a * by_a + b * by_b), s * p * (1 - p) * (by_a - by_b)])
    return 0.5 * float(np.sum(np.log(2 * math.pi * s2) + e * e / s2)), slopes


def descend(loss, start: np.ndarray, max_steps: int = 100, tol: float = 1e-7) -> tuple[float, np.ndarray]:
    """Smallest loss found and where, by quasi-Newton steps (BFGS) whose first curvature comes from the days' derivatives."""
    at, (value, slopes) = start, loss(start)
    slope, curvature = slopes.sum(1), slopes @ slopes.T
    inverse = np.linalg.inv(curvature + 1e-8 * (np.trace(curvature) + 1) * np.eye(len(at)))
    for _ in range(max_steps):
        step = -inverse @ slope
        gain = -slope @ step
        if not gain > tol:
            break
        size = min(1.0, 3.0 / np.abs(step).max())
        while size > 1e-10:
            new_value, slopes = loss(at + size * step)
            if new_value <= value - 1e-4 * size * gain:
                break
            size /= 2
        else:
            break
        move, turn = size * step, slopes.sum(1) - slope
        at, value, slope = at + move, new_value, slope + turn
        along = move @ turn
        if along > 1e-12:
            keep = np.eye(len(at)) - np.outer(move, turn) / along
            inverse = keep @ inverse @ keep.T + np.outer(move, move) / along
    return value, at


def fit_garch(x: np.ndarray) -> tuple[float, float, float, float]:
    """Maximum-likelihood (mu, omega, a, b) of a constant-mean Gaussian GARCH(1,1), the best from several starts.

    The last starts lie where shocks have next to no effect and the variance only drifts from its first value: the
    likelihood is flat around there, and returns without clusters of volatility often fit best in that corner.
    """
    var = float(np.var(x, ddof=1))

    def loss(theta: np.ndarray) -> tuple[float, np.ndarray]:
        return garch_loss(theta, x)

    found = []
    for a, b in ((0.05, 0.90), (0.30, 0.40), (0.02, 0.97), (0.001, 0.998), (1e-6, 0.9999), (1e-6, 0.99)):
        start = [float(np.mean(x)), math.log(max(var * (1 - a - b), 1e-12)), math.log((a + b) / (1 - a - b)), math.log(a / b)]
        found.append(descend(loss, np.array(start), max_steps=12))
    leading = sorted(found, key=lambda f: f[0])[:4]
    return _unpack(min((descend(loss, at) for _, at in leading), key=lambda f: f[0])[1])


def _garch_group(pdf: pd.DataFrame, min_obs: int) -> pd.DataFrame:
    pdf = pdf.sort_values("dt")
    if len(pdf) < min_obs:
        return pd.DataFrame({"portfolio_id": pd.Series([], dtype="int64"), "dt": pd.Series([], dtype="object"),
                             "cond_vol": pd.Series([], dtype="float64")})
    x = 100.0 * pdf["r_port"].to_numpy(dtype="float64")
    mu, omega, a, b = fit_garch(x)
    s2 = garch_variance(x, mu, omega, a, b)
    return pd.DataFrame({"portfolio_id": pdf["portfolio_id"].to_numpy(), "dt": pdf["dt"].to_numpy(),
                         "cond_vol": np.sqrt(s2) / 100.0})


def garch_volatility(daily: DataFrame, min_obs: int = 300) -> DataFrame:
    """Daily conditional volatility of every portfolio with at least ``min_obs`` returns."""
    rows = daily.where(F.col("r_port").isNotNull()).select("portfolio_id", "dt", "r_port")
    return rows.groupBy("portfolio_id").applyInPandas(
        lambda pdf: _garch_group(pdf, min_obs), "portfolio_id bigint, dt date, cond_vol double")


# Reference SQL (DuckDB) for the seasonal baseline of distinct readings.
SEASONAL_BASELINE_SQL = """
WITH r AS (SELECT DISTINCT run_id, ts, value FROM readings),
s AS (SELECT run_id, min(ts) AS start FROM r GROUP BY 1),
j AS (SELECT r.run_id, r.ts, r.value, CAST(date_diff('hour', s.start, r.ts) AS BIGINT) AS t, p.*
      FROM r JOIN s USING (run_id) JOIN run_params p USING (run_id)),
b AS (SELECT run_id, ts, t, value,
             trend_slope * t + cycle_amplitude * sin(2 * pi() * t / cycle_period_hours)
             + hourly_amp * sin(2 * pi() * (t % 24) / 24) + daily_amp * sin(2 * pi() * (t % 168) / 24)
             + weekly_amp * sin(2 * pi() * (t % 168) / 168) + monthly_amp * sin(2 * pi() * (t % 720) / 720)
             AS baseline
      FROM j)
SELECT run_id, ts, t, value, baseline, value - baseline AS residual FROM b
"""

# Reference SQL (DuckDB) for the AR(1) recursion over non-null residuals (recursive CTE).
AR1_FILTER_SQL = f"""
WITH RECURSIVE base AS ({SEASONAL_BASELINE_SQL}),
x AS (SELECT b.run_id, b.ts, b.residual, CAST(p.ar_coef AS DOUBLE) AS phi,
             row_number() OVER (PARTITION BY b.run_id ORDER BY b.ts) AS i
      FROM base b JOIN run_params p USING (run_id) WHERE b.residual IS NOT NULL),
rec AS (SELECT run_id, ts, residual, phi, i, 0.0::DOUBLE AS y FROM x WHERE i = 1
        UNION ALL
        SELECT x.run_id, x.ts, x.residual, x.phi, x.i, x.phi * rec.y + x.residual
        FROM rec JOIN x ON x.run_id = rec.run_id AND x.i = rec.i + 1)
SELECT run_id, ts, residual, y FROM rec
"""

# Reference SQL (DuckDB) for the spikes of every run.
RUN_SPIKES_SQL = f"""
WITH base AS ({SEASONAL_BASELINE_SQL}),
x AS (SELECT run_id, ts, value, residual - avg(residual) OVER (PARTITION BY run_id) AS x FROM base),
d AS (SELECT x.run_id, x.ts, x.value, p.spike_prob AS p, p.spike_magnitude AS m, noise_std * noise_std / (1 + ar_coef * ar_coef) AS v,
             x.x - ar_coef * (b.x + a.x) / (1 + ar_coef * ar_coef) AS d
      FROM x JOIN x b ON b.run_id = x.run_id AND b.ts = x.ts - INTERVAL 1 HOUR
      JOIN x a ON a.run_id = x.run_id AND a.ts = x.ts + INTERVAL 1 HOUR
      JOIN run_params p ON p.run_id = x.run_id WHERE noise_std <> 0 AND x.x + a.x + b.x IS NOT NULL),
w AS (SELECT *, p / 2 * (exp(least((m * d - m * m / 2) / v, 700)) + exp(least((-m * d - m * m / 2) / v, 700))) AS a FROM d)
SELECT run_id, ts, value, d AS deviation, a / (a + 1 - p) AS probability FROM w WHERE a / (a + 1 - p) > 0.5"""
