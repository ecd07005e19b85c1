"""Where a portfolio's value may go, drawn from its own daily returns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A month, a quarter and a year of trading days.
HORIZONS = (21, 63, 252)
# A chance is then off by 0.0035 at most (one standard deviation).
PATHS = 20_000
LEVELS = (0.05, 0.5, 0.95)

PROJECTION = ("portfolio_id bigint, days int, start_value double, mean_value double, p05 double, p50 double, p95 double, "
              "loss_prob double")


def project_value(rows: pa.Table) -> pa.Table:
    """Project one portfolio (portfolio_id, dt, r_port, equity) over all horizons; reruns draw the same paths.

    Quantiles are values that paths reached, never means of two, so they stay right where a few returns repeat.
    """
    rows = rows.sort_by("dt")
    portfolio_id, start = rows.column("portfolio_id")[0].as_py(), rows.column("equity")[-1].as_py()
    growth = 1 + rows.column("r_port").to_numpy()
    rng = np.random.default_rng(portfolio_id % 2 ** 64)
    paths, day, out = np.ones(PATHS), 0, []
    for horizon in HORIZONS:
        for _ in range(day, horizon):
            paths *= growth[rng.integers(0, len(growth), PATHS)]
        day = horizon
        values = start * paths
        low, middle, high = np.quantile(values, LEVELS, method="inverted_cdf")
        out.append((portfolio_id, horizon, start, start * growth.mean() ** horizon, low, middle, high, (values < start).mean()))
    names = [c.split()[0] for c in PROJECTION.split(", ")]
    types = [pa.int64(), pa.int32(), *[pa.float64()] * 6]
    return pa.table({n: pa.array(v, t) for n, v, t in zip(names, zip(*out), types)})


def value_projection(daily: DataFrame) -> DataFrame:
    """Value of every portfolio 21, 63 and 252 trading days ahead: mean, quantiles and the chance of a loss.

    Each future day repeats a day of the portfolio's backtest, all equally likely.  A group is one
    portfolio's daily series, at most one row per calendar day.
    """
    rows = daily.select("portfolio_id", "dt", "r_port", "equity").where(F.col("equity").isNotNull())
    return rows.groupBy("portfolio_id").applyInArrow(project_value, PROJECTION)
