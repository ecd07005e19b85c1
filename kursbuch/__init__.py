"""kursbuch: portfolio, risk and rates analytics as Spark DataFrame jobs.

The library turns a landed price feed, yield-curve files, policy rates and
portfolio definitions into clean daily tables, equal-weight backtests with
monthly turnover costs, rolling and full-history risk measures, a German
business calendar and reporting facts.  Every operator is a function from
DataFrames to DataFrames over long tables keyed by series (ticker,
portfolio, curve, area or run), so one Spark job handles any number of
series.

Layout:

- ``sources``   table readers, CSV ingestion with header aliases, sinks
- ``functions`` Column expressions: parsing, calendar parts, statistics
- ``operators`` prices, backtest, risk, rolling windows, rates, calendar,
  reporting measures and per-series models
- ``plans``     end-to-end jobs that read a folder of tables and write results
- ``streaming`` Structured Streaming versions of the price and readings jobs
"""

__version__ = "0.1.0"
