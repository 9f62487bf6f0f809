"""weeklycast: weekly sales panels and per-series seasonal ARIMA forecasts on Spark.

The library turns raw invoice lines into gap-free weekly series per store, product,
category or store-item, adds calendar and noise regressors, and fits an automatically
selected regression with seasonal ARIMA errors to every series in parallel.

Layout:

* ``functions``  column expressions: date parsing, week starts, seeded noise, exact sums.
* ``sources``    readers and writers: parquet tables, raw CSV drop files, panel CSV.
* ``operators``  DataFrame-to-DataFrame building blocks: aggregates, panels, series,
                 the seasonal ARIMA model and smoothed forecasts.
* ``plans``      named jobs that read the source tables from a folder and return results.
* ``streaming``  Structured Streaming versions of the ingest and aggregation jobs.
"""

__version__ = "0.2.0"
