"""trendspark: a PySpark engine for daily trending-video snapshots.

Subpackages:
    sources    readers and writers (Parquet/ORC tables, headed CSV, multi-line JSON)
    functions  column expressions (timestamps, language rule, exact rounded measures)
    operators  DataFrame operators (cleaning, collapse, lookup, ranking, quantiles)
    plans      the ETL, analyses, reports, profiles, quality checks, store and jobs
    streaming  Structured Streaming jobs over arriving snapshot files

`trendspark.queries` exposes every query as fn(spark, folder); `trendspark.job`
is the command-line batch entry point.
"""

__version__ = "0.1.0"
