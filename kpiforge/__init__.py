"""kpiforge: data quality, KPI reporting and planning analytics on Spark.

The package turns raw retail order exports and a monthly fleet report into
clean tables, audits, dashboard reports and deterministic what-if projections.
Every operator is a function from DataFrames to DataFrames built from Spark's
own expressions, so Catalyst plans it and executors run it at cluster scale.

Layout:
    functions  column expressions shared by the operators (text, numbers, dates)
    sources    readers and writers: raw tables, CSV, warehouse tables, manifests
    operators  audits, cleaning, joins, features, reports, time series, planning
    plans      whole jobs taking (spark, data_dir) that read the raw tables
    streaming  Structured Streaming jobs over arriving raw order lines
"""

__version__ = "0.1.0"
