"""Incident analytics on Spark.

Cleans raw crime-incident exports, classifies offences by severity with
ordered keyword rules, loads partitioned, bucketed and row-keyed tables and
computes versioned statistics, all as Spark DataFrame and SQL plans.

Layout:

- ``blotter.functions``: Column -> Column helpers (missing tokens, time and
  number parsing, city normalisation, severity rules).
- ``blotter.operators``: DataFrame -> DataFrame steps (cleaning, statistics,
  quality reports, approximate statistics, update classification).
- ``blotter.sources``: reading and writing tables, CSV files and JDBC.
- ``blotter.plans``: runnable jobs ``job(spark, data_dir)`` that read the
  input tables from ``data_dir`` and return a result DataFrame.
- ``blotter.streaming``: Structured Streaming jobs over delivered updates.
"""

__version__ = "0.1.0"
