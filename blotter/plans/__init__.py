"""Runnable jobs.

Every job has the signature ``job(spark, data_dir)``: it reads its input
tables from ``data_dir`` (one ``<table>.parquet`` data set per table) and
returns the result as a DataFrame. Jobs that store tables write them under the
session's shared folder (see :func:`blotter.session.shared_dir`).
"""
