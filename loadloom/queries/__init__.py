"""Predefined queries over a data folder that holds each input table as ``<name>.parquet``.

A query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
output to a new folder under ``spark.checkpoint.dir`` and never modify the data folder.

Each query module has a matching ``*_sql`` module with equivalent DuckDB SQL, which the tests
use as an independent reference implementation.
"""
