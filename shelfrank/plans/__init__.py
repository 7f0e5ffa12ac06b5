"""Predefined queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also take an
``out_dir``, which defaults to a scratch directory that lasts for the lifetime of the Spark application. Each
query module has a matching ``*_sql`` module with the equivalent DuckDB SQL, used as a reference in tests.
"""
