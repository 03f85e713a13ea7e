"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write to a
new directory in the shared scratch space, so ``data_dir`` is never modified. Where the result can
be expressed in SQL, an accompanying ``*_SQL`` constant holds the DuckDB equivalent, and the tests
compare the two.
"""
