"""Predefined queries over a folder of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. A query that runs a
job writes that job's output to scratch space, never to ``data_dir``.

When a query can be expressed in SQL, a ``*_SQL`` constant next to it holds the DuckDB equivalent,
over views named after the tables. The tests compare each query's result with this reference SQL.
"""
