"""Predefined queries over a directory of landed tables. Each is a function that takes ``(spark, data_dir)``.

Queries that depend on the rules or the date also take a :class:`forecourt.queries.period.Period`, which defaults to
the period of the sample tables. Queries that run a job write to a scratch directory.

If a query can be expressed in plain SQL, it is followed by a reference implementation, ``<NAME>_SQL``, written in
DuckDB's dialect and not optimized for scale. The tests compare each query's result with its reference SQL.
"""
