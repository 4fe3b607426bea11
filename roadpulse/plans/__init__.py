"""Named queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a batch or streaming job write to a new output directory in the shared workspace and
return the written data. Where a query can be expressed in plain SQL, the matching ``*_sql`` module
provides a DuckDB reference implementation, and the tests compare the two results.
"""
