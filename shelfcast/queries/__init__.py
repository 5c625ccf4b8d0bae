"""Named queries over a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output accept an ``output_dir``, which defaults to a new directory in shared
scratch storage. Where a query can be expressed in plain SQL, an adjacent ``*_SQL`` constant holds
a DuckDB reference implementation, and the tests check that both return the same result.
"""
