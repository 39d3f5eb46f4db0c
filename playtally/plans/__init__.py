"""Named queries over a snapshot directory. Each is a function that takes ``(spark, data_dir)``.

Queries that write data use a scratch warehouse under ``spark.checkpoint.dir``, so the snapshot is
never modified. Where a query can be expressed in plain SQL, a ``_SQL`` constant next to the function
provides an unoptimized DuckDB reference implementation, which the tests compare results against.
"""
