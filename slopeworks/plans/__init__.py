"""Predefined jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables defined in :data:`slopeworks.sources.tables.SCHEMAS`. Jobs that
write output use a new folder under ``spark.checkpoint.dir``. The ``*_sql`` modules are reference
implementations in DuckDB SQL that compute the same results row by row and step by step; the tests
compare the two.
"""
