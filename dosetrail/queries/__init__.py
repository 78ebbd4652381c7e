"""Named queries over a directory of the standard tables, each a function of ``(spark, data_dir)``.

Queries that run a job use a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide
equivalent DuckDB SQL, which the tests use as an independent reference implementation.
"""
