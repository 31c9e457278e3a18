"""Built-in queries that run the library on a folder of Parquet tables.

Every query takes ``(spark, table_dir)`` and returns a DataFrame. Queries that write tables, models
or streams store them in the folder set by ``spark.reviewprep.workFolder`` and resume from there.
If that is unset, each run uses a new folder under ``spark.checkpoint.dir``.

Each module's companion ``*_sql`` module computes the same results in plain DuckDB SQL. It is an
independent reference implementation for the tests and is not run by any job.
"""
