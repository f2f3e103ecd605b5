"""End-to-end jobs, one package per domain.

In each package, the job modules take DataFrames or paths, `queries` binds them to a directory of Parquet tables
as functions of `(spark, data_dir)`, and `sql` defines the expected results of those queries in DuckDB SQL.
"""
