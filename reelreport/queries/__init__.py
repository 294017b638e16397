"""Preconfigured queries that run every job and analysis for the summer 2005 report.

Each takes ``(spark, data_dir)``, reads the input tables from that directory and returns a
DataFrame. Those that write tables use a new directory under ``spark.checkpoint.dir``, which lasts
until the application ends. The queries also serve as usage examples for the library.

Each module has a ``*_sql`` counterpart that computes the same results in plain DuckDB SQL. The
tests compare the two.
"""
