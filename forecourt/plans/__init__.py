"""Predefined jobs that run against a data directory. Each is a function of `(spark, data_dir)`.

A plan reads its input tables, calls the library and returns a DataFrame. Plans that write tables
use a temporary workspace scoped to the application; the CLI runs the same code against persistent
locations. The accompanying `sql/` directory defines each plan's result in plain SQL.
"""
