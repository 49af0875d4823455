"""Predefined queries that run the jobs and operators on a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. It uses the fixed timestamp in
``settings`` and writes any output to a new warehouse in the shared directory, so its result
depends only on the input. Each module has a matching ``*_sql`` module with equivalent DuckDB SQL,
which the tests use as the reference implementation.
"""
