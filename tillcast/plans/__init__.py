"""Batch jobs over the retail chain's tables.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write tables or
reports take an ``output_dir``. Each ``<name>_sql`` module is a DuckDB SQL reference implementation of the jobs
in ``<name>``, and the tests compare their results.
"""
