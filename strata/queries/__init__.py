"""Predefined queries that run the jobs on a shop export, each a function of ``(spark, data_dir)``.

A query that writes data creates a new lake under the shared directory and returns the stored result.
The constant ``<NAME>_SQL`` is the DuckDB reference SQL for the query ``<name>``. It is independent of
the library's logic, and the tests compare the two results.
"""
