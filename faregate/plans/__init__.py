"""Predefined queries over a dataset directory.

A query is a function that takes ``(spark, data_dir)`` and returns a DataFrame.
Intermediate data is written to fresh scratch space, so queries are safe to run at any time.
Where a result can be specified exactly, a ``*_SQL`` constant next to the function holds the
reference query in DuckDB SQL, and the tests compare the two results.
"""
