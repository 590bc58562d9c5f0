"""Runnable queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

A plan reads the raw tables it needs with their declared schemas and calls
the operators of ``gamelens.operators``.  Where a query's result can be
stated in plain SQL, the SQL sits next to it as a ``*_SQL`` constant (DuckDB
dialect, one view per raw table); the test suite compares the two.
"""
