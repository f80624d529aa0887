"""Spark SQL expression builders for row-level rules.

Each builder takes column names or expressions as strings and returns a SQL string for use in
``selectExpr``, ``where``, ``spark.sql`` or :func:`tarnwatch.operators.columns.with_columns`. The
expressions use only built-in functions, so they run in the JVM in both batch and streaming queries.
"""
