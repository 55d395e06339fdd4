"""Scalar Spark SQL expression builders that use only built-in functions.

Each helper takes and returns SQL expression strings, so it works with ``selectExpr``, ``where``,
``F.expr`` and ``spark.sql``, in both batch and streaming queries.
"""
