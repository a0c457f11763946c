"""Spark SQL expression builders.

Each takes column names or expressions as strings and returns a SQL string for ``selectExpr``,
``filter``, ``F.expr`` or ``spark.sql``. All of the expressions are evaluated in the JVM.
"""
