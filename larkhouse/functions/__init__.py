"""Spark SQL expression builders that use only built-in functions.

Each takes and returns SQL strings, so it works with ``selectExpr``, ``where``, ``expr`` and ``spark.sql``.
Building a plan this way also takes a tenth of the JVM calls that ``Column`` objects need, which matters
for streaming jobs that rebuild the plan for every micro-batch.
"""
