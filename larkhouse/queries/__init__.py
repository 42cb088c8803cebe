"""Entry points for every model, report and job. Each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` is an input folder (see ``sources.inputs``) and is never modified. Jobs write their tables to a
new folder under ``spark.checkpoint.dir``, so these functions are safe to run on production inputs.

Constants ending in ``_SQL`` are reference implementations in plain DuckDB SQL, written for clarity
rather than scale. The tests compare each function with its reference query.
"""
