"""Predefined queries and jobs over a directory of retail tables.

Every function takes ``(spark, source)`` and returns its main result. Jobs also take an ``output``
directory, where they publish that result and their reports; it defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide independent reference implementations in
DuckDB SQL for the tests to compare against.
"""
