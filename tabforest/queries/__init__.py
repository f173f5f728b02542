"""Job entry points that run against the standard tables in a data directory.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Jobs write any
output to a new scratch folder; to write to a permanent location, call :mod:`tabforest.plans` or use
the CLI. Each module has a companion ``<module>_sql`` with equivalent DuckDB queries, where the
results can be expressed in SQL, as an independent check.
"""
