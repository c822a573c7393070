"""Predefined queries over a folder of the service's Parquet tables, using the library's default settings.

Each query takes ``(spark, folder)`` and returns a DataFrame. Any files it writes go to a new folder under
``spark.checkpoint.dir``; use the jobs in ``matinee.plans`` or the command line to choose the output path.

Each module has a ``<module>_sql`` counterpart with equivalent, unoptimised DuckDB SQL used as a reference in tests.
"""
