"""Predefined queries over the standard input tables.

Each takes ``(spark, data_dir)``, where ``data_dir`` contains the tables defined in ``sources.tables``, and
returns a DataFrame. Queries that write data use a new directory under ``spark.checkpoint.dir``.
Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, which the tests use as a reference.
"""
