"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)``.

They run the operators and jobs on those tables, using the configuration in ``settings``. Each
module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL that tests use as a reference.
"""
