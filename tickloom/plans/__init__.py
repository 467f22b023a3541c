"""Predefined jobs that run on a directory of tables.

Every public function takes ``(spark, data_dir)``, passes the tables in that directory to the
library and returns a DataFrame. Jobs that write tables also take an ``output_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules hold equivalent DuckDB reference queries. The tests compare the results.
"""
