"""Predefined jobs that run on a directory of input tables.

Each job is a function ``(spark, data_dir, ...)`` that returns its main result. A job that also
writes tables takes ``out_dir``; if it is omitted, they go to a directory under
``spark.checkpoint.dir`` that exists for the lifetime of the application. The ``*_sql`` modules
provide DuckDB SQL reference implementations of many results, which the tests compare the jobs with.
"""
