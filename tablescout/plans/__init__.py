"""Named queries with the signature ``(spark, data_dir) -> DataFrame``.

Each query runs a job or operator on a directory of input tables and writes any output to a new
work directory. For a module ``x``, ``x_sql`` holds the equivalent DuckDB SQL that the tests compare against.
"""
