"""Predefined queries that run the operators and jobs on a directory of the platform's tables.

Every public function in the subpackages takes ``(spark, data_dir)`` and returns a DataFrame. Queries
that run a job write to a new target directory under ``spark.checkpoint.dir``. Queries expressible
in SQL have an equivalent DuckDB statement in the same directory, and the tests compare the results.
"""
