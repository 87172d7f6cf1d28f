"""Predefined queries. Each takes a SparkSession and a data folder and returns a DataFrame.

The queries apply the operators and jobs to the folder's tables using the parameters in
``settings``. Batch and streaming jobs write to a new folder under ``spark.checkpoint.dir``.

Most queries have a companion constant with the equivalent DuckDB SQL. This reference SQL is written
for clarity rather than scale, and the tests verify that the query returns the same result.
"""
