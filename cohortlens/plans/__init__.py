"""Batch jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that persist data also take an output directory, which defaults to a new directory
under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds plain DuckDB SQL reference queries for the corresponding job module.
The tests compare the jobs' results against these queries.
"""
