"""Batch jobs. Each takes a SparkSession and the directory containing the logs, and returns a DataFrame.

Each ``*_sql`` module holds DuckDB reference queries for the matching job module; the tests compare their results.
"""
