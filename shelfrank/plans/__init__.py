"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write output also take
``output_dir``. Each ``*_sql`` module defines the expected results of its sibling module in plain DuckDB SQL; the tests
validate the jobs against these reference queries.
"""
