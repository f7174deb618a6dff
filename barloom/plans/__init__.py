"""Job definitions. Each job takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output accept ``output_dir``, defaulting to a temporary directory that lasts for the lifetime of the
application. Each ``*_sql`` module provides DuckDB SQL reference queries for the corresponding job module, and the tests
check that the results match.
"""
