"""Jobs and reports. Each takes a SparkSession and an input directory and returns a DataFrame.

Each ``x_sql`` module is a DuckDB SQL reference implementation of module ``x``, which the tests use
to verify results independently.
"""
