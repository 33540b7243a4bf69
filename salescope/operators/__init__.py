"""Analyses as functions from DataFrames to DataFrames.

Every operator takes the clean line table (or a table derived from it) and
returns a plan; at most counts and bounded samples (rank boundaries) reach
Spark's driver, never the rows themselves.  Modules also hold the DuckDB SQL
that states the same result, used by the tests.
"""
