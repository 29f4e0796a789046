"""Batch operators: each takes DataFrames of the landed tables and returns a DataFrame.

They are built from Spark's own expressions, joins, aggregates and windows, so Catalyst
prunes columns, pushes filters into the Parquet scan and plans partial aggregation.
Per-device ordered work goes through ``sequence``, which keeps a hot device id from
landing in one task.
"""
