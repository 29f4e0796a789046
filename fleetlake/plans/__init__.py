"""Runnable jobs. Each takes ``(spark, data_dir)``, reads the tables of that folder
(``<data_dir>/<table>.parquet``), pins the session to UTC and returns a DataFrame.

Jobs that land or rewrite tables write under the shared checkpoint folder
(``spark.checkpoint.dir``), in a new folder per run, and return what they wrote.
"""
