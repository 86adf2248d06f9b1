"""Jobs: each reads the tables under one root folder and returns a DataFrame.

Every job function takes ``(spark, root, **params)``; ``root`` is the folder
holding ``<table>.parquet``.  Where a job's result can be stated in plain SQL
the module keeps that SQL beside it as ``<NAME>_SQL``, written for DuckDB
over views named after the tables; tests run both and compare.
"""
