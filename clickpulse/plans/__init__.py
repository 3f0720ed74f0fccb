"""Jobs over the shop's tables: each function takes a session and the folder of
parquet tables and returns the job's result as a DataFrame.

Modules that can state a job's result in SQL keep that SQL beside the job as
a ``*_SQL`` constant, written for DuckDB over the same tables; the tests run
both and compare.
"""
