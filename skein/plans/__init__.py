"""Ready-made jobs over the platform's tables.

Each job is a function ``job(spark, root)`` where ``root`` is the folder holding the
tables as ``<name>.parquet``. Jobs return lazy DataFrames. Where a result can be
stated in SQL, the SQL is kept beside the job as a module constant; the tests run it
in DuckDB over the same Parquet files and compare.
"""
