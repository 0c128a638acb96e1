"""Built-in jobs over a folder of Parquet tables: each is ``job(spark, data_dir) -> DataFrame``.

Jobs that write output use a new folder under ``spark.checkpoint.dir``. For jobs with an exact
expected result, the matching ``*_sql`` module provides a DuckDB reference query for the tests.
"""
