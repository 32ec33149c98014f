"""Spark jobs, organized as one package per subject area.

In each package, ``queries`` holds the entry points, which take ``(spark, data_dir)``, and ``check_sql``
holds the equivalent DuckDB reference queries for the tests. The other modules take DataFrames and paths,
so they can run on any data.
"""
