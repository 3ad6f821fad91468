"""The five case studies as Spark jobs.

Each module holds a study class whose methods return lazy DataFrames over the study's tables,
and module-level functions ``name(spark, data_dir)`` that read the tables from ``data_dir`` and
return one answer. A sibling ``*_sql`` module holds an independent DuckDB formulation of each
answer, used by the tests to check the Spark jobs.
"""
