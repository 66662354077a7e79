"""Named queries over the project's tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the
Parquet tables it needs from ``data_dir`` and returns its result lazily
(fits, graph loops and round trips run their Spark jobs while the frame is
built).  Where plain SQL can state the result, a ``*_SQL`` constant beside the
query holds it; the tests run it in DuckDB over the same tables.
"""
