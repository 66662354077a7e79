"""Intermediate tables that outlive a lost executor.

A job that reads an intermediate result more than once writes it to the shared
checkpoint folder and reads it back, so a lost executor costs a reread and not
a recomputation from the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.session import new_scratch_path

#: Rows of a few fixed-width columns that every executor can hold at once.
SMALL_ROWS = 1_000_000

_made: list[str] = []


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    _made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_saved(spark: SparkSession) -> None:
    """Remove the tables that this process has saved; results that still read them end."""
    while _made:
        path = spark._jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``rows`` rows; else leave the join to Spark.

    ``df`` should be saved and have fixed-width columns, so the row count is cheap
    and bounds the bytes.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def row_key(*columns: str):
    """A 64-bit key of a row's content; rows equal in ``columns`` share it and any decision."""
    return F.xxhash64(*columns)
