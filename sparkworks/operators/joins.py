"""Joins whose broadcast side is checked for size first.

A broadcast join ships one side to every executor, so it is only safe when
that side is known to be small.  ``size_checked_join`` counts the candidate
side and broadcasts it only below a row limit; above the limit it leaves the
join to the planner, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 200_000


def size_checked_join(
    left: DataFrame,
    right: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``left`` with ``right``, broadcasting ``right`` only when it is small."""
    if right.count() <= max_rows:
        right = F.broadcast(right)
    return left.join(right, on, how)


def join_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join on one key; duplicate keys multiply rows."""
    return left.join(right, key, "inner")


def lookup_names(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Many-to-one left lookup; keys missing from ``dim`` give nulls.

    ``dim`` must hold at most one row per key.
    """
    return df.join(dim, key, "left")
