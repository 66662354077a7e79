"""Ordering operators that stay distributed.

A window without ``partitionBy`` pulls every row into one task.  The helpers
here avoid that:

* ``top_k`` uses a bounded sort (``orderBy().limit()``, a per-partition
  top-k followed by a merge of at most k rows per partition).
* ``top_k_per_group`` ranks inside partitions or salted sub-groups first, so a hot
  group is spread over many tasks, then ranks the few survivors per group.
* ``global_rank`` and ``running_sums`` sort with a range partitioner, number
  the rows inside each partition, and add per-partition offsets computed from
  one small aggregate (one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.session import checkpoint_root

_POS_MASK = (1 << 33) - 1

#: Spark's default limit for ranking inside each partition first (``spark.sql.optimizer.windowGroupLimitThreshold``).
LOCAL_RANKS = 1_000


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, with a 1-based rank when asked."""
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_buckets: int = 32,
) -> DataFrame:
    """Rows ranked 1..k inside each group, with 1-based ``rank_col``.

    ``order`` must be a total order inside each group.  Up to ``LOCAL_RANKS``, Spark
    keeps only the first ``k`` rows of a group in each partition before it moves them.
    For more, rows are first ranked inside (group, salt) sub-groups, where the salt is a hash of the whole row,
    so a group holding a large share of the data is split across tasks.
    """
    group_cols = list(group_cols)
    if k <= LOCAL_RANKS:
        return df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))).filter(F.col(rank_col) <= k)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group_cols, "_salt").orderBy(*order))
    ).filter(F.col("_r") <= k)
    return (
        first.drop("_salt", "_r")
        .withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
        .filter(F.col(rank_col) <= k)
    )


def _numbered(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort, then tag each row with its partition and position in it.

    The numbering is frozen with a reliable checkpoint so that later reads
    (offsets, final rows) see the same assignment even if a task is rerun.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.sort(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(_POS_MASK))
    )
    return ordered.checkpoint(eager=True)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Consecutive 1-based positions (``long``) under a total ``order`` (ties broken by the caller)."""
    numbered = _numbered(df, order)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"),
    )
    # One row per partition: a size bound that holds at any data volume.
    ranked = numbered.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(rank_col, F.col("_offset") + F.col("_pos") + 1).drop(
        "_mid", "_pid", "_pos", "_offset"
    )


def running_sums(
    df: DataFrame, order: Sequence[Column], sum_cols: Sequence[str], prefix: str = "cum_"
) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` under a total ``order``."""
    numbered = _numbered(df, order)
    totals = numbered.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_pid = Window.orderBy("_pid")
    offsets = totals.select(
        "_pid", *[(F.sum(f"_t_{c}").over(w_pid) - F.col(f"_t_{c}")).alias(f"_o_{c}") for c in sum_cols]
    )
    within = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = numbered.join(F.broadcast(offsets), "_pid")
    for c in sum_cols:
        out = out.withColumn(f"{prefix}{c}", F.sum(c).over(within) + F.col(f"_o_{c}"))
    return out.drop("_mid", "_pid", "_pos", *[f"_o_{c}" for c in sum_cols])
