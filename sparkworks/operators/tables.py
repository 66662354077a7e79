"""Table operators: projection, filters, casts, views, aggregates and previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.ranking import top_k

#: Rows of a partition in which whole rows are compared.
ROWS_PER_PART = 250_000


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep only the listed columns, in order."""
    return df.select(*cols)


def filter_sql(df: DataFrame, predicate: str) -> DataFrame:
    """Keep rows where a SQL predicate is true; null fails it."""
    return df.filter(predicate)


def filter_rows(df: DataFrame, *conds: Column) -> DataFrame:
    """Keep rows passing every condition."""
    for c in conds:
        df = df.filter(c)
    return df


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an old-to-new mapping; other columns stay."""
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, spec: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add or replace columns ``out = try_cast(col as type)``; bad text gives null.

    Text is cast to integer types through a decimal, so ``'1.7'`` gives 1.
    """
    cols = {}
    for out, (src, kind) in spec.items():
        c = F.col(src)
        if kind in ("int", "integer", "long", "bigint", "short", "smallint"):
            c = F.when(
                F.col(src).cast("string").isNotNull(),
                c.cast("string").try_cast("decimal(38,10)").try_cast(kind),
            )
        else:
            c = c.try_cast(kind)
        cols[out] = c
    return df.withColumns(cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove the listed columns."""
    return df.drop(*cols)


def drop_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a null or NaN in any listed column (all when omitted)."""
    cols = list(cols) if cols else df.columns
    keep = F.lit(True)
    for c in cols:
        v = F.col(c)
        keep = keep & v.isNotNull()
        if dict(df.dtypes)[c] in ("double", "float"):
            keep = keep & ~F.isnan(v)
    return df.filter(keep)


def drop_marked(df: DataFrame, col: str, marker: str = "?") -> DataFrame:
    """Remove rows whose value, as text, is exactly the marker; nulls stay."""
    return df.filter(~F.col(col).cast("string").eqNullSafe(F.lit(marker)))


def drop_sentinel_rows(df: DataFrame, cols: Sequence[str], floor: float = -1.0) -> DataFrame:
    """Keep rows where every listed column is greater than ``floor`` (null fails)."""
    keep = F.lit(True)
    for c in cols:
        keep = keep & F.coalesce(F.col(c) > F.lit(floor), F.lit(False))
    return df.filter(keep)


def exclude_by_map_key(df: DataFrame, map_col: str, key: str, value: str) -> DataFrame:
    """Remove rows whose map entry ``key`` equals ``value``; rows lacking the key stay."""
    return df.filter(~F.try_element_at(F.col(map_col), F.lit(key)).eqNullSafe(F.lit(value)))


def binarize_label(df: DataFrame, col: str, positive, out_col: str = "label") -> DataFrame:
    """1.0 where ``col`` equals ``positive``, else 0.0 (nulls included)."""
    return df.withColumn(
        out_col, F.when(F.col(col).eqNullSafe(F.lit(positive)), 1.0).otherwise(0.0)
    )


def sql_over_view(spark: SparkSession, df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` as session view ``name`` and run ``query`` over it."""
    df.createOrReplaceTempView(name)
    return spark.sql(query)


def share_view(df: DataFrame, name: str) -> None:
    """Register ``df`` as a global view, readable from any session as ``global_temp.name``."""
    df.createOrReplaceGlobalTempView(name)


def count_rows(df: DataFrame, out_col: str = "n") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(out_col))


def count_by(df: DataFrame, keys: Sequence[str], out_col: str = "n") -> DataFrame:
    """Rows per group; null is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out_col))


def sum_column(df: DataFrame, col: str, out_col: str | None = None) -> DataFrame:
    """Sum over all rows; null on empty input."""
    return df.agg(F.sum(col).alias(out_col or f"total_{col}"))


def sum_by_key(df: DataFrame, key: str, value: str, out_col: str = "n") -> DataFrame:
    """Sum of ``value`` per key (a keyed reduce by addition)."""
    return df.groupBy(key).agg(F.sum(value).alias(out_col))


def dealt_rows(df: DataFrame) -> DataFrame:
    """``df`` with equal rows in one partition, and about ``ROWS_PER_PART`` rows in each.

    A later aggregate by all columns needs no other shuffle, and its tables stay small at any size.
    """
    return df.repartition(max(1, -(-df.count() // ROWS_PER_PART)), *df.columns)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct over the whole (projected) row; nulls equal nulls."""
    return df.select(*cols).distinct() if cols else dealt_rows(df).distinct()


def arg_max(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """The row with the largest non-null value; ties go to the smallest id.

    One aggregate of ``min(struct(-value, id))``: no sort, no single task.
    """
    best = df.filter(F.col(value_col).isNotNull()).agg(F.min(F.struct((-F.col(value_col)).alias("v"), F.col(id_col).alias("i"))).alias("b"))
    return best.select(F.col("b.i").alias(id_col), (-F.col("b.v")).alias(value_col))


def describe_columns(df: DataFrame, cols: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, one pass.

    Statistics use non-null values only and come back as doubles, one row per
    column (unlike ``DataFrame.describe``, which returns text).
    """
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias(name_col),
                F.col(f"{c}__n").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__sd").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in cols
        ]
    )
    return wide.select(F.inline(rows))


def preview(df: DataFrame, n: int, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by``, the first under that order."""
    if order_by:
        return top_k(df, order_by, n, rank_col=None)
    return df.limit(n)


def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Total distributed sort (range partitioning)."""
    return df.orderBy(*keys)


def counts_side_by_side(named: Mapping[str, DataFrame]) -> DataFrame:
    """One row holding the row count of each frame, in columns named by the keys.

    The counts are unioned and pivoted by one small aggregate, so no join of
    the frames is needed.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(k).alias("k"), "n") for k, df in named.items()]
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    return unioned.agg(
        *[F.coalesce(F.max(F.when(F.col("k") == k, F.col("n"))), F.lit(0)).alias(k) for k in named]
    )
