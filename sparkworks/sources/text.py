"""Plain text sources and sinks: lines, edge lists, vertex attributes, tuples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.text import literal, split_text, WHITESPACE_CLASS


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line in column ``value``, unparsed."""
    return spark.read.text(path)


def parse_edge_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Whitespace-separated ``src dst`` lines to an edge table.

    Empty lines and lines starting with ``#`` are skipped, fields after the
    second are ignored and repeated edges are kept.  Lines whose ids are not
    integers are dropped.
    """
    stripped = F.regexp_replace(F.col(line_col), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    parts = F.split(stripped, f"{WHITESPACE_CLASS}+", -1)
    edges = (
        lines.select(stripped.alias("_s"), parts.alias("_p"))
        .filter((F.col("_s") != "") & ~F.col("_s").startswith("#"))
        .select(
            F.get("_p", 0).try_cast("long").alias("src"),
            F.get("_p", 1).try_cast("long").alias("dst"),
        )
    )
    return edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Read an edge-list text folder (see ``parse_edge_lines``)."""
    return parse_edge_lines(spark.read.text(path))


def parse_vertex_attrs(lines: DataFrame, line_col: str = "value", sep: str = ",") -> DataFrame:
    """Ragged lines: the first field is a long id, the rest an attribute list."""
    parts = split_text(F.col(line_col), literal(sep))
    return lines.select(
        F.get(parts, 0).try_cast("long").alias("id"),
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))).alias("attrs"),
    ).filter(F.col("id").isNotNull())


def read_vertex_attrs(spark: SparkSession, path: str) -> DataFrame:
    """Read ragged vertex attribute lines (see ``parse_vertex_attrs``)."""
    return parse_vertex_attrs(spark.read.text(path))


def tuple_lines(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each row as one ``(a,b,...)`` text line in column ``value``."""
    return df.select(
        F.concat(
            F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in cols]), F.lit(")")
        ).alias("value")
    )


def write_tuple_text(df: DataFrame, path: str, cols: Sequence[str], mode: str = "errorifexists") -> None:
    """Write one ``(a,b,...)`` line per row to a new folder on any Hadoop file system."""
    tuple_lines(df, cols).write.mode(mode).text(path)


def parse_tuple_lines(
    lines: DataFrame, fields: Sequence[tuple[str, str]], line_col: str = "value"
) -> DataFrame:
    """Parse ``(a,b,...)`` lines: strip the parentheses, split on commas, cast.

    No line is taken as a header.  ``fields`` lists (name, Spark type) pairs.
    """
    inner = F.regexp_extract(F.col(line_col), r"^\((.*)\)$", 1)
    parts = F.split(inner, ",", -1)
    return lines.select(
        *[F.get(parts, i).try_cast(t).alias(name) for i, (name, t) in enumerate(fields)]
    )


def read_tuple_text(spark: SparkSession, path: str, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Read tuple text lines back (see ``parse_tuple_lines``)."""
    return parse_tuple_lines(spark.read.text(path), fields)
