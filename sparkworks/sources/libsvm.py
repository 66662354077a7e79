"""LIBSVM lines: ``label index:value ...`` with 1-based ascending indices."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sparkworks.functions.text import WHITESPACE_CLASS


def parse_libsvm(
    lines: DataFrame,
    line_col: str = "line",
    id_col: str = "line_id",
    num_features: int | None = None,
) -> DataFrame:
    """Parse LIBSVM text lines into ``id, label, size, indices, values``.

    Lines that are empty after trimming or start with ``#`` are skipped.
    Indices become 0-based and ascending.  ``size`` is ``num_features`` when
    given, else the largest index of any kept line (one scalar aggregate).
    """
    stripped = F.regexp_replace(F.col(line_col), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    parts = F.split(stripped, f"{WHITESPACE_CLASS}+", -1)
    tail = F.slice(F.col("_p"), 2, F.greatest(F.size("_p") - 1, F.lit(0)))
    pairs = F.transform(
        tail,
        lambda p: F.struct(
            (F.split(p, ":", 2)[0].cast("int") - 1).alias("i"),
            F.split(p, ":", 2)[1].cast("double").alias("v"),
        ),
    )
    entries = (
        lines.select(F.col(id_col), stripped.alias("_s"), parts.alias("_p"))
        .filter((F.col("_s") != "") & ~F.col("_s").startswith("#"))
        .select(
            id_col,
            F.get("_p", 0).cast("double").alias("label"),
            F.array_sort(pairs).alias("_e"),
        )
        .select(
            id_col,
            "label",
            F.transform("_e", lambda e: e["i"]).alias("indices"),
            F.transform("_e", lambda e: e["v"]).alias("values"),
        )
    )
    if num_features is None:
        top = entries.agg(F.max(F.array_max("indices")).alias("m")).collect()[0]["m"]
        num_features = 0 if top is None else int(top) + 1
    return entries.select(id_col, "label", F.lit(int(num_features)).alias("size"), "indices", "values")


def dense_features(size: Column | str, indices: Column | str, values: Column | str) -> Column:
    """A dense ``array<double>`` of width ``size`` from ascending sparse parts.

    Each entry contributes the run of zeros before it and its value; a final
    run of zeros fills the width.  Linear in the width, no lookups.
    """

    def c(x):
        return F.col(x) if isinstance(x, str) else x

    idx, vals = c(indices), c(values)
    # The index before each entry (-1 before the first), same length as idx.
    prev = F.slice(F.concat(F.array(F.lit(-1)), idx), 1, F.size(idx))
    pieces = F.transform(
        F.arrays_zip(idx.alias("i"), prev.alias("p"), vals.alias("v")),
        lambda e: F.concat(F.array_repeat(F.lit(0.0), e["i"] - e["p"] - 1), F.array(e["v"].cast("double"))),
    )
    last = F.coalesce(F.array_max(idx), F.lit(-1))
    return F.concat(F.flatten(pieces), F.array_repeat(F.lit(0.0), c(size) - last - 1))


_VECTOR_FIELD = StructType([StructField("v", VectorUDT())])


def sparse_vector(size: Column | str, indices: Column | str, values: Column | str) -> Column:
    """An ML sparse vector from its parts, built inside the JVM in O(entries).

    Spark SQL has no vector constructor, but its JSON reader accepts the
    vector type through the type's storage form (type 0 = sparse), so the
    parts go through ``to_json`` and ``from_json`` without a Python UDF.
    Indices must be ascending and unique.
    """

    def c(x):
        return F.col(x) if isinstance(x, str) else x

    parts = F.struct(
        F.struct(
            F.lit(0).alias("type"),
            c(size).cast("int").alias("size"),
            c(indices).cast("array<int>").alias("indices"),
            c(values).cast("array<double>").alias("values"),
        ).alias("v")
    )
    return F.from_json(F.to_json(parts), _VECTOR_FIELD)["v"]


def with_feature_vector(df: DataFrame, out_col: str = "features") -> DataFrame:
    """Add an ML sparse vector column built from ``size``, ``indices`` and ``values``."""
    return df.withColumn(out_col, sparse_vector("size", "indices", "values"))


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Spark's LIBSVM file source: ``label`` and a sparse ``features`` vector."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)
