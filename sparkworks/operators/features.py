"""Feature preparation: vectors, label indexing, categorical slots, text, PCA, splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import (
    PCA,
    HashingTF,
    IndexToString,
    StringIndexer,
    Tokenizer,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from sparkworks.functions.text import WHITESPACE_CLASS, split_text


def assemble_features(df: DataFrame, cols: Sequence[str], out_col: str = "features") -> DataFrame:
    """Numeric columns to one vector, in order; a null is an error."""
    return VectorAssembler(inputCols=list(cols), outputCol=out_col, handleInvalid="error").transform(df)


def to_vector(array_col: Column | str) -> Column:
    """``array<double>`` to an ML dense vector."""
    return array_to_vector(array_col)


def to_array(vector_col: Column | str) -> Column:
    """ML vector to ``array<double>``."""
    return vector_to_array(vector_col)


def index_labels(df: DataFrame, col: str, out_col: str = "label_index"):
    """Fit a frequency-ordered label index (most frequent value gets 0)."""
    return StringIndexer(
        inputCol=col, outputCol=out_col, stringOrderType="frequencyDesc", handleInvalid="error"
    ).fit(df)


def label_index_table(df: DataFrame, col: str) -> DataFrame:
    """``value, freq, idx`` for the distinct text values of ``col``.

    Index 0 is the most frequent value; equal frequencies order by the text
    in code-point order.  Only the distinct values (one row per class) reach
    the final window.
    """
    counts = df.groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("freq"))
    order = Window.orderBy(F.col("freq").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("double"))


def decode_labels(df: DataFrame, col: str, labels: Sequence[str], out_col: str = "decoded") -> DataFrame:
    """Index back to the original label text."""
    return IndexToString(inputCol=col, outputCol=out_col, labels=list(labels)).transform(df)


def index_categorical_features(df: DataFrame, col: str = "features", max_categories: int = 4, out_col: str = "indexed"):
    """Fit Spark's vector indexer: slots with few values become categories."""
    return VectorIndexer(inputCol=col, outputCol=out_col, maxCategories=max_categories).fit(df)


def categorical_slots(
    entries: DataFrame, size: int, max_categories: int = 4
) -> DataFrame:
    """``slot, value, category`` for slots taking at most ``max_categories`` values.

    ``entries`` holds sparse rows (``indices``, ``values``).  A slot absent
    from a row has value 0.  Value 0, when taken, gets category 0; the other
    values follow in ascending order.  Work is one explode and two aggregates;
    the ranking window only sees the kept slots' few values.
    """
    total = entries.count()
    pairs = entries.select(F.explode(F.arrays_zip("indices", "values")).alias("e")).select(
        F.col("e.indices").alias("slot"), F.col("e.values").alias("value")
    )
    explicit = pairs.groupBy("slot", "value").agg(F.count(F.lit(1)).alias("rows"))
    present = explicit.groupBy("slot").agg(F.sum("rows").alias("present"))
    slots = entries.sparkSession.range(size).select(F.col("id").cast("int").alias("slot"))
    implicit_zero = (
        slots.join(present, "slot", "left")
        .filter(F.coalesce(F.col("present"), F.lit(0)) < F.lit(total))
        .select("slot", F.lit(0.0).alias("value"))
    )
    values = explicit.select("slot", "value").unionByName(implicit_zero).distinct()
    few = values.groupBy("slot").agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") <= max_categories)
    kept = values.join(few.select("slot"), "slot", "left_semi")
    order = Window.partitionBy("slot").orderBy((F.col("value") != 0).asc(), F.col("value").asc())
    return kept.withColumn("category", (F.row_number().over(order) - 1).cast("int"))


def tokenize(df: DataFrame, col: str, out_col: str = "tokens") -> DataFrame:
    """Spark's tokenizer: lower case, split on every single white-space character."""
    return Tokenizer(inputCol=col, outputCol=out_col).transform(df)


def tokenize_expr(col: Column | str) -> Column:
    """The tokenizer as a column expression (same tokens as ``tokenize``)."""
    c = F.col(col) if isinstance(col, str) else col
    return split_text(F.lower(c), WHITESPACE_CLASS)


def hash_term_frequencies(df: DataFrame, tokens_col: str = "tokens", num_features: int = 1000, out_col: str = "tf") -> DataFrame:
    """Hashed term counts (32-bit MurmurHash3, seed 42, non-negative modulo)."""
    return HashingTF(inputCol=tokens_col, outputCol=out_col, numFeatures=num_features).transform(df)


def sparse_entries(vector_col: str, index_col: str = "bucket", value_col: str = "tf") -> Column:
    """The stored (index, value) entries of an ML vector, read without a Python UDF.

    A vector's JSON form carries its ``indices`` and ``values`` (sparse) or only
    ``values`` (dense); non-zero entries come back as an array of structs.
    """
    parsed = F.from_json(
        F.to_json(F.struct(F.col(vector_col).alias("v"))),
        "v struct<type:tinyint,size:int,indices:array<int>,values:array<double>>",
    )["v"]
    idx = F.coalesce(parsed["indices"], F.sequence(F.lit(0), F.size(parsed["values"]) - 1))
    pairs = F.arrays_zip(idx.alias(index_col), parsed["values"].alias(value_col))
    return F.filter(pairs, lambda e: e[value_col] != 0)


def project_pca(df: DataFrame, k: int, col: str = "features", out_col: str = "pca"):
    """Fit Spark's PCA (components of the covariance; rows are not centred).

    The input is persisted during the fit, which reads it more than once.
    """
    kept = df.select(col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return PCA(k=k, inputCol=col, outputCol=out_col).fit(kept)
    finally:
        kept.unpersist()


def keyed_share(key: Column | str, seed: int) -> Column:
    """A reproducible number in [0, 1) from ``md5('<seed>:<key>')``.

    The first 8 hex digits, read as an unsigned integer, divided by 2^32.
    """
    return _keyed_number(key, seed) / F.lit(float(1 << 32))


def keyed_fold(key: Column | str, seed: int, folds: int) -> Column:
    """The part, 0 to ``folds - 1``, that a row belongs to; rows of equal key share it."""
    return (_keyed_number(key, seed) % folds).cast("int")


def _keyed_number(key: Column | str, seed: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def train_test_split(
    df: DataFrame, weights: Sequence[float], seed: int, key: str | None = None
) -> list[DataFrame]:
    """Disjoint random parts with approximately the given weights.

    With a key the parts depend only on ``(seed, key)``: the same on any
    partitioning and row order.  Without one, Spark's ``randomSplit``.
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    share = keyed_share(key, seed)
    parts, low = [], 0.0
    for i, w in enumerate(weights):
        high = low + w / total
        cond = share >= F.lit(low)
        if i < len(weights) - 1:
            cond = cond & (share < F.lit(high))
        parts.append(df.filter(cond))
        low = high
    return parts
