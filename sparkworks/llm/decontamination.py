"""Finding benchmark items inside documents by MinHash containment search.

An item is short and a document long, so their Jaccard similarity says little.
The search keeps, for each item, its MinHash values: the shingles with the
smallest hashes, as many as its size class needs so that an item contained to
the threshold always shares one of them.  Documents that hold such a shingle are
candidates, and exact shingle containment decides.  Everything runs as column
expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.llm.saved import broadcast_if_small, row_key, saved
from sparkworks.session import read_table

SHINGLE_WORDS = 5
PERCENT = 75


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str, size: int) -> Column:
    """Hashes of all ``size``-word runs; a shorter text is one run, an empty one has none."""
    whole = F.when(F.size(words) > 0, F.array(F.xxhash64(F.concat_ws(" ", words)))).otherwise(F.array().cast("array<bigint>"))
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - size), lambda k: F.xxhash64(*(F.get(F.col(words), k + j) for j in range(size)))
    )
    return F.when(F.size(words) >= size, runs).otherwise(whole)


def item_index(items: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``item_id, shingle, item_shingles, searched``: each item's distinct shingles.

    ``searched`` marks its MinHash values.  Their number depends on the item's size
    class (powers of two): one more than the shingles that an item of the largest
    size of its class may lack.
    """
    sets = (
        items.where("item_id is not null").select("item_id", _words(F.col("text")).alias("words"))
        .select("item_id", F.explode(_shingles("words", size)).alias("shingle"))
        .distinct()
    )
    item = Window.partitionBy("item_id")
    number = F.count("*").over(item)
    largest = F.pow(2.0, F.ceil(F.log2(F.col("item_shingles"))))
    return (
        sets.withColumn("item_shingles", number)
        .withColumn("place", F.row_number().over(item.orderBy(F.xxhash64("shingle", F.lit(17)), "shingle")))
        .withColumn("searched", F.col("place") <= F.floor(largest * (100 - percent) / 100) + 1)
        .drop("place")
    )


def contained_items(docs: DataFrame, items: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The items of which a document holds at least ``percent`` of the distinct shingles.

    Returns ``doc_key, doc_id, item_id, item_shingles, found_shingles, containment``,
    one row per distinct document row and item.  Null and empty texts hold nothing;
    an item shorter than a shingle is found only in a text equal to it.
    """
    index = saved(item_index(items, size, percent), "item-index")
    rows = docs.select(row_key("doc_id", "text").alias("doc_key"), "doc_id", "text")
    probe = rows.select("doc_key", _words(F.col("text")).alias("words")).select(
        "doc_key", F.explode(_shingles("words", size)).alias("shingle")
    )
    candidates = saved(
        probe.join(broadcast_if_small(index.where("searched").select("shingle", "item_id")), "shingle")
        .select("doc_key", "item_id")
        .distinct(),
        "contamination-candidates",
    )
    suspects = (
        rows.join(broadcast_if_small(candidates.select("doc_key").distinct()), "doc_key", "left_semi")
        .select("doc_key", "doc_id", _words(F.col("text")).alias("words"))
        .select("doc_key", "doc_id", F.explode(_shingles("words", size)).alias("shingle"))
    )
    return (
        suspects.join(broadcast_if_small(index.select("shingle", "item_id", "item_shingles")), "shingle")
        .join(broadcast_if_small(candidates), ["doc_key", "item_id"], "left_semi")
        .distinct()
        .groupBy("doc_key", "doc_id", "item_id", "item_shingles")
        .agg(F.count("*").alias("found_shingles"))
        .where(F.col("found_shingles") * 100 >= F.col("item_shingles") * percent)
        .withColumn("containment", F.col("found_shingles") / F.col("item_shingles"))
    )


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain an item of ``items``, same columns."""
    leaked = saved(contained_items(docs, items).select("doc_key").distinct(), "leaked-documents")
    whole = docs.select(row_key("doc_id", "text").alias("doc_key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    return whole.join(broadcast_if_small(leaked), "doc_key", "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in documents, with how much of each is there."""
    found = contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.drop("doc_key")
