"""Removing lines that repeat, or nearly repeat, an earlier line of the corpus.

Two lines are near when one word replaced, added or left out turns one into the
other; from 32 words on, one word in 16 may differ (see ``long_lines``).  The earliest
line (smallest ``doc_id``, then line number) stays.

Equal lines meet by hash.  Shorter near lines share one half, since a single edit leaves
the other half as it was: only lines that share a half with another line emit
their deletion neighbourhood, every variant with one word left out.  Variants carry
the place of the missing word, so equal variants prove the edit distance and a
large group of near lines needs no comparison of pairs: whatever is not the
earliest of its group goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.long_lines import LONG, later_long_lines
from sparkworks.llm.quality import rewrite_lines, signed
from sparkworks.llm.saved import SMALL_ROWS, row_key, saved
from sparkworks.llm.text_arrays import LOWER, mix, powers
from sparkworks.session import read_table

#: Shorter lines are compared for equality only: one word is too much of them.
MIN_WORDS = 8
#: A document that keeps a smaller share of its words is a copy and goes.
MIN_WORDS_LEFT = 0.2

_TABLE = bytes(LOWER)
_FIRST = -(1 << 63)
_LINE = pa.struct([("line_no", pa.int32()), ("line_hash", pa.int64()), ("words", pa.int32()), ("halves", pa.list_(pa.int64()))])
_LINES = "doc_key long, doc_order long, doc_id long, n_words long, lines array<struct<line_no: int, line_hash: long, words: int, halves: array<long>>>"
_ENTRY = np.dtype([("variant", "<u8"), ("gap", "<i4"), ("line_no", "<i4"), ("doc", "<i8"), ("line_hash", "<i8")])


def _hash(words: list[bytes]) -> int:
    return signed(xxhash.xxh3_64_intdigest(b" ".join(words)))


def _half_keys(words: list[bytes]) -> list[int]:
    """Keys of the front and the back half, as this line and one a word shorter would cut them."""
    n = len(words)
    fronts = {n // 2, (n - 1) // 2}
    backs = {n - n // 2, n - 1 - (n - 1) // 2}
    digest = xxhash.xxh3_64_intdigest
    return [digest(b" ".join(words[:k]), 1) for k in fronts] + [digest(b" ".join(words[n - k :]), 2) for k in backs]


def _lines(min_words: int):
    """Every line that has ``min_words``, and the halves of those that one edit makes near."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 200):
                part = batch.slice(row, 200)
                totals, numbers, hashes, sizes, halves = [], [], [], [], []
                lines_end, halves_end = [0], [0]
                for text in part.column("text").to_pylist():
                    total = 0
                    for k, line in enumerate((text or "").encode().translate(_TABLE).split(b"\n")):
                        words = line.split()
                        n = len(words)
                        total += n
                        if n >= min_words:
                            numbers.append(k)
                            hashes.append(xxhash.xxh3_64_intdigest(b" ".join(words)))
                            sizes.append(n)
                            if MIN_WORDS <= n < LONG:
                                halves += _half_keys(words)
                            halves_end.append(len(halves))
                    totals.append(total)
                    lines_end.append(len(numbers))
                long = lambda values: pa.array(np.array(values, np.uint64).view(np.int64))
                lists = lambda ends, values: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                columns = [pa.array(numbers, pa.int32()), long(hashes), pa.array(sizes, pa.int32()), lists(halves_end, long(halves))]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("doc_key", "doc_order", "doc_id")), pa.array(totals, pa.int64()), lists(lines_end, pa.StructArray.from_arrays(columns, fields=list(_LINE)))],
                    ["doc_key", "doc_order", "doc_id", "n_words", "lines"],
                )

    return run


def line_variants(words: list[bytes]) -> np.ndarray:
    """Hashes of the line without its first, second ... word, and last of the whole line."""
    n = len(words)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
    power, inverse = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * power[:n], dtype=np.uint64, out=sums[1:])
    return mix(np.append(sums[:-1] + (sums[-1] - sums[1:]) * inverse[1], sums[-1]))


def _neighbourhoods(buckets: int):
    """Deletion variants of the wanted lines, packed by hash bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 500):
                entries = [np.zeros(0, _ENTRY)]
                for item in batch.slice(row, 500).to_pylist():
                    lines = item["text"].encode().translate(_TABLE).split(b"\n")
                    for k in item["line_nos"]:
                        words = lines[k].split()
                        own = np.zeros(len(words) + 1, _ENTRY)
                        own["variant"], own["gap"] = line_variants(words), np.arange(len(words) + 1)
                        own["gap"][-1] = -1
                        own["line_no"], own["doc"], own["line_hash"] = k, item["doc_order"], _hash(words)
                        entries.append(own)
                found = np.concatenate(entries)
                bucket = (found["variant"] % np.uint64(buckets)).astype(np.uint16)
                order = np.argsort(bucket, kind="stable")
                found, cuts = found[order], np.concatenate(([0], np.cumsum(np.bincount(bucket, minlength=buckets))))
                full = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int32()), pa.array([found[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary())],
                    ["bucket", "entries"],
                )

    return run


def later_lines(entries: np.ndarray) -> np.ndarray:
    """Hashes of the lines that have an earlier line within one edit among ``entries``.

    Repeated rows bring equal entries, which count once.
    """
    entries = entries[np.lexsort((entries["line_hash"], entries["line_no"], entries["doc"], entries["gap"], entries["variant"]))]
    entries = entries[np.concatenate(([True], entries[1:] != entries[:-1]))]
    same = entries["variant"][1:] == entries["variant"][:-1]
    replaced = np.concatenate(([False], same & (entries["gap"][1:] == entries["gap"][:-1]) & (entries["gap"][1:] >= 0)))
    start = np.maximum.accumulate(np.where(np.concatenate(([True], ~same)), np.arange(len(entries)), 0))
    whole = entries[start]
    longer = (whole["gap"] == -1) & (entries["gap"] >= 0)
    after = (entries["doc"] > whole["doc"]) | ((entries["doc"] == whole["doc"]) & (entries["line_no"] > whole["line_no"]))
    return np.unique(np.concatenate([entries["line_hash"][replaced | (longer & after)], whole["line_hash"][longer & ~after]]))


def _later(table: pa.Table) -> pa.Table:
    found = np.concatenate([np.frombuffer(e.as_buffer(), _ENTRY) for e in table.column("entries")])
    return pa.table({"line_hash": pa.array(later_lines(found), pa.int64())})


def repeated_lines(docs: DataFrame, min_words: int = 1) -> DataFrame:
    """The lines of every row of ``docs`` (``doc_id, text``) that repeat an earlier one.

    Returns ``doc_key, doc_id, n_words, removed_words, removed_lines`` (line numbers)
    for each row.  Lines of fewer than ``min_words`` words are left out, and lines of fewer
    than ``MIN_WORDS`` repeat only when equal.  Words compare with ``A-Z`` lower-cased.  Null text is empty, a null
    ``doc_id`` comes first, and rows equal in ``doc_id`` and text keep the same lines.
    """
    buckets = min(max(64, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))), 65536)
    rows = docs.select(
        row_key("doc_id", "text").alias("doc_key"), F.coalesce("doc_id", F.lit(_FIRST)).alias("doc_order"), "doc_id", "text"
    )
    texts = saved(rows.mapInArrow(_lines(min_words), _LINES), "text-lines")
    lines = texts.select("doc_key", "doc_order", F.inline("lines"))
    firsts = saved(
        lines.groupBy("line_hash")
        .agg(F.min(F.struct("doc_order", "line_no", "doc_key")).alias("first"), F.first("halves").alias("halves"))
        .select("line_hash", "first.doc_key", "first.line_no", "halves"),
        "first-lines",
    )
    halves = firsts.select("line_hash", "doc_key", "line_no", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    wanted = saved(halves.join(shared, "half").select("doc_key", "line_no").distinct(), "near-line-candidates")
    by_text = wanted.groupBy("doc_key").agg(F.collect_list("line_no").alias("line_nos"))
    by_text = F.broadcast(by_text) if wanted.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS else by_text
    later = (
        rows.join(by_text, "doc_key").select("doc_order", "text", "line_nos")
        .mapInArrow(_neighbourhoods(buckets), "bucket int, entries binary")
        .groupBy("bucket").applyInArrow(_later, "line_hash long")
        .union(later_long_lines(rows, firsts, buckets)).distinct()
    )
    decided = firsts.select("line_hash", F.col("doc_key").alias("first_key"), F.col("line_no").alias("first_no")).join(
        later.withColumn("near", F.lit(True)), "line_hash", "left"
    )
    removed = (
        lines.join(decided, "line_hash")
        .where("near or doc_key != first_key or line_no != first_no")
        .groupBy("doc_key", "line_no").agg(F.first("words").alias("words"))
        .groupBy("doc_key")
        .agg(F.sum("words").alias("removed_words"), F.sort_array(F.collect_list("line_no")).alias("removed_lines"))
    )
    return texts.select("doc_key", "doc_id", "n_words").join(removed, "doc_key", "left").select(
        "doc_key", "doc_id", "n_words",
        F.coalesce("removed_words", F.lit(0)).alias("removed_words"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, and without documents that were hardly anything else.

    Lines of fewer than ``MIN_WORDS`` words (headings, greetings) repeat by nature and stay.
    """
    found = repeated_lines(docs, MIN_WORDS).where(f"removed_words = 0 or n_words - removed_words >= {MIN_WORDS_LEFT} * n_words")
    return rewrite_lines(docs, found.select("doc_key", "removed_lines").dropDuplicates(["doc_key"]))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, and the lines that repeat or nearly repeat an earlier line."""
    return repeated_lines(read_table(spark, data_dir, "documents")).drop("doc_key")
