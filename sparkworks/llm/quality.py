"""Quality rules: text measures and cross-document line frequency.

Lines are normalised (``A-Z`` lower-cased, digits as 0, white space runs as one
space) and hashed.  A line of four words or more that stands in many of a host's distinct texts is
page furniture: it goes from every document of that host but the first one, and a document
with too few words left is rejected.  The first document keeps its lines, so a large group of
copies never vanishes as a whole.

Many means 20 texts, or the square root of their number on a host of more than 400.  Chance
repeats of ordinary sentences grow with a host, so a fixed limit would in the end remove
them; a share of the host would spare the footer of a section.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.saved import broadcast_if_small, row_key, saved
from sparkworks.llm.text_arrays import SPACE, find_words, hash_spans, hash_windows, mix, text_blocks, window_starts
from sparkworks.session import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_LINE_DOCUMENTS = 20
#: Shorter lines are greetings, headings or single words and stay.
MIN_LINE_WORDS = 4
MIN_WORDS_LEFT = 0.2

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789", b"abcdefghijklmnopqrstuvwxyz000000000")
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PROFILE = (
    "doc_key long, doc_id long, source string, "
    + ", ".join(f"{m} long" for m in _MEASURES)
    + ", text_hash long, lines array<struct<line_no: int, line_hash: long, words: int>>"
)


def signed(h: int) -> int:
    """A 64-bit hash as Spark's long."""
    return h - (1 << 64) if h >> 63 else h


def _sums(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are set in ``mask``."""
    return np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets])


def _repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, the words inside 3-word windows that occur more than once in it."""
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    windows = hash_windows(words, 3)
    at = np.flatnonzero(window_starts(first, 3, len(words)))
    keys = mix(windows[at] + text[at] * np.uint64(0x632BE59BD9B4E019))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, np.int64)
    for k in range(3):
        covered[at[twice] + k] = 1
    total = np.concatenate(([0], np.cumsum(covered)))
    return total[first[1:]] - total[first[:-1]]


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, ids, sources = (batch.column(c) for c in ("doc_key", "doc_id", "source"))
        for row, end, data, offsets in text_blocks(batch.column("text")):
            starts, ends, first = find_words(data, offsets)
            words = hash_spans(data, starts, ends)
            measures = {
                "n_words": np.diff(first),
                "word_chars": _sums(~SPACE[data] & ((data & 0xC0) != 0x80), offsets),
                "n_symbols": _sums(_SYMBOL[data], offsets),
                "n_repeat_words": _repeated_words(words, first),
            }
            raw, repeats, hashes, lines = data.tobytes(), [], [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                text = raw[a:b]
                found = [(k, line) for k, line in enumerate(text.split(b"\n")) if line and not line.isspace()]
                repeats.append(len(found) - len({line for _, line in found}))
                hashes.append(signed(xxhash.xxh3_64_intdigest(text)))
                own = []
                for k, line in found:
                    parts = line.translate(_NORMAL).split()
                    own.append({"line_no": k, "line_hash": signed(xxhash.xxh3_64_intdigest(b" ".join(parts))), "words": len(parts)})
                lines.append(own)
            measures["n_dup_lines"] = np.array(repeats, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    *(c.slice(row, end - row) for c in (keys, ids, sources)),
                    *(pa.array(measures[m], pa.int64()) for m in _MEASURES),
                    pa.array(hashes, pa.int64()),
                    pa.array(lines, pa.list_(pa.struct([("line_no", pa.int32()), ("line_hash", pa.int64()), ("words", pa.int32())]))),
                ],
                ["doc_key", "doc_id", "source", *_MEASURES, "text_hash", "lines"],
            )


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measure and judge every row of ``docs`` (``doc_id, text, source``).

    Returns ``doc_key, doc_id``, the measures, ``base_failed``, ``kept`` and
    ``removed_lines`` (numbers of the lines that are page furniture).  Null text is
    empty, a null source is a host of its own, equal rows get equal verdicts, and
    an empty table gives an empty result.
    """
    rows = docs.select(
        row_key("doc_id", "text").alias("doc_key"), "doc_id", F.coalesce("source", F.lit("")).alias("source"), "text"
    )
    profiles = saved(rows.mapInArrow(_profiles, _PROFILE), "line-profiles")
    lines = profiles.select("doc_key", "doc_id", "source", "text_hash", F.inline("lines"))
    texts = profiles.groupBy("source", "text_hash").agg(F.lit(1).alias("one")).groupBy("source").agg(F.count("*").alias("texts"))
    frequent = (
        lines.where(F.col("words") >= MIN_LINE_WORDS)
        .groupBy("source", "line_hash", "text_hash")
        .agg(F.min("doc_id").alias("first_doc"))
        .groupBy("source", "line_hash")
        .agg(F.count("*").alias("line_texts"), F.min("first_doc").alias("first_doc"))
        .where(F.col("line_texts") >= MIN_LINE_DOCUMENTS)
        .join(texts, "source")
        .where(F.col("line_texts") >= F.sqrt("texts"))
        .select("source", "line_hash", "first_doc")
    )
    removed = (
        lines.join(broadcast_if_small(saved(frequent, "frequent-lines")), ["source", "line_hash"])
        .where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
        .dropDuplicates(["doc_key", "line_no"])
        .groupBy("doc_key")
        .agg(F.sum("words").alias("removed_words"), F.sort_array(F.collect_list("line_no")).alias("removed_lines"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return (
        profiles.drop("lines", "text_hash", "source")
        .join(removed, "doc_key", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= MIN_WORDS_LEFT * F.col("n_words")))
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
        .drop("removed_words")
    )


def without_lines(text, removed):
    """``text`` without the lines whose numbers stand in the array ``removed``."""
    kept = F.filter(F.split(text, "\n"), lambda _, k: ~F.array_contains(removed, k))
    return F.when(F.size(removed) > 0, F.array_join(kept, "\n")).otherwise(text)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected documents and without page furniture, same columns."""
    verdicts = judge_documents(docs).where("kept").select("doc_key", "removed_lines").dropDuplicates(["doc_key"])
    return rewrite_lines(docs, verdicts)


def rewrite_lines(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` named in ``verdicts`` (``doc_key, removed_lines``) without those lines.

    ``n_chars`` follows the new text where the table has it.
    """
    whole = docs.select(row_key("doc_id", "text").alias("doc_key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    text = without_lines(F.col("doc.text"), F.col("removed_lines"))
    changed = {"text": text, "n_chars": F.when(F.size("removed_lines") > 0, F.length(text)).otherwise(F.col("doc.n_chars"))} if "n_chars" in docs.columns else {"text": text}
    return whole.join(verdicts, "doc_key").select(
        *(changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col(f"doc.`{c}`") for c in docs.columns)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    columns = ["doc_id", *_MEASURES, "base_failed", "kept"]
    return judge_documents(read_table(spark, data_dir, "documents")).select(*columns)
