"""Language identification with interpolated Kneser-Ney character models.

Each language has counts of four-letter sequences; lower orders count in how many
contexts a sequence stands, as Kneser-Ney smoothing asks.  Probabilities lie in arrays
sorted by the packed letters.  A text gets the language of lowest cross-entropy per
character, and is flagged when that is higher than nearly all training texts of the
language have.

Models are as large as the languages' stocks of letter sequences, not as the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.saved import saved
from sparkworks.session import read_table

ORDER = 4
DISCOUNT = 0.75
#: Probability of a letter that no text of a language has.
UNSEEN = 1e-5
#: Share of a language's training texts that may be flagged.
REJECTED_SHARE = 0.001
UNKNOWN = "und"
SLICE_CHARS = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(k).isalpha() for k in range(0x110000)), bool, 0x110000)


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(row, end, packed sequences, start of each text's, has letters)`` by about a million characters."""
    row = 0
    while row < len(texts):
        end, size = row, 0
        while end < len(texts) and (end == row or size < SLICE_CHARS):
            size += len(texts[end] or "")
            end += 1
        lowered = [(t or "").lower() for t in texts[row:end]]
        pad = " " * (ORDER - 1)
        points = np.frombuffer((pad + pad.join(lowered)).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = _letters()[points]
        units = np.where(letters, np.minimum(points, 0xFFFF), 32).astype(np.uint64)
        packed = np.zeros(len(units) - ORDER + 1, np.uint64)
        for k in range(ORDER):
            packed = (packed << np.uint64(16)) | units[k : k + len(packed)]
        lengths = np.array([len(t) for t in lowered])
        starts = np.concatenate(([0], np.cumsum(lengths + ORDER - 1)))
        total = np.concatenate(([0], np.cumsum(letters[ORDER - 1 :])))
        yield row, end, packed, starts, total[np.minimum(starts[:-1] + lengths, len(packed))] > total[starts[:-1]]
        row = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, texts = np.array(batch.column("lang").to_pylist(), object), np.array(batch.column("text").to_pylist(), object)
        for lang in sorted(set(langs)):
            for _, _, packed, _, _ in _slices(texts[langs == lang].tolist()):
                found, number = np.unique(packed, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found)), pa.array(found.view(np.int64)), pa.array(number, pa.int64())], ["lang", "letters", "number"]
                )


class KneserNey:
    """The model of one language: per order, sorted letter sequences with their discounted
    probabilities, and sorted contexts with the weight that they leave to the order below."""

    def __init__(self, sequences: np.ndarray, counts: np.ndarray):
        self.levels = []
        for n in range(ORDER, 0, -1):
            contexts, first = np.unique(sequences >> np.uint64(16), return_inverse=True)
            totals = np.bincount(first, counts)
            discount = DISCOUNT if n > 1 else 0.0
            weights = discount * np.bincount(first) / totals if n > 1 else np.ones(1)
            self.levels.append((sequences, (counts - discount) / totals[first], contexts, weights))
            if n > 1:
                sequences, counts = np.unique(sequences & np.uint64((1 << 16 * (n - 1)) - 1), return_counts=True)

    def probabilities(self, sequences: np.ndarray) -> np.ndarray:
        """Probability of each sequence's last letter after the others."""
        found, weight = np.zeros(len(sequences)), np.ones(len(sequences))
        for k, (keys, chances, contexts, weights) in enumerate(self.levels):
            sequences = sequences & np.uint64((1 << 16 * (ORDER - k)) - 1)
            found += weight * _look_up(keys, chances, sequences, 0.0)
            weight *= _look_up(contexts, weights, sequences >> np.uint64(16), 1.0)
        return found + weight * UNSEEN


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def train_models(docs: DataFrame) -> dict[str, KneserNey]:
    """A model for each non-null ``lang`` of ``docs`` (``text, lang``)."""
    counts = docs.where("text is not null and lang is not null").select("lang", "text").mapInArrow(
        _count, "lang string, letters long, number long"
    )
    found = counts.groupBy("lang", "letters").agg(F.sum("number").alias("number")).toPandas()
    models = {}
    for lang, own in found.groupby("lang"):
        sequences, numbers = own["letters"].to_numpy().view(np.uint64), own["number"].to_numpy(float)
        order = np.argsort(sequences)
        models[lang] = KneserNey(sequences[order], numbers[order])
    return models


def identify(docs: DataFrame, models: dict[str, KneserNey], *keep: str) -> DataFrame:
    """``lang_pred, score, entropy`` beside the columns ``keep`` of every row of ``docs``.

    ``score`` is the share of the best language when each one weighs in by its
    cross-entropy.  Text without letters, or without any model, is ``und`` with score 0.
    """
    names = sorted(models)
    shared = docs.sparkSession.sparkContext.broadcast([models[n] for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, packed, starts, lettered in _slices(batch.column("text").to_pylist()):
                entropy = np.zeros((max(len(names), 1), end - row))
                sequences, place = np.unique(packed, return_inverse=True)
                counts = np.maximum(np.diff(starts), 1)
                for k, model in enumerate(shared.value):
                    costs = np.concatenate(([0.0], np.cumsum(-np.log(model.probabilities(sequences))[place])))
                    entropy[k] = np.diff(costs[np.minimum(starts, len(packed))]) / counts
                best = entropy.argmin(axis=0)
                low = entropy.min(axis=0)
                known = lettered & bool(names)
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c) for c in keep),
                        pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]),
                        pa.array(np.where(known, 1 / np.exp(8 * (low - entropy)).sum(axis=0), 0.0)),
                        pa.array(low),
                    ],
                    [*keep, "lang_pred", "score", "entropy"],
                )

    rows = docs.select("text", *keep)
    schema = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes[1:])
    return rows.mapInArrow(run, f"{schema}, lang_pred string, score double, entropy double")


def flag_unlikely(found: DataFrame, learned: Column) -> DataFrame:
    """Add ``rejected``: entropy above what nearly all rows with ``learned`` have in that language."""
    limits = found.where(learned & (F.col("lang_pred") != UNKNOWN)).groupBy("lang_pred").agg(
        F.percentile_approx("entropy", 1 - REJECTED_SHARE, 10_000).alias("limit")
    )
    return found.join(F.broadcast(limits), "lang_pred", "left").withColumn(
        "rejected", (F.col("lang_pred") == UNKNOWN) | F.coalesce(F.col("entropy") > F.col("limit"), F.lit(False))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)).alias("held_out")
    )
    models = train_models(docs.where("not held_out"))
    found = saved(identify(docs, models, "doc_id", "held_out"), "languages")
    return flag_unlikely(found, ~F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score", "rejected")
