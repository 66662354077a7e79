"""URL filter: host and path rules, and a character model for what no rule covers.

URLs that the rules accept and reject train two character models of variable order:
every context of up to three characters is smoothed with the next shorter one.  The
mean log-likelihood difference per character, against a threshold calibrated on URLs
held out of the training, judges the other URLs.

Characters fall into 40 classes, so a model has at most 40^4 counts however many URLs
there are; only these counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.saved import saved
from sparkworks.llm.text_arrays import text_blocks
from sparkworks.session import read_table

#: Verdict by host and start of the path; the longest fitting rule wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

CLASSES = 40
ORDER = 4
SMOOTHING = 5.0
_START = "\x01" * (ORDER - 1)
_CLASS = np.full(256, CLASSES - 1, np.int64)
_CLASS[1] = 0
_CLASS[[*range(97, 123)]] = _CLASS[[*range(65, 91)]] = np.arange(1, 27)
_CLASS[[*range(48, 58)]] = 27
_CLASS[list(b"/.-_?=&%:~+")] = np.arange(28, 39)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (``A-Z`` lower-cased) and path; both empty without a ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower()), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, _, start = rule.partition("/")
        found.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}"), rule))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character with its context, and where each text's numbers start."""
    classes = _CLASS[data]
    codes = np.zeros(max(len(data) - ORDER + 1, 0), np.int64)
    for k in range(ORDER):
        codes = codes * CLASSES + classes[k : k + len(codes)]
    counts = np.diff(offsets) - (ORDER - 1)
    at = np.repeat(offsets[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
    return codes[at], np.concatenate(([0], np.cumsum(counts)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        accepted = batch.column("accepted").to_numpy(zero_copy_only=False)
        for row, end, data, offsets in text_blocks(batch.column("marked")):
            codes, starts = _codes(data, offsets)
            sides = np.repeat(accepted[row:end], np.diff(starts))
            for side in (False, True):
                found, number = np.unique(codes[sides == side], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), side)), pa.array(found), pa.array(number)], ["accepted", "code", "number"])


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Smoothed log-probability of each character after its context, from counts of whole contexts."""
    counts = counts.reshape((CLASSES,) * ORDER).astype(np.float64)
    chance = np.full(CLASSES, 1 / CLASSES)
    for k in range(ORDER - 1, -1, -1):
        own = counts.sum(axis=tuple(range(k)))
        chance = (own + SMOOTHING * chance) / (own.sum(axis=-1, keepdims=True) + SMOOTHING)
    return np.log(chance).ravel()


def _best_threshold(scores: list) -> float:
    """The score that best separates accepted from rejected held-out URLs, each side counting the same.

    It lies halfway between the scores next to the cut.
    """
    scores = sorted(scores, key=lambda r: r.bin)
    good, bad = (max(sum(r[k] for r in scores), 1) for k in ("good", "bad"))
    best, at, gain = 0.0, 0.0, 0.0
    for r, above in zip(scores, [*scores[1:], *scores[-1:]], strict=True):
        gain += r.bad / bad - r.good / good
        if gain > best:
            best, at = gain, (r.bin + 1 + above.bin) / 200
    return at


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of every row of ``pages`` (``page_id, url``).

    A URL without host and path scores 0.  Without accepted or without rejected URLs to
    learn from, the models do not differ and every uncovered URL is allowed.
    """
    host, path = split_url(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in rules.items()), F.lit(None).cast("string"))
    rows = saved(rows.select("*", by_rule.alias("by_rule"), F.concat(F.lit(_START), "host", "path").alias("marked")), "split-urls")
    held_out = F.crc32(F.col("marked").cast("binary")) % 5 == 0
    counts = np.zeros((2, CLASSES**ORDER))
    learned = rows.where(F.col("by_rule").isNotNull() & ~held_out).select((F.col("by_rule") == "allow").alias("accepted"), "marked")
    found = learned.mapInArrow(_count, "accepted boolean, code long, number long").groupBy("accepted", "code").agg(F.sum("number").alias("number")).toPandas()
    counts[found["accepted"].to_numpy(int), found["code"].to_numpy(int)] = found["number"]
    model = np.zeros(CLASSES**ORDER, np.float32)
    if counts.any(axis=1).all():
        model = (log_probabilities(counts[1]) - log_probabilities(counts[0])).astype(np.float32)
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column("marked")):
                codes, starts = _codes(data, offsets)
                sums = np.concatenate(([0.0], np.cumsum(shared.value[codes], dtype=np.float64)))[starts]
                scores = np.round(np.diff(sums) / np.maximum(np.diff(starts), 1), 6)
                yield pa.RecordBatch.from_arrays([*batch.slice(row, end - row).columns, pa.array(scores)], [*batch.schema.names, "score"])

    schema = ", ".join(f"{n} {t}" for n, t in rows.dtypes) + ", score double"
    scored = saved(rows.mapInArrow(score, schema), "scored-urls")
    bins = scored.where(F.col("by_rule").isNotNull() & held_out).groupBy(F.floor(F.col("score") * 100).alias("bin")).agg(
        F.count_if(F.col("by_rule") == "allow").alias("good"), F.count_if(F.col("by_rule") == "block").alias("bad")
    )
    threshold = _best_threshold(bins.collect()) if model.any() else 0.0
    judged = F.when((F.length("marked") == len(_START)) | (F.col("score") >= threshold), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("by_rule", judged).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"), RULES)
