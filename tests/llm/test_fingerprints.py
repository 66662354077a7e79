"""Fingerprints must follow the text order, and edited copies must equal those built by hand."""

import hashlib

from pyspark.sql import functions as F

from sparkworks.llm.fingerprints import edited_fingerprints, fingerprint, likeness

SCHEMA = "doc_id long, text string, key int, place string"


def by_hand(texts):
    """Edited copies of ``texts`` in order, each followed by the next one's start."""
    for own, following in zip(texts, texts[1:] + texts[:1], strict=True):
        half = len(own) // 2
        yield own[: len(own) - half] + following[:half]


def test_edited_copies_and_odd_rows(spark):
    # Made-up texts: null, blank, one letter, ideographs, emoji and a very long line.
    texts = [None, "", " \n", "a", "b c d", "文字" * 30, "😀é" * 11, "x" * 70_000, "one two three " * 400, "one two three " * 400]
    rows = [(k * 7, text, 1, "p") for k, text in enumerate(texts)]
    result = edited_fingerprints(spark.createDataFrame(rows[::-1] + rows[3:5], SCHEMA)).collect()
    found = {r.doc_id: r for r in result}
    assert len(found) == len(rows) and len(result) == len(rows) + 2 and len(set(result)) == len(rows)
    whole = [text or "" for text in texts]
    for (doc_id, *_), own, edited in zip(rows, whole, by_hand(whole), strict=True):
        row = found[doc_id]
        assert row.n_chars == len(own)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert row.near_edited == 1 or edited != own
    assert found[56].fingerprint == found[63].fingerprint != found[49].fingerprint and found[56].near_next == 1
    assert found[0].fingerprint == found[14].fingerprint == ""
    assert edited_fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = edited_fingerprints(spark.createDataFrame([(None, "only one", 1, "")], SCHEMA)).collect()
    assert [(r.doc_id, r.edited_sha256) for r in alone] == [(None, hashlib.sha256(b"onlyonly").hexdigest())]


def test_likeness_falls_with_changed_and_with_moved_text(spark):
    words = [f"w{k * 7919 % 10007}" for k in range(2000)]
    blocks = [words[k : k + 40] for k in range(0, 2000, 40)]
    changed = [word if k % 40 else "new" for k, word in enumerate(words)]
    texts = {
        "same": words,
        "changed": changed,
        "reversed": [word for block in blocks[::-1] for word in block],
        "other": [f"v{word}" for word in words],
    }
    table = spark.createDataFrame([(" ".join(words), name, " ".join(text)) for name, text in texts.items()], "a string, name string, b string")
    near = dict(table.select("name", likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect())
    assert near["same"] == 1 and near["other"] < 0.05
    assert 0.6 < near["changed"] < 1
    # Reversing the blocks keeps nearly every k-mer, but about half of all pairs change order.
    assert 0.2 < near["reversed"] < 0.75
