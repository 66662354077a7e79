"""Language models: probabilities sum to one, and held-out accuracy."""

import os

import numpy as np

from sparkworks.llm.language_id import UNSEEN, KneserNey, document_languages, identify, train_models


def pack(text):
    key = 0
    for c in text:
        key = key << 16 | ord(c)
    return key


def test_probabilities_sum_to_one():
    text = "   the cat and the hen then ate that   "
    found, counts = np.unique(np.array([pack(text[k : k + 4]) for k in range(len(text) - 3)], np.uint64), return_counts=True)
    model = KneserNey(found, counts.astype(float))
    letters = sorted(set(text))
    for context in ("the", " th", "zzz", "hez"):
        total = model.probabilities(np.array([pack(context + c) for c in letters], np.uint64)).sum()
        assert abs(total - 1) < 2 * len(letters) * UNSEEN


def test_held_out_accuracy(spark, data_root):
    found = document_languages(spark, os.path.join(data_root, "sf0.01"))
    truth = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    rows = found.where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 250 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "12 !", "en"), (3, "hello there", "en"), (4, "", None), (5, "x", None), (6, "bonjour à tous", "fr")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify(docs, train_models(docs), "doc_id").collect()}
    assert found[1] == found[2] == found[4] == "und" and found[3] == "en" and found[6] == "fr" and found[5] in ("en", "fr")
    assert [r.lang_pred for r in identify(docs, train_models(docs.limit(0)), "doc_id").where("doc_id = 3").collect()] == ["und"]
