"""Chunked encoding must equal the tokenizers library on whole texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkworks.llm.bpe_chunks import decode_documents, encode_documents, read_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def odd_texts():
    rng = random.Random(5)
    signs = ["a", "B", "é", "é", "́", " ", "\n", "\t", " ", " ", "\x1c", "\x85", "'s", "'LL", "12", "Σ", "İ", "ß", "漢", "😀", "<|endoftext|>", "<|startoftext|>", "<|", "</w>", "\x00", ".", "!!", "\x0b"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(1, 900))) for _ in range(150)]
    passage = " ".join("".join(rng.choices("abcdeéß", k=rng.randrange(1, 12))) for _ in range(900))
    return [None, "", " ", "x" * 5000, passage, "intro " + passage, passage.replace(" ", "\n") + "end", *texts]


def test_ids_and_text_equal_the_library(spark, tokenizer):
    texts = odd_texts()
    docs = spark.createDataFrame([(k, t, "z") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    json = read_tokenizer()
    found = decode_documents(encode_documents(docs, json), json).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids, r.doc_id
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(docs, read_tokenizer()).count() == 0
