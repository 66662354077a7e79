"""Encoding by runs must equal the tokenizers library on whole texts."""

import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkworks.llm import run_encoder
from sparkworks.llm.bpe_chunks import read_tokenizer

SIGNS = ["a", "B", "é", "É", "é", "́", "J̌", " ", " ", "\n", "\t", "\x0b", "\x1c", "\x85", " ", "'s", "'LL", "''t", "12", "²", "×", "ÿ", "ß",
         "_", "µ", "Σ", "İ", "漢", "😀", "<|endoftext|>", "<|ENDOFTEXT|>", "</w>", "\x00", "\x7f", ".", "!!", "’s"]


def encoded(own, texts):
    data = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, data)])
    return [np.frombuffer(ids, "<u4").tolist() for ids in own.encode(np.frombuffer(b"".join(data), np.uint8), offsets)]


@pytest.mark.parametrize("store", [10**6, 50])
@pytest.mark.parametrize("split", ["known", "other"])
def test_ids_equal_the_library(monkeypatch, store, split):
    monkeypatch.setattr(run_encoder, "WORD_STORE", store)
    monkeypatch.setattr(run_encoder, "RUN_STORE", store)
    rules = json.loads(read_tokenizer())
    if split == "other":
        rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] = r"[^\s]+"
    tokenizer, own = Tokenizer.from_str(json.dumps(rules)), run_encoder.RunEncoder(json.dumps(rules))
    assert (own.run_tokenizer is None) == (split == "other")
    rng = random.Random(3)
    latin = [s for s in SIGNS if s.isascii() and s.isprintable() and "<" not in s or s in "éÉ×ÿß\n\t\x0b"]
    texts = ["", " ", "Don't", "x" * 5000, *("".join(rng.choices(kind, k=rng.randrange(1, 300))) for kind in (SIGNS, latin) for _ in range(300))]
    for k in range(0, len(texts), 100):
        part = texts[k : k + 100]
        assert encoded(own, part) == [tokenizer.encode(t, add_special_tokens=False).ids for t in part]


def test_words_share_their_runs():
    own = run_encoder.RunEncoder(read_tokenizer())
    encoded(own, ["House, house. HOUSE", "(house) house's"])
    assert set(own.runs) == {" ", "house", ",", ".", "(", ")", "'s"}
