"""Token files must give back exactly the ids that went in."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkworks.llm.bpe_chunks import read_tokenizer
from sparkworks.llm.saved import saved
from sparkworks.llm.token_files import decode_blocks, encode_blocks, file_contents, read_row, token_file


@pytest.mark.parametrize("kind", ["random", "constant", "pattern", "skewed", "edges"])
def test_blocks_round_trip(kind):
    rng = np.random.default_rng(1)
    ids = {
        "random": rng.integers(0, 65536, (40, 700)),
        "constant": np.full((3, 3000), 65535),
        "pattern": np.tile(np.arange(50) * 977 % 49408, (7, 40)),
        "skewed": (rng.random((30, 900)) ** 8 * 49407).astype(int),
        "edges": rng.choice([0, 1, 15, 16, 65535], (200, 300)),
    }[kind]
    codes = encode_blocks(ids)
    assert (decode_blocks(codes, ids.shape[1]) == ids).all()
    if kind in ("constant", "pattern"):
        assert sum(map(len, codes)) < ids.size


def test_blocks_learn_together():
    rng = np.random.default_rng(2)
    ids = rng.choice(rng.choice(49408, 60, replace=False), (100, 300))
    codes = encode_blocks(ids)
    assert sum(map(len, codes)) < ids.size
    assert (decode_blocks(codes, 300) == ids).all()


def test_files_hold_every_document(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {k * 37 % 101: "some words, and more " * (k % 9) + str(k) for k in range(90)} | {500: None, 501: "", 502: "x y " * 9000}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()] + [(None, "a", 1)], "doc_id long, text string, start int")
    files = saved(token_file(docs, read_tokenizer()), "token-files")
    found = {r.doc_id: r for r in file_contents(files).collect()}
    assert set(found) == set(texts)
    start = 0
    for doc in sorted(texts):
        ids = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        assert (found[doc].start, found[doc].n_tokens) == (start, len(ids))
        assert found[doc].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    damaged = files.first().asDict()
    damaged["codes"] = b"\x01" + bytes(damaged["codes"])[1:-1] + b"\x01"
    with pytest.raises(ValueError, match="damaged"):
        list(read_row(damaged))
    assert file_contents(saved(token_file(docs.limit(0), read_tokenizer()), "token-files")).count() == 0
