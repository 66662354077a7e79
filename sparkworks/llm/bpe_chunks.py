"""Byte-pair encoding and decoding with reuse of content-defined chunks.

Texts are cut where a hash of the last eight bytes has a given pattern, so a
passage shared by many documents falls into the same chunks wherever it stands.
A chunk is encoded once and its ids are kept for later documents of the same
Python worker.  A cut can fall inside a word, which would change its ids: each
join is therefore encoded again from the last white space before it to the
first one after it, where both sides agree exactly, since no token spans white
space.  The tokenizers library encodes each distinct word once.

The stores are bounded and start anew when full; that costs time and never
changes a result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from sparkworks.llm.text_arrays import SPACE, text_blocks
from sparkworks.session import read_table

#: About 2^9 bytes a chunk: short enough to fit inside shared passages.
CHUNK_BITS = 9
WORD_STORE = 400_000
CHUNK_STORE = 20_000

_encoders: dict[str, ChunkEncoder] = {}


def read_tokenizer(path: str | None = None) -> str:
    """The JSON of a tokenizer file, to hand to the tasks (default: ``$TOKENIZER_DIR/word_bpe_49k.json``)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def chunk_cuts(data: np.ndarray, bits: int = CHUNK_BITS) -> np.ndarray:
    """Positions after which to cut, each decided by the eight bytes before it."""
    if len(data) < 8:
        return np.zeros(0, np.int64)
    windows = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    return np.flatnonzero((windows * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits) == 0) + 8


class ChunkEncoder:
    """Encodes UTF-8 texts to little-endian 32-bit ids, and back, with stores of words and chunks."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = [self.tokenizer.id_to_token(k) for k in range(self.tokenizer.get_vocab_size())]
        self.words: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes]] = {}

    def learn(self, words: set[bytes]) -> None:
        """Encode the words that are not stored yet."""
        new = [w for w in words if w not in self.words]
        if len(self.words) + len(new) > WORD_STORE:
            self.words.clear()
            new = list(words)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        self.words.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(new, found, strict=True))

    def join(self, word: bytes) -> bytes:
        """Ids of a word that a cut had split."""
        if word and word not in self.words:
            return np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        return self.words[word] if word else b""

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
        """The ids of each text of a block, as bytes."""
        raw, texts = data.tobytes(), []
        cuts = chunk_cuts(data)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            own = cuts[np.searchsorted(cuts, a, "right") : np.searchsorted(cuts, b)].tolist()
            bounds = [a, *own, b]
            texts.append([raw[i:j] for i, j in zip(bounds[:-1], bounds[1:], strict=True)])
        if len(self.chunks) > CHUNK_STORE:
            self.chunks.clear()
        new = {c for chunks in texts for c in chunks if c not in self.chunks}
        split = {c: self.split(c) for c in new}
        self.learn({w for _, inner, _ in split.values() for w in inner})
        for chunk, (head, inner, tail) in split.items():
            self.chunks[chunk] = head, b"".join(map(self.words.__getitem__, inner)), tail
        for chunks in texts:
            out, pending = [], b""
            for chunk in chunks:
                head, ids, tail = self.chunks[chunk]
                if head == chunk:
                    pending += head
                    continue
                out += self.join(pending + head), ids
                pending = tail
            yield b"".join([*out, self.join(pending)])

    @staticmethod
    def split(chunk: bytes) -> tuple[bytes, list[bytes], bytes]:
        """The part before the first white space, the words between, the part after the last."""
        words = chunk.split()
        if not chunk or (len(words) == 1 and len(words[0]) == len(chunk)):
            return chunk, [], b""
        head = b"" if SPACE[chunk[0]] else words.pop(0)
        tail = b"" if SPACE[chunk[-1]] else words.pop()
        return head, words, tail

    def decode(self, ids: bytes) -> str:
        """The text of some ids, special tokens included."""
        return " ".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encoder(tokenizer_json: str) -> ChunkEncoder:
    """The encoder of this Python process for a tokenizer; it keeps its stores between tasks."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = ChunkEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit, as binary) of every row of ``docs``.

    Null or empty text has no ids; repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column("text")):
                ids = pa.array(list(own.encode(data, offsets)), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded`` text of every row of ``encoded``."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                texts = [own.decode(ids.as_buffer()) for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded string")


def token_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per row of ``docs``: token count and digests of its ids and of the text decoded from them."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column("text")):
                counts, ids, texts = [], [], []
                for encoded in own.encode(data, offsets):
                    counts.append(len(encoded) // 4)
                    ids.append(hashlib.sha256(encoded).hexdigest())
                    texts.append(hashlib.sha256(own.decode(encoded).encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(counts, pa.int64()), pa.array(ids), pa.array(texts)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return token_digests(read_table(spark, data_dir, "documents"), read_tokenizer())
