"""Token-id files, compressed by an adaptive context-mixing range coder.

A file row holds the ids of consecutive documents.  It starts from an empty model and has
checksums, so it can be read alone.  For every id three predictions share one coding
interval: the id that last followed the same two ids (order 2), the one that last followed
the same id (order 1), and adaptive counts of all ids (order 0).  The first two take a share
by how often such guesses were right so far.

A row is cut into blocks of equal length, which are coded side by side, one id of each at a
time, as array operations.  They have a coder each and learn one model together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.llm.bpe_chunks import read_tokenizer
from sparkworks.llm.run_encoder import run_encoder
from sparkworks.llm.saved import saved
from sparkworks.llm.text_arrays import text_blocks
from sparkworks.session import read_table

END_ID = 2
BLOCK_IDS = 512
ROW_IDS = 1 << 21

_IDS = 1 << 16
_SLOTS = 1 << 17
#: Bits of a coding interval, and of the part of it that order 0 always keeps.
_SHARE, _COUNT = 26, 20
#: Guesses are told apart by how often in a row they were right, up to this.
_SURE = 8
_TOP, _LEAST, _LOW = 1 << 48, 1 << 32, (1 << 32) - 1
_FILE = "part int, place int, n_ids long, doc_ids binary, lengths binary, sizes binary, checks binary, codes binary"


class _Model:
    """Predictions of the next id in each block, learned from all blocks."""

    def __init__(self, blocks: int):
        self.follows = np.zeros(_SLOTS, np.int64), np.zeros(_IDS, np.int64)
        self.right, self.seen = np.ones((2, _SURE), np.int64), np.full((2, _SURE), 8, np.int64)
        self.one = self.two = np.zeros(blocks, np.int64)
        self.counts = _IDS // (np.arange(_IDS) + 64) + 1
        self.recent: list[np.ndarray] = []
        self.steps = 0
        self.weigh()

    def weigh(self) -> None:
        """Set the intervals of order 0 and the shares of the guesses from what was seen."""
        if self.recent:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=_IDS) * 64
            self.recent = []
        sums = np.cumsum(self.counts)
        self.ends = np.arange(_IDS + 1)
        self.ends[1:] += sums * ((1 << _COUNT) - _IDS) // sums[-1]
        self.id_at = np.repeat(np.arange(_IDS, dtype=np.uint16), np.diff(self.ends))
        free = (1 << _SHARE) - (1 << _COUNT)
        first = np.tile(free * self.right[0] // self.seen[0], _SURE)
        self.shares = first, first + (free - first) * np.repeat(self.right[1], _SURE) // np.repeat(self.seen[1], _SURE)

    def predict(self) -> None:
        """Guess by order 2 and 1; their intervals end at ``first`` and ``second``, order 0 has the rest."""
        self.slots = (self.one * 40503 + self.two * 60493) & (_SLOTS - 1), self.one
        self.found = [ids[slots] for ids, slots in zip(self.follows, self.slots, strict=True)]
        self.guesses = [found & (_IDS - 1) for found in self.found]
        self.sure = [np.minimum(found >> 16, _SURE - 1) for found in self.found]
        pair = self.sure[0] + self.sure[1] * _SURE
        self.first, self.second = self.shares[0][pair], self.shares[1][pair]

    def interval(self, ids: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where order 0 has ``ids`` if it begins at ``second``."""
        rest = (1 << _SHARE) - second
        return second + (self.ends[ids] * rest >> _COUNT), second + (self.ends[ids + 1] * rest >> _COUNT)

    def learn(self, ids: np.ndarray) -> None:
        hits = [guesses == ids for guesses in self.guesses]
        if self.steps < 8 or self.steps % 8 == 0:
            left = np.ones(len(ids), bool)
            for k in (0, 1):
                self.seen[k] += np.bincount(self.sure[k][left], minlength=_SURE)
                self.right[k] += np.bincount(self.sure[k][left & hits[k]], minlength=_SURE)
                left = ~hits[0]
        for k in (0, 1):
            self.follows[k][self.slots[k]] = ids + ((self.found[k] >> 16) + 1) * hits[k] * _IDS
        self.recent.append(ids)
        self.two, self.one = self.one, ids
        self.steps += 1
        if self.steps & (self.steps - 1) == 0 or self.steps % 64 == 0:
            self.weigh()


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Code each row of ``ids`` (below 2^16) as a block; they are decoded together."""
    blocks, length = ids.shape
    model, low, width = _Model(blocks), np.zeros(blocks, np.int64), np.full(blocks, _TOP - 1)
    words, places = np.zeros((2 * length + 4, blocks), np.int32), np.arange(blocks)
    flat = words.ravel()
    for own in np.ascontiguousarray(ids.T).astype(np.int64):
        model.predict()
        start, end = model.interval(own, model.second)
        at = np.flatnonzero(model.guesses[1] == own)
        start[at], end[at] = model.first[at], model.second[at]
        at = np.flatnonzero(model.guesses[0] == own)
        start[at], end[at] = 0, model.first[at]
        step = width >> _SHARE
        low += start * step
        width = (end - start) * step
        at = np.flatnonzero(width < _LEAST)
        while len(at):
            settled, place = low[at], places[at]
            flat[place] = settled >> 32
            places[at] = place + blocks
            low[at] = (settled & _LOW) << 16
            width[at] = wider = width[at] << 16
            at = at[wider < _LEAST]
        model.learn(own)
    flat[places] = (low + _LOW) >> 32
    sizes = places // blocks + 1
    words = words[: sizes.max()]
    while (carry := words >> 16).any():
        words &= 0xFFFF
        words[:-1] += carry[1:]
    return [w[:n].tobytes() for w, n in zip(np.ascontiguousarray(words.T.astype("<u2")), sizes.tolist(), strict=True)]


def decode_blocks(codes: list[bytes], length: int) -> np.ndarray:
    """The ids given to ``encode_blocks``, ``length`` of each block."""
    blocks = len(codes)
    words = np.zeros((blocks, max(map(len, codes)) // 2 + 4), np.uint16)
    for row, code in zip(words, codes, strict=True):
        row[: len(code) // 2] = np.frombuffer(code, "<u2")
    words = np.ascontiguousarray(words.T).astype(np.int64)
    flat, places = words.ravel(), np.arange(blocks) + 3 * blocks
    model, value, width = _Model(blocks), words[0] << 32 | words[1] << 16 | words[2], np.full(blocks, _TOP - 1)
    ids = np.zeros((length, blocks), np.int64)
    for own in ids:
        model.predict()
        step = width >> _SHARE
        # Both numbers are below 2^48, where dividing as doubles and cutting off is exact.
        mark = (value / step).astype(np.int64)
        own[:] = model.guesses[0]
        start, end = np.zeros(blocks, np.int64), model.first.copy()
        missed, untold = mark >= model.first, mark >= model.second
        at = np.flatnonzero(missed ^ untold)
        own[at], start[at], end[at] = model.guesses[1][at], model.first[at], model.second[at]
        at = np.flatnonzero(untold)
        second = model.second[at]
        count = (((mark[at] - second + 1 << _COUNT) - 1) / ((1 << _SHARE) - second)).astype(np.int64)
        own[at] = found = model.id_at[count].astype(np.int64)
        start[at], end[at] = model.interval(found, second)
        value -= start * step
        width = (end - start) * step
        at = np.flatnonzero(width < _LEAST)
        while len(at):
            place = places[at]
            value[at] = value[at] << 16 | flat[place]
            places[at] = place + blocks
            width[at] = wider = width[at] << 16
            at = at[wider < _LEAST]
        model.learn(own)
    return ids.T


def _file_row(part: int, place: int, docs: list[int], texts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), "<u4")
    length = min(len(ids), BLOCK_IDS)
    blocks = -(-len(ids) // length)
    codes = encode_blocks(np.pad(ids, (0, blocks * length - len(ids))).reshape(blocks, length))
    values = [
        part, place, len(ids), np.array(docs, "<i8").tobytes(), np.array([len(t) // 4 for t in texts], "<i8").tobytes(),
        np.array([len(c) for c in codes], "<i8").tobytes(), np.array([zlib.crc32(c) for c in codes], "<u4").tobytes(), b"".join(codes),
    ]
    kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], [c.split()[0] for c in _FILE.split(", ")])


def token_file(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """The ids of ``docs`` (``doc_id, text``) in ascending ``doc_id`` order, as rows to write.

    Every document ends with the id 2; null text has only that.  Rows without ``doc_id``
    are left out, since a reader could not name them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    end_id = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, place = run_encoder(shared.value), TaskContext.get().partitionId(), 0
        ids, texts, size = [], [], 0
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column("text")):
                for doc, encoded in zip(batch.column("doc_id").slice(row, end - row).to_pylist(), own.encode(data, offsets), strict=True):
                    ids.append(doc)
                    texts.append(encoded + end_id)
                    size += len(texts[-1]) // 4
                    if size >= ROW_IDS:
                        yield _file_row(part, place, ids, texts)
                        ids, texts, size, place = [], [], 0, place + 1
        if ids:
            yield _file_row(part, place, ids, texts)

    rows = docs.where("doc_id is not null").select("doc_id", "text")
    return rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").mapInArrow(run, _FILE)


def read_row(row: dict) -> Iterator[tuple[int, np.ndarray]]:
    """``doc_id`` and ids of each document of a file row; a damaged block raises an error."""
    sizes = np.frombuffer(row["sizes"], "<i8")
    ends = np.cumsum(sizes).tolist()
    codes = [row["codes"][e - n : e] for e, n in zip(ends, sizes.tolist(), strict=True)]
    if [zlib.crc32(c) for c in codes] != np.frombuffer(row["checks"], "<u4").tolist():
        raise ValueError(f"damaged token block in part {row['part']}, row {row['place']}")
    ids = decode_blocks(codes, min(row["n_ids"], BLOCK_IDS)).astype("<u4").ravel()[: row["n_ids"]]
    lengths = np.frombuffer(row["lengths"], "<i8")
    yield from zip(np.frombuffer(row["doc_ids"], "<i8").tolist(), np.split(ids, np.cumsum(lengths)[:-1]), strict=True)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1).to_pylist()[0]
            found = [(doc, len(ids), zlib.crc32(ids)) for doc, ids in read_row(row)]
            docs, sizes, checks = zip(*found, strict=True)
            starts = row["before"] + np.cumsum((0, *sizes[:-1]))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (docs, starts, sizes, checks)], ["doc_id", "start", "n_tokens", "ids_crc32"])


def file_contents(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in written token files."""
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("own")).withColumn("earlier", F.sum("own").over(Window.orderBy("part")) - F.col("own"))
    rows = files.select("part", "place", "n_ids").join(parts, "part")
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("place")) - F.col("n_ids")
    rows = rows.select("part", "place", (F.col("earlier") + inside).alias("before"))
    return files.join(F.broadcast(rows), ["part", "place"]).mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to token files and report what the files hold."""
    return file_contents(saved(token_file(read_table(spark, data_dir, "documents"), read_tokenizer()), "token-files"))
