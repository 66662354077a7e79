"""Long lines that nearly repeat an earlier line.

Lines of ``n`` words are near when at most ``n // WORDS_PER_EDIT`` words replaced, added or
left out turn one into the other.  So few edits leave a run of ``GRAM + SPAN - 1`` words as
it was, and the smallest hash among ``SPAN`` neighbouring word groups of that run, an anchor,
stands in both lines.  Lines that share an anchor are compared by length and by which words
they hold an odd number of times, then by how often they hold each word, which rules pairs out
exactly; the rest are compared word by word.  A word is its 32-bit hash here, so a pair one
edit too far apart passes once in four billion times.  A line needs one earlier near line only, so a large group of near lines is compared
with its first ones, and pair by pair only where those are not near after all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.quality import signed
from sparkworks.llm.saved import SMALL_ROWS, saved
from sparkworks.llm.text_arrays import LOWER, find_words, hash_spans, hash_windows, text_blocks

WORDS_PER_EDIT = 16
#: From this length on, two lines may differ by two words or more.
LONG = 2 * WORDS_PER_EDIT
GRAM, SPAN = 6, 5
#: So many earlier lines are compared before the others.
FIRST_PAIRS = 4

_RUN = GRAM + SPAN - 1
#: Halves of the hashes; a chance match only brings a line more to compare.
_PLACE = np.dtype([("anchor", "<u4"), ("line_half", "<i4")])
_ENTRY = np.dtype([("anchor", "<u8"), ("line_hash", "<i8"), ("doc", "<i8"), ("line_no", "<i4"), ("words", "<i4"), ("odd", "<u8", 2), ("asks", "?")])


def edits_allowed(words):
    """By how many words two near lines may differ, the longer one having ``words``."""
    return np.maximum(1, words // WORDS_PER_EDIT)


def within_edits(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """Whether at most ``most`` replaced, added or left out items turn ``a`` into ``b``."""
    goal, stops = len(b) - len(a), {}

    def reach(i: int, shift: int) -> int:
        if shift not in stops:
            low, high = max(0, -shift), min(len(a), len(b) - shift)
            stops[shift] = np.append(np.flatnonzero(a[low:high] != b[low + shift : high + shift]) + low, high)
        return int(stops[shift][np.searchsorted(stops[shift], min(i, stops[shift][-1]))])

    far = {}
    for edits in range(most + 1):
        spare = most - edits
        shifts = range(max(-edits, goal - spare, -len(a)), min(edits, goal + spare, len(b)) + 1)
        far = {
            s: reach(max(far.get(s, -1) + 1, far.get(s - 1, 0), far.get(s + 1, -1) + 1, -s), s) for s in shifts
        }
        if far.get(goal, -1) >= len(a):
            return True
    return False


def _packed(found: np.ndarray, anchors: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Entries by hash bucket of their anchor."""
    bucket = (anchors % np.uint64(buckets)).astype(np.uint16)
    found, cuts = found[np.argsort(bucket, kind="stable")], np.concatenate(([0], np.cumsum(np.bincount(bucket, minlength=buckets))))
    full = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()), pa.array([found[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary())], ["bucket", "entries"]
    )


def _unpacked(table: pa.Table, kind: np.dtype) -> np.ndarray:
    return np.concatenate([np.frombuffer(e.as_buffer(), kind) for e in table.column("entries")])


def _smallest(words: np.ndarray) -> np.ndarray:
    """The smallest word group hash of each run of ``_RUN`` words, by its first word."""
    grams = hash_windows(words, GRAM)
    count = max(len(grams) - SPAN + 1, 0)
    return np.min([grams[k : k + count] for k in range(SPAN)], axis=0)


def _places(buckets: int):
    """The anchors of all long lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                data = LOWER[data]
                starts, ends, _ = find_words(data, offsets)
                breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1])
                first = np.append(np.searchsorted(starts, breaks), len(starts))
                sizes, raw = np.diff(first), data.tobytes()
                hashes = np.zeros(len(sizes), np.int64)
                long = sizes >= LONG - edits_allowed(LONG)
                for k in np.flatnonzero(long):
                    line = raw[starts[first[k]] : ends[first[k + 1] - 1]]
                    hashes[k] = signed(xxhash.xxh3_64_intdigest(b" ".join(line.split())))
                anchors, line = _smallest(hash_spans(data, starts, ends)), np.repeat(np.arange(len(sizes)), sizes)
                own = line[: len(anchors)]
                inside = long[own] & (own == line[_RUN - 1 :][: len(anchors)])
                inside[1:] &= (anchors[1:] != anchors[:-1]) | (own[1:] != own[:-1])
                found = np.zeros(np.count_nonzero(inside), _PLACE)
                found["anchor"], found["line_half"] = anchors[inside] >> np.uint64(32), hashes[own[inside]] >> 32
                yield _packed(found, anchors[inside], buckets)

    return run


def _sharing(table: pa.Table) -> pa.Table:
    """The lines that share an anchor with a different line."""
    found = _unpacked(table, _PLACE)
    found = found[np.lexsort((found["line_half"], found["anchor"]))]
    other = (found["anchor"][1:] == found["anchor"][:-1]) & (found["line_half"][1:] != found["line_half"][:-1])
    return pa.table({"line_half": np.unique(np.concatenate([found["line_half"][1:][other], found["line_half"][:-1][other]]))})


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted lines as the hashes of their words."""
    for batch in batches:
        for row in range(0, len(batch), 500):
            found = []
            for item in batch.slice(row, 500).to_pylist():
                lines = item["text"].encode().translate(bytes(LOWER)).split(b"\n")
                for k in item["line_nos"]:
                    words = lines[k].split()
                    hashes = np.fromiter(map(xxhash.xxh32_intdigest, words), "<u4", len(words))
                    found.append((signed(xxhash.xxh3_64_intdigest(b" ".join(words))), item["doc_order"], k, hashes.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                ["line_hash", "doc_order", "line_no", "line"],
            )


def line_entries(lines: pa.RecordBatch) -> np.ndarray:
    """An entry for each anchor of each line, made for all lines at once."""
    texts = lines.column("line").to_pylist()
    words, sizes = np.frombuffer(b"".join(texts), "<u4").astype(np.uint64), np.array([len(t) // 4 for t in texts], np.int64)
    line = np.repeat(np.arange(len(texts)), sizes)
    odd = np.bincount(line * 128 + (words >> np.uint64(25)).astype(np.int64), minlength=128 * len(texts)).reshape(-1, 128) & 1
    anchors = _smallest(words)
    own = line[: len(anchors)]
    inside = own == line[_RUN - 1 :][: len(anchors)]
    inside[1:] &= (anchors[1:] != anchors[:-1]) | (own[1:] != own[:-1])
    own = own[inside]
    entries = np.zeros(len(own), _ENTRY)
    entries["anchor"], entries["words"], entries["odd"] = anchors[inside], sizes[own], np.packbits(odd.astype(np.uint8), axis=1).view(np.uint64)[own]
    for field, column in (("line_hash", "line_hash"), ("doc", "doc_order"), ("line_no", "line_no"), ("asks", "asks")):
        entries[field] = lines.column(column).to_numpy(zero_copy_only=False)[own]
    return entries


def _entries(buckets: int):
    """The anchors of the wanted lines, with what rules out most pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 2000):
                entries = line_entries(batch.slice(row, 2000))
                yield _packed(entries, entries["anchor"], buckets)

    return run


def possible_pairs(entries: np.ndarray, limit: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of asking lines and of earlier lines that may be near, ``limit`` for each anchor.

    The third array tells whether the asking line may have more.
    """
    entries = entries[np.lexsort((entries["line_hash"], entries["line_no"], entries["doc"], entries["anchor"]))]
    again = (entries["anchor"][1:] == entries["anchor"][:-1]) & (entries["line_hash"][1:] == entries["line_hash"][:-1])
    entries = entries[np.concatenate(([True], ~again))]
    new = np.concatenate(([True], entries["anchor"][1:] != entries["anchor"][:-1]))
    start = np.maximum.accumulate(np.where(new, np.arange(len(entries)), 0))
    place = np.arange(len(entries)) - start
    asking, step, found = np.flatnonzero(entries["asks"] & (place > 0)), 0, [np.zeros((0, 2), np.int64)]
    hits, cut = np.zeros(len(entries), np.int64), [np.zeros(0, np.int64)]
    while len(asking):
        earlier = start[asking] + step
        n, m = entries["words"][asking], entries["words"][earlier]
        most = edits_allowed(np.maximum(n, m))
        apart = np.bitwise_count(entries["odd"][asking] ^ entries["odd"][earlier]).sum(axis=1, dtype=np.int64)
        near = (abs(n - m) <= most) & (apart <= 2 * most)
        found.append(np.stack([entries["line_hash"][asking[near]], entries["line_hash"][earlier[near]]], axis=1))
        step += 1
        hits[asking] += near
        asking = asking[place[asking] > step]
        if limit:
            full = hits[asking] >= limit
            cut.append(entries["line_hash"][asking[full]])
            asking = asking[~full]
    pairs = np.unique(np.concatenate(found), axis=0)
    return pairs[:, 0], pairs[:, 1], np.isin(pairs[:, 0], np.concatenate(cut))


def _pairs(limit: int | None):
    def run(table: pa.Table) -> pa.Table:
        later, earlier, more = possible_pairs(_unpacked(table, _ENTRY), limit)
        return pa.table({"line_hash": later, "earlier": earlier, "more": more})

    return run


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = []
        for a, b in zip(batch.column("line"), batch.column("earlier_line"), strict=True):
            a, b = (np.frombuffer(x.as_buffer(), "<u4") for x in (a, b))
            most = int(edits_allowed(max(len(a), len(b))))
            # One edit takes away one word, adds one, or both.
            counts = np.bincount(a & 4095, minlength=4096) - np.bincount(b & 4095, minlength=4096)
            near.append(bool(np.abs(counts).sum() <= 2 * most) and within_edits(a, b, most))
        yield pa.RecordBatch.from_arrays(
            [batch.column("line_hash"), batch.column("more"), pa.array(near, pa.bool_())], ["line_hash", "more", "near"]
        )


def later_long_lines(rows: DataFrame, firsts: DataFrame, buckets: int) -> DataFrame:
    """``line_hash`` of the lines with an earlier near line, one of the two being long.

    ``rows`` holds ``doc_key, doc_order, text``; ``firsts`` where each line first stands
    (``line_hash, doc_key, line_no``).
    """
    packed = "bucket int, entries binary"
    sharing = rows.select("text").mapInArrow(_places(buckets), packed).groupBy("bucket").applyInArrow(_sharing, "line_half int").distinct()
    half = F.shiftright("line_hash", 32).cast("int").alias("line_half")
    wanted = saved(firsts.select(half, "doc_key", "line_no").join(sharing, "line_half").select("doc_key", "line_no"), "long-line-candidates")
    by_text = wanted.groupBy("doc_key").agg(F.collect_list("line_no").alias("line_nos"))
    by_text = F.broadcast(by_text) if wanted.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS else by_text
    lines = saved(
        rows.join(by_text, "doc_key").select("doc_order", "text", "line_nos")
        .mapInArrow(_words, "line_hash long, doc_order long, line_no int, line binary"),
        "long-lines",
    )
    earlier = lines.select(F.col("line_hash").alias("earlier"), F.col("line").alias("earlier_line"))

    def compared(asking: DataFrame, limit: int | None) -> DataFrame:
        pairs = (
            asking.mapInArrow(_entries(buckets), packed)
            .groupBy("bucket").applyInArrow(_pairs(limit), "line_hash long, earlier long, more boolean")
            .groupBy("line_hash", "earlier").agg(F.max("more").alias("more"))
        )
        both = pairs.join(earlier, "earlier").join(lines.select("line_hash", "line"), "line_hash")
        near = both.select("line_hash", "more", "line", "earlier_line").mapInArrow(_near, "line_hash long, more boolean, near boolean")
        return saved(near.groupBy("line_hash").agg(F.max("near").alias("near"), F.max("more").alias("more")), "compared-lines")

    once = compared(lines.withColumn("asks", F.lit(True)), FIRST_PAIRS)
    near = once.where("near").select("line_hash")
    undecided = once.where("more and not near").select("line_hash", F.lit(True).alias("asks"))
    if undecided.isEmpty():
        return near
    again = compared(lines.join(undecided, "line_hash", "left").withColumn("asks", F.coalesce("asks", F.lit(False))), None)
    return near.union(again.where("near").select("line_hash"))
