"""Exact Jaccard join of word-shingle sets, with whole groups of near copies skipped.

1. Every shingle hash travels once, packed by hash range, to learn in how many
   documents it stands.  A document with under the threshold's share of shared
   shingles can link with nothing and leaves here; so do further copies of a set.
2. Each remaining set indexes only its rarest shingles (two sets that link must
   share one of them), with their positions in rarity order.
3. Each set is compared with the leader that shares most of its index entries.  A
   set that links with its leader takes over the leader's answers: pairs inside
   such a group are skipped, list by list, and never formed.
4. What is left are index entries that meet between groups.  Positions, and a parity
   bitmap of each whole set, bound the overlap that a pair can still reach; pairs
   beyond the bound are skipped and the others are compared exactly.

The links found have the same connected components as the full set of links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.quality import rewrite_lines, signed
from sparkworks.llm.saved import broadcast_if_small, row_key, saved
from sparkworks.llm.text_arrays import shingle_sets, text_blocks
from sparkworks.operators.graph import connected_components
from sparkworks.session import read_table

SHINGLE_WORDS = 5
#: Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: About as many documents share one list of an index entry and group, so that lists stay small.
LIST_DOCUMENTS = 20_000
#: 64-bit words of a set's parity bitmap.  It tells sets of up to some hundred shingles apart;
#: larger ones fill it, and only their positions count.
BITMAP_WORDS = 4

_LOW = np.uint64(16)
_MASK = np.uint64(0xFFFF)
_ROUTED = "bucket int, block long, shingles binary, counts binary, about binary"
_BITS = [f"bits{k}" for k in range(BITMAP_WORDS)]
_INDEX = "shingle long, doc long, size long, before long, after long, typical double, shared long, " + ", ".join(f"{b} long" for b in _BITS)
_SETS = "doc_key long, doc_id long, n_shingles long, set_hash long, typical double, shingles binary"


def pack(values: np.ndarray) -> bytes:
    """Compress sorted 64-bit numbers as byte planes of their differences."""
    steps = np.diff(values, prepend=np.uint64(0))
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """The numbers given to ``pack``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def least_overlap(total: int, percent: int) -> int:
    """The smallest intersection of two linked sets with ``total`` shingles together."""
    return -(-percent * total // (100 + percent))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)


_ROUTED_ARROW = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("shingles", pa.binary()), ("counts", pa.binary()), ("about", pa.binary())])
_SETS_ARROW = pa.schema([("doc_key", pa.int64()), ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_hash", pa.int64()), ("typical", pa.float64()), ("shingles", pa.binary())])


def _route(size: int, buckets: int):
    """Send each block's shingles, tagged with their document's place in it, to hash buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            keys, ids = (batch.column(c) for c in ("doc_key", "doc_id"))
            for row, end, data, offsets in text_blocks(batch.column("text")):
                sets = shingle_sets(data, offsets, size)
                about = np.zeros((end - row, 5), np.int64)
                about[:, 0] = keys.slice(row, end - row).to_numpy()
                about[:, 1] = ids.slice(row, end - row).fill_null(0).to_numpy()
                about[:, 2] = ids.slice(row, end - row).is_valid().to_numpy(zero_copy_only=False)
                about[:, 3] = [len(s) for s in sets]
                about[:, 4] = [signed(xxhash.xxh3_64_intdigest(s.tobytes())) for s in sets]
                found = np.concatenate(sets)
                place = np.repeat(np.arange(end - row, dtype=np.uint64), about[:, 3])
                bucket = (((found & _MASK) * np.uint64(buckets)) >> _LOW).astype(np.uint16)
                found = (found & ~_MASK) | place
                order = np.argsort(bucket, kind="stable")
                found, cuts = found[order], np.concatenate(([0], np.cumsum(np.bincount(bucket, minlength=buckets))))
                block = int(rows[row])
                out = [(block % buckets, block, None, None, zstandard.compress(about.tobytes(), 1))]
                out += [(k, block, pack(np.sort(found[a:b])), None, None) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
                yield from _batch(out, _ROUTED_ARROW).to_batches()

    return run


def _count(table: pa.Table) -> pa.Table:
    """Within a bucket, send back the shingles that stand in two documents or more, with that number."""
    bucket = table.column("bucket")[0].as_py()
    out, parts, blocks = [], [], []
    for block, shingles, about in zip(table.column("block").to_pylist(), table.column("shingles"), table.column("about"), strict=True):
        if about.is_valid:
            out.append((bucket, block, None, None, about.as_py()))
        else:
            parts.append(unpack(shingles.as_py()))
            blocks.append(block)
    if parts:
        ends = np.cumsum([len(p) for p in parts])
        hashes = np.concatenate(parts) >> _LOW
        order = np.argsort(hashes)
        hashes = hashes[order]
        edges = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1], [True])))
        runs = np.diff(edges)
        counts = np.empty(len(hashes), np.uint16)
        counts[order] = np.repeat(np.minimum(runs, 65535), runs).astype(np.uint16)
        for block, part, end in zip(blocks, parts, ends.tolist(), strict=True):
            own = counts[end - len(part) : end]
            shared = own > 1
            if shared.any():
                out.append((bucket, block, pack(part[shared]), zstandard.compress(own[shared].tobytes(), 1), None))
    return _batch(out, _ROUTED_ARROW)


def _gather(percent: int):
    """Rebuild each document's shared shingles, rarest first, if they suffice for a link."""

    def run(table: pa.Table) -> pa.Table:
        parts, counts, about = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint16)], b""
        places = [np.zeros(0, np.uint16)]
        for bucket, shingles, number, own in zip(table.column("bucket").to_pylist(), table.column("shingles"), table.column("counts"), table.column("about"), strict=True):
            if own.is_valid:
                about = zstandard.decompress(own.as_py())
            else:
                part = unpack(shingles.as_py())
                places.append((part & _MASK).astype(np.uint16))
                parts.append((part & ~_MASK) | np.uint64(bucket))
                counts.append(np.frombuffer(zstandard.decompress(number.as_py()), np.uint16))
        place, found, count = np.concatenate(places), np.concatenate(parts), np.concatenate(counts)
        order = np.lexsort((found, count, place))
        place, found, weight = place[order], found[order], np.concatenate(([0], np.cumsum(np.log(count[order]))))
        rows = np.frombuffer(about, np.int64).reshape(-1, 5)
        cuts = np.searchsorted(place, np.arange(len(rows) + 1))
        out = []
        for k, (key, doc, known, n, digest) in enumerate(rows.tolist()):
            own = found[cuts[k] : cuts[k + 1]]
            linkable = known and n and 100 * len(own) >= percent * n
            typical = (weight[cuts[k + 1]] - weight[cuts[k]]) / max(n, 1)
            out.append((key, doc if known else None, n, digest, typical, own.tobytes() if linkable else None))
        return _batch(out, _SETS_ARROW)

    return run


def _buckets(docs: DataFrame) -> int:
    return min(max(64, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))), 65536)


def shared_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each row's set size and hash, and its shared shingles, rarest first, if it can link at all."""
    buckets = _buckets(docs)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), row_key("doc_id", "text").alias("doc_key"), "doc_id", "text")
    routed = rows.mapInArrow(_route(size, buckets), _ROUTED)
    return routed.groupBy("bucket").applyInArrow(_count, _ROUTED).groupBy("block").applyInArrow(_gather(percent), _SETS)


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """For each of the bitmap's bits, whether an odd number of ``shingles`` falls on it.

    Two sets differ in at least as many shingles as their bitmaps differ in bits.
    """
    size = 64 * BITMAP_WORDS
    odd = np.bincount((shingles >> 32) & (size - 1), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _index(percent: int):
    """A set's rarest shingles, with how many that others share come before and after each.

    Any linked set has one of them too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 512):
                part = batch.slice(row, 512)
                ids, sizes = part.column("doc_id").to_numpy(), part.column("n_shingles").to_numpy()
                found, before, after, bits, shared = [], [], [], [], []
                for n, own in zip(sizes.tolist(), part.column("shingles"), strict=True):
                    own = np.frombuffer(own.as_buffer(), np.int64)
                    alone = n - len(own)
                    bits.append(parity_bitmap(own))
                    shared.append(len(own))
                    own = own[: max(n + percent * n // -100 + 1 - alone, 0)]
                    found.append(own)
                    before.append(np.arange(len(own)))
                    after.append(n - alone - 1 - before[-1])
                counts = [len(f) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(found)),
                        pa.array(np.repeat(ids, counts)),
                        pa.array(np.repeat(sizes, counts)),
                        pa.array(np.concatenate(before), pa.int64()),
                        pa.array(np.concatenate(after), pa.int64()),
                        pa.array(np.repeat(part.column("typical").to_numpy(), counts)),
                        pa.array(np.repeat(shared, counts)),
                        *(pa.array(np.repeat(b, counts)) for b in np.array(bits).T),
                    ],
                    ["shingle", "doc", "size", "before", "after", "typical", "shared", *_BITS],
                )

    return run


def _linked(percent: int):
    """Keep the pairs whose sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("a_size", "b_size", "a_shingles", "b_shingles")]
            keep = []
            for m, n, a, b in zip(*columns, strict=True):
                both = len(np.intersect1d(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), assume_unique=True))
                keep.append(both >= least_overlap(m.as_py() + n.as_py(), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows ``(a, b)`` of ``pairs`` whose sets link."""
    side = lambda k: sets.select(F.col("doc_id").alias(k), F.col("n_shingles").alias(f"{k}_size"), F.col("shingles").alias(f"{k}_shingles"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_linked(percent), "a long, b long")


def _members(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Each list's ``doc, size, before, after`` as the rows of an array."""
    lists = column.combine_chunks()
    fields = np.stack([f.to_numpy() for f in lists.flatten().flatten()])
    return np.split(fields, np.cumsum(lists.value_lengths().to_numpy())[:-1], axis=1)


def _crossing(percent: int):
    """Pairs of sets from lists that meet, unless their positions rule the overlap out.

    Entries common to both come before or at the last one seen here, or after it in both.
    """

    def run(table: pa.Table) -> pa.Table:
        seen = [np.zeros((4, 0), np.int64)]
        for x, y in zip(_members(table.column("x")), _members(table.column("y")), strict=True):
            for k in range(0, x.shape[1], 64):
                a, b = x[:, k : k + 64, None], y[:, None, :]
                total, after = a[1] + b[1], np.minimum(a[3], b[3])
                i, j = np.nonzero((100 + percent) * (np.minimum(a[2], b[2]) + 1 + after) >= percent * total)
                seen.append(np.stack([x[0, k + i], y[0, j], total[i, j], after[i, j]]))
        pairs = np.concatenate(seen, axis=1)
        pairs = pairs[:, np.lexsort((pairs[1], pairs[0]))]
        first = np.flatnonzero(np.append(True, (np.diff(pairs[:2]) != 0).any(axis=0))) if pairs.size else np.zeros(0, int)
        if len(first):
            reach = np.diff(np.append(first, pairs.shape[1])) + np.minimum.reduceat(pairs[3], first)
            first = first[(100 + percent) * reach >= percent * pairs[2, first]]
        return pa.table({"a": pairs[0, first], "b": pairs[1, first]})

    return run


def _best_leaders(index: DataFrame) -> DataFrame:
    """For each set, the leader that shares most of its index entries, as ``(a, b)``.

    Every shingle's leader is the most typical of its sets: the one whose shingles
    are the most common, as in a text that others were copied from.
    """
    leaders = index.groupBy("shingle").agg(F.min(F.struct(-F.col("typical"), "doc")).alias("leader"), F.count("*").alias("docs"))
    return (
        index.join(leaders.where("docs > 1").select("shingle", F.col("leader.doc").alias("other")), "shingle")
        .where("doc != other")
        .groupBy("doc", "other")
        .count()
        .groupBy("doc")
        .agg(F.max(F.struct("count", "other")).alias("best"))
        .select(F.col("doc").alias("a"), F.col("best.other").alias("b"))
    )


def _components(links: DataFrame) -> DataFrame:
    """``id, component`` of every linked set."""
    return connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def similar_components(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Component of every row of ``docs`` (``doc_id, text``) in the graph of similar texts.

    Returns ``doc_key, doc_id, n_shingles, component_id``, where the component is
    the smallest ``doc_id`` that links reach.  Null, empty and blank texts have no
    shingles and link with nothing.  A row without ``doc_id`` adds no
    links and has the component of an equal text, else null.  Repeated rows repeat
    their result.  Extra columns are ignored.
    """
    everything = saved(shared_sets(docs, size, percent), "shingle-sets")
    usable = everything.where("shingles is not null")
    firsts = usable.groupBy("set_hash").agg(F.min("doc_id").alias("doc_id"))
    sets = usable.join(broadcast_if_small(saved(firsts, "set-firsts")), ["set_hash", "doc_id"])
    sets = saved(sets.select("doc_id", "n_shingles", "typical", "shingles"), "distinct-sets")
    index = saved(sets.mapInArrow(_index(percent), _INDEX), "shingle-index")

    links = saved(_compare(_best_leaders(index), sets, percent), "leader-links")
    teams = saved(_components(links), "teams")
    entries = saved(
        index.join(broadcast_if_small(teams), F.col("doc") == F.col("id"), "left")
        .select("shingle", "doc", "size", "before", "after", F.coalesce("component", "doc").alias("team"), "shared", *_BITS),
        "grouped-index",
    )

    slices = entries.select("doc").distinct().count() // LIST_DOCUMENTS + 1
    lists = entries.groupBy("shingle", "team", F.expr(f"pmod(xxhash64(doc), {slices})").alias("slice")).agg(
        F.max("before").alias("before"), F.max("after").alias("after"), F.min("size").alias("size"), F.max("shared").alias("shared"),
        *(F.bit_and(b).alias(f"all_{b}") for b in _BITS), *(F.bit_or(b).alias(f"any_{b}") for b in _BITS),
        F.collect_list(F.struct("doc", "size", "before", "after")).alias("members"),
    )
    # Bits that every member of one list has and no member of the other has.
    differing = " + ".join(f"bit_count(x.all_{b} & ~y.any_{b}) + bit_count(y.all_{b} & ~x.any_{b})" for b in _BITS)
    overlap = f"least(least(x.before, y.before) + 1 + least(x.after, y.after), (x.shared + y.shared - ({differing})) div 2)"
    crossing = (
        lists.alias("x").join(lists.alias("y"), "shingle")
        .where(f"x.team < y.team and {100 + percent} * ({overlap}) >= {percent} * (x.size + y.size)")
        .select(
            F.expr(f"pmod(xxhash64(x.team, x.slice, y.team, y.slice), {_buckets(docs)})").alias("bucket"),
            F.col("x.members").alias("x"), F.col("y.members").alias("y"),
        )
        .groupBy("bucket").applyInArrow(_crossing(percent), "a long, b long")
    )
    found = _components(links.union(saved(_compare(crossing, sets, percent), "group-links")))
    return (
        everything.select("doc_key", "doc_id", "n_shingles", "set_hash")
        .join(firsts.select("set_hash", F.col("doc_id").alias("first")), "set_hash", "left")
        .withColumn("id", F.coalesce("first", "doc_id"))
        .join(found, "id", "left")
        .select("doc_key", "doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the one of smallest ``doc_id``, of each group of similar texts."""
    kept = similar_components(docs).where("component_id is null or doc_id = component_id")
    return rewrite_lines(docs, kept.select("doc_key", F.array().cast("array<int>").alias("removed_lines")).dropDuplicates(["doc_key"]))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and component of similar texts of every document."""
    found = similar_components(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")
