"""Order-sensitive document fingerprints: how much text two documents share, in the same order.

A text is read as k-mers of 16 characters, one from each word on (from every eighth
character of a longer word, and from every ideograph).  Equal k-mers are numbered by their
occurrence, so repeats count.  The numbered k-mers fall into 64 bins by hash; the two with
the smallest hashes of each bin, put back in text order, are hashed together.  Two texts
agree in a bin only if they hold the same two k-mers there in the same order, so moved
text lowers the likeness as well as changed text.

All of it is Spark SQL expressions over one row, so no text is split over rows or leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.saved import saved
from sparkworks.operators.ranking import global_rank
from sparkworks.session import read_table

# Characters from U+2E80 on, ideographs above all, start a k-mer each.
KMERS = r"(?s)(?=(.{1,16}))(?:[!-\x{2E7F}]{1,8}|\S)"
TUPLE = 2

# A numbered k-mer is one long: 37 bits of hash, whose first 6 name the bin, and 26 of its place.
PLACE_BITS, HASH_BITS, BIN_BITS = 26, 37, 6
ENTRY = 8


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _packed(value: Column, place: Column) -> Column:
    """The hash of ``value`` before ``place``, so that sorting goes by hash first."""
    hashed = F.xxhash64(value).bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    return F.shiftleft(hashed, PLACE_BITS).bitwiseOR(place.cast("long").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))


def _hash_of(item: Column) -> Column:
    return F.shiftright(item, PLACE_BITS)


def _bin_of(item: Column) -> Column:
    return F.shiftright(item, PLACE_BITS + HASH_BITS - BIN_BITS)


def _runs(items: Column, key: Callable[[Column], Column]) -> Column:
    """The sorted array ``items`` cut into arrays of neighbours with equal ``key``."""

    def cut(own: Column) -> Column:
        starts = F.array_compact(F.transform(own, lambda x, i: F.when((i == 0) | (key(x) != key(F.get(own, i - 1))), i)))
        return _with(
            starts,
            lambda s: F.transform(s, lambda a, k: F.slice(own, a + 1, F.coalesce(F.get(s, k + 1), F.size(own)) - a)),
        )

    return _with(items, cut)


def _numbered(placed: Column) -> Column:
    """Tell repeats of a k-mer apart: the first keeps its hash, later ones hash their number too."""

    def renumber(own: Column, first: Column) -> Column:
        repeats = _runs(F.array_except(own, first), _hash_of)
        again = F.transform(repeats, lambda run: F.transform(run, lambda x, n: _packed(F.struct(_hash_of(x), n), x)))
        return F.when(F.size(first) == F.size(own), own).otherwise(F.sort_array(F.concat(first, F.flatten(again))))

    return _with(
        placed,
        lambda own: _with(
            F.filter(own, lambda x, i: (i == 0) | (_hash_of(x) != _hash_of(F.get(own, i - 1)))), lambda first: renumber(own, first)
        ),
    )


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text`` in hexadecimal: eight digits for each bin that holds a k-mer.

    Equal texts have equal fingerprints; a null, empty or blank text has an empty one.
    """
    kmers = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(KMERS), F.lit(1))
    smallest = _with(
        _numbered(F.sort_array(F.transform(kmers, _packed))),
        lambda own: F.filter(own, lambda x, i: (i < TUPLE) | (_bin_of(x) != _bin_of(F.get(own, i - TUPLE)))),
    )
    in_text_order = lambda run: F.transform(
        F.sort_array(F.transform(run, lambda x: F.shiftleft(x, HASH_BITS).bitwiseOR(_hash_of(x)))),
        lambda x: x.bitwiseAND(F.lit((1 << HASH_BITS) - 1)),
    )
    entries = F.transform(
        _runs(smallest, _bin_of),
        lambda run: F.concat(
            F.lpad(F.hex(_bin_of(run[0])), 2, "0"), F.substring(F.lpad(F.hex(F.xxhash64(in_text_order(run))), 16, "0"), 1, ENTRY - 2)
        ),
    )
    return F.lower(F.array_join(entries, ""))


def likeness(left: Column, right: Column) -> Column:
    """The share of bins in which two fingerprints agree, of those that either fills (0 to 1).

    Two empty fingerprints are alike (1).
    """
    entries = lambda print_: F.regexp_extract_all(print_, F.lit(f"(.{{{ENTRY}}})"), F.lit(1))
    bins = lambda own: F.transform(own, lambda e: F.substring(e, 1, 2))
    share = lambda a, b: F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))
    return F.when(left == right, 1.0).otherwise(_with(entries(left), lambda a: _with(entries(right), lambda b: share(a, b))))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Compare each document with an edited copy of itself and with the next document.

    The edited copy keeps the first half of the text and goes on with the start of the next
    document in order of ``id_col``; the last one is followed by the first.  Returns
    ``id_col, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.

    Null text is empty.  Rows of equal id follow each other by a hash of their text, a null id
    comes first, and rows equal in id and text are one document, though each gives a row.  An
    empty table gives no rows; other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # A struct compares null ids as equal.
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("version")).alias("key"), text.alias("text"))
    prints = saved(
        rows.select("key", F.length("text").alias("n_chars"), F.unhex(fingerprint(F.col("text"))).alias("print")), "fingerprints"
    )
    order = saved(_following(prints), "text-order")
    starts = (
        rows.join(order, F.col("key") == F.col("next_key"))
        .groupBy(F.col("own_key").alias("key"))
        .agg(F.first(F.col("text").substr(F.lit(1), F.floor(F.col("n_chars") / 2).cast("int"))).alias("start"))
    )
    kept = F.col("text").substr(F.lit(1), F.ceil(F.length("text") / 2).cast("int"))
    edited = rows.join(starts, "key").select("key", F.concat(kept, "start").alias("edited")).select(
        "key", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("edited_fingerprint")
    )
    # Repeated rows have equal fingerprints.  Both joins below read the same shuffle of them.
    known = prints.groupBy("key").agg(F.first("print").alias("print"))
    after = order.join(known, F.col("next_key") == F.col("key")).select(F.col("own_key").alias("key"), "n_chars", F.col("print").alias("next_print"))
    shown = lambda name: F.lower(F.hex(name))
    return (
        edited.join(known, "key")
        .join(after, "key")
        .withColumns({"fingerprint": shown("print"), "next_fingerprint": shown("next_print")})
        .select(
            F.col("key.id").alias(id_col),
            F.col("n_chars").cast("long").alias("n_chars"),
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )


def _following(prints: DataFrame) -> DataFrame:
    """``own_key, n_chars, next_key``: which document follows each one."""
    ranked = global_rank(prints.select("key", "n_chars").distinct(), [F.col("key")], "place")
    # One row.
    total = F.broadcast(ranked.agg(F.count(F.lit(1)).alias("total")))
    own = ranked.join(total).select(F.col("key").alias("own_key"), "n_chars", (F.col("place") % F.col("total") + 1).alias("place"))
    return own.join(ranked.select("place", F.col("key").alias("next_key")), "place").drop("place")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of its edited copy, and how alike they are."""
    return edited_fingerprints(read_table(spark, data_dir, "documents"))
