"""How far the word use of each source departs from the rest of its language.

Texts are split by one pass over their UTF-8 bytes: a translation table lowers A-Z and turns
every other ASCII character that is not a letter into a space.  Tasks count terms per
language and source before anything is shuffled, so a term or source that fills a third of
the corpus costs each task one row.  Comparing sources needs every pair of them, which is
done in blocks: a block holds the counts of some sources for some terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.llm.saved import saved
from sparkworks.operators.ranking import global_rank, top_k_per_group
from sparkworks.session import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
PARTS = 1_000_000_000

#: Distinct terms that a task counts before it passes them on.
HELD_TERMS = 500_000
#: Terms and sources compared at a time.
BLOCK_TERMS, BLOCK_SOURCES = 2_000, 100

LOWER_OR_SPACE = bytes(c if c >= 128 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def count_terms(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text."""
    return Counter(text.translate(LOWER_OR_SPACE).split())


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, count, docs`` over this task's documents, with a null term for each group."""
    occurrences: dict[tuple, dict[bytes | None, int]] = defaultdict(dict)
    documents: dict[tuple, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in occurrences.items():
            terms = pa.array(list(own), pa.binary()).cast(pa.string())
            docs = pa.array([documents[lang, source][term] for term in own], pa.int64())
            columns = [pa.array([name] * len(own), pa.string()) for name in (lang, source)]
            yield pa.record_batch([*columns, terms, pa.array(own.values(), pa.int64()), docs], ["lang", "source", "term", "count", "docs"])
        occurrences.clear()
        documents.clear()

    held = 0
    for batch in batches:
        langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for group, text in zip(zip(langs, sources, strict=True), batch.column(2), strict=True):
            own, total = count_terms(text.as_py()), occurrences[group]
            held -= len(total)
            for term, count in own.items():
                total[term] = total.get(term, 0) + count
            total.setdefault(None, 0)
            held += len(total)
            documents[group].update(own.keys())
            if held > HELD_TERMS:
                yield from counted()
                held = 0
    yield from counted()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(10^9 * (count + 2) / (total + 2 * terms))``, exact for any count."""
    part = (count + 2).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)")
    return F.call_function("div", part, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare(table: pa.Table) -> pa.Table:
    """For a block, each pair's sum over terms of its distance less that of two unseen terms.

    ``side`` 0 and 1 hold the sources to compare; a row without a term gives the share of a term
    that the source does not have.
    """
    term, column = np.unique(table["term_id"].fill_null(0).to_numpy(), return_inverse=True)
    side, source, share = (table[name].to_numpy() for name in ("side", "source_id", "p"))
    unseen = np.asarray(table["term_id"].is_null())
    matrices, names = [], []
    for own in (0, 1):
        base = (side == own) & unseen
        order = np.argsort(source[base])
        name, low = source[base][order], share[base][order]
        matrix = np.repeat(low[:, None], len(term), axis=1)
        seen = (side == own) & ~unseen
        matrix[np.searchsorted(name, source[seen]), column[seen]] = share[seen]
        matrices.append((matrix, low))
        names.append(name)
    (left, left_low), (right, right_low) = matrices
    sums = np.zeros((len(left), len(right)), np.int64)
    for k in range(len(left)):
        here = (left[k] - right) ** 2 // (left[k] + right)
        sums[k] = here.sum(axis=1) - len(term) * ((left_low[k] - right_low) ** 2 // (left_low[k] + right_low))
    return pa.table(
        {
            "source_id": pa.array(np.repeat(names[0], len(right))),
            "other_id": pa.array(np.tile(names[1], len(left))),
            "part": pa.array(sums.ravel()),
        }
    )


def _source_distances(held: DataFrame, sources: DataFrame, terms: int) -> DataFrame:
    """``source_id, other_id, value``: the summed distance of every two sources of a language."""
    blocks = terms // BLOCK_TERMS + 1
    of_source = ["lang", "source_id", F.floor(F.col("source_id") / BLOCK_SOURCES).alias("tile")]
    seen = held.select(*of_source, "p", F.xxhash64("term").alias("term_id")).withColumn("block", F.pmod("term_id", F.lit(blocks)))
    unseen = sources.select(
        *of_source, F.col("unseen").alias("p"), F.lit(None).cast("long").alias("term_id"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    )
    cells = seen.unionByName(unseen)
    tiles = sources.select("lang", of_source[2]).distinct()
    pairs = tiles.withColumnRenamed("tile", "first").join(tiles.withColumnRenamed("tile", "second"), "lang").where("first <= second")
    sides = [
        cells.join(pairs.withColumn("tile", F.col(name)), ["lang", "tile"]).withColumn("side", F.lit(side))
        for side, name in enumerate(("first", "second"))
    ]
    parts = (
        sides[0].unionByName(sides[1])
        .groupBy("lang", "first", "second", "block")
        .applyInArrow(_compare, "source_id long, other_id long, part long")
        .where("source_id < other_id")
        .groupBy("source_id", "other_id")
        .agg(F.sum("part").alias("part"))
    )
    low = sources.select(F.col("source_id").alias("id"), "unseen", "terms")
    other = low.select(F.col("id").alias("other_id"), F.col("unseen").alias("other_unseen"))
    return parts.join(low, F.col("source_id") == F.col("id")).join(other, "other_id").select(
        "source_id", "other_id", (F.col("part") + F.col("terms") * _distance(F.col("unseen"), F.col("other_unseen"))).alias("value")
    )


def source_divergence(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS
) -> DataFrame:
    """Compare the word use of sources within each language.

    A language keeps the terms found in at least ``min_documents`` of its documents.  Returns
    ``lang, source, part, item, value, rank``: for part ``pair`` the distance to every other
    source of the language, and for part ``term`` the ``top`` terms that the source uses more
    than its language does, by their share of the distance to it.

    Null text, language and source are empty strings.  A source without terms is compared all the
    same, with every term unseen; repeated rows count each time; ties go by item.  An empty table
    gives no rows, and other columns are left out.
    """
    own = [F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"))]
    texts = docs.select(*own, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    counts = texts.mapInArrow(_term_counts, "lang string, source string, term string, count long, docs long")
    counts = saved(counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")), "term-counts")
    kept = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("count").alias("in_lang"), F.sum("docs").alias("docs"))
    kept = saved(kept.where(F.col("docs") >= min_documents).drop("docs"), "kept-terms")
    held = saved(counts.drop("docs").join(kept, ["lang", "term"]), "held-terms")

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = held.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = (
        global_rank(counts.select("lang", "source").distinct(), [F.col("lang"), F.col("source")], "source_id")
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
    )
    # Without any term the total is zero and so is every distance.
    unseen = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    sources = saved(sources.withColumn("unseen", unseen), "sources")
    shares = held.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("count"), F.col("total"), F.col("terms")))

    distances = _source_distances(shares, sources, kept.count())
    both = distances.unionByName(distances.select(F.col("other_id").alias("source_id"), F.col("source_id").alias("other_id"), "value"))
    by_value = [F.col("value").desc(), F.col("item")]
    pairs = (
        both.join(sources.select("source_id", "lang", "source"), "source_id")
        .join(sources.select(F.col("source_id").alias("other_id"), F.col("source").alias("item")), "other_id")
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*by_value)))
    )
    usual = _share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    terms = (
        shares.withColumn("q", usual).where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    )
    return pairs.unionByName(top_k_per_group(terms, ["lang", "source"], by_value, top))


def document_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word use of every source of the documents against the others of its language."""
    return source_divergence(read_table(spark, data_dir, "documents"))


SOURCE_DIVERGENCE_SQL = """
WITH d AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x60\x7B-\x7F]+') AS terms
  FROM documents
), t AS (SELECT id, lang, source, unnest(terms) AS term FROM d
), k AS (SELECT lang, term, count(*) AS n FROM t GROUP BY ALL HAVING count(DISTINCT id) >= 10
), g AS (SELECT DISTINCT lang, source FROM d
), c AS (
  SELECT g.lang, g.source, k.term, k.n AS in_lang, coalesce(o.n, 0) AS n
  FROM g JOIN k USING (lang) LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM t GROUP BY ALL) o USING (lang, source, term)
), p AS (
  SELECT *, 1 + 1000000000::HUGEINT * (n + 2) // (sum(n) OVER w + 2 * count(*) OVER w) AS p,
         1 + 1000000000::HUGEINT * (in_lang + 2) // (sum(in_lang) OVER w + 2 * count(*) OVER w) AS q
  FROM c WINDOW w AS (PARTITION BY lang, source)
), pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN p x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN p y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL
), f AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM p WHERE n > 0 AND p > q
), r AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM f)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM r WHERE part = 'pair' OR rank <= 10
"""
