"""Documents: text classification (train, save, reload and score) and keywords."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.text import WHITESPACE_CLASS
from sparkworks.operators.graph import frozen
from sparkworks.operators.models import fit_text_classifier, save_and_load_model, text_classifier_pipeline
from sparkworks.operators.ranking import top_k_per_group
from sparkworks.session import new_scratch_path, read_table


def labelled_documents(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(labelled, unlabelled) documents; the label is the smallest quality per doc.

    Documents whose labels rows carry no quality are neither trained on nor
    scored.  A missing text counts as an empty text.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("label")
    )
    labelled = docs.join(labels.filter(F.col("label").isNotNull()), "doc_id", "inner")
    unlabelled = docs.join(labels, "doc_id", "left_anti")
    return labelled, unlabelled


def document_text_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit on labelled documents, save and reload the model, score the unlabelled ones."""
    labelled, unlabelled = labelled_documents(spark, data_dir)
    model = fit_text_classifier(labelled, "text", "label", 1000)
    path = model_path or new_scratch_path(spark, "text-model")
    reloaded = save_and_load_model(model, path, text_classifier_pipeline("text", "label", 1000))
    return reloaded.transform(unlabelled).select(
        "doc_id",
        F.get(vector_to_array("probability"), 1).alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


#: Documents whose words are counted at once.
DOCUMENTS_AT_ONCE = 500


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, word, count`` of documents with ``words``; each is counted where it lies, without a shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), DOCUMENTS_AT_ONCE):
                batch = whole.slice(start, DOCUMENTS_AT_ONCE)
                words = batch.column("words")
                held = pa.table({"row": pc.list_parent_indices(words), "word": words.flatten()})
                held = held.group_by(["row", "word"]).aggregate([([], "count_all")]).combine_chunks()
                kept = [batch.column(name).take(held.column("row").combine_chunks()) for name in ("doc_id", "lang")]
                table = pa.table([*kept, held.column("word"), held.column("count_all")], ["doc_id", "lang", "word", "count"])
                yield from table.to_batches()

    return docs.mapInArrow(count, "doc_id long, lang string, word string, count long").where("word != ''")


def document_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each document apart from the others of its language.

    A word scores ``c * ln((N + 1) / (d + 1))``: it occurs ``c`` times in the document and in
    ``d`` of the ``N`` documents of the language (ties: smallest word).  A missing language
    is one of its own.
    """
    docs = read_table(spark, data_dir, "documents").where("text IS NOT NULL").select(
        "doc_id", "lang", F.split(F.lower("text"), f"{WHITESPACE_CLASS}+", -1).alias("words")
    )
    sizes = docs.groupBy(F.col("lang").alias("size_lang")).agg(F.count(F.lit(1)).alias("n_docs"))
    counts = word_counts(docs)
    spread = counts.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n_held"))
    rarity = frozen(
        spread.join(sizes, F.col("lang").eqNullSafe(F.col("size_lang"))).select(
            F.col("lang").alias("rare_lang"),
            F.col("word").alias("rare_word"),
            F.log((F.col("n_docs") + 1) / (F.col("n_held") + 1)).alias("rarity"),
        )
    )
    met = counts.join(rarity, (F.col("word") == F.col("rare_word")) & F.col("lang").eqNullSafe(F.col("rare_lang")))
    # One shuffle by document serves both to add up the rows of a repeated id and to rank.
    whole = met.select("doc_id", "lang", "word", "count", "rarity").repartition("doc_id").groupBy("doc_id", "lang", "word", "rarity")
    scored = whole.agg(F.sum("count").alias("count")).select("doc_id", "word", F.round(F.col("count") * F.col("rarity"), 6).alias("score"))
    best = top_k_per_group(scored, ["doc_id"], [F.col("score").desc(), F.col("word").asc()], k)
    return best.select("doc_id", F.col("rank").cast("int").alias("rank"), "word", "score")


DOCUMENT_KEYWORDS_SQL = """
WITH n AS (SELECT lang, count(*) AS n_docs FROM documents WHERE text IS NOT NULL GROUP BY lang),
w AS (SELECT doc_id, lang, unnest(regexp_split_to_array(lower(text), '[ \\t\\n\\x0B\\f\\r]+')) AS word
      FROM documents WHERE text IS NOT NULL),
c AS (SELECT doc_id, lang, word, count(*) AS c FROM w WHERE word <> '' GROUP BY ALL),
d AS (SELECT lang, word, count(*) AS n_held FROM c GROUP BY ALL),
s AS (SELECT c.doc_id, c.word, round(c.c * ln((n.n_docs + 1) / (d.n_held + 1)), 6) AS score
      FROM c JOIN d ON d.word = c.word AND d.lang IS NOT DISTINCT FROM c.lang
             JOIN n ON n.lang IS NOT DISTINCT FROM c.lang),
r AS (SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word)::INTEGER AS rank, word, score FROM s)
SELECT doc_id, rank, word, score FROM r WHERE rank <= 10
"""
