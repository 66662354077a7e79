"""Queries over the text feed as a table: tokens, word counts, hashing, preview.

Rows that share a ``line_id`` are redeliveries of one line; every query here
counts each line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.text import WHITESPACE_CLASS, has_substring, has_token, split_text
from sparkworks.operators.features import hash_term_frequencies, sparse_entries, tokenize_expr
from sparkworks.operators.ranking import top_k
from sparkworks.session import read_table

# Default search texts: a substring for token search, a whole word for line search.
DEFAULT_SUBSTRING = "ta"
DEFAULT_WORD = "jintata"


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed table (redelivered copies included)."""
    return read_table(spark, data_dir, "feed_lines")


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id`` (redelivered copies are equal rows)."""
    return lines.dropDuplicates(["line_id"])


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, n``: lower-cased runs of non-white-space characters."""
    words = lines.select(F.explode(F.split(F.lower(F.col(line_col)), f"{WHITESPACE_CLASS}+", -1)).alias("word"))
    return words.filter(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def feed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-insensitive word totals over all feed lines, each line counted once."""
    return word_count(unique_lines(feed_lines(spark, data_dir)))


_UNIQUE_LINES_SQL = "WITH u AS (SELECT DISTINCT ON (line_id) line_id, line FROM feed_lines)\n"

FEED_WORD_COUNT_SQL = _UNIQUE_LINES_SQL + """
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(lower(line), '[ \\t\\n\\x0B\\f\\r]+')) AS word FROM u)
WHERE word <> '' GROUP BY word
"""


def space_tokens(lines: DataFrame) -> DataFrame:
    """``line_id, pos, token, length``: single-space tokens, trailing empties removed."""
    return (
        lines.select("line_id", F.posexplode(split_text("line", " ")).alias("_p", "token"))
        .select("line_id", (F.col("_p") + 1).alias("pos"), "token", F.char_length("token").alias("length"))
    )


def feed_token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every single-space token of each line with its position and length."""
    return space_tokens(unique_lines(feed_lines(spark, data_dir)))


# Single-space split with trailing empty tokens removed; '' stays [''].
_SPACE_TOKENS_SQL = _UNIQUE_LINES_SQL + """
, s AS (SELECT line_id, line, string_split(line, ' ') AS raw FROM u),
k AS (
  SELECT line_id,
         CASE WHEN line = '' THEN [''] ELSE
           raw[1:coalesce((SELECT max(i) FROM range(1, len(raw) + 1) t(i) WHERE raw[i] <> ''), 0)] END AS toks
  FROM s
),
t AS (
  SELECT line_id, unnest(range(1, len(toks) + 1))::INTEGER AS pos, unnest(toks) AS token FROM k
)
"""

FEED_TOKEN_LENGTHS_SQL = _SPACE_TOKENS_SQL + "SELECT line_id, pos, token, length(token)::INTEGER AS length FROM t"


def feed_tokens_containing(spark: SparkSession, data_dir: str, s: str = DEFAULT_SUBSTRING) -> DataFrame:
    """Single-space tokens containing ``s`` (case-sensitive)."""
    lines = unique_lines(feed_lines(spark, data_dir).filter(has_substring("line", s)))
    return space_tokens(lines).filter(has_substring("token", s)).select("line_id", "pos", "token")


FEED_TOKENS_CONTAINING_SQL = _SPACE_TOKENS_SQL + f"SELECT line_id, pos, token FROM t WHERE contains(token, '{DEFAULT_SUBSTRING}')"


def feed_lines_with_token(spark: SparkSession, data_dir: str, s: str = DEFAULT_WORD) -> DataFrame:
    """Lines having a single-space token exactly equal to ``s``."""
    found = feed_lines(spark, data_dir).filter(has_token(split_text("line", " "), s))
    return unique_lines(found).select("line_id", "line")


FEED_LINES_WITH_TOKEN_SQL = _UNIQUE_LINES_SQL + f"""
SELECT line_id, line FROM u WHERE list_contains(string_split(line, ' '), '{DEFAULT_WORD}')
"""


def feed_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased tokens split at every single white-space character."""
    return unique_lines(feed_lines(spark, data_dir)).select("line_id", tokenize_expr("line").alias("tokens"))


FEED_TOKENIZE_SQL = _UNIQUE_LINES_SQL + """
, s AS (SELECT line_id, line, regexp_split_to_array(lower(line), '[ \\t\\n\\x0B\\f\\r]') AS raw FROM u)
SELECT line_id,
       CASE WHEN line = '' THEN [''] ELSE
         raw[1:coalesce((SELECT max(i) FROM range(1, len(raw) + 1) t(i) WHERE raw[i] <> ''), 0)] END AS tokens
FROM s
"""


def term_hashing(tokens: DataFrame, num_features: int = 1000) -> DataFrame:
    """``line_id, bucket, tf``: hashed term counts, one row per filled bucket."""
    hashed = hash_term_frequencies(tokens, "tokens", num_features, "tf_vec")
    return hashed.select("line_id", F.explode(sparse_entries("tf_vec", "bucket", "tf")).alias("e")).select(
        "line_id", F.col("e.bucket").cast("int").alias("bucket"), F.col("e.tf").alias("tf")
    )


def feed_term_hashing(spark: SparkSession, data_dir: str, num_features: int = 1000) -> DataFrame:
    """Hashed term frequencies (1000 buckets) of each line's tokens."""
    return term_hashing(feed_tokenize(spark, data_dir), num_features)


def feed_line_preview(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The first ``k`` lines by id, with the table's row and distinct-line totals.

    The totals are two scalars from one aggregate; the preview is a bounded
    top-k over one row per line.
    """
    lines = feed_lines(spark, data_dir)
    totals = lines.agg(F.count(F.lit(1)).alias("r"), F.count_distinct("line_id").alias("d")).collect()[0]
    first = top_k(unique_lines(lines).select("line_id", "line"), [F.col("line_id").asc()], k, rank_col=None)
    return first.select("line_id", "line", F.lit(totals["r"]).cast("long").alias("n_rows"), F.lit(totals["d"]).cast("long").alias("n_lines"))


FEED_LINE_PREVIEW_SQL = _UNIQUE_LINES_SQL + """
SELECT line_id, line, (SELECT count(*) FROM feed_lines) AS n_rows, (SELECT count(DISTINCT line_id) FROM feed_lines) AS n_lines
FROM u ORDER BY line_id LIMIT 20
"""
