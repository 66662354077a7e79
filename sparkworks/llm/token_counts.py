"""Token counts of a unigram model, without making the tokens.

The model's pieces come from a file, their probabilities from the corpus: words are counted
over all documents, and each round cuts every distinct word in its best way and takes the
new probabilities from how often each piece was used.

Distinct words are taken in sorted order, which walks their trie depth first: the best
score of every prefix stays on a stack, and a word goes on from the longest prefix that it
shares with the one before.  Each word's token count is kept for all its occurrences.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.saved import saved
from sparkworks.session import read_table

#: Score of each byte of a character that no piece covers.
BYTE_SCORE = -20.0
WORD_STORE = 500_000
SLICE_ROWS = 2000
ROUNDS = 2
#: Uses added to every piece, so that one the corpus never used keeps a probability.
UNSEEN_USES = 0.1
#: What Python's ``str.split`` takes as white space.
WHITE_SPACE = r"[\x09-\x0D\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


def read_pieces(path: str | None = None) -> dict[str, float]:
    """Pieces of a SentencePiece model with first log-probabilities (default: ``$TOKENIZER_DIR/piece_bpe_32k.model``).

    The model orders its pieces by frequency; Zipf's law turns the rank into a probability,
    from which ``learned_pieces`` starts.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = [k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    ids.sort(key=lambda k: -model.get_score(k))
    total = sum(1 / (rank + 2) for rank in range(len(ids)))
    return {model.id_to_piece(k): -math.log((rank + 2) * total) for rank, k in enumerate(ids)}


def with_endings(pieces: dict[str, float]) -> dict[str, float | None]:
    """``pieces`` and all their endings; an ending that is no piece has no score."""
    return dict.fromkeys(p[k:] for p in pieces for k in range(1, len(p))) | pieces


def best_cuts(words: Iterable[str], table: dict[str, float | None]) -> Iterator[tuple[str, float, int, list[int]]]:
    """Each distinct word in sorted order, with its best score, token count and cuts.

    ``table`` comes from ``with_endings``: going back from ``end``, the search stops at the
    first string in which no piece ends.  ``cuts[end]`` is where the last token of the prefix
    up to ``end`` starts, or -1 if its last character is left to bytes.  The list is reused
    for the next word.
    """
    last = ""
    scores, tokens, cuts = [0.0], [0], [0]
    for word in sorted(words):
        shared = len(commonprefix((last, word)))
        del scores[shared + 1 :], tokens[shared + 1 :], cuts[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            best, cut = -math.inf, -1
            for start in range(end - 1, -1, -1):
                score = table.get(word[start:end], math.inf)
                if score is None:
                    continue
                if score == math.inf:
                    break
                score += scores[start]
                if score >= best:
                    best, cut = score, start
            size = len(word[end - 1].encode())
            plain = scores[end - 1] + size * BYTE_SCORE
            if best > plain:
                scores.append(best)
                tokens.append(tokens[cut] + 1)
                cuts.append(cut)
            else:
                scores.append(plain)
                tokens.append(tokens[end - 1] + size)
                cuts.append(-1)
        yield word, scores[-1], tokens[-1], cuts
        last = word


def piece_uses(counts: dict[str, int], table: dict[str, float | None]) -> Counter[str]:
    """How often each piece is used when every word, as often as it occurs, is cut in its best way."""
    uses: Counter[str] = Counter()
    for word, _, _, cuts in best_cuts(counts, table):
        end = len(word)
        while end:
            start = cuts[end]
            if start >= 0:
                uses[word[start:end]] += counts[word]
            end = start if start >= 0 else end - 1
    return uses


def learned_pieces(docs: DataFrame, pieces: dict[str, float], rounds: int = ROUNDS) -> dict[str, float]:
    """``pieces`` with log-probabilities re-estimated from all words of ``docs``.

    The driver receives one total for each piece, whatever the size of the corpus.  Without
    any word the scores stay as they are.
    """
    words = docs.select(F.explode(F.split("text", WHITE_SPACE)).alias("word")).where("word <> ''")
    words = saved(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).sortWithinPartitions("word"), "word-counts")
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(with_endings(pieces))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            uses: Counter[str] = Counter()
            for batch in batches:
                own = zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True)
                uses.update(piece_uses({"▁" + w: n for w, n in own}, shared.value))
            yield pa.RecordBatch.from_arrays([pa.array(list(uses), pa.string()), pa.array(list(uses.values()), pa.int64())], ["piece", "n"])

        uses = dict(words.mapInArrow(run, "piece string, n long").groupBy("piece").agg(F.sum("n")).collect())
        if not uses:
            return pieces
        total = sum(uses.values()) + UNSEEN_USES * len(pieces)
        pieces = {p: math.log((uses.get(p, 0) + UNSEEN_USES) / total) for p in pieces}
    return pieces


def document_token_counts(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every row of ``docs``; null text has none.

    A word is what white space separates, and starts with the mark ``▁``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(with_endings(pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        for batch in batches:
            for row in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(row, SLICE_ROWS)
                texts = [(t or "").split() for t in part.column("text").to_pylist()]
                words = {w for words in texts for w in words}
                if len(counts) > WORD_STORE:
                    counts.clear()
                new = ["▁" + w for w in words if w not in counts]
                counts.update((w[1:], n) for w, _, n, _ in best_cuts(new, shared.value))
                totals = [sum(map(counts.__getitem__, words)) for words in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(totals, pa.int64())],
                    ["doc_id", "n_words", "n_tokens"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document, under piece probabilities learned from all of them."""
    docs = read_table(spark, data_dir, "documents")
    return document_token_counts(docs, learned_pieces(docs, read_pieces()))
