"""Shared-prefix counts against a separate segmentation of each word, and learned scores."""

import random
from collections import Counter

from sparkworks.llm.token_counts import BYTE_SCORE, best_cuts, document_token_counts, learned_pieces, read_pieces, with_endings


def plain_count(word, pieces):
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        options = [(best[end - 1][0] + size * BYTE_SCORE, best[end - 1][1] + size)]
        options += [(best[k][0] + pieces[word[k:end]], best[k][1] + 1) for k in range(end) if word[k:end] in pieces]
        best.append(max(options, key=lambda o: o[0]))
    return best[-1][1]


def test_counts_equal_plain_segmentation(spark):
    rng, pieces = random.Random(6), read_pieces()
    texts = [None, "", " \n", "漢字 😀", "the " * 3000] + [" ".join("".join(rng.choices("theisngoraé1", k=rng.randrange(1, 14))) for _ in range(50)) for _ in range(20)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(4, texts[4], 1)], "doc_id long, text string, n_tokens long")
    found = document_token_counts(docs, pieces).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        words = (texts[r.doc_id] or "").split()
        assert (r.n_words, r.n_tokens) == (len(words), sum(plain_count("▁" + w, pieces) for w in words))


def test_learning_raises_the_likelihood(spark):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("theisngoraé1", k=rng.randrange(2, 12))) for _ in range(300)]
    texts = [" \n".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(300)], k=80)) for _ in range(60)]
    texts += [None, "", "\u3000", "漢字\u2003😀", texts[0]]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    words = Counter("▁" + w for t in texts for w in (t or "").split())
    pieces = [read_pieces()]
    for _ in range(3):
        pieces.append(learned_pieces(docs, pieces[-1], rounds=1))
    likelihoods = [sum(words[w] * score for w, score, _, _ in best_cuts(words, with_endings(p))) for p in pieces]
    assert likelihoods == sorted(likelihoods) and likelihoods[1] > likelihoods[0]
    assert learned_pieces(docs, pieces[0], rounds=3) == pieces[3]


def test_no_words_leave_the_scores(spark):
    docs = spark.createDataFrame([(1, None), (2, " ")], "doc_id long, text string")
    pieces = read_pieces()
    assert learned_pieces(docs, pieces) == learned_pieces(docs.limit(0), pieces) == pieces
    assert document_token_counts(docs.limit(0), pieces).count() == 0
