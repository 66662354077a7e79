"""The join must give the components of all pairs compared by brute force."""

import random
import re

import numpy as np

from sparkworks.llm.shingle_join import keep_one_of_each, parity_bitmap, similar_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def brute_components(texts):
    sets = {k: shingles(t) for k, t in texts.items()}
    top = {k: k for k in texts}

    def find(k):
        while top[k] != k:
            k = top[k]
        return k

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                top[y] = x
    return {k: (len(sets[k]), find(k)) for k in texts}


def made_up_texts():
    """Random words, near copies at many distances, chains of copies, shared passages and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdéF", k=4))
    common = [[word() for _ in range(25)] for _ in range(4)]
    texts = [None, "", " \n", "one two", "One\ttwo", "one two three", "a b c d e", "a b c d e"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 40, 120]))] + rng.choice(common)
        texts.append(" ".join(base))
        for _ in range(rng.randrange(12)):
            if rng.random() < 0.5:
                base = list(base)
            copy = list(base)
            for _ in range(rng.randrange(1, 5)):
                copy[rng.randrange(len(copy))] = word()
            base = copy if rng.random() < 0.5 else base
            texts.append(" ".join(copy))
    for _ in range(30):
        texts.append(" ".join(w for part in rng.sample(common, 3) for w in part) + " " + word())
    ids = rng.sample(range(10_000), len(texts))
    return dict(zip(ids, texts, strict=True))


def test_components_equal_brute_force(spark):
    texts = made_up_texts()
    rows = [(k, t, 1, "x") for k, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[9], (None, rows[9][1], 1, "x")], "doc_id long, text string, component_id long, shingle string")
    found = [r for r in similar_components(docs).collect()]
    assert len(found) == len(rows) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == brute_components(texts)
    twin = next(r for r in found if r.doc_id == rows[9][0])
    assert [r.component_id for r in found if r.doc_id is None] == [twin.component_id]


def test_one_of_each_group_stays(spark):
    texts = {5: "a b c d e f", 3: "a b c d e f", 9: "other words stand here alone", 7: None}
    docs = spark.createDataFrame([(k, t) for k, t in texts.items()], "doc_id long, text string")
    assert {r.doc_id for r in keep_one_of_each(docs).collect()} == {3, 9, 7}


def test_empty_table(spark):
    assert similar_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bitmaps_differ_in_no_more_bits_than_their_sets_in_shingles():
    rng = np.random.default_rng(5)
    for common, own in [(0, 1), (50, 3), (200, 40), (1000, 900), (0, 0)]:
        a, b, both = (rng.integers(-(2**63), 2**63, n) for n in (own, own // 2, common))
        x, y = parity_bitmap(np.append(both, a)), parity_bitmap(np.append(b, both))
        assert sum(int(v).bit_count() for v in (x ^ y).view(np.uint64)) <= len(a) + len(b)
