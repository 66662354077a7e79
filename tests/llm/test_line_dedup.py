"""Repeated lines against a comparison of all pairs of lines."""

import random

import numpy as np
import pyarrow as pa

from sparkworks.llm.line_dedup import drop_repeated_lines, repeated_lines
from sparkworks.llm.long_lines import line_entries


def near(a, b):
    """Whether the edit distance in words is within one, or a 16th of the longer line."""
    most = max(1, max(len(a), len(b)) // 16)
    if abs(len(a) - len(b)) > most:
        return False
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1] <= most


def brute_removed(texts, min_words=8):
    lines = [(doc, k, line.lower().split()) for doc in sorted(texts) for k, line in enumerate((texts[doc] or "").split("\n"))]
    lines = [x for x in lines if x[2]]
    out = {doc: [] for doc in texts}
    for k, (doc, number, words) in enumerate(lines):
        if any(words == x or min(len(words), len(x)) >= min_words and near(words, x) for _, _, x in lines[:k]):
            out[doc].append(number)
    return out


def made_up_lines(rng):
    """Random lines and copies of them with up to two words changed, added or left out."""
    word = lambda: rng.choice(["the", "The", "a", "of", *"bcdefghij"])
    pool = [[word() for _ in range(rng.randrange(6, 22))] for _ in range(40)]
    for _ in range(160):
        line = list(rng.choice(pool))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(line))
            line[at : at + rng.randrange(2)] = [word()] if rng.random() < 0.7 else []
        pool.append(line or ["x"])
    return [rng.choice([" ", "  ", "\t"]).join(line) for line in pool]


def test_removed_lines_equal_brute_force(spark):
    rng = random.Random(8)
    lines = made_up_lines(rng)
    texts = {k * 3 % 101: "\n".join(rng.choices(lines, k=rng.randrange(1, 9))) for k in range(60)}
    texts |= {500: None, 501: "", 502: "\n\n", 503: "x " * 5000, 504: "Yes.\nno\n \nyes.", 505: "no way\nNo"}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, line_no int")
    found = {r.doc_id: r.removed_lines for r in repeated_lines(docs).collect()}
    assert found == brute_removed(texts)


def test_copies_go_and_the_earliest_stays(spark):
    text = "this made up line has quite a few words in it\nshort one"
    rows = [(k, text, 0, "x") for k in (4, 2, 9)] + [(5, "no words repeat in this other line at all\n" + text, 0, None), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, doc string")
    kept = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert kept == {2: text, 5: "no words repeat in this other line at all\nshort one", None: None}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_rows_keep_the_earliest_line(spark):
    """The lines are made up; the second differs from the first by one word."""
    first, near_first = "one made up line that has nine words here", "one made up line that has nine words there"
    rows = [(1, first), (1, first), (None, "a " + near_first), (None, "a " + near_first), (3, near_first)]
    found = repeated_lines(spark.createDataFrame(rows[:2] + rows[4:], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.removed_lines) for r in found) == [(1, []), (1, []), (3, [0])]
    found = repeated_lines(spark.createDataFrame(rows[2:], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.removed_lines) for r in found) == [(0, []), (0, []), (3, [0])]


def test_long_lines_may_differ_in_more_words(spark):
    """Random lines of 28 to 120 words, their edited copies, and lines that share only a passage."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(400)}"
    passage = [word() for _ in range(20)]
    pool = [[word() for _ in range(rng.randrange(28, 120))] for _ in range(12)]
    pool += [[*(word() for _ in range(10)), *passage, *(word() for _ in range(10))] for _ in range(8)]
    for _ in range(130):
        line = list(rng.choice(pool))
        for _ in range(rng.randrange(len(line) // 12 + 1)):
            at = rng.randrange(len(line))
            line[at : at + rng.randrange(2)] = [word()] if rng.random() < 0.7 else []
        pool.append(line)
    rng.shuffle(pool)
    texts = {k: "\n".join(map(" ".join, pool[3 * k : 3 * k + 3])) for k in range(50)}
    expected = brute_removed(texts)
    assert 20 < sum(map(len, expected.values())) < 130
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.removed_lines for r in repeated_lines(docs).collect()} == expected


def test_anchors_of_many_lines_equal_those_of_each_line():
    """Random word hashes; some lines are too short for an anchor, one repeats a passage."""
    rng = np.random.default_rng(3)
    lines = [rng.integers(0, 1 << 32, n, dtype=np.uint32) for n in (40, 3, 0, 9, 10, 120, 33)]
    lines.append(np.tile(lines[0][:12], 5))
    batch = pa.table({
        "line_hash": pa.array(range(8), pa.int64()), "doc_order": pa.array(range(10, 18), pa.int64()), "line_no": pa.array(range(20, 28), pa.int32()),
        "line": [x.tobytes() for x in lines], "asks": [True, False] * 4,
    }).to_batches()[0]
    together = line_entries(batch)
    alone = np.concatenate([line_entries(batch.slice(k, 1)) for k in range(8)])
    assert together.tobytes() == alone.tobytes()
    assert set(together["line_hash"].tolist()) == {0, 4, 5, 6, 7}
    assert line_entries(batch.slice(0, 0)).size == 0
