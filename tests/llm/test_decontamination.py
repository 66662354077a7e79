"""Containment search against plain set containment."""

import random
import re

from sparkworks.llm.decontamination import contained_items, without_benchmark


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_leaks_equal_plain_containment(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefg", k=3))
    items = {k: " ".join(word() for _ in range(rng.choice([5, 6, 20, 60, 90]))) for k in range(30)} | {90: "two words", 91: "", 92: None}
    docs = {0: None, 1: "", 2: "Two, words!", 3: " ".join(word() for _ in range(4000)), 4: "--"}
    for k in range(10, 80):
        item = items[rng.randrange(30)].split()
        for _ in range(rng.randrange(4)):
            item[rng.randrange(len(item))] = word()
        docs[k] = " ".join([word() for _ in range(rng.randrange(300))]) + ". " + ", ".join(item).upper() + "\n" + word()
    expected = set()
    for d, text in docs.items():
        for i, item in items.items():
            need = shingles(item)
            if need and len(need & shingles(text)) >= 0.75 * len(need):
                expected.add((d, i, len(need & shingles(text))))
    table = spark.createDataFrame([(k, t, "x") for k, t in docs.items()], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([*items.items(), (None, docs[3])], "item_id long, text string")
    found = [(r.doc_id, r.item_id, r.found_shingles) for r in contained_items(table, bench).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 20
    clean = without_benchmark(table, bench)
    assert {r.doc_id for r in clean.collect()} == set(docs) - {d for d, _, _ in expected}
    assert clean.columns == table.columns
    assert without_benchmark(table, bench.limit(0)).count() == len(docs)
    assert contained_items(table.limit(0), bench).count() == 0
