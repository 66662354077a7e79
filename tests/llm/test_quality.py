"""Quality rules against a plain restatement of each measure."""

import re

from sparkworks.llm.quality import judge_documents, keep_good_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc_key string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    seen, hit = {}, set()
    for k in range(len(words) - 2):
        seen.setdefault(tuple(words[k : k + 3]), []).append(k)
    for at in seen.values():
        if len(at) > 1:
            hit |= {k + j for k in at for j in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(hit))


def words(n, seed):
    letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(f"w{seed}x{k * 7919 % 1000}é".translate(letters) for k in range(n))


def test_measures_equal_plain_restatement(spark):
    texts = [None, "", " \n\t ", "a", "a b c a b c", "x x x x", "é# *\x0b|\n\né# *\x0b|\nlast", words(60, 1), words(3000, 2) + "\n" + words(30, 3), "a b c d\x1ce f", "\n".join(["same line here"] * 30)]
    rows = [(k, t, None, None, None, "x") for k, t in enumerate(texts)] + [(7, texts[7], None, None, None, "x")]
    found = judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(texts[r.doc_id]), r.doc_id
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed)


def test_page_furniture_goes_and_the_first_document_keeps_it(spark):
    furniture = "Subscribe to our letter " + words(60, 9)
    rows = [(k, f"{words(60, k + 10)}\n{furniture}", "en", "a", 1, "x") for k in range(25)]
    rows += [(100 + k, f"{furniture}\nend{'' if k else ' b'}{k}", "en", "a", 1, "x") for k in range(2)]
    rows += [(200, f"{words(60, 99)}\n{furniture}", "en", "b", 1, "x"), (None, words(70, 5), None, "b", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id: r for r in keep_good_documents(docs).collect()}
    assert set(kept) == {*range(25), 200, None}
    assert furniture in kept[0].text and furniture in kept[200].text
    assert all(kept[k].text == words(60, k + 10) and kept[k].n_chars == len(kept[k].text) for k in range(1, 25))
    assert keep_good_documents(docs).columns == docs.columns


def test_furniture_of_a_few_pages_goes_from_a_large_host(spark):
    footer = "All rights reserved " + words(300, 9)
    rows = [(k, words(60, k + 10) + (f"\n{footer}" if k % 12 == 0 else ""), "en", "a", 1, "x") for k in range(300)]
    found = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k for k, r in found.items() if r.removed_lines} == set(range(12, 300, 12))
    assert {k for k, r in found.items() if not r.kept} == set(range(12, 300, 12))


def test_ordinary_lines_stay_on_small_and_large_hosts(spark):
    # Made-up pages: every twelfth has a footer, every second a one-word line, one in 300 an ordinary sentence.
    rows = [
        (host * 100_000 + k, "\n".join([f"page {words(3, k)}", *["les."] * (k % 2), *["It was a fine day."] * (k % 300 == 1), *["All rights reserved worldwide"] * (k % 12 == 0)]), "en", f"h{host}", 1, "x")
        for host, size in ((1, 300), (2, 30_000))
        for k in range(size)
    ]
    found = {r.doc_id: (r.removed_lines, r.doc_id % 100_000) for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, (removed, k) in found.items():
        assert len(removed) == (k % 12 == 0 and k > 0), doc_id


def test_empty_table(spark):
    assert keep_good_documents(spark.createDataFrame([], SCHEMA)).count() == 0
