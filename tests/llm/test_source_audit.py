"""The audit must equal its reference SQL, also where groups are odd or larger than a block."""

import duckdb

from sparkworks.llm import source_audit
from sparkworks.llm.source_audit import SOURCE_DIVERGENCE_SQL, count_terms, document_source_audit, source_divergence
from tests.helpers import duck_rows, rows_of

SCHEMA = "doc_id long, text string, lang string, source string, term string, count int"


def test_terms():
    found = count_terms("Été-ÉTÉ a1A\x00a b_Z[é".encode())
    assert {term.decode(): n for term, n in found.items()} == {"Été": 1, "ÉtÉ": 1, "a": 3, "b": 1, "z": 1, "é": 1}
    assert count_terms(b"AZ az{`@") == {b"az": 2}


def test_whole_table(spark, sf0001):
    assert rows_of(document_source_audit(spark, sf0001)) == duck_rows(sf0001, SOURCE_DIVERGENCE_SQL)


def test_odd_rows_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", 5)
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", 2)
    monkeypatch.setattr(source_audit, "HELD_TERMS", 8)
    words = ["Red", "blue", "GREEN", "élan", "été", "straße", "x"]
    rows = [(k, " ".join(words[k % 7 :] + words[: k % 3]), "en", f"s{k % 5}", "t", 1) for k in range(60)]
    rows += [(None, None, None, None, None, None), (99, "", "en", "empty", "t", 1), (98, "lonely", "xx", "a", "t", 1), (97, "!", "xx", "b", "t", 1)]
    rows += rows[:9]
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, source VARCHAR, term VARCHAR, count INTEGER)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?, ?, ?)", rows)
    expected = sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall(), key=repr)
    assert rows_of(source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5))) == expected
    assert any(r[0] == "xx" for r in expected) and any(r[1] == "empty" for r in expected)
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
