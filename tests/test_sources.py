"""Readers and writers on small made-up inputs with odd rows."""

from __future__ import annotations

import os

import pytest
from sparkworks.sources.libsvm import parse_libsvm
from sparkworks.sources.records import FLIGHT_FIELDS, parse_records_default, validate_records
from sparkworks.sources.text import parse_edge_lines, read_tuple_text, write_tuple_text
from tests.helpers import rows_of

HEADER = "DOFM,DOFW,carrier,tailnum,flnum,org_id,origin,dest_id,dest,crsdeptime,deptime,depdelaymins,crsarrtime,arrtime,arrdelay,crselapsedtime,dist"
GOOD = "1,3,AA,N1,10,10001,AAA,10002,BBB,1305,1310,5,1500,1502,2,115,900"


def test_tuple_text_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, 2), (1, 2), (-5, 9_000_000_000_000)], "src long, dst long")
    path = os.path.join(scratch, "tuples")
    write_tuple_text(df, path, ["src", "dst"])
    assert rows_of(read_tuple_text(spark, path, [("src", "long"), ("dst", "long")])) == rows_of(df)


def test_edge_lines_skip_comments_blanks_and_extra_fields(spark):
    lines = ["1\t2", "# comment", "", "   ", "3 4 extra", "5\t6", "5\t6", "  7 8  "]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    assert rows_of(parse_edge_lines(df)) == [(1, 2), (3, 4), (5, 6), (5, 6), (7, 8)]


def test_libsvm_parse(spark):
    lines = [(1, "1 3:5 10:255 "), (2, "# comment"), (3, ""), (4, "0 1:1"), (5, "  0 2:7 4:1")]
    df = spark.createDataFrame(lines, "line_id long, line string")
    out = {r["line_id"]: r for r in parse_libsvm(df).collect()}
    assert sorted(out) == [1, 4, 5]
    assert out[1]["size"] == 10
    assert out[1]["indices"] == [2, 9] and out[1]["values"] == [5.0, 255.0]
    assert out[5]["label"] == 0.0 and out[5]["indices"] == [1, 3]


def test_default_parse_turns_any_failure_into_defaults(spark):
    lines = [
        (1, GOOD),
        (2, GOOD + "\r"),
        (3, HEADER),
        (4, ""),
        (5, GOOD.replace(",1310,", ",NA,")),
        (6, GOOD + ",x,y"),
        (7, "1,2,3"),
        (8, GOOD.replace(",900", ",1,204")),
        (9, GOOD.replace(",1305,", ", 1305 ,")),
    ]
    df = spark.createDataFrame(lines, "line_id long, line string")
    out = {r["line_id"]: r for r in parse_records_default(df, FLIGHT_FIELDS, "line", ["line_id"]).collect()}
    assert out[1]["dist"] == 900 and out[1]["deptime"] == 1310.0
    for bad in (2, 3, 4, 5, 7):
        assert out[bad]["carrier"] == "" and out[bad]["dist"] == 0 and out[bad]["org_id"] == 0
    assert out[6]["dist"] == 900
    assert out[8]["dist"] == 1
    assert out[9]["crsdeptime"] == 1305.0


def test_validate_records_skips_headers_and_quarantines(spark):
    lines = [
        (1, "f1", 0, HEADER),
        (2, "f1", 1, GOOD),
        (3, "f1", 2, GOOD + "\r"),
        (4, "f1", 3, "  "),
        (5, "f1", 4, GOOD.replace(",10,", ",12a,")),
        (6, "f1", 5, GOOD.replace(",900", ",1,204")),
        (7, "f1", 6, GOOD.replace(",AAA,", ",,").replace(",1310,", ",,")),
        (8, "f2", 0, HEADER.lower() + "\r"),
        (9, "f2", 1, "1,2,3"),
    ]
    df = spark.createDataFrame(lines, "line_id long, file string, line_no int, line string")
    valid, bad = validate_records(df)
    got = {r["line_id"]: r for r in valid.collect()}
    assert sorted(got) == [2, 3, 7]
    assert got[7]["origin"] is None and got[7]["deptime"] is None
    reasons = {r["line_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {5: "bad_number:flnum", 6: "field_count:18", 9: "field_count:3"}


def test_sparse_and_dense_vectors_agree(spark):
    from pyspark.ml.functions import vector_to_array

    from sparkworks.sources.libsvm import dense_features, sparse_vector

    rows = [(5, [0, 3], [1.5, 2.0]), (5, [], []), (5, [4], [7.0])]
    df = spark.createDataFrame(rows, "size int, indices array<int>, values array<double>")
    out = df.select(
        vector_to_array(sparse_vector("size", "indices", "values")).alias("s"),
        dense_features("size", "indices", "values").alias("d"),
    ).collect()
    want = [[1.5, 0.0, 0.0, 2.0, 0.0], [0.0] * 5, [0.0, 0.0, 0.0, 0.0, 7.0]]
    assert [r["s"] for r in out] == want
    assert [r["d"] for r in out] == want


def test_separators_are_taken_literally(spark):
    lines = spark.createDataFrame([("f", 0, "a|b"), ("f", 1, "x|2"), ("f", 2, "x|y")], "file string, line_no int, line string")
    valid, quarantine = validate_records(lines, [("a", "string"), ("b", "int")], keep=("file", "line_no"), sep="|")
    assert [(r.a, r.b) for r in valid.collect()] == [("x", 2)]
    assert [r.line_no for r in quarantine.collect()] == [2]


# Made-up text with everything that delimited files give a meaning to.
ODD_TEXTS = [None, "", " ", "a,b;c", 'say "x"', '"', "back\\slash\\", '\\"', "two\nlines", "a\r\nb", "end\r", "\u0001", "#no comment", "É 漢", " pad "]
