"""Column functions: splitting, trimming, maps, numbers, sentences."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from sparkworks.functions.text import (
    format_sentence,
    is_decimal_text,
    is_integer_text,
    parse_or_sentinel,
    split_text,
    strip_control,
    zip_to_map,
)


def jvm_split(text: str, pattern: str) -> list[str]:
    """The JVM's String.split(regex): trailing empty pieces removed."""
    if text == "":
        return [""]
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_text_follows_jvm_convention(spark):
    texts = ["", " ", "a b", " a  b ", "a\tb c", "   ", "a", ",,,", "x,,y,", "\ttab lead"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = {r["t"]: r["p"] for r in df.select("t", split_text("t", " ").alias("p")).collect()}
    for t in texts:
        assert got[t] == jvm_split(t, " "), t
    assert got[None] is None
    comma = {r["t"]: r["p"] for r in df.select("t", split_text("t", ",").alias("p")).collect()}
    assert comma[",,,"] == []
    assert comma["x,,y,"] == ["x", "", "y"]


def test_strip_control_removes_tabs_and_returns(spark):
    df = spark.createDataFrame([("\t a b \r",), ("x",), (" y ",)], "t string")
    out = [r[0] for r in df.select(strip_control("t")).collect()]
    # A no-break space is above U+0020 and stays.
    assert out == ["a b", "x", " y "]


def test_zip_to_map_cuts_to_shorter_side_and_keeps_later_duplicate(spark):
    df = spark.createDataFrame(
        [(["a", "b", "a"], ["1", "2", "3"]), (["a", "b", "c"], ["1"]), (["k"], ["1", "2"]), ([], [])],
        "k array<string>, v array<string>",
    )
    out = [r[0] for r in df.select(zip_to_map("k", "v")).collect()]
    assert out == [{"a": "3", "b": "2"}, {"a": "1"}, {"k": "1"}, {}]


def test_number_patterns_reject_line_breaks(spark):
    df = spark.createDataFrame([("12",), ("-3",), ("+4",), ("12\r",), ("1 2",), ("1.5",), ("1e5",), (".5",), ("NA",), ("",)], "t string")
    out = {r["t"]: (r["i"], r["d"]) for r in df.select("t", is_integer_text("t").alias("i"), is_decimal_text("t").alias("d")).collect()}
    assert out["12"] == (True, True)
    assert out["-3"] == (True, True)
    assert out["+4"] == (True, True)
    assert out["12\r"] == (False, False)
    assert out["1 2"] == (False, False)
    assert out["1.5"] == (False, True)
    assert out["1e5"] == (False, True)
    assert out[".5"] == (False, True)
    assert out["NA"] == (False, False)
    assert out[""] == (False, False)


def test_parse_or_sentinel(spark):
    df = spark.createDataFrame([(".",), ("",), (None,), ("1.5",), (" 7 ",), ("?",)], "t string")
    out = [r[0] for r in df.select(parse_or_sentinel("t")).collect()]
    assert out == [-1.0, -1.0, -1.0, 1.5, 7.0, None]


def test_format_sentence_is_null_when_an_argument_is_null(spark):
    df = spark.createDataFrame([(1200, "AAA", "BBB"), (900, None, "CCC")], "d int, a string, b string")
    out = [r[0] for r in df.select(format_sentence("Distance %d from %s to %s.", "d", "a", "b")).collect()]
    assert out == ["Distance 1200 from AAA to BBB.", None]


def test_split_then_lower_matches_tokenizer(spark):
    from pyspark.ml.feature import Tokenizer

    from sparkworks.operators.features import tokenize_expr

    texts = ["Hello  World", " lead", "trail ", "tab\there", "", "   ", "CAFÉ café"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    ours = df.select("i", tokenize_expr("t").alias("a"))
    theirs = Tokenizer(inputCol="t", outputCol="b").transform(df).select("i", "b")
    rows = ours.join(theirs, "i").collect()
    assert all(r["a"] == r["b"] for r in rows)
    assert F is not None


def test_keyed_map_matches_zip_to_map(spark):
    from sparkworks.functions.text import keyed_map, next_repeat

    rows = [
        (["a", "b", "a"], ["1", "2", "3"]),
        (["a", "b", "a"], ["1", "2"]),
        (["a", "b", "c"], ["1"]),
        (["k"], ["1", "2"]),
        ([], []),
        (["x", "x", "x"], ["1", "2", "3"]),
    ]
    df = spark.createDataFrame(rows, "k array<string>, v array<string>")
    out = df.select(zip_to_map("k", "v").alias("z"), keyed_map("k", "v", next_repeat("k")).alias("m")).collect()
    assert [r["m"] for r in out] == [r["z"] for r in out]
    assert out[1]["m"] == {"a": "1", "b": "2"} and out[5]["m"] == {"x": "3"}
