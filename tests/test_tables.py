"""Table operators and views."""

from __future__ import annotations

import math

from sparkworks.operators.tables import (
    binarize_label,
    cast_columns,
    count_by,
    counts_side_by_side,
    drop_marked,
    drop_nulls,
    drop_sentinel_rows,
    exclude_by_map_key,
    preview,
    sum_column,
)
from tests.helpers import rows_of


def test_marker_sentinel_and_null_filters(spark):
    df = spark.createDataFrame([("?", 1.0), (None, 2.0), ("3", float("nan")), ("4", -1.0)], "b string, v double")
    assert rows_of(drop_marked(df, "b")) == rows_of(df.filter("b IS NULL OR b != '?'"))
    assert rows_of(drop_nulls(df)) == sorted([("?", 1.0), ("4", -1.0)], key=repr)
    # NaN sorts above every number, so it passes the floor.
    assert rows_of(drop_sentinel_rows(df, ["v"])) == sorted([("?", 1.0), (None, 2.0), ("3", "nan")], key=repr)


def test_casts_go_through_decimal_and_bad_text_is_null(spark):
    df = spark.createDataFrame([("1.7",), ("x",), (None,), ("12",)], "t string")
    out = cast_columns(df, {"i": ("t", "int"), "d": ("t", "double")}).collect()
    assert [(r["i"], r["d"]) for r in out] == [(1, 1.7), (None, None), (None, None), (12, 12.0)]


def test_binarize_group_and_sum(spark):
    df = spark.createDataFrame([(4,), (2,), (None,), (4,)], "c int")
    assert [r["label"] for r in binarize_label(df, "c", 4).collect()] == [1.0, 0.0, 0.0, 1.0]
    assert rows_of(count_by(df, ["c"])) == rows_of(spark.createDataFrame([(4, 2), (2, 1), (None, 1)], "c int, n long"))
    assert sum_column(df.filter("c IS NULL"), "c").collect()[0][0] is None


def test_map_exclusion_keeps_rows_without_the_key(spark):
    df = spark.createDataFrame([({"carrier": "XX"},), ({"carrier": "YY"},), ({"other": "XX"},)], "m map<string,string>")
    assert len(exclude_by_map_key(df, "m", "carrier", "XX").collect()) == 2


def test_counts_side_by_side_and_preview(spark):
    a = spark.range(5)
    b = spark.range(0)
    row = counts_side_by_side({"a": a, "b": b}).collect()[0]
    assert (row["a"], row["b"]) == (5, 0)
    from pyspark.sql import functions as F

    assert [r["id"] for r in preview(spark.range(100).repartition(4), 3, [F.col("id").desc()]).collect()] == [99, 98, 97]


def test_missed_connections_of_a_crowded_hour(spark, scratch):
    """Forty thousand arrivals and as many departures of one hour are counted without pairing them."""
    from sparkworks.plans.connections import missed_connections
    from sparkworks.plans.flights import FLIGHT_SCHEMA

    n = 40_000
    names = [field.split()[0] for field in FLIGHT_SCHEMA.split(", ")]
    given = {
        "dofm": "'1'", "flnum": "cast(id AS int)", "org_id": "if(id % 2 = 0, 1, 2)", "dest_id": "if(id % 2 = 0, 2, 3)",
        "crsdeptime": "if(id % 2 = 0, 800D, 1100D)", "crsarrtime": "if(id % 2 = 0, 1000D, 1300D)",
        "arrdelay": "if(id % 2 = 0, id / 2, 0D)", "depdelaymins": "if(id % 2 = 1, (id - 1) / 2, 0D)",
    }
    rows = spark.range(2 * n).selectExpr(*[f"{given.get(name, 'NULL')} AS {name}" for name in names])
    rows.select(*[rows[f.split()[0]].cast(f.split()[1]) for f in FLIGHT_SCHEMA.split(", ")]).write.parquet(f"{scratch}/flights.parquet")
    # An hour lies between them, so departure d meets arrival a in time if 60 + d - a >= 30.
    missed = (n - 31) * (n - 30) // 2
    assert [tuple(r) for r in missed_connections(spark, scratch).collect()] == [(2, n * n, missed)]


def test_missed_connections_move_whole_flights_once(spark, scratch):
    """Both ends of a flight come from one scan and one comparison of whole rows; odd rows connect nothing."""
    from sparkworks.plans.connections import missed_connections
    from sparkworks.plans.flights import FLIGHT_SCHEMA

    rows = [
        ("1", 1, 2, 800.0, 1000.0, 0.0, 0.0),
        ("1", 1, 2, 800.0, 1000.0, 0.0, 0.0),
        ("1", 2, 3, 1100.0, 1200.0, 0.0, 0.0),
        ("1", 2, 1, 1100.0, 1300.0, 0.0, 0.0),
        ("1", 5, 2, 900.0, 1030.0, None, 0.0),
        ("1", 1, 2, 800.0, None, 0.0, 0.0),
        ("1", 2, 4, None, 1200.0, 0.0, 0.0),
        ("1", 2, 2, 1100.0, 1000.0, 0.0, 0.0),
        ("?", 2, 3, 1100.0, 1200.0, 0.0, 0.0),
    ]
    given = spark.createDataFrame(rows, "dofm string, org_id long, dest_id long, crsdeptime double, crsarrtime double, arrdelay double, depdelaymins double")
    fields = [field.split() for field in FLIGHT_SCHEMA.split(", ")]
    given.selectExpr(*[f"cast({name if name in given.columns else 'NULL'} AS {kind}) AS {name}" for name, kind in fields]).write.parquet(f"{scratch}/flights.parquet")
    found = missed_connections(spark, scratch)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("REPARTITION_BY_NUM") == 1
    assert [tuple(r) for r in found.collect()] == [(2, 3, 2)]


def test_document_keywords_move_words_twice(spark, scratch):
    """Words move once to meet their rarity and once to their document; rows of a repeated id add up."""
    from sparkworks.plans.documents import document_keywords

    rows = [(1, "Red red fox", "en"), (1, "red owl", "en"), (2, "owl  fox", "en"), (3, "fox", None), (4, None, "en"), (5, " ", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    found = document_keywords(spark, scratch, k=2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(doc_id") == 1 and plan.count("Exchange hashpartitioning") <= 3
    score = lambda count, held: round(count * math.log(5 / (held + 1)), 6)
    expected = {(1, 1, "red", score(3, 2)), (1, 2, "fox", score(1, 2)), (2, 1, "fox", score(1, 2)), (2, 2, "owl", score(1, 2)), (3, 1, "fox", 0.0)}
    assert {tuple(r) for r in found.collect()} == expected
