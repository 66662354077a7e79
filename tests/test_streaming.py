"""Streaming jobs on small made-up feeds: batches, late lines, restarts."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta

import pytest

from sparkworks.streaming.feed import (
    LateLinesError,
    batch_top_words,
    finish,
    read_batch_word_count,
    read_line_stream,
    read_running_word_count,
    read_windowed_word_count,
    start_batch_word_count,
    start_running_word_count,
    start_windowed_word_count,
)
from sparkworks.streaming.ingest import read_ingested, read_landed_lines, read_quarantined, start_flight_ingest
from tests.helpers import rows_of

T0 = datetime(2026, 3, 1, 12, 0, 0)


def land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))
    time.sleep(0.05)


def run(query):
    query.awaitTermination()
    query.stop()


FEED = "line_id long, sent_at timestamp, arrived_at timestamp, line string"


def test_batch_counts_restart_every_interval_and_survive_restart(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    glob = os.path.join(landing, "*", "*.parquet")
    first = [
        (1, T0, T0 + timedelta(seconds=1), "a b  a"),
        (2, T0, T0 + timedelta(seconds=4), "A a\tb"),
        (2, T0, T0 + timedelta(seconds=4), "A a\tb"),
        (3, T0, T0 + timedelta(seconds=6), "   "),
    ]
    second = [
        (4, T0, T0 + timedelta(seconds=7), "a"),
        (5, None, T0 + timedelta(seconds=12), "b b"),
    ]
    land(spark, first, FEED, landing, "c1")
    run(start_batch_word_count(read_line_stream(spark, glob), sink, ckpt))
    land(spark, second, FEED, landing, "c2")
    run(start_batch_word_count(read_line_stream(spark, glob), sink, ckpt))
    got = rows_of(read_batch_word_count(spark, sink))
    s0, s5, s10 = T0, T0 + timedelta(seconds=5), T0 + timedelta(seconds=10)
    assert got == sorted(
        [(s0, "a", 2), (s0, "b", 1), (s0, "A", 1), (s0, "a\tb", 1), (s5, "a", 1), (s10, "b", 2)], key=repr
    )
    top = rows_of(batch_top_words(read_batch_word_count(spark, sink), 2))
    assert top == sorted([(s0, 1, "a", 2), (s0, 2, "A", 1), (s5, 1, "a", 1), (s10, 1, "b", 2)], key=repr)
    # A third run with no new files adds nothing.
    run(start_batch_word_count(read_line_stream(spark, glob), sink, ckpt))
    assert rows_of(read_batch_word_count(spark, sink)) == got


def test_running_totals_keep_state_across_restart(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    glob = os.path.join(landing, "*", "*.parquet")
    land(spark, [(1, T0, T0, "Café cafÉ x"), (1, T0, T0, "Café cafÉ x")], FEED, landing, "c1")
    run(start_running_word_count(read_line_stream(spark, glob), sink, ckpt))
    land(spark, [(2, T0, T0 + timedelta(minutes=1), "café\ty"), (1, T0, T0, "Café cafÉ x")], FEED, landing, "c2")
    run(start_running_word_count(read_line_stream(spark, glob), sink, ckpt))
    assert rows_of(read_running_word_count(spark, sink)) == [("café", 3), ("x", 1), ("y", 1)]


def test_windowed_counts_accept_late_lines(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    glob = os.path.join(landing, "*", "*.parquet")
    land(spark, [(1, T0 + timedelta(minutes=1), T0 + timedelta(minutes=1), "a"),
                 (2, T0 + timedelta(minutes=55), T0 + timedelta(minutes=55), "b")], FEED, landing, "c1")
    run(start_windowed_word_count(read_line_stream(spark, glob), sink, ckpt))
    # Sent in the first window but arriving almost an hour later.
    land(spark, [(3, T0 + timedelta(minutes=2), T0 + timedelta(minutes=58), "A"),
                 (4, None, T0 + timedelta(minutes=59), "ignored")], FEED, landing, "c2")
    run(start_windowed_word_count(read_line_stream(spark, glob), sink, ckpt))
    w0, w50 = T0, T0 + timedelta(minutes=50)
    assert rows_of(read_windowed_word_count(spark, sink)) == sorted([(w0, "a", 2), (w50, "b", 1)], key=repr)


HEADER = "DOFM,DOFW,carrier,tailnum,flnum,org_id,origin,dest_id,dest,crsdeptime,deptime,depdelaymins,crsarrtime,arrtime,arrdelay,crselapsedtime,dist"
GOOD = "1,3,AA,N1,10,10001,AAA,10002,BBB,1305,1310,5,1500,1502,2,115,900"


def test_flight_ingest_restart_has_no_duplicates(spark, scratch):
    landing, table, bad, ckpt = (os.path.join(scratch, p) for p in ("in", "table", "bad", "ckpt"))
    glob = os.path.join(landing, "*", "*.parquet")
    schema = "line_id long, file string, line_no int, line string"
    land(spark, [(1, "f1", 0, HEADER), (2, "f1", 1, GOOD), (3, "f1", 2, "x,y")], schema, landing, "c1")
    run(start_flight_ingest(read_landed_lines(spark, glob), table, bad, ckpt))
    land(spark, [(4, "f2", 0, HEADER + "\r"), (5, "f2", 1, GOOD + "\r"), (6, "f2", 2, "")], schema, landing, "c2")
    run(start_flight_ingest(read_landed_lines(spark, glob), table, bad, ckpt))
    run(start_flight_ingest(read_landed_lines(spark, glob), table, bad, ckpt))
    got = read_ingested(spark, table)
    assert sorted(r["line_id"] for r in got.collect()) == [2, 5]
    assert sorted(r["line_id"] for r in spark.read.parquet(bad).collect()) == [3]


def test_headers_of_other_micro_batches_are_skipped(spark, scratch):
    from sparkworks.sources.records import FLIGHT_FIELDS, validate_records

    landing, table, bad, ckpt = (os.path.join(scratch, p) for p in ("in", "table", "bad", "ckpt"))
    glob = os.path.join(landing, "*", "*.parquet")
    schema = "line_id long, file string, line_no int, line string"
    other = HEADER.replace("DOFM", "DAY")
    first = [(1, "f1", 0, HEADER), (2, "f1", 1, GOOD), (3, "f1", 2, other), (4, "f1", 3, "broken")]
    second = [(5, "f2", 0, other), (6, "f2", 1, HEADER.lower() + "\r"), (7, "f2", 2, GOOD), (8, "f2", 3, "x,y")]
    for name, rows in (("c1", first), ("c2", second)):
        land(spark, rows, schema, landing, name)
        run(start_flight_ingest(read_landed_lines(spark, glob), table, bad, ckpt))
    valid, rejected = validate_records(spark.createDataFrame(first + second, schema), FLIGHT_FIELDS)
    assert rows_of(read_ingested(spark, table).select(*valid.columns)) == rows_of(valid)
    assert rows_of(read_quarantined(spark, bad, ckpt).select(*rejected.columns)) == rows_of(rejected)
    assert sorted(r["line_id"] for r in rejected.collect()) == [4, 8]


def test_interval_counts_restart_every_micro_batch(spark, scratch):
    from sparkworks.streaming.feed import interval_preview, read_interval_word_count, start_interval_word_count

    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    glob = os.path.join(landing, "*", "*.parquet")
    land(spark, [(1, T0, T0, "x y x"), (2, T0, T0, "")], FEED, landing, "c1")
    land(spark, [(3, T0, T0, "x  z")], FEED, landing, "c2")
    run(start_interval_word_count(read_line_stream(spark, glob), sink, ckpt, trigger={"availableNow": True}))
    got = rows_of(read_interval_word_count(spark, sink))
    assert got == sorted([(0, "x", 2), (0, "y", 1), (1, "x", 1), (1, "z", 1)], key=repr)
    top = rows_of(interval_preview(read_interval_word_count(spark, sink), 1).select("batch_id", "word", "n"))
    assert top == sorted([(0, "x", 2), (1, "x", 1)], key=repr)


def test_a_stream_that_turned_lines_away_says_so(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    glob = os.path.join(landing, "*", "*.parquet")
    land(spark, [(1, T0, T0, "a")], FEED, landing, "c1")
    land(spark, [(2, T0, T0 + timedelta(minutes=1), "b")], FEED, landing, "c2")
    finish(start_running_word_count(read_line_stream(spark, glob), sink, ckpt, forget_after="10 minutes"))
    # An hour older than what has been counted.
    land(spark, [(3, T0, T0 - timedelta(hours=1), "lost")], FEED, landing, "c3")
    with pytest.raises(LateLinesError, match="1 rows"):
        finish(start_running_word_count(read_line_stream(spark, glob), sink, ckpt, forget_after="10 minutes"))
    again = [os.path.join(scratch, p) for p in ("out-2", "ckpt-2")]
    finish(start_running_word_count(read_line_stream(spark, glob), *again))
    assert rows_of(read_running_word_count(spark, again[0])) == [("a", 1), ("b", 1), ("lost", 1)]


@pytest.mark.parametrize(
    ("start", "read"),
    [
        (start_batch_word_count, read_batch_word_count),
        (start_running_word_count, read_running_word_count),
        (start_windowed_word_count, read_windowed_word_count),
    ],
)
def test_a_line_delivered_again_hours_later_counts_once(spark, scratch, start, read):
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    glob = os.path.join(landing, "*", "*.parquet")
    line = (1, T0, T0, "a b")
    land(spark, [line], FEED, landing, "c1")
    finish(start(read_line_stream(spark, glob), sink, ckpt))
    later = T0 + timedelta(hours=9)
    land(spark, [(2, later, later, "c")], FEED, landing, "c2")
    finish(start(read_line_stream(spark, glob), sink, ckpt))
    counted = rows_of(read(spark, sink))
    # Once exactly as before and once with a new arrival time, each after a restart.
    for name, copy in (("c3", line), ("c4", (1, T0, later, "a b"))):
        land(spark, [copy], FEED, landing, name)
        finish(start(read_line_stream(spark, glob), sink, ckpt))
        assert rows_of(read(spark, sink)) == counted
    assert len(counted) == 3
