"""Landed flight lines: header maps and ingest partitions against plain Python."""

from __future__ import annotations

import os

import pandas as pd

from sparkworks.plans import flight_lines

CONTROL = "".join(chr(i) for i in range(0x21))


def jvm_split(text: str, sep: str = ",") -> list[str]:
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_header_maps_match_plain_python(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        lines = pd.read_parquet(os.path.join(data_dir, "flight_lines.parquet"))
        headers = {
            r.file: [f.strip(CONTROL) for f in jvm_split(r.line)] for r in lines[lines.line_no == 0].itertuples()
        }
        want = {}
        for r in lines[lines.line_no != 0].itertuples():
            if r.file not in headers or r.line.strip(CONTROL) == "":
                continue
            names = headers[r.file]
            fields = [f.strip(CONTROL) for f in jvm_split(r.line)]
            if fields == names:
                continue
            record = {}
            for k, v in zip(names, fields):
                record[k] = v
            if record.get("carrier") == flight_lines.DEFAULT_EXCLUDED_CARRIER:
                continue
            want[r.line_id] = record
        got = {r["line_id"]: r["fields"] for r in flight_lines.flight_lines_to_maps(spark, data_dir).collect()}
        assert got == want


def test_ingest_and_quarantine_partition_the_body_lines(spark, sf001):
    lines = pd.read_parquet(os.path.join(sf001, "flight_lines.parquet"))
    texts = lines.line.str.replace("\r$", "", regex=True)
    header_texts = set(texts[lines.line_no == 0].str.lower())
    body = lines[(texts.str.strip(" \t\n\x0b\x0c\r") != "") & ~texts.str.lower().isin(header_texts)]
    valid = {r["line_id"] for r in flight_lines.flight_feed_ingest(spark, sf001).select("line_id").collect()}
    bad = flight_lines.flight_feed_quarantine(spark, sf001).collect()
    bad_ids = {r["line_id"] for r in bad}
    assert not valid & bad_ids
    assert valid | bad_ids == set(body.line_id)
    assert all(r["reason"].startswith(("field_count:", "bad_number:")) for r in bad)
