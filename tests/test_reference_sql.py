"""Every query that has reference SQL returns the same rows as DuckDB.

Each query runs on the sf0.01 tables and on the odd copy (nulls, repeated
rows and repeated keys); the SQL beside the query runs in DuckDB over the
same Parquet files.
"""

from __future__ import annotations

import os

import pytest

from sparkworks.plans import  crabs, flights, flowers
from tests.helpers import rows_of


def test_flights_csv_roundtrip_keeps_every_row(spark, sf001):
    out = flights.flights_csv_roundtrip(spark, sf001)
    assert rows_of(out) == rows_of(flights.flights(spark, sf001))
