"""The command line runs a named query and writes or shows its result."""

from __future__ import annotations

import os

from sparkworks.__main__ import main
from sparkworks.plans.catalog import queries


def test_catalog_functions_take_spark_and_data_dir():
    import inspect

    for name, fn in queries().items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "data_dir"], name


def test_cli_writes_query_result(spark, sf0001, scratch, capsys):
    out = os.path.join(scratch, "degrees")
    assert main(["route_degrees", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["--list"]) == 0
    assert "route_degrees" in capsys.readouterr().out
