"""Run a named query: ``python -m sparkworks QUERY DATA_DIR [--out FOLDER] [--show N]``.

Reads the Parquet tables in DATA_DIR, runs the query, and either writes the
result as Parquet to a new FOLDER or prints its first N rows.  ``--list``
prints the query names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from sparkworks.plans.catalog import queries


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sparkworks", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="new folder for the result as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)
    catalog = queries()
    if args.list or not args.query:
        print("\n".join(catalog))
        return 0
    if args.query not in catalog or not args.data_dir:
        parser.error(f"unknown query {args.query!r} or missing DATA_DIR; see --list")
    spark = SparkSession.builder.appName(f"sparkworks-{args.query}").getOrCreate()
    result = catalog[args.query](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
