"""Positional comma-separated records: lenient default parsing and strict ingest.

Two ways to turn raw delimited lines into typed rows:

* ``parse_records_default`` keeps one row per line.  A line that is too short
  or has a numeric field that does not parse becomes an all-default record
  (empty strings and zeros), the convention of simple line parsers.
* ``validate_records`` is an ingest step: it skips headers and blank lines,
  accepts only lines with the exact field count and well-formed numbers, and
  sends every other line to a quarantine with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.functions.text import (
    WHITESPACE_CLASS,
    is_decimal_text,
    is_integer_text,
    literal,
    split_text,
    strip_control,
)
from sparkworks.operators.joins import size_checked_join

# Field names and types of the flight on-time extract, in file order.
FLIGHT_FIELDS: list[tuple[str, str]] = [
    ("dofm", "string"),
    ("dofw", "string"),
    ("carrier", "string"),
    ("tailnum", "string"),
    ("flnum", "int"),
    ("org_id", "long"),
    ("origin", "string"),
    ("dest_id", "long"),
    ("dest", "string"),
    ("crsdeptime", "double"),
    ("deptime", "double"),
    ("depdelaymins", "double"),
    ("crsarrtime", "double"),
    ("arrtime", "double"),
    ("arrdelay", "double"),
    ("crselapsedtime", "double"),
    ("dist", "int"),
]

_NUMERIC = {"int", "long", "double"}


def _parse_lenient(raw: Column, kind: str) -> Column:
    """Integers: sign and digits only.  Decimals: may carry controls and spaces."""
    if kind in ("int", "long"):
        return F.when(is_integer_text(raw), raw.try_cast(kind))
    if kind == "double":
        s = strip_control(raw)
        return F.when(is_decimal_text(s), s.try_cast("double"))
    return raw


def _default(kind: str) -> Column:
    if kind == "string":
        return F.lit("")
    return F.lit(0).cast(kind)


def parse_records_default(
    lines: DataFrame,
    fields: Sequence[tuple[str, str]] = FLIGHT_FIELDS,
    line_col: str = "line",
    keep: Sequence[str] = ("line_id",),
    sep: str = ",",
) -> DataFrame:
    """Parse every line by position, defaulting whole records that fail.

    The line is split on ``sep`` with trailing empty fields removed; fields
    past the schema are ignored.  When fewer fields remain than the schema
    has, or any numeric field fails to parse (empty included), every string
    becomes ``""`` and every number 0.
    """
    keep = list(keep)
    parts = split_text(F.col(line_col), literal(sep))
    staged = lines.select(
        *keep,
        F.size(parts).alias("_n"),
        *[_parse_lenient(F.get(parts, i), t).alias(name) for i, (name, t) in enumerate(fields)],
    )
    ok = F.col("_n") >= len(fields)
    for name, t in fields:
        if t in _NUMERIC:
            ok = ok & F.col(name).isNotNull()
    return staged.select(
        *keep,
        *[F.when(ok, F.col(name)).otherwise(_default(t)).alias(name) for name, t in fields],
    )


def _parse_strict(raw: Column, kind: str) -> Column:
    if kind in ("int", "long"):
        return F.when(is_integer_text(raw), raw.try_cast(kind))
    if kind == "double":
        return F.when(is_decimal_text(raw), raw.try_cast("double"))
    return raw


# Field shapes for the whole-line pattern of a strict record: any text
# without the separator, or an optional integer or decimal.
_FIELD_SHAPE = {
    "string": "[^{sep}]*",
    "int": "([+-]?[0-9]+)?",
    "long": "([+-]?[0-9]+)?",
    "double": "([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)?",
}


def strict_line_pattern(fields: Sequence[tuple[str, str]], sep: str = ",") -> str:
    """A regular expression matching exactly the well-formed lines.

    One pattern per line keeps validation to a single scan of the text; the
    per-field checks are only needed to explain a rejected line.
    """
    quoted = literal(sep)
    shapes = [_FIELD_SHAPE[t].format(sep=quoted) for _, t in fields]
    return "^" + quoted.join(shapes) + "\\z"


def header_text(line: Column | str) -> Column:
    """A line as it is compared with headers: lower case, without one trailing carriage return."""
    return F.lower(F.regexp_replace(line, "\r\\z", ""))


def validate_records(
    lines: DataFrame,
    fields: Sequence[tuple[str, str]] = FLIGHT_FIELDS,
    line_col: str = "line",
    line_no_col: str = "line_no",
    keep: Sequence[str] = ("line_id", "file", "line_no"),
    sep: str = ",",
    headers: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Validate landed delimited lines into typed rows and a quarantine.

    One trailing carriage return is removed.  Blank lines and header lines
    (equal, ignoring case, to line 0 of some file, or to a row of
    ``headers[_header]`` when given) are skipped.  A remaining line is valid
    when it has exactly ``len(fields)`` fields and every numeric field is
    empty or well formed (and in range); empty fields become null.  Returns
    ``(valid, quarantine)``; the quarantine holds ``keep``, the line and a
    ``reason``.
    """
    keep = list(keep)
    text = F.regexp_replace(F.col(line_col), "\r\\z", "")
    staged = lines.select(*keep, F.col(line_col).alias("_line"), text.alias("_text"))
    if headers is None:
        headers = staged.filter(F.col(line_no_col) == 0).select(header_text("_line").alias("_header"))
    headers = headers.distinct()
    body = staged.filter(
        F.regexp_replace("_text", f"{WHITESPACE_CLASS}+", "") != F.lit("")
    ).withColumn("_header", header_text("_line"))
    body = size_checked_join(body, headers, "_header", "left_anti")
    shaped = body.select(
        *keep, "_line", F.col("_text").rlike(strict_line_pattern(fields, sep)).alias("_shape"),
        F.split(F.col("_text"), literal(sep), -1).alias("_parts"),
    )

    n = len(fields)
    typed_cols = []
    in_range = F.lit(True)
    for i, (name, t) in enumerate(fields):
        raw = F.get(F.col("_parts"), i)
        value = F.when(raw != F.lit(""), raw if t == "string" else raw.try_cast(t))
        typed_cols.append(value.alias(name))
        if t in ("int", "long"):
            # The shape allows any digit count; the cast rejects values out of range.
            in_range = in_range & ((raw == F.lit("")) | raw.try_cast(t).isNotNull())
    typed = shaped.select(*keep, "_line", "_parts", (F.col("_shape") & in_range).alias("_ok"), *typed_cols)
    valid = typed.filter("_ok").select(*keep, *[name for name, _ in fields])

    rejected = typed.filter(~F.col("_ok")).withColumn("_n", F.size("_parts"))
    problems = [F.when(F.col("_n") != n, F.concat(F.lit("field_count:"), F.col("_n").cast("string")))]
    for i, (name, t) in enumerate(fields):
        if t in _NUMERIC:
            raw = F.get(F.col("_parts"), i)
            problems.append(
                F.when((raw != F.lit("")) & _parse_strict(raw, t).isNull(), F.lit(f"bad_number:{name}"))
            )
    quarantine = rejected.select(
        *keep, F.col("_line").alias(line_col), F.coalesce(*problems, F.lit("malformed")).alias("reason")
    )
    return valid, quarantine
