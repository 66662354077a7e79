"""Queries over landed flight CSV lines: lenient parse, strict ingest, header maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.tables import exclude_by_map_key
from sparkworks.session import new_scratch_path, read_table
from sparkworks.sources.delimited import header_keyed_maps
from sparkworks.sources.records import FLIGHT_FIELDS, parse_records_default, validate_records

# The carrier whose records flight_lines_to_maps leaves out by default.
DEFAULT_EXCLUDED_CARRIER = "NT"


def flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed flight lines table."""
    return read_table(spark, data_dir, "flight_lines")


def flight_lines_default_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line parsed by position; failing lines become all-default records."""
    return parse_records_default(flight_lines(spark, data_dir), FLIGHT_FIELDS, "line", ["line_id"])


FLIGHT_LINES_DEFAULT_PARSE_SQL = """
WITH split AS (
  SELECT line_id, string_split(line, ',') AS raw FROM flight_lines
), trimmed AS (
  SELECT line_id,
         CASE WHEN len(raw) = 1 AND raw[1] = '' THEN raw
              ELSE raw[1:coalesce(max_pos, 0)] END AS parts
  FROM (SELECT line_id, raw,
               (SELECT max(i) FROM range(1, len(raw) + 1) t(i) WHERE raw[i] <> '') AS max_pos
        FROM split)
), typed AS (
  SELECT line_id, len(parts) AS n,
         parts[1] AS dofm, parts[2] AS dofw, parts[3] AS carrier, parts[4] AS tailnum,
         CASE WHEN regexp_full_match(parts[5], '[+-]?[0-9]+') THEN TRY_CAST(parts[5] AS INTEGER) END AS flnum,
         CASE WHEN regexp_full_match(parts[6], '[+-]?[0-9]+') THEN TRY_CAST(parts[6] AS BIGINT) END AS org_id,
         parts[7] AS origin,
         CASE WHEN regexp_full_match(parts[8], '[+-]?[0-9]+') THEN TRY_CAST(parts[8] AS BIGINT) END AS dest_id,
         parts[9] AS dest,
         {doubles},
         CASE WHEN regexp_full_match(parts[17], '[+-]?[0-9]+') THEN TRY_CAST(parts[17] AS INTEGER) END AS dist
  FROM trimmed
), flagged AS (
  SELECT *, (n >= 17 AND flnum IS NOT NULL AND org_id IS NOT NULL AND dest_id IS NOT NULL
             AND {double_ok} AND dist IS NOT NULL) AS ok
  FROM typed
)
SELECT line_id,
       CASE WHEN ok THEN dofm ELSE '' END AS dofm,
       CASE WHEN ok THEN dofw ELSE '' END AS dofw,
       CASE WHEN ok THEN carrier ELSE '' END AS carrier,
       CASE WHEN ok THEN tailnum ELSE '' END AS tailnum,
       CASE WHEN ok THEN flnum ELSE 0 END AS flnum,
       CASE WHEN ok THEN org_id ELSE 0 END AS org_id,
       CASE WHEN ok THEN origin ELSE '' END AS origin,
       CASE WHEN ok THEN dest_id ELSE 0 END AS dest_id,
       CASE WHEN ok THEN dest ELSE '' END AS dest,
       {double_out},
       CASE WHEN ok THEN dist ELSE 0 END AS dist
FROM flagged
""".format(
    doubles=",\n         ".join(
        "CASE WHEN regexp_full_match(regexp_replace(parts[{p}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), "
        "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        "THEN TRY_CAST(regexp_replace(parts[{p}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE) END AS {n}".format(
            p=i + 1, n=name
        )
        for i, (name, kind) in enumerate(FLIGHT_FIELDS)
        if kind == "double"
    ),
    double_ok=" AND ".join(f"{name} IS NOT NULL" for name, kind in FLIGHT_FIELDS if kind == "double"),
    double_out=",\n       ".join(
        f"CASE WHEN ok THEN {name} ELSE 0.0 END AS {name}" for name, kind in FLIGHT_FIELDS if kind == "double"
    ),
)


def ingest_flight_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate landed lines into (flights rows, quarantine)."""
    return validate_records(lines, FLIGHT_FIELDS, "line", "line_no", ["line_id", "file", "line_no"])


def append_ingest(valid: DataFrame, quarantine: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Append valid rows to the flights table and bad lines to the quarantine."""
    valid.write.mode("append").parquet(table_path)
    quarantine.write.mode("append").parquet(quarantine_path)


def flight_feed_ingest(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Ingest landed lines into a flights table (appended), return the table."""
    valid, quarantine = ingest_flight_lines(flight_lines(spark, data_dir))
    table_path = table_path or new_scratch_path(spark, "flights-table")
    append_ingest(valid, quarantine, table_path, table_path + "-quarantine")
    return spark.read.parquet(table_path)


FLIGHT_FEED_INGEST_SQL = """
WITH base AS (
  SELECT line_id, file, line_no, line,
         regexp_replace(line, '\\r$', '') AS t FROM flight_lines
), headers AS (
  SELECT DISTINCT lower(t) AS h FROM base WHERE line_no = 0
), body AS (
  SELECT *, string_split(t, ',') AS parts FROM base
  WHERE regexp_replace(t, '[ \\t\\n\\x0B\\f\\r]+', '', 'g') <> ''
    AND lower(t) NOT IN (SELECT h FROM headers)
), typed AS (
  SELECT line_id, file, line_no, len(parts) AS n, parts,
         nullif(parts[1], '') AS dofm, nullif(parts[2], '') AS dofw,
         nullif(parts[3], '') AS carrier, nullif(parts[4], '') AS tailnum,
         nullif(parts[5], '') AS flnum_t, nullif(parts[6], '') AS org_id_t,
         nullif(parts[7], '') AS origin, nullif(parts[8], '') AS dest_id_t,
         nullif(parts[9], '') AS dest,
         {double_texts},
         nullif(parts[17], '') AS dist_t
  FROM body
), checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(flnum_t, '[+-]?[0-9]+') THEN TRY_CAST(flnum_t AS INTEGER) END AS flnum,
    CASE WHEN regexp_full_match(org_id_t, '[+-]?[0-9]+') THEN TRY_CAST(org_id_t AS BIGINT) END AS org_id,
    CASE WHEN regexp_full_match(dest_id_t, '[+-]?[0-9]+') THEN TRY_CAST(dest_id_t AS BIGINT) END AS dest_id,
    CASE WHEN regexp_full_match(dist_t, '[+-]?[0-9]+') THEN TRY_CAST(dist_t AS INTEGER) END AS dist,
    {double_values}
  FROM typed
)
SELECT line_id, file, line_no, dofm, dofw, carrier, tailnum, flnum, org_id, origin,
       dest_id, dest, {double_names}, dist
FROM checked
WHERE n = 17
  AND (flnum_t IS NULL OR flnum IS NOT NULL)
  AND (org_id_t IS NULL OR org_id IS NOT NULL)
  AND (dest_id_t IS NULL OR dest_id IS NOT NULL)
  AND (dist_t IS NULL OR dist IS NOT NULL)
  AND {double_checks}
""".format(
    double_texts=",\n         ".join(
        f"nullif(parts[{i + 1}], '') AS {name}_t" for i, (name, kind) in enumerate(FLIGHT_FIELDS) if kind == "double"
    ),
    double_values=",\n    ".join(
        f"CASE WHEN regexp_full_match({name}_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({name}_t AS DOUBLE) END AS {name}"
        for name, kind in FLIGHT_FIELDS
        if kind == "double"
    ),
    double_names=", ".join(name for name, kind in FLIGHT_FIELDS if kind == "double"),
    double_checks="\n  AND ".join(
        f"({name}_t IS NULL OR {name} IS NOT NULL)" for name, kind in FLIGHT_FIELDS if kind == "double"
    ),
)


_INGEST_STEPS_SQL = FLIGHT_FEED_INGEST_SQL[: FLIGHT_FEED_INGEST_SQL.index("\nSELECT line_id, file, line_no, dofm")]

FLIGHT_FEED_QUARANTINE_SQL = _INGEST_STEPS_SQL + """
SELECT line_id, file, line_no, line, reason FROM (
  SELECT c.line_id, c.file, c.line_no, b.line,
         CASE WHEN c.n <> 17 THEN 'field_count:' || c.n
{checks}
         END AS reason
  FROM checked c JOIN body b ON b.line_id = c.line_id
) WHERE reason IS NOT NULL
""".format(
    checks="\n".join(
        f"              WHEN {name}_t IS NOT NULL AND {name} IS NULL THEN 'bad_number:{name}'"
        for name, kind in FLIGHT_FIELDS
        if kind != "string"
    )
)


def flight_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the ingest refuses, with their file position and the reason."""
    _, quarantine = ingest_flight_lines(flight_lines(spark, data_dir))
    return quarantine


# Characters up to U+0020, trimmed from both ends of every field.
_CONTROL_CHARS_SQL = "(" + " || ".join(f"chr({i})" for i in range(0x21)) + ")"

# Split on commas with trailing empty fields dropped ('' stays ['']), then trim.
_FIELDS_SQL = """
  list_transform(
    CASE WHEN line = '' THEN [''] ELSE
      string_split(line, ',')[1:coalesce((SELECT max(i) FROM range(1, len(string_split(line, ',')) + 1) t(i)
                                          WHERE string_split(line, ',')[i] <> ''), 0)] END,
    lambda f: trim(f, {chars}))
""".format(chars=_CONTROL_CHARS_SQL)

FLIGHT_LINES_TO_MAPS_SQL = f"""
WITH f AS (
  SELECT line_id, file, line_no, line, {_FIELDS_SQL} AS fields FROM flight_lines
), h AS (
  SELECT file, fields AS names FROM f WHERE line_no = 0
), b AS (
  SELECT f.line_id, f.fields, h.names FROM f JOIN h ON h.file = f.file
  WHERE f.line_no <> 0 AND trim(f.line, {_CONTROL_CHARS_SQL}) <> '' AND f.fields <> h.names
), m AS (
  SELECT line_id,
         map_from_entries(list_filter(list_zip(names, fields), lambda p: p[1] IS NOT NULL AND p[2] IS NOT NULL)) AS fields
  FROM b
)
SELECT line_id, fields FROM m
WHERE (fields['carrier'] IS NULL OR fields['carrier'] <> '{DEFAULT_EXCLUDED_CARRIER}')
"""


def flight_lines_to_maps(
    spark: SparkSession, data_dir: str, excluded: str = DEFAULT_EXCLUDED_CARRIER
) -> DataFrame:
    """Header-keyed maps of trimmed values, without one carrier's records."""
    maps = header_keyed_maps(flight_lines(spark, data_dir), "line", "file", "line_no", ["line_id"])
    return exclude_by_map_key(maps, "fields", "carrier", excluded)
