"""Queries over the flight on-time table: counts, totals, summaries, round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.tables import dealt_rows, describe_columns, distinct_rows
from sparkworks.session import new_scratch_path, read_table
from sparkworks.sources.delimited import read_csv, write_csv

FLIGHT_SCHEMA = (
    "dofm string, dofw string, carrier string, tailnum string, flnum int, org_id bigint, "
    "origin string, dest_id bigint, dest string, crsdeptime double, deptime double, "
    "depdelaymins double, crsarrtime double, arrtime double, arrdelay double, "
    "crselapsedtime double, dist int"
)


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight table."""
    return read_table(spark, data_dir, "flights")


def flight_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct rows (all columns equal, nulls equal).

    Few rows repeat, so they are dealt to small partitions before they are grouped;
    the second aggregate adds the group sizes and counts groups.
    """
    df = dealt_rows(flights(spark, data_dir))
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(
        F.sum("_c").cast("long").alias("n"), F.count(F.lit(1)).cast("long").alias("n_distinct")
    )


FLIGHT_COUNT_SQL = """
SELECT (SELECT count(*) FROM flights) AS n,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM flights)) AS n_distinct
"""


def flights_total_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the distance of every flight row, as a 64-bit integer."""
    return flights(spark, data_dir).agg(F.sum(F.col("dist").cast("long")).alias("total_dist"))


FLIGHTS_TOTAL_DISTANCE_SQL = "SELECT CAST(sum(dist) AS BIGINT) AS total_dist FROM flights"


def carrier_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, delayed flights and total departure delay minutes per carrier."""
    return (
        flights(spark, data_dir)
        .groupBy("carrier")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("depdelaymins") > 0).alias("delayed_flights"),
            F.coalesce(F.sum("depdelaymins"), F.lit(0.0)).alias("delay_minutes"),
        )
    )


CARRIER_DELAY_TOTALS_SQL = """
SELECT carrier, count(*) AS flights,
       count(*) FILTER (WHERE depdelaymins > 0) AS delayed_flights,
       coalesce(sum(depdelaymins), 0.0) AS delay_minutes
FROM flights GROUP BY carrier
"""


def airports_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (origin id, origin code) pairs."""
    return distinct_rows(flights(spark, data_dir), ["org_id", "origin"])


AIRPORTS_DISTINCT_SQL = "SELECT DISTINCT org_id, origin FROM flights"


DESCRIBED_COLUMNS = ["depdelaymins", "arrdelay", "crselapsedtime", "dist"]


def flight_delay_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the delay, duration and distance columns."""
    return describe_columns(flights(spark, data_dir), DESCRIBED_COLUMNS)


FLIGHT_DELAY_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean,
       stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max
FROM flights"""
    for c in DESCRIBED_COLUMNS
)


def flights_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct flight row once (nulls equal nulls)."""
    return distinct_rows(flights(spark, data_dir))


FLIGHTS_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM flights"


def airport_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin airport, over distinct flight rows.

    Two shuffles on purpose: the distinct spreads rows by their full value,
    then the per-airport aggregate combines map-side, so the hub airport (a
    large share of all flights) never lands whole in one task.
    """
    return (
        distinct_rows(flights(spark, data_dir))
        .groupBy("org_id")
        .agg(
            F.min("origin").alias("origin"),
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("deptime").isNull()).alias("cancelled"),
            F.count_if(F.col("arrdelay") == 0).alias("on_time"),
            F.avg("depdelaymins").alias("mean_dep_delay"),
        )
    )


AIRPORT_DELAY_REPORT_SQL = """
SELECT org_id, min(origin) AS origin, count(*) AS flights,
       count(*) FILTER (WHERE deptime IS NULL) AS cancelled,
       count(*) FILTER (WHERE arrdelay = 0) AS on_time,
       avg(depdelaymins) AS mean_dep_delay
FROM (SELECT DISTINCT * FROM flights) GROUP BY org_id
"""


def flights_csv_roundtrip(
    spark: SparkSession, data_dir: str, path: str | None = None, sep: str = ";"
) -> DataFrame:
    """Write flights as ';'-separated part files with a header, read them back.

    ``path`` must not exist yet (the write refuses to touch an existing
    folder); by default a new folder under the session's checkpoint root.
    """
    path = path or new_scratch_path(spark, "flights-csv")
    write_csv(flights(spark, data_dir), path, sep=sep)
    return read_csv(spark, path, sep=sep, schema=FLIGHT_SCHEMA, line_breaks=False)
