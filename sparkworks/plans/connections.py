"""Flight connections that each transfer airport offers, and those that delays break.

Arrivals and departures meet within slots of the longest wait.  Crowded slots are
counted from sorted times, not paired, so the work grows with the flights and not with their square.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.text import is_integer_text
from sparkworks.operators.tables import distinct_rows
from sparkworks.session import read_table

SHORTEST_WAIT = 30
LONGEST_WAIT = 180
#: Up to so many pairs, a slot is compared pair by pair, which is quicker there.
FEW_PAIRS = 1 << 18


def scheduled_minute(day: Column, hhmm: Column) -> Column:
    """Minutes since the month began."""
    return (day * 1440 + F.floor(hhmm / 100) * 60 + hhmm % 100).cast("long")


def _count_pairs(arrivals: tuple[np.ndarray, ...], departures: tuple[np.ndarray, ...]) -> tuple[int, int]:
    """Connections, and those kept in spite of delays, between arrivals and departures of equal group.

    Arrivals are ``(group, lands, ready)`` and departures ``(group, leaves, gone)``: whole numbers
    that order the times, with ``ready`` and ``gone`` negative for flights that never came or left.
    """
    group, lands, ready = arrivals
    to, leaves, gone = departures
    span = max(ready.max(initial=0), gone.max(initial=0)) + 2
    total = kept = 0
    for minute in np.unique(leaves):
        wait = minute - lands
        meets = (wait >= SHORTEST_WAIT) & (wait <= LONGEST_WAIT)
        now = leaves == minute
        # One sorted list holds every group in turn; cancelled departures come first in theirs.
        line = np.sort(to[now] * span + gone[now] + 1)
        start, end = group[meets] * span, (group[meets] + 1) * span
        last = np.searchsorted(line, end)
        total += int((last - np.searchsorted(line, start)).sum())
        came = ready[meets] >= 0
        kept += int((last[came] - np.searchsorted(line, start[came] + ready[meets][came] + 1)).sum())
    return total, kept


def _count_slot(key: tuple, flights: pa.Table) -> pa.Table:
    """Connections and missed ones of one airport and slot; those back to where they began do not count."""
    arrives = flights.column("arrives").to_numpy()
    minute = flights.column("minute").to_numpy()
    actual = flights.column("actual").to_numpy()
    known = flights.column("actual").is_valid().to_numpy()
    order = np.where(known, np.unique(np.where(known, actual, 0), return_inverse=True)[1], -1)
    other = np.unique(flights.column("other").to_numpy(), return_inverse=True)[1]
    pick = lambda group, rows: (group[rows], minute[rows], order[rows])
    arrivals, departures = pick(other, arrives), pick(other, ~arrives)
    if len(arrivals[0]) * len(departures[0]) <= FEW_PAIRS:
        start, lands, ready = (column[:, None] for column in arrivals)
        end, leaves, gone = departures
        wait = leaves - lands
        meets = (wait >= SHORTEST_WAIT) & (wait <= LONGEST_WAIT) & (start != end)
        total, kept = int(meets.sum()), int((meets & (ready >= 0) & (gone >= ready)).sum())
    else:
        one = np.zeros_like(other)
        total, kept = _count_pairs(pick(one, arrives), pick(one, ~arrives))
        back, back_kept = _count_pairs(arrivals, departures)
        total, kept = total - back, kept - back_kept
    return pa.table({"airport_id": pa.array([key[0].as_py()], pa.int64()), "connections": [total], "missed": [total - kept]})


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections of every transfer airport, and those missed through delays and cancellations.

    A connection waits 30 to 180 minutes by the schedule and links three different airports.
    It is missed if the first flight never arrived, the second never left, or fewer than 30
    minutes remained between them.
    """
    flights = distinct_rows(read_table(spark, data_dir, "flights")).where("crsdeptime IS NOT NULL AND org_id != dest_id")
    day = F.when(is_integer_text(F.trim("dofm")), F.trim("dofm").try_cast("int"))
    next_day = (F.col("crsarrtime") < F.col("crsdeptime")).cast("int")
    flights = flights.withColumns(
        {"leaves": scheduled_minute(day, F.col("crsdeptime")), "lands": scheduled_minute(day + next_day, F.col("crsarrtime"))}
    )
    slot = lambda minute: F.floor(minute / LONGEST_WAIT)
    end = lambda airport, slot, arrives, minute, actual, other: F.struct(
        F.col(airport).alias("airport_id"), slot.alias("slot"), F.lit(arrives).alias("arrives"),
        F.col(minute).alias("minute"), actual.alias("actual"), F.col(other).alias("other"),
    )
    # An arrival is ready for its next flight once the shortest wait has passed.
    soonest, latest = slot(F.col("lands") + SHORTEST_WAIT), slot(F.col("lands") + LONGEST_WAIT)
    ready = F.col("lands") + F.col("arrdelay") + SHORTEST_WAIT
    # Both ends of a flight come from one pass, so the whole rows are compared and moved once.
    ends = flights.select(
        F.inline(
            F.array(
                end("org_id", slot(F.col("leaves")), False, "leaves", F.col("leaves") + F.col("depdelaymins"), "dest_id"),
                end("dest_id", soonest, True, "lands", ready, "org_id"),
                end("dest_id", F.when(latest != soonest, latest), True, "lands", ready, "org_id"),
            )
        )
    ).where("slot IS NOT NULL")
    slots = ends.groupBy("airport_id", "slot").applyInArrow(_count_slot, "airport_id long, connections long, missed long")
    return slots.groupBy("airport_id").agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed")).where("connections > 0")


MISSED_CONNECTIONS_SQL = """
WITH f AS (
  SELECT DISTINCT *, TRY_CAST(dofm AS INTEGER) * 1440 AS midnight FROM flights
), t AS (
  SELECT org_id, dest_id, arrdelay, depdelaymins,
         midnight + floor(crsdeptime / 100) * 60 + crsdeptime % 100 AS leaves,
         midnight + floor(crsarrtime / 100) * 60 + crsarrtime % 100
           + CASE WHEN crsarrtime < crsdeptime THEN 1440 ELSE 0 END AS lands
  FROM f WHERE crsdeptime IS NOT NULL
)
SELECT a.dest_id AS airport_id, count(*) AS connections,
       count(*) FILTER (WHERE (b.leaves + b.depdelaymins >= a.lands + a.arrdelay + 30) IS NOT TRUE) AS missed
FROM t a JOIN t b ON b.org_id = a.dest_id AND b.leaves BETWEEN a.lands + 30 AND a.lands + 180
WHERE a.org_id <> a.dest_id AND b.org_id <> b.dest_id AND a.org_id <> b.dest_id
GROUP BY a.dest_id
"""
