"""Forecast at departure whether a flight arrives late.

The forecast learns from the first three weeks of the month.  It knows a flight's
schedule, how late it left, and how often flights of its carrier, its two airports and
its hour were late in those weeks.  Carriers, airports and hours without a record there,
and missing values, take the overall share, so no flight goes without a score.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.text import is_integer_text
from sparkworks.operators.graph import frozen
from sparkworks.operators.models import fit_logistic
from sparkworks.session import read_table

LATE_MINUTES = 15
LAST_TRAINING_DAY = 21

#: Flights of average punctuality added to every group, so that a group of few flights says little.
PRIOR_FLIGHTS = 50

NAMED = ["dofm", "carrier", "tailnum", "flnum", "org_id", "dest_id", "crsdeptime"]

GROUPS = {
    "carrier": "carrier",
    "origin": "CAST(org_id AS STRING)",
    "destination": "CAST(dest_id AS STRING)",
    "hour": "CAST(floor(crsdeptime / 100) AS STRING)",
}


def late_shares(train: DataFrame) -> tuple[DataFrame, float]:
    """``kind, value, share`` of late flights for every group value, and the overall share."""
    overall = train.agg(F.avg("late")).first()[0] or 0.0
    values = train.select("late", F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.expr(v).alias("value")) for k, v in GROUPS.items()])))
    share = (F.sum("late") + overall * PRIOR_FLIGHTS) / (F.count(F.lit(1)) + PRIOR_FLIGHTS)
    return values.where("value IS NOT NULL").groupBy("kind", "value").agg(share.alias("share")), overall


def departure_features(flights: DataFrame, shares: DataFrame, overall: float) -> DataFrame:
    """``flights`` with a ``features`` vector of what is known when a flight leaves."""
    for kind, value in GROUPS.items():
        own = shares.where(F.col("kind") == kind).select(F.col("value").alias("_value"), F.col("share").alias(f"_{kind}"))
        flights = flights.join(own, F.expr(value) == F.col("_value"), "left").drop("_value")
    known = lambda c, otherwise: F.coalesce(F.nanvl(c.cast("double"), F.lit(None).cast("double")), F.lit(otherwise))
    delay = F.greatest(known(F.col("depdelaymins"), 0.0), F.lit(0.0))
    columns: list[Column] = [
        F.log1p(delay),
        F.least(delay, F.lit(60.0)) / 60,
        (delay >= LATE_MINUTES).cast("double"),
        F.col("depdelaymins").isNull().cast("double"),
        known(F.col("dist"), 0.0) / 1000,
        known(F.col("crselapsedtime"), 0.0) / 60,
        *[F.coalesce(f"_{kind}", F.lit(overall)) for kind in GROUPS],
    ]
    return flights.withColumn("features", array_to_vector(F.array(*columns))).drop(*[f"_{kind}" for kind in GROUPS])


def flight_late_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a late arrival for every flight after the first three weeks."""
    day = F.when(is_integer_text(F.trim("dofm")), F.trim("dofm").try_cast("int"))
    rows = read_table(spark, data_dir, "flights").where("arrdelay IS NOT NULL").distinct()
    flights = rows.withColumns({"day": day, "late": (F.col("arrdelay") >= LATE_MINUTES).cast("int")})
    train, later = flights.where(F.col("day").between(1, LAST_TRAINING_DAY)), flights.where(F.col("day") > LAST_TRAINING_DAY)
    shares, overall = late_shares(train)
    shares = frozen(shares)
    if overall in (0.0, 1.0):
        return later.select(*NAMED, "late", F.lit(overall).alias("probability"))
    model = fit_logistic(departure_features(train, shares, overall).select("features", "late"), "features", "late", max_iter=50)
    scored = model.transform(departure_features(later, shares, overall))
    return scored.select(*NAMED, "late", F.get(vector_to_array("probability"), 1).alias("probability"))
