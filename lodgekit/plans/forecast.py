"""How likely each open night is to be booked by the city's next calendar snapshot.

Nights that were open in one snapshot and known in the next teach the model.
They are first counted by days ahead and by how full their listing was, so that the
regression reads a small table whose size doesn't depend on the number of
nights. Its few coefficients then enter an ordinary SQL expression that
scores every open night.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.operators.materialize import materialize
from lodgekit.plans.calendar_history import NIGHT, all_calendars, by_listing, night_states, snapshot_files, snapshot_rows

FEATURES = ["months_ahead", "fullness"]


def open_nights(calendar: DataFrame) -> DataFrame:
    """(city, listing_id, date, snapshot_date, age, months_ahead, fullness, booked_next) of every open night.

    `age` is 1 in a city's newest snapshot, 2 in the one before, and so on.
    `fullness` is the log odds of the listing's nights in the snapshot to be
    booked, in steps of 0.1. `booked_next` is what the city's next snapshot says, NULL if it doesn't know.
    """
    files = snapshot_files(calendar)
    by_night, calendar_of_listing = Window.partitionBy(*NIGHT).orderBy("snapshot_date"), Window.partitionBy("city", "listing_id", "snapshot_date")
    booked, free = (F.count_if(c).over(calendar_of_listing) for c in (F.col("booked"), ~F.col("booked")))
    # Dealt out by listing once: a night's snapshots and a calendar's nights are both together then.
    states = night_states(by_listing(snapshot_rows(calendar, files), files), "age").withColumns(
        {
            "next_age": F.lead("age").over(by_night),
            "then": F.lead("booked").over(by_night),
            "fullness": F.round(F.log((booked + 0.5) / (free + 0.5)), 1),
        }
    )
    return states.where("NOT booked").select(
        *NIGHT,
        "snapshot_date",
        "age",
        (F.datediff("date", "snapshot_date") / 30).alias("months_ahead"),
        "fullness",
        F.when(F.col("next_age") == F.col("age") - 1, F.col("then")).alias("booked_next"),
    )


def booking_chance(past: DataFrame) -> Column:
    """The chance to be booked, as an expression over FEATURES, learned from nights with a known `booked_next`.

    Half a booked and half an open night are added, so that a past without
    one of the two, or without any night, still gives a chance between 0 and 1.
    """
    label = F.col("booked_next").cast("double").alias("label")
    counted = past.where("booked_next IS NOT NULL").groupBy(*FEATURES, label).agg(F.count("*").cast("double").alias("nights"))
    prior = past.sparkSession.range(2).select(*[F.lit(0.0).alias(c) for c in FEATURES], F.col("id").cast("double").alias("label"), F.lit(0.5).alias("nights"))
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(materialize(counted.union(prior)))
    model = LogisticRegression(weightCol="nights", regParam=1e-6).fit(table)
    odds = sum((F.col(c) * float(w) for c, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-odds))


def booking_forecast(calendar: DataFrame) -> DataFrame:
    """Chance of every night open in a city's newest or second newest snapshot to be booked by its next one.

    Forecasts from the second newest snapshot (`is_test`) can be compared with
    the newest; their model learns from earlier snapshots only.
    """
    nights = materialize(open_nights(calendar))
    tested, current = booking_chance(nights.where("age > 2")), booking_chance(nights.where("age > 1"))
    is_test = F.col("age") == 2
    return nights.where("age <= 2").select(*NIGHT, "snapshot_date", F.when(is_test, tested).otherwise(current).alias("booked_probability"), is_test.alias("is_test"))


def run_booking_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return booking_forecast(all_calendars(spark, base_dir))
