"""The booking forecast against the outcome it didn't see, and open nights without any past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lodgekit.plans import calendar_history, forecast

CALENDAR = "listing_id long, date date, available string, price string, file_name string"


def test_forecast_beats_each_citys_pickup_share(spark, sf001):
    calendar = calendar_history.all_calendars(spark, sf001)
    made = forecast.booking_forecast(calendar).cache()
    states = calendar_history.night_states(calendar_history.snapshot_rows(calendar))
    dates = states.groupBy("city").agg(F.sort_array(F.collect_set("snapshot_date"), asc=False).alias("d")).where("size(d) > 2")
    outcome = states.join(dates, "city").where("snapshot_date = d[0]").select("city", "listing_id", "date", F.col("booked").cast("double").alias("y"))
    before = states.join(dates, "city").where("snapshot_date = d[2] AND NOT booked").select("city", "listing_id", "date")
    after = states.join(dates, "city").where("snapshot_date = d[1]").select("city", "listing_id", "date", "booked")
    share = before.join(after, ["city", "listing_id", "date"], "left").groupBy("city").agg(F.avg(F.coalesce("booked", F.lit(False)).cast("double")).alias("share"))
    known = before.join(after, ["city", "listing_id", "date"]).groupBy("city").agg(F.avg(F.col("booked").cast("double")).alias("known_share"))
    tested = made.where("is_test").join(outcome, ["city", "listing_id", "date"]).join(share, "city").join(known, "city")
    errors = tested.agg(*[F.avg((F.col(c) - F.col("y")) ** 2).alias(c) for c in ("booked_probability", "share", "known_share")]).first()
    assert errors["booked_probability"] < 0.97 * min(errors["share"], errors["known_share"])
    assert made.where("booked_probability IS NULL OR booked_probability NOT BETWEEN 0 AND 1").count() == 0
    assert made.count() == made.select("city", "listing_id", "date", "snapshot_date").distinct().count()


def test_forecast_without_a_past(spark):
    day = dt.date(2025, 3, 1)
    rows = [(1, day + dt.timedelta(days=i), "tf"[i % 2], None, "2025-03-01_rome_calendar.csv.gz") for i in range(4)]  # made up
    one = forecast.booking_forecast(spark.createDataFrame(rows, CALENDAR)).collect()
    assert [(r["date"], r["is_test"]) for r in sorted(one)] == [(rows[0][1], False), (rows[2][1], False)]
    assert all(0 < r["booked_probability"] < 1 for r in one)
    assert forecast.booking_forecast(spark.createDataFrame([], CALENDAR)).count() == 0
