"""How calendars change from one snapshot of a city to the next: bookings and prices per night.

Each calendar file lists the nights ahead of its date, so the same night occurs
in several snapshots. Rows repeat within a file, and a multi-unit listing lists
a night once per unit; every job therefore starts with one row per night and
snapshot. Comparing a night with its earlier self is a window over that night's
own snapshots, so no calendar is joined with itself.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.functions import parsing as P
from lodgekit.functions.naming import calendar_city, date_from_file_name
from lodgekit.operators.materialize import materialize
from lodgekit.plans.curate import CALENDAR_CITY_SQL, strict_price_sql
from lodgekit.sources import tables

NIGHT = ["city", "listing_id", "date"]
# Calendar rows for one task: some hundred MB while nights are grouped and sorted.
ROWS_A_TASK = 1_000_000


def snapshot_files(calendar: DataFrame) -> DataFrame:
    """(file_name, rows, city, snapshot_date, next_date, newest_date, age) of every calendar file; other files are left out.

    `next_date` is the city's next snapshot, NULL for its newest. `age` is 1 in
    a city's newest snapshot, 2 in the one before, and so on. The table has one
    row per file and is stored before and after names are taken apart. Otherwise the
    optimizer would test every calendar row's file name, which takes most of the time.
    """
    counted = materialize(calendar.groupBy("file_name").agg(F.count("*").alias("rows")))
    dated = counted.withColumns({"city": calendar_city("file_name"), "snapshot_date": date_from_file_name("file_name", "calendar")})
    by_day = Window.partitionBy("city").orderBy(F.unix_date("snapshot_date"))
    files = dated.where("city IS NOT NULL AND snapshot_date IS NOT NULL").withColumns(
        {
            "next_date": F.min("snapshot_date").over(by_day.rangeBetween(1, Window.unboundedFollowing)),
            "newest_date": F.max("snapshot_date").over(Window.partitionBy("city")),
            "age": F.dense_rank().over(Window.partitionBy("city").orderBy(F.desc("snapshot_date"))),
        }
    )
    return materialize(files)


def snapshot_rows(calendar: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Calendar rows with what `files` tells of their file; rows of files that it lacks are left out."""
    files = snapshot_files(calendar) if files is None else files
    return calendar.join(F.broadcast(files.drop("rows")), "file_name").drop("file_name")


def by_listing(rows: DataFrame, files: DataFrame) -> DataFrame:
    """`rows` of `files` dealt out by listing, about ROWS_A_TASK to a task at most.

    Calendars compress so well that a partition of ordinary size in bytes would
    hold tens of millions of nights. The number of rows therefore sets the number of partitions.
    """
    total = files.agg(F.sum("rows")).first()[0] or 0
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(total / ROWS_A_TASK))
    return rows.repartition(tasks, "city", "listing_id")


def night_states(rows: DataFrame, *also: str) -> DataFrame:
    """(city, listing_id, date, snapshot_date, booked) of the nights known to be booked or open.

    A night is booked if any of its rows says so, else open if any row says
    that. `also` names further columns of the snapshot to keep.
    """
    known = rows.where(F.col("available").isin("t", "f"))
    return known.groupBy(*NIGHT, "snapshot_date", *also).agg(F.bool_or(F.col("available") == "f").alias("booked"))


def booking_pace(calendar: DataFrame) -> DataFrame:
    """Nights booked and reopened since the city's previous snapshot, per snapshot and month of stay."""
    files = snapshot_files(calendar)
    over_night = Window.partitionBy(*NIGHT).orderBy("snapshot_date")
    before = {"prev_snapshot_date": "snapshot_date", "prev_age": "age", "was_booked": "booked"}
    states = night_states(by_listing(snapshot_rows(calendar, files), files), "age").withColumns({k: F.lag(c).over(over_night) for k, c in before.items()})
    compared = states.where("prev_age = age + 1")
    counted = compared.groupBy("city", "snapshot_date", F.trunc("date", "month").alias("stay_month"), "prev_snapshot_date").agg(
        F.count("*").alias("nights"),
        F.count_if(~F.col("was_booked")).alias("open_before"),
        F.count_if(~F.col("was_booked") & F.col("booked")).alias("newly_booked"),
        F.count_if(F.col("was_booked") & ~F.col("booked")).alias("reopened"),
    )
    return counted.withColumn("pickup_share", F.when(F.col("open_before") > 0, F.col("newly_booked") / F.col("open_before")))


def calendar_price_changes(calendar: DataFrame) -> DataFrame:
    """Each night's local price next to its price in the nearest earlier snapshot that had one."""
    files = snapshot_files(calendar)
    priced = snapshot_rows(calendar, files).select(*NIGHT, "snapshot_date", P.parse_price("price").alias("price")).where("price IS NOT NULL")
    nights = by_listing(priced, files).groupBy(*NIGHT, "snapshot_date").agg(F.max("price").alias("price"))
    over_night = Window.partitionBy(*NIGHT).orderBy("snapshot_date")
    moved = nights.withColumns(
        {"prev_snapshot_date": F.lag("snapshot_date").over(over_night), "prev_price": F.lag("price").over(over_night)}
    ).where("prev_price IS NOT NULL")
    return moved.select(
        *NIGHT,
        "snapshot_date",
        "prev_snapshot_date",
        "price",
        "prev_price",
        (F.col("price") - F.col("prev_price")).alias("price_change"),
        F.when(F.col("prev_price") != 0, F.col("price") / F.col("prev_price")).alias("price_ratio"),
    )


def all_calendars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar rows of earlier and latest snapshots together."""
    return tables.calendar_history(spark, base_dir).unionByName(tables.calendar_days(spark, base_dir))


def run_booking_pace(spark: SparkSession, base_dir: str) -> DataFrame:
    return booking_pace(all_calendars(spark, base_dir))


def run_calendar_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_price_changes(all_calendars(spark, base_dir))


# Reference SQL (DuckDB) --------------------------------------------------------------------

SNAPSHOT_ROWS_SQL = f"""
SELECT {CALENDAR_CITY_SQL} AS city, TRY_CAST(substr(file_name, 1, 10) AS DATE) AS snapshot_date, listing_id, date, available,
       {strict_price_sql("price")} AS price
FROM (SELECT * FROM calendar_history UNION ALL BY NAME SELECT * FROM calendar_days) c
WHERE {CALENDAR_CITY_SQL} IS NOT NULL AND TRY_CAST(substr(file_name, 1, 10) AS DATE) IS NOT NULL
"""

BOOKING_PACE_SQL = f"""
WITH r AS ({SNAPSHOT_ROWS_SQL}),
n AS (SELECT city, listing_id, date, snapshot_date, bool_or(available = 'f') AS booked
      FROM r WHERE available IN ('t', 'f') GROUP BY ALL),
p AS (SELECT a.city, a.snapshot_date, max(b.snapshot_date) AS prev_snapshot_date
      FROM (SELECT DISTINCT city, snapshot_date FROM r) a JOIN (SELECT DISTINCT city, snapshot_date FROM r) b
      ON a.city = b.city AND b.snapshot_date < a.snapshot_date GROUP BY ALL)
SELECT n.city, n.snapshot_date, CAST(date_trunc('month', n.date) AS DATE) AS stay_month, p.prev_snapshot_date, count(*) AS nights,
       count(*) FILTER (WHERE NOT b.booked) AS open_before, count(*) FILTER (WHERE n.booked AND NOT b.booked) AS newly_booked,
       count(*) FILTER (WHERE b.booked AND NOT n.booked) AS reopened,
       count(*) FILTER (WHERE n.booked AND NOT b.booked) / nullif(count(*) FILTER (WHERE NOT b.booked), 0) AS pickup_share
FROM n JOIN p ON n.city = p.city AND n.snapshot_date = p.snapshot_date
JOIN n b ON b.city = n.city AND b.listing_id = n.listing_id AND b.date = n.date AND b.snapshot_date = p.prev_snapshot_date
GROUP BY ALL
"""

CALENDAR_PRICE_CHANGES_SQL = f"""
WITH n AS (SELECT city, listing_id, date, snapshot_date, max(price) AS price FROM ({SNAPSHOT_ROWS_SQL}) r
           WHERE price IS NOT NULL GROUP BY ALL)
SELECT n.city, n.listing_id, n.date, n.snapshot_date, b.snapshot_date AS prev_snapshot_date, n.price, b.price AS prev_price,
       n.price - b.price AS price_change, CASE WHEN b.price <> 0 THEN n.price / b.price END AS price_ratio
FROM n ASOF JOIN n b ON b.city = n.city AND b.listing_id = n.listing_id AND b.date = n.date AND n.snapshot_date > b.snapshot_date
"""
