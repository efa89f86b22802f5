"""Forward calendars: booked nights, their revenue, lead times and orphans.

Calendar rows repeat: whole files read twice, and a multi-unit listing lists
every night once per unit (about a tenth of all rows on one listing). Night
level questions therefore first collapse rows to one per (city, listing,
date) with a map-side-combined aggregate, which also spreads the hot listing
over its 365 nights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.functions import parsing as P
from lodgekit.functions.naming import calendar_city, date_from_file_name
from lodgekit.plans.curate import CALENDAR_CITY_SQL, CURATED_CALENDAR_SQL, CURATED_LISTINGS_SQL, curated_calendar_from, curated_listings, strict_price_sql, usd_rate_sql
from lodgekit.sources import tables


def booked_nights(raw: DataFrame) -> DataFrame:
    """One row per (city, listing_id, date) with at least one `f` row; price = greatest strict price of those rows."""
    booked = raw.where(F.col("available") == "f").select(
        calendar_city("file_name").alias("city"), "listing_id", "date", P.parse_price("price").alias("price")
    )
    return booked.groupBy("city", "listing_id", "date").agg(F.max("price").alias("price"))


def calendar_forward_revenue(raw: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """Booked nights, priced nights and their USD revenue per city and month of the forward calendars."""
    nights = booked_nights(raw).withColumn("usd", P.to_usd("price", "city", rates))
    return nights.groupBy("city", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("booked_nights"),
        F.count("price").alias("priced_nights"),
        F.sum("usd").alias("booked_revenue_usd"),
    )


def calendar_occupancy_vs_estimate(raw_listings: DataFrame, raw_calendar: DataFrame) -> DataFrame:
    """Estimated yearly occupancy of each curated listing against its calendar's booked nights."""
    per_night = raw_calendar.groupBy("listing_id", "date").agg(
        F.max((F.col("available") == "f").cast("int")).alias("_booked")
    )
    per_listing = per_night.groupBy("listing_id").agg(
        F.count("*").alias("calendar_nights"),
        F.coalesce(F.sum("_booked"), F.lit(0)).cast("bigint").alias("calendar_booked_nights"),
    )
    cur = curated_listings(raw_listings).select("id", "city", "occupancy")
    joined = cur.join(per_listing, cur["id"] == per_listing["listing_id"], "inner")
    return joined.select(
        "id",
        "city",
        "occupancy",
        "calendar_nights",
        "calendar_booked_nights",
        (F.col("occupancy") - F.col("calendar_booked_nights")).alias("gap"),
    )


def lead_time_availability(raw: DataFrame, bucket_days: int = 30) -> DataFrame:
    """Share of calendar nights still open per city and 30-day lead-time bucket after the file date."""
    rows = raw.select(
        calendar_city("file_name").alias("city"),
        F.datediff("date", date_from_file_name("file_name", "calendar")).alias("days_ahead"),
        "available",
    ).where(F.col("city").isNotNull() & F.col("available").isin("t", "f") & F.col("days_ahead").isNotNull())
    return rows.groupBy("city", F.floor(F.col("days_ahead") / bucket_days).cast("int").alias("lead_bucket")).agg(
        F.count("*").alias("nights"),
        (F.count_if(F.col("available") == "t") / F.count("*")).alias("available_share"),
    )


def calendar_orphans(raw_calendar: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Calendar listings absent from every listing snapshot, with their calendar row counts.

    Rows are counted per (listing, city) first, so the anti-join sees one
    row per calendar listing rather than one per night.
    """
    per_listing = raw_calendar.groupBy("listing_id", calendar_city("file_name").alias("city")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    known = raw_listings.select(F.col("id").alias("listing_id")).distinct()
    return per_listing.join(known, "listing_id", "left_anti")


def booked_stretches(calendar: DataFrame) -> DataFrame:
    """Runs of consecutive booked nights per city and listing, from the curated calendar.

    Within a run, the date less the night's number is constant. A listing's
    distinct nights are one small group, however often its rows repeat.
    """
    nights = calendar.select("city", "listing_id", "date").where("date IS NOT NULL").distinct()
    run = F.expr("date_sub(date, row_number() OVER (PARTITION BY city, listing_id ORDER BY date))")
    return nights.withColumn("run", run).groupBy("city", "listing_id", "run").agg(
        F.min("date").alias("first_night"), F.max("date").alias("last_night"), F.count("*").alias("nights")
    ).drop("run")


def seasonal_price_profile(raw: DataFrame) -> DataFrame:
    """Nightly prices by city, month and weekday (1 is Monday), relative to each listing's own mean price."""
    priced = raw.select(
        calendar_city("file_name").alias("city"), "listing_id", "date", P.parse_price("price").alias("price")
    ).where("price > 0")
    nights = priced.groupBy("city", "listing_id", "date").agg(F.max("price").alias("price"))
    relative = nights.withColumn("relative_price", F.expr("price / avg(price) OVER (PARTITION BY city, listing_id)"))
    weekday = (F.weekday("date") + 1).cast("int").alias("weekday")
    return relative.groupBy("city", F.trunc("date", "month").alias("month"), weekday).agg(
        F.count("*").alias("nights"),
        F.count_distinct("listing_id").alias("listings"),
        F.avg("relative_price").alias("mean_relative_price"),
    )


def run_booked_stretches(spark: SparkSession, base_dir: str) -> DataFrame:
    return booked_stretches(curated_calendar_from(spark, base_dir))


def run_seasonal_price_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal_price_profile(tables.calendar_days(spark, base_dir))


def run_calendar_forward_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_forward_revenue(tables.calendar_days(spark, base_dir))


def run_calendar_occupancy_vs_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_occupancy_vs_estimate(tables.listing_snapshots(spark, base_dir), tables.calendar_days(spark, base_dir))


def run_lead_time_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    return lead_time_availability(tables.calendar_days(spark, base_dir))


def run_calendar_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_orphans(tables.calendar_days(spark, base_dir), tables.listing_snapshots(spark, base_dir))


# Reference SQL (DuckDB) --------------------------------------------------------------------

BOOKED_STRETCHES_SQL = f"""
SELECT city, listing_id, min(date) AS first_night, max(date) AS last_night, count(*) AS nights
FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY city, listing_id ORDER BY date) AS INTEGER) AS run
      FROM (SELECT DISTINCT city, listing_id, date FROM ({CURATED_CALENDAR_SQL}) c WHERE date IS NOT NULL) d) n
GROUP BY city, listing_id, run
"""

SEASONAL_PRICE_PROFILE_SQL = f"""
SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, CAST(isodow(date) AS INTEGER) AS weekday, count(*) AS nights,
       count(DISTINCT listing_id) AS listings, avg(relative_price) AS mean_relative_price
FROM (SELECT city, listing_id, date, price / avg(price) OVER (PARTITION BY city, listing_id) AS relative_price
      FROM (SELECT {CALENDAR_CITY_SQL} AS city, listing_id, date, max({strict_price_sql("price")}) AS price
            FROM calendar_days WHERE {strict_price_sql("price")} > 0 GROUP BY ALL) n) r
GROUP BY ALL
"""

CALENDAR_FORWARD_REVENUE_SQL = f"""
SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS booked_nights, count(price) AS priced_nights,
       sum(price * {usd_rate_sql("city")}) AS booked_revenue_usd
FROM (SELECT {CALENDAR_CITY_SQL} AS city, listing_id, date, max({strict_price_sql("price")}) AS price
      FROM calendar_days WHERE available = 'f' GROUP BY ALL) n
GROUP BY ALL
"""

CALENDAR_OCCUPANCY_VS_ESTIMATE_SQL = f"""
SELECT c.id, c.city, c.occupancy, k.calendar_nights, k.calendar_booked_nights, c.occupancy - k.calendar_booked_nights AS gap
FROM ({CURATED_LISTINGS_SQL}) c
JOIN (SELECT listing_id, count(DISTINCT date) AS calendar_nights,
             count(DISTINCT date) FILTER (WHERE available = 'f') AS calendar_booked_nights
      FROM calendar_days GROUP BY listing_id) k ON k.listing_id = c.id
"""

LEAD_TIME_AVAILABILITY_SQL = f"""
SELECT city, CAST(floor(datediff('day', file_date, date) / 30) AS INTEGER) AS lead_bucket, count(*) AS nights,
       count(*) FILTER (WHERE available = 't') / count(*) AS available_share
FROM (SELECT {CALENDAR_CITY_SQL} AS city, TRY_CAST(substr(file_name, 1, 10) AS DATE) AS file_date, date, available
      FROM calendar_days) r
WHERE city IS NOT NULL AND available IN ('t', 'f') AND file_date IS NOT NULL GROUP BY ALL
"""

CALENDAR_ORPHANS_SQL = f"""
SELECT listing_id, {CALENDAR_CITY_SQL} AS city, count(*) AS rows FROM calendar_days
WHERE listing_id NOT IN (SELECT id FROM listing_snapshots WHERE id IS NOT NULL) GROUP BY ALL
"""
