"""Market questions: size, bookings by month, host scorecard, revenue.

Every function takes curated tables (see `curate`) and returns a small
aggregate. Groups are keyed by `city`; a NULL city (a file name without a
city) is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.functions.constants import NIGHTS_PER_YEAR
from lodgekit.functions.parsing import response_hours
from lodgekit.operators.joins import join_on
from lodgekit.operators.ordering import positioned
from lodgekit.operators.quantiles import approx_quantiles, group_medians, group_summary
from lodgekit.plans.curate import (
    CURATED_CALENDAR_SQL,
    CURATED_LISTINGS_SQL,
    LISTING_CITY_SQL,
    REVIEW_SCORES,
    curated_calendar_from,
    curated_listings_from,
)


# Market size and bookings ---------------------------------------------------------


def market_size(listings: DataFrame) -> DataFrame:
    """Distinct listings and hosts per city; a host counts once in each of its cities."""
    return listings.groupBy("city").agg(
        F.count_distinct("id").alias("number_of_listings_per_city"),
        F.count_distinct("host_id").alias("number_of_hosts_per_city"),
    )


def approx_market_size(listings: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimates of distinct listings and hosts per city from theta sketches of 2**`log_size` entries.

    Fixed-size sketches merge map-side, so the cost does not grow with the
    number of distinct values. Up to 16,384 distinct values the count is
    exact; beyond, the relative standard deviation is 0.8%.
    """
    return listings.groupBy("city").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("id", log_size)).cast("bigint").alias("approx_listings"),
        F.theta_sketch_estimate(F.theta_sketch_agg("host_id", log_size)).cast("bigint").alias("approx_hosts"),
    )


def booking_month(date_col: str = "date"):
    """First day of the month of a date column."""
    return F.trunc(F.col(date_col), "month")


def listing_month_nights(calendar: DataFrame) -> DataFrame:
    """Booked nights per city, month and listing; repeated rows count each time."""
    return calendar.groupBy("city", booking_month().alias("booking_month"), "listing_id").agg(
        F.count("listing_id").alias("booking_count")
    )


def monthly_bookings(calendar: DataFrame) -> DataFrame:
    """Mean booked nights per listing with at least one booked night, per city and month."""
    per_listing = listing_month_nights(calendar)
    agg = per_listing.groupBy("city", "booking_month").agg(F.avg("booking_count").alias("avg_booking_per_listing"))
    return positioned(agg, ["city", "booking_month"])


# Hosts ------------------------------------------------------------------------------

HOST_MEASURES = ["host_acceptance_rate", "host_response_rate", "host_response_time", *REVIEW_SCORES]


def host_scorecard(listings: DataFrame) -> DataFrame:
    """Ten per-city means over listings: rates, response hours and seven review scores."""
    hours = listings.withColumn("host_response_time", response_hours("host_response_time"))
    return hours.groupBy("city").agg(*[F.avg(c).alias(f"avg_{c}") for c in HOST_MEASURES])


def cities_by_rating(scorecard: DataFrame) -> DataFrame:
    """Cities from worst to best mean overall rating."""
    return positioned(scorecard.select("city", "avg_review_scores_rating"), ["avg_review_scores_rating", "city"])


def cities_by_response_time(scorecard: DataFrame) -> DataFrame:
    """Cities from fastest to slowest mean response time in hours."""
    return positioned(scorecard.select("city", "avg_host_response_time"), ["avg_host_response_time", "city"])


# Revenue ----------------------------------------------------------------------------


def listing_revenue(listings: DataFrame, nights: int = NIGHTS_PER_YEAR) -> DataFrame:
    """actual_revenue = price x occupancy; potential_revenue = price x nights in a year."""
    return listings.withColumns(
        {
            "actual_revenue": F.col("price") * F.col("occupancy"),
            "potential_revenue": F.col("price") * F.lit(float(nights)),
        }
    )


def revenue_summary(listings: DataFrame, approximate_medians: bool = False) -> DataFrame:
    """Per city: mean and exact median price and occupancy, median and total revenue.

    `approximate_medians` trades exact medians for sketched ones in one pass.
    """
    rev = listing_revenue(listings)
    summary = group_summary(
        rev,
        ["city"],
        [
            F.avg("price").alias("mean_price"),
            F.avg("occupancy").alias("mean_occupancy"),
            F.sum("potential_revenue").alias("total_potential_revenue"),
            F.sum("actual_revenue").alias("total_actual_revenue"),
        ],
        {
            "median_price": "price",
            "median_occupancy": "occupancy",
            "median_potential_revenue": "potential_revenue",
            "median_actual_revenue": "actual_revenue",
        },
        approximate=approximate_medians,
    )
    return summary.select(
        "city",
        "mean_price",
        "median_price",
        "mean_occupancy",
        "median_occupancy",
        "median_potential_revenue",
        "median_actual_revenue",
        "total_potential_revenue",
        "total_actual_revenue",
    )


def column_maxima(summary: DataFrame) -> DataFrame:
    """One row: the cross-city maximum of each revenue measure."""
    cols = ["total_actual_revenue", "total_potential_revenue", "median_actual_revenue", "median_potential_revenue"]
    return summary.agg(*[F.max(c).alias(f"max_{c}") for c in cols])


def approx_revenue_quantiles(listings: DataFrame) -> DataFrame:
    """Sketched median and 90th percentile of actual revenue per city (rank error <= n/10000)."""
    return approx_quantiles(
        listing_revenue(listings), ["city"], "actual_revenue", {"p50_actual_revenue": 0.5, "p90_actual_revenue": 0.9}
    )


def city_scorecard(listings: DataFrame, raw: DataFrame) -> DataFrame:
    """One comparison row per non-NULL city from market size, revenue, host scorecard and price per guest.

    The four per-city tables are full-outer-joined on city, so a city
    missing from one of them still gets a row, with NULLs there.
    """
    from lodgekit.plans.pricing import guest_price_mean

    size = market_size(listings).select(
        "city",
        F.col("number_of_listings_per_city").alias("listings"),
        F.col("number_of_hosts_per_city").alias("hosts"),
    )
    rev = revenue_summary(listings).select("city", "median_price", "median_actual_revenue")
    card = host_scorecard(listings).select("city", "avg_review_scores_rating", "avg_host_response_time")
    guest = guest_price_mean(raw)
    parts = [t.where(F.col("city").isNotNull()) for t in (size, rev, card, guest)]
    out = parts[0]
    for t in parts[1:]:
        out = join_on(out, t, ["city"], "full")
    return out.select(
        "city", "listings", "hosts", "median_price", "median_actual_revenue", "avg_review_scores_rating",
        "avg_host_response_time", "mean_price_per_guest",
    )


def row_counts(raw_listings: DataFrame, listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows of each curated table, and raw listing rows that carry a city, bedrooms and a price."""
    from lodgekit.functions.naming import listing_city

    raw_ok = raw_listings.agg(
        F.count_if(listing_city("file_name").isNotNull() & F.col("bedrooms").isNotNull() & F.col("price").isNotNull())
        .alias("rows")
    ).select(F.lit("raw_listings_with_city_bedrooms_price").alias("table_name"), "rows")
    cur = listings.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("curated_listings").alias("table_name"), "rows")
    cal = calendar.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("curated_calendar").alias("table_name"), "rows")
    return cur.unionByName(cal).unionByName(raw_ok)


# Jobs -------------------------------------------------------------------------------


def run_market_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_size(curated_listings_from(spark, base_dir))


def run_approx_market_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_market_size(curated_listings_from(spark, base_dir))


def run_listing_month_nights(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing_month_nights(curated_calendar_from(spark, base_dir))


def run_monthly_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_bookings(curated_calendar_from(spark, base_dir))


def run_host_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return host_scorecard(curated_listings_from(spark, base_dir))


def run_cities_by_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    return cities_by_rating(host_scorecard(curated_listings_from(spark, base_dir)))


def run_cities_by_response_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return cities_by_response_time(host_scorecard(curated_listings_from(spark, base_dir)))


def run_revenue_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_summary(curated_listings_from(spark, base_dir))


def run_column_maxima(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_maxima(revenue_summary(curated_listings_from(spark, base_dir)))


def run_approx_revenue_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_revenue_quantiles(curated_listings_from(spark, base_dir))


# Reference SQL (DuckDB) --------------------------------------------------------------------


MARKET_SIZE_SQL = f"""
SELECT city, count(DISTINCT id) AS number_of_listings_per_city, count(DISTINCT host_id) AS number_of_hosts_per_city
FROM ({CURATED_LISTINGS_SQL}) c GROUP BY city
"""

LISTING_MONTH_NIGHTS_SQL = f"""
SELECT city, CAST(date_trunc('month', date) AS DATE) AS booking_month, listing_id, count(listing_id) AS booking_count
FROM ({CURATED_CALENDAR_SQL}) k GROUP BY ALL
"""

MONTHLY_BOOKINGS_SQL = f"""
SELECT city, booking_month, avg(booking_count) AS avg_booking_per_listing,
       CAST(row_number() OVER (ORDER BY city ASC NULLS FIRST, booking_month ASC NULLS FIRST) AS INTEGER) AS position
FROM ({LISTING_MONTH_NIGHTS_SQL}) n GROUP BY city, booking_month
"""

RESPONSE_HOURS_SQL = (
    "CASE host_response_time WHEN 'within an hour' THEN 1 WHEN 'within a few hours' THEN 6 "
    "WHEN 'within a day' THEN 24 WHEN 'a few days or more' THEN 48 WHEN 'N/A' THEN 72 END"
)

HOST_SCORECARD_SQL = f"""
SELECT city, avg(host_acceptance_rate) AS avg_host_acceptance_rate, avg(host_response_rate) AS avg_host_response_rate,
       avg({RESPONSE_HOURS_SQL}) AS avg_host_response_time,
       {", ".join(f"avg({c}) AS avg_{c}" for c in REVIEW_SCORES)}
FROM ({CURATED_LISTINGS_SQL}) c GROUP BY city
"""

CITIES_BY_RATING_SQL = f"""
SELECT city, avg_review_scores_rating,
       CAST(row_number() OVER (ORDER BY avg_review_scores_rating ASC NULLS FIRST, city ASC NULLS FIRST) AS INTEGER) AS position
FROM ({HOST_SCORECARD_SQL}) s
"""

CITIES_BY_RESPONSE_TIME_SQL = f"""
SELECT city, avg_host_response_time,
       CAST(row_number() OVER (ORDER BY avg_host_response_time ASC NULLS FIRST, city ASC NULLS FIRST) AS INTEGER) AS position
FROM ({HOST_SCORECARD_SQL}) s
"""

REVENUE_SUMMARY_SQL = f"""
SELECT city, avg(price) AS mean_price, median(price) AS median_price, avg(occupancy) AS mean_occupancy,
       median(occupancy) AS median_occupancy, median(price * 365.0) AS median_potential_revenue,
       median(price * occupancy) AS median_actual_revenue, sum(price * 365.0) AS total_potential_revenue,
       sum(price * occupancy) AS total_actual_revenue
FROM ({CURATED_LISTINGS_SQL}) c GROUP BY city
"""

ROW_COUNTS_SQL = f"""
SELECT 'curated_listings' AS table_name, count(*) AS rows FROM ({CURATED_LISTINGS_SQL}) c
UNION ALL SELECT 'curated_calendar', count(*) FROM ({CURATED_CALENDAR_SQL}) k
UNION ALL SELECT 'raw_listings_with_city_bedrooms_price', count(*) FILTER (
  WHERE {LISTING_CITY_SQL} IS NOT NULL AND bedrooms IS NOT NULL AND price IS NOT NULL) FROM listing_snapshots
"""

COLUMN_MAXIMA_SQL = f"""
SELECT max(total_actual_revenue) AS max_total_actual_revenue, max(total_potential_revenue) AS max_total_potential_revenue,
       max(median_actual_revenue) AS max_median_actual_revenue, max(median_potential_revenue) AS max_median_potential_revenue
FROM ({REVENUE_SUMMARY_SQL}) s
"""


def run_city_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    from lodgekit.sources import tables

    return city_scorecard(curated_listings_from(spark, base_dir), tables.listing_snapshots(spark, base_dir))


def run_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    from lodgekit.sources import tables

    raw = tables.listing_snapshots(spark, base_dir)
    return row_counts(raw, curated_listings_from(spark, base_dir), curated_calendar_from(spark, base_dir))
