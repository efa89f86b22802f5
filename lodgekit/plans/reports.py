"""Chart tables: the data behind each market chart, in one long form.

Every report has the columns (chart, city, dimension, metric, value,
metric_max). `dimension` is the month, band label or tier as text, or NULL;
`metric_max` is the largest value of the metric across cities where the chart
draws that reference line, else NULL. Wide aggregates are turned long with
`unpivot`, and maxima come from a window over the (small) aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.functions.bands import band_label
from lodgekit.plans import markets, pricing
from lodgekit.plans.markets import HOST_SCORECARD_SQL, MARKET_SIZE_SQL, MONTHLY_BOOKINGS_SQL, REVENUE_SUMMARY_SQL
from lodgekit.plans.pricing import BAND_PROFILE_SQL, GUEST_PRICE_MEAN_SQL, TIERED_SQL
from lodgekit.plans.curate import curated_calendar_from, curated_listings_from, extract, read_curated_calendar, read_curated_listings
from lodgekit.session import output_path
from lodgekit.sources import tables
from lodgekit.sources.sinks import write_parquet

CHART_COLUMNS = ["chart", "city", "dimension", "metric", "value", "metric_max"]
CHART_SCHEMA = "chart string, city string, dimension string, metric string, value double, metric_max double"


def to_long(
    wide: DataFrame,
    charts: dict[str, list[str]],
    dimension=None,
    with_max: bool = False,
    max_over: tuple[str, ...] = ("metric",),
) -> DataFrame:
    """Unpivot `wide` (one row per city, maybe per dimension) into chart rows.

    `charts` maps chart name -> metric columns. `dimension` is a column
    expression (already text) or None.
    """
    metrics = [m for ms in charts.values() for m in ms]
    chart_of = F.create_map(*[x for c, ms in charts.items() for m in ms for x in (F.lit(m), F.lit(c))])
    dim = F.lit(None).cast("string") if dimension is None else dimension
    base = wide.select("city", dim.alias("dimension"), *[F.col(m).cast("double").alias(m) for m in metrics])
    long = base.unpivot(["city", "dimension"], metrics, "metric", "value").withColumn("chart", chart_of[F.col("metric")])
    if with_max:
        long = long.withColumn("metric_max", F.max("value").over(Window.partitionBy(*max_over)))
    else:
        long = long.withColumn("metric_max", F.lit(None).cast("double"))
    return long.select(*CHART_COLUMNS)


def market_report(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Chart table of hosts and listings per city and mean booked nights per listing by month."""
    size = markets.market_size(listings)
    counts = to_long(size, {"host_count": ["number_of_hosts_per_city"], "listing_count": ["number_of_listings_per_city"]})
    bookings = markets.monthly_bookings(calendar)
    booked = to_long(
        bookings,
        {"booking_by_month": ["avg_booking_per_listing"]},
        dimension=F.date_format("booking_month", "yyyy-MM-dd"),
    )
    return counts.unionByName(booked)


def host_report(listings: DataFrame) -> DataFrame:
    """Chart table of host rates, response hours and review-score means per city."""
    card = markets.host_scorecard(listings)
    return to_long(
        card,
        {
            "host_rates": ["avg_host_acceptance_rate", "avg_host_response_rate"],
            "host_response_time": ["avg_host_response_time"],
            "listing_reviews": [f"avg_{c}" for c in markets.REVIEW_SCORES],
        },
    )


def revenue_report(listings: DataFrame) -> DataFrame:
    """Chart table of total and median actual against potential revenue per city, with cross-city maxima."""
    summary = markets.revenue_summary(listings)
    return to_long(
        summary,
        {
            "total_revenue": ["total_actual_revenue", "total_potential_revenue"],
            "per_property_revenue": ["median_actual_revenue", "median_potential_revenue"],
        },
        with_max=True,
    )


def same_price_report(listings: DataFrame) -> DataFrame:
    """Chart table of capacity, rooms and amenities per price band and city, with the band's maxima."""
    profile = pricing.band_profile(listings)
    return to_long(
        profile,
        {
            "accommodates": ["mean_accommodates", "median_accommodates"],
            "bed_bath": ["mean_bathrooms", "median_bathrooms", "mean_bedrooms", "median_bedrooms"],
            "amenities": ["mean_amenities", "median_amenities"],
        },
        dimension=band_label("bin"),
        with_max=True,
        max_over=("dimension", "metric"),
    )


def tier_report(listings: DataFrame) -> DataFrame:
    """Chart table of price, amenities, bedrooms and bathrooms per city and budget / mid / luxury tier."""
    summary = pricing.tier_summary(listings)
    return to_long(
        summary,
        {
            "listing_tier_comparison": ["listing_tier_avg_price"],
            "price_tier_avg_amenities": ["avg_amenities"],
            "price_tier_avg_bedrooms": ["avg_bedrooms"],
            "price_tier_avg_bathrooms": ["avg_bathrooms"],
        },
        dimension=F.col("listing_tier"),
    )


#: Every report with the curated tables it reads.
REPORTS = {
    "market_report": (market_report, ["listings", "calendar"]),
    "host_report": (host_report, ["listings"]),
    "revenue_report": (revenue_report, ["listings"]),
    "same_price_report": (same_price_report, ["listings"]),
    "tier_report": (tier_report, ["listings"]),
}


def all_reports(spark: SparkSession, raw_listings: DataFrame, raw_calendar: DataFrame, location: str) -> DataFrame:
    """Curate both tables into `location`, build every report from what was stored, and return all their rows.

    `location` then holds `curated/listings`, `curated/calendar` and one table
    per report under `reports`; earlier output there is replaced.
    """
    curated = f"{location}/curated"
    extract(spark, raw_listings, raw_calendar, f"{curated}/listings", f"{curated}/calendar")
    listings, calendar = read_curated_listings(spark, f"{curated}/listings"), read_curated_calendar(spark, f"{curated}/calendar")
    inputs, rows = {"listings": listings, "calendar": calendar}, []
    for name, (build, reads) in REPORTS.items():
        write_parquet(build(*[inputs[table] for table in reads]), f"{location}/reports/{name}")
        stored = spark.read.parquet(f"{location}/reports/{name}")
        rows.append(stored.select(F.lit(name).alias("report"), *CHART_COLUMNS))
    return reduce(DataFrame.unionByName, rows)


def run_all_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = tables.listing_snapshots(spark, base_dir), tables.calendar_days(spark, base_dir)
    return all_reports(spark, *raw, output_path(spark, "report_run"))


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a chart table (replacing earlier output) and return it as read back."""
    path = output_path(spark, f"reports/{name}")
    write_parquet(df, path)
    return spark.read.parquet(path)


def run_market_report(spark: SparkSession, base_dir: str) -> DataFrame:
    df = market_report(curated_listings_from(spark, base_dir), curated_calendar_from(spark, base_dir))
    return _written(spark, df, "market_report")


def run_host_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return host_report(curated_listings_from(spark, base_dir))


def run_revenue_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_report(curated_listings_from(spark, base_dir))


def run_same_price_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return same_price_report(curated_listings_from(spark, base_dir))


def run_tier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return tier_report(curated_listings_from(spark, base_dir))


# Reference SQL (DuckDB) --------------------------------------------------------------------


def long_form_sql(wide_sql: str, charts: dict[str, list[str]], dimension: str = "NULL", max_over: str | None = None) -> str:
    """UNION ALL of one SELECT per metric; NULL values are kept.

    `max_over` is the PARTITION BY list of the metric's maximum ("" for all
    rows), or None for a NULL `metric_max`.
    """
    parts = []
    for chart, metrics in charts.items():
        for m in metrics:
            mx = "CAST(NULL AS DOUBLE)" if max_over is None else f"CAST(max({m}) OVER ({max_over}) AS DOUBLE)"
            parts.append(
                f"SELECT '{chart}' AS chart, city, CAST({dimension} AS VARCHAR) AS dimension, '{m}' AS metric, "
                f"CAST({m} AS DOUBLE) AS value, {mx} AS metric_max FROM ({wide_sql}) w"
            )
    return "\nUNION ALL\n".join(parts)


MARKET_REPORT_SQL = "\nUNION ALL\n".join(
    [
        long_form_sql(MARKET_SIZE_SQL, {"host_count": ["number_of_hosts_per_city"]}),
        long_form_sql(MARKET_SIZE_SQL, {"listing_count": ["number_of_listings_per_city"]}),
        long_form_sql(
            MONTHLY_BOOKINGS_SQL, {"booking_by_month": ["avg_booking_per_listing"]}, "strftime(booking_month, '%Y-%m-%d')"
        ),
    ]
)

HOST_REPORT_SQL = long_form_sql(
    HOST_SCORECARD_SQL,
    {
        "host_rates": ["avg_host_acceptance_rate", "avg_host_response_rate"],
        "host_response_time": ["avg_host_response_time"],
        "listing_reviews": [f"avg_{c}" for c in markets.REVIEW_SCORES],
    },
)

REVENUE_REPORT_SQL = long_form_sql(
    REVENUE_SUMMARY_SQL,
    {
        "total_revenue": ["total_actual_revenue", "total_potential_revenue"],
        "per_property_revenue": ["median_actual_revenue", "median_potential_revenue"],
    },
    max_over="",
)

SAME_PRICE_REPORT_SQL = long_form_sql(
    BAND_PROFILE_SQL,
    {
        "accommodates": ["mean_accommodates", "median_accommodates"],
        "bed_bath": ["mean_bathrooms", "median_bathrooms", "mean_bedrooms", "median_bedrooms"],
        "amenities": ["mean_amenities", "median_amenities"],
    },
    "CASE WHEN bin = 0 THEN '0-1' ELSE CAST(CAST(pow(10, bin - 1) AS BIGINT) AS VARCHAR) || '-' || "
    "CAST(CAST(pow(10, bin) AS BIGINT) AS VARCHAR) END",
    max_over="PARTITION BY bin",
)

TIER_REPORT_SQL = long_form_sql(
    f"""SELECT city, listing_tier, avg(price) AS listing_tier_avg_price, avg(amenities_count) AS avg_amenities,
               avg(bedrooms) AS avg_bedrooms, avg(bathrooms) AS avg_bathrooms
        FROM ({TIERED_SQL}) t GROUP BY city, listing_tier""",
    {
        "listing_tier_comparison": ["listing_tier_avg_price"],
        "price_tier_avg_amenities": ["avg_amenities"],
        "price_tier_avg_bedrooms": ["avg_bedrooms"],
        "price_tier_avg_bathrooms": ["avg_bathrooms"],
    },
    "listing_tier",
)

ALL_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, * FROM ({sql}) r"
    for name, sql in {
        "market_report": MARKET_REPORT_SQL,
        "host_report": HOST_REPORT_SQL,
        "revenue_report": REVENUE_REPORT_SQL,
        "same_price_report": SAME_PRICE_REPORT_SQL,
        "tier_report": TIER_REPORT_SQL,
    }.items()
)

CITY_SCORECARD_SQL = f"""
WITH s AS ({MARKET_SIZE_SQL}), r AS ({REVENUE_SUMMARY_SQL}), h AS ({HOST_SCORECARD_SQL}), g AS ({GUEST_PRICE_MEAN_SQL}),
cities AS (SELECT city FROM s UNION SELECT city FROM r UNION SELECT city FROM h UNION SELECT city FROM g)
SELECT c.city, s.number_of_listings_per_city AS listings, s.number_of_hosts_per_city AS hosts, r.median_price,
       r.median_actual_revenue, h.avg_review_scores_rating, h.avg_host_response_time, g.mean_price_per_guest
FROM cities c LEFT JOIN s ON s.city = c.city LEFT JOIN r ON r.city = c.city LEFT JOIN h ON h.city = c.city
LEFT JOIN g ON g.city = c.city WHERE c.city IS NOT NULL
"""
