"""Price questions: bands, tiers, price per guest, outliers, price index.

Tier thresholds are sketched quantiles (`percentile_approx`, one sketch per
city for both thresholds) and attached to listings with a join on city; the
threshold table has one row per city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.functions import parsing as P
from lodgekit.functions.bands import band_label, band_lower, band_upper, listing_tier, price_band
from lodgekit.functions.constants import GUEST_PRICE_QUANTILES, SKETCH_ACCURACY, TIER_QUANTILES
from lodgekit.functions.naming import date_from_file_name, listing_city
from lodgekit.operators.dedup import latest_per_key
from lodgekit.operators.joins import join_on
from lodgekit.operators.ordering import positioned
from lodgekit.operators.quantiles import approx_quantiles, group_quantiles, group_summary
from lodgekit.operators.ranking import percent_rank_within
from lodgekit.plans.curate import (
    CURATED_COLUMNS,
    CURATED_LISTINGS_SQL,
    LISTING_CITY_SQL,
    curated_listings_from,
    strict_price_sql,
    usd_rate_sql,
)
from lodgekit.sources import tables

# Bands ------------------------------------------------------------------------------


def with_band(listings: DataFrame) -> DataFrame:
    """Listings with a price, with their price band `bin`."""
    return listings.where(F.col("price").isNotNull()).withColumn("bin", price_band("price"))


def listings_in_band(listings: DataFrame, band: int | None = None) -> DataFrame:
    """Priced curated listings with their band and what the band profile compares; one band, or all."""
    banded = with_band(listings).select(
        "bin", "id", "city", "price", "accommodates", "bedrooms", "bathrooms", "amenities_count"
    )
    return banded if band is None else banded.where(F.col("bin") == band)


def band_profile(listings: DataFrame) -> DataFrame:
    """Per price band and city: mean and exact median capacity, bathrooms, bedrooms, amenities."""
    banded = with_band(listings)
    summary = group_summary(
        banded,
        ["bin", "city"],
        [
            F.avg("accommodates").alias("mean_accommodates"),
            F.avg("bathrooms").alias("mean_bathrooms"),
            F.avg("bedrooms").alias("mean_bedrooms"),
            F.avg("amenities_count").alias("mean_amenities"),
        ],
        {
            "median_accommodates": "accommodates",
            "median_bathrooms": "bathrooms",
            "median_bedrooms": "bedrooms",
            "median_amenities": "amenities_count",
        },
    )
    return summary.select(
        "bin",
        "city",
        "mean_accommodates",
        "median_accommodates",
        "mean_bathrooms",
        "median_bathrooms",
        "mean_bedrooms",
        "median_bedrooms",
        "mean_amenities",
        "median_amenities",
    )


def distinct_bands(listings: DataFrame) -> DataFrame:
    """The bands that occur, with bounds and labels (`0-1`, `1-10`, ...)."""
    bins = with_band(listings).select("bin").distinct()
    return bins.select(
        "bin",
        band_lower("bin").alias("lower_bound"),
        band_upper("bin").alias("upper_bound"),
        band_label("bin").alias("label"),
    )


# Tiers ------------------------------------------------------------------------------


def price_quartiles(
    listings: DataFrame, quantiles=TIER_QUANTILES, accuracy: int = SKETCH_ACCURACY, exact: bool = False
) -> DataFrame:
    """Observed prices near the 25th and 75th percentile per city, from one sketch.

    With `exact`, the prices at positions ceil(q·n) exactly (percentile_disc).
    """
    lo, hi = quantiles
    if exact:
        spec = {"price_25": (lo, "disc"), "price_75": (hi, "disc")}
        return group_quantiles(listings, ["city"], "price", spec, accuracy).drop("n")
    return approx_quantiles(listings, ["city"], "price", {"price_25": lo, "price_75": hi}, accuracy)


def with_tier(listings: DataFrame) -> DataFrame:
    """Adds `listing_tier`; every listing keeps its row (left join on city)."""
    q = price_quartiles(listings)
    joined = join_on(listings, q, ["city"], "left")
    return joined.withColumn("listing_tier", listing_tier("price", "price_25", "price_75"))


def attach_quartiles(listings: DataFrame) -> DataFrame:
    """Curated listings with their city's price_25 and price_75 and their tier; one row per listing."""
    return with_tier(listings).select(*listings.columns, "price_25", "price_75", "listing_tier")


def tier_summary(listings: DataFrame) -> DataFrame:
    """All per-tier measures in one aggregate: price, amenities, bedrooms, bathrooms."""
    return with_tier(listings).groupBy("city", "listing_tier").agg(
        F.avg("price").alias("listing_tier_avg_price"),
        F.avg("amenities_count").alias("avg_amenities"),
        F.avg("bedrooms").alias("avg_bedrooms"),
        F.avg("bathrooms").alias("avg_bathrooms"),
        F.count("*").alias("listings"),
    )


def tier_price(listings: DataFrame) -> DataFrame:
    """Mean USD price per city and tier, numbered cheapest first."""
    t = tier_summary(listings).select("city", "listing_tier", "listing_tier_avg_price")
    return positioned(t, ["listing_tier_avg_price", "city", "listing_tier"])


def tier_features(listings: DataFrame) -> DataFrame:
    """Mean amenities, bedrooms and bathrooms per city and tier."""
    return tier_summary(listings).select("city", "listing_tier", "avg_amenities", "avg_bedrooms", "avg_bathrooms")


# Price per guest --------------------------------------------------------------------


def guest_prices(raw: DataFrame) -> DataFrame:
    """Every snapshot row with city, loose local price, integer guests and price per guest.

    Rows lacking any of them, or with zero guests, are dropped.
    """
    rows = raw.select(
        F.col("id"),
        F.col("file_name"),
        listing_city("file_name").alias("city"),
        P.parse_price_loose("price").alias("price"),
        P.to_int("accommodates").alias("accommodates"),
    ).withColumn("price_per_guest", F.try_divide(F.col("price"), F.col("accommodates")))
    return rows.where(
        F.col("city").isNotNull()
        & F.col("price").isNotNull()
        & F.col("accommodates").isNotNull()
        & F.col("price_per_guest").isNotNull()
    )


def guest_price_mean(raw: DataFrame) -> DataFrame:
    """Mean local price per guest per city, over every snapshot row."""
    return guest_prices(raw).groupBy("city").agg(F.avg("price_per_guest").alias("mean_price_per_guest"))


def guest_price_percentiles(raw: DataFrame, quantiles=GUEST_PRICE_QUANTILES) -> DataFrame:
    """Sketched 25th and 90th percentile of local price per guest per city."""
    lo, hi = quantiles
    return approx_quantiles(guest_prices(raw), ["city"], "price_per_guest", {"p25": lo, "p90": hi})


def guest_price_rank(raw: DataFrame) -> DataFrame:
    """Percent rank of each row's price per guest within its city (ties share a rank)."""
    # The rows are a projection of one scan, cheaper to read again than to keep.
    rows = guest_prices(raw).select("city", "id", "file_name", "price_per_guest")
    return percent_rank_within(rows, ["city"], "price_per_guest").select(
        "city", "id", "file_name", "price_per_guest", "percent_rank"
    )


# Other price views ------------------------------------------------------------------


def price_outliers(listings: DataFrame, q: float = 0.99) -> DataFrame:
    """Listings priced above their city's exact 99th percentile (the value at rank ceil(q·n))."""
    priced = listings.where(F.col("price").isNotNull())
    p99 = group_quantiles(priced, ["city"], "price", {"p99": (q, "disc")}).drop("n")
    joined = join_on(priced.select("id", "city", "price"), p99, ["city"], "inner")
    return joined.where(F.col("price") > F.col("p99")).select(
        "id", "city", "price", "p99", F.try_divide(F.col("price"), F.nullif(F.col("p99"), F.lit(0.0))).alias("ratio")
    )


def listing_preview(listings: DataFrame, n: int = 20) -> DataFrame:
    """The `n` listings with the smallest ids (a distributed top-n)."""
    return listings.select("id", "city", "price", "last_scraped").orderBy("id").limit(n)


def price_parse_audit(raw: DataFrame) -> DataFrame:
    """Rows per city and price form: missing, strict, loose or unparseable."""
    return raw.groupBy(listing_city("file_name").alias("city"), P.price_form("price").alias("price_form")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def city_price_index(raw: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """Exact median USD price per city and snapshot month (one row per listing and month)."""
    rows = raw.select(
        F.col("id"),
        F.col("file_name"),
        P.to_date("last_scraped").alias("last_scraped"),
        listing_city("file_name").alias("city"),
        F.trunc(date_from_file_name("file_name", "listings"), "month").alias("snapshot_month"),
        P.parse_price("price").alias("price"),
    ).where(F.col("city").isNotNull() & F.col("price").isNotNull() & F.col("snapshot_month").isNotNull())
    latest = latest_per_key(rows, ["id", "snapshot_month"], ["last_scraped", "file_name", "price"])
    usd = latest.withColumn("price_usd", P.to_usd("price", "city", rates)).where(F.col("price_usd").isNotNull())
    return group_summary(
        usd, ["city", "snapshot_month"], [F.count("*").alias("listings")], {"median_price_usd": "price_usd"}
    )


# Jobs -------------------------------------------------------------------------------


def run_band_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return band_profile(curated_listings_from(spark, base_dir))


def run_listings_in_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings_in_band(curated_listings_from(spark, base_dir))


def run_distinct_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_bands(curated_listings_from(spark, base_dir))


def run_price_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_quartiles(curated_listings_from(spark, base_dir))


def run_attach_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return attach_quartiles(curated_listings_from(spark, base_dir))


def run_tier_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return tier_price(curated_listings_from(spark, base_dir))


def run_tier_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return tier_features(curated_listings_from(spark, base_dir))


def run_guest_price_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return guest_price_mean(tables.listing_snapshots(spark, base_dir))


def run_guest_price_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return guest_price_percentiles(tables.listing_snapshots(spark, base_dir))


def run_guest_price_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return guest_price_rank(tables.listing_snapshots(spark, base_dir))


def run_price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_outliers(curated_listings_from(spark, base_dir))


def run_listing_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing_preview(curated_listings_from(spark, base_dir))


def run_price_parse_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_parse_audit(tables.listing_snapshots(spark, base_dir))


def run_city_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_price_index(tables.listing_snapshots(spark, base_dir))


# Reference SQL (DuckDB) --------------------------------------------------------------------

# Price band of a USD price.
BAND_SQL = "CASE WHEN price < 1 THEN 0 ELSE CAST(floor(log10(price)) AS INTEGER) + 1 END"


def _median_cols(cols: dict[str, str]) -> str:
    return ", ".join(f"median({src}) AS {name}" for name, src in cols.items())


BAND_PROFILE_SQL = f"""
SELECT bin, city,
       avg(accommodates) AS mean_accommodates, median(accommodates) AS median_accommodates,
       avg(bathrooms) AS mean_bathrooms, median(bathrooms) AS median_bathrooms,
       avg(bedrooms) AS mean_bedrooms, median(bedrooms) AS median_bedrooms,
       avg(amenities_count) AS mean_amenities, median(CAST(amenities_count AS DOUBLE)) AS median_amenities
FROM (SELECT *, {BAND_SQL} AS bin FROM ({CURATED_LISTINGS_SQL}) c WHERE price IS NOT NULL) b
GROUP BY bin, city
"""

DISTINCT_BANDS_SQL = f"""
SELECT bin, CAST(CASE WHEN bin = 0 THEN 0 ELSE pow(10, bin - 1) END AS BIGINT) AS lower_bound,
       CAST(pow(10, bin) AS BIGINT) AS upper_bound,
       CAST(CASE WHEN bin = 0 THEN 0 ELSE CAST(pow(10, bin - 1) AS BIGINT) END AS VARCHAR) || '-'
         || CAST(CAST(pow(10, bin) AS BIGINT) AS VARCHAR) AS label
FROM (SELECT DISTINCT {BAND_SQL} AS bin FROM ({CURATED_LISTINGS_SQL}) c WHERE price IS NOT NULL) b
"""


def rank_quantile_sql(source: str, group: str, value: str, quantiles: dict[str, float]) -> str:
    """Per group, the value at 1-based position max(1, ceil(q * n)) of its ascending non-NULL values."""
    picks = ", ".join(
        f"max(CASE WHEN _pos = greatest(1, CAST(ceil({q} * _n) AS BIGINT)) THEN {value} END) AS {name}"
        for name, q in quantiles.items()
    )
    return f"""
SELECT {group}, {picks} FROM (
  SELECT {group}, {value}, row_number() OVER (PARTITION BY {group} ORDER BY {value}) AS _pos,
         count(*) OVER (PARTITION BY {group}) AS _n
  FROM ({source}) s WHERE {value} IS NOT NULL
) r GROUP BY {group}
"""


PRICE_QUARTILES_SQL = rank_quantile_sql(CURATED_LISTINGS_SQL, "city", "price", {"price_25": 0.25, "price_75": 0.75})

TIERED_SQL = f"""
SELECT c.*, CASE WHEN c.price <= q.price_25 THEN 'budget' WHEN c.price >= q.price_75 THEN 'luxury' ELSE 'mid' END
         AS listing_tier
FROM ({CURATED_LISTINGS_SQL}) c LEFT JOIN ({PRICE_QUARTILES_SQL}) q ON c.city IS NOT DISTINCT FROM q.city
"""

TIER_PRICE_SQL = f"""
SELECT city, listing_tier, avg(price) AS listing_tier_avg_price,
       CAST(row_number() OVER (ORDER BY avg(price) ASC NULLS FIRST, city ASC NULLS FIRST, listing_tier ASC NULLS FIRST)
            AS INTEGER) AS position
FROM ({TIERED_SQL}) t GROUP BY city, listing_tier
"""

TIER_FEATURES_SQL = f"""
SELECT city, listing_tier, avg(amenities_count) AS avg_amenities, avg(bedrooms) AS avg_bedrooms,
       avg(bathrooms) AS avg_bathrooms
FROM ({TIERED_SQL}) t GROUP BY city, listing_tier
"""

# Every snapshot row with city, loose price, integer guests and price per guest.
GUEST_PRICES_SQL = f"""
SELECT * FROM (
  SELECT id, file_name, city, price, accommodates,
         CASE WHEN accommodates <> 0 THEN price / accommodates END AS price_per_guest
  FROM (SELECT id, file_name, {LISTING_CITY_SQL} AS city,
               TRY_CAST(trim(regexp_replace(price, '[$,|]', '', 'g')) AS DOUBLE) AS price,
               CASE WHEN regexp_full_match(trim(accommodates), '[+-]?[0-9]+') THEN TRY_CAST(accommodates AS INTEGER) END
                 AS accommodates
        FROM listing_snapshots) r
) g WHERE city IS NOT NULL AND price IS NOT NULL AND accommodates IS NOT NULL AND price_per_guest IS NOT NULL
"""

GUEST_PRICE_MEAN_SQL = f"SELECT city, avg(price_per_guest) AS mean_price_per_guest FROM ({GUEST_PRICES_SQL}) g GROUP BY city"

GUEST_PRICE_PERCENTILES_SQL = rank_quantile_sql(GUEST_PRICES_SQL, "city", "price_per_guest", {"p25": 0.25, "p90": 0.9})

GUEST_PRICE_RANK_SQL = f"""
SELECT city, id, file_name, price_per_guest,
       CASE WHEN count(*) OVER (PARTITION BY city) = 1 THEN 0.0
            ELSE percent_rank() OVER (PARTITION BY city ORDER BY price_per_guest) END AS percent_rank
FROM ({GUEST_PRICES_SQL}) g
"""

PRICE_OUTLIERS_SQL = f"""
SELECT c.id, c.city, c.price, q.p99, CASE WHEN q.p99 <> 0 THEN c.price / q.p99 END AS ratio
FROM ({CURATED_LISTINGS_SQL}) c
JOIN ({rank_quantile_sql(CURATED_LISTINGS_SQL, "city", "price", {"p99": 0.99})}) q ON c.city IS NOT DISTINCT FROM q.city
WHERE c.price > q.p99
"""

LISTING_PREVIEW_SQL = f"SELECT id, city, price, last_scraped FROM ({CURATED_LISTINGS_SQL}) c ORDER BY id LIMIT 20"

PRICE_PARSE_AUDIT_SQL = f"""
SELECT {LISTING_CITY_SQL} AS city,
       CASE WHEN price IS NULL THEN 'missing'
            WHEN {strict_price_sql('price')} IS NOT NULL THEN 'strict'
            WHEN TRY_CAST(trim(regexp_replace(price, '[$,|]', '', 'g')) AS DOUBLE) IS NOT NULL THEN 'loose'
            ELSE 'unparseable' END AS price_form,
       count(*) AS rows
FROM listing_snapshots GROUP BY ALL
"""

CITY_PRICE_INDEX_SQL = f"""
SELECT city, snapshot_month, count(*) AS listings, median(price_usd) AS median_price_usd FROM (
  SELECT *, price * {usd_rate_sql('city')} AS price_usd,
         row_number() OVER (PARTITION BY id, snapshot_month ORDER BY last_scraped DESC NULLS LAST,
                            file_name DESC NULLS LAST, price DESC NULLS LAST) AS _rn
  FROM (SELECT id, file_name, TRY_CAST(last_scraped AS DATE) AS last_scraped, {LISTING_CITY_SQL} AS city,
               CAST(date_trunc('month', TRY_CAST(substr(file_name, 1, 10) AS DATE)) AS DATE) AS snapshot_month,
               {strict_price_sql('price')} AS price
        FROM listing_snapshots) r
  WHERE city IS NOT NULL AND price IS NOT NULL AND snapshot_month IS NOT NULL
) x WHERE _rn = 1 AND price_usd IS NOT NULL GROUP BY city, snapshot_month
"""

ATTACH_QUARTILES_SQL = f"""
SELECT {", ".join("c." + col for col in CURATED_COLUMNS)}, q.price_25, q.price_75, c.listing_tier
FROM ({TIERED_SQL}) c LEFT JOIN ({PRICE_QUARTILES_SQL}) q ON c.city IS NOT DISTINCT FROM q.city
"""

LISTINGS_IN_BAND_SQL = f"""
SELECT {BAND_SQL} AS bin, id, city, price, accommodates, bedrooms, bathrooms, amenities_count
FROM ({CURATED_LISTINGS_SQL}) c WHERE price IS NOT NULL
"""
