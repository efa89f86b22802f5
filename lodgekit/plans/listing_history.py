"""What all snapshots of a listing say together: its versions over time, its stated revenue, and why reports miss it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.functions import parsing as P
from lodgekit.functions.naming import listing_city
from lodgekit.operators.dedup import latest_per_key
from lodgekit.plans.current import LISTING_CURRENT_MERGE_SQL
from lodgekit.plans.curate import LISTING_CITY_SQL, TYPED_NAMES, is_complete, strict_price_sql, typed_listing_sql, typed_listings_sql, usable_sql, usd_rate_sql
from lodgekit.session import output_path
from lodgekit.sources import tables
from lodgekit.sources.sinks import write_parquet

TRACKED = ["host_id", "host_is_superhost", "room_type", "minimum_nights", "instant_bookable"]
PLAIN_NUMBER = "^-?[0-9]+([.][0-9]+)?(?![^0]|0)"
TOLERANCE = 0.02


def listing_versions(raw: DataFrame) -> DataFrame:
    """One row per listing and stretch of snapshots with the same host, room type and booking terms.

    A version is valid from its first snapshot until the next version begins.
    Snapshots count by their own date, so a late file changes the history
    where it belongs.
    """
    rows = raw.select("id", P.to_date("last_scraped").alias("last_scraped"), "file_name", *TRACKED)
    daily = latest_per_key(rows, ["id", "last_scraped"], ["file_name", *TRACKED])
    over_time = Window.partitionBy("id").orderBy("last_scraped")
    terms = F.struct(*TRACKED)
    changed = ~terms.eqNullSafe(F.lag(terms).over(over_time))
    numbered = daily.withColumn("changed", changed).withColumn("version", F.sum(F.col("changed").cast("int")).over(over_time).cast("int"))
    versions = numbered.groupBy("id", "version").agg(
        *[F.max(c).alias(c) for c in TRACKED], F.min("last_scraped").alias("valid_from"), F.count("*").alias("snapshots")
    )
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    dated = versions.withColumn("valid_to", until)
    return dated.select("id", "version", *TRACKED, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "snapshots")


def _plain_number(c: str) -> Column:
    return F.when(F.col(c).rlike(PLAIN_NUMBER), F.col(c).try_cast("double"))


def revenue_estimate_check(raw: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """Stated yearly revenue of each listing's newest snapshot against its price times its occupancy.

    The two disagree if they differ by more than 2% of price times occupancy.
    That is judged in local currency, so cities without a known rate are
    checked too.
    """
    texts = ["price", "estimated_occupancy_l365d", "estimated_revenue_l365d"]
    rows = raw.select("id", P.to_date("last_scraped").alias("last_scraped"), "file_name", *texts)
    newest = latest_per_key(rows, ["id"], ["last_scraped", "file_name", *texts]).select(
        "id",
        listing_city("file_name").alias("city"),
        P.parse_price("price").alias("price"),
        _plain_number("estimated_occupancy_l365d").alias("occupancy"),
        _plain_number("estimated_revenue_l365d").alias("stated"),
    )
    computed = F.col("price") * F.col("occupancy")
    return newest.select(
        "id",
        "city",
        P.to_usd("price", "city", rates).alias("price_usd"),
        "occupancy",
        P.to_usd("stated", "city", rates).alias("stated_revenue_usd"),
        P.to_usd(computed, "city", rates).alias("computed_revenue_usd"),
        (F.abs(F.col("stated") - computed) > F.abs(computed) * TOLERANCE + 1e-9).alias("disagrees"),
    )


def curation_coverage(raw: DataFrame) -> DataFrame:
    """Per city and required column: listings, those that curation leaves out, and those that never fill the column.

    One aggregate per listing notes which columns any of its rows fills and
    whether any row is complete; a second one counts listings per city.
    """
    typed = raw.selectExpr(*typed_listing_sql(), "`file_name`", "`price` AS `price_text`")
    filled = {c: is_complete(typed, [c]) for c in TYPED_NAMES}
    listings = typed.groupBy("id").agg(
        F.max_by("file_name", F.struct("last_scraped", "file_name", "price_text")).alias("file_name"),
        (~F.bool_or(is_complete(typed))).alias("left_out"),
        *[(~F.bool_or(test)).alias(f"never_{c}") for c, test in filled.items()],
    )
    cities = listings.groupBy(listing_city("file_name").alias("city")).agg(
        F.count("*").alias("listings"),
        F.count_if("left_out").alias("left_out_listings"),
        *[F.count_if(F.col("left_out") & F.col(f"never_{c}")).alias(c) for c in TYPED_NAMES],
    )
    long = cities.unpivot(["city", "listings", "left_out_listings"], TYPED_NAMES, "column_name", "never_filled_listings")
    share = F.col("left_out_listings") / F.col("listings")
    return long.select("city", "column_name", "listings", "left_out_listings", "never_filled_listings", share.alias("left_out_share"))


def write_listing_versions(raw: DataFrame, path: str) -> DataFrame:
    """Write the version table to `path`, replacing earlier output, and return it as read back."""
    write_parquet(listing_versions(raw), path)
    return raw.sparkSession.read.parquet(path)


def run_listing_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_listing_versions(tables.listing_snapshots(spark, base_dir), output_path(spark, "listing_versions"))


def run_revenue_estimate_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_estimate_check(tables.listing_snapshots(spark, base_dir))


def run_curation_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return curation_coverage(tables.listing_snapshots(spark, base_dir))


# Reference SQL (DuckDB) --------------------------------------------------------------------

_TRACKED = ", ".join(TRACKED)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER t" for c in TRACKED)

LISTING_VERSIONS_SQL = f"""
WITH d AS (
  SELECT * FROM (
    SELECT id, CAST(last_scraped AS DATE) AS day, {_TRACKED},
           row_number() OVER (PARTITION BY id, last_scraped ORDER BY file_name DESC NULLS LAST,
                              {", ".join(f"{c} DESC NULLS LAST" for c in TRACKED)}) AS rn
    FROM listing_snapshots) r WHERE rn = 1),
c AS (SELECT *, row_number() OVER t = 1 OR {_CHANGED} AS changed FROM d WINDOW t AS (PARTITION BY id ORDER BY day)),
v AS (SELECT *, CAST(sum(CAST(changed AS INTEGER)) OVER (PARTITION BY id ORDER BY day) AS INTEGER) AS version FROM c),
g AS (SELECT id, version, {_TRACKED}, min(day) AS valid_from, count(*) AS snapshots FROM v GROUP BY ALL)
SELECT id, version, {_TRACKED}, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version) IS NULL AS is_current, snapshots
FROM g
"""


def _plain_number_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({c} AS DOUBLE) END"


REVENUE_ESTIMATE_CHECK_SQL = f"""
SELECT id, city, price * rate AS price_usd, occupancy, stated * rate AS stated_revenue_usd,
       price * occupancy * rate AS computed_revenue_usd,
       abs(stated - price * occupancy) > 0.02 * abs(price * occupancy) + 1e-9 AS disagrees
FROM (
  SELECT id, {LISTING_CITY_SQL} AS city, {usd_rate_sql(f"({LISTING_CITY_SQL})")} AS rate, {strict_price_sql("price")} AS price,
         {_plain_number_sql("estimated_occupancy_l365d")} AS occupancy, {_plain_number_sql("estimated_revenue_l365d")} AS stated,
         row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS LAST, file_name DESC NULLS LAST, price DESC NULLS LAST,
           estimated_occupancy_l365d DESC NULLS LAST, estimated_revenue_l365d DESC NULLS LAST) AS rn
  FROM listing_snapshots) r
WHERE rn = 1
"""

CURATION_COVERAGE_SQL = f"""
WITH t AS ({typed_listings_sql()}),
i AS (SELECT id, NOT bool_or({" AND ".join(usable_sql(c) for c in TYPED_NAMES)}) AS left_out,
             {", ".join(f"NOT bool_or({usable_sql(c)}) AS never_{c}" for c in TYPED_NAMES)}
      FROM t GROUP BY id),
j AS (SELECT i.*, c.city FROM i JOIN ({LISTING_CURRENT_MERGE_SQL}) c ON c.id = i.id)
""" + "\nUNION ALL\n".join(
    f"SELECT city, '{c}' AS column_name, count(*) AS listings, count(*) FILTER (WHERE left_out) AS left_out_listings, "
    f"count(*) FILTER (WHERE left_out AND never_{c}) AS never_filled_listings, "
    "count(*) FILTER (WHERE left_out) / count(*) AS left_out_share FROM j GROUP BY city"
    for c in TYPED_NAMES
)
