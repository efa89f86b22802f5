"""Guest reviews: landing, CSV export, volumes, reviewers, text, reconciliation.

Review files may be read twice, so a review id can occur more than once; all
copies of an id are the same review. Counting queries dedupe by id first
(one shuffle on the id) or count distinct ids directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.functions import parsing as P
from lodgekit.functions.naming import listing_city, review_city
from lodgekit.functions.text import has_cjk_or_thai
from lodgekit.operators.graph import bipartite_components
from lodgekit.plans.curate import LISTING_CITY_SQL, REVIEW_CITY_SQL
from lodgekit.operators.dedup import latest_snapshot
from lodgekit.session import output_path
from lodgekit.sources import tables
from lodgekit.sources.csv import csv_scan
from lodgekit.sources.sinks import write_csv, write_parquet

REVIEW_COLUMNS = ["listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments"]
REVIEW_SCHEMA = "listing_id bigint, id bigint, date date, reviewer_id bigint, reviewer_name string, comments string"


def tagged_reviews(raw: DataFrame) -> DataFrame:
    """Review rows with `city` from the file name; text untouched, repeats kept."""
    return raw.select(*REVIEW_COLUMNS, review_city("file_name").alias("city"))


def distinct_reviews(raw: DataFrame) -> DataFrame:
    """One row per review id (copies of an id are identical)."""
    return tagged_reviews(raw).dropDuplicates(["id"])


# Landing and export -------------------------------------------------------------------


def land_reviews(raw: DataFrame, path: str) -> None:
    """Write all review rows as Parquet partitioned by city (overwrite)."""
    write_parquet(tagged_reviews(raw), path, partition_by="city")


def read_landed_reviews(spark: SparkSession, path: str) -> DataFrame:
    """The landed review table; `city` comes from the folder names."""
    return spark.read.schema(f"{REVIEW_SCHEMA}, city string").parquet(path)


def export_reviews_csv(raw: DataFrame, path: str) -> None:
    """Write all review rows as header CSV, one folder per city (overwrite)."""
    write_csv(tagged_reviews(raw), path, partition_by="city")


def read_exported_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back in the same dialect; `city` comes from the folder names."""
    return csv_scan(spark, path, schema=f"{REVIEW_SCHEMA}, city string").select(*REVIEW_COLUMNS, "city")


# Volumes and reviewers ----------------------------------------------------------------


def review_monthly_volume(raw: DataFrame) -> DataFrame:
    """Distinct reviews, reviewers and listings per city and month."""
    r = tagged_reviews(raw)
    return r.groupBy("city", F.trunc("date", "month").alias("month")).agg(
        F.count_distinct("id").alias("reviews"),
        F.count_distinct("reviewer_id").alias("reviewers"),
        F.count_distinct("listing_id").alias("listings"),
    )


def reviewer_activity(raw: DataFrame) -> DataFrame:
    """Per reviewer: distinct reviews, listings and cities, first and last review date."""
    r = tagged_reviews(raw)
    return r.groupBy("reviewer_id").agg(
        F.count_distinct("id").alias("reviews"),
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct("city").alias("cities"),
        F.min("date").alias("first_review"),
        F.max("date").alias("last_review"),
    )


def frequent_reviewers(raw: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Reviewers holding at least `min_share` of all distinct reviews, with their counts.

    Counts are exact: a map-side-combined count per reviewer after deduping
    ids. The number of distinct reviews is one scalar (an aggregate of
    counts), which enters the filter as a literal.
    """
    reviews = tagged_reviews(raw).select("id", "reviewer_id").dropDuplicates(["id"])
    per_reviewer = reviews.groupBy("reviewer_id").agg(F.count("*").alias("est_reviews"))
    total = per_reviewer.agg(F.sum("est_reviews")).first()[0] or 0
    return per_reviewer.where(F.col("est_reviews") >= F.lit(min_share * total))


def review_text_stats(raw: DataFrame) -> DataFrame:
    """Per city: reviews, empty reviews, mean length in code points, share in CJK or Thai script."""
    r = distinct_reviews(raw).withColumn("_text", F.regexp_replace("comments", r"^\s+|\s+$", ""))
    non_empty = F.coalesce(F.length("_text"), F.lit(0)) > 0
    return r.groupBy("city").agg(
        F.count("*").alias("reviews"),
        F.count_if(~non_empty).alias("empty_reviews"),
        F.avg(F.when(non_empty, F.length("_text"))).alias("mean_chars"),
        F.avg(F.when(non_empty, has_cjk_or_thai("_text").cast("double"))).alias("cjk_or_thai_share"),
    )


# Reviews against listings ---------------------------------------------------------------


def _newest_listing_rows(raw_listings: DataFrame, then: list[str]) -> DataFrame:
    rows = raw_listings.select("id", P.to_date("last_scraped").alias("last_scraped"), "file_name", *then)
    return latest_snapshot(rows, then)


def review_days(raw_reviews: DataFrame) -> DataFrame:
    """(listing_id, date, reviews): distinct review ids per listing and day.

    Collapsing to days first means a listing holding a tenth of all reviews
    reaches the later join as a few thousand rows, not millions.
    """
    return (
        raw_reviews.select("listing_id", "id", "date")
        .dropDuplicates(["id"])
        .groupBy("listing_id", "date")
        .agg(F.count("*").alias("reviews"))
    )


def review_count_reconciliation(raw_listings: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Stated review count of each listing's newest row against reviews on file up to that date."""
    newest = _newest_listing_rows(raw_listings, ["number_of_reviews"]).select(
        "id", "last_scraped", P.to_long("number_of_reviews").alias("stated_reviews")
    )
    days = review_days(raw_reviews)
    joined = newest.join(days, (days["listing_id"] == newest["id"]) & (days["date"] <= newest["last_scraped"]), "left")
    counted = joined.groupBy("id", "last_scraped", "stated_reviews").agg(
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("counted_reviews")
    )
    return counted.select(
        "id", "last_scraped", "stated_reviews", "counted_reviews", (F.col("stated_reviews") - F.col("counted_reviews")).alias("difference")
    )


def review_recency_activity(raw_listings: DataFrame, raw_reviews: DataFrame, days: int = 365) -> DataFrame:
    """Share of current listings per city with a review in the `days` days up to their newest snapshot."""
    newest = (
        _newest_listing_rows(raw_listings, [])
        .select("id", "last_scraped", listing_city("file_name").alias("city"))
        .where(F.col("city").isNotNull())
    )
    rd = review_days(raw_reviews).select("listing_id", "date")
    cond = (
        (rd["listing_id"] == newest["id"])
        & (rd["date"] <= newest["last_scraped"])
        & (rd["date"] >= F.date_sub(newest["last_scraped"], days - 1))
    )
    active = newest.join(rd, cond, "left_semi").select("id").withColumn("_active", F.lit(1))
    flagged = newest.join(active, "id", "left")
    return flagged.groupBy("city").agg(
        F.count("*").alias("listings"),
        F.count("_active").alias("active_listings"),
    ).withColumn("active_share", F.col("active_listings") / F.col("listings"))


def listing_review_components(raw: DataFrame) -> DataFrame:
    """Connected components of listings linked by a shared reviewer.

    Edges are the distinct (listing, reviewer) pairs of the distinct reviews;
    a listing whose reviewers reviewed nothing else is its own component.
    """
    edges = raw.select("id", "listing_id", "reviewer_id").dropDuplicates(["id"]).select("listing_id", "reviewer_id")
    return bipartite_components(edges, "listing_id", "reviewer_id")


# Jobs -----------------------------------------------------------------------------------------


def run_reviews_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    path = output_path(spark, "landed/reviews")
    land_reviews(tables.review_records(spark, base_dir), path)
    return read_landed_reviews(spark, path)


def run_export_reviews_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    path = output_path(spark, "export/reviews_csv")
    export_reviews_csv(tables.review_records(spark, base_dir), path)
    return read_exported_reviews(spark, path)


def run_listing_review_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing_review_components(tables.review_records(spark, base_dir))


def run_review_monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_monthly_volume(tables.review_records(spark, base_dir))


def run_reviewer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviewer_activity(tables.review_records(spark, base_dir))


def run_frequent_reviewers(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequent_reviewers(tables.review_records(spark, base_dir))


def run_review_text_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_text_stats(tables.review_records(spark, base_dir))


def run_review_count_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_count_reconciliation(tables.listing_snapshots(spark, base_dir), tables.review_records(spark, base_dir))


def run_review_recency_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_recency_activity(tables.listing_snapshots(spark, base_dir), tables.review_records(spark, base_dir))


# Reference SQL (DuckDB) --------------------------------------------------------------------

TAGGED_REVIEWS_SQL = f"""
SELECT listing_id, id, date, reviewer_id, reviewer_name, comments, {REVIEW_CITY_SQL} AS city FROM review_records
"""

DISTINCT_REVIEWS_SQL = f"SELECT * FROM ({TAGGED_REVIEWS_SQL}) t QUALIFY row_number() OVER (PARTITION BY id) = 1"

REVIEW_MONTHLY_VOLUME_SQL = f"""
SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, count(DISTINCT id) AS reviews,
       count(DISTINCT reviewer_id) AS reviewers, count(DISTINCT listing_id) AS listings
FROM ({TAGGED_REVIEWS_SQL}) t GROUP BY ALL
"""

REVIEWER_ACTIVITY_SQL = f"""
SELECT reviewer_id, count(DISTINCT id) AS reviews, count(DISTINCT listing_id) AS listings, count(DISTINCT city) AS cities,
       min(date) AS first_review, max(date) AS last_review
FROM ({TAGGED_REVIEWS_SQL}) t GROUP BY reviewer_id
"""

FREQUENT_REVIEWERS_SQL = f"""
SELECT reviewer_id, count(*) AS est_reviews FROM ({DISTINCT_REVIEWS_SQL}) d GROUP BY reviewer_id
HAVING count(*) >= 0.001 * (SELECT count(DISTINCT id) FROM review_records)
"""

REVIEW_TEXT_STATS_SQL = f"""
SELECT city, count(*) AS reviews, count(*) FILTER (WHERE coalesce(length(t), 0) = 0) AS empty_reviews,
       avg(CASE WHEN length(t) > 0 THEN length(t) END) AS mean_chars,
       avg(CASE WHEN length(t) > 0 THEN CAST(regexp_matches(t, '[\\x{{4E00}}-\\x{{9FFF}}\\x{{0E00}}-\\x{{0E7F}}]') AS DOUBLE) END)
         AS cjk_or_thai_share
FROM (SELECT city, regexp_replace(comments, '^\\s+|\\s+$', '', 'g') AS t FROM ({DISTINCT_REVIEWS_SQL}) d) x GROUP BY city
"""

_NEWEST_LISTING_SQL = """
SELECT * FROM (SELECT *, TRY_CAST(last_scraped AS DATE) AS ls,
  row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(last_scraped AS DATE) DESC NULLS LAST, file_name DESC NULLS LAST{then})
    AS _rn FROM listing_snapshots) r WHERE _rn = 1
"""

REVIEW_COUNT_RECONCILIATION_SQL = f"""
SELECT n.id, n.ls AS last_scraped,
       CASE WHEN regexp_full_match(trim(n.number_of_reviews), '[+-]?[0-9]+') THEN TRY_CAST(n.number_of_reviews AS BIGINT) END
         AS stated_reviews,
       count(DISTINCT r.id) AS counted_reviews,
       CASE WHEN regexp_full_match(trim(n.number_of_reviews), '[+-]?[0-9]+') THEN TRY_CAST(n.number_of_reviews AS BIGINT) END
         - count(DISTINCT r.id) AS difference
FROM ({_NEWEST_LISTING_SQL.format(then=", number_of_reviews DESC NULLS LAST")}) n
LEFT JOIN review_records r ON r.listing_id = n.id AND r.date <= n.ls
GROUP BY n.id, n.ls, n.number_of_reviews
"""

REVIEW_RECENCY_ACTIVITY_SQL = f"""
SELECT city, count(*) AS listings, count(*) FILTER (WHERE active) AS active_listings,
       count(*) FILTER (WHERE active) / count(*) AS active_share
FROM (SELECT {LISTING_CITY_SQL} AS city,
             EXISTS (SELECT 1 FROM review_records r WHERE r.listing_id = n.id AND r.date <= n.ls
                                                    AND r.date >= n.ls - INTERVAL 364 DAY) AS active
      FROM ({_NEWEST_LISTING_SQL.format(then="")}) n) x
WHERE city IS NOT NULL GROUP BY city
"""
