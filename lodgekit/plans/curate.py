"""Curation: raw snapshots -> one current, USD-priced, complete row per listing.

The listing job types 23 columns of every snapshot row, drops incomplete rows,
keeps each listing's latest complete snapshot, converts the price to USD and
counts amenities. The calendar job keeps the unavailable (booked) nights.
Both write Parquet, replacing earlier output, and report the rows that went
in and out, measured during the write with `observe` (no extra pass).
"""

from __future__ import annotations

import hashlib
import logging
import os
import sys
import time
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodgekit.functions import parsing as P
from lodgekit.functions.naming import calendar_city, city_from_file_name_sql, listing_city
from lodgekit.operators.dedup import latest_per_key
from lodgekit.operators.materialize import materialize
from lodgekit.session import output_path, shared_dir
from lodgekit.sources import tables
from lodgekit.sources.sinks import write_parquet
from lodgekit.sources.stored import PART, StoredTable

log = logging.getLogger("lodgekit.curate")

REVIEW_SCORES = [
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_value",
]
REVIEW_COUNTS = ["number_of_reviews", "number_of_reviews_ltm", "number_of_reviews_l30d", "number_of_reviews_ly"]


def typed_listing_sql(strict: bool = False) -> list[str]:
    """The 23 typed columns of a curated listing, in output order, as Spark SQL expressions.

    Keys and snapshot dates are read leniently by default (bad text becomes
    NULL and the row is dropped as incomplete); with `strict`, a bad id,
    host id or date fails the job instead, under Spark's ANSI casts.
    """
    key_date = "CAST(`last_scraped` AS DATE)" if strict else P.lenient_sql("last_scraped", "DATE")
    key_id = "CAST(`{c}` AS BIGINT)" if strict else "try_cast(`{c}` AS BIGINT)"
    return [
        f"{key_id.format(c='id')} AS `id`",
        f"{key_date} AS `last_scraped`",
        f"{P.parse_price_sql('price')} AS `price`",
        f"{P.lenient_sql('accommodates', 'DOUBLE')} AS `accommodates`",
        f"{P.lenient_sql('bedrooms', 'DOUBLE')} AS `bedrooms`",
        f"{P.lenient_sql('bathrooms', 'DOUBLE')} AS `bathrooms`",
        f"{P.lenient_sql('estimated_occupancy_l365d', 'DOUBLE')} AS `occupancy`",
        f"{key_id.format(c='host_id')} AS `host_id`",
        f"{P.parse_percent_sql('host_acceptance_rate')} AS `host_acceptance_rate`",
        f"{P.parse_percent_sql('host_response_rate')} AS `host_response_rate`",
        "CAST(`host_response_time` AS STRING) AS `host_response_time`",
        *[f"{P.lenient_sql(c, 'DOUBLE')} AS `{c}`" for c in REVIEW_SCORES],
        *[f"{P.lenient_sql(c, 'BIGINT')} AS `{c}`" for c in REVIEW_COUNTS],
        "CAST(`amenities` AS STRING) AS `amenities`",
    ]


def typed_listing_columns(strict: bool = False) -> list[Column]:
    """The 23 typed columns of a curated listing, in output order."""
    return [F.expr(e) for e in typed_listing_sql(strict)]


TYPED_NAMES = [
    "id", "last_scraped", "price", "accommodates", "bedrooms", "bathrooms", "occupancy", "host_id",
    "host_acceptance_rate", "host_response_rate", "host_response_time", *REVIEW_SCORES, *REVIEW_COUNTS, "amenities",
]
CURATED_COLUMNS = [*TYPED_NAMES, "city", "amenities_count"]
CURATED_SCHEMA = (
    "id bigint, last_scraped date, price double, accommodates double, bedrooms double, bathrooms double, "
    "occupancy double, host_id bigint, host_acceptance_rate double, host_response_rate double, "
    "host_response_time string, review_scores_rating double, review_scores_accuracy double, "
    "review_scores_cleanliness double, review_scores_checkin double, review_scores_communication double, "
    "review_scores_location double, review_scores_value double, number_of_reviews bigint, "
    "number_of_reviews_ltm bigint, number_of_reviews_l30d bigint, number_of_reviews_ly bigint, amenities string, "
    "amenities_count int, city string"
)
# What is kept of each listing: its curated columns and what settles ties.
CANDIDATE_SCHEMA = f"{CURATED_SCHEMA}, local_price double, file_name string"
CALENDAR_SCHEMA = "listing_id bigint, date date, available string, city string"


def typed_listings(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed columns plus `city` (from the file name) and `file_name` for tie-breaks."""
    return raw.selectExpr(
        *typed_listing_sql(strict), f"{city_from_file_name_sql('file_name', 'listings')} AS `city`", "`file_name`"
    )


def is_complete(df: DataFrame, required: list[str] | None = None) -> Column:
    """True when no required column is NULL or NaN.

    Written as one conjunction of single-column tests (not `na.drop`), which
    keeps Catalyst's constraint inference linear in the number of columns.
    """
    types = dict(df.dtypes)
    tests = []
    for c in required or TYPED_NAMES:
        test = f"`{c}` IS NOT NULL"
        if types[c] in ("double", "float"):
            test += f" AND NOT isnan(`{c}`)"
        tests.append(test)
    return F.expr(" AND ".join(tests))


def complete_rows(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Drop rows where any required column is NULL or NaN."""
    return df.where(is_complete(df, required))


# Prices are compared as stated, since cities without a known rate have no USD price.
CANDIDATE_ORDER = ["last_scraped", "file_name", *["local_price" if c == "price" else c for c in CURATED_COLUMNS if c not in ("id", "last_scraped")]]


def curation_candidates(
    raw: DataFrame,
    rates: dict[str, float] | None = None,
    default_rate: float | None = None,
    json_amenities: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Complete, typed rows with USD price and amenity count, keeping `file_name` for the choice.

    The stated price stays beside the USD price, to settle ties.
    `default_rate` prices cities without a known rate (they stay NULL by
    default); `json_amenities` counts amenities as JSON array elements
    (`[]` is 0) instead of comma-separated pieces (`[]` is 1).
    """
    count = (
        "json_array_length(`amenities`)"
        if json_amenities
        else "CASE WHEN `amenities` IS NOT NULL THEN size(split(`amenities`, ',')) END"
    )
    return complete_rows(typed_listings(raw, strict)).selectExpr(
        *[f"`{c}`" for c in TYPED_NAMES if c != "price"],
        "`price` AS `local_price`",
        f"`price` * {P.usd_rate_sql('`city`', rates, default_rate)} AS `price`",
        "`city`",
        "`file_name`",
        f"{count} AS `amenities_count`",
    )


def latest_candidates(candidates: DataFrame) -> DataFrame:
    """One candidate per id: greatest last_scraped, then file name, then the output columns in order."""
    return latest_per_key(candidates, ["id"], CANDIDATE_ORDER)


def curated_listings(
    raw: DataFrame,
    rates: dict[str, float] | None = None,
    default_rate: float | None = None,
    json_amenities: bool = False,
    strict: bool = False,
) -> DataFrame:
    """One USD-priced row per listing: its latest complete snapshot.

    Incomplete rows go first, so a listing whose newest snapshot is incomplete
    keeps its latest complete one. Ties on `last_scraped` go to the greater
    file name, then to the greater values of the output columns in order.
    Options as in `curation_candidates`; `strict` fails on bad keys or dates.
    """
    candidates = curation_candidates(raw, rates, default_rate, json_amenities, strict)
    return latest_candidates(candidates).select(*CURATED_COLUMNS)


def curated_calendar(raw: DataFrame) -> DataFrame:
    """Unavailable nights (`available` exactly `f`) with the city; repeats kept."""
    return raw.where(F.col("available") == "f").select(
        F.col("listing_id").cast("bigint").alias("listing_id"),
        P.to_date("date").alias("date"),
        F.col("available"),
        calendar_city("file_name").alias("city"),
    )


def unavailable_nights(raw: DataFrame) -> DataFrame:
    """Calendar rows whose `available` is exactly `f` (booked), without the city; repeats kept."""
    return raw.where(F.col("available") == "f").select(
        F.col("listing_id").cast("bigint").alias("listing_id"), P.to_date("date").alias("date"), "available"
    )


def latest_local_price(raw: DataFrame) -> DataFrame:
    """Latest strictly parsed local price per listing, with no completeness filter."""
    priced = raw.select(
        F.col("id").cast("bigint").alias("id"),
        P.parse_price("price").alias("price"),
        P.to_date("last_scraped").alias("last_scraped"),
        listing_city("file_name").alias("city"),
        F.col("file_name"),
    ).where(F.col("price").isNotNull())
    return latest_per_key(priced, ["id"], ["last_scraped", "file_name", "price"]).select(
        "id", "price", "last_scraped", "city"
    )


CALENDAR_COLUMNS = ["listing_id", "date", "available", "city"]


def write_curated_listings(raw: DataFrame, path: str, rates: dict[str, float] | None = None) -> dict[str, int]:
    """Curate listings into Parquet at `path` (overwrite), one folder per city; return row counts.

    Partitioning by city lets per-city questions read only their folders.
    """
    obs_in = Observation("listings_in")
    obs_out = Observation("listings_out")
    out = curated_listings(raw.observe(obs_in, F.count(F.lit(1)).alias("rows")), rates)
    write_parquet(out.observe(obs_out, F.count(F.lit(1)).alias("rows")), path, partition_by="city")
    counts = {"rows_in": obs_in.get["rows"], "rows_out": obs_out.get["rows"]}
    log.info("curated listings: %s", counts)
    return counts


def write_curated_calendar(raw: DataFrame, path: str) -> dict[str, int]:
    """Curate the calendar into Parquet at `path` (overwrite), one folder per city; return row counts."""
    obs_in = Observation("calendar_in")
    obs_out = Observation("calendar_out")
    out = curated_calendar(raw.observe(obs_in, F.count(F.lit(1)).alias("rows")))
    write_parquet(out.observe(obs_out, F.count(F.lit(1)).alias("rows")), path, partition_by="city")
    counts = {"rows_in": obs_in.get["rows"], "rows_out": obs_out.get["rows"]}
    log.info("curated calendar: %s", counts)
    return counts


def extract(
    spark: SparkSession,
    listings_in: DataFrame,
    calendar_in: DataFrame,
    listings_out: str,
    calendar_out: str,
) -> DataFrame:
    """Curate listings and calendar to their own outputs; report rows in and out.

    Each dataset has its own input and output location, so neither run can
    overwrite the other. The elapsed time goes to standard error.
    """
    if listings_out.rstrip("/") == calendar_out.rstrip("/"):
        raise ValueError("listing and calendar outputs must differ")
    started = time.monotonic()
    lc = write_curated_listings(listings_in, listings_out)
    cc = write_curated_calendar(calendar_in, calendar_out)
    print(f"extraction took {time.monotonic() - started:.1f} s", file=sys.stderr)
    return spark.createDataFrame(
        [("listings", lc["rows_in"], lc["rows_out"]), ("calendar", cc["rows_in"], cc["rows_out"])],
        "dataset string, rows_in bigint, rows_out bigint",
    )


def priced_listings(raw: DataFrame) -> DataFrame:
    """Snapshot rows whose price reads strictly: id, local price, last_scraped, city."""
    return raw.select(
        F.col("id").cast("bigint").alias("id"),
        P.parse_price("price").alias("price"),
        P.to_date("last_scraped").alias("last_scraped"),
        listing_city("file_name").alias("city"),
    ).where(F.col("price").isNotNull())


def extract_csv(
    spark: SparkSession,
    listings_csv: str,
    calendar_csv: str,
    listings_out: str,
    calendar_out: str,
) -> DataFrame:
    """`extract` from folders of raw snapshot CSV files (plain or gzip).

    Each folder is read with `snapshot_scan`, so files of different layouts
    bind their columns by header name and every row keeps its file name.
    """
    from lodgekit.sources.csv import snapshot_scan

    return extract(spark, snapshot_scan(spark, listings_csv), snapshot_scan(spark, calendar_csv), listings_out, calendar_out)


# Jobs over a folder of raw tables -------------------------------------------------


LISTING_PARTS = 16


def listing_part(row_id: Column | str = "id") -> Column:
    """The part of a stored listing table that an id belongs to.

    The hash is the one by which Spark shuffles, so a shuffle by id also sorts ids by part.
    """
    return F.pmod(F.hash(row_id), F.lit(LISTING_PARTS)).cast("int")


def stored_candidates(spark: SparkSession, location: str) -> StoredTable:
    """The table of each listing's best candidate row, kept at `location`."""
    return StoredTable(spark, location, CANDIDATE_SCHEMA)


def fold_listings(
    table: StoredTable, raw: DataFrame, number: int, anew: bool = False, files: Iterable[tuple] = (), rates: dict[str, float] | None = None
) -> None:
    """Fold raw snapshot rows into the stored listings as run `number`; parts without new candidates stay as they are.

    The best row per id is a maximum, so the table is the same whatever the order
    in which rows arrive, and doing a run again changes nothing.
    """
    candidates = curation_candidates(raw, rates)
    columns = candidates.columns
    if anew:
        touched = range(LISTING_PARTS)
    else:
        candidates = materialize(candidates)
        touched = [r[0] for r in candidates.select(listing_part()).distinct().collect()]
        candidates = candidates.unionByName(table.read(touched, number).select(*columns))
    table.commit(latest_candidates(candidates).withColumn(PART, listing_part()), touched, number, anew, files)


def refresh_listings(spark: SparkSession, source: str, location: str, rates: dict[str, float] | None = None) -> tuple[StoredTable, bool]:
    """(stored listings at `location`, brought up to date with the files under `source`; whether anything changed)."""
    table = stored_candidates(spark, location)
    number, anew, files = table.changes(source)
    if anew or files:
        raw = spark.read.parquet(source) if anew else spark.read.parquet(*sorted(f[0] for f in files))
        fold_listings(table, raw, number, anew, files, rates)
    return table, bool(anew or files)


def refresh_calendar(spark: SparkSession, source: str, location: str) -> tuple[StoredTable, bool]:
    """The same for booked nights: every run adds the nights of the new files as a part of its own."""
    table = StoredTable(spark, location, CALENDAR_SCHEMA)
    number, anew, files = table.changes(source)
    if anew or files:
        raw = spark.read.parquet(source) if anew else spark.read.parquet(*sorted(f[0] for f in files))
        table.commit(curated_calendar(raw).withColumn(PART, F.lit(number).cast("int")), [number], number, anew, files)
    return table, bool(anew or files)


def curated_listings_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated listings of a raw folder, from the table kept for it in the shared folder.

    Raw rows are read only if files came or changed since the last call.
    """
    source = tables.table_path(base_dir, tables.LISTINGS)
    location = os.path.join(shared_dir(spark), "lodgekit", "curated", hashlib.sha256(source.encode()).hexdigest()[:32])
    return refresh_listings(spark, source, location)[0].read().select(*CURATED_COLUMNS)


def curated_calendar_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated calendar of a raw folder (lazy; it is read once per plan)."""
    return curated_calendar(tables.calendar_days(spark, base_dir))


def read_curated_listings(spark: SparkSession, path: str) -> DataFrame:
    """The curated listing table as written, with its column order restored (city is a folder)."""
    return spark.read.schema(CURATED_SCHEMA).parquet(path).select(*CURATED_COLUMNS)


def read_curated_calendar(spark: SparkSession, path: str) -> DataFrame:
    """The curated calendar table as written, in its column order."""
    return spark.read.schema(CALENDAR_SCHEMA).parquet(path).select(*CALENDAR_COLUMNS)


def run_curate_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the curated listing table and return it as read back."""
    path = output_path(spark, "curated/listings")
    write_curated_listings(tables.listing_snapshots(spark, base_dir), path)
    return read_curated_listings(spark, path)


def run_curate_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the curated calendar table and return it as read back."""
    path = output_path(spark, "curated/calendar")
    write_curated_calendar(tables.calendar_days(spark, base_dir), path)
    return read_curated_calendar(spark, path)


def run_latest_local_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_local_price(tables.listing_snapshots(spark, base_dir))


def run_unavailable_nights(spark: SparkSession, base_dir: str) -> DataFrame:
    return unavailable_nights(tables.calendar_days(spark, base_dir))


def run_typed_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_listings(tables.listing_snapshots(spark, base_dir))


def run_complete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return complete_rows(typed_listings(tables.listing_snapshots(spark, base_dir)))


def run_priced_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return priced_listings(tables.listing_snapshots(spark, base_dir))


def run_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract(
        spark,
        tables.listing_snapshots(spark, base_dir),
        tables.calendar_days(spark, base_dir),
        output_path(spark, "extract/listings"),
        output_path(spark, "extract/calendar"),
    )


# Reference SQL (DuckDB) -----------------------------------------------------------------
# The same results stated as plain SQL over the raw tables, used to test the
# Spark plans above. Fragments are shared by the other modules' reference SQL.

# City of a listing file name `YYYY-MM-DD_<city>_listings.csv.gz`, else NULL.
LISTING_CITY_SQL = (
    "CASE WHEN regexp_full_match(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}_[^_/]+_listings\\.csv\\.gz') "
    "THEN regexp_extract(file_name, '_([^_/]+)_listings\\.csv\\.gz$', 1) END"
)
# City of a calendar file name `YYYY-MM-DD_<city>_calendar.csv.gz`, else NULL.
CALENDAR_CITY_SQL = (
    "CASE WHEN regexp_full_match(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}_[^_/]+_calendar\\.csv\\.gz') "
    "THEN regexp_extract(file_name, '_([^_/]+)_calendar\\.csv\\.gz$', 1) END"
)
# City of a review file name `[YYYY-MM-DD_]<city>_reviews.csv.gz`, else NULL.
REVIEW_CITY_SQL = (
    "CASE WHEN regexp_full_match(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2}_)?[^_/]+_reviews\\.csv\\.gz') "
    "THEN regexp_extract(file_name, '([^_/]+)_reviews\\.csv\\.gz$', 1) END"
)


def strict_price_sql(col: str) -> str:
    """Strict `$1,234.50` price reading as SQL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '\\$[0-9]{{1,3}}(,[0-9]{{3}}){{0,2}}(\\.[0-9]{{1,2}})?') "
        f"THEN CAST(replace(replace({col}, '$', ''), ',', '') AS DOUBLE) END"
    )


def usd_rate_sql(city: str) -> str:
    """USD rate of a city as SQL (NULL for other cities)."""
    from lodgekit.functions.constants import USD_PER_LOCAL

    whens = " ".join(f"WHEN '{c}' THEN CAST({r} AS DOUBLE)" for c, r in USD_PER_LOCAL.items())
    return f"(CASE {city} {whens} END)"


def _dbl(c: str, alias: str | None = None) -> str:
    return f"TRY_CAST({c} AS DOUBLE) AS {alias or c}"


def _big(c: str) -> str:
    return f"TRY_CAST({c} AS BIGINT) AS {c}"


def typed_listings_sql(extra: str = "") -> str:
    """Typed columns of every raw listing row (`price_local` is the local price), plus `extra`."""
    dbl, big = _dbl, _big
    cols = [
        "CAST(id AS BIGINT) AS id",
        "TRY_CAST(last_scraped AS DATE) AS last_scraped",
        f"{strict_price_sql('price')} AS price_local",
        dbl("accommodates"),
        dbl("bedrooms"),
        dbl("bathrooms"),
        dbl("estimated_occupancy_l365d", "occupancy"),
        "CAST(host_id AS BIGINT) AS host_id",
        "TRY_CAST(replace(host_acceptance_rate, '%', '') AS DOUBLE) AS host_acceptance_rate",
        "TRY_CAST(replace(host_response_rate, '%', '') AS DOUBLE) AS host_response_rate",
        "host_response_time",
        *[dbl(c) for c in REVIEW_SCORES],
        *[big(c) for c in REVIEW_COUNTS],
        "amenities",
        f"{LISTING_CITY_SQL} AS city",
        "file_name",
    ]
    if extra:
        cols.append(extra)
    return "SELECT " + ", ".join(cols) + " FROM listing_snapshots"


def usable_sql(c: str) -> str:
    """SQL test that typed column `c` is neither NULL nor NaN."""
    col = "price_local" if c == "price" else c
    t = f"{col} IS NOT NULL"
    if c not in ("id", "last_scraped", "host_id", "host_response_time", "amenities") and not c.startswith("number_of"):
        t += f" AND NOT isnan({col})"
    return t


def _complete_sql() -> str:
    return " AND ".join(usable_sql(c) for c in TYPED_NAMES)


_OUT = ", ".join(CURATED_COLUMNS)
_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ["last_scraped", "file_name"] + [c for c in CURATED_COLUMNS if c not in ("id", "last_scraped")])

# Curated listings: typed, complete, latest per id, USD price, amenity count.
CURATED_LISTINGS_SQL = f"""
SELECT {_OUT} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_ORDER}) AS _rn
  FROM (
    SELECT *, price_local * {usd_rate_sql('city')} AS price,
           CAST(len(string_split(amenities, ',')) AS INTEGER) AS amenities_count
    FROM ({typed_listings_sql()}) t
    WHERE {_complete_sql()}
  ) c
) r WHERE _rn = 1
"""

# Curated calendar: rows whose `available` is exactly `f`, with the city.
CURATED_CALENDAR_SQL = f"""
SELECT CAST(listing_id AS BIGINT) AS listing_id, CAST(date AS DATE) AS date, available, {CALENDAR_CITY_SQL} AS city
FROM calendar_days WHERE available = 'f'
"""

# Latest strictly parsed local price per listing.
LATEST_LOCAL_PRICE_SQL = f"""
SELECT id, price, last_scraped, city FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS LAST, file_name DESC NULLS LAST,
                                                        price DESC NULLS LAST) AS _rn
  FROM (SELECT CAST(id AS BIGINT) AS id, {strict_price_sql('price')} AS price,
               TRY_CAST(last_scraped AS DATE) AS last_scraped, {LISTING_CITY_SQL} AS city, file_name
        FROM listing_snapshots) p
  WHERE price IS NOT NULL
) r WHERE _rn = 1
"""

# Rows in and out of the extraction.
EXTRACT_RUN_SQL = f"""
SELECT 'listings' AS dataset, (SELECT count(*) FROM listing_snapshots) AS rows_in,
       (SELECT count(*) FROM ({CURATED_LISTINGS_SQL}) c) AS rows_out
UNION ALL
SELECT 'calendar', (SELECT count(*) FROM calendar_days), (SELECT count(*) FROM calendar_days WHERE available = 'f')
"""


TYPED_LISTINGS_SQL = f"""
SELECT id, last_scraped, price_local AS price, {", ".join(c for c in TYPED_NAMES if c not in ("id", "last_scraped", "price"))},
       city, file_name
FROM ({typed_listings_sql()}) t
"""

COMPLETE_ROWS_SQL = f"SELECT * FROM ({TYPED_LISTINGS_SQL}) t WHERE {_complete_sql().replace('price_local', 'price')}"

PRICED_LISTINGS_SQL = f"""
SELECT * FROM (SELECT CAST(id AS BIGINT) AS id, {strict_price_sql('price')} AS price,
                      TRY_CAST(last_scraped AS DATE) AS last_scraped, {LISTING_CITY_SQL} AS city
               FROM listing_snapshots) p WHERE price IS NOT NULL
"""

UNAVAILABLE_NIGHTS_SQL = """
SELECT CAST(listing_id AS BIGINT) AS listing_id, CAST(date AS DATE) AS date, available FROM calendar_days
WHERE available = 'f'
"""
