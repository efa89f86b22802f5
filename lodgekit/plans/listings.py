"""Current listings: profiles of each listing's newest snapshot row.

Most questions here look at "current" listings: per id the newest raw
snapshot row (greatest `last_scraped` as a date, then greatest file name,
then a query-specific column, NULL lowest), with no completeness filter.
`newest_rows` computes that once per query with a top-1-per-key window
(planned as a WindowGroupLimit on both sides of the shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.functions import parsing as P
from lodgekit.functions.naming import date_from_file_name, listing_city
from lodgekit.operators.dedup import latest_per_key
from lodgekit.operators.joins import join_on
from lodgekit.operators.materialize import materialize
from lodgekit.operators.quantiles import group_summary
from lodgekit.plans.curate import CURATED_LISTINGS_SQL, LISTING_CITY_SQL, curated_listings, strict_price_sql, usd_rate_sql
from lodgekit.plans.markets import listing_revenue
from lodgekit.sources import tables


def newest_rows(
    raw: DataFrame, then: list[str] = (), keep: list[str] = (), keep_null_city: bool = False
) -> DataFrame:
    """Newest snapshot row per id: (id, last_scraped as DATE, file_name, *then, *keep, city).

    Only these columns are read from the raw table (the projection reaches
    the Parquet scan); remaining ties are broken by the kept columns.
    Rows of the NULL city are dropped unless `keep_null_city`.
    """
    cols = list(dict.fromkeys([*then, *keep]))
    rows = raw.select("id", P.to_date("last_scraped").alias("last_scraped"), "file_name", *cols)
    newest = latest_per_key(rows, ["id"], ["last_scraped", "file_name", *then]).withColumn(
        "city", listing_city("file_name")
    )
    return newest if keep_null_city else newest.where(F.col("city").isNotNull())


def _share(count_col: str, total_col: str) -> Column:
    return F.col(count_col) / F.col(total_col)


# Availability, stays, room types, superhosts, licences ---------------------------------------------


def availability_profile(raw: DataFrame) -> DataFrame:
    """Per city: current listings, mean open nights in the next 30 and 365 days, median of the latter, fully booked month ahead."""
    cur = newest_rows(raw, keep=["availability_30", "availability_365"]).select(
        "city", P.to_int("availability_30").alias("a30"), P.to_int("availability_365").alias("a365")
    )
    agg = group_summary(
        cur,
        ["city"],
        [
            F.count("*").alias("listings"),
            F.avg("a30").alias("mean_availability_30"),
            F.avg("a365").alias("mean_availability_365"),
            F.count_if(F.col("a30") == 0).alias("fully_booked_30"),
        ],
        {"median_availability_365": "a365"},
    )
    return agg.select(
        "city", "listings", "mean_availability_30", "mean_availability_365", "median_availability_365", "fully_booked_30"
    )


def minimum_stay_profile(raw: DataFrame, long_stay: int = 30) -> DataFrame:
    """Per city: current listings with a numeric minimum stay, how many ask for `long_stay` nights or more, and the median."""
    cur = (
        newest_rows(raw, ["minimum_nights"])
        .select("city", P.to_int("minimum_nights").alias("mn"))
        .where(F.col("mn").isNotNull())
    )
    agg = group_summary(
        cur,
        ["city"],
        [F.count("*").alias("listings"), F.count_if(F.col("mn") >= long_stay).alias("long_stay_listings")],
        {"median_minimum_nights": "mn"},
    )
    return agg.select(
        "city",
        "listings",
        "long_stay_listings",
        _share("long_stay_listings", "listings").alias("long_stay_share"),
        "median_minimum_nights",
    )


def room_type_mix(raw: DataFrame) -> DataFrame:
    """Current listings per city and room type, with each type's share of the city."""
    cur = newest_rows(raw, ["room_type"]).select("city", "room_type")
    counts = cur.groupBy("city", "room_type").agg(F.count("*").alias("listings"))
    totals = cur.groupBy("city").agg(F.count("*").alias("_total"))
    return join_on(counts, totals, ["city"], "inner").select(
        "city", "room_type", "listings", _share("listings", "_total").alias("share")
    )


def superhost_share(raw: DataFrame) -> DataFrame:
    """Per city: current listings, those of superhosts, those with no flag, and the superhost share of flagged ones."""
    cur = newest_rows(raw, ["host_is_superhost"]).select("city", "host_is_superhost")
    agg = cur.groupBy("city").agg(
        F.count("*").alias("listings"),
        F.count_if(F.col("host_is_superhost") == "t").alias("superhost_listings"),
        F.count_if(F.col("host_is_superhost").isNull()).alias("unknown_listings"),
    )
    known = F.col("listings") - F.col("unknown_listings")
    return agg.withColumn("superhost_share", F.when(known != 0, F.col("superhost_listings") / known))


def license_status(c: Column | str) -> Column:
    """`missing`, `exempt`, `pending` or `registered` from licence text (trimmed, any case)."""
    t = F.lower(F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", ""))
    return (
        F.when(t.isNull() | (t == ""), F.lit("missing"))
        .when(t == "exempt", F.lit("exempt"))
        .when(t == "pending", F.lit("pending"))
        .otherwise(F.lit("registered"))
    )


def license_coverage(raw: DataFrame) -> DataFrame:
    """Current listings per city and licence status (registered, exempt, pending, missing), with shares."""
    cur = newest_rows(raw, ["license"]).select("city", license_status("license").alias("status"))
    counts = cur.groupBy("city", "status").agg(F.count("*").alias("listings"))
    totals = cur.groupBy("city").agg(F.count("*").alias("_total"))
    return join_on(counts, totals, ["city"], "inner").select(
        "city", "status", "listings", _share("listings", "_total").alias("share")
    )


def geo_grid_density(raw: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Current listings per city and map cell of `cell_degrees` on a side, for density maps."""
    per = int(round(1 / cell_degrees))
    cur = newest_rows(raw, ["latitude", "longitude"]).select(
        "city", P.to_double("latitude").alias("lat"), P.to_double("longitude").alias("lon")
    )
    cur = cur.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
    return cur.groupBy(
        "city",
        F.floor(F.col("lat") * per).cast("int").alias("cell_lat"),
        F.floor(F.col("lon") * per).cast("int").alias("cell_lon"),
    ).agg(F.count("*").alias("listings"))


# Hosts --------------------------------------------------------------------------------------------------


def host_listings_count_check(raw: DataFrame) -> DataFrame:
    """Per host: listings stated on the profile against current listings found."""
    cur = newest_rows(raw, ["host_listings_count"], keep=["host_id"], keep_null_city=True)
    return cur.groupBy("host_id").agg(
        F.max(P.to_long("host_listings_count")).alias("stated_listings"),
        F.count("*").alias("found_listings"),
    ).select(
        "host_id", "stated_listings", "found_listings", (F.col("stated_listings") - F.col("found_listings")).alias("difference")
    )


def host_tenure_profile(raw: DataFrame) -> DataFrame:
    """Per city: hosts, and the mean and median years since they started hosting, as of their newest snapshot."""
    cur = newest_rows(raw, ["host_since"], keep=["host_id"]).select(
        "city", "host_id", "last_scraped", P.to_date("host_since").alias("since")
    )
    hosts = (
        cur.groupBy("city", "host_id")
        .agg(F.max("last_scraped").alias("ls"), F.min("since").alias("since"))
        .where(F.col("since").isNotNull())
        .withColumn("tenure_years", F.datediff("ls", "since") / F.lit(365.25))
    )
    return group_summary(
        hosts,
        ["city"],
        [F.count("*").alias("hosts"), F.avg("tenure_years").alias("mean_tenure_years")],
        {"median_tenure_years": "tenure_years"},
    )


# Text ---------------------------------------------------------------------------------------------------


def duplicate_descriptions(raw: DataFrame) -> DataFrame:
    """Listings sharing one description after white-space clean-up, grouped by the exact text.

    Grouping by the normalised text itself (hash-partitioned) finds every
    group without comparing pairs.
    """
    from lodgekit.functions.text import squash_whitespace

    cur = newest_rows(raw, ["description"], keep_null_city=True).select(
        "id", squash_whitespace("description").alias("norm")
    )
    cur = cur.where(F.col("norm").isNotNull() & (F.col("norm") != ""))
    groups = cur.groupBy("norm").agg(F.min("id").alias("group_id"), F.count("*").alias("group_size"))
    groups = groups.where(F.col("group_size") >= 2)
    return cur.join(groups, "norm").select("id", "group_id", "group_size")


def bathrooms_from_text(raw: DataFrame) -> DataFrame:
    """Bathroom count and shared flag recovered from `bathrooms_text`, next to the numeric column."""
    t = F.lower(F.regexp_replace(F.col("bathrooms_text"), r"^\s+|\s+$", ""))
    lead = F.regexp_extract(t, r"^([0-9]+(\.[0-9]+)?)", 1)
    count = (
        F.when(lead != "", lead.cast("double"))
        .when(t.contains("half-bath"), F.lit(0.5))
        .otherwise(F.lit(None).cast("double"))
    )
    return raw.select(
        "id",
        "file_name",
        "bathrooms_text",
        count.alias("bath_count"),
        F.when(t.isNotNull(), t.contains("shared")).alias("shared"),
        P.to_double("bathrooms").alias("bathrooms_reported"),
    )


# Files and layouts --------------------------------------------------------------------------------------

NEWER_LAYOUT_COLUMNS = ["bathrooms", "number_of_reviews_ly", "estimated_occupancy_l365d", "estimated_revenue_l365d"]


def layout_drift_profile(raw: DataFrame) -> DataFrame:
    """Per listing file: rows, the newer-layout columns it never fills, and whether it is the older narrow layout."""
    agg = raw.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(c).alias(f"_n_{c}") for c in NEWER_LAYOUT_COLUMNS],
    )
    missing = F.filter(
        F.array(*[F.when(F.col(f"_n_{c}") == 0, F.lit(c)) for c in NEWER_LAYOUT_COLUMNS]), lambda x: x.isNotNull()
    )
    return agg.select(
        "file_name",
        "rows",
        missing.alias("missing_columns"),
        F.when(F.size(missing) == len(NEWER_LAYOUT_COLUMNS), F.lit("narrow")).otherwise(F.lit("wide")).alias("layout"),
    )


def file_row_counts(listings: DataFrame, calendar: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows, distinct keys and last landing time per input file of each raw table."""

    def per_file(df: DataFrame, name: str, key: Column) -> DataFrame:
        return df.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(key).alias("distinct_keys"),
            F.max("landed_at").alias("landed_at"),
        ).select(F.lit(name).alias("table_name"), "file_name", "rows", "distinct_keys", "landed_at")

    return (
        per_file(listings, "listing_snapshots", F.col("id"))
        .unionByName(per_file(calendar, "calendar_days", F.struct("listing_id", "date")))
        .unionByName(per_file(reviews, "review_records", F.col("id")))
    )


def late_file_report(landed: DataFrame) -> DataFrame:
    """Listing files that landed after a newer snapshot of the same city had landed.

    `landed` holds one row per file. Per city, a window ordered by landing
    time gathers the snapshot dates of the files that landed strictly
    earlier (a city has one file per snapshot), and the newer ones are
    counted.
    """
    files = landed.select(
        "file_name",
        listing_city("file_name").alias("city"),
        date_from_file_name("file_name", "listings").alias("file_date"),
        "modification_time",
    ).where(F.col("city").isNotNull())
    earlier = (
        Window.partitionBy("city")
        .orderBy(F.unix_micros(F.col("modification_time").cast("timestamp")))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seen = F.collect_list("file_date").over(earlier)
    counted = files.withColumn(
        "newer_landed_before", F.size(F.filter(seen, lambda d: d > F.col("file_date"))).cast("bigint")
    )
    return counted.select(
        "file_name", "city", "file_date", "modification_time", "newer_landed_before",
        (F.col("newer_landed_before") > 0).alias("late"),
    )


def quarantine_reasons(rates: dict[str, float] | None = None) -> Column:
    """Over raw listing columns: names of the typed columns that come out NULL or NaN,
    in curated order, then `city` when the file's city has no USD rate."""
    from lodgekit.plans.curate import TYPED_NAMES, typed_listing_columns

    checks = []
    for name, expr in zip(TYPED_NAMES, typed_listing_columns()):
        bad = expr.isNull()
        if name not in ("id", "last_scraped", "host_id", "host_response_time", "amenities") and not name.startswith(
            "number_of_reviews"
        ):
            bad = bad | F.isnan(expr)
        checks.append(F.when(bad, F.lit(name)))
    checks.append(F.when(P.usd_rate(listing_city("file_name"), rates).isNull(), F.lit("city")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def listing_quarantine(raw: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """Raw rows curation cannot use, with the failing columns as reasons (repeats kept)."""
    flagged = raw.select(
        F.col("id").cast("bigint").alias("id"),
        "file_name",
        F.col("last_scraped").cast("string").alias("last_scraped"),
        quarantine_reasons(rates).alias("reasons"),
    )
    return flagged.where(F.size("reasons") > 0)


def split_quarantine(raw: DataFrame, quarantine_path: str, rates: dict[str, float] | None = None) -> DataFrame:
    """Write quarantined rows with reasons to their own table; return the raw rows that pass."""
    from lodgekit.sources.sinks import write_parquet

    write_parquet(listing_quarantine(raw, rates), quarantine_path)
    return raw.where(F.size(quarantine_reasons(rates)) == 0)


# Prices over time and churn -----------------------------------------------------------------------


def listing_price_history(raw: DataFrame) -> DataFrame:
    """Each listing's strictly parsed local price per snapshot date next to its previous one."""
    rows = raw.select(
        "id", "file_name", P.to_date("last_scraped").alias("last_scraped"), P.parse_price("price").alias("price")
    ).where(F.col("price").isNotNull() & F.col("last_scraped").isNotNull())
    per_day = latest_per_key(rows, ["id", "last_scraped"], ["file_name", "price"])
    w = Window.partitionBy("id").orderBy("last_scraped")
    return per_day.select(
        "id",
        "last_scraped",
        "price",
        F.lag("last_scraped").over(w).alias("prev_last_scraped"),
        F.lag("price").over(w).alias("prev_price"),
    ).withColumn("price_change", F.col("price") - F.col("prev_price"))


def snapshot_churn(raw: DataFrame) -> DataFrame:
    """Listings present, new and gone per city and snapshot month against the city's previous month."""
    present = (
        raw.select(
            "id",
            listing_city("file_name").alias("city"),
            F.trunc(date_from_file_name("file_name", "listings"), "month").alias("snapshot_month"),
        )
        .where(F.col("city").isNotNull() & F.col("snapshot_month").isNotNull())
        .distinct()
    )
    present = materialize(present)
    months = present.select("city", "snapshot_month").distinct()
    prev_of = months.withColumn(
        "prev_month", F.lag("snapshot_month").over(Window.partitionBy("city").orderBy("snapshot_month"))
    )
    # Each (id, city, month) row is matched with the same id in the previous month.
    cur = present.join(prev_of, ["city", "snapshot_month"])
    prior = present.select("id", "city", F.col("snapshot_month").alias("prev_month"), F.lit(1).alias("_was"))
    flagged = cur.join(prior, ["id", "city", "prev_month"], "left")
    counts = flagged.groupBy("city", "snapshot_month", "prev_month").agg(
        F.count("*").alias("listings"), F.count_if(F.col("_was").isNull()).alias("new_listings")
    )
    # Ids of the previous month missing now.
    nxt = prev_of.select("city", F.col("prev_month").alias("snapshot_month"), F.col("snapshot_month").alias("next_month"))
    prev_ids = present.join(nxt, ["city", "snapshot_month"]).select("id", "city", "next_month")
    now = present.select("id", "city", F.col("snapshot_month").alias("next_month"))
    gone = (
        prev_ids.join(now, ["id", "city", "next_month"], "left_anti")
        .groupBy("city", "next_month")
        .agg(F.count("*").alias("gone_listings"))
        .withColumnRenamed("next_month", "snapshot_month")
    )
    return (
        counts.join(gone, ["city", "snapshot_month"], "left")
        .select(
            "city", "snapshot_month", "prev_month", "listings", "new_listings",
            F.coalesce("gone_listings", F.lit(0)).cast("bigint").alias("gone_listings"),
        )
    )


def host_response_trend(raw: DataFrame) -> DataFrame:
    """Per host and snapshot month: listings seen, mean response and acceptance rates, and the
    change since the host's previous snapshot month, to spot hosts going quiet.

    Rows come from files named `DATE_CITY_listings.csv.gz`; a listing seen
    twice in one month counts each time. Rates are read as in curation
    (`95%` -> 95.0, `N/A` -> NULL) and averaged over non-NULL values.
    """
    rows = raw.select(
        "host_id",
        F.trunc(date_from_file_name("file_name", "listings"), "month").alias("snapshot_month"),
        P.parse_percent("host_response_rate").alias("rr"),
        P.parse_percent("host_acceptance_rate").alias("ar"),
    ).where(F.col("snapshot_month").isNotNull())
    monthly = rows.groupBy("host_id", "snapshot_month").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("rr").alias("mean_response_rate"),
        F.avg("ar").alias("mean_acceptance_rate"),
    )
    w = Window.partitionBy("host_id").orderBy("snapshot_month")
    return monthly.select(
        "host_id",
        "snapshot_month",
        "listings",
        "mean_response_rate",
        "mean_acceptance_rate",
        F.lag("snapshot_month").over(w).alias("prev_month"),
        (F.col("mean_response_rate") - F.lag("mean_response_rate").over(w)).alias("response_rate_change"),
        (F.col("mean_acceptance_rate") - F.lag("mean_acceptance_rate").over(w)).alias("acceptance_rate_change"),
    )


# Curated listings with raw attributes -------------------------------------------------------------


def revenue_by_room_type(raw: DataFrame) -> DataFrame:
    """Actual and potential yearly USD revenue per city and room type, with totals, median and utilisation."""
    cur = curated_listings(raw)
    rooms = newest_rows(raw, ["room_type"], keep_null_city=True).select("id", "room_type")
    rev = materialize(listing_revenue(cur.join(rooms, "id", "left")))
    out = group_summary(
        rev,
        ["city", "room_type"],
        [
            F.count("*").alias("listings"),
            F.sum("actual_revenue").alias("total_actual_revenue"),
            F.sum("potential_revenue").alias("total_potential_revenue"),
        ],
        {"median_actual_revenue": "actual_revenue"},
    )
    util = F.when(
        F.col("total_potential_revenue").isNotNull() & (F.col("total_potential_revenue") != 0),
        F.col("total_actual_revenue") / F.col("total_potential_revenue"),
    )
    return out.select(
        "city", "room_type", "listings", "total_actual_revenue", "total_potential_revenue", "median_actual_revenue",
        util.alias("utilisation"),
    )


def neighbourhood_summary(raw: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """Current listings and exact median USD price per city and neighbourhood."""
    cur = newest_rows(raw, ["price"], keep=["neighbourhood_cleansed"]).select(
        "city", "neighbourhood_cleansed", P.to_usd(P.parse_price("price"), "city", rates).alias("price_usd")
    )
    return group_summary(
        cur,
        ["city", "neighbourhood_cleansed"],
        [F.count("*").alias("listings"), F.count("price_usd").alias("priced_listings")],
        {"median_price_usd": "price_usd"},
    )


# Jobs ---------------------------------------------------------------------------------------------------


def _raw(spark, base_dir):
    return tables.listing_snapshots(spark, base_dir)


def run_availability_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return availability_profile(_raw(spark, base_dir))


def run_minimum_stay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return minimum_stay_profile(_raw(spark, base_dir))


def run_room_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return room_type_mix(_raw(spark, base_dir))


def run_superhost_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return superhost_share(_raw(spark, base_dir))


def run_license_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return license_coverage(_raw(spark, base_dir))


def run_geo_grid_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo_grid_density(_raw(spark, base_dir))


def run_host_listings_count_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return host_listings_count_check(_raw(spark, base_dir))


def run_host_tenure_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return host_tenure_profile(_raw(spark, base_dir))


def run_duplicate_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_descriptions(_raw(spark, base_dir))


def run_bathrooms_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return bathrooms_from_text(_raw(spark, base_dir))


def run_layout_drift_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return layout_drift_profile(_raw(spark, base_dir))


def run_file_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return file_row_counts(
        _raw(spark, base_dir), tables.calendar_days(spark, base_dir), tables.review_records(spark, base_dir)
    )


def run_late_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_file_report(tables.landed_files(spark, base_dir))


def quarantine_and_curate(raw: DataFrame, quarantine_path: str, listings_path: str, rates: dict[str, float] | None = None) -> None:
    """Write unusable rows with their reasons to one table, and the curated listings of all other rows to another."""
    from lodgekit.operators.materialize import materialize
    from lodgekit.plans.curate import curated_listings
    from lodgekit.sources.sinks import write_parquet

    # Written first: one plan with the checks and the same columns' curation takes minutes to optimise.
    usable = materialize(split_quarantine(raw, quarantine_path, rates))
    write_parquet(curated_listings(usable, rates), listings_path)


def run_listing_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantined rows; the other rows are curated and stored next to them."""
    from lodgekit.session import output_path

    path = output_path(spark, "quarantine")
    quarantine_and_curate(_raw(spark, base_dir), f"{path}/rejected", f"{path}/listings")
    return spark.read.parquet(f"{path}/rejected")


def run_listing_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing_price_history(_raw(spark, base_dir))


def run_snapshot_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot_churn(_raw(spark, base_dir))


def run_host_response_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return host_response_trend(_raw(spark, base_dir))


def run_revenue_by_room_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_by_room_type(_raw(spark, base_dir))


def run_neighbourhood_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return neighbourhood_summary(_raw(spark, base_dir))


# Reference SQL (DuckDB) --------------------------------------------------------------------

INT_SQL = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"


def newest_rows_sql(then: list[str] = (), keep_null_city: bool = False) -> str:
    """Newest raw row per id (last_scraped as DATE, file_name, then `then`), with `city`."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["_ls", "file_name", *then])
    where = "" if keep_null_city else "AND city IS NOT NULL"
    return f"""
SELECT * EXCLUDE (last_scraped, _rn) RENAME (_ls AS last_scraped) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {order}) AS _rn FROM (
    SELECT *, TRY_CAST(last_scraped AS DATE) AS _ls, {LISTING_CITY_SQL} AS city FROM listing_snapshots) r
) n WHERE _rn = 1 {where}
"""


AVAILABILITY_PROFILE_SQL = f"""
SELECT city, count(*) AS listings, avg(a30) AS mean_availability_30, avg(a365) AS mean_availability_365,
       median(CAST(a365 AS DOUBLE)) AS median_availability_365, count(*) FILTER (WHERE a30 = 0) AS fully_booked_30
FROM (SELECT city, {INT_SQL.format(c="availability_30")} AS a30, {INT_SQL.format(c="availability_365")} AS a365
      FROM ({newest_rows_sql()}) n) x GROUP BY city
"""

MINIMUM_STAY_PROFILE_SQL = f"""
SELECT city, count(*) AS listings, count(*) FILTER (WHERE mn >= 30) AS long_stay_listings,
       count(*) FILTER (WHERE mn >= 30) / count(*) AS long_stay_share, median(CAST(mn AS DOUBLE)) AS median_minimum_nights
FROM (SELECT city, {INT_SQL.format(c="minimum_nights")} AS mn FROM ({newest_rows_sql(["minimum_nights"])}) n) x
WHERE mn IS NOT NULL GROUP BY city
"""


def _share_sql(then: str, label: str) -> str:
    return f"""
SELECT city, {label}, count(*) AS listings, count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM ({newest_rows_sql([then])}) n GROUP BY city, {label}
"""


ROOM_TYPE_MIX_SQL = _share_sql("room_type", "room_type")

SUPERHOST_SHARE_SQL = f"""
SELECT city, count(*) AS listings, count(*) FILTER (WHERE host_is_superhost = 't') AS superhost_listings,
       count(*) FILTER (WHERE host_is_superhost IS NULL) AS unknown_listings,
       CASE WHEN count(host_is_superhost) <> 0 THEN count(*) FILTER (WHERE host_is_superhost = 't') / count(host_is_superhost)
       END AS superhost_share
FROM ({newest_rows_sql(["host_is_superhost"])}) n GROUP BY city
"""

LICENSE_COVERAGE_SQL = f"""
SELECT city, status, count(*) AS listings, count(*) / sum(count(*)) OVER (PARTITION BY city) AS share FROM (
  SELECT city, CASE WHEN t IS NULL OR t = '' THEN 'missing' WHEN t = 'exempt' THEN 'exempt'
                    WHEN t = 'pending' THEN 'pending' ELSE 'registered' END AS status
  FROM (SELECT city, lower(regexp_replace(license, '^\\s+|\\s+$', '', 'g')) AS t FROM ({newest_rows_sql(["license"])}) n) a
) b GROUP BY city, status
"""

GEO_GRID_DENSITY_SQL = f"""
SELECT city, CAST(floor(lat * 100) AS INTEGER) AS cell_lat, CAST(floor(lon * 100) AS INTEGER) AS cell_lon, count(*) AS listings
FROM (SELECT city, TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon
      FROM ({newest_rows_sql(["latitude", "longitude"])}) n) x
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) GROUP BY ALL
"""

HOST_LISTINGS_COUNT_CHECK_SQL = f"""
SELECT host_id, max({INT_SQL.format(c="host_listings_count")}) AS stated_listings, count(*) AS found_listings,
       max({INT_SQL.format(c="host_listings_count")}) - count(*) AS difference
FROM ({newest_rows_sql(["host_listings_count"], keep_null_city=True)}) n GROUP BY host_id
"""

HOST_TENURE_PROFILE_SQL = f"""
SELECT city, count(*) AS hosts, avg(tenure_years) AS mean_tenure_years, median(tenure_years) AS median_tenure_years FROM (
  SELECT city, host_id, datediff('day', min(TRY_CAST(host_since AS DATE)), max(last_scraped)) / 365.25 AS tenure_years
  FROM ({newest_rows_sql(["host_since"])}) n GROUP BY city, host_id HAVING min(TRY_CAST(host_since AS DATE)) IS NOT NULL
) h GROUP BY city
"""

DUPLICATE_DESCRIPTIONS_SQL = f"""
SELECT id, min(id) OVER (PARTITION BY norm) AS group_id, count(*) OVER (PARTITION BY norm) AS group_size FROM (
  SELECT id, regexp_replace(regexp_replace(description, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS norm
  FROM ({newest_rows_sql(["description"], keep_null_city=True)}) n
) x WHERE norm IS NOT NULL AND norm <> '' QUALIFY count(*) OVER (PARTITION BY norm) >= 2
"""

BATHROOMS_FROM_TEXT_SQL = """
SELECT id, file_name, bathrooms_text,
       CASE WHEN regexp_matches(t, '^[0-9]+(\\.[0-9]+)?') THEN CAST(regexp_extract(t, '^[0-9]+(\\.[0-9]+)?', 0) AS DOUBLE)
            WHEN contains(t, 'half-bath') THEN 0.5 END AS bath_count,
       CASE WHEN t IS NOT NULL THEN contains(t, 'shared') END AS shared,
       TRY_CAST(bathrooms AS DOUBLE) AS bathrooms_reported
FROM (SELECT *, lower(regexp_replace(bathrooms_text, '^\\s+|\\s+$', '', 'g')) AS t FROM listing_snapshots) x
"""

LAYOUT_DRIFT_PROFILE_SQL = """
SELECT file_name, rows, missing_columns,
       CASE WHEN len(missing_columns) = 4 THEN 'narrow' ELSE 'wide' END AS layout FROM (
  SELECT file_name, count(*) AS rows,
         list_filter([CASE WHEN count(bathrooms) = 0 THEN 'bathrooms' END,
                      CASE WHEN count(number_of_reviews_ly) = 0 THEN 'number_of_reviews_ly' END,
                      CASE WHEN count(estimated_occupancy_l365d) = 0 THEN 'estimated_occupancy_l365d' END,
                      CASE WHEN count(estimated_revenue_l365d) = 0 THEN 'estimated_revenue_l365d' END],
                     lambda x: x IS NOT NULL) AS missing_columns
  FROM listing_snapshots GROUP BY file_name
) f
"""

FILE_ROW_COUNTS_SQL = """
SELECT 'listing_snapshots' AS table_name, file_name, count(*) AS rows, count(DISTINCT id) AS distinct_keys,
       max(landed_at) AS landed_at FROM listing_snapshots GROUP BY file_name
UNION ALL
SELECT 'calendar_days', file_name, count(*), count(DISTINCT (listing_id, date)), max(landed_at) FROM calendar_days GROUP BY file_name
UNION ALL
SELECT 'review_records', file_name, count(*), count(DISTINCT id), max(landed_at) FROM review_records GROUP BY file_name
"""

LATE_FILE_REPORT_SQL = """
WITH f AS (
  SELECT file_name, regexp_extract(file_name, '_([^_/]+)_listings\\.csv\\.gz$', 1) AS city,
         TRY_CAST(substr(file_name, 1, 10) AS DATE) AS file_date, modification_time
  FROM landed_files
  WHERE regexp_full_match(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}_[^_/]+_listings\\.csv\\.gz')
)
SELECT a.file_name, a.city, a.file_date, a.modification_time,
       (SELECT count(*) FROM f b WHERE b.city = a.city AND b.file_date > a.file_date
                                   AND b.modification_time < a.modification_time) AS newer_landed_before,
       (SELECT count(*) FROM f b WHERE b.city = a.city AND b.file_date > a.file_date
                                   AND b.modification_time < a.modification_time) > 0 AS late
FROM f a
"""


def _listing_quarantine_sql() -> str:
    from lodgekit.plans.curate import TYPED_NAMES, typed_listings_sql, usable_sql

    checks = ", ".join(f"CASE WHEN NOT ({usable_sql(c)}) THEN '{c}' END" for c in TYPED_NAMES)
    return f"""
SELECT id, file_name, _raw_ls AS last_scraped, reasons FROM (
  SELECT id, file_name, _raw_ls,
         list_filter([{checks}, CASE WHEN {usd_rate_sql("city")} IS NULL THEN 'city' END], lambda x: x IS NOT NULL) AS reasons
  FROM ({typed_listings_sql("CAST(last_scraped AS VARCHAR) AS _raw_ls")}) t
) q WHERE len(reasons) > 0
"""


LISTING_QUARANTINE_SQL = _listing_quarantine_sql()

LISTING_PRICE_HISTORY_SQL = f"""
SELECT id, last_scraped, price, lag(last_scraped) OVER w AS prev_last_scraped, lag(price) OVER w AS prev_price,
       price - lag(price) OVER w AS price_change
FROM (
  SELECT *, row_number() OVER (PARTITION BY id, last_scraped ORDER BY file_name DESC NULLS LAST, price DESC NULLS LAST) AS _rn
  FROM (SELECT id, file_name, TRY_CAST(last_scraped AS DATE) AS last_scraped, {strict_price_sql("price")} AS price
        FROM listing_snapshots) r WHERE price IS NOT NULL AND last_scraped IS NOT NULL
) x WHERE _rn = 1
WINDOW w AS (PARTITION BY id ORDER BY last_scraped)
"""

SNAPSHOT_CHURN_SQL = f"""
WITH p AS (
  SELECT DISTINCT id, {LISTING_CITY_SQL} AS city,
         CAST(date_trunc('month', TRY_CAST(substr(file_name, 1, 10) AS DATE)) AS DATE) AS snapshot_month
  FROM listing_snapshots
), p2 AS (SELECT * FROM p WHERE city IS NOT NULL AND snapshot_month IS NOT NULL),
m AS (SELECT city, snapshot_month, lag(snapshot_month) OVER (PARTITION BY city ORDER BY snapshot_month) AS prev_month
      FROM (SELECT DISTINCT city, snapshot_month FROM p2) d)
SELECT m.city, m.snapshot_month, m.prev_month,
       (SELECT count(*) FROM p2 WHERE p2.city = m.city AND p2.snapshot_month = m.snapshot_month) AS listings,
       (SELECT count(*) FROM p2 WHERE p2.city = m.city AND p2.snapshot_month = m.snapshot_month
          AND NOT EXISTS (SELECT 1 FROM p2 q WHERE q.city = m.city AND q.snapshot_month IS NOT DISTINCT FROM m.prev_month
                                              AND q.id = p2.id)) AS new_listings,
       (SELECT count(*) FROM p2 q WHERE q.city = m.city AND q.snapshot_month = m.prev_month
          AND NOT EXISTS (SELECT 1 FROM p2 WHERE p2.city = m.city AND p2.snapshot_month = m.snapshot_month
                                             AND p2.id = q.id)) AS gone_listings
FROM m
"""

REVENUE_BY_ROOM_TYPE_SQL = f"""
SELECT city, room_type, count(*) AS listings, sum(price * occupancy) AS total_actual_revenue,
       sum(price * 365.0) AS total_potential_revenue, median(price * occupancy) AS median_actual_revenue,
       CASE WHEN sum(price * 365.0) <> 0 THEN sum(price * occupancy) / sum(price * 365.0) END AS utilisation
FROM (SELECT c.*, n.room_type FROM ({CURATED_LISTINGS_SQL}) c
      LEFT JOIN ({newest_rows_sql(["room_type"], keep_null_city=True)}) n ON c.id = n.id) x
GROUP BY city, room_type
"""

NEIGHBOURHOOD_SUMMARY_SQL = f"""
SELECT city, neighbourhood_cleansed, count(*) AS listings, count(price_usd) AS priced_listings,
       median(price_usd) AS median_price_usd
FROM (SELECT city, neighbourhood_cleansed, {strict_price_sql("price")} * {usd_rate_sql("city")} AS price_usd
      FROM ({newest_rows_sql(["price"])}) n) x GROUP BY city, neighbourhood_cleansed
"""

HOST_RESPONSE_TREND_SQL = f"""
SELECT host_id, snapshot_month, listings, mean_response_rate, mean_acceptance_rate,
       lag(snapshot_month) OVER w AS prev_month,
       mean_response_rate - lag(mean_response_rate) OVER w AS response_rate_change,
       mean_acceptance_rate - lag(mean_acceptance_rate) OVER w AS acceptance_rate_change
FROM (
  SELECT host_id, snapshot_month, count(*) AS listings,
         avg(TRY_CAST(replace(host_response_rate, '%', '') AS DOUBLE)) AS mean_response_rate,
         avg(TRY_CAST(replace(host_acceptance_rate, '%', '') AS DOUBLE)) AS mean_acceptance_rate
  FROM (SELECT *, CAST(date_trunc('month', TRY_CAST(substr(file_name, 1, 10) AS DATE)) AS DATE) AS snapshot_month
        FROM listing_snapshots
        WHERE regexp_full_match(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}_[^_/]+_listings[.]csv[.]gz')) r
  GROUP BY host_id, snapshot_month
) m
WINDOW w AS (PARTITION BY host_id ORDER BY snapshot_month)
"""
