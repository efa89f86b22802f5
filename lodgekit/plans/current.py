"""Current-state listing table, maintained by upserting landed snapshot files.

The state is two tables keyed by listing id:

* `current`: the newest raw row of each id (greatest `last_scraped`, then
  greatest file name, then greatest price text, NULL lowest) with its
  `first_seen` date;
* `sightings`: the distinct (id, file_name) pairs seen so far, from which
  `files_seen` is counted.

`merge_batch` folds a batch of raw rows into the state. Every step is a
maximum, minimum or set union, so merging a file twice, or files in any
order, gives the same state, and a late file with an older snapshot never
replaces a newer row.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.functions import parsing as P
from lodgekit.functions.naming import listing_city
from lodgekit.operators.dedup import latest_per_key
from lodgekit.session import output_path
from lodgekit.sources import tables
from lodgekit.sources.sinks import write_parquet
from lodgekit.plans.curate import LISTING_CITY_SQL

CURRENT_COLUMNS = ["id", "last_scraped", "file_name", "price_text", "host_id", "city", "first_seen", "files_seen"]


def _rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").cast("bigint").alias("id"),
        P.to_date("last_scraped").alias("last_scraped"),
        F.col("file_name"),
        F.col("price").alias("price_text"),
        F.col("host_id").cast("bigint").alias("host_id"),
    )


def merge_batch(current: DataFrame | None, sightings: DataFrame | None, batch_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold raw listing rows into (current, sightings); returns the new pair."""
    rows = _rows(batch_raw)
    cols = ["id", "last_scraped", "file_name", "price_text", "host_id"]
    candidates = rows if current is None else current.select(*cols).unionByName(rows)
    newest = latest_per_key(candidates, ["id"], ["last_scraped", "file_name", "price_text"])
    firsts = rows.select("id", F.col("last_scraped").alias("first_seen"))
    if current is not None:
        firsts = current.select("id", "first_seen").unionByName(firsts)
    first_seen = firsts.groupBy("id").agg(F.min("first_seen").alias("first_seen"))
    seen = rows.select("id", "file_name")
    if sightings is not None:
        seen = sightings.unionByName(seen)
    seen = seen.distinct()
    files_seen = seen.groupBy("id").agg(F.count("*").alias("files_seen"))
    new_current = (
        newest.join(first_seen, "id")
        .join(files_seen, "id")
        .withColumn("city", listing_city("file_name"))
        .select(*CURRENT_COLUMNS)
    )
    return new_current, seen


def current_listings(raw: DataFrame) -> DataFrame:
    """The state after merging all of `raw` at once (equal to any file-by-file merge)."""
    return merge_batch(None, None, raw)[0]


def file_batches(raw: DataFrame, batches: int) -> DataFrame:
    """(file_name, batch) in landing order: files split into `batches` consecutive groups.

    The window runs over the file list (one row per file), not over rows.
    """
    files = raw.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return files.withColumn("batch", F.ntile(batches).over(Window.orderBy("landed_at", "file_name")))


def upsert_files(spark: SparkSession, raw: DataFrame, state_dir: str, batches: int = 4) -> DataFrame:
    """Merge `raw` into a state kept under `state_dir`, batch by batch in landing order.

    Each merged state is written as a new version folder and read back, so
    a batch never reads and overwrites the same files and lineage stays one
    batch long. Returns the final `current` table.
    """
    plan = file_batches(raw, batches)
    current = sightings = None
    for k in range(1, batches + 1):
        # The file list has one row per file; Spark broadcasts it when its measured size allows.
        batch = raw.join(plan.where(F.col("batch") == k).select("file_name"), "file_name", "left_semi")
        new_current, new_seen = merge_batch(current, sightings, batch)
        version = os.path.join(state_dir, f"v{k:05d}")
        write_parquet(new_current, os.path.join(version, "current"))
        write_parquet(new_seen, os.path.join(version, "sightings"))
        current = spark.read.parquet(os.path.join(version, "current"))
        sightings = spark.read.parquet(os.path.join(version, "sightings"))
    return current


def host_portfolio(current: DataFrame) -> DataFrame:
    """Per host: listings, distinct non-NULL cities, their sorted list, and whether there are several."""
    return current.groupBy("host_id").agg(
        F.count("*").alias("listings"),
        F.count_distinct("city").alias("cities"),
        F.array_sort(F.collect_set("city")).alias("city_list"),
    ).withColumn("multi_city", F.col("cities") > 1)


def top_hosts_per_city(current: DataFrame, k: int = 10) -> DataFrame:
    """The `k` hosts with most current listings per city (ties: smaller host id)."""
    per_host = current.where(F.col("city").isNotNull()).groupBy("city", "host_id").agg(F.count("*").alias("listings"))
    w = Window.partitionBy("city").orderBy(F.col("listings").desc(), F.col("host_id").asc())
    return per_host.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def run_listing_current_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    state_dir = output_path(spark, f"current_state/{uuid.uuid4().hex}")
    return upsert_files(spark, tables.listing_snapshots(spark, base_dir), state_dir)


def run_host_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    return host_portfolio(current_listings(tables.listing_snapshots(spark, base_dir)))


def run_top_hosts_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_hosts_per_city(current_listings(tables.listing_snapshots(spark, base_dir)))


# Reference SQL (DuckDB) --------------------------------------------------------------------

LISTING_CURRENT_MERGE_SQL = f"""
SELECT id, last_scraped, file_name, price_text, host_id, {LISTING_CITY_SQL} AS city, first_seen, files_seen FROM (
  SELECT CAST(id AS BIGINT) AS id, TRY_CAST(last_scraped AS DATE) AS last_scraped, file_name, price AS price_text,
         CAST(host_id AS BIGINT) AS host_id,
         min(TRY_CAST(last_scraped AS DATE)) OVER (PARTITION BY id) AS first_seen,
         count(DISTINCT file_name) OVER (PARTITION BY id) AS files_seen,
         row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(last_scraped AS DATE) DESC NULLS LAST,
                            file_name DESC NULLS LAST, price DESC NULLS LAST) AS _rn
  FROM listing_snapshots
) r WHERE _rn = 1
"""

HOST_PORTFOLIO_SQL = f"""
SELECT host_id, count(*) AS listings, count(DISTINCT city) AS cities,
       list_sort(coalesce(list_distinct(list(city) FILTER (WHERE city IS NOT NULL)), [])) AS city_list,
       count(DISTINCT city) > 1 AS multi_city
FROM ({LISTING_CURRENT_MERGE_SQL}) c GROUP BY host_id
"""

TOP_HOSTS_PER_CITY_SQL = f"""
SELECT city, host_id, listings, CAST(rank AS INTEGER) AS rank FROM (
  SELECT city, host_id, count(*) AS listings,
         row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, host_id ASC) AS rank
  FROM ({LISTING_CURRENT_MERGE_SQL}) c WHERE city IS NOT NULL GROUP BY city, host_id
) r WHERE rank <= 10
"""
