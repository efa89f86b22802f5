"""The download manifest as a catalog of snapshot files, and what is still missing.

Manifest URLs look like
`https://<host>/<country>/<region>/<city>/<YYYY-MM-DD>/data/<kind>.csv.gz`;
each lands as `<date>_<city>_<kind>.csv.gz`, or `<city>_reviews.csv.gz` for
reviews, which carry no date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.functions.parsing import to_date
from lodgekit.sources import tables


def snapshot_catalog(links: DataFrame) -> DataFrame:
    """One row per distinct non-empty URL: url, city, snapshot_date, kind, file_name."""
    urls = links.select(F.regexp_replace("url", r"^\s+|\s+$", "").alias("url")).where(F.col("url") != "").distinct()
    parts = F.split(F.col("url"), "/")
    city = F.get(parts, 5)
    date_text = F.get(parts, 6)
    kind = F.regexp_replace(F.element_at(parts, -1), r"\.csv\.gz$", "")
    file_name = F.when(kind == "reviews", F.concat(city, F.lit("_reviews.csv.gz"))).otherwise(
        F.concat_ws("_", date_text, city, F.concat(kind, F.lit(".csv.gz")))
    )
    return urls.select(
        "url",
        city.alias("city"),
        to_date(date_text).alias("snapshot_date"),
        kind.alias("kind"),
        file_name.alias("file_name"),
    )


def pending_snapshots(catalog: DataFrame, landed: DataFrame) -> DataFrame:
    """Catalog entries whose file name matches no landed file (exact, case-sensitive)."""
    return catalog.join(landed.select("file_name"), "file_name", "left_anti").select(
        "url", "city", "snapshot_date", "kind", "file_name"
    )


def file_name_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every file name of the raw tables with the fields its name carries.

    One row per (table_name, file_name): the city, snapshot date and kind
    read from `DATE_CITY_KIND.csv.gz` (reviews: `[DATE_]CITY_reviews.csv.gz`),
    NULL where the name does not fit.
    """
    from lodgekit.functions.naming import city_from_file_name, date_from_file_name

    parts = []
    for table, kind, dated in (
        (tables.LISTINGS, "listings", True),
        (tables.CALENDAR, "calendar", True),
        (tables.REVIEWS, "reviews", False),
    ):
        names = tables.read_table(spark, base_dir, table).select("file_name").distinct()
        parts.append(
            names.select(
                F.lit(table).alias("table_name"),
                "file_name",
                city_from_file_name("file_name", kind, dated).alias("city"),
                date_from_file_name("file_name", kind).alias("snapshot_date"),
                F.when(city_from_file_name("file_name", kind, dated).isNotNull(), F.lit(kind)).alias("kind"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def landed_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Files present in a landing folder (path, file_name, modification_time, length), without reading content."""
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .select(
            "path",
            F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
            F.col("modificationTime").alias("modification_time"),
            "length",
        )
    )


def run_file_name_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return file_name_fields(spark, base_dir)


def run_snapshot_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot_catalog(tables.snapshot_links(spark, base_dir))


def run_pending_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return pending_snapshots(snapshot_catalog(tables.snapshot_links(spark, base_dir)), tables.landed_files(spark, base_dir))


# Reference SQL (DuckDB) --------------------------------------------------------------------

SNAPSHOT_CATALOG_SQL = """
SELECT url, split_part(url, '/', 6) AS city, TRY_CAST(split_part(url, '/', 7) AS DATE) AS snapshot_date,
       regexp_replace(split_part(url, '/', -1), '\\.csv\\.gz$', '') AS kind,
       CASE WHEN regexp_replace(split_part(url, '/', -1), '\\.csv\\.gz$', '') = 'reviews'
            THEN split_part(url, '/', 6) || '_reviews.csv.gz'
            ELSE split_part(url, '/', 7) || '_' || split_part(url, '/', 6) || '_'
                 || regexp_replace(split_part(url, '/', -1), '\\.csv\\.gz$', '') || '.csv.gz' END AS file_name
FROM (SELECT DISTINCT trim(url) AS url FROM snapshot_links WHERE trim(url) <> '') u
"""

PENDING_SNAPSHOTS_SQL = f"""
SELECT * FROM ({SNAPSHOT_CATALOG_SQL}) c WHERE c.file_name NOT IN (SELECT file_name FROM landed_files)
"""

def _name_fields_sql(table: str, kind: str, dated: bool) -> str:
    date = "[0-9]{4}-[0-9]{2}-[0-9]{2}_"
    pattern = f"{date}[^_/]+_{kind}[.]csv[.]gz" if dated else f"({date})?[^_/]+_{kind}[.]csv[.]gz"
    city = f"CASE WHEN regexp_full_match(file_name, '{pattern}') THEN regexp_extract(file_name, '([^_/]+)_{kind}[.]csv[.]gz$', 1) END"
    snap = (
        f"CASE WHEN regexp_full_match(file_name, '{date}[^_/]+_{kind}[.]csv[.]gz') "
        "THEN TRY_CAST(substr(file_name, 1, 10) AS DATE) END"
    )
    return (
        f"SELECT '{table}' AS table_name, file_name, {city} AS city, {snap} AS snapshot_date, "
        f"CASE WHEN {city} IS NOT NULL THEN '{kind}' END AS kind FROM (SELECT DISTINCT file_name FROM {table}) f"
    )


FILE_NAME_FIELDS_SQL = "\nUNION ALL\n".join(
    [
        _name_fields_sql("listing_snapshots", "listings", True),
        _name_fields_sql("calendar_days", "calendar", True),
        _name_fields_sql("review_records", "reviews", False),
    ]
)
