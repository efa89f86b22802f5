"""Raw tables as a CSV reader delivers them, stored as Parquet in one folder.

`<base>/<name>.parquet` for listing_snapshots, calendar_days, calendar_history,
review_records, snapshot_links and landed_files. Every column is kept as delivered; typing
happens in the curation jobs so that a bad value never fails a scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LISTINGS = "listing_snapshots"
CALENDAR = "calendar_days"
CALENDAR_HISTORY = "calendar_history"
REVIEWS = "review_records"
LINKS = "snapshot_links"
LANDED = "landed_files"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table of a folder."""
    return spark.read.parquet(table_path(base_dir, name))


def listing_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LISTINGS)


def calendar_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CALENDAR)


def calendar_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CALENDAR_HISTORY)


def review_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, REVIEWS)


def snapshot_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LINKS)


def landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LANDED)
