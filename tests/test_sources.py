"""Sources and sinks: CSV round trips, drifting layouts, file names, the catalog."""

from __future__ import annotations

import gzip
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from lodgekit.functions.naming import calendar_city, listing_city, review_city
from lodgekit.plans import curate, markets, reviews
from lodgekit.sources import catalog, tables
from tests.conftest import assert_same_rows


def test_review_csv_export_reads_back_unchanged(spark, sf001):
    raw = tables.review_records(spark, sf001)
    out = tempfile.mkdtemp(prefix="lodgekit-export-")
    reviews.export_reviews_csv(raw, out)
    back = reviews.read_exported_reviews(spark, out)
    expected = reviews.tagged_reviews(raw).withColumn(
        "comments", F.when(F.col("comments") != "", F.col("comments"))
    )
    got = back.withColumn("comments", F.when(F.col("comments") != "", F.col("comments")))
    assert sorted(os.listdir(out))[0].startswith("_SUCCESS") or any(p.startswith("city=") for p in os.listdir(out))
    assert_same_rows(got.collect(), expected.collect())


def test_landed_reviews_partitioned_by_city(spark, sf001):
    raw = tables.review_records(spark, sf001)
    out = tempfile.mkdtemp(prefix="lodgekit-land-")
    reviews.land_reviews(raw, out)
    assert any(p.startswith("city=") for p in os.listdir(out))
    back = reviews.read_landed_reviews(spark, out)
    assert_same_rows(back.collect(), reviews.tagged_reviews(raw).collect())


def test_city_from_file_names(spark):
    names = [
        ("2025-09-01_new-york-city_listings.csv.gz",),
        ("paris_reviews.csv.gz",),
        ("2025-09-01_paris_reviews.csv.gz",),
        ("x.csv",),
        ("listings.csv.gz",),
        ("2025-09-01_tokyo_calendar.csv.gz",),
        (None,),
    ]
    df = spark.createDataFrame(names, "file_name string")
    got = df.select(
        "file_name", listing_city("file_name").alias("l"), review_city("file_name").alias("r"), calendar_city("file_name").alias("c")
    ).collect()
    by = {r["file_name"]: (r["l"], r["r"], r["c"]) for r in got}
    assert by["2025-09-01_new-york-city_listings.csv.gz"] == ("new-york-city", None, None)
    assert by["paris_reviews.csv.gz"] == (None, "paris", None)
    assert by["2025-09-01_paris_reviews.csv.gz"] == (None, "paris", None)
    assert by["x.csv"] == (None, None, None)
    assert by["listings.csv.gz"] == (None, None, None)
    assert by["2025-09-01_tokyo_calendar.csv.gz"] == (None, None, "tokyo")
    assert by[None] == (None, None, None)


def _write_gz(path: str, text: str) -> None:
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write(text)


def test_strict_typing_fails_on_a_bad_date(spark):
    import pytest

    from lodgekit.plans import curate

    # A made-up snapshot row whose date text is broken.
    raw = spark.createDataFrame([(1, "2025-13-45", "x_listings.csv.gz")], "id bigint, last_scraped string, file_name string")
    lenient = raw.selectExpr("try_cast(last_scraped AS DATE) AS d").collect()
    assert lenient == [(None,)]
    strict = raw.select(curate.typed_listing_columns(strict=True)[1])
    with pytest.raises(Exception) as err:
        strict.collect()
    assert "CAST" in str(err.value).upper()


def test_manifest_lines_lose_all_outer_white_space(spark):
    base = "https://data.example.com/a/b/paris/"
    links = spark.createDataFrame([(f"{base}2025-03-01/data/listings.csv.gz\r",), (f" {base}2025-03/data/listings.csv.gz\t",), ("\t",), (None,)], "url string")
    got = {(r["kind"], str(r["snapshot_date"])) for r in catalog.snapshot_catalog(links).collect()}
    assert got == {("listings", "2025-03-01"), ("listings", "None")}


def test_a_later_run_sees_new_data_and_leaves_earlier_results(spark, sf0001, sf001):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "listing_snapshots.parquet")
    shutil.copyfile(os.path.join(sf0001, "listing_snapshots.parquet"), path)
    first, stored = markets.run_market_size(spark, folder), curate.run_curate_listings(spark, folder)
    small, rows = first.agg(F.sum("number_of_listings_per_city")).first()[0], stored.count()
    shutil.copyfile(os.path.join(sf001, "listing_snapshots.parquet"), path)
    spark.catalog.refreshByPath(folder)
    assert markets.run_market_size(spark, folder).agg(F.sum("number_of_listings_per_city")).first()[0] > small
    curate.run_curate_listings(spark, folder)
    assert stored.count() == rows
