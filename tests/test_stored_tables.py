"""Stored tables: only what changed is written, replaced files are noticed, and reports are made again only when they must."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from lodgekit.plans import curate, pricing, refresh, reports, thresholds
from lodgekit.sources import tables

from .conftest import assert_same_rows


def stored_files(location):
    return {os.path.join(d, f) for d, _, names in os.walk(location) for f in names if f.startswith("part-") and "_part=" in d}


def test_a_new_listing_rewrites_one_part_only(spark, sf001, tmp_path):
    raw, landing, location = tables.listing_snapshots(spark, sf001), str(tmp_path / "landing"), str(tmp_path / "stored")
    one = curate.curated_listings(raw).orderBy("id").first()["id"]
    raw.where(F.col("id") != one).write.parquet(landing)
    assert curate.refresh_listings(spark, landing, location)[1]
    before = stored_files(location)
    raw.where(F.col("id") == one).coalesce(1).write.mode("append").parquet(landing)
    table, changed = curate.refresh_listings(spark, landing, location)
    new = stored_files(location) - before
    assert changed and len({os.path.dirname(f) for f in new}) == 1
    assert [len(r["parts"]) for r in table.log()] == [curate.LISTING_PARTS, 1]
    assert_same_rows(table.read().select(*curate.CURATED_COLUMNS).collect(), curate.curated_listings(raw).collect())


def test_unchanged_input_is_not_read_again_and_replaced_files_are_noticed(spark, sf0001, sf001, tmp_path):
    source, location = str(tmp_path / "listing_snapshots.parquet"), str(tmp_path / "stored")
    shutil.copyfile(os.path.join(sf0001, "listing_snapshots.parquet"), source)
    curate.refresh_listings(spark, source, location)
    files = stored_files(location)
    table, changed = curate.refresh_listings(spark, source, location)
    assert not changed and stored_files(location) == files and len(table.log()) == 1
    shutil.copyfile(os.path.join(sf001, "listing_snapshots.parquet"), source)
    spark.catalog.refreshByPath(str(tmp_path))
    table, changed = curate.refresh_listings(spark, source, location)
    assert changed
    assert table.read().count() == curate.curated_listings(tables.listing_snapshots(spark, sf001)).count()


def test_a_failed_run_changes_nothing_and_can_be_repeated(spark, sf001, tmp_path):
    raw = tables.listing_snapshots(spark, sf001)
    table = curate.stored_candidates(spark, str(tmp_path))
    curate.fold_listings(table, raw.where("id % 2 = 0"), 0)
    shutil.copytree(os.path.join(str(tmp_path), "run-0000000000"), os.path.join(str(tmp_path), "run-0000000001"))  # left by a run that never logged
    half = table.read().count()
    for _ in range(2):
        curate.fold_listings(table, raw.where("id % 2 = 1"), 1)
    assert half < table.read().count() == curate.curated_listings(raw).count()


def test_reports_are_rebuilt_only_when_their_tables_change(spark, sf0001, tmp_path):
    landing = {n: str(tmp_path / n) for n in ("listings", "calendar")}
    raw = {"listings": tables.listing_snapshots(spark, sf0001), "calendar": tables.calendar_days(spark, sf0001)}
    for name, rows in raw.items():
        rows.where("file_name < '2025-12'" if name == "listings" else "listing_id % 3 > 0").write.parquet(landing[name])

    def run():
        found = refresh.refresh_reports(spark, landing["listings"], landing["calendar"], str(tmp_path / "kept"))
        return found, {r["report"] for r in found.where("rebuilt").select("report").distinct().collect()}

    assert run()[1] == set(reports.REPORTS)
    assert run()[1] == set()
    raw["calendar"].where("listing_id % 3 = 0").write.mode("append").parquet(landing["calendar"])
    assert run()[1] == {"market_report"}
    raw["listings"].where("file_name >= '2025-12'").write.mode("append").parquet(landing["listings"])
    found, rebuilt = run()
    assert rebuilt == set(reports.REPORTS)
    want = reports.all_reports(spark, raw["listings"], raw["calendar"], str(tmp_path / "whole"))
    assert_same_rows(found.drop("rebuilt").where("report <> 'tier_report'").collect(), want.where("report <> 'tier_report'").collect())


def test_ties_without_a_known_rate_go_to_the_higher_stated_price(spark, sf001):
    raw = tables.listing_snapshots(spark, sf001)
    kept = curate.curation_candidates(raw).select("id", "file_name").first()
    row = raw.where((F.col("id") == kept["id"]) & (F.col("file_name") == kept["file_name"])).limit(1)
    lisbon = row.withColumn("file_name", F.lit("2025-09-01_lisbon_listings.csv.gz")).drop("price", "accommodates")
    tied = lisbon.selectExpr("*", "'$900.00' AS price", "'1' AS accommodates").union(lisbon.selectExpr("*", "'$100.00' AS price", "'8' AS accommodates"))
    assert [(r["price"], r["accommodates"]) for r in curate.curated_listings(tied).collect()] == [(None, 1.0)]


def test_thresholds_follow_new_files_through_sketches(spark, sf001, tmp_path):
    raw, landing = tables.listing_snapshots(spark, sf001), str(tmp_path / "landing")

    def near(found, values, columns):
        """Every threshold lies within a hundredth of the rows of its place."""
        by_city = {}
        for city, value in values.collect():
            by_city.setdefault(city, []).append(value)
        for r in found.collect():
            for name, q in columns.items():
                below, upto = (sum(v < r[name] for v in by_city[r["city"]]), sum(v <= r[name] for v in by_city[r["city"]]))
                assert below - 1 <= (q + 0.01) * len(by_city[r["city"]]) and upto + 1 >= (q - 0.01) * len(by_city[r["city"]])
        assert {r["city"] for r in found.collect()} == set(by_city)

    for step in ("file_name < '2025-09'", "file_name >= '2025-09'"):
        raw.where(step).write.mode("append").parquet(landing)
        seen = spark.read.parquet(landing)
        guests = thresholds.stored_guest_price_percentiles(spark, landing, str(tmp_path / "guests"))
        near(guests, pricing.guest_prices(seen).select("city", "price_per_guest"), {"p25": 0.25, "p90": 0.9})
        listings, _ = curate.refresh_listings(spark, landing, str(tmp_path / "listings"))
        prices = thresholds.stored_price_quartiles(listings, str(tmp_path / "prices"))
        near(prices, listings.read().where("price IS NOT NULL").select("city", "price"), {"price_25": 0.25, "price_75": 0.75})
    files = stored_files(str(tmp_path))
    thresholds.stored_price_quartiles(listings, str(tmp_path / "prices")).collect()
    assert stored_files(str(tmp_path)) == files
