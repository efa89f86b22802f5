"""Plan shape and properties: pruning, shuffles, no Python evaluation, invariants."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from lodgekit.plans import curate, listings, pricing
from lodgekit.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(df) -> list[str]:
    """Column lists the Parquet scans of `df` read (the session prints plans untruncated)."""
    return re.findall(r"ReadSchema: struct<([^\n]*)>", df._jdf.queryExecution().executedPlan().toString())


def test_calendar_curation_has_no_shuffle_and_prunes(spark, sf001):
    df = curate.curated_calendar(tables.calendar_days(spark, sf001))
    plan = _plan(df)
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(available), EqualTo(available,f)]" in plan
    (schema,) = _read_schemas(df)
    assert "price" not in schema and "minimum_nights" not in schema


def test_listing_curation_shuffles_once_and_limits_early(spark, sf001):
    spark.catalog.clearCache()  # plan from the raw scan, not from a cached copy
    df = curate.curated_listings(tables.listing_snapshots(spark, sf001))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    executed = _plan(df)
    assert executed.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan or "WindowGroupLimit" in executed
    schemas = _read_schemas(df)
    assert len(schemas) == 1
    cols = set(re.findall(r"(\w+):", schemas[0]))
    assert "description" not in cols and "host_about" not in cols and "listing_url" not in cols


def test_profiles_read_only_their_columns(spark, sf001):
    df = listings.room_type_mix(tables.listing_snapshots(spark, sf001))
    for schema in _read_schemas(df):
        assert set(re.findall(r"(\w+):", schema)) <= {"id", "last_scraped", "file_name", "room_type"}


def test_batch_plans_run_no_python(spark, sf001):
    raw = tables.listing_snapshots(spark, sf001)
    for df in (pricing.guest_price_rank(raw), pricing.band_profile(curate.curated_listings(raw))):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_latest_row_does_not_depend_on_partitioning(spark, sf001):
    raw = tables.listing_snapshots(spark, sf001)
    a = curate.curated_listings(raw).collect()
    b = curate.curated_listings(raw.repartition(7, F.rand(3))).collect()
    c = curate.curated_listings(raw.unionByName(raw)).collect()
    assert sorted(a, key=str) == sorted(b, key=str) == sorted(c, key=str)


def test_quartiles_keep_rows_and_tiers_sum_to_city_size(spark, sf001):
    cur = curate.curated_listings(tables.listing_snapshots(spark, sf001))
    tiered = pricing.attach_quartiles(cur)
    assert tiered.count() == cur.count()
    sizes = {r["city"]: r["n"] for r in cur.groupBy("city").agg(F.count("*").alias("n")).collect()}
    tier_sizes = {}
    for r in pricing.tier_summary(cur).collect():
        tier_sizes[r["city"]] = tier_sizes.get(r["city"], 0) + r["listings"]
    assert tier_sizes == sizes


def test_prices_lie_within_their_band(spark, sf001):
    cur = curate.curated_listings(tables.listing_snapshots(spark, sf001))
    banded = pricing.with_band(cur).join(pricing.distinct_bands(cur), "bin")
    outside = banded.where((F.col("price") < F.col("lower_bound")) | (F.col("price") >= F.col("upper_bound")))
    assert outside.count() == 0


def test_report_plans_stay_in_the_jvm(spark, sf001):
    from lodgekit.plans import amenities, calendar, geo, markets, reports, reviews

    jobs = [
        markets.run_revenue_summary, markets.run_host_scorecard, markets.run_monthly_bookings,
        reports.run_same_price_report, reports.run_tier_report, listings.run_availability_profile,
        listings.run_snapshot_churn, calendar.run_calendar_forward_revenue, reviews.run_review_text_stats,
        reviews.run_review_count_reconciliation, amenities.run_amenity_price_premium, geo.run_nearby_price_comparison,
    ]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_no_cross_or_nested_loop_joins(spark, sf001):
    from lodgekit.plans import amenities, calendar, current, geo, markets, reports, reviews

    jobs = [
        geo.run_nearby_price_comparison, amenities.run_amenity_price_premium, reviews.run_review_count_reconciliation,
        reviews.run_review_recency_activity, reviews.run_frequent_reviewers, markets.run_city_scorecard,
        listings.run_late_file_report, listings.run_snapshot_churn, calendar.run_calendar_orphans,
        current.run_top_hosts_per_city, reports.run_tier_report, pricing.run_price_outliers,
    ]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, job.__name__


def test_rows_that_pass_quarantine_are_curated(spark, sf0001, tmp_path):
    raw = tables.listing_snapshots(spark, sf0001)
    listings.quarantine_and_curate(raw, f"{tmp_path}/rejected", f"{tmp_path}/listings")
    rejected, stored = spark.read.parquet(f"{tmp_path}/rejected"), spark.read.parquet(f"{tmp_path}/listings")
    priced = curate.curated_listings(raw).where("price IS NOT NULL")
    assert 0 < rejected.count() < raw.count()
    assert stored.count() > 0
    assert sorted(map(str, stored.collect())) == sorted(map(str, priced.collect()))


def test_extraction_reports_its_time(spark, sf0001, capsys):
    assert curate.run_extract(spark, sf0001).count() == 2
    assert re.search(r"extraction took \d+\.\d s", capsys.readouterr().err)
