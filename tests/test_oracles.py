"""Each query against its reference SQL in DuckDB, on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from lodgekit.plans import amenities, calendar, calendar_history, current, curate, geo, host_networks, listing_history, listings, markets, nights, pricing, reports, reviews
from lodgekit.sources import catalog
from tests.conftest import assert_same_rows, data_root, duck_for

CASES = {
    "curate_listings": (curate.run_curate_listings, curate.CURATED_LISTINGS_SQL),
    "curate_calendar": (curate.run_curate_calendar, curate.CURATED_CALENDAR_SQL),
    "latest_local_price": (curate.run_latest_local_price, curate.LATEST_LOCAL_PRICE_SQL),
    "market_size": (markets.run_market_size, markets.MARKET_SIZE_SQL),
    "listing_month_nights": (markets.run_listing_month_nights, markets.LISTING_MONTH_NIGHTS_SQL),
    "monthly_bookings": (markets.run_monthly_bookings, markets.MONTHLY_BOOKINGS_SQL),
    "host_scorecard": (markets.run_host_scorecard, markets.HOST_SCORECARD_SQL),
    "cities_by_rating": (markets.run_cities_by_rating, markets.CITIES_BY_RATING_SQL),
    "cities_by_response_time": (markets.run_cities_by_response_time, markets.CITIES_BY_RESPONSE_TIME_SQL),
    "revenue_summary": (markets.run_revenue_summary, markets.REVENUE_SUMMARY_SQL),
    "column_maxima": (markets.run_column_maxima, markets.COLUMN_MAXIMA_SQL),
    "extract_run": (curate.run_extract, curate.EXTRACT_RUN_SQL),
    "unavailable_nights": (curate.run_unavailable_nights, curate.UNAVAILABLE_NIGHTS_SQL),
    "city_from_file": (catalog.run_file_name_fields, catalog.FILE_NAME_FIELDS_SQL),
    "listings_in_band": (pricing.run_listings_in_band, pricing.LISTINGS_IN_BAND_SQL),
    "typed_listings": (curate.run_typed_listings, curate.TYPED_LISTINGS_SQL),
    "complete_rows": (curate.run_complete_rows, curate.COMPLETE_ROWS_SQL),
    "priced_listings": (curate.run_priced_listings, curate.PRICED_LISTINGS_SQL),
    "row_counts": (markets.run_row_counts, markets.ROW_COUNTS_SQL),
    "city_scorecard": (markets.run_city_scorecard, reports.CITY_SCORECARD_SQL),
    "attach_quartiles": (pricing.run_attach_quartiles, pricing.ATTACH_QUARTILES_SQL),
    "band_profile": (pricing.run_band_profile, pricing.BAND_PROFILE_SQL),
    "distinct_bands": (pricing.run_distinct_bands, pricing.DISTINCT_BANDS_SQL),
    "price_quartiles": (pricing.run_price_quartiles, pricing.PRICE_QUARTILES_SQL),
    "tier_price": (pricing.run_tier_price, pricing.TIER_PRICE_SQL),
    "tier_features": (pricing.run_tier_features, pricing.TIER_FEATURES_SQL),
    "guest_price_mean": (pricing.run_guest_price_mean, pricing.GUEST_PRICE_MEAN_SQL),
    "guest_price_percentiles": (pricing.run_guest_price_percentiles, pricing.GUEST_PRICE_PERCENTILES_SQL),
    "guest_price_rank": (pricing.run_guest_price_rank, pricing.GUEST_PRICE_RANK_SQL),
    "price_outliers": (pricing.run_price_outliers, pricing.PRICE_OUTLIERS_SQL),
    "listing_preview": (pricing.run_listing_preview, pricing.LISTING_PREVIEW_SQL),
    "price_parse_audit": (pricing.run_price_parse_audit, pricing.PRICE_PARSE_AUDIT_SQL),
    "city_price_index": (pricing.run_city_price_index, pricing.CITY_PRICE_INDEX_SQL),
    "market_report": (reports.run_market_report, reports.MARKET_REPORT_SQL),
    "host_report": (reports.run_host_report, reports.HOST_REPORT_SQL),
    "revenue_report": (reports.run_revenue_report, reports.REVENUE_REPORT_SQL),
    "same_price_report": (reports.run_same_price_report, reports.SAME_PRICE_REPORT_SQL),
    "tier_report": (reports.run_tier_report, reports.TIER_REPORT_SQL),
    "availability_profile": (listings.run_availability_profile, listings.AVAILABILITY_PROFILE_SQL),
    "minimum_stay_profile": (listings.run_minimum_stay_profile, listings.MINIMUM_STAY_PROFILE_SQL),
    "room_type_mix": (listings.run_room_type_mix, listings.ROOM_TYPE_MIX_SQL),
    "superhost_share": (listings.run_superhost_share, listings.SUPERHOST_SHARE_SQL),
    "license_coverage": (listings.run_license_coverage, listings.LICENSE_COVERAGE_SQL),
    "geo_grid_density": (listings.run_geo_grid_density, listings.GEO_GRID_DENSITY_SQL),
    "host_listings_count_check": (listings.run_host_listings_count_check, listings.HOST_LISTINGS_COUNT_CHECK_SQL),
    "host_tenure_profile": (listings.run_host_tenure_profile, listings.HOST_TENURE_PROFILE_SQL),
    "host_response_trend": (listings.run_host_response_trend, listings.HOST_RESPONSE_TREND_SQL),
    "duplicate_descriptions": (listings.run_duplicate_descriptions, listings.DUPLICATE_DESCRIPTIONS_SQL),
    "bathrooms_from_text": (listings.run_bathrooms_from_text, listings.BATHROOMS_FROM_TEXT_SQL),
    "layout_drift_profile": (listings.run_layout_drift_profile, listings.LAYOUT_DRIFT_PROFILE_SQL),
    "file_row_counts": (listings.run_file_row_counts, listings.FILE_ROW_COUNTS_SQL),
    "late_file_report": (listings.run_late_file_report, listings.LATE_FILE_REPORT_SQL),
    "listing_quarantine": (listings.run_listing_quarantine, listings.LISTING_QUARANTINE_SQL),
    "listing_price_history": (listings.run_listing_price_history, listings.LISTING_PRICE_HISTORY_SQL),
    "snapshot_churn": (listings.run_snapshot_churn, listings.SNAPSHOT_CHURN_SQL),
    "revenue_by_room_type": (listings.run_revenue_by_room_type, listings.REVENUE_BY_ROOM_TYPE_SQL),
    "neighbourhood_summary": (listings.run_neighbourhood_summary, listings.NEIGHBOURHOOD_SUMMARY_SQL),
    "calendar_forward_revenue": (calendar.run_calendar_forward_revenue, calendar.CALENDAR_FORWARD_REVENUE_SQL),
    "calendar_occupancy_vs_estimate": (
        calendar.run_calendar_occupancy_vs_estimate,
        calendar.CALENDAR_OCCUPANCY_VS_ESTIMATE_SQL,
    ),
    "lead_time_availability": (calendar.run_lead_time_availability, calendar.LEAD_TIME_AVAILABILITY_SQL),
    "calendar_orphans": (calendar.run_calendar_orphans, calendar.CALENDAR_ORPHANS_SQL),
    "reviews_landing": (reviews.run_reviews_landing, reviews.TAGGED_REVIEWS_SQL),
    "review_monthly_volume": (reviews.run_review_monthly_volume, reviews.REVIEW_MONTHLY_VOLUME_SQL),
    "reviewer_activity": (reviews.run_reviewer_activity, reviews.REVIEWER_ACTIVITY_SQL),
    "frequent_reviewers": (reviews.run_frequent_reviewers, reviews.FREQUENT_REVIEWERS_SQL),
    "review_text_stats": (reviews.run_review_text_stats, reviews.REVIEW_TEXT_STATS_SQL),
    "review_count_reconciliation": (reviews.run_review_count_reconciliation, reviews.REVIEW_COUNT_RECONCILIATION_SQL),
    "review_recency_activity": (reviews.run_review_recency_activity, reviews.REVIEW_RECENCY_ACTIVITY_SQL),
    "snapshot_catalog": (catalog.run_snapshot_catalog, catalog.SNAPSHOT_CATALOG_SQL),
    "pending_snapshots": (catalog.run_pending_snapshots, catalog.PENDING_SNAPSHOTS_SQL),
    "listing_current_merge": (current.run_listing_current_merge, current.LISTING_CURRENT_MERGE_SQL),
    "host_portfolio": (current.run_host_portfolio, current.HOST_PORTFOLIO_SQL),
    "top_hosts_per_city": (current.run_top_hosts_per_city, current.TOP_HOSTS_PER_CITY_SQL),
    "amenity_frequency": (amenities.run_amenity_frequency, amenities.AMENITY_FREQUENCY_SQL),
    "amenity_price_premium": (amenities.run_amenity_price_premium, amenities.AMENITY_PRICE_PREMIUM_SQL),
    "booked_stretches": (calendar.run_booked_stretches, calendar.BOOKED_STRETCHES_SQL),
    "seasonal_price_profile": (calendar.run_seasonal_price_profile, calendar.SEASONAL_PRICE_PROFILE_SQL),
    "booking_pace": (calendar_history.run_booking_pace, calendar_history.BOOKING_PACE_SQL),
    "calendar_price_changes": (calendar_history.run_calendar_price_changes, calendar_history.CALENDAR_PRICE_CHANGES_SQL),
    "unbookable_gaps": (nights.run_unbookable_gaps, nights.UNBOOKABLE_GAPS_SQL),
    "demand_peaks": (nights.run_demand_peaks, nights.DEMAND_PEAKS_SQL),
    "price_cut_effect": (nights.run_price_cut_effect, nights.PRICE_CUT_EFFECT_SQL),
    "occupancy_history": (nights.run_occupancy_history, nights.OCCUPANCY_HISTORY_SQL),
    "operator_networks": (host_networks.run_operator_networks, host_networks.OPERATOR_NETWORKS_SQL),
    "listing_versions": (listing_history.run_listing_versions, listing_history.LISTING_VERSIONS_SQL),
    "revenue_estimate_check": (listing_history.run_revenue_estimate_check, listing_history.REVENUE_ESTIMATE_CHECK_SQL),
    "curation_coverage": (listing_history.run_curation_coverage, listing_history.CURATION_COVERAGE_SQL),
    "all_reports": (reports.run_all_reports, reports.ALL_REPORTS_SQL),
    "nearby_price_comparison": (geo.run_nearby_price_comparison, geo.NEARBY_PRICE_COMPARISON_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, spark, sf001, duck001):
    job, sql = CASES[name]
    df = job(spark, sf001)
    expected = duck001.sql(sql)
    assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
    assert_same_rows(df.collect(), expected.fetchall(), df.columns)


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(name, spark, odd_dir):
    # The odd tables hold NULLs, repeated rows and repeated keys.
    job, sql = CASES[name]
    df = job(spark, odd_dir)
    expected = duck_for(odd_dir).sql(sql)
    assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
    assert_same_rows(df.collect(), expected.fetchall(), df.columns)
