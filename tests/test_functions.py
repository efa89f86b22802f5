"""Column functions on edge cases, and the scorecard cases with order really checked."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from lodgekit.functions import parsing as P
from lodgekit.functions.bands import band_label, listing_tier, price_band
from lodgekit.functions.text import amenity_count, amenity_count_json, amenity_names, squash_whitespace
from lodgekit.plans import markets


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_strict_price(spark):
    good = ["$1,234.50", "$85", "$0.00", "$1,000,000.5"]
    bad = ["$1234.00", "85.00", "-$5.00", "$85.555", "$1,000,000,000.00", "", " $85.00", None, "on request"]
    assert _one_col(spark, good, P.parse_price) == [1234.5, 85.0, 0.0, 1000000.5]
    assert _one_col(spark, bad, P.parse_price) == [None] * len(bad)


def test_loose_price_and_forms(spark):
    assert _one_col(spark, ["$1234.00", "85.00", "on request", " $1|200 ", None], P.parse_price_loose) == [
        1234.0, 85.0, None, 1200.0, None,
    ]
    assert _one_col(spark, [None, "$1,234.00", "$1234.00", "on request"], P.price_form) == [
        "missing", "strict", "loose", "unparseable",
    ]


def test_percent_and_response_hours(spark):
    assert _one_col(spark, ["95%", "N/A", None, "100%"], P.parse_percent) == [95.0, None, None, 100.0]
    labels = ["within an hour", "within a few hours", "within a day", "a few days or more", "N/A", "soon", None, "N/a"]
    assert _one_col(spark, labels, P.response_hours) == [1, 6, 24, 48, 72, None, None, None]


def test_usd_conversion(spark):
    df = spark.createDataFrame([(100.0, "london"), (100.0, ""), (100.0, "lisbon"), (100.0, None)], "p double, c string")
    got = [r[0] for r in df.select(P.to_usd("p", "c")).collect()]
    assert got[0] == pytest.approx(134.7) and got[1:] == [None, None, None]
    rates = {"": 1.0}
    assert [r[0] for r in df.select(P.to_usd("p", "c", rates)).collect()] == [None, 100.0, None, None]


def test_amenity_counts(spark):
    values = ["[]", '["a, b","c"]', None, '["Wifi", "Soap, shampoo", "TV"]']
    assert _one_col(spark, values, amenity_count) == [1, 3, None, 4]
    assert _one_col(spark, values, amenity_count_json) == [0, 2, None, 3]


def test_price_bands_and_labels(spark):
    prices = [0.0, 0.99, 1.0, 9.99, 10.0, 100.0, 1000.0, 999.9999999, None]
    assert _one_col(spark, prices, price_band, "double") == [0, 0, 1, 1, 2, 3, 4, 3, None]
    df = spark.createDataFrame([(0,), (1,), (2,), (4,)], "b int")
    assert [r[0] for r in df.select(band_label("b")).collect()] == ["0-1", "1-10", "10-100", "1000-10000"]


def test_tiers(spark):
    rows = [(10.0, 10.0, 50.0), (50.0, 10.0, 50.0), (30.0, 30.0, 30.0), (None, 10.0, 50.0), (20.0, None, None)]
    df = spark.createDataFrame(rows, "p double, lo double, hi double")
    got = [r[0] for r in df.select(listing_tier("p", "lo", "hi")).collect()]
    assert got == ["budget", "luxury", "budget", "mid", "mid"]


def test_price_per_guest_division(spark):
    df = spark.createDataFrame([(100.0, 4), (100.0, 0)], "p double, a int")
    assert [r[0] for r in df.select(F.try_divide("p", "a")).collect()] == [25.0, None]


def test_whitespace_squash(spark):
    # Made-up description text with tabs, line breaks and a tag.
    got = _one_col(spark, ["  a\tb\n\n c <br />  ", "", None], squash_whitespace)
    assert got == ["a b c <br />", "", None]


def test_host_scorecard_means(spark):
    schema = (
        "city string, host_acceptance_rate double, host_response_rate double, host_response_time string, "
        + ", ".join(f"{c} double" for c in markets.REVIEW_SCORES)
    )
    rows = [("Paris", 0.8, 100.0, "within an hour", *[5.0] * 7), ("Paris", 0.4, 50.0, "within a day", *[3.0] * 7)]
    got = markets.host_scorecard(spark.createDataFrame(rows, schema))
    expected = spark.createDataFrame(
        [("Paris", 0.6, 75.0, 12.5, *[4.0] * 7)],
        "city string, " + ", ".join(f"avg_{c} double" for c in markets.HOST_MEASURES),
    )
    assertDataFrameEqual(got, expected, rtol=1e-9)


def test_cities_by_rating_order_is_checked(spark):
    schema = (
        "city string, host_acceptance_rate double, host_response_rate double, host_response_time string, "
        + ", ".join(f"{c} double" for c in markets.REVIEW_SCORES)
    )
    rows = [("City A", 1.0, 100.0, "within an hour", *[5.0] * 7), ("City B", 1.0, 100.0, "within an hour", *[2.0] * 7)]
    got = markets.cities_by_rating(markets.host_scorecard(spark.createDataFrame(rows, schema))).orderBy("position")
    expected = spark.createDataFrame([("City B", 2.0, 1), ("City A", 5.0, 2)], "city string, avg_review_scores_rating double, position int")
    assertDataFrameEqual(got, expected, checkRowOrder=True)


def test_monthly_mean_ignores_listings_without_bookings(spark):
    # Three listings in one month with 3, 1 and 0 booked nights: the mean is 2.0.
    rows = [(1, "2025-01-0%d" % d, "f", "paris") for d in (1, 2, 3)] + [(2, "2025-01-05", "f", "paris")]
    cal = spark.createDataFrame(rows, "listing_id bigint, date string, available string, city string").withColumn(
        "date", F.to_date("date")
    )
    got = markets.monthly_bookings(cal).collect()
    assert [(r["city"], str(r["booking_month"]), r["avg_booking_per_listing"], r["position"]) for r in got] == [
        ("paris", "2025-01-01", 2.0, 1)
    ]


def test_strict_price_agrees_with_a_plain_python_reading(spark):
    import re

    from hypothesis import given, settings
    from hypothesis import strategies as st

    pattern = re.compile(r"\$[0-9]{1,3}(,[0-9]{3}){0,2}(\.[0-9]{1,2})?")

    def expected(text):
        if text is None or not pattern.fullmatch(text):
            return None
        return float(text.replace("$", "").replace(",", ""))

    texts = st.lists(st.one_of(st.none(), st.text(alphabet="$,.0123456789 -|", max_size=14)), min_size=50, max_size=200)

    @settings(max_examples=4, deadline=None)
    @given(texts)
    def check(values):
        got = _one_col(spark, values, P.parse_price)
        assert got == [expected(v) for v in values]

    check()


def test_curation_options(spark):
    from lodgekit.plans import curate

    # Made-up raw rows: one complete listing in a city without a known rate.
    cols = {
        "id": "bigint", "last_scraped": "string", "price": "string", "accommodates": "string", "bedrooms": "string",
        "bathrooms": "string", "estimated_occupancy_l365d": "string", "host_id": "bigint",
        "host_acceptance_rate": "string", "host_response_rate": "string", "host_response_time": "string",
        **{c: "string" for c in curate.REVIEW_SCORES}, **{c: "string" for c in curate.REVIEW_COUNTS},
        "amenities": "string", "file_name": "string",
    }
    values = [1, "2025-06-01", "$100.00", "2", "1", "1", "100", 7, "90%", "95%", "within an hour",
              *["4.5"] * 7, *["3"] * 4, "[]", "2025-06-01_lisbon_listings.csv.gz"]
    raw = spark.createDataFrame([tuple(values)], ", ".join(f"{k} {v}" for k, v in cols.items()))
    plain = curate.curated_listings(raw).first()
    assert plain["price"] is None and plain["amenities_count"] == 1
    priced = curate.curated_listings(raw, default_rate=1.0, json_amenities=True).first()
    assert priced["price"] == 100.0 and priced["amenities_count"] == 0


def test_exact_tier_thresholds_and_approximate_medians(spark, sf001):
    from lodgekit.plans import curate, markets, pricing
    from lodgekit.sources import tables

    cur = curate.curated_listings(tables.listing_snapshots(spark, sf001))
    exact = {r["city"]: (r["price_25"], r["price_75"]) for r in pricing.price_quartiles(cur, exact=True).collect()}
    sketch = {r["city"]: (r["price_25"], r["price_75"]) for r in pricing.price_quartiles(cur).collect()}
    assert exact == sketch  # small cities: the sketch is exact
    approx = {r["city"]: r["median_price"] for r in markets.revenue_summary(cur, approximate_medians=True).collect()}
    prices = {}
    for r in cur.where("price IS NOT NULL").collect():
        prices.setdefault(r["city"], []).append(r["price"])
    for city, vs in prices.items():
        assert approx[city] in vs


def test_texts_that_only_look_like_values_are_null(spark):
    rows = [("$10.00\n", "100d", "2015"), ("$10.00", "100", "2015-03-01"), (" $10.00", "0x1p3", "2015-03"), ("$1,0", "1.5f", "2015-02-30")]
    df = spark.createDataFrame(rows, "p string, n string, d string")
    got = df.select(P.parse_price("p"), P.to_double("n"), P.to_date("d").cast("string"), F.expr(P.parse_price_sql("p")), F.expr(P.lenient_sql("n", "DOUBLE")), F.expr(P.lenient_sql("d", "DATE")).cast("string"))
    assert [tuple(r) for r in got.collect()] == [(None,) * 6, (10.0, 100.0, "2015-03-01") * 2, (None,) * 6, (None,) * 6]


def test_amenities_are_json_arrays_of_strings_only(spark):
    texts = ['["Wifi", "Iron, \\"big\\""]', "[]", "['Wifi']", "[1, 2]", '["a", 3]', '["a"] junk', None]
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    assert [r[0] for r in df.select(amenity_names("a")).collect()] == [["Wifi", 'Iron, "big"'], [], None, None, None, None, None]


def test_only_plain_numbers_are_read(spark):
    texts = ["12", " 1.5 ", "-.5", "1e2", "7\t", "100d", "100d\t", "1.5f\n", "0x1p3", "NaN", "Infinity", "1 2", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(P.to_double("t"), F.expr(P.lenient_sql("t", "DOUBLE"))).collect()
    want = [12.0, 1.5, -0.5, 100.0, 7.0] + [None] * 9
    assert [r[0] for r in got] == [r[1] for r in got] == want
