"""Queries without reference SQL: graph components against brute force, models against their laws."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from lodgekit.operators.graph import bipartite_components, connected_components
from lodgekit.plans import models, reviews
from lodgekit.plans.curate import curated_listings
from lodgekit.sources import tables


def _union_find_components(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_connector = {}
    for item, conn in edges:
        parent.setdefault(item, item)
        by_connector.setdefault(conn, []).append(item)
    for items in by_connector.values():
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_on_small_made_up_graph(spark):
    # Made-up reviewer links: 1-2-3 chained through reviewers a and b, 4 alone, 5-6 through c.
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "d"), (5, "c"), (6, "c"), (6, "c"), (None, "a"), (7, None)]
    df = spark.createDataFrame(edges, "listing_id bigint, reviewer_id string")
    got = {r["listing_id"]: (r["component_id"], r["component_size"]) for r in bipartite_components(df, "listing_id", "reviewer_id").collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 2), 6: (5, 2)}


def test_review_components_match_union_find(spark, sf001):
    raw = tables.review_records(spark, sf001)
    got = {r["listing_id"]: (r["component_id"], r["component_size"]) for r in reviews.listing_review_components(raw).collect()}
    edges = [(r["listing_id"], r["reviewer_id"]) for r in raw.dropDuplicates(["id"]).select("listing_id", "reviewer_id").collect()]
    assert got == _union_find_components(edges)


def test_price_model_beats_city_median_on_held_out_listings(spark, sf001):
    raw = tables.listing_snapshots(spark, sf001)
    pred = models.price_model(raw).toPandas()
    cur = curated_listings(raw).select("id", "city", "price").where(F.col("price") > 0).toPandas()
    m = pred.merge(cur, on="id")
    assert len(m) == len(cur) and (m.predicted_price > 0).all()
    assert (m.is_test == (m.id % 5 == 0)).all()
    test, train = m[m.is_test], m[~m.is_test]
    err = np.median(np.abs(np.log(test.predicted_price) - np.log(test.price)))
    medians = train.groupby("city").price.median().to_dict()
    overall = train.price.median()
    base = test.city.map(lambda c: medians.get(c, overall))
    base_err = np.median(np.abs(np.log(base.astype(float)) - np.log(test.price)))
    assert err < base_err


def test_superhost_scores_rank_held_out_listings(spark, sf001):
    raw = tables.listing_snapshots(spark, sf001)
    scored = models.superhost_classifier(raw).toPandas()
    labels = models.with_raw_attributes(raw, ["host_is_superhost"]).select("id", "host_is_superhost").toPandas()
    s = scored.merge(labels, on="id")
    assert s.score.between(0, 1).all() and set(s.host_is_superhost) <= {"t", "f"}
    s = s[s.is_test]
    pos, neg = s[s.host_is_superhost == "t"].score.values, s[s.host_is_superhost == "f"].score.values
    auc = np.mean([(a > b) + 0.5 * (a == b) for a in pos for b in neg])
    assert auc >= 0.6


def test_segments_cover_every_priced_listing(spark, sf001):
    cur = curated_listings(tables.listing_snapshots(spark, sf001))
    seg = models.listing_segments(cur)
    priced = cur.where(F.col("price") > 0)
    assert seg.count() == priced.count() == seg.select("id").distinct().count()
    sizes = [r["n"] for r in seg.groupBy("segment").agg(F.count("*").alias("n")).collect()]
    assert len(sizes) == 6 and min(sizes) > 0 and not math.isnan(sum(sizes))


def test_approx_market_size_within_five_percent(spark, sf001):
    from lodgekit.plans import markets

    cur = curated_listings(tables.listing_snapshots(spark, sf001))
    exact = {r["city"]: r for r in markets.market_size(cur).collect()}
    approx = {r["city"]: r for r in markets.approx_market_size(cur).collect()}
    assert exact.keys() == approx.keys()
    for city, e in exact.items():
        for ex, ap in (("number_of_listings_per_city", "approx_listings"), ("number_of_hosts_per_city", "approx_hosts")):
            assert abs(approx[city][ap] - e[ex]) <= 0.05 * e[ex]
            if e[ex] == 1:
                assert approx[city][ap] == 1


def test_approx_revenue_quantiles_are_observed_values_near_their_ranks(spark, sf001):
    from lodgekit.plans import markets

    cur = curated_listings(tables.listing_snapshots(spark, sf001))
    got = {r["city"]: r for r in markets.approx_revenue_quantiles(cur).collect()}
    values = {}
    for r in markets.listing_revenue(cur).where(F.col("actual_revenue").isNotNull()).collect():
        values.setdefault(r["city"], []).append(r["actual_revenue"])
    assert got.keys() == values.keys()
    for city, vs in values.items():
        vs.sort()
        n = len(vs)
        for col, q in (("p50_actual_revenue", 0.5), ("p90_actual_revenue", 0.9)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == got[city][col]]
            assert positions and min(abs(p - target) for p in positions) <= max(1, n / 100)
        assert got[city]["p50_actual_revenue"] <= got[city]["p90_actual_revenue"]


def test_a_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1005), (1005, 1002), (7, 7), (None, 4)]
    got = dict(connected_components(spark.createDataFrame(chain, "a long, b long"), "a", "b").collect())
    assert got == {**{i: 0 for i in range(301)}, 1000: 1000, 1002: 1000, 1005: 1000}
