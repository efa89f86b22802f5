"""Operators against brute-force Python on small frames with odd rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from lodgekit.operators.dedup import latest_per_key
from lodgekit.operators.joins import join_on
from lodgekit.operators.quantiles import group_medians, group_quantiles
from lodgekit.operators.ranking import percent_rank_within


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    for g, n in [("a", 1), ("b", 2), ("c", 7), ("d", 60), ("e", 333), (None, 12), ("f", 2500)]:
        for _ in range(n):
            # Heavy ties (small integers) mixed with distinct values.
            rows.append((g, float(rng.choice([rng.randint(0, 20), round(rng.random() * 100, 3)]))))
    rows += [("g", None), ("a", None)]
    return rows


def _cont(vs, q):
    pos = q * (len(vs) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return vs[lo] + (vs[hi] - vs[lo]) * (pos - lo)


def _disc(vs, q):
    return vs[max(1, math.ceil(q * len(vs))) - 1]


@pytest.mark.parametrize("accuracy", [5, 10000])
def test_group_quantiles_are_exact(spark, accuracy):
    rows = _rows(accuracy)
    df = spark.createDataFrame(rows, "g string, v double")
    spec = {"med": (0.5, "cont"), "p25": (0.25, "disc"), "p99": (0.99, "disc"), "p90": (0.9, "cont")}
    got = {r["g"]: r for r in group_quantiles(df, ["g"], "v", spec, accuracy=accuracy).collect()}
    for g in {r[0] for r in rows}:
        vs = sorted(v for gg, v in rows if gg == g and v is not None)
        if not vs:
            assert g not in got
            continue
        r = got[g]
        assert r["n"] == len(vs)
        assert r["med"] == pytest.approx(_cont(vs, 0.5), rel=1e-12)
        assert r["p25"] == _disc(vs, 0.25)
        assert r["p99"] == _disc(vs, 0.99)
        assert r["p90"] == pytest.approx(_cont(vs, 0.9), rel=1e-12)


def test_group_medians_of_several_columns(spark):
    rows = [("x", 1.0, None), ("x", 2.0, 10.0), ("x", 4.0, 30.0), ("y", None, None), ("y", 5.0, None)]
    df = spark.createDataFrame(rows, "g string, a double, b double")
    got = {r["g"]: (r["ma"], r["mb"]) for r in group_medians(df, ["g"], {"ma": "a", "mb": "b"}).collect()}
    assert got == {"x": (2.0, 20.0), "y": (5.0, None)}


def test_percent_rank_matches_definition(spark):
    rows = [(g, i, v) for i, (g, v) in enumerate(_rows(1)) if v is not None]
    df = spark.createDataFrame(rows, "g string, i int, v double")
    got = {r["i"]: r["percent_rank"] for r in percent_rank_within(df, ["g"], "v").collect()}
    for g in {r[0] for r in rows}:
        vals = [v for gg, _, v in rows if gg == g]
        n = len(vals)
        for gg, i, v in rows:
            if gg != g:
                continue
            expected = 0.0 if n == 1 else sum(1 for x in vals if x < v) / (n - 1)
            assert got[i] == pytest.approx(expected, abs=1e-12)


def test_latest_per_key_prefers_order_then_content(spark):
    rows = [(1, "2025-01-02", "a", 5), (1, "2025-01-02", "b", 1), (1, "2025-01-01", "z", 9), (2, None, "a", 1), (2, "2024-01-01", "a", 0)]
    df = spark.createDataFrame(rows, "id int, d string, f string, x int")
    got = {r["id"]: (r["d"], r["f"], r["x"]) for r in latest_per_key(df, ["id"], ["d", "f"]).collect()}
    assert got == {1: ("2025-01-02", "b", 1), 2: ("2024-01-01", "a", 0)}


def test_join_on_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right = spark.createDataFrame([(None, 10), ("b", 20)], "k string, y int")
    assert sorted(join_on(left, right, ["k"], "left").collect(), key=str) == sorted(
        [(None, 1, 10), ("a", 2, None)], key=str
    )
    full = join_on(left, right, ["k"], "full").collect()
    assert sorted(full, key=str) == sorted([(None, 1, 10), ("a", 2, None), ("b", None, 20)], key=str)


def test_neighbour_medians_match_brute_force(spark):
    from lodgekit.operators.spatial import neighbour_medians

    rng = random.Random(5)
    pts = []
    for i in range(300):
        # Made-up points: a dense block with shared coordinates, a spread cluster, and the date line.
        if i < 60:
            lat, lon = 40.7, -74.0
        elif i < 200:
            lat, lon = 40.7 + rng.uniform(-0.01, 0.01), -74.0 + rng.uniform(-0.01, 0.01)
        else:
            lat, lon = -16.5 + rng.uniform(-0.003, 0.003), 179.999 + rng.uniform(0, 0.002)
            lon = lon - 360 if lon > 180 else lon
        pts.append((i, lat, lon, float(rng.choice([50, 80, 120, rng.randint(1, 500)]))))
    df = spark.createDataFrame(pts, "id bigint, lat double, lon double, value double")
    got = {r["id"]: (r["neighbours"], r["median_neighbour_value"]) for r in neighbour_medians(df, 500.0).collect()}

    def dist(a, b):
        import math as m

        p1, p2 = m.radians(a[1]), m.radians(b[1])
        dl = m.radians(b[2] - a[2])
        h = m.sin((p2 - p1) / 2) ** 2 + m.cos(p1) * m.cos(p2) * m.sin(dl / 2) ** 2
        return 2 * 6371008.8 * m.asin(min(1.0, m.sqrt(h)))

    for p in pts:
        others = sorted(q[3] for q in pts if q[0] != p[0] and dist(p, q) <= 500.0)
        n, med = got[p[0]]
        assert n == len(others)
        if others:
            k = len(others)
            expected = (others[(k - 1) // 2] + others[k // 2]) / 2
            assert med == pytest.approx(expected)
        else:
            assert med is None


@pytest.mark.parametrize("accuracy", [5, 10000])
def test_group_summary_is_exact(spark, accuracy):
    from lodgekit.operators.quantiles import group_summary

    rows = [(g, v, None if v is None else v * 2) for g, v in _rows(11)]
    df = spark.createDataFrame(rows, "g string, a double, b double")
    got = {
        r["g"]: r
        for r in group_summary(
            df, ["g"], [F.count("*").alias("n"), F.avg("a").alias("mean_a")], {"ma": "a", "mb": "b"}, accuracy
        ).collect()
    }
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v, _ in rows if gg == g and v is not None)
        r = got[g]
        assert r["n"] == sum(1 for x in rows if x[0] == g)
        if vals:
            assert r["ma"] == pytest.approx(_cont(vals, 0.5), rel=1e-12)
            assert r["mb"] == pytest.approx(2 * _cont(vals, 0.5), rel=1e-12)
            assert r["mean_a"] == pytest.approx(sum(vals) / len(vals))
        else:
            assert r["ma"] is None and r["mb"] is None


def test_percent_rank_matches_a_window(spark):
    rows = [(g, i, v) for i, (g, v) in enumerate(_rows(2))]
    df = spark.createDataFrame(rows, "g string, i int, v double")
    window = F.when(F.col("v").isNotNull(), F.expr("percent_rank() OVER (PARTITION BY g, v IS NULL ORDER BY v)"))
    small = {r["i"]: r["percent_rank"] for r in df.withColumn("percent_rank", window).collect()}
    big = {r["i"]: r["percent_rank"] for r in percent_rank_within(df, ["g"], "v").collect()}
    assert small.keys() == big.keys()
    for k in small:
        assert (small[k] is None and big[k] is None) or small[k] == pytest.approx(big[k], abs=1e-12)


@pytest.mark.parametrize("block", [2, 100_000])
def test_amenity_premium_matches_brute_force_with_heavy_ties(spark, block):
    import json
    import statistics

    from lodgekit.plans.amenities import amenity_price_premium

    rng = random.Random(4)
    names = ["Wifi", "Kitchen", "Pool", "Soap, shampoo", 'Sound system with "aux"']
    rows = []
    for i in range(400):
        # Made-up listings: few distinct prices (heavy ties), Wifi almost everywhere.
        offered = [n for n in names if rng.random() < (0.95 if n == "Wifi" else 0.3)]
        text = json.dumps(offered) if i % 37 else "not a list"
        price = None if i % 53 == 0 else float(rng.choice([50, 80, 80, 120, 120, 120, rng.randint(1, 300)]))
        rows.append((i, price, "paris", text))
    df = spark.createDataFrame(rows, "id bigint, price double, city string, amenities string")
    got = {r["amenity"]: r for r in amenity_price_premium(df, block=block).collect()}
    priced = [(p, set(json.loads(t)) if t.startswith("[") else set()) for _, p, _, t in rows if p is not None]
    for name in {n for _, s in priced for n in s}:
        with_ = [p for p, s in priced if name in s]
        without = [p for p, s in priced if name not in s]
        r = got[name]
        assert r["listings_with"] == len(with_)
        assert r["median_with"] == pytest.approx(statistics.median(with_))
        if without:
            assert r["median_without"] == pytest.approx(statistics.median(without))
        else:
            assert r["median_without"] is None


def test_group_quantiles_without_keys(spark):
    rows = [(v,) for _, v in _rows(6) if v is not None]
    df = spark.createDataFrame(rows, "v double")
    vs = sorted(r[0] for r in rows)
    for accuracy in (5, 10000):
        (r,) = group_quantiles(df, [], "v", {"med": (0.5, "cont"), "p90": (0.9, "disc")}, accuracy=accuracy).collect()
        assert r["n"] == len(vs)
        assert r["med"] == pytest.approx(_cont(vs, 0.5)) and r["p90"] == _disc(vs, 0.9)
