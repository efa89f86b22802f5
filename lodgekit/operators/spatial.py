"""Neighbours within a radius on the sphere, and the exact median of their values.

Points are mapped to a 3-D grid of cubes whose side equals the radius,
using their position on a sphere of radius R (metres). Two points within
the radius along the surface are also within it in a straight line, so they
sit in the same or adjacent cubes: each query location looks in its 27
cubes through an equi-join on the cube index, and the exact great-circle
(haversine) distance filters the candidates. This works at any latitude,
the poles and the date line included.

Dense spots stay linear: points at identical coordinates are one query
location, and neighbours with identical coordinates and value are one
(value, count) pair, so a building with thousands of units costs one row
per distinct price, not thousands squared. The median of "the other
points" is taken from per-location order statistics: removing a point's
own value shifts the wanted ranks by at most one, so four ranks per
location serve every point there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _cells(df: DataFrame, lat: str, lon: str, side: float, radius: float) -> DataFrame:
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    x = F.lit(radius) * F.cos(phi) * F.cos(lam)
    y = F.lit(radius) * F.cos(phi) * F.sin(lam)
    z = F.lit(radius) * F.sin(phi)
    return df.withColumns(
        {
            "_cx": F.floor(x / side).cast("bigint"),
            "_cy": F.floor(y / side).cast("bigint"),
            "_cz": F.floor(z / side).cast("bigint"),
        }
    )


def neighbour_medians(points: DataFrame, within_m: float, radius: float = EARTH_RADIUS_M) -> DataFrame:
    """For each point (id, lat, lon, value): `neighbours` (other points within `within_m`
    metres) and `median_neighbour_value` (exact; mean of the two middle values for an
    even count; NULL without neighbours)."""
    pts = _cells(points.select("id", "lat", "lon", F.col("value").cast("double").alias("value")), "lat", "lon", within_m, radius)

    # Data side: (cube, location, value) -> count.
    data = pts.groupBy("_cx", "_cy", "_cz", F.col("lat").alias("_dlat"), F.col("lon").alias("_dlon"), "value").agg(
        F.count("*").alias("_c")
    )
    # Query side: each distinct location, sent to its 27 surrounding cubes.
    offsets = F.array(
        *[
            F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
            for dx in (-1, 0, 1)
            for dy in (-1, 0, 1)
            for dz in (-1, 0, 1)
        ]
    )
    queries = (
        pts.select("lat", "lon", "_cx", "_cy", "_cz")
        .distinct()
        .select("lat", "lon", "_cx", "_cy", "_cz", F.explode(offsets).alias("_o"))
        .select(
            "lat",
            "lon",
            (F.col("_cx") + F.col("_o.dx")).alias("_cx"),
            (F.col("_cy") + F.col("_o.dy")).alias("_cy"),
            (F.col("_cz") + F.col("_o.dz")).alias("_cz"),
        )
    )
    near = (
        queries.join(data, ["_cx", "_cy", "_cz"])
        .where(haversine_m(F.col("lat"), F.col("lon"), F.col("_dlat"), F.col("_dlon"), radius) <= within_m)
        .groupBy("lat", "lon", "value")
        .agg(F.sum("_c").alias("_c"))
    )

    # Running counts of each location's neighbourhood (its own points included).
    w = Window.partitionBy("lat", "lon").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = near.withColumn("_end", F.sum("_c").over(w)).withColumn("_start", F.col("_end") - F.col("_c"))
    totals = near.groupBy("lat", "lon").agg(F.sum("_c").alias("_n"))
    ranked = ranked.join(totals, ["lat", "lon"])

    # Without the point itself there are m = n - 1 values; the median needs
    # ranks k1, k2 of those, i.e. ranks k or k + 1 of the full neighbourhood.
    m = F.col("_n") - 1
    k1 = F.floor((m - 1) / 2).cast("bigint") + 1
    k2 = F.ceil((m - 1) / 2).cast("bigint") + 1

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_start") < rank) & (rank <= F.col("_end")), F.col("value")))

    stats = ranked.groupBy("lat", "lon", "_n").agg(
        at(k1).alias("_v1"), at(k1 + 1).alias("_v1n"), at(k2).alias("_v2"), at(k2 + 1).alias("_v2n"),
        F.first(k1).alias("_k1"), F.first(k2).alias("_k2"),
    )
    own_rank = ranked.select("lat", "lon", "value", (F.col("_start") + 1).alias("_f"))

    per_point = pts.select("id", "lat", "lon", "value").join(own_rank, ["lat", "lon", "value"]).join(stats, ["lat", "lon"])
    v1 = F.when(F.col("_k1") < F.col("_f"), F.col("_v1")).otherwise(F.col("_v1n"))
    v2 = F.when(F.col("_k2") < F.col("_f"), F.col("_v2")).otherwise(F.col("_v2n"))
    median = F.when(F.col("_n") > 1, (v1 + v2) / 2)
    return per_point.select("id", (F.col("_n") - 1).alias("neighbours"), median.alias("median_neighbour_value"))
