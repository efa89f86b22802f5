"""Location questions: prices against nearby listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.functions import parsing as P
from lodgekit.operators.materialize import materialize
from lodgekit.operators.spatial import neighbour_medians
from lodgekit.plans.curate import CURATED_LISTINGS_SQL, curated_listings
from lodgekit.plans.listings import newest_rows
from lodgekit.sources import tables


def priced_locations(raw: DataFrame) -> DataFrame:
    """(id, lat, lon, price): curated listings with a USD price and numeric coordinates of their newest row."""
    cur = curated_listings(raw).where(F.col("price").isNotNull()).select("id", "price")
    coords = newest_rows(raw, keep=["latitude", "longitude"], keep_null_city=True).select(
        "id", P.to_double("latitude").alias("lat"), P.to_double("longitude").alias("lon")
    )
    coords = coords.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
    return cur.join(coords, "id")


def nearby_price_comparison(raw: DataFrame, within_m: float = 500.0) -> DataFrame:
    """Each listing's USD price against the exact median price of other listings within `within_m` metres."""
    pts = materialize(priced_locations(raw))
    near = neighbour_medians(pts.select("id", "lat", "lon", F.col("price").alias("value")), within_m)
    out = pts.select("id", "price").join(near, "id")
    ratio = F.when(F.col("median_neighbour_value") != 0, F.col("price") / F.col("median_neighbour_value"))
    return out.select(
        "id", "price", "neighbours", F.col("median_neighbour_value").alias("median_neighbour_price"), ratio.alias("price_ratio")
    )


def run_nearby_price_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return nearby_price_comparison(tables.listing_snapshots(spark, base_dir))


# Brute force over all listing pairs; for tests only.
NEARBY_PRICE_COMPARISON_SQL = f"""
WITH cur AS (SELECT id, price FROM ({CURATED_LISTINGS_SQL}) c WHERE price IS NOT NULL),
newest AS (
  SELECT id, TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon FROM listing_snapshots
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(last_scraped AS DATE) DESC NULLS LAST,
                                                      file_name DESC NULLS LAST) = 1
),
pts AS (SELECT cur.id, cur.price, lat, lon FROM cur JOIN newest USING (id)
        WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon))
SELECT a.id, a.price, count(b.id) AS neighbours, median(b.price) AS median_neighbour_price,
       CASE WHEN median(b.price) <> 0 THEN a.price / median(b.price) END AS price_ratio
FROM pts a LEFT JOIN pts b ON a.id <> b.id AND
  2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 500.0
GROUP BY a.id, a.price
"""
