"""Amenities of curated listings, read as JSON arrays of names.

The amenity text is parsed with `from_json` (escaped quotes decoded, commas
inside names kept); text that is not a JSON array of strings offers nothing.
A name listed twice in one listing counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgekit.functions.text import amenity_names
from lodgekit.operators.materialize import materialize
from lodgekit.operators.quantiles import group_medians
from lodgekit.operators.ranking import rows_below
from lodgekit.plans.curate import CURATED_LISTINGS_SQL, curated_listings_from


def listing_amenities(listings: DataFrame) -> DataFrame:
    """(id, city, price, amenity): one row per listing and distinct amenity name."""
    return listings.select(
        "id", "city", "price", F.explode(amenity_names("amenities")).alias("amenity")
    ).where(F.col("amenity").isNotNull())


def amenity_frequency(listings: DataFrame, k: int = 20) -> DataFrame:
    """The `k` amenities named by most listings per city (ties: amenity in code-point order)."""
    counts = listing_amenities(listings).groupBy("city", "amenity").agg(F.count("*").alias("listings"))
    w = Window.partitionBy("city").orderBy(F.col("listings").desc(), F.col("amenity").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def run_amenity_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return amenity_frequency(curated_listings_from(spark, base_dir))


# Reference SQL (DuckDB) --------------------------------------------------------------------

AMENITY_FREQUENCY_SQL = f"""
SELECT city, amenity, listings, CAST(rank AS INTEGER) AS rank FROM (
  SELECT city, amenity, count(*) AS listings,
         row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, amenity ASC) AS rank
  FROM (SELECT DISTINCT id, city, unnest(TRY_CAST(TRY_CAST(amenities AS JSON) AS VARCHAR[])) AS amenity
        FROM ({CURATED_LISTINGS_SQL}) c) a
  WHERE amenity IS NOT NULL GROUP BY city, amenity
) r WHERE rank <= 20
"""


# Price premium -------------------------------------------------------------------------------


POSITION_BLOCK = 100_000


def amenity_price_premium(listings: DataFrame, block: int = POSITION_BLOCK) -> DataFrame:
    """Per amenity: listings offering it, exact median USD price with and without it, and their ratio.

    The "without" median of amenity a is an order statistic of all prices
    with a's prices taken out. With all N prices in order p_1 <= ... <= p_N
    and a's m prices w_1 <= ... <= w_m, the k-th smallest price without a is
    p_(k+j) for the j in 0..m with w_j <= p_(k+j) < w_(j+1) (w_0 = -inf,
    w_(m+1) = +inf), the smallest such value when ties allow several. Only
    j = 0 and the last position of each run of equal prices can qualify, so
    the candidates are one per distinct price of the amenity.

    Positions are never spelled out one by one: every distinct price keeps
    the first position it occupies. Prices and candidates are sorted
    together by position, in blocks of `block` positions, and the last price
    seen is carried forward to each candidate. Work grows with the sum of
    candidates and distinct prices.
    """
    priced = materialize(listings.where(F.col("price").isNotNull()).select("id", "price", "city", "amenities"))
    offered = materialize(listing_amenities(priced).select("amenity", "id", "price"))

    counts = offered.groupBy("amenity").agg(F.count("*").alias("listings_with"))
    # The number of priced listings, one scalar, enters the plan as a literal.
    total = priced.count()
    with_med = group_medians(offered, ["amenity"], {"median_with": "price"})

    # Every distinct price with the first position it has among all prices, in each block it touches.
    everyone = rows_below(priced.select("price"), [], "price")
    by_block = everyone.select(
        F.col("price").alias("_p"),
        "_below",
        F.explode(
            F.sequence(F.floor(F.col("_below") / block), F.floor((F.col("_below") + F.col("_c") - 1) / block))
        ).alias("_block"),
    ).select("_p", "_block", (F.greatest(F.col("_below"), F.col("_block") * block) + 1).alias("_r"))

    # Runs of equal prices of each amenity: the run ending at position j, and the next price.
    runs = rows_below(offered, ["amenity"], "price").select(
        "amenity", F.col("price").alias("_w"), "_below", (F.col("_below") + F.col("_c")).alias("_j")
    )
    nexts = runs.select("amenity", F.col("_below").alias("_j"), F.col("_w").alias("_wnext"))
    run_ends = runs.join(nexts, ["amenity", "_j"], "left").select("amenity", "_j", "_w", "_wnext")
    firsts = runs.where(F.col("_below") == 0).select(
        "amenity", F.lit(0).cast("bigint").alias("_j"), F.lit(None).cast("double").alias("_w"), F.col("_w").alias("_wnext")
    )

    per_amenity = (
        counts.withColumn("_m2", F.lit(total) - F.col("listings_with"))
        .withColumn("_k1", F.floor((F.col("_m2") - 1) / 2).cast("bigint") + 1)
        .withColumn("_k2", F.ceil((F.col("_m2") - 1) / 2).cast("bigint") + 1)
        .where(F.col("_m2") > 0)
        .select("amenity", "_k1", "_k2")
    )
    cand = (
        run_ends.unionByName(firsts)
        .join(per_amenity, "amenity")
        .select("amenity", "_j", "_w", "_wnext", "_k1", "_k2", F.explode(F.array("_k1", "_k2")).alias("_k"))
        .withColumn("_r", F.col("_k") + F.col("_j"))
        .withColumn("_block", F.floor((F.col("_r") - 1) / block))
    )
    carried = F.last("_p", ignorenulls=True).over(
        Window.partitionBy("_block").orderBy("_r", F.col("_k").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    looked_up = by_block.unionByName(cand, allowMissingColumns=True).withColumn("_p", carried).where("_k IS NOT NULL")
    checked = looked_up.where(
        (F.col("_w").isNull() | (F.col("_w") <= F.col("_p"))) & (F.col("_wnext").isNull() | (F.col("_p") < F.col("_wnext")))
    )
    without = (
        checked.groupBy("amenity", "_k1", "_k2", "_k")
        .agg(F.min("_p").alias("_v"))
        .groupBy("amenity")
        .agg(
            F.max(F.when(F.col("_k") == F.col("_k1"), F.col("_v"))).alias("_a"),
            F.max(F.when(F.col("_k") == F.col("_k2"), F.col("_v"))).alias("_b"),
        )
        .select("amenity", ((F.col("_a") + F.col("_b")) / 2).alias("median_without"))
    )
    out = counts.join(with_med, "amenity", "left").join(without, "amenity", "left")
    premium = F.when(F.col("median_without") != 0, F.col("median_with") / F.col("median_without"))
    return out.select("amenity", "listings_with", "median_with", "median_without", premium.alias("premium"))


def run_amenity_price_premium(spark: SparkSession, base_dir: str) -> DataFrame:
    return amenity_price_premium(curated_listings_from(spark, base_dir))


# Per amenity, with and without: brute force over all (amenity, listing) pairs; for tests only.
AMENITY_PRICE_PREMIUM_SQL = f"""
WITH cur AS (SELECT id, price, amenities FROM ({CURATED_LISTINGS_SQL}) c WHERE price IS NOT NULL),
offer AS (SELECT DISTINCT id, unnest(TRY_CAST(TRY_CAST(amenities AS JSON) AS VARCHAR[])) AS amenity FROM cur),
names AS (SELECT DISTINCT amenity FROM offer WHERE amenity IS NOT NULL)
SELECT n.amenity,
       count(*) FILTER (WHERE o.id IS NOT NULL) AS listings_with,
       median(c.price) FILTER (WHERE o.id IS NOT NULL) AS median_with,
       median(c.price) FILTER (WHERE o.id IS NULL) AS median_without,
       CASE WHEN median(c.price) FILTER (WHERE o.id IS NULL) <> 0
            THEN median(c.price) FILTER (WHERE o.id IS NOT NULL) / median(c.price) FILTER (WHERE o.id IS NULL) END AS premium
FROM names n CROSS JOIN cur c LEFT JOIN offer o ON o.id = c.id AND o.amenity = n.amenity
GROUP BY n.amenity
"""
