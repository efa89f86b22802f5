"""Price thresholds from stored sketches, kept up to date without reading old rows.

Sketches merge: those of a city's parts or files together describe all of its
prices. So a new snapshot file costs one sketch of its own rows, and a changed
part of the stored listings one sketch of that part. Thresholds are observed
prices whose rank is off by about `1.7 / SKETCH_SIZE` of the rows or less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.functions.constants import GUEST_PRICE_QUANTILES, TIER_QUANTILES
from lodgekit.plans.curate import LISTING_PARTS, listing_part
from lodgekit.plans.pricing import guest_prices
from lodgekit.sources.stored import PART, StoredTable

SKETCH_SIZE = 4096
SKETCHES = "city string, sketch binary"


def _sketched(rows: DataFrame, value: str, *keys: str) -> DataFrame:
    return rows.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))


def _quantiles(sketches: DataFrame, names: dict[str, float]) -> DataFrame:
    """(city, one column per name) from any number of sketches per city."""
    merged = sketches.groupBy("city").agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("city", *[F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias(name) for name, q in names.items()])


def stored_price_quartiles(listings: StoredTable, location: str, quantiles: tuple[float, float] = TIER_QUANTILES) -> DataFrame:
    """(city, price_25, price_75) of the stored listings; only parts that changed since the last call are read."""
    table = StoredTable(listings.spark, location, SKETCHES)
    log, done = listings.log(), table.log()
    seen = max((f[1] for r in done for f in r["files"]), default=-1)
    anew = not done or log[0]["number"] > seen  # the listings were made anew since
    changed = set(range(LISTING_PARTS)) if anew else {part for r in log if r["number"] > seen for part in r["parts"]}
    if changed:
        rows = listings.read(changed).withColumn(PART, listing_part())
        made_from = [("listings", log[-1]["number"], None)]
        table.commit(_sketched(rows, "price", PART, "city"), changed, done[-1]["number"] + 1 if done else 0, anew, made_from)
    return _quantiles(table.read(), dict(zip(("price_25", "price_75"), quantiles)))


def stored_guest_price_percentiles(spark: SparkSession, source: str, location: str, quantiles: tuple[float, float] = GUEST_PRICE_QUANTILES) -> DataFrame:
    """(city, p25, p90) of the price per guest over all snapshot files under `source`; only new files are read."""
    table = StoredTable(spark, location, SKETCHES)
    number, anew, files = table.changes(source)
    if anew or files:
        raw = spark.read.parquet(source) if anew else spark.read.parquet(*sorted(f[0] for f in files))
        table.commit(_sketched(guest_prices(raw), "price_per_guest", "city").withColumn(PART, F.lit(number).cast("int")), [number], number, anew, files)
    return _quantiles(table.read(), dict(zip(("p25", "p90"), quantiles)))
