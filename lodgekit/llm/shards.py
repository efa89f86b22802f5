"""Cut a corpus into shards of nearly equal size by sampled splitters.

Texts are ordered by a hash of the text, so that copies lie side by side. A
sample, drawn in proportion to size, gives the boundaries of many small ranges.
Ranges that turn out overfull, for example through a text with many copies, are
subdivided by a hash of the id. Shards are then runs of neighbouring ranges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.operators.materialize import materialize

SAMPLES_PER_RANGE = 16
ROWS_PER_RANGE = 1_000_000
LEAST_RANGES = 1024


def _share(*columns: Column | str) -> Column:
    """A number from 0 up to 1, given by a hash."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / float(1 << 40)


def _range_of(bounds: np.ndarray, key: str) -> Column:
    @F.arrow_udf("int")
    def place(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    return place(key)


def balanced_shards(docs: DataFrame, shards: int, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row.

    `size` is the text's bytes plus 1 (1 for null). `slot` numbers the rows of a
    shard from 0 without gaps. Shards differ in size by about one range, a
    thousandth of the whole, or by one text if that is larger.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(
        docs.select(F.col(row_id).alias("id"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"))
    )
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    ranges = max(LEAST_RANGES, (count or 0) // ROWS_PER_RANGE)
    step = (total or 0) / ranges / SAMPLES_PER_RANGE  # a row is drawn once for every `step` bytes, on average
    drawn = rows.where(_share("id", F.lit("draw")) * step < F.col("size")).select("key", F.greatest("size", F.lit(step)).alias("weight")).toPandas().sort_values("key")
    weight = drawn["weight"].cumsum().to_numpy()
    at = np.searchsorted(weight, np.arange(1, ranges) * (weight[-1] / ranges if len(weight) else 0))
    bounds = np.unique(drawn["key"].to_numpy()[at]) if len(weight) else np.zeros(0, np.int64)

    placed = materialize(rows.withColumn("range", _range_of(bounds, "key")))
    full = placed.groupBy("range").agg(F.ceil(F.sum("size") * ranges / F.lit(total or 1)).cast("int").alias("cuts"))  # at most two for each range on average
    cut = materialize(placed.join(F.broadcast(full), "range").withColumn("cut", F.floor(_share("id") * F.col("cuts")).cast("int")))
    cells = sorted(cut.groupBy("range", "cut").agg(F.sum("size"), F.count("*")).collect())
    table, before, used = [], 0, dict.fromkeys(range(shards), 0)
    for range_, part, size, n in cells:
        shard = min(int((before + size / 2) * shards / total), shards - 1)
        table.append((range_, part, shard, used[shard]))
        before, used[shard] = before + size, used[shard] + n
    homes = docs.sparkSession.createDataFrame(table, "range int, cut int, shard int, first long")
    joined = cut.join(F.broadcast(homes), ["range", "cut"])
    slot = F.expr("first + row_number() OVER (PARTITION BY range, cut ORDER BY key, id, size) - 1")
    return joined.select("id", "size", "text_crc32", "shard", slot.alias("slot"))


def run_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of all documents, nearly equal in bytes."""
    cut = balanced_shards(spark.read.parquet(f"{base_dir}/documents.parquet"), 8)
    return cut.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
