"""Land review files as a stream into a table holding every review exactly once.

Streaming deduplication on the review id keeps the ids seen so far in the
state store (the checkpoint), and the Parquet file sink commits each batch
through its own log, so a restart neither loses nor repeats a review. All
copies of an id are the same review, so which copy survives does not matter
and the table does not depend on arrival order or batching.

The set of seen ids grows with the data; on a cluster use the RocksDB state
store provider so it lives on local disk rather than executor heap. A
watermark (`dropDuplicatesWithinWatermark`) would bound it but would let a
copy that lands late through again, so none is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lodgekit.streaming import ANY_AGE
from lodgekit.functions.naming import review_city
from lodgekit.plans.reviews import DISTINCT_REVIEWS_SQL

COLUMNS = ["id", "listing_id", "date", "reviewer_id", "reviewer_name", "comments", "city"]


def start_review_stream(
    spark: SparkSession,
    landing: str,
    raw_schema: StructType | str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start appending new reviews to `table` as files land; returns the running query."""
    stream = (
        spark.readStream.schema(raw_schema)
        .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", ANY_AGE)
        .parquet(landing)
        .select("id", "listing_id", "date", "reviewer_id", "reviewer_name", "comments", review_city("file_name").alias("city"))
        .dropDuplicates(["id"])
    )
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def review_stream(
    spark: SparkSession,
    landing: str,
    raw_schema: StructType | str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Append every new review in `landing` to `table` once; returns the table."""
    start_review_stream(spark, landing, raw_schema, table, checkpoint, files_per_batch).awaitTermination()
    return spark.read.parquet(table).select(*COLUMNS)


# Reference SQL (DuckDB): one row per review id once every file is processed.
REVIEW_STREAM_SQL = f"SELECT {', '.join(COLUMNS)} FROM ({DISTINCT_REVIEWS_SQL}) d"
