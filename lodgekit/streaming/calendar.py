"""Mean booked nights per listing by city and month, kept up to date as calendar files land.

The stream keeps one running count per (city, month, listing) in Spark's
state store (the checkpoint), using a streaming aggregation in update mode.
Each micro-batch carries the new totals of the keys it touched; they replace
the old rows of a versioned per-listing table, and the monthly means are
recomputed from that table and written out. A count is a sum, so the final
table does not depend on arrival order or batch boundaries; a replayed
batch carries the same totals and rewrites the same version.

There is no watermark on purpose: a calendar file that lands late must
still count in full. The state is bounded by (city, month, listing) keys,
not by time, so it does not need one to stay finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lodgekit.streaming import ANY_AGE
from lodgekit.functions.naming import calendar_city
from lodgekit.plans.markets import LISTING_MONTH_NIGHTS_SQL
from lodgekit.operators.joins import join_on
from lodgekit.sources.sinks import write_parquet
from lodgekit.streaming.versioned import commit_version, read_version

COUNTS_SCHEMA = "city string, booking_month date, listing_id bigint, booking_count bigint"
KEYS = ["city", "booking_month", "listing_id"]


def monthly_means(counts: DataFrame) -> DataFrame:
    """Mean booked nights per listing per city and month from per-listing counts."""
    return counts.groupBy("city", "booking_month").agg(F.avg("booking_count").alias("avg_booking_per_listing"))


def start_bookings_stream(
    spark: SparkSession,
    landing: str,
    raw_schema: StructType | str,
    table: str,
    monthly_out: str,
    checkpoint: str,
    files_per_batch: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start keeping the monthly table as calendar files land; returns the running query.

    `trigger` as in `DataStreamWriter.trigger`; by default every file present
    is processed and the query stops.
    """

    def apply(updates: DataFrame, batch_id: int) -> None:
        old = read_version(spark, table, COUNTS_SCHEMA, batch_id)
        kept = join_on(old, updates.select(*KEYS), KEYS, "left_anti")
        counts = kept.unionByName(updates.select(*KEYS, "booking_count"))
        path = commit_version(spark, table, counts, batch_id)
        write_parquet(monthly_means(spark.read.schema(COUNTS_SCHEMA).parquet(path)), monthly_out)

    booked = (
        spark.readStream.schema(raw_schema)
        .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", ANY_AGE)
        .parquet(landing)
        .where(F.col("available") == "f")
        .select(
            calendar_city("file_name").alias("city"),
            F.trunc("date", "month").alias("booking_month"),
            F.col("listing_id").cast("bigint").alias("listing_id"),
        )
    )
    return (
        booked.groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("booking_count"))
        .writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def bookings_stream(
    spark: SparkSession,
    landing: str,
    raw_schema: StructType | str,
    table: str,
    monthly_out: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Process every calendar file now in `landing`; returns the monthly table."""
    start_bookings_stream(spark, landing, raw_schema, table, monthly_out, checkpoint, files_per_batch).awaitTermination()
    return monthly_means(read_version(spark, table, COUNTS_SCHEMA))


# Reference SQL (DuckDB): the monthly table after every file is processed.
MONTHLY_STREAM_SQL = f"""
SELECT city, booking_month, avg(booking_count) AS avg_booking_per_listing
FROM ({LISTING_MONTH_NIGHTS_SQL}) n GROUP BY city, booking_month
"""
