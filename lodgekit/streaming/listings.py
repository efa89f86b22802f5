"""Curate listings incrementally as snapshot files land.

The landing folder is read as a file stream with the fixed raw schema, one
or more files per micro-batch in landing (modification-time) order. Each
batch's complete candidate rows are merged with the curated table by id,
keeping the greater row by (last_scraped, file_name, output columns). That
choice is a maximum, so the final table equals batch curation over the same
files whatever their arrival order, batch size or restarts; an older file
landing late never replaces a newer row.

Progress (which files are done) lives in the stream's checkpoint. The table is
stored in parts by id, and a batch writes only the parts that its listings belong
to; a replayed batch writes the same parts again and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lodgekit.plans.curate import CURATED_COLUMNS, CURATED_LISTINGS_SQL, fold_listings, stored_candidates
from lodgekit.streaming import ANY_AGE


def start_curation_stream(
    spark: SparkSession,
    landing: str,
    raw_schema: StructType | str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    rates: dict[str, float] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start curating files as they land in `landing`; returns the running query.

    `trigger` takes the keyword of `DataStreamWriter.trigger`, e.g.
    `{"processingTime": "10 minutes"}` for a long-running job; by default
    every file present is processed and the query stops.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        fold_listings(stored_candidates(spark, table), batch, batch_id, rates=rates)

    return (
        spark.readStream.schema(raw_schema)
        .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", ANY_AGE)
        .parquet(landing)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def curate_stream(
    spark: SparkSession,
    landing: str,
    raw_schema: StructType | str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    rates: dict[str, float] | None = None,
) -> DataFrame:
    """Process every file now in `landing` into the curated table; returns the table.

    All files present are processed in batches of `files_per_batch`, then
    the stream stops. Calling it again later (same `checkpoint`) picks up
    only files that landed since.
    """
    start_curation_stream(spark, landing, raw_schema, table, checkpoint, files_per_batch, rates).awaitTermination()
    return curated_table(spark, table)


def curated_table(spark: SparkSession, table: str) -> DataFrame:
    """The curated table as the last finished batch left it, in curated column order."""
    return stored_candidates(spark, table).read().select(*CURATED_COLUMNS)


# Reference SQL (DuckDB): once every file is processed the table equals batch curation.
CURATED_STREAM_SQL = CURATED_LISTINGS_SQL
