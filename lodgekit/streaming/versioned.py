"""Tables rewritten once per micro-batch, as numbered versions with a commit log.

Parquet has no in-place upsert, and a job must not overwrite the files it is
reading. A versioned table therefore keeps each batch's result in its own
folder, `<table>/v<batch>`, and appends (batch_id, path) to `<table>/_log`
once the folder is complete. Readers take the newest logged version.

A batch that is retried after a failure reads the newest version logged
*before* its own id and rewrites its own folder, so a retry gives the same
result as the first attempt (foreachBatch may replay a batch id).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgekit.sources.sinks import write_parquet

LOG_SCHEMA = "batch_id bigint, path string"


def _log(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(os.path.join(table, "_log"))
    except AnalysisException:
        return None


def version_before(spark: SparkSession, table: str, batch_id: int | None = None) -> str | None:
    """Path of the newest version committed before `batch_id` (any batch when None)."""
    log = _log(spark, table)
    if log is None:
        return None
    if batch_id is not None:
        log = log.where(F.col("batch_id") < batch_id)
    row = log.orderBy(F.col("batch_id").desc()).select("path").limit(1).collect()
    return row[0]["path"] if row else None


def read_version(spark: SparkSession, table: str, schema: StructType | str, batch_id: int | None = None) -> DataFrame:
    """The newest committed version before `batch_id`, or an empty frame of `schema`."""
    path = version_before(spark, table, batch_id)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def commit_version(spark: SparkSession, table: str, df: DataFrame, batch_id: int) -> str:
    """Write `df` as the version of `batch_id` and log it; returns the version path."""
    path = os.path.join(table, f"v{batch_id:010d}")
    write_parquet(df, path)
    entry = spark.createDataFrame([(int(batch_id), path)], LOG_SCHEMA)
    write_parquet(entry, os.path.join(table, "_log"), mode="append")
    return path
