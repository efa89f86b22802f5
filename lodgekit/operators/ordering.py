"""Numbered report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def positioned(df: DataFrame, order: list[str]) -> DataFrame:
    """Adds `position` 1..n in `order` (ascending, NULLs first).

    Meant for small report tables (one row per city, or per city and month):
    the window has no partition, so Spark gathers the rows in one task.
    """
    return df.withColumn("position", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])))
