"""Keep one row per key: the greatest by an ordered list of columns.

Expressed as `row_number() == 1` over a window partitioned by the key. Spark
plans this as a WindowGroupLimit before and after the shuffle, so a key with
many rows is cut to one row per task before anything crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.desc_nulls_last()


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Rows with the greatest `order` values per key; NULL counts lowest.

    `order` is compared left to right, each descending. Ties that survive
    every column are broken by the row's full content, so the result never
    depends on partitioning.
    """
    tie_break = [c for c in df.columns if c not in set(keys)]
    if all(isinstance(c, str) for c in order):
        # One SQL window expression: the same plan, built in one call
        # instead of one call per sort column.
        sort = ", ".join(f"{_quoted(c)} DESC NULLS LAST" for c in [*order, *tie_break])
        part = ", ".join(_quoted(k) for k in keys)
        rank = F.expr(f"row_number() OVER (PARTITION BY {part} ORDER BY {sort})")
    else:
        window = Window.partitionBy(*keys).orderBy(*[_desc(c) for c in order], *[_desc(c) for c in tie_break])
        rank = F.row_number().over(window)
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def latest_snapshot(df: DataFrame, then: Sequence[Column | str] = ()) -> DataFrame:
    """Newest snapshot row per listing `id`: greatest `last_scraped`, then `file_name`, then `then`."""
    return latest_per_key(df, ["id"], ["last_scraped", "file_name", *then])
