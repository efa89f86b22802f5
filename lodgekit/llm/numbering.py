"""Number the rows of groups of any size, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgekit.operators.joins import join_on
from lodgekit.operators.materialize import materialize

IN_TASK = (1 << 33) - 1  # the low bits of monotonically_increasing_id count the rows of a task


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """`rows` with `number` (from 0, in `order` within the group) and `group_size`.

    Rows are sorted into ranges, so a large group spreads over many tasks. Each
    task counts on from the rows that the tasks before it hold. Null is a group
    of its own; rows equal in `order` are numbered in any order. The result is a
    stored table, so the numbers stay what they are.
    """
    keys = [*group, *order]
    places = {"_task": F.spark_partition_id(), "_at": F.monotonically_increasing_id().bitwiseAND(F.lit(IN_TASK))}
    placed = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns(places))
    names = ", ".join(f"`{g}`" for g in group)
    within = f"PARTITION BY {names}" if group else ""
    runs = placed.groupBy("_task", *group).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    shifts = runs.selectExpr(
        "_task", *[f"`{g}`" for g in group],
        f"sum(_rows) OVER ({within} ORDER BY _task) - _rows - _first AS _shift",
        f"sum(_rows) OVER ({within}) AS group_size",
    )
    return join_on(placed, shifts, ["_task", *group]).withColumn("number", F.col("_at") + F.col("_shift")).drop("_task", "_at", "_shift")
