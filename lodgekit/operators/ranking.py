"""Ranks within large groups without sending a group to one task.

A window partitioned by city would sort a whole city in one task. Here equal
values are first collapsed to (value, count) pairs, which hold a value repeated
a billion times in one row. The value itself then names its slot, so that no
split points have to be found and joined: slots of a group follow one another
like its values, and a slot is `1 / accuracy` of the value wide. Rows are counted
per slot, in a small table, and pairs are ranked slot by slot in parallel.

Amounts with two decimals have at most `100 * value / accuracy` different values
in a slot, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgekit.operators.joins import join_on

SLOTS_PER_FACTOR = 4096


def _slot(value: Column, accuracy: int) -> Column:
    """Rises with the value; NaN counts as greatest."""
    size = F.log1p(F.abs(value)) * accuracy
    return F.when(F.isnan(value), F.lit((1 << 63) - 1)).otherwise(F.floor(F.when(value < 0, -size).otherwise(size)))


def _over(keys: Sequence[str], order: str = "") -> str:
    part = "PARTITION BY " + ", ".join(f"`{k}`" for k in keys) if keys else ""
    return f"OVER ({part} {order})"


def value_counts(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = SLOTS_PER_FACTOR) -> tuple[DataFrame, DataFrame]:
    """(pairs, slots) of the non-NULL values of each group.

    `pairs` holds keys, `_v`, `_c` (rows with this value) and `_slot`; `slots`
    holds keys, `_slot`, `_rows`, `_offset` (rows of the group in lower slots)
    and `_n` (rows of the group).
    """
    named = df.select(*keys, F.col(value).cast("double").alias("_v")).where("_v IS NOT NULL")
    pairs = named.groupBy(*keys, "_v").agg(F.count("*").alias("_c")).withColumn("_slot", _slot(F.col("_v"), accuracy))
    slots = pairs.groupBy(*keys, "_slot").agg(F.sum("_c").alias("_rows"))
    return pairs, slots.selectExpr("*", f"sum(_rows) {_over(keys, 'ORDER BY _slot')} - _rows AS _offset", f"sum(_rows) {_over(keys)} AS _n")


def located(pairs: DataFrame, slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The pairs in `slots` with `_below`, the rows of the group with a smaller value, and `_n`."""
    joined = join_on(pairs, slots, [*keys, "_slot"], "inner")
    return joined.withColumn("_below", F.expr(f"_offset + sum(_c) {_over([*keys, '_slot'], 'ORDER BY _v')} - _c"))


def rows_below(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per (keys, value): `_below` rows of the group with a smaller value, `_c` rows with this
    value, and the group size `_n`. With no keys the whole frame is one group."""
    keys = list(keys)
    return located(*value_counts(df, keys, value), keys).select(*keys, F.col("_v").alias(value), "_below", "_c", "_n")


def percent_rank_within(df: DataFrame, keys: Sequence[str], value: str, out: str = "percent_rank") -> DataFrame:
    """Adds `out` = (r - 1) / (n - 1), r = 1 + rows of the group with a smaller value; 0.0 when n = 1.

    Rows with a NULL value get a NULL rank.
    """
    keys = list(keys)
    below = rows_below(df, keys, value)
    pr = F.when(F.col("_n") == 1, F.lit(0.0)).otherwise(F.col("_below") / (F.col("_n") - 1))
    return join_on(df, below.select(*keys, value, pr.alias(out)), [*keys, value], "left")
