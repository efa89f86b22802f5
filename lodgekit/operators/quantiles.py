"""Exact and approximate quantiles per group.

`group_quantiles` computes exact order statistics for any number of groups
without gathering a group's values in one place. All values become one table of
(group, value, count), and every value names its slot (see `ranking`). The rows
per slot, a small table, tell which slots hold the wanted ranks; only the values
in those are put in order. The plan is the same for every group size.

Two definitions are offered:

* ``cont``: linear interpolation between the values at 0-based positions
  floor(q·(n-1)) and ceil(q·(n-1)); q = 0.5 is the median, the mean of the
  two middle values for an even count.
* ``disc``: the value at 1-based position max(1, ceil(q·n)), the smallest
  value whose cumulative share reaches q.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgekit.functions.constants import SKETCH_ACCURACY
from lodgekit.operators.joins import join_on
from lodgekit.operators.ranking import SLOTS_PER_FACTOR, located, value_counts


def _ranks(q: Column, is_disc: Column, n: Column) -> tuple[Column, Column]:
    """1-based ranks (low, high) of the one or two values a quantile needs."""
    disc = F.greatest(F.lit(1).cast("bigint"), F.ceil(q * n).cast("bigint"))
    pos = q * (n - 1)
    low = F.when(is_disc, disc).otherwise((F.floor(pos) + 1).cast("bigint"))
    high = F.when(is_disc, disc).otherwise((F.ceil(pos) + 1).cast("bigint"))
    return low, high


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    quantiles: Mapping[str, tuple[float, str]],
    accuracy: int = SLOTS_PER_FACTOR,
) -> DataFrame:
    """Exact quantiles of `value` (NULLs ignored) per `keys` group.

    `quantiles` maps an output column name to (q, "cont" | "disc"). Groups
    with no non-NULL value are absent. Returns `keys`, `n` (the non-NULL
    count) and one DOUBLE column per quantile. `accuracy` sets how fine the
    slots are, not the result.
    """
    keys, names = list(keys), list(quantiles)
    column = F.col(value) if isinstance(value, str) else value
    pairs, slots = value_counts(df.select(*keys, column.alias("_value")), keys, "_value", accuracy)
    ranks = {name: _ranks(F.lit(float(q)), F.lit(kind == "disc"), F.col("_n")) for name, (q, kind) in quantiles.items()}

    def holds(rank: Column, before: str, rows: str) -> Column:
        return (F.col(before) < rank) & (rank <= F.col(before) + F.col(rows))

    needed = reduce(or_, [holds(rank, "_offset", "_rows") for both in ranks.values() for rank in both])
    ordered = located(pairs, slots.where(needed), keys)
    ends = [F.max(F.when(holds(rank, "_below", "_c"), F.col("_v"))).alias(f"_{side}_{i}") for i, name in enumerate(names) for side, rank in zip("ab", ranks[name])]
    picked = ordered.groupBy(*keys).agg(F.max("_n").alias("n"), *ends)
    if not keys:
        picked = picked.where("n IS NOT NULL")
    out = []
    for i, name in enumerate(names):
        q, kind = quantiles[name]
        low, high = F.col(f"_a_{i}"), F.col(f"_b_{i}")
        place = F.lit(float(q)) * (F.col("n") - 1)
        between = F.when(low == high, low).otherwise(low + (high - low) * (place - F.floor(place)))
        out.append((low if kind == "disc" else between).alias(name))
    return picked.select(*keys, "n", *out)


def group_medians(df: DataFrame, keys: Sequence[str], values: Mapping[str, str | Column]) -> DataFrame:
    """Exact (interpolated) medians of several columns per group, in one pass.

    The columns are stacked into (keys, measure, value) rows so a single
    `group_quantiles` run serves them all. Groups with no non-NULL value in
    any of the columns are absent; a column with no value in a present group
    gives NULL.
    """
    keys = list(keys)
    names = list(values)
    stacked = df.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("m"), (F.col(c) if isinstance(c, str) else c).cast("double").alias("v"))
                    for i, c in enumerate(values.values())
                ]
            )
        ).alias("_mv"),
    ).select(*keys, F.col("_mv.m").alias("_m"), F.col("_mv.v").alias("_mv_v"))
    med = group_quantiles(stacked, [*keys, "_m"], "_mv_v", {"_med": (0.5, "cont")})
    return med.groupBy(*keys).agg(*[F.max(F.when(F.col("_m") == i, F.col("_med"))).alias(n) for i, n in enumerate(names)])


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    quantiles: Mapping[str, float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Observed values within rank error n/accuracy of each quantile, per group."""
    names = list(quantiles)
    v = F.col(value) if isinstance(value, str) else value
    agg = (
        df.select(*keys, v.cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys)
        .agg(F.percentile_approx("_v", [quantiles[n] for n in names], accuracy).alias("_q"))
    )
    return agg.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def group_summary(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    medians: Mapping[str, str | Column],
    accuracy: int = SKETCH_ACCURACY,
    approximate: bool = False,
) -> DataFrame:
    """Per group: the given aggregates and exact medians of several columns.

    The aggregates run as one grouped pass and the medians through
    `group_medians`, joined on the keys; no group is gathered in one task.
    With `approximate`, the medians are sketched observed values (rank error
    n/accuracy) in the same single aggregate.
    """
    keys = list(keys)
    if approximate:
        sketches = [
            F.percentile_approx((F.col(c) if isinstance(c, str) else c).cast("double"), 0.5, accuracy).alias(name)
            for name, c in medians.items()
        ]
        return df.groupBy(*keys).agg(*aggregates, *sketches)
    agg = df.groupBy(*keys).agg(*aggregates)
    return join_on(agg, group_medians(df, keys, medians), keys, "left")
