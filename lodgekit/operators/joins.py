"""Equi-joins on group keys where NULL is a key value of its own.

Report groups include a NULL city (files whose name carries no city), so a
join back onto group keys must treat NULL as equal to NULL (`<=>`). Spark
plans null-safe equality as an ordinary hash or sort-merge join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OUTER = ("full", "outer", "full_outer", "fullouter")
_RIGHT = ("right", "right_outer", "rightouter")
_SEMI = ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti")


def _q(alias: str, name: str):
    return F.col(f"`{alias}`.`{name}`")


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on `keys` with NULL matching NULL; the result has one copy of each key.

    Both sides are aliased before the join, so frames derived from one
    source (a self-join, as when aggregates are joined back to their input)
    resolve without ambiguity.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("join_on needs at least one key")
    lft, rgt = left.alias("_jl"), right.alias("_jr")
    cond = None
    for k in keys:
        c = _q("_jl", k).eqNullSafe(_q("_jr", k))
        cond = c if cond is None else cond & c
    joined = lft.join(rgt, cond, how)
    if how in _SEMI:
        return joined.select(*[_q("_jl", c).alias(c) for c in left.columns])
    if how in _OUTER:
        key_cols = [F.coalesce(_q("_jl", k), _q("_jr", k)).alias(k) for k in keys]
    elif how in _RIGHT:
        key_cols = [_q("_jr", k).alias(k) for k in keys]
    else:
        key_cols = [_q("_jl", k).alias(k) for k in keys]
    rest_left = [_q("_jl", c).alias(c) for c in left.columns if c not in keys]
    rest_right = [_q("_jr", c).alias(c) for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest_left, *rest_right)
