"""Join helpers: null-safe keys and size-checked broadcast.

The source rules match a missing key to a missing key (``%in%`` and joins
treat NA as a value), so every equi-join here compares keys with
``<=>``. Catalyst still plans these as hash or sort-merge equi-joins.

A side is broadcast only after its row count has been checked against a
bound; above the bound both sides are shuffled and the checked one is hashed
(with AQE skew handling), so the broadcast never grows with the data and the
rows of the other side, often wide and many, are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a dimension side may hold and still be broadcast. At ~200 bytes a row
# this keeps a broadcast well under 100 MB.
BROADCAST_MAX_ROWS = 500_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows. Meant for scans of
    dimension tables, where the count is one cheap job."""
    return df.count() <= max_rows


def hashed(df: DataFrame) -> DataFrame:
    """``df`` as the side of a shuffle join that each task holds as a hash table.

    For the side with few rows per key. The other side's rows stream past
    it, so that a task's memory doesn't grow with them.
    """
    return df.hint("shuffle_hash")


def bounded_broadcast(df: DataFrame, row_bound: int | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its size is proven within ``max_rows``, else ``hashed(df)``.

    ``row_bound`` is a proven upper bound of the rows of ``df`` (for example
    the row count of the dimension table it derives from); without one the
    rows are counted, which suits only cheap inputs.
    """
    small = row_bound <= max_rows if row_bound is not None else row_count_at_most(df, max_rows)
    return F.broadcast(df) if small else hashed(df)


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Equi-join on ``keys`` with NULL matching NULL; the key columns appear
    once (taken from the left side, or the right side for a right join)."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"__rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__rk_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    return joined.drop(*[f"__rk_{k}" for k in keys])


def semi_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose keys occur in ``right`` (NULL matches NULL)."""
    return join_null_safe(left, right.select(*keys), keys, "left_semi")


def anti_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose keys do not occur in ``right`` (NULL matches NULL).

    Used instead of ``NOT IN``, which turns to NULL when the list holds NULL.
    """
    return join_null_safe(left, right.select(*keys), keys, "left_anti")


def attach_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    """Add per-group aggregates to every row of its group (NULL keys a group).

    The scalable form of a whole-partition window: the aggregate is partial
    (map-side combined), so a hot group never lands in one task as raw rows.
    The aggregated table (one row per group) is joined back without a hint:
    AQE measures it when its stage completes and broadcasts it when small;
    otherwise the sort-merge join runs with AQE's skew split, so the rows of
    a hot group are spread over several tasks.
    """
    stats = df.groupBy(*keys).agg(*aggs)
    return join_null_safe(df, stats, keys, "left")
