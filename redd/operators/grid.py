"""Grid completion: add a default row for every missing key combination.

The grid of one group is the product of its distinct values of two factors.
Joining the factors on the group key alone would send a whole group to one
task, so the small factor (species and observed years) is folded into one
array per group, a table with one row per group that is broadcast; the
grid is then produced where the large factor (the display names) already
lies, by exploding that array.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redd.operators.joins import anti_null_safe, join_null_safe


def complete_grid(
    rows: DataFrame,
    group_cols: Sequence[str],
    small: DataFrame,
    large: DataFrame,
    fill: Mapping[str, Column],
) -> DataFrame:
    """Rows plus one filled row for each grid cell that has no row.

    ``small`` and ``large`` hold ``group_cols`` plus their own key columns;
    the grid is their product per group. Existing rows (repeats included)
    are kept; each empty cell gets one row with the ``fill`` values and NULL
    elsewhere.
    """
    group_cols = list(group_cols)
    small_keys = [c for c in small.columns if c not in group_cols]
    folded = small.groupBy(*group_cols).agg(F.collect_set(F.struct(*small_keys)).alias("__cells"))
    grid = join_null_safe(large, F.broadcast(folded), group_cols, "inner")
    grid = grid.select(*large.columns, F.explode("__cells").alias("__cell")).select(
        *large.columns, *[F.col(f"__cell.{k}").alias(k) for k in small_keys]
    )
    cell_cols = grid.columns
    empty = anti_null_safe(grid, rows.select(*cell_cols).distinct(), cell_cols)
    filled = empty.select(
        *[
            F.col(c)
            if c in cell_cols
            else fill[c].alias(c)
            if c in fill
            else F.lit(None).cast(rows.schema[c].dataType).alias(c)
            for c in rows.columns
        ]
    )
    return rows.unionByName(filled)
