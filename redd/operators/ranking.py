"""Distributed reverse positions along a sorted axis.

A figure axis lists rows in a fixed sort order and numbers them from the
bottom (the first sorted row gets the highest number). Numbering a group
with one ``row_number`` window would pull the group into one task, so the
rows are numbered by a global sort instead: the range-partitioned sort
spreads even a very large group over many tasks, each row takes its index
inside its sorted partition, and a running sum over the partition sizes
(one row per partition) turns that into a global position. A group's
positions are then counted from its first row. The sorted, indexed rows are
stored once, so the indexes every later step reads are the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redd.operators.joins import join_null_safe
from redd.session import cut_lineage

# monotonically_increasing_id puts the partition index above the low 33 bits.
_PARTITION_SHIFT = 33


def reverse_position(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_col: str,
    order_within: Sequence[Column],
    out_col: str = "ORDER",
) -> DataFrame:
    """Add ``out_col`` = n - position + 1, the position counted in the order
    (``bucket_col`` ascending NULL last, then ``order_within``) per group.

    The order must be total on ``df`` (for example all columns of distinct
    rows), so that positions do not depend on how ties fall.
    """
    group_cols = list(group_cols)
    order = [*[F.col(c).asc_nulls_last() for c in group_cols], F.col(bucket_col).asc_nulls_last(), *order_within]
    indexed = cut_lineage(
        df.orderBy(*order).withColumns({"__part": F.spark_partition_id(), "__id": F.monotonically_increasing_id()}),
        "positions",
    )
    local = F.col("__id") - F.shiftleft(F.col("__part").cast("long"), _PARTITION_SHIFT)
    sizes = indexed.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per sorted partition: bounded by the shuffle partition count.
    offsets = F.broadcast(
        sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    )
    placed = indexed.join(offsets, "__part").withColumn("__pos", F.col("__offset") + local + 1)
    firsts = placed.groupBy(*group_cols).agg(F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n"))
    joined = join_null_safe(placed, firsts, group_cols, "left")
    pos = F.col("__pos") - F.col("__first") + 1
    return joined.withColumn(out_col, (F.col("__n") - pos + 1).cast("int")).drop(
        "__part", "__id", "__offset", "__pos", "__first", "__n"
    )
