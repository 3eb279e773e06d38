"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redd.session import cut_lineage


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over the shuffle partitions.

    An aggregate is already partitioned by its key, so a join on that key
    would take it as it is, and Spark could not split a hot key's partition.
    Dealt out first, both sides are shuffled for the join and can be split.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node itself.

    ``edges`` (u, v) has u > v. A large star moves the neighbours above the
    node; a small star moves those below it, and the node.
    """
    around = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else edges
    least = around.groupBy("u").agg(F.min("v").alias("low")).select(F.col("u").alias("of"), F.least("u", "low").alias("low"))
    near = around.filter("v > u") if large else edges
    moved = near.join(spread(least), F.col("u") == F.col("of")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    if not large:
        moved = moved.union(least.select("of", "low"))
    return moved.filter("u != v")


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node either has one edge down or none, and no edge leads on from a lower end."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up"))
    ends = ends.union(edges.select("v", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.filter(F.col("down") + F.col("up") > 1).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: columns ``node`` and ``component`` (its smallest node).

    ``edges``: two columns of node ids of one orderable type. Direction,
    repeats, loops and edges with a null end don't matter. Large and small
    stars alternate until every node points straight at its smallest, which takes about as
    many rounds as the logarithm of the largest component's size. Every round
    is stored under the checkpoint folder; no node's neighbours are gathered in one task.
    """
    a, b = edges.columns
    ends = edges.filter(F.col(a) != F.col(b))
    pairs = ends.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    found = cut_lineage(pairs.distinct(), "components")
    while not _is_settled(found):
        found = cut_lineage(_star(_star(found, large=True), large=False).distinct(), "components")
    roots = found.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return found.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
