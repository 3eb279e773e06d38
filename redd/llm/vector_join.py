"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors whose cosine reaches a bound lie within a distance epsilon. Each
vector is projected on the leading principal dimensions, which never lengthens
distances, and gets the cell of a grid of width epsilon there. All vectors are
sorted by group and cell and cut into blocks. Intervals of blocks are then
joined recursively: a pair of intervals whose boxes lie further apart than
epsilon is skipped, any other is split, down to pairs of blocks. Inside a pair
of blocks the same recursion goes on until small pieces are multiplied.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redd.llm.components import connected_components, spread
from redd.session import cut_lineage

BLOCK_ROWS = 8_192
LEAF_ROWS = 256
BOX_DIMENSIONS = 8
GRID_DIMENSIONS = 3
FANOUT = 8


def _units(batches):
    """Unit vectors in double precision, with a digest of group and direction; others are left out."""
    for batch in batches:
        out = []
        for key, group, values in zip(*(c.to_pylist() for c in batch.columns)):
            vector = np.array([np.nan if v is None else v for v in values], float)
            length = np.linalg.norm(vector / (np.abs(vector).max() or 1)) if len(vector) and np.isfinite(vector).all() else 0
            if length:
                vector = vector / np.abs(vector).max() / length + 0.0
                same = hashlib.blake2b(f"{group}:".encode() + vector.tobytes(), digest_size=16).digest()
                out.append((key, group, len(vector), same, vector.tobytes()))
        columns = list(zip(*out)) or [()] * 5
        types = (*batch.schema.types[:2], pa.int32(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "grp", "size", "class", "vector"])


def principal_dimensions(units: DataFrame) -> dict[int, np.ndarray]:
    """The leading principal dimensions of the vectors of each size, over all rows."""

    def moments(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size in set(batch.column(0).to_pylist()):
                rows = [v for n, v in zip(*(c.to_pylist() for c in batch.columns)) if n == size]
                vectors = np.frombuffer(b"".join(rows)).reshape(-1, size)
                vectors = np.hstack([vectors, np.ones((len(vectors), 1))])
                sums[size] = sums.get(size, 0) + vectors.T @ vectors
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["size", "sums"])

    def add(a: dict, b: dict) -> dict:
        return {k: a.get(k, 0) + b.get(k, 0) for k in a.keys() | b.keys()}

    parts = units.select("size", "vector").mapInArrow(moments, "size int, sums binary").rdd
    total = parts.map(lambda r: {r.size: np.frombuffer(r.sums).reshape(r.size + 1, -1)}).treeAggregate({}, add, add)
    found = {}
    for size, sums in total.items():
        mean = sums[-1, :-1] / sums[-1, -1]
        _, axes = np.linalg.eigh(sums[:-1, :-1] / sums[-1, -1] - np.outer(mean, mean))
        found[size] = axes[:, ::-1][:, :BOX_DIMENSIONS]
    return found


def _project(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    found = np.zeros((len(vectors), BOX_DIMENSIONS))
    found[:, : axes.shape[1]] = vectors @ axes
    return found


def _apart(a: Column, b: Column) -> Column:
    """Squared distance of two boxes, given as structs with the arrays low and high."""
    gaps = F.zip_with(
        F.zip_with(a["low"], b["high"], lambda x, y: x - y),
        F.zip_with(b["low"], a["high"], lambda x, y: x - y),
        lambda x, y: F.greatest(x, y, F.lit(0.0)),
    )
    return F.aggregate(gaps, F.lit(0.0), lambda total, g: total + g * g)


def _near_blocks(rows: DataFrame, epsilon: float) -> DataFrame:
    """Pairs (a, b) of blocks, a <= b, whose boxes are no more than epsilon apart."""
    sides = [F.array(*(f(F.col("place")[i]) for i in range(BOX_DIMENSIONS))).alias(n) for f, n in ((F.min, "low"), (F.max, "high"))]
    # One row a block, so that even a large group's sequence is short.
    number = F.row_number().over(Window.partitionBy("grp", "size").orderBy("block")) - 1
    blocks = cut_lineage(rows.groupBy("grp", "size", "block").agg(*sides).withColumn("at", number), "vector-blocks")
    last = blocks.agg(F.max("at")).first()[0] or 0
    depth = 1
    while FANOUT**depth <= last:
        depth += 1

    def level(n: int) -> DataFrame:
        """Boxes of the intervals of FANOUT**n blocks."""
        ends = [F.array(*(f(F.col(c)[i]) for i in range(BOX_DIMENSIONS))).alias(c) for f, c in ((F.min, "low"), (F.max, "high"))]
        boxes = blocks.groupBy("grp", "size", F.floor(F.col("at") / FANOUT**n).alias("at")).agg(*ends, F.min("block").alias("block"))
        return boxes.select("grp", "size", "at", "block", F.struct("low", "high").alias("box"))

    pairs = level(depth).select("grp", "size", F.col("at").alias("a"), F.col("at").alias("b"))
    for n in range(depth - 1, -1, -1):
        parts = level(n).withColumn("of", F.floor(F.col("at") / FANOUT))
        for end in "ab":
            part = parts.select("grp", "size", F.col("of").alias(end), *(F.col(c).alias(f"{end}_{c}") for c in ("at", "block", "box")))
            pairs = pairs.join(part, ["grp", "size", end])
        pairs = pairs.filter((F.col("a_at") <= F.col("b_at")) & (_apart(F.col("a_box"), F.col("b_box")) <= (epsilon + 1e-9) ** 2))
        blocks_of = pairs.select(F.col("a_block").alias("a"), F.col("b_block").alias("b"))
        pairs = cut_lineage(pairs.select("grp", "size", F.col("a_at").alias("a"), F.col("b_at").alias("b")), "vector-pairs") if n else pairs
    return blocks_of


def _links(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, cosine: float, epsilon: float):
    """Positions (i, j) of vectors with at least the cosine, by halving both sequences and skipping distant boxes."""
    stack = [(0, len(a), 0, len(b))]
    while stack:
        i, i_end, j, j_end = stack.pop()
        x, y = at_a[i:i_end], at_b[j:j_end]
        gap = np.maximum(0, np.maximum(x.min(0) - y.max(0), y.min(0) - x.max(0)))
        if gap @ gap > (epsilon + 1e-9) ** 2:
            continue
        if max(len(x), len(y)) <= LEAF_ROWS:
            p, q = np.nonzero(a[i:i_end] @ b[j:j_end].T >= cosine)
            yield p + i, q + j
        elif len(x) >= len(y):
            stack += [(i, i + len(x) // 2, j, j_end), (i + len(x) // 2, i_end, j, j_end)]
        else:
            stack += [(i, i_end, j, j + len(y) // 2), (i, i_end, j + len(y) // 2, j_end)]


def _roots(n: int, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The smallest position that links reach from each of n positions."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[p], root[q])
        new = root.copy()
        np.minimum.at(new, root[p], low)
        np.minimum.at(new, root[q], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def similar_vectors(vectors: DataFrame, min_cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding", group: str = "label") -> DataFrame:
    """Links and components of every vector, among those of its group.

    Returns ``key``, ``n_links`` (other vectors of the group with at least
    ``min_cosine``, in double precision), ``component_id`` (the smallest key that
    links reach) and ``kept`` (whether it is the key itself). Vectors that are
    null, empty or zero, hold a null or a number that isn't finite, or have no
    group are linked with nothing; so are vectors of different sizes. Different
    vectors should have different keys. Equal vectors are compared once and counted as often as they occur, repeated rows included.
    """
    epsilon = float(np.sqrt(2 - 2 * min_cosine))
    source = vectors.select(F.col(key).alias("id"), F.col(group).alias("grp"), F.col(vector).cast("array<double>").alias("values"))
    kinds = f"id {source.schema['id'].dataType.simpleString()}, grp {source.schema['grp'].dataType.simpleString()}"
    valid = source.filter("`grp` is not null and `values` is not null")
    units = cut_lineage(valid.mapInArrow(_units, f"{kinds}, size int, class binary, vector binary"), "vector-units")
    classes = cut_lineage(units.groupBy("class").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vector-classes")
    single = units.join(spread(classes.withColumnRenamed("class", "of")), (F.col("class") == F.col("of")) & (F.col("id") == F.col("first")))
    # Repeated rows have the same key, too.
    single = cut_lineage(single.dropDuplicates(["class"]).select("id", "grp", "size", "copies", "vector"), "vector-single")
    axes = principal_dimensions(single)

    def locate(batches):
        for batch in batches:
            places = [
                _project(np.frombuffer(v).reshape(1, -1), axes[n])[0] for n, v in zip(batch.column(2).to_pylist(), batch.column(4).to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.list_(pa.float64()))], [*batch.schema.names, "place"])

    def block(batches):
        """Number the blocks of each sorted part; a block has one group and size."""
        number, filled, last = TaskContext.get().partitionId() << 33, 0, None
        for batch in batches:
            found = []
            for own in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if own != last or filled == BLOCK_ROWS:
                    number, filled, last = number + 1, 0, own
                filled += 1
                found.append(number)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], [*batch.schema.names, "block"])

    columns = f"{kinds}, size int, copies long, vector binary, place array<double>"
    cells = [F.floor(F.col("place")[i] / epsilon) for i in range(GRID_DIMENSIONS)]
    ordered = single.mapInArrow(locate, columns).orderBy("grp", "size", *cells, "id")
    rows = cut_lineage(ordered.mapInArrow(block, f"{columns}, block long"), "vector-rows")

    def join(table: pa.Table) -> pa.Table:
        """Links of one pair of blocks: each vector's count, and the smallest vector that it reaches in the pair."""
        a, b = table.column("a")[0].as_py(), table.column("b")[0].as_py()
        owner = table.column("block").to_numpy()
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        units = np.frombuffer(b"".join(table.column("vector").to_pylist())).reshape(len(ids), -1)
        places = np.array(table.column("place").to_pylist())
        order = np.lexsort([ids, *(np.floor(places[:, i] / epsilon) for i in reversed(range(GRID_DIMENSIONS)))])
        left, right = order[owner[order] == a], order[owner[order] == b]
        found = list(_links(units[left], units[right], places[left], places[right], min_cosine, epsilon))
        p = left[np.concatenate([x for x, _ in found] or [np.zeros(0, int)])]
        q = right[np.concatenate([y for _, y in found] or [np.zeros(0, int)])]
        p, q = p[p != q], q[p != q]
        counts = np.bincount(p, copies[q], len(ids))
        if a != b:
            counts += np.bincount(q, copies[p], len(ids))
        linked = np.flatnonzero(counts)
        roots = ids[_roots(len(ids), p, q)[linked]]
        return pa.table({"id": ids[linked], "n": counts[linked].astype(np.int64), "root": roots})

    pairs = cut_lineage(_near_blocks(rows, epsilon), "vector-block-pairs")
    ends = pairs.withColumn("block", F.explode(F.array_distinct(F.array("a", "b"))))
    work = ends.join(rows.select("block", "id", "copies", "vector", "place"), "block")
    kind = source.schema["id"].dataType.simpleString()
    joined = cut_lineage(work.groupBy("a", "b").applyInArrow(join, f"id {kind}, n long, root {kind}"), "vector-links")

    counts = joined.groupBy(F.col("id").alias("counted")).agg(F.sum("n").alias("n"))
    found = connected_components(joined.select("id", "root"))
    classes = classes.join(counts, F.col("first") == F.col("counted"), "left").join(found, F.col("first") == F.col("node"), "left")
    classes = classes.select(
        F.col("class").alias("of"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
        F.coalesce("component", "first").alias("component"),
    )
    placed = units.select("id", "class").join(spread(classes), F.col("class") == F.col("of"))
    placed = placed.groupBy(F.col("id").alias("own")).agg(F.max("n").alias("n"), F.min("component").alias("component"))
    component = F.coalesce("component", "id")
    return source.select("id").join(placed, F.col("id") == F.col("own"), "left").select(
        F.col("id").alias(key),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among the embeddings of each label."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
