"""Shards of equal row counts whose files cover small boxes of the metadata.

Several columns are cut into bins of about equal counts. The cell that a row
falls into has a place on a Hilbert curve, which passes through neighbouring
cells one after the other. Rows are ordered along the curve and cut into equal
runs, so a filter on any of the columns can skip most files by their statistics.
"""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import accumulate
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from redd.session import checkpoint_dir, cut_lineage


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of cells (rows of whole numbers below ``2**bits``).

    From the highest bit down, the part of the cube that a cell lies in is
    turned and mirrored into the curve's basic shape; a Gray code then numbers the parts.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        side = 1 << bit
        for i in range(len(axes)):
            upper = (axes[i] & side) > 0
            swap = np.where(upper, 0, (axes[0] ^ axes[i]) & (side - 1))
            axes[0] = np.where(upper, axes[0] ^ (side - 1), axes[0] ^ swap)
            axes[i] = axes[i] ^ swap if i else axes[0]
    place = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> bit & 1
            place = place << 1 | parity
    return place


def _crossings(ordered: DataFrame, sums: list[tuple[int, int]], by: str, weight: str, step: float) -> DataFrame:
    """The rows at which the running sum of ``weight`` passes a multiple of ``step``.

    ``ordered``: a table sorted by ``by`` over the parts ``_part``, whose sums are given in order.
    """
    before = [(part, total - own) for (part, own), total in zip(sums, accumulate(own for _, own in sums))]
    before = F.broadcast(ordered.sparkSession.createDataFrame(before, "_part int, _before long"))
    upto = F.col("_before") + F.sum(weight).over(Window.partitionBy("_part").orderBy(by))
    rows = ordered.join(before, "_part").withColumn("_upto", upto)
    return rows.filter(F.floor(F.col("_upto") / step) > F.floor((F.col("_upto") - F.col(weight)) / step))


def text_cuts(df: DataFrame, name: str, parts: int) -> list[str]:
    """The values of a text column at which its rows, in the order of the values, pass from one of ``parts`` equal parts to the next."""
    counts = df.filter(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
    ordered = cut_lineage(counts.orderBy("value").withColumn("_part", F.spark_partition_id()), "curve-values")
    sums = [tuple(r) for r in ordered.groupBy("_part").agg(F.sum("n")).orderBy("_part").collect()]
    total = sum(n for _, n in sums)
    return sorted(r["value"] for r in _crossings(ordered, sums, "value", "n", total / parts).select("value").collect())


def _number(df: DataFrame, name: str, parts: int) -> Column:
    """A number that orders the column's values, nulls first; texts by how many of their cuts lie below them."""
    if isinstance(df.schema[name].dataType, StringType):
        cuts = F.array(*map(F.lit, text_cuts(df, name, parts))).cast("array<string>")
        value = F.when(F.col(name).isNotNull(), F.size(F.filter(cuts, lambda cut: cut < F.col(name))))
    else:
        value = F.col(name)
    return F.coalesce(value.cast("double"), F.lit(float("-inf")))


def curve_order(df: DataFrame, columns: list[str], bits: int = 5) -> DataFrame:
    """``df`` with the column ``_curve``: the place of the row's cell on the curve."""
    numbers = [_number(df, c, 2**bits) for c in columns]
    steps = [i / 2**bits for i in range(1, 2**bits)]
    cuts = df.select(*(F.percentile_approx(n, steps, 1000).alias(c) for n, c in zip(numbers, columns))).first()
    cuts = [np.array(c if c else [0.0]) for c in cuts]

    @F.pandas_udf("long")
    def place(*values: pd.Series) -> pd.Series:
        cells = [np.searchsorted(c, v.to_numpy(), side="left") for c, v in zip(cuts, values)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    return df.withColumn("_curve", place(*numbers))


def _told_apart(placed: DataFrame) -> DataFrame:
    """``placed`` with ``_row``, which differs between rows of one ``_curve`` and ``_key``. Only such rows are stored for it."""
    repeated = placed.groupBy(F.col("_curve").alias("_c"), F.col("_key").alias("_k")).agg(F.count("*").alias("n")).filter("n > 1")
    repeated = cut_lineage(repeated.select("_c", "_k"), "curve-repeated")
    if repeated.isEmpty():
        return placed.withColumn("_row", F.lit(0).cast("long"))
    same = (F.col("_curve") == F.col("_c")) & (F.col("_key") == F.col("_k"))
    stored = placed.join(repeated, same, "left_semi").withColumn("_row", F.monotonically_increasing_id())
    return placed.join(repeated, same, "left_anti").withColumn("_row", F.lit(0).cast("long")).union(cut_lineage(stored, "curve-repeats"))


def write_shards(
    docs: DataFrame,
    columns: list[str],
    shards: int,
    folder: str | None = None,
    key: str = "doc_id",
    max_file_rows: int = 250_000,
    max_file_bytes: int = 128 << 20,
) -> DataFrame:
    """Write ``docs`` as ``shards`` shards along the curve over ``columns``, and return them as read back.

    Shard sizes differ by one row at most. Added columns: ``slot``, the row's
    place in its shard from 0 without gaps, and ``shard``; they are replaced if
    they exist. A shard is a folder of files, each a run of the curve of at most about
    ``max_file_rows`` rows and, but for its first row, ``max_file_bytes`` of text.
    ``key`` is a whole number that breaks ties; it may be null or repeated.
    ``folder`` must not exist; by default it is a new one under the checkpoint folder.
    """
    spark = docs.sparkSession
    docs = docs.drop("slot", "shard")
    folder = folder or f"{checkpoint_dir(spark)}/shards-{uuid.uuid4().hex}"
    placed = _told_apart(curve_order(docs, columns).withColumn("_key", F.coalesce(key, F.lit(-(2**63)))))
    place = ["_curve", "_key", "_row"]

    # The place of every row in order, numbered inside each sorted part.
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)).cast("long") for f in docs.schema if isinstance(f.dataType, StringType)]
    order = placed.select(*place, reduce(add, texts, F.lit(0).cast("long")).alias("_bytes")).orderBy(place)
    order = cut_lineage(order.withColumns({"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}), "curve-order")
    parts = order.groupBy("_part").agg(F.count("*"), F.sum("_bytes")).orderBy("_part").collect()
    part, sizes, sums = np.array(parts, np.int64).reshape(-1, 3).T
    firsts, total = np.cumsum(sizes) - sizes, int(sizes.sum())
    runs = shards * max(1, -(-total // (shards * max_file_rows)))
    # Run r begins at row total * r // runs, which gives shards the same cuts however many runs they have.
    # Where long texts lie together, more runs begin.
    heavy = _crossings(order, list(zip(part.tolist(), sums.tolist())), "_id", "_bytes", max_file_bytes).select("_id").collect()
    heavy = np.array([r["_id"] for r in heavy], np.int64)
    heavy = firsts[np.searchsorted(part, heavy >> 33)] + (heavy & (1 << 33) - 1)
    begins = sorted(({total * r // runs for r in range(1, runs)} | set(heavy.tolist())) - {0, total})
    within = np.searchsorted(firsts, begins, side="right") - 1
    wanted = (part[within] << 33) + np.array(begins, np.int64) - firsts[within]
    edges = order.join(F.broadcast(spark.createDataFrame([(i,) for i in wanted.tolist()], "_id long")), "_id").orderBy("_id").select(place).collect()
    edges = np.array(edges, np.int64).reshape(-1, len(place))

    @F.pandas_udf("int")
    def run(curve: pd.Series, own: pd.Series, row: pd.Series) -> pd.Series:
        """How many runs begin at or before the row."""
        every = np.concatenate([edges, np.stack([curve, own, row], axis=1)])
        is_row = np.arange(len(every)) >= len(edges)
        order = np.lexsort((is_row, *every.T[::-1]))
        begun = np.empty(len(every), np.int64)
        begun[order] = np.cumsum(~is_row[order])
        return pd.Series(begun[len(edges) :])

    starts = np.array([0, *begins])
    shard_starts = np.array([total * s // shards for s in range(shards)])
    shard = np.searchsorted(shard_starts, starts, side="right") - 1
    table = [(i, int(s), int(at - shard_starts[s])) for i, (s, at) in enumerate(zip(shard, starts))]
    table = F.broadcast(spark.createDataFrame(table, "_run int, shard int, _first long"))

    dealt = placed.withColumn("_run", run(*place))
    number = F.row_number().over(Window.partitionBy("_run").orderBy(place)) - 1
    rows = dealt.repartitionById(len(starts), "_run").withColumn("_slot", number).join(table, "_run")
    rows = rows.select(*docs.columns, (F.col("_first") + F.col("_slot")).alias("slot"), "shard")
    rows.write.partitionBy("shard").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with its size and checksum as read from the shard's files."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    return write_shards(docs, ["lang", "source", "n_chars"], shards).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
