"""Remove lines that many documents share, with line hashes kept in levelled sorted runs.

A store remembers in how many documents each line was found. Every batch of
documents is joined against the stored runs: lines that are known to be common
need no more counting and are left out, and the counts of the others become a
sorted run of their own. When a level holds several runs, they are merged into
one run of the next level, so that a store of any age has few runs to read.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redd.llm.chunks import text_slices
from redd.llm.words import WORD_SLICE_BYTES, Words
from redd.session import checkpoint_dir, cut_lineage

RUNS_A_LEVEL = 3

# What document_lines returns, in DuckDB's SQL.
DOCUMENT_LINES_SQL = """
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), each AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM each
), common AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE common.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY doc_id
"""


def line_keys(texts: pa.Array) -> list[np.ndarray]:
    """Hashes of every line of each text, without white space at both ends and with A-Z in lower case; 0 for blank lines."""
    words = Words(texts, lower=True)
    starts, ends = words.lines()
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    filled = last > first
    keys = np.zeros(len(starts), np.uint64)
    keys[filled] = words.hashes(words.starts[first[filled]], words.ends[last[filled] - 1])
    cuts = np.searchsorted(starts, words.texts[1:-1])
    return np.split(keys.view(np.int64), cuts)


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """The digest and the line keys of every document's text. Equal texts have equal rows."""

    def keys(batches):
        for rows, texts in text_slices(batches, "text", WORD_SLICE_BYTES):
            found = line_keys(texts)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.list_(pa.int64()))], ["digest", "lines"])

    return docs.select(_digest(text).alias("digest"), F.col(text).alias("text")).mapInArrow(keys, "digest binary, lines array<long>")


def _digest(text: str):
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


class LineRuns:
    """How many documents hold each line: sorted runs (``key``, ``n``) in levels, as Parquet tables in ``folder``.

    ``runs`` lists level and path of the runs in use, oldest first. A merge writes a
    new run and leaves the files of the old ones; pass the list on to go on with a store.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int, runs: list[tuple[int, str]] | None = None):
        self.spark, self.folder, self.min_docs, self.runs = spark, folder, min_docs, list(runs or [])

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}/{uuid.uuid4().hex}"
        counts.sortWithinPartitions("key").write.parquet(path)
        self.runs.append((level, path))

    def _counts(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("key long, n long").parquet(*paths)

    def common(self) -> DataFrame:
        """Keys of the lines that at least ``min_docs`` documents hold."""
        if not self.runs:
            return self.spark.createDataFrame([], "key long")
        counts = self._counts([path for _, path in self.runs])
        found = counts.groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= self.min_docs)
        return cut_lineage(found.select("key"), "line-common")

    def add(self, lines: DataFrame) -> None:
        """Count the documents of a batch, given as arrays of line keys in ``lines``."""
        each = lines.select(F.explode(F.array_distinct("lines")).alias("key")).filter("key != 0")
        if self.runs:
            each = each.join(self.common(), "key", "left_anti")
        self._write(each.groupBy("key").agg(F.count("*").alias("n")), 0)
        level = 0
        while len(full := [path for at, path in self.runs if at == level]) >= RUNS_A_LEVEL:
            self.runs = [run for run in self.runs if run[0] != level]
            self._write(self._counts(full).groupBy("key").agg(F.sum("n").alias("n")), level + 1)
            level += 1


def drop_common_lines(docs: DataFrame, min_docs: int = 10, text: str = "text", batches: int = 4, store: LineRuns | None = None) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines are compared without white space at both ends and with A-Z in lower
    case, by 64-bit hashes; blank lines always stay. The rows are counted in
    ``batches`` batches before any line goes, so all documents lose the same
    lines. Give a ``store`` to count the lines of earlier documents too and to
    remember these. Repeated rows count as documents of their own. Added
    columns, which replace others of these names: ``n_lines``, all lines of the
    text (1 for an empty or null one), and ``n_dropped``. A null text stays null.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    store = store or LineRuns(spark, f"{checkpoint_dir(spark)}/lines-{uuid.uuid4().hex}", min_docs)
    lines = _lines(docs, text).withColumn("batch", F.spark_partition_id() % batches)
    lines = cut_lineage(lines, "line-keys")
    for batch in range(batches):
        store.add(lines.filter(F.col("batch") == batch))

    placed = lines.select("digest", F.posexplode("lines").alias("at", "key")).join(store.common(), "key", "left_semi")
    dropped = cut_lineage(placed.groupBy(F.col("digest").alias("_of")).agg(F.collect_set("at").alias("_gone")), "line-dropped")
    # A column of its own, so that a text is split once and not for every line that stays.
    split = docs.withColumns({"_digest": _digest(text), "_lines": F.split(text, "\n")})
    found = split.join(dropped, F.col("_digest") == F.col("_of"), "left")
    stay = F.array_except(F.sequence(F.lit(0), F.array_size("_lines") - 1), "_gone")
    kept = F.array_join(F.transform(stay, lambda at: F.get("_lines", at)), "\n")
    return found.select(
        *(F.when(F.col("_gone").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text else F.col(c) for c in docs.columns),
        F.greatest(F.lit(1), F.array_size("_lines")).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("_gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them many documents share, and the digest of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))
