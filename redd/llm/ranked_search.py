"""The highest-ranking documents for each query text, by bit-sliced Bloom signatures.

The index holds documents in blocks. Each document has a Bloom filter of its
terms and of how often they occur (once, twice, four times, ...), and a block
keeps these filters by bit: one bitmap over its documents for each bit. A few
bitmaps tell which documents may hold a term, never too few. Summed with the
terms' weights, this gives an upper bound of every document's score.

The exact scores of the documents with the highest bounds set a mark for each
query. Every document whose bound reaches the mark is then scored on its whole text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redd.llm.chunks import text_slices
from redd.llm.words import Words, mix
from redd.session import cut_lineage

# A term is a run of ASCII digits and letters and of all characters beyond ASCII.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

INDEX_SLICE_BYTES = 4 << 20  # text that is put into blocks at once
BLOCK_DOCS = 512
BITS_AN_ENTRY = 12  # with two bits set for an entry, about 2 % of the absent terms seem present
LEVELS = 4  # a term occurring 2**i times or more has an entry at level i
QUERY_BYTES = 64 << 10  # text of queries that are searched for together

# What benchmark_matches returns, in DuckDB's SQL.
BENCHMARK_MATCHES_SQL = r"""
WITH lowered AS (
    SELECT 'd' AS kind, doc_id AS id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
    UNION ALL
    SELECT 'q', item_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FROM benchmark
), each AS (
    SELECT kind, id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM lowered
), counted AS (
    SELECT kind, id, term, count(*) AS times FROM each GROUP BY ALL
), lengths AS (
    SELECT id, sum(times)::BIGINT AS length FROM counted WHERE kind = 'd' GROUP BY id
), total AS (
    SELECT count(*) AS docs, sum(length)::BIGINT AS terms FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counted, total WHERE kind = 'd' GROUP BY term
), norms AS (
    SELECT id, 25 + 75 * length * docs // terms AS norm FROM lengths, total
), scored AS (
    SELECT q.id AS item_id, d.id AS doc_id,
        sum(q.times * weight * (1000000000 * d.times // (1000 * d.times + 8 * norm)))::BIGINT AS score
    FROM counted q JOIN counted d ON q.term = d.term AND q.kind = 'q' AND d.kind = 'd'
    JOIN weights ON weights.term = d.term JOIN norms ON norms.id = d.id
    GROUP BY ALL
), ranked AS (
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
    FROM scored WHERE score > 0
)
SELECT item_id, rank::INT AS rank, doc_id, score FROM ranked WHERE rank <= 10
"""

_INDEX = "ids array<long>, digests binary, lengths array<long>, width int, slices binary, terms array<long>, held array<long>, n_docs long, n_terms long"


def _entries(terms: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers that choose the bits of a term's entry at a level."""
    found = mix(terms + np.uint64((level + 1) * 0x632BE59BD9B4E019 % 2**64))
    return found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)


def _digest(text: str):
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Signatures of all documents, stored as a table with a row for each block of them.

    ``key`` is a whole number that may be null or repeated. Beside its bitmaps, a
    block has its documents' lengths in terms, and the first block of each stretch
    of text also lists how many documents there hold each term.
    """

    def build(batches):
        for rows, texts in text_slices(batches, "text", INDEX_SLICE_BYTES):
            yield from _blocks(rows.column(0), rows.column(1), texts)

    return cut_lineage(docs.select(F.col(key).cast("long").alias("id"), _digest(text).alias("digest"), F.col(text).alias("text")).mapInArrow(build, _INDEX), "search-index")


def _blocks(ids: pa.Array, digests: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    words = Words(texts, lower=True, separators=SEPARATORS)
    hashes, owners, lengths = words.word_hashes(), words.owners(), np.diff(words.first)
    del words
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(hashes)), bool), (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])]))
    times = np.diff(np.append(first, len(hashes)))
    hashes, owners = hashes[first], owners[first]
    levels = np.minimum(np.frexp(times.astype(np.float64))[1], LEVELS)
    sizes = np.bincount(owners, weights=levels, minlength=len(texts)).astype(np.int64)
    terms, held = np.unique(hashes, return_counts=True)

    # Documents of similar sizes share a block, as its filters are as wide as the largest needs.
    by_size = np.argsort(sizes, kind="stable")
    ascending = sizes[by_size]
    place = np.empty(len(texts), np.int64)
    place[by_size] = np.arange(len(texts))
    entry_order = np.argsort(place[owners], kind="stable")
    hashes, levels, columns = hashes[entry_order], levels[entry_order], place[owners[entry_order]]
    start = 0
    while start < len(texts):
        stop = min(start + BLOCK_DOCS, int(np.searchsorted(ascending, 64 + ascending[start] * 3 // 2, side="right")))
        members = by_size[start:stop]
        width = max(64, BITS_AN_ENTRY * int(ascending[stop - 1]))
        bits = np.zeros((width, len(members)), bool)
        own = slice(*np.searchsorted(columns, [start, stop]))
        for level in range(LEVELS):
            has = levels[own] > level
            for bit in _entries(hashes[own][has], level):
                bits[bit % np.uint64(width), columns[own][has] - start] = True
        values = {
            "ids": ids.take(pa.array(members)).to_pylist(),
            "digests": b"".join(digests.take(pa.array(members)).to_pylist()),
            "lengths": lengths[members],
            "width": width,
            "slices": np.packbits(bits, axis=1).tobytes(),
            "terms": terms.view(np.int64),
            "held": held,
            "n_docs": int(np.count_nonzero(lengths[members])),
            "n_terms": int(lengths[members].sum()),
        }
        lists, long = pa.list_(pa.int64()), pa.int64()
        types = [lists, pa.binary(), lists, pa.int32(), pa.binary(), lists, lists, long, long]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values.values(), types)], list(values))
        terms, held = terms[:0], held[:0]
        start = stop


@dataclass(frozen=True)
class Queries:
    """Query texts as weighted terms. ``terms``: their different terms. ``items``: for each text the places of its terms and their weights."""

    terms: np.ndarray
    items: list[tuple[np.ndarray, np.ndarray]]
    n_docs: int
    n_terms: int

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        return 25 + 75 * lengths * self.n_docs // self.n_terms

    def bounds(self, block: dict) -> np.ndarray:
        """An upper bound of the score of each document of a block (columns) for each query (rows)."""
        lengths = np.array(block["lengths"], np.int64)
        bits = np.frombuffer(block["slices"], np.uint8).reshape(block["width"], -1)
        norms, width = self.norms(lengths), np.uint64(block["width"])
        found = np.empty((len(self.items), len(lengths)))
        step = max(1, (4 << 20) // (8 * max(1, len(self.terms))))  # bytes of bitmaps whose documents are bounded together
        for at in range(0, bits.shape[1], step):
            docs = slice(8 * at, min(8 * (at + step), len(lengths)))
            part, before = np.zeros((len(self.terms), docs.stop - docs.start)), 0
            seen = np.full((len(self.terms), min(step, bits.shape[1] - at)), 255, np.uint8)
            for level in range(LEVELS):
                for bit in _entries(self.terms, level):
                    seen &= bits[bit % width, at : at + step]
                # Without an entry at the next level, a term occurs less often than that level says.
                most = np.minimum(lengths[docs], 2 ** (level + 1) - 1) if level + 1 < LEVELS else lengths[docs]
                value = saturation(most, norms[docs])
                part += np.unpackbits(seen, axis=1, count=part.shape[1]) * (value - before)
                before = value
            for row, (places, weights) in zip(found, self.items):
                row[docs] = weights @ part[places]
        return found


def saturation(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term counts that occurs so many times in a document of that norm, in whole numbers."""
    return 10**9 * times // (1000 * times + 8 * norm)


def _queries(items: list[np.ndarray], index: DataFrame) -> Queries:
    """Weigh the terms (hashes, with repeats) of each query by how few documents hold them."""
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *items]))
    spark = index.sparkSession
    total = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = total.docs or 0, total.terms or 0
    # One row for each term of a bounded set of queries.
    wanted = F.broadcast(spark.createDataFrame(pa.table({"term": terms.view(np.int64)})))
    each = index.select(F.explode(F.arrays_zip("terms", "held")).alias("t")).select(F.col("t.terms").alias("term"), F.col("t.held").alias("n"))
    held = {r.term: r.n for r in each.join(wanted, "term").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1))) for t in terms.view(np.int64).tolist()], np.int64)
    counted = [np.unique(np.searchsorted(terms, i), return_counts=True) for i in items]
    return Queries(terms, [(places, weights[places] * times) for places, times in counted], n_docs, max(1, n_terms))


def _rescored(docs: DataFrame, found: DataFrame, queries: Queries) -> DataFrame:
    """Exact scores (``item``, ``digest``, ``score``) of the texts in ``found`` (``item``, ``digest``, ``id``)."""

    def score(batches):
        for rows, texts in text_slices(batches, "text", INDEX_SLICE_BYTES):
            words = Words(texts, lower=True, separators=SEPARATORS)
            hashes, cuts = words.word_hashes(), words.first.tolist()
            result = []
            for digest, items, a, b in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), cuts[:-1], cuts[1:]):
                own = np.sort(hashes[a:b])
                times = np.searchsorted(own, queries.terms, side="right") - np.searchsorted(own, queries.terms)
                values = saturation(times, queries.norms(np.int64(b - a)))
                result += [(i, digest, int(queries.items[i][1] @ values[queries.items[i][0]])) for i in items]
            columns = zip(*result) if result else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.int64()))], ["item", "digest", "score"])

    # Of equal texts, one is read.
    wanted = cut_lineage(found.groupBy(F.col("digest").alias("_of")).agg(F.min("id").alias("_id"), F.collect_set("item").alias("items")), "search-wanted")
    texts = docs.join(wanted, (F.col("digest") == F.col("_of")) & F.col("id").eqNullSafe(F.col("_id")))
    scores = texts.select("digest", "items", "text").mapInArrow(score, "item int, digest binary, score long")
    return cut_lineage(scores.distinct(), "search-scores")


def _ranked(found: DataFrame, by: str, k: int) -> DataFrame:
    """The ``k`` rows of each item that are highest in ``by``, equal ones by id."""
    order = Window.partitionBy("item").orderBy(F.desc(by), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _candidates(index: DataFrame, queries: Queries, k: int, marks: np.ndarray | None) -> DataFrame:
    """Documents with their bounds: all that reach their query's mark, or without marks the ``k`` highest of each task."""

    def search(batches):
        kept = None
        for batch in batches:
            for block in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                bounds = queries.bounds(block)
                digests = np.frombuffer(block["digests"], np.uint64).reshape(-1, 2)
                ids = np.array([2**63 - 1 if i is None else i for i in block["ids"]], np.int64)
                # Equal texts score alike, so no more than k of them can be ranked: those with the smallest ids.
                order = np.lexsort((ids, *digests.T))
                same = np.concatenate([np.zeros(min(k, len(ids)), bool), (digests[order][k:] == digests[order][:-k]).all(axis=1)])
                bounds[:, order[same]] = 0
                least = np.ones(len(bounds)) if marks is None else marks
                if kept is not None:
                    least = np.maximum(least, kept)
                items, at = np.nonzero(bounds >= least[:, None])
                if marks is None and len(items):
                    order = np.lexsort((-bounds[items, at], items))
                    items, at = items[order], at[order]
                    nth = np.arange(len(items)) - np.searchsorted(items, items)
                    kept = np.ones(len(bounds)) if kept is None else kept
                    full = nth == k - 1  # k documents reach this bound, so lower ones needn't be given
                    kept[items[full]] = np.maximum(kept[items[full]], bounds[items[full], at[full]])
                    items, at = items[nth < k], at[nth < k]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(items, pa.int32()),
                        pa.array([block["digests"][16 * i : 16 * i + 16] for i in at.tolist()], pa.binary()),
                        pa.array([block["ids"][i] for i in at.tolist()], pa.int64()),
                        pa.array(bounds[items, at], pa.float64()),
                    ],
                    ["item", "digest", "id", "bound"],
                )

    blocks = index.select("ids", "digests", "lengths", "width", "slices")
    return blocks.mapInArrow(search, "item int, digest binary, id long, bound double")


def search(index: DataFrame, docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each row of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``key`` and ``score``. Only documents
    with a score above 0 are given, and equal scores are ranked by ascending key,
    null last. ``index`` is that of the same ``docs``. Repeated rows on either
    side are ranked each on their own; texts without terms find nothing and are never found.
    Queries are searched for in groups of about QUERY_BYTES of text.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), _digest(text).alias("digest"), F.col(text).alias("text"))
    items = cut_lineage(items.select("item_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row")), "search-items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // QUERY_BYTES
    found = [_search_group(index, docs, items.filter(F.pmod(F.xxhash64("row"), F.lit(groups)) == g), k) for g in range(groups)]
    result = found[0]
    for other in found[1:]:
        result = result.union(other)
    return result.withColumnRenamed("id", key)


def _search_group(index: DataFrame, docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = index.sparkSession
    group = items.orderBy("row").toArrow()
    words = Words(group.column("text").combine_chunks(), lower=True, separators=SEPARATORS)
    hashes = np.split(words.word_hashes(), words.first[1:-1]) if len(group) else []
    queries = _queries(hashes, index)

    first = cut_lineage(_ranked(_candidates(index, queries, k, None), "bound", k), "search-first")
    exact = first.drop("rank").join(_rescored(docs, first, queries), ["item", "digest"])
    kth = exact.groupBy("item").agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores"))
    marks = np.ones(len(hashes))
    for row in kth.filter(F.size("scores") >= k).collect():
        marks[row["item"]] = max(1, row["scores"][k - 1])

    reached = cut_lineage(_candidates(index, queries, k, marks), "search-reached")
    scored = reached.join(_rescored(docs, reached, queries), ["item", "digest"]).filter("score > 0")
    names = group.select(["item_id"]).append_column("item", pa.array(range(len(group)), pa.int32()))
    ranked = _ranked(scored, "score", k).join(F.broadcast(spark.createDataFrame(names)), "item")
    return ranked.select("item_id", "rank", "id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return search(build_index(docs), docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
