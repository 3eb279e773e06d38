"""Near-duplicate documents by HyperMinHash registers.

Each document's word shingles fall into 256 buckets by hash. A register keeps
the smallest hash of its bucket in 16 bits: how many zeros it leads with, and
the next ten bits. Groups (bands) of registers find candidates, a Jaccard
estimate from all registers, corrected for chance collisions, drops the
hopeless ones, and the rest are confirmed on the full shingle sets.

Documents with equal shingle sets are one class from the start, and only its
smallest id takes part. In a band's group, every member is compared with one
centre. Where this leaves members in different components, these are compared by
their differences from the centre, so no pairs are listed for a large group of copies.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redd.llm.chunks import text_slices
from redd.llm.components import connected_components, spread
from redd.llm.words import WORD_SLICE_BYTES, Words, distinct, mix, windows
from redd.session import cut_lineage

BUCKETS = 256
MANTISSA_BITS = 10
BAND_ROWS = 6  # 42 bands: two documents with a similarity of 0.8 share none with a probability of 3e-6
BANDS = BUCKETS // BAND_ROWS

# What a block of a group's members holds, in shingles that tell them from the group's centre. Each member counts
# as MEMBER_ITEMS more, so that a block of close copies is bounded too.
BLOCK_ITEMS = 1_000_000
MEMBER_ITEMS = 2_000

# Chance that two unrelated registers agree, for buckets that hold many values: 0.17 in units of the last bit.
_COLLISION = 0.17 / 2**MANTISSA_BITS

# An empty bucket copies the first filled one in an order of its own, which is the same for all documents.
_ORDER = np.random.default_rng(11).random((BUCKETS, BUCKETS)).argsort(axis=1).argsort(axis=1).astype(np.uint16)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles, A-Z in lower case.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    words = Words(texts, lower=True)
    hashes = words.word_hashes()
    first = words.first.tolist()
    del words
    runs = windows(hashes, size)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        sets.append(distinct(runs[a : b - size + 1] if b - a >= size else windows(hashes[a:b], b - a) if b > a else runs[:0]))
    return sets


def registers(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty sorted set of hashes."""
    edges = np.searchsorted(hashes, np.arange(BUCKETS, dtype=np.uint64) << np.uint64(56))
    filled = np.flatnonzero(np.diff(np.append(edges, len(hashes))))
    low = hashes[edges[filled]] << np.uint64(8)
    fraction, exponent = np.frexp(low.astype(np.float64))
    found = np.zeros(BUCKETS, np.uint16)
    found[filled] = ((64 - exponent).clip(0, 63) << MANTISSA_BITS) + ((fraction * 2 - 1).clip(0) * 2**MANTISSA_BITS).astype(int)
    if len(filled) < BUCKETS:
        empty = np.setdiff1d(np.arange(BUCKETS), filled, assume_unique=True)
        found[empty] = found[filled[_ORDER[np.ix_(empty, filled)].argmin(axis=1)]]
    return found


def estimated_jaccard(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of sets by their registers (last axis), without the share of chance collisions."""
    return ((a == b).mean(axis=-1) - _COLLISION) / (1 - _COLLISION)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """Size, digest, registers and band hashes of every document's shingle set."""

    def sign(batches):
        for rows, texts in text_slices(batches, "text", WORD_SLICE_BYTES):
            sets = shingle_sets(texts, size)
            found = np.array([registers(s) if len(s) else np.zeros(BUCKETS, np.uint16) for s in sets])
            bands = found[:, : BANDS * BAND_ROWS].astype(np.uint64).reshape(len(sets), BANDS, BAND_ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
            for i in range(BAND_ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([r.tobytes() for r in found], pa.binary()),
                    pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "class", "registers", "bands"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, n_shingles long, class binary, registers binary, bands array<long>")


def _attach(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` (a, b) with the columns of both ends, named a_ and b_."""
    for end in "ab":
        side = table.select(F.col("id").alias(f"{end}_id"), *(F.col(c).alias(f"{end}_{c}") for c in columns))
        pairs = pairs.join(side, F.col(end) == F.col(f"{end}_id")).drop(f"{end}_id")
    return pairs


def _confirmed(pairs: DataFrame, signed: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least ``percent`` of their union in common."""

    def likely(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, BUCKETS) for i in (2, 3))
            sizes = np.minimum(*(batch.column(i).to_numpy() for i in (4, 5)))
            # Six standard deviations of the estimate at the bound; a small set makes it coarser.
            slack = 6 * np.sqrt(percent / 100 * (1 - percent / 100) / np.minimum(sizes, BUCKETS))
            keep = estimated_jaccard(a, b) + slack >= percent / 100
            yield batch.select([0, 1]).filter(pa.array(keep))

    def confirm(batches):
        last = None, None
        for rows in batches:
            for start in range(0, len(rows), 64):
                part = rows.slice(start, 64)
                ids = part.column(0).to_pylist()
                fresh = [i for i, a in enumerate(ids) if a != (ids[i - 1] if i else last[0])]
                centres = dict(zip(fresh, shingle_sets(part.column(2).take(pa.array(fresh, pa.int64())), size)))
                keep = []
                for i, other in enumerate(shingle_sets(part.column(3), size)):
                    last = (ids[i], centres[i]) if i in centres else last
                    common = len(np.intersect1d(last[1], other, assume_unique=True))
                    keep.append(100 * common >= percent * (len(last[1]) + len(other) - common))
                yield part.select([0, 1]).filter(pa.array(keep))

    kind = pairs.schema["a"].dataType.simpleString()
    sized = _attach(pairs, signed, "registers", "n_shingles").select("a", "b", "a_registers", "b_registers", "a_n_shingles", "b_n_shingles")
    # A set much smaller than the other can't have enough in common.
    sized = sized.filter(F.least("a_n_shingles", "b_n_shingles") * 100 >= F.greatest("a_n_shingles", "b_n_shingles") * percent)
    hopeful = cut_lineage(sized.mapInArrow(likely, f"a {kind}, b {kind}"), "near-pairs")
    texts = _attach(hopeful, docs, "text").select("a", "b", "a_text", "b_text")
    return cut_lineage(texts.mapInArrow(confirm, f"a {kind}, b {kind}"), "near-links")


def _missed_links(tested: DataFrame, found: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between members of a centre's group that ``found`` has in different components.

    ``tested``: (a, b), centres and members. One of two such members isn't in
    the centre's component. Each member is reduced to what tells its set from the
    centre's, which is little in a group of copies and still gives exact
    similarities. These differences are compared in blocks, so that a group of
    any size is spread over tasks, and only links leave them: one for each member and component.
    """
    labelled = tested
    for end in "ab":
        label = found.select(F.col("node").alias("_node"), F.col("component").alias("_label"))
        labelled = labelled.join(label, F.col(end) == F.col("_node"), "left")
        labelled = labelled.withColumn(f"{end}_label", F.coalesce("_label", end)).drop("_node", "_label")
    labelled = cut_lineage(labelled.withColumn("outside", F.col("a_label") != F.col("b_label")), "near-labelled")
    open_groups = labelled.filter("outside").select(F.col("a").alias("of")).distinct()
    members = labelled.join(spread(open_groups), F.col("a") == F.col("of"), "left_semi")

    def differ(batches):
        for rows in batches:
            for start in range(0, len(rows), 64):
                part = rows.slice(start, 64)
                codes = part.column(4).dictionary_encode()
                centres = shingle_sets(codes.dictionary, size)
                centres = [centres[i] for i in codes.indices.to_pylist()]
                own = shingle_sets(part.column(5), size)
                sizes = [pa.array([len(s) for s in sets], pa.int64()) for sets in (centres, own)]
                items = [np.setxor1d(c, s, assume_unique=True).view(np.int64) for c, s in zip(centres, own)]
                columns = [*part.columns[:4], *sizes, pa.array(items, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "label", "outside", "a_size", "b_size", "items"])

    kind = tested.schema["a"].dataType.simpleString()
    columns = f"a {kind}, b {kind}, label {kind}, outside boolean, a_size long, b_size long, items array<long>"
    texts = _attach(members.select("a", "b", "b_label", "outside"), docs, "text")
    texts = texts.select("a", "b", "b_label", "outside", "a_text", "b_text")
    reduced = cut_lineage(texts.mapInArrow(differ, columns), "near-differences")

    blocks = reduced.groupBy(F.col("a").alias("of")).agg((1 + F.floor(F.sum(F.size("items") + MEMBER_ITEMS) / BLOCK_ITEMS)).cast("int").alias("n"))
    dealt = reduced.join(spread(blocks), F.col("a") == F.col("of")).withColumn("at", F.pmod(F.xxhash64("b"), "n").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    rows = reduced.columns
    left = dealt.filter("outside").select(*rows, F.col("at").alias("i"), others.alias("j"), F.lit(True).alias("left"))
    right = dealt.select(*rows, others.alias("i"), F.col("at").alias("j"), F.lit(False).alias("left"))

    def compare(table: pa.Table) -> pa.Table:
        is_left = table.column("left").to_numpy()
        ids, labels, sizes = (table.column(c).to_numpy() for c in ("b", "label", "b_size"))
        lists = table.column("items").combine_chunks()
        ends = lists.offsets.to_numpy()
        items, centre = lists.values.to_numpy(), table.column("a_size")[0].as_py()
        gone = (np.diff(ends) + centre - sizes) // 2  # of the centre's shingles
        owners = np.repeat(np.arange(len(ids)), np.diff(ends))
        keep = ~is_left[owners]
        order = np.argsort(items[keep], kind="stable")
        values, owners = items[keep][order], owners[keep][order]
        found = []
        for i in np.flatnonzero(is_left):
            own = items[ends[i] : ends[i + 1]]
            low, high = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
            hits = np.repeat(high - np.cumsum(high - low), high - low) + np.arange((high - low).sum())
            common = centre - gone[i] - gone + np.bincount(owners[hits], minlength=len(ids))
            linked = ~is_left & (labels != labels[i]) & (100 * common >= percent * (sizes[i] + sizes - common))
            at = np.flatnonzero(linked)
            found += [(ids[i], ids[k]) for k in at[np.unique(labels[at], return_index=True)[1]]]
        a, b = np.array(found, ids.dtype).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    # The rows are already partitioned by "a", which would do for the groups but keep all blocks of a centre in one task.
    paired = left.union(right).repartition("a", "i", "j")
    return cut_lineage(paired.groupBy("a", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}"), "near-missed")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Component of near-duplicates of every document.

    Returns ``key``, ``n_shingles``, ``component_id`` (the smallest key that
    links reach, itself included) and ``kept`` (whether it is the key itself).
    Two documents are linked if their sets of distinct ``shingle``-word runs
    have at least ``percent`` of their union in common. Documents without words
    (null, empty or white space) are linked with nothing. Keys should be unique.
    """
    docs = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    signed = cut_lineage(_signatures(docs, shingle), "near-signatures")
    some = signed.filter("n_shingles > 0")
    classes = cut_lineage(some.groupBy("class").agg(F.min("id").alias("id")), "near-classes")
    single = some.join(classes.select("id"), "id", "left_semi")
    banded = cut_lineage(single.select("id", F.explode("bands").alias("band")), "near-bands")
    groups = banded.groupBy(F.col("band").alias("of")).agg(F.count("*").alias("n")).filter("n > 1")
    members = cut_lineage(banded.join(spread(groups), F.col("band") == F.col("of")).select("band", "id", "n"), "near-members")
    # The text that others were copied from shares more bands with more of them than any copy does.
    shared = members.groupBy(F.col("id").alias("member")).agg(F.sum("n").alias("shared"))
    ranked = members.join(shared, F.col("id") == F.col("member"))
    centres = ranked.groupBy(F.col("band").alias("of")).agg(F.max(F.struct("shared", "id"))["id"].alias("centre"))
    members = cut_lineage(members.join(spread(centres), F.col("band") == F.col("of")).select("band", "id", "centre"), "near-centred")

    tested = cut_lineage(members.select(F.col("centre").alias("a"), F.col("id").alias("b")).filter("a != b").distinct(), "near-tested")
    links = _confirmed(tested, single, docs, shingle, percent)
    found = connected_components(links)
    missed = _missed_links(tested, found, docs, shingle, percent)
    found = connected_components(found.select("node", "component").union(missed))

    components = classes.join(found, F.col("id") == F.col("node"), "left")
    components = components.select(F.col("class").alias("of"), F.coalesce("component", "id").alias("component"))
    placed = signed.select("id", "n_shingles", "class").join(components, F.col("class") == F.col("of"), "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return placed.select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 80 % of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=2)
