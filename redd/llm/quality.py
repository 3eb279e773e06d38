"""Quality rules for documents: fixed limits, then boosted trees over text statistics.

The trees are fitted on a bounded sample of labelled documents and flattened
into node arrays, so that a batch is scored with a few array operations.
Chosen statistics are constrained: more symbols or more repetition never raises a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redd.llm.chunks import array_slices, text_slices
from redd.llm.words import WHITE, WORD_SLICE_BYTES, Words, distinct, mix, windows

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The statistics that the trees see, and how the score may follow each: -1 never rises with it, 0 free.
FEATURES = {
    "log_words": 0,
    "chars_per_word": 0,
    "symbols_per_char": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "distinct_word_share": 0,
    "upper_share": 0,
    "digit_share": 0,
    "stops_per_word": 0,
}


def _members(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


# Classes of bytes that are counted: characters of words (by their first byte), symbols, capitals, digits and stops.
_CLASSES = np.stack(
    [
        ~WHITE & (np.arange(256) & 0xC0 != 0x80),
        _members("#*$%&|<>"),
        _members("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        _members("0123456789"),
        _members(".!?"),
    ],
    axis=1,
).astype(np.int64)


def _keyed(owners: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that also differ between owners."""
    return mix(hashes + owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _distinct(owners: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many different hashes each of ``n`` owners, in ascending order, has."""
    if n == 1:
        return np.array([len(distinct(hashes))])
    _, first = np.unique(_keyed(owners, hashes), return_index=True)
    return np.bincount(owners[first], minlength=n)


def _repeated_words(owners: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many words of each owner lie in a run of REPEAT_WINDOW words that the owner has twice or more."""
    runs = windows(hashes, REPEAT_WINDOW)
    if not len(runs):
        return np.zeros(n, np.int64)
    within = owners[: len(runs)] == owners[REPEAT_WINDOW - 1 :]
    keys = _keyed(owners[: len(runs)], runs)
    del runs
    ordered = np.sort(keys[within])
    often = ordered[1:][ordered[1:] == ordered[:-1]]
    del ordered
    if not len(often):
        return np.zeros(n, np.int64)
    place = np.minimum(np.searchsorted(often, keys), len(often) - 1)
    within &= often[place] == keys
    del place, keys
    covered = np.zeros(len(hashes), bool)
    for i in range(REPEAT_WINDOW):
        covered[i : i + len(within)] |= within
    return np.bincount(owners[covered], minlength=n)


def text_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """COUNTS (whole numbers) and FEATURES of texts without nulls, one row each.

    Characters are code points, but hash collisions of 64 bits are taken as
    equal texts. Lines are split at line feeds, and those without a word are not counted.
    """
    n = len(texts)
    words = Words(texts)
    count = np.diff(words.first)
    chars, symbols, upper, digits, stops = (words.byte_counts() @ _CLASSES).T

    starts, ends = words.lines()
    filled = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends = starts[filled], ends[filled]
    line_owners = np.searchsorted(words.texts, starts, side="right") - 1
    lines = np.bincount(line_owners, minlength=n)
    dup_lines = lines - _distinct(line_owners, words.hashes(starts, ends), n)

    owners, hashes = words.owners(), words.word_hashes()
    del words, starts, ends, line_owners
    repeats = _repeated_words(owners, hashes, n)

    counts = np.stack([count, chars, symbols, dup_lines, repeats], axis=1).astype(np.int64)
    size, letters = np.maximum(count, 1), np.maximum(chars, 1)
    features = np.stack(
        [
            np.log1p(count),
            chars / size,
            symbols / letters,
            dup_lines / np.maximum(lines, 1),
            repeats / size,
            _distinct(owners, hashes, n) / size,
            upper / letters,
            digits / letters,
            stops / size,
        ],
        axis=1,
    )
    return counts, features


@dataclass(frozen=True)
class Trees:
    """Boosted trees of equal depth as arrays. Node i of a tree has the children 2i + 1 and 2i + 2.

    ``feature``, ``threshold``: (trees, inner nodes); a row goes right where its
    value exceeds the threshold. ``leaf``: (trees, leaves). ``base``: the score before any tree.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(features), len(tree)), np.int64)
        rows = np.arange(len(features))[:, None]
        for _ in range(self.leaf.shape[1].bit_length() - 1):
            node = 2 * node + 1 + (features[rows, self.feature[tree, node]] > self.threshold[tree, node])
        score = self.base + self.leaf[tree, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-score))


def fit_trees(
    features: np.ndarray, labels: np.ndarray, signs: np.ndarray, trees: int = 80, depth: int = 3, rate: float = 0.15, bins: int = 32
) -> Trees:
    """Fit boosted trees for 0/1 labels by second-order boosting on binned features.

    ``signs``: -1 or 1 where the score must not rise or fall with a feature. A
    split that breaks this isn't taken, and its halfway value bounds all leaves below.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in features.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, features.T)], axis=1)
    inner, strength = 2**depth - 1, 1.0
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(labels), base)
    feature, threshold, leaf = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))

    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, curve = labels - p, p * (1 - p)
        node = np.zeros(len(labels), int)
        bounds = {0: (-np.inf, np.inf)}
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            low, high = bounds[at]
            best, split = 1e-6, None
            for f, sign in enumerate(signs):
                g = np.cumsum(np.bincount(binned[rows, f], gradient[rows], len(cuts[f]) + 1))
                h = np.cumsum(np.bincount(binned[rows, f], curve[rows], len(cuts[f]) + 1))
                left, right = g[:-1] / (h[:-1] + strength), (g[-1] - g[:-1]) / (h[-1] - h[:-1] + strength)
                gain = g[:-1] * left + (g[-1] - g[:-1]) * right - g[-1] ** 2 / (h[-1] + strength)
                gain[(h[:-1] < 1) | (h[-1] - h[:-1] < 1) | ((right - left) * sign < 0)] = 0
                if len(gain) and gain.max() > best:
                    k = int(gain.argmax())
                    best, split = gain[k], (f, k, sign, *np.clip([left[k], right[k]], low, high))
            bounds[2 * at + 1] = bounds[2 * at + 2] = low, high
            if split:
                f, k, sign, left, right = split
                feature[tree, at], threshold[tree, at] = f, cuts[f][k]
                if sign:
                    below, above = (low, (left + right) / 2), ((left + right) / 2, high)
                    bounds[2 * at + 1], bounds[2 * at + 2] = (below, above) if sign > 0 else (above, below)
                node[rows] = 2 * at + 1 + (binned[rows, f] > k)
            else:
                node[rows] = 2 * at + 1
        node -= inner
        sums = np.bincount(node, gradient, inner + 1) / (np.bincount(node, curve, inner + 1) + strength)
        leaf[tree] = rate * np.clip(sums, *np.array([bounds[inner + i] for i in range(inner + 1)]).T)
        score += leaf[tree, node]
    return Trees(feature, threshold, leaf, base)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees | None:
    """Fit the trees on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels``: ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are left
    out, and of several labels of a document the lowest counts). Returns None where there are no labels, or only one kind of them.
    """
    chosen = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def measure(batches):
        for rows, texts in text_slices(batches, "text", WORD_SLICE_BYTES):
            found = text_statistics(texts)[1]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(list(found))], ["doc_id", "quality", "features"])

    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("quality").cast("double"), "text")
    measured = joined.mapInArrow(measure, "doc_id long, quality double, features array<double>")
    # A repeated id counts once, with its least features, so that the model's rows are bounded by the labels.
    rows = measured.groupBy("doc_id").agg(F.min(F.struct("features", "quality")).alias("least")).select("least.*").toArrow()
    found = rows.column("quality").to_numpy()
    if len(np.unique(found)) < 2:
        return None
    features = np.array(rows.column("features").to_pylist())
    order = np.lexsort([*features.T, found])  # the same model however the rows arrive
    return fit_trees(features[order], found[order], np.array(list(FEATURES.values())))


def judge_quality(docs: DataFrame, model: Trees | None, keep: list[str], min_probability: float = 0.3, text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document, its COUNTS, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than MIN_WORDS words, or more than
    MAX_REPEAT_PERCENT of them in repeated runs. Of the others, those are kept
    that the model finds good with at least ``min_probability``, or all without
    a model. The low default removes clear junk and spares doubtful documents.
    A null text counts as empty. Columns of the new names are replaced.
    """
    added = [*COUNTS, "base_failed", "kept"]

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for texts in array_slices(pc.fill_null(batch, ""), WORD_SLICE_BYTES):
                counts, features = text_statistics(texts)
                failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
                good = ~failed if model is None else ~failed & (model.probability(features) >= min_probability)
                parts.append(pa.StructArray.from_arrays([*map(pa.array, counts.T), pa.array(failed), pa.array(good)], added))
            yield pa.concat_arrays(parts)

    # Only the text leaves the JVM, and only the verdict comes back. Marked as not repeatable, it is worked out once.
    judged = docs.withColumn("_verdict", judge.asNondeterministic()(text))
    return judged.select(*(c for c in keep if c not in added), *(F.col(f"_verdict.{c}").alias(c) for c in added))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by a model fitted on the labels beside them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judge_quality(docs, fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")), ["doc_id"])
