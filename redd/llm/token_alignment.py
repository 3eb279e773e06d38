"""Which tokens of two tokenizers stand for the same text.

Each distinct text is tokenised and aligned once: the documents are shuffled by
their full text, and everything a text adds to the corpus counts as often as it
occurs. Tokens are linked where they end at the same byte. Both tokenizers treat
the words of a text one by one, so within a worker each distinct word is aligned once, too.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redd.llm.chunks import Boundaries, ChunkTable, split_chunks, text_slices, tokenizer_file
from redd.session import cut_lineage

MARK = "▁"

# A space begins a word of both tokenizers, unless it follows another space or the start, or white space or the end follows it.
_WHITE = r"\s\x0b\x1c-\x1f\x{85}\p{Z}"
_WORDS = Boundaries(odd=rf"^ | [{_WHITE}]| $", inner=r"(?:(?<= )|^) | (?=\s|$)")

# Pairs of token ids up to which their counts are sent to every executor; a pair takes about 50 bytes there.
BROADCAST_PAIRS = 1_000_000


# Text that is aligned at once.
ALIGN_SLICE_BYTES = 2 << 20


class Aligned(NamedTuple):
    """One word in both vocabularies.

    ``groups``: the ids up to each common end, ``pairs``: the two ids that end
    there as one 64-bit number, ``exact``: whether both give the word back.
    """

    groups: str
    n_a: int
    n_b: int
    pairs: bytes
    exact: bool


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for themselves, the others from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """A byte-level tokenizer file (A) beside a SentencePiece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        alphabet = _byte_alphabet()
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        # The strings of special tokens are never ids here.
        self.bytes_a = pa.array([bytes(alphabet.get(c, 0) for c in t) for t in tokens], pa.binary())
        self.b = SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.bytes_b = pa.array(
            [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)], pa.binary()
        )
        self.decimal = pa.array([str(i) for i in range(max(len(tokens), len(pieces)))])
        self.table = ChunkTable(self.align, limit=200_000)

    def align(self, words: list[str]) -> list[Aligned]:
        """Align words, each with a space before it, all at once."""
        spaced = [" " + w for w in words]
        lists = [e.ids for e in self.a.encode_batch(spaced, add_special_tokens=False)], self.b.encode(words, num_threads=1)
        counts = [np.fromiter(map(len, ids), np.int64, len(words)) for ids in lists]
        ids = [np.fromiter(chain.from_iterable(i), np.int64, n.sum()) for i, n in zip(lists, counts)]
        exact, expected = np.ones(len(words), bool), pa.array(spaced).cast(pa.binary())
        for i, n, known in zip(ids, counts, (self.bytes_a, self.bytes_b)):
            joined = pc.binary_join(pa.ListArray.from_arrays(_offsets(n), known.take(pa.array(i))), b"")
            exact &= pc.equal(joined, expected).to_numpy(zero_copy_only=False)
        ids = [i[np.repeat(exact, n)] for i, n in zip(ids, counts)]
        n_a, n_b = (np.where(exact, n, 0) for n in counts)

        # The words follow one another in both vocabularies, so all ends lie on one line of bytes.
        a, b = ids
        ends_a, ends_b = (np.cumsum(pc.binary_length(k.take(pa.array(i))).to_numpy()) for i, k in zip(ids, (self.bytes_a, self.bytes_b)))
        other = np.searchsorted(ends_b, ends_a)
        last_a = np.flatnonzero(ends_b[other] == ends_a)
        last_b = other[last_a]
        pairs = a[last_a] << 32 | b[last_b]

        # Ids in the order of the groups, those of A first, each followed by its sign.
        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        place_a = np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]
        place_b = np.arange(len(b)) + (last_a + 1)[group_b]
        order, sign = np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
        order[place_a], order[place_b] = a, b
        sign[place_a[last_a]], sign[place_b[last_b]] = 1, 2
        signed = pc.binary_join_element_wise(self.decimal.take(pa.array(order)), pa.array([",", "|", ";"]).take(pa.array(sign)), "")
        groups = pc.binary_join(pa.ListArray.from_arrays(_offsets(n_a + n_b), signed), "").to_pylist()
        cuts = 8 * np.searchsorted(last_a, np.concatenate([[0], np.cumsum(n_a)]))
        data = pairs.tobytes()
        parts = [data[x:y] for x, y in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        return list(map(Aligned, groups, n_a.tolist(), n_b.tolist(), parts, exact.tolist()))


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())


@lru_cache(maxsize=2)
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


ALIGNED = "n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>"


def _align_texts(texts: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``digest`` and ``copies`` of each text, its measures, and its linked id pairs with how often each occurs."""

    def align(batches):
        aligner = _aligner(path_a, path_b)
        for rows, part in text_slices(batches, "text", ALIGN_SLICE_BYTES):
            cut = split_chunks(part, _WORDS)
            words = aligner.table.values(cut.distinct)
            n_a, n_b, n_pairs, odd = (np.array(x, np.int64) for x in zip(*((w.n_a, w.n_b, len(w.pairs) // 8, not w.exact) for w in words)))
            lengths = np.diff(cut.offsets)
            whole = (cut.summed(odd) == 0) & (pc.binary_length(part).to_numpy(zero_copy_only=False) > 0)

            # Pairs of every text: those of its words, counted by text and pair.
            owners = np.repeat(np.arange(len(part)), lengths)
            keep = whole[owners]
            codes, owners = cut.codes[keep], owners[keep]
            begins = np.cumsum(n_pairs) - n_pairs
            every = np.frombuffer(b"".join(w.pairs for w in words), np.int64)
            sizes = n_pairs[codes]
            at = np.repeat(begins[codes] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            kinds, code = np.unique(every, return_inverse=True)
            counted, times = np.unique(np.repeat(owners, sizes) * max(1, len(kinds)) + code[at], return_counts=True)
            ends = np.searchsorted(counted, np.arange(len(part) + 1) * max(1, len(kinds)))
            pairs = kinds[counted % len(kinds)] if len(kinds) else counted

            groups = cut.joined([w.groups for w in words], pa.string(), "").to_pylist()
            digests = [hashlib.sha256(g[:-1].encode()).hexdigest() if w else "" for g, w in zip(groups, whole)]
            offsets = pa.array(ends, pa.int32())
            columns = [np.where(whole, cut.summed(n), 0) for n in (n_a, n_b, n_pairs)]
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int64())) for v in (pairs, times)]
            yield pa.RecordBatch.from_arrays(
                [*rows.select(["digest", "copies"]).columns, *map(pa.array, columns), pa.array(digests, pa.string()), *lists],
                ["digest", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"],
            )

    return texts.select("digest", "copies", "text").mapInArrow(align, f"digest binary, copies long, {ALIGNED}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus, and whether no other A id is linked more often with the B id."""
    each = aligned.select("copies", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = each.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum(F.col("link.times") * F.col("copies")).alias("count"))
    counts = cut_lineage(counts, "pair-counts")
    id_b = F.col("pair").bitwiseAND(2**32 - 1)
    highest = counts.groupBy(id_b.alias("id_b")).agg(F.max("count").alias("highest"))
    best = counts.join(highest, id_b == F.col("id_b"))
    return cut_lineage(best.select("pair", "count", (F.col("count") == F.col("highest")).alias("is_best")), "pair-best")


def align_tokens(docs: DataFrame, path_a: str, path_b: str, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Alignment measures of every document, and the counts of linked id pairs (``id_a``, ``id_b``, ``count``, ``is_best``).

    The measures are ``docs`` with ``n_a`` and ``n_b`` (tokens), ``n_groups``
    (stretches between common ends), ``n_links``, ``n_best`` (links that are the
    most frequent ones of their B id), ``count_sum`` (corpus-wide counts, summed over
    the links) and ``groups_sha256``; columns of these names are replaced. Texts
    that are null or empty, or that a vocabulary can't give back byte for byte,
    have no tokens. Repeated rows are documents of their own.
    """
    docs = docs.drop("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    digest = F.unhex(F.md5(F.coalesce(text, F.lit(""))))
    copies = docs.select(F.coalesce(text, F.lit("")).alias("text")).groupBy("text").agg(F.count("*").alias("copies"))
    texts = copies.withColumn("digest", F.unhex(F.md5("text")))
    aligned = cut_lineage(_align_texts(texts, path_a, path_b), "aligned-texts")
    counts = pair_counts(aligned)

    links = aligned.select("digest", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("digest", F.col("link.pairs").alias("of"), F.col("link.times").alias("times"))
    small = counts.count() <= BROADCAST_PAIRS
    scored = links.join(F.broadcast(counts) if small else counts, F.col("of") == F.col("pair"))
    sums = scored.groupBy("digest").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    measured = aligned.drop("pairs", "times", "copies").join(sums, "digest", "left").withColumnRenamed("digest", "_of")
    measured = cut_lineage(measured, "alignment-measures")
    found = docs.withColumn("_digest", digest).join(measured, F.col("_digest") == F.col("_of"))
    zero = F.lit(0).cast("long")
    measures = found.select(
        *docs.columns,
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"),
        "groups_sha256",
    )
    ids = counts.select(F.shiftright("pair", 32).cast("int").alias("id_a"), F.col("pair").bitwiseAND(2**32 - 1).cast("int").alias("id_b"), "count", "is_best")
    return measures, ids


def document_alignments(spark: SparkSession, data_dir: str, path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a SentencePiece model match in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    measures, _ = align_tokens(docs, path_a or tokenizer_file("byte_bpe_50k.json"), path_b or tokenizer_file("piece_bpe_32k.model"))
    return measures.drop("text")
