"""Pack items into as few fixed-size sequences as possible.

How many items there are of each size is all that the search needs, and that
table has one row a size whatever the corpus holds. The search runs on it:

1. Dominance reduction. A large item and one partner are fixed together where
   no other filling of that sequence can be better: the partner fills it
   exactly, or nothing else would fit beside it, or whatever would fit could
   take the partner's place. Each such pair leaves a smaller instance.
2. Best fit, from the largest size down, packs the rest.

The result is a short list of patterns, each repeated many times. Items then
find their sequence and offset from their rank among items of their size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redd.llm.chunks import extended, text_slices, tokenizer_file
from redd.session import cut_lineage

Pattern = tuple[int, dict[int, int]]  # repeats, and how many items of each size one sequence takes


class Sizes:
    """Counts of the items left, by size."""

    def __init__(self, counts: dict[int, int]):
        self.counts = Counter({s: n for s, n in counts.items() if n})
        self.order = sorted(self.counts)

    def take(self, size: int, n: int) -> None:
        self.counts[size] -= n
        if not self.counts[size]:
            del self.counts[size]
            self.order.pop(bisect_left(self.order, size))

    def largest(self, room: int) -> int:
        """The largest size up to ``room``, or 0."""
        at = bisect_left(self.order, room + 1)
        return self.order[at - 1] if at else 0

    def smallest(self, n: int) -> list[int]:
        found: list[int] = []
        for size in self.order:
            found += [size] * min(n - len(found), self.counts[size])
            if len(found) == n:
                break
        return found


def _best_pair(left: Sizes, room: int) -> int:
    """The largest sum up to ``room`` of two items."""
    best, low, high = 0, 0, len(left.order) - 1
    while low <= high:
        a, b = left.order[low], left.order[high]
        if a + b > room or (low == high and left.counts[a] < 2):
            high -= 1
        else:
            best = max(best, a + b)
            low += 1
    return best


def reduce_dominated(left: Sizes, capacity: int) -> list[Pattern]:
    """Fix items whose sequence provably can't be filled better, and take them out of ``left``."""
    fixed: list[Pattern] = []
    changed = True
    while changed:
        changed = False
        for size in reversed(left.order.copy()):
            while left.counts[size]:
                room = capacity - size
                left.take(size, 1)
                partner, low = left.largest(room), left.smallest(3)
                if not partner:
                    repeats, pattern = left.counts[size] + 1, {size: 1}
                elif (
                    partner == room
                    or len(low) < 2
                    or low[0] + low[1] > room
                    or ((len(low) < 3 or sum(low) > room) and _best_pair(left, room) <= partner)
                ):
                    same = partner == size
                    repeats = (left.counts[size] + 1) // 2 if same else min(left.counts[size] + 1, left.counts[partner])
                    pattern = {size: 2} if same else {size: 1, partner: 1}
                else:
                    left.counts[size] += 1
                    if left.counts[size] == 1:
                        insort(left.order, size)
                    break
                # One item of this size is out already.
                if repeats * pattern[size] > 1:
                    left.take(size, repeats * pattern[size] - 1)
                if len(pattern) == 2:
                    left.take(partner, repeats)
                fixed.append((repeats, pattern))
                changed = True
    return fixed


def best_fit(left: Sizes, capacity: int) -> list[Pattern]:
    """Place the items by size, largest first, into the fullest sequence that has room for them."""
    groups: dict[int, list[Pattern]] = defaultdict(list)  # by room left
    rooms: list[int] = []

    def put(room: int, repeats: int, pattern: dict[int, int]) -> None:
        if room not in groups:
            insort(rooms, room)
        groups[room].append((repeats, pattern))

    for size in reversed(left.order):
        n = left.counts[size]
        while n:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                repeats, pattern = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            else:
                room, repeats, pattern = capacity, n, {}
            each = min(room // size, n)
            full = min(repeats, n // each)
            n -= full * each
            put(room - each * size, full, pattern | {size: each})
            if pattern and full < repeats:
                put(room, repeats - full, pattern)
    return [p for found in groups.values() for p in found]


def packing_plan(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that hold exactly the counted items. At most a few for each size, however many items there are."""
    left = Sizes(counts)
    return reduce_dominated(left, capacity) + best_fit(left, capacity)


def _slots(plan: list[Pattern]) -> np.ndarray:
    """Rows (size, first rank, first sequence, items a sequence, first offset), by size and rank."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for repeats, pattern in plan:
        offset = 0
        for size, each in pattern.items():
            rows.append((size, used[size], sequence, each, offset))
            used[size] += repeats * each
            offset += size * each
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(items: DataFrame, size: str, capacity: int) -> DataFrame:
    """``items`` with the columns ``sequence_id`` and ``offset``, which are replaced if they exist.

    ``size`` is an integer column with values from 1 to ``capacity``; other
    values raise an error. Every item gets a place, and the items of a sequence
    follow each other without gaps from offset 0. Ties are ranked as the rows
    come. ``items`` is computed once and stored under the checkpoint folder.
    """
    items = items.drop("sequence_id", "offset")

    def rank(batches):
        """Number the items of each size within the task."""
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            sizes = batch.column(batch.schema.get_field_index(size)).to_numpy(zero_copy_only=False)
            if len(sizes) and not (sizes.min() >= 1 and sizes.max() <= capacity):
                raise ValueError(f"sizes must lie between 1 and {capacity}")
            sizes = sizes.astype(np.int64)
            order = np.argsort(sizes, kind="stable")
            counts = np.bincount(sizes, minlength=capacity + 1)
            ranks = np.empty(len(sizes), np.int64)
            ranks[order] = np.arange(len(sizes)) - (np.cumsum(counts) - counts - seen)[sizes[order]]
            seen += counts
            task = np.full(len(sizes), TaskContext.get().partitionId(), np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(task), pa.array(ranks)], [*batch.schema.names, "_task", "_rank"]
            )

    ranked = cut_lineage(items.mapInArrow(rank, extended(items.schema, "_task int, _rank long")), "pack-items")
    counts = cut_lineage(ranked.groupBy(F.col(size).alias("_size"), "_task").agg(F.count("*").alias("_n")), "pack-counts")
    totals = {r["_size"]: r["n"] for r in counts.groupBy("_size").agg(F.sum("_n").alias("n")).collect()}
    slots = _slots(packing_plan(totals, capacity))

    earlier = Window.partitionBy("_size").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_size", F.col("_task").alias("_of"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    placed = ranked.join(starts, (F.col(size) == F.col("_size")) & (F.col("_task") == F.col("_of")))
    placed = placed.select(*items.columns, (F.col("_start") + F.col("_rank")).alias("_rank"))

    def place(batches):
        first = slots[:, 0] << 44 | slots[:, 1]
        for batch in batches:
            names = batch.schema.names
            sizes = batch.column(names.index(size)).to_numpy(zero_copy_only=False).astype(np.int64)
            ranks = batch.column(len(names) - 1).to_numpy(zero_copy_only=False)
            _, start, sequence, each, offset = slots[np.searchsorted(first, sizes << 44 | ranks, side="right") - 1].T
            turn, k = np.divmod(ranks - start, np.maximum(each, 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + turn), pa.array(offset + k * sizes)],
                [*names[:-1], "sequence_id", "offset"],
            )

    return placed.mapInArrow(place, extended(items.schema, "sequence_id long, offset long"))


# Marks that often close a word, apart from those in names of special tokens.
MARKS = ".,;:!?#$%&*"


def _ends_in_letter(last: str) -> bool:
    """Whether a letter or digit stays one when it is normalised: some fall apart into a letter and a mark."""
    return last.isalnum() and (last.isascii() or normalize("NFC", last.lower())[-1].isalnum())


class WordTable:
    """Encodings of the words that a Python worker has met, as Arrow columns.

    ``encode`` takes a list of words and returns the bytes of each. When the
    table holds more than ``limit`` words, only those of the latest call stay.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self.words, self.found = pa.array([], pa.string()), pa.array([], pa.binary())

    def values(self, words: pa.Array) -> pa.Array:
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        at = pc.index_in(distinct, value_set=self.words)
        if at.null_count:
            new = distinct.filter(at.is_null())
            self.words = pa.concat_arrays([self.words, new])
            self.found = pa.concat_arrays([self.found, pa.array(self.encode(new.to_pylist()), pa.binary())])
            at = pc.index_in(distinct, value_set=self.words)
        values = self.found.take(at)
        if len(self.words) > self.limit:
            self.words, self.found = distinct, values
        return values.take(coded.indices)


class Encoder:
    """Token ids of texts, as little-endian unsigned 32-bit numbers, for a tokenizer that drops white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        texts = (" \n ", "Word", "word", "word" + MARKS, MARKS, "word\nword")
        white, first, other, joined, mark, lines = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in texts)
        if white or lines != other + other:
            raise ValueError("this tokenizer keeps white space")
        if joined != other + mark:
            raise ValueError("this tokenizer joins closing marks to words")
        self.table, self.closing = WordTable(self.encode), WordTable(self.encode)
        self.lowers = first == other
        suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def texts(self, texts: pa.Array) -> pa.Array:
        """Ids of each text, whose words are looked up once each."""
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        chunks = lists.flatten().dictionary_encode()
        offsets = pc.subtract(lists.offsets, lists.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, self.ids(chunks.dictionary).take(chunks.indices)), b"")

    def ids(self, chunks: pa.Array) -> pa.Array:
        """Ids of the chunks. The tokenizer parts closing marks from words, so a word is encoded once with or without them."""
        words = pc.utf8_rtrim(chunks, MARKS)
        ends = pc.utf8_slice_codeunits(words, -1).dictionary_encode()
        letter = pa.array([bool(c) and _ends_in_letter(c) for c in ends.dictionary.to_pylist()], pa.bool_()).take(ends.indices)
        closed = pc.and_(letter, pc.not_equal(words, chunks))
        words = pc.if_else(closed, words, chunks)
        if self.lowers:
            words = pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words)
        marks = pc.replace_substring_regex(chunks.filter(closed), f"(?s)^.*?([{MARKS}]+)$", r"\1")
        ids = self.table.values(words)
        return pc.replace_with_mask(ids, closed, pc.binary_join_element_wise(ids.filter(closed), self.closing.values(marks), b""))

    def encode(self, chunks: list[str]) -> list[bytes]:
        """Ids of the chunks. Many are encoded as one text, which costs far less than one by one."""
        found: dict[str, bytes] = {}
        for some in ([c for c in chunks if c.isalpha()], [c for c in chunks if not c.isalpha()]):
            for at in range(0, len(some), 20_000):
                part = some[at : at + 20_000]
                found.update(zip(part, (some[0].isalpha() and self._encode_words(part)) or self._encode_any(part)))
        return [found[c] for c in chunks]

    def _encode_words(self, words: list[str]) -> list[bytes] | None:
        """Ids of words of letters, told apart by the tokens that end a word; None if a word has several such tokens."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        cuts = [0, *(4 * np.flatnonzero(self.last[ids]) + 4).tolist()]
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])] if len(cuts) == len(words) + 1 else None

    def _encode_any(self, chunks: list[str]) -> list[bytes]:
        """Ids of any chunks, told apart by where their tokens begin."""
        found = self.tokenizer.encode(" ".join(chunks), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        at = np.array([a for a, _ in found.offsets], np.int64)
        starts = np.cumsum([0, *(len(c) + 1 for c in chunks)])
        cuts = (4 * np.searchsorted(at, starts)).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=4)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def token_pieces(docs: DataFrame, path: str, capacity: int, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start`` (the document's ids before
    the piece), ``length`` and ``ids`` (unsigned little-endian 32-bit numbers).
    ``path``: a file of the tokenizers library whose tokenizer drops white
    space. ``end_id`` follows each document, so an empty or null text gives one
    id. Only documents of more than ``capacity`` ids have several pieces.
    """

    def cut(batches):
        end = np.array([end_id], "<u4").tobytes()
        for rows, texts in text_slices(batches, text):
            joined = _encoder(path).texts(texts)
            out: dict[str, list] = {"row": [], "piece": [], "start": [], "length": [], "ids": []}
            for row, ids in enumerate(joined.to_pylist()):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    for column, value in zip(out.values(), (row, piece, at // 4, len(part) // 4, part)):
                        column.append(value)
            keys = rows.column(0).take(pa.array(out.pop("row")))
            types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [keys, *(pa.array(v, t) for v, t in zip(out.values(), types))], [key, *out]
            )

    source = docs.select(key, text)
    schema = extended(source.select(key).schema, "piece int, start long, length long, ids binary")
    return source.mapInArrow(cut, schema)


def packed_documents(spark: SparkSession, data_dir: str, capacity: int = 2048, path: str | None = None) -> DataFrame:
    """Place of every document piece in sequences of ``capacity`` tokens, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, capacity, path)


def pack_documents(docs: DataFrame, capacity: int = 2048, path: str | None = None) -> DataFrame:
    """As packed_documents, for a table with ``doc_id`` and ``text``."""
    pieces = token_pieces(docs, path or tokenizer_file("word_bpe_49k.json"), capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "length", capacity)
