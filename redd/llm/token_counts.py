"""Token counts of whole texts, without shuffling their words.

Lengths are looked up in two tiers. A table of the most frequent chunks (a
space and what follows it up to the next word) is counted on a sample of the
documents and broadcast; its size is a parameter. Chunks it lacks are encoded
once in each Python worker. Both tiers hold what the tokenizer itself returns,
so the sample affects speed only.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redd.llm.chunks import Boundaries, Chunked, ChunkTable, extended, split_chunks, text_slices, tokenizer_file

# White space of any kind: the tokenizer treats a run of it as one word, so only a space before a word is a boundary.
_WHITE = r"\s\x0b\x1c-\x1f\x{85}\p{Z}"


class Counter:
    """Token counts by the tokenizer of one file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.boundaries = Boundaries(
            odd=rf" (?:[{_WHITE}]|$" + (f"|{special})" if special else ")"),
            inner=r" (?=\s|$" + (f"|{special})" if special else ")"),
        )
        self.after_space = ChunkTable(lambda chunks: self.lengths([" " + c for c in chunks]))
        self.at_start = ChunkTable(self.lengths, limit=100_000)

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def counts(self, chunked: Chunked, frequent: dict[str, int]) -> np.ndarray:
        """Tokens of each text. Its first chunk has no space before it."""
        rare = [c for c in chunked.distinct if c not in frequent]
        found = dict(zip(rare, self.after_space.values(rare)))
        lengths = np.array([frequent[c] if c in frequent else found[c] for c in chunked.distinct], np.int64)
        first = chunked.codes[chunked.offsets[:-1]]
        starts, place = np.unique(first, return_inverse=True)
        begin = np.array(self.at_start.values([chunked.distinct[i] for i in starts]), np.int64)
        return chunked.summed(lengths) - lengths[first] + begin[place]


@lru_cache(maxsize=4)
def _counter(path: str) -> Counter:
    return Counter(path)


def frequent_lengths(docs: DataFrame, path: str, text: str, size: int, sample_docs: int) -> dict[str, int]:
    """Lengths of the ``size`` most frequent chunks of about ``sample_docs`` documents."""
    rows = docs.count()
    if not rows:
        return {}

    def chunks(batches):
        for _, texts in text_slices(batches, text):
            cut = split_chunks(texts, _counter(path).boundaries)
            yield pa.RecordBatch.from_pydict(
                {"chunk": pa.array(cut.distinct, pa.string()), "n": np.bincount(cut.codes, minlength=len(cut.distinct))}
            )

    sample = docs.select(text).sample(min(1.0, sample_docs / rows), seed=1)
    counted = sample.mapInArrow(chunks, "chunk string, n long").groupBy("chunk").agg(F.sum("n").alias("n"))
    top = [r.chunk for r in counted.orderBy(F.desc("n"), "chunk").limit(size).collect()]
    return dict(zip(top, _counter(path).lengths([" " + c for c in top])))


def count_tokens(
    docs: DataFrame, path: str, text: str = "text", count: str = "n_tokens", frequent: int = 50_000, sample_docs: int = 2_000
) -> DataFrame:
    """``docs`` with the number of tokens of ``text`` in the column ``count`` (replaced if it exists).

    ``path``: a tokenizer file in the JSON format of the tokenizers library. No
    special tokens are added; special strings in a text count as the library
    takes them by default. A null text has no tokens. Rows are neither dropped
    nor joined, so repeated keys stay apart.
    """
    docs = docs.drop(count)
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, path, text, frequent, sample_docs))

    def add(batches):
        counter = _counter(path)
        for rows, texts in text_slices(batches, text):
            counts = counter.counts(split_chunks(texts, counter.boundaries), table.value)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(counts, pa.int64())], [*rows.schema.names, count])

    return docs.mapInArrow(add, extended(docs.schema, f"`{count}` long"))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 1024, path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    sized = count_tokens(docs, path or tokenizer_file("byte_bpe_50k.json"))
    return sized.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
