"""SentencePiece encoding and decoding, one distinct word at a time.

The model marks each space with a sign, and no piece of it holds that sign
after another character. Pieces therefore never cross from one marked word
into the next, and a text's ids are those of its words in turn. Each distinct
word is segmented and decoded once a worker; ids are joined back by position.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redd.llm.chunks import Boundaries, ChunkTable, extended, split_chunks, text_slices, tokenizer_file

MARK = "▁"

# Spaces after a space or at the start of a text belong to the word that follows them.
_WORDS = Boundaries(odd="^ |  ", inner=r"(?:(?<= )|^) ")


class Codec:
    """Ids (as decimal text) and decoded text of marked words."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        if any(re.search(f"[^{MARK}]{MARK}", self.model.id_to_piece(i)) for i in range(len(self.model))):
            raise ValueError("pieces of this model cross word marks")
        self.table = ChunkTable(self.code)

    def code(self, words: list[str]) -> list[tuple[str, str, int]]:
        ids = self.model.encode(words, num_threads=1)
        # The library gives an empty text no ids, but an empty word has its mark.
        ids = [i or [self.model.piece_to_id(MARK)] for i in ids]
        decoded = self.model.decode(ids, num_threads=1)
        # A word mostly decodes to itself; then one string serves both.
        return [(" ".join(map(str, i)), w if w == d else d, len(i)) for w, i, d in zip(words, ids, decoded)]


@lru_cache(maxsize=4)
def _codec(path: str) -> Codec:
    return Codec(path)


def encode_texts(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``ids`` (decimal ids with spaces between), ``n_ids`` and ``decoded``.

    ``path``: a SentencePiece model file. The ids are those of the library
    without begin and end ids, and ``decoded`` is its decoding of them. A null
    or empty text has no ids. Columns of these names are replaced.
    """
    docs = docs.drop("ids", "n_ids", "decoded")

    def code(batches):
        codec = _codec(path)
        for rows, texts in text_slices(batches, text):
            cut = split_chunks(pc.replace_substring(texts, MARK, " "), _WORDS)
            ids, decoded, lengths = zip(*codec.table.values(cut.distinct))
            empty = pc.equal(texts, "")
            columns = [
                pc.if_else(empty, "", cut.joined(ids, pa.string(), " ")),
                pc.if_else(empty, 0, pa.array(cut.summed(pa.array(lengths, pa.int64()).to_numpy()))),
                cut.joined(decoded, pa.string(), " "),
            ]
            yield pa.RecordBatch.from_arrays([*rows.columns, *columns], [*rows.schema.names, "ids", "n_ids", "decoded"])

    return docs.mapInArrow(code, extended(docs.schema, "ids string, n_ids long, decoded string"))


def document_piece_digests(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of their decoding."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_texts(docs, path or tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.col("n_ids").alias("n_tokens"),
        F.sha2(F.translate("ids", " ", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
