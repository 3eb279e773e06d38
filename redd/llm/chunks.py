"""Split texts into space-separated chunks and encode each distinct chunk once.

A corpus repeats its words, while a tokenizer treats every occurrence anew.
The helpers here cut an Arrow batch of texts at spaces where no token can
cross, find the distinct chunks of the batch, and look their encodings up in a
table that lives as long as the Python worker. Results are put back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

# Text handled at once inside a batch, so that memory doesn't depend on how long the documents are.
SLICE_BYTES = 4 << 20

# Stand in for a space that isn't a boundary, and escape their own occurrences in texts.
_INNER, _ESCAPE = "\ufdd0", "\ufdd1"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def extended(schema: StructType, columns: str) -> StructType:
    """``schema`` followed by the columns of a DDL string."""
    return StructType(schema.fields + StructType.fromDDL(columns).fields)


def array_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Parts of an array of texts without nulls that hold about ``size`` bytes; one empty part of an empty array."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < max(1, len(texts)):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def text_slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Parts of the batches that hold about ``size`` bytes of text, each with its texts (null: empty)."""
    for batch in batches:
        start = 0
        if not len(batch):
            continue
        for texts in array_slices(pc.fill_null(batch.column(batch.schema.get_field_index(text)), ""), size):
            yield batch.slice(start, len(texts)), texts
            start += len(texts)
    # A worker lives on between tasks, and executors count what it keeps.
    pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class Boundaries:
    """Where texts may be cut.

    Texts that don't match ``odd`` (an RE2 pattern) are cut at every space.
    In the others, spaces that match ``inner`` (a Python pattern) stay inside their chunk.
    """

    odd: str | None = None
    inner: str | None = None


@dataclass(frozen=True)
class Chunked:
    """Texts as chunks: ``codes[offsets[i]:offsets[i + 1]]`` are the positions of text i's chunks in ``distinct``."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: list[str]

    def joined(self, values: list, kind: pa.DataType, separator) -> pa.Array:
        """One value a text: those of its chunks, in order, with the separator between."""
        placed = pa.array(values, kind).take(pa.array(self.codes))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), placed), separator)

    def summed(self, values: np.ndarray) -> np.ndarray:
        """One number a text: the sum over its chunks."""
        return np.add.reduceat(values[self.codes], self.offsets[:-1]) if len(self.offsets) > 1 else np.zeros(0, np.int64)


def _protect(text: str, inner: re.Pattern) -> str:
    text = text.replace(_ESCAPE, _ESCAPE + "b").replace(_INNER, _ESCAPE + "a")
    return inner.sub(_INNER, text)


def _restore(chunk: str) -> str:
    if _INNER in chunk or _ESCAPE in chunk:
        return chunk.replace(_INNER, " ").replace(_ESCAPE + "a", _INNER).replace(_ESCAPE + "b", _ESCAPE)
    return chunk


def split_chunks(texts: pa.Array, boundaries: Boundaries) -> Chunked:
    """Cut texts at their boundary spaces, which belong to no chunk; a text has at least one chunk."""
    if boundaries.odd:
        odd = pc.match_substring_regex(texts, rf"{boundaries.odd}|[{_INNER}{_ESCAPE}]")
        if pc.any(odd).as_py():
            inner = re.compile(boundaries.inner)
            fixed = pa.array([_protect(t, inner) for t in texts.filter(odd).to_pylist()], texts.type)
            texts = pc.replace_with_mask(texts, odd, fixed)
    lists = pc.split_pattern(texts, " ")
    coded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    distinct = coded.dictionary.to_pylist()
    if boundaries.odd:
        distinct = [_restore(c) for c in distinct]
    return Chunked(offsets - offsets[0], coded.indices.to_numpy(), distinct)


class ChunkTable:
    """Encodings of the chunks that a Python worker has met.

    ``encode`` takes a list of chunks and returns a value for each. The table
    holds about ``limit`` chunks: when half of that is new, chunks that weren't met since the last such time are let go.
    """

    def __init__(self, encode: Callable[[list[str]], list], limit: int = 800_000):
        self.encode, self.limit, self.known, self.earlier = encode, limit, {}, {}

    def values(self, chunks: list[str]) -> list:
        if len(self.known) > self.limit // 2:
            self.known, self.earlier = {}, self.known
        known, earlier = self.known, self.earlier
        missing = [c for c in dict.fromkeys(chunks) if c not in known]
        known.update((c, earlier[c]) for c in missing if c in earlier)
        new = [c for c in missing if c not in earlier]
        if new:
            known.update(zip(new, self.encode(new)))
        return [known[c] for c in chunks]
