"""Token operators against the tokenizer libraries, on made-up texts full of odd spacing and marks."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from redd.llm import packing, piece_codec, token_counts
from redd.llm.chunks import tokenizer_file

BITS = [
    "a", "The", " ", "  ", "\n", "\t", " \n", "é", "e", "́", "▁", "\xa0", "　", "\x1c", "'s", "'", "123", "!!", "word.,", "İ",
    "<|endoftext|>", " <|endoftext|>", "<s>", "<0x0A>", "漢字", "ΑΣ", "🙂", "﷐", "﷑a", "\0", "thntble.", " word", "   x", "½", "क़",
]


@pytest.fixture(scope="module")
def texts():
    choose = random.Random(3)
    return [None, "", " ", "\n", "a" * 5000] + ["".join(choose.choices(BITS, k=choose.randint(1, 14))) for _ in range(1500)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)


def test_counts_equal_the_library(docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path, frequent=20).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}


def test_pieces_equal_the_library(docs, texts):
    path = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for row in piece_codec.encode_texts(docs, path).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert (row.ids, row.n_ids, row.decoded) == (" ".join(map(str, ids)), len(ids), library.decode(ids))


def test_packed_ids_equal_the_library_and_leave_no_gaps(docs, texts):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack(packing.token_pieces(docs, path, 16), "length", 16).collect()
    own: dict = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        found = own.setdefault(row.doc_id, [])
        assert row.start == len(found) and row.length * 4 == len(row.ids)
        found += np.frombuffer(row.ids, "<u4").tolist()
    assert own == {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    filled: dict = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 16


def _fewest(sizes, capacity):
    """The fewest sequences, by trying every place for each item."""
    best = len(sizes)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(sizes):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= sizes[at]}:
            rest = list(rooms)
            rest.remove(room)
            place(at + 1, [*rest, room - sizes[at]])
        place(at + 1, [*rooms, capacity - sizes[at]])

    place(0, [])
    return best


def test_reduction_keeps_the_fewest_sequences():
    choose = random.Random(1)
    for _ in range(150):
        sizes = sorted((choose.randint(1, 20) for _ in range(choose.randint(1, 8))), reverse=True)
        counts = {s: sizes.count(s) for s in sizes}
        left = packing.Sizes(counts)
        fixed = packing.reduce_dominated(left, 20)
        rest = sorted((s for s, n in left.counts.items() for _ in range(n)), reverse=True)
        assert sum(n for n, _ in fixed) + _fewest(rest, 20) == _fewest(sizes, 20), sizes
        total: dict = {}
        for repeats, pattern in packing.packing_plan(counts, 20):
            assert sum(s * n for s, n in pattern.items()) <= 20
            for s, n in pattern.items():
                total[s] = total.get(s, 0) + repeats * n
        assert total == counts


def test_sizes_out_of_range_are_refused(spark):
    with pytest.raises(Exception, match="between 1 and 4"):
        packing.pack(spark.createDataFrame([(5,)], "length int"), "length", 4).collect()


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none).count() == 0
    assert token_counts.count_tokens(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
