"""Token alignment against a plain one of whole texts."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from redd.llm import token_alignment
from redd.llm.chunks import tokenizer_file
from tests.conftest import data_dir

# Odd texts, made up for the test: white space of all kinds, control characters, marks and strings of special tokens.
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b ", "\n a b", "a\n b", "a \n\nb", "it's 's  'll", "a▁b", "<s> x</s> <|endoftext|> y",
    "é漢字𓀀 漢 字", "a\tb\r\n c", "ﬁ ①", "a　b 　 c　", "﻿a ​x", "x\x00y \x00", "a\x85 b \x1c c", "﷐ ﷑ z", "1234 56 7,8",
]


def _byte_of():
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _plain(texts):
    """Measures of each text, worked out on whole texts and positions of all ends."""
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    byte_of = _byte_of()
    links, groups, sizes = [], [], []
    for text in texts:
        text = text or ""
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        parts = (
            [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids[0]],
            [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]],
        )
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            links.append([]), groups.append(""), sizes.append((0, 0))
            continue
        ends = [{}, {}]
        for side in (0, 1):
            at = 0
            for k, p in enumerate(parts[side]):
                at += len(p)
                ends[side][at] = k
        common = sorted(set(ends[0]) & set(ends[1]))
        links.append([(ids[0][ends[0][e]], ids[1][ends[1][e]]) for e in common])
        cuts = [[0, *(ends[side][e] + 1 for e in common)] for side in (0, 1)]
        spans = [[",".join(map(str, ids[s][x:y])) for x, y in zip(cuts[s], cuts[s][1:])] for s in (0, 1)]
        groups.append(hashlib.sha256(";".join(map("|".join, zip(*spans))).encode()).hexdigest())
        sizes.append((len(ids[0]), len(ids[1])))
    counts = Counter(link for found in links for link in found)
    highest = defaultdict(int)
    for (_, to), n in counts.items():
        highest[to] = max(highest[to], n)
    return [
        (*size, len(found), len(found), sum(counts[k] == highest[k[1]] for k in found), sum(counts[k] for k in found), digest)
        for size, found, digest in zip(sizes, links, groups)
    ], counts


@pytest.mark.parametrize("broadcast", [token_alignment.BROADCAST_PAIRS, 0])
def test_alignment_equals_a_plain_one(spark, monkeypatch, broadcast):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast)
    texts = ODD * 2 + [r.text for r in spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet")).limit(300).collect()]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string").repartition(4)
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    measures, counts = token_alignment.align_tokens(docs, *paths)
    want, links = _plain(texts)
    assert measures.columns[:3] == ["doc_id", "text", "digest"]
    got = Counter((r.doc_id, r.text, *r[3:]) for r in measures.collect())
    assert got == Counter((i // 2, t, *w) for i, (t, w) in enumerate(zip(texts, want)))
    assert {(r.id_a, r.id_b): r["count"] for r in counts.collect()} == links


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    measures, counts = token_alignment.align_tokens(none, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert measures.count() == counts.count() == 0
