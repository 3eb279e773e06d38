"""Ranked search against a plain ranking of all documents and reference SQL."""

import math
import random
import re
from collections import Counter

import duckdb
import pytest

from redd.llm import ranked_search
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _plain(docs, items, k):
    docs = [(i, Counter(_terms(t))) for i, t in docs]
    n, length = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    ranked = []
    for item, text in items:
        scores = []
        for i, c in docs:
            norm = 25 + 75 * c.total() * n // length
            score = 0
            for t in _terms(text):
                if c[t]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                    score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
            scores.append((-score, i is None, i or 0))
        ranked += [(item, r + 1, None if none else i, -s) for r, (s, none, i) in enumerate(sorted(scores)[:k]) if s]
    return ranked


@pytest.mark.parametrize("query_bytes", [ranked_search.QUERY_BYTES, 200])
def test_ranks_equal_a_plain_search(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    choose = random.Random(3)
    word = [f"w{i}" for i in range(300)] + ["É", "é", "x-y", "A_b", "漢字"]
    frequent = [1 / (i + 1) for i in range(len(word))]
    texts = [" ".join(choose.choices(word, frequent, k=choose.choice([1, 5, 40, 40, 900]))) for _ in range(500)]
    copies = [texts[3]] * 150 + [texts[4].upper()] * 30  # copies tie, and their smallest ids win
    rows = [(i, t, "x") for i, t in enumerate([*texts, *copies])]
    rows += [(None, texts[5], "x"), (7, texts[7], "x"), (7, texts[7], "x"), (900, None, "x"), (901, "", "x"), (902, " -- ", "x")]
    choose.shuffle(rows)
    items = [(i, " ".join(choose.choices(word, k=6))) for i in range(20)]
    items += [(20, texts[3]), (21, texts[5]), (22, texts[7]), (22, texts[7]), (23, None), (24, "--"), (25, "unknown"), (None, "w1 w1 W1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(6)
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.search(ranked_search.build_index(docs), docs, queries, k=5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == Counter(_plain([r[:2] for r in rows], items, 5))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    for docs, items in ((none, some), (some, none), (none, none)):
        assert ranked_search.search(ranked_search.build_index(docs), docs, items.withColumnRenamed("doc_id", "item_id")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_benchmark_matches_reference_sql(spark, scale):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir(scale)}/{name}.parquet')")
    found = ranked_search.benchmark_matches(spark, data_dir(scale)).collect()
    assert sorted(map(tuple, found)) == sorted(con.sql(ranked_search.BENCHMARK_MATCHES_SQL).fetchall())
