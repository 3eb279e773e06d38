"""Near duplicates, similar vectors and components against comparisons of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from redd.llm import near_duplicates as near
from redd.llm import vector_join
from redd.llm.components import connected_components
from redd.llm.vector_join import similar_vectors


def _reach(ids, links):
    """The smallest id that links reach from each."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_loops(spark):
    choose = random.Random(2)
    chain = list(range(100, 160))
    choose.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((7, i) for i in range(1, 40)), (200, 201), (201, 200), (202, 202)]
    edges = spark.createDataFrame([*links, (None, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    nodes = {i for link in links for i in link if link[0] != link[1]}
    assert got == {i: c for i, c in _reach({i for link in links for i in link}, links).items() if i in nodes}


def _shingles(text, size):
    words = (text or "").replace("\t", " ").split(" ")
    words = [w.lower() for w in words if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("block_items", [near.BLOCK_ITEMS, 2000])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block_items):
    monkeypatch.setattr(near, "BLOCK_ITEMS", block_items)
    choose = random.Random(4)
    word = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t ", "one", "One", "one two", "two one"]
    for base in range(8):
        first = choose.choices(word, k=choose.choice([6, 12, 60, 300]))
        for copy in range(40 if base else 200):
            changed = [choose.choice(word) if choose.random() < 0.04 * (copy % 4) else w for w in first]
            texts.append(" ".join(changed) if copy % 7 else " ".join(first).upper())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string").repartition(4)
    sets = [_shingles(t, 2) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0]
    root = _reach(range(len(sets)), links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(docs, shingle=2).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_register_estimate_is_close():
    common, own = [f"c{i} " for i in range(3000)], [[f"{k}{i} " for i in range(500)] for k in "ab"]
    a, b = (near.registers(near.shingle_sets(pa.array(["".join(common + o)]), 1)[0]) for o in own)
    assert abs(near.estimated_jaccard(a, b) - 3000 / 4000) < 0.12


@pytest.mark.parametrize("block_rows", [vector_join.BLOCK_ROWS, 100])
def test_similar_vectors_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_join, "BLOCK_ROWS", block_rows)
    random_ = np.random.default_rng(5)
    rows = [(None, 1), ([], 1), ([0.0] * 8, 1), ([1.0, None] * 4, 1), ([float("nan")] * 8, 1), ([1.0] * 8, None), ([1.0] * 5, 1), ([2.0] * 5, 1)]
    for group in range(3):
        for centre in random_.normal(size=(12, 8)):
            for _ in range(30 if group else 110):
                rows.append(((centre + random_.normal(size=8) * random_.choice([0, 0.1, 0.2])).tolist(), group))
    vectors = spark.createDataFrame([(i, v, g) for i, (v, g) in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    links = []
    for i, (a, g) in enumerate(rows):
        for j in range(i):
            b, h = rows[j]
            if g is not None and g == h and a and b and len(a) == len(b) and None not in a + b and any(a) and any(b):
                if np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                    links.append((i, j))
    root, count = _reach(range(len(rows)), links), np.bincount(np.array(links).ravel(), minlength=len(rows))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(vectors.repartition(3)).collect()}
    assert got == {i: (count[i], root[i], root[i] == i) for i in range(len(rows))}


def test_repeated_rows_come_back_once_each(spark):
    rows = [(7, [1.0, 2.0], 1)] * 4 + [(3, [1.0, 2.01], 1), (9, [2.0, 4.0], 1), (1, [-1.0, 2.0], 1), (1, [-1.0, 2.0], 1), (2, None, 1), (2, None, 1)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3))
    want = [(7, 5, 3, False)] * 4 + [(3, 5, 3, True), (9, 5, 3, False)] + [(1, 1, 1, True)] * 2 + [(2, 0, 2, True)] * 2
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_empty_tables(spark):
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
