"""Common lines against a plain count and reference SQL."""

from collections import Counter

import duckdb
import pytest

from redd.llm import line_runs
from tests.conftest import data_dir

LINES = ["Same line", "  same LINE\t", "\x0b", "", "É", "é", "a  b", "a b", "one"]


def _without_common(texts, least):
    def key(line):
        stripped = line.strip("\x20\t\n\x0b\x0c\r")
        return "".join(c.lower() if c.isascii() else c for c in stripped)

    texts = [t or "" for t in texts]
    held = Counter(k for t in texts for k in {key(line) for line in t.split("\n")} if k)
    kept = [[line for line in t.split("\n") if held[key(line)] < least] for t in texts]
    return [("\n".join(k), t.count("\n") + 1, t.count("\n") + 1 - len(k)) for k, t in zip(kept, texts)]


def _texts():
    texts = [None, "", "\n", "\n\n", "Same line", "Same line\n"]
    texts += ["\n".join(LINES[j] for j in range(9) if (i * 7 + j * j) % (2 + j % 4)) for i in range(60)]
    return texts + ["hot\nrow " + str(i % 3) for i in range(40)] + [" ".join(["long"] * 200_000) + "\none\n" * 2000]


@pytest.mark.parametrize("batches", [1, 7])
def test_lines_equal_a_plain_count(spark, batches):
    texts = _texts()
    rows = [(i // 2, t, "x", 5) for i, t in enumerate(texts)]  # repeated ids are documents of their own
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, n_lines int").repartition(5)
    found = line_runs.drop_common_lines(docs, min_docs=13, batches=batches)
    assert found.columns == ["doc_id", "text", "digest", "n_lines", "n_dropped"]
    want = Counter((i // 2, *row) for i, row in enumerate(_without_common(texts, 13)))
    assert Counter((r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in found.collect()) == want
    assert found.filter("text is null").count() == 1


def test_a_store_remembers_earlier_documents(spark, tmp_path):
    store = line_runs.LineRuns(spark, str(tmp_path), min_docs=3)
    kept = []
    for i in range(8):
        docs = spark.createDataFrame([(i, f"again\nonly {i}\neven {i // 4}")], "doc_id long, text string")
        kept += [r.text for r in line_runs.drop_common_lines(docs, store=store, batches=1).collect()]
    assert kept == [f"again\nonly {i}\neven {i // 4}" if i < 2 else f"only {i}\neven {i // 4}" if i % 4 < 2 else f"only {i}" for i in range(8)]
    assert sorted(level for level, _ in store.runs) == [0, 0, 1, 1]  # eight runs, merged by threes
    again = line_runs.LineRuns(spark, str(tmp_path), 3, store.runs)
    assert {r.key for r in again.common().collect()} == {r.key for r in store.common().collect()}
    assert again.common().count() == 3


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert line_runs.drop_common_lines(none).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_match_reference_sql(spark, scale):
    folder = data_dir(scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    found = line_runs.document_lines(spark, folder).collect()
    assert sorted(map(tuple, found)) == sorted(con.sql(line_runs.DOCUMENT_LINES_SQL).fetchall())
    assert sum(r.n_dropped for r in found) > 0
