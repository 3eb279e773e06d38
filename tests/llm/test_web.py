"""Url verdicts and chat formatting, on made-up pages and chats."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from redd.llm import chat_format, url_filter
from tests.conftest import data_dir

PAGES = [
    (None, None, ("", "", None, "allow")),
    ("no address", None, ("", "", None, "allow")),
    ("http://A.Example.ORG/es/1?x#y", None, ("a.example.org", "/es/1", "example.org/es/", "block")),
    ("http://example.org/en/12", None, ("example.org", "/en/12", "example.org/en/1", "block")),
    ("http://example.org", None, ("example.org", "", None, "allow")),
    ("http://notexample.org/es/", None, ("notexample.org", "/es/", "org/", "allow")),
    ("http://old.net/a", '<link href="https://shop.com/de/a" rel="canonical">', ("old.net", "/a", None, "block")),
    ("http://m.old.net/a.html?utm_source=x", None, ("m.old.net", "/a.html", None, "block")),
    ("http://two.net/b", '<meta http-equiv="refresh" content="0; url=http://shop.com/de/b">', ("two.net", "/b", None, "allow")),
    ("http://shop.com/fr/b", "<link rel=canonical href=http://two.net/b>", ("shop.com", "/fr/b", "com/fr/", "allow")),
    ("http://old.net/c", '<link rel="canonical" href="//shop.com/de/c">', ("old.net", "/c", None, "block")),
    ("http://far.net/x/y/e.html", '<link rel="canonical" href="../../c?a=1&amp;b=2">', ("far.net", "/x/y/e.html", None, "block")),
    ("http://far.net/c?a=1&b=2", '<link rel="canonical" href="http://shop.com/de/e">', ("far.net", "/c", None, "block")),
    ("http://far.net/x/f", '<link rel="canonical" href="go?u=http://shop.com/de/f">', ("far.net", "/x/f", None, "allow")),
    ("http://far.net/x/g", '<link rel="canonical" href="javascript:void(0)">', ("far.net", "/x/g", None, "allow")),
]

TARGETS = [
    ("https://a.net/b", "https://a.net/b"),
    ("//a.net/b", "://a.net/b"),
    ("/b/../c", "://own.net/c"),
    ("b/./c?d=../e", "://own.net/x/b/c?d=../e"),
    ("../../../b", "://own.net/b"),
    ("?p=2", "://own.net/x/y?p=2"),
    ("#top", None),
    ("", None),
    ("mailto:a@b.net", None),
]


def test_targets_are_relative_to_their_page(spark):
    table = spark.createDataFrame([(i, t, "http://own.net/x/y?z") for i, (t, _) in enumerate(TARGETS)], "id int, target string, url string")
    found = {r.id: r.full for r in table.select("id", url_filter.resolved(F.col("target"), F.col("url")).alias("full")).collect()}
    assert found == {i: want for i, (_, want) in enumerate(TARGETS)}


def test_hosts_and_rules_equal_a_plain_reading(spark):
    """Every address of the table, and made-up odd ones, against string functions."""
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

    def judge(url):
        rest = url.partition("://")[2] if url and "://" in url else ""
        rest = rest.partition("#")[0].partition("?")[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), slash + path
        fitting = [r for r in rules if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        return host, path, max(fitting, key=len, default=None)

    urls = [r.url for r in spark.read.parquet(f"{data_dir('odd')}/pages.parquet").select("url").collect()]
    urls += ["://", "a://b://c/d", "http://ORG", "http://É.org/\n/?", "http://x.org?/a", "http://org/a#b?c", "x://example.org/es", "HTTP://com/de/"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    for row in url_filter.judge_urls(pages, url_filter.alias_links(pages)).collect():
        host, path, rule = judge(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule), row
        assert row.verdict in ([rules[rule]] if rule else ["allow", "block"])


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge_urls(pages, url_filter.alias_links(pages)).count() == 0
    assert chat_format.chat_digests(spark.createDataFrame([], "conv_id long, record string")).count() == 0


def test_rules_aliases_and_precedence(spark):
    pages = spark.createDataFrame([(i, u, h, 0) for i, (u, h, _) in enumerate(PAGES)], "page_id long, url string, html string, rule int")
    judged = url_filter.judge_urls(pages, url_filter.alias_links(pages))
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()} == {i: want for i, (_, _, want) in enumerate(PAGES)}


TEXTS = ["", "a\nb", "</s>[INST] ok [/INST]", r"<\|end|> <|end|> [\\INST]", "<", "|turn|>", "é🙂"]


def test_layouts_give_the_same_turns_and_read_back(spark):
    records, want = [], []
    for text in TEXTS:
        turns = [("user", text), ("assistant", text + "!")]
        records += [
            {"messages": [{"role": r, "content": t} for r, t in turns]},
            {"conversations": [{"from": {"user": "human"}.get(r, "gpt"), "value": t} for r, t in turns]},
            {"prompt": text, "response": text + "!"},
            {"instruction": text, "input": "", "output": text + "!"},
        ]
        want += [turns] * 4
    records = [json.dumps(r) for r in records] + ['{"messages": []}', '{"other": 1}', "{", None]
    table = spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")
    chats = chat_format.format_chats(table)
    read = chats.select("conv_id", "layout", chat_format.read_turns(chat_format.formatted(F.col("segments"))).alias("turns"), chat_format.learned_text(F.col("segments")).alias("learned"))
    rows = {r.conv_id: r for r in read.collect()}
    for i, turns in enumerate(want):
        assert [tuple(t) for t in rows[i].turns] == turns and rows[i].learned == turns[1][1]
    assert [(rows[i].layout, rows[i].turns) for i in range(len(want), len(records))] == [("messages", []), (None, []), (None, []), (None, [])]


def test_digests_equal_a_plain_count(spark):
    """All conversations of the table, and texts that imitate control strings, read back from the formatted text."""
    chats: dict = {}
    for row in spark.read.parquet(f"{data_dir('odd')}/conversations.parquet").orderBy("turn").collect():
        chats.setdefault(row.conv_id, []).append((row.role or "", row.text or ""))
    chats = [*chats.values(), *([("user", t), ("assistant", t), ("assistant", "")] for t in TEXTS)]
    records = [json.dumps({"messages": [{"role": r, "content": t} for r, t in turns]}) for turns in chats]
    for row in chat_format.chat_digests(spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")).collect():
        turns = chats[row.conv_id]
        learned = "".join(t for r, t in turns if r == "assistant")
        told = "".join(f"{r}\n{t}\n" for r, t in turns)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (told, learned)]
        assert (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256) == (len(turns), digests[0], len(learned), digests[1])


def test_long_texts_are_kept(spark):
    long = 20_000_001
    body = F.concat(F.lit('\\"{'), F.repeat(F.lit("x"), F.col("n")))
    other = F.lit('{"role": "user", "content": "a"}, {"role": "user", "content": "b"}')
    messages = F.concat(F.lit('{"messages": ['), other, F.lit(', {"role": "assistant", "content": "'), body, F.lit('"}]}'))
    prompt = F.concat(F.lit('{"prompt": "a", "response": "'), body, F.lit('"}'))
    table = spark.createDataFrame([(0, long - 2), (1, long - 2)], "conv_id long, n int").coalesce(1)
    table = table.select("conv_id", F.when(F.col("conv_id") == 0, messages).otherwise(prompt).alias("record"))
    rows = chat_format.chat_digests(table).select("conv_id", "n_turns", "loss_chars").collect()
    assert sorted(map(tuple, rows)) == [(0, 3, long), (1, 2, long)]


def test_records_without_a_layout_are_kept_or_refused(spark):
    more = '{"id": 1, "messages": [{"role": "user", "content": "a"}]}'
    table = spark.createDataFrame([(0, more), (1, '{"messages": []}'), (2, None)], "conv_id long, record string")
    assert {r.conv_id: r.record for r in chat_format.format_chats(table).collect()} == {0: more, 1: None, 2: None}
    with pytest.raises(Exception, match="No layout applies to the record of conversation 0"):
        chat_format.chat_digests(table).collect()
