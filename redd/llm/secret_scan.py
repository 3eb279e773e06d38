"""Find secrets in texts, scanning no content twice.

Texts are known by the SHA-256 of their content. A ledger, a Parquet folder,
holds what was found in each content under each version of the rules, clean
contents included. A run scans only contents that the ledger lacks for the
current version, adds them, and joins the findings back to every row that holds the content.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redd.llm.chunks import text_slices
from redd.llm.components import spread
from redd.session import checkpoint_dir, cut_lineage


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost first and without overlap, whose ``group`` has ``least`` characters.

    Matches that are too short are dropped after the search, so what they cover isn't searched again.
    ``hints``: a text that holds none of them, in lower case, has no match.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    any_case: bool = False
    hints: tuple[str, ...] = ()


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
        group=2,
        any_case=True,
        hints=("passw", "secret", "token", "api_key", "apikey"),
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18, hints=("akia",)),
    # Runs of 16 or more are the long ones among all runs.
    Rule("hex", r"[0-9a-f]{16,}", least=16),
)

# What stands between the lines of a key, also of one quoted in source code or with its line ends written as \n.
_GAP = r"""(?:\s|\\[nrt]|[">'#,;|*+]|-(?!-))++"""
_BLANK_LINE = r"[^\S\n]*+\n[^\S\n]*+\n"
# From the opening line to the closing one. Where that is missing: header fields, long
# lines of base64 and the shorter last one, or what a text that breaks off still has of the first line.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"[^-]*+(?:-(?!----)[^-]*+)*+-{5,}END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}[A-Za-z0-9-]++:\x20[^\n\\]*+)*+(?:{_GAP}[A-Za-z0-9+/=]{{16,}}+)++(?:(?!{_BLANK_LINE}){_GAP}[A-Za-z0-9+/=]++)?+"
    rf"|{_GAP}[A-Za-z0-9+/=]++\s*+\Z"
    r")?+"
)
RULES = (
    *BASE_RULES,
    Rule("private_key", _PRIVATE_KEY, least=1, hints=("private key-----",)),
    Rule("code_host", r"gh[opsru]_[A-Za-z0-9]+", least=40, hints=("gho_", "ghp_", "ghs_", "ghr_", "ghu_")),
)

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def rules_version(rules: tuple[Rule, ...]) -> str:
    """Changes with any part of any rule, and with their order."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[dict]:
    """Spans in code points, by start and then by the order of the rules. ``end`` is exclusive."""
    lower = text.lower()
    found = []
    for rank, rule in enumerate(rules):
        if not rule.hints or any(h in lower for h in rule.hints):
            flags = re.ASCII | (re.IGNORECASE if rule.any_case else 0)
            for m in re.finditer(rule.pattern, text, flags):
                if m.end(rule.group) - m.start(rule.group) >= rule.least:
                    found.append({"start": m.start(), "rank": rank, "end": m.end(), "kind": rule.kind})
    return sorted(found, key=lambda s: (s["start"], s["rank"]))


def _read_ledger(spark: SparkSession, folder: str, version: str) -> DataFrame:
    """The ledger's rows under one version; without rows before the first run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    columns = f"blob string, version string, spans {SPANS}"
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(folder).filter(F.col("version") == version)


def scan_secrets(
    docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``blob`` and ``spans`` of every row; the spans are empty where nothing was found.

    ``ledger``: the folder to continue; without one, a new ledger is begun under
    the checkpoint folder. A null text counts as empty. Rows that share a key
    are scanned each for their own text. A run that fails before its rows are
    committed leaves the ledger as it was; two runs at once may both scan a content, which changes no result.
    """
    spark = docs.sparkSession
    version = rules_version(rules)
    ledger = ledger or f"{checkpoint_dir(spark)}/secret-ledger-{uuid.uuid4().hex}"
    texts = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    texts = texts.withColumn("blob", F.sha2("text", 256))
    paths = cut_lineage(texts.select("id", "blob"), "secret-paths")

    seen = _read_ledger(spark, ledger, version).select("blob")
    unseen = paths.groupBy("blob").agg(F.min("id").alias("id")).join(seen, "blob", "left_anti")

    def scan(batches):
        for rows, found in text_slices(batches, "text"):
            spans = pa.array([find_secrets(t, rules) for t in found.to_pylist()], _span_type())
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.repeat(version, len(rows)), spans], ["blob", "version", "spans"])

    # One row of each content is scanned: the one with the smallest key. Without any key, all of them are.
    chosen = unseen.select(F.col("id").alias("of"), F.col("blob").alias("unseen"))
    once = texts.join(chosen, F.col("id").eqNullSafe(F.col("of")) & (F.col("blob") == F.col("unseen"))).select("blob", "text")
    once.mapInArrow(scan, f"blob string, version string, spans {SPANS}").write.mode("append").parquet(ledger)

    known = _read_ledger(spark, ledger, version).filter(F.size("spans") > 0).groupBy("blob").agg(F.first("spans").alias("spans"))
    found = paths.join(spread(known.withColumnRenamed("blob", "of")), F.col("blob") == F.col("of"), "left")
    return found.select(F.col("id").alias(key), "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def _span_type() -> pa.DataType:
    return pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans leave one mark each."""
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(so_far: Column, span: Column) -> Column:
        gap = F.greatest(span["start"] - so_far["at"], F.lit(0))
        return F.struct(
            F.concat(so_far["done"], F.substring(text, so_far["at"] + 1, gap), F.lit("["), span["kind"], F.lit("]")).alias("done"),
            F.greatest(so_far["at"], span["end"]).alias("at"),
        )

    return F.aggregate(spans, begin, step, lambda end: F.concat(end["done"], F.substring(text, end["at"] + 1, F.length(text))))


def mask_secrets(docs: DataFrame, ledger: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the secrets in ``text`` masked. Texts without secrets, nulls included, stay as they are."""
    found = scan_secrets(docs, ledger, key=key, text=text).filter(F.size("spans") > 0)
    found = found.select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans")).groupBy("_blob").agg(F.first("_spans").alias("_spans"))
    joined = docs.join(spread(found), F.sha2(text, 256) == F.col("_blob"), "left")
    clean = F.when(F.col("_spans").isNull(), F.col(text)).otherwise(masked(F.col(text), F.col("_spans")))
    return joined.withColumn(text, clean).select(*docs.columns)


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each base kind, a digest of those, and all spans."""
    found = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [_count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES]
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
