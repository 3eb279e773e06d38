"""Training corpus from raw documents: good ones, once each, without secrets, packed into sequences.

Each stage takes (spark, docs, data_dir) and returns a table that is written
before the next stage reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redd.llm import near_duplicates, packing, quality, secret_scan
from redd.session import checkpoint_dir, cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject. The model is fitted on the labels beside the documents."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.judge_quality(docs, model, docs.columns).filter("kept").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its runs of five words: the one with the smallest id.

    Rows are told apart by a number of their own, as ids may be null or repeated.
    """
    rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()), "corpus-rows")
    found = near_duplicates.near_duplicates(rows, key="_row").select("_row", "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = found.groupBy("component_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of a secret in its place, and bring the documents' lengths up to date."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is a Parquet table in a new folder under the checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
