"""Current-version survey table: one row per population and year.

A merge unions the table's current rows with new extract rows and keeps,
per (POP_ID, ANALYSIS_YR), the greatest row under a total order: created
time, then reported total return, then maximum estimate, then every other
column in table order (NULL least everywhere). ``max`` over a struct of
those fields is an aggregate of one shuffle on the key, and because the winner depends only on the set
of rows, batches merge the same in any order and a repeated batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redd.schemas import SURVEY_COLUMNS, SURVEY_SCHEMA
from redd.sources import sinks
from redd.sources.buckets import BucketedTable
from redd.sources.tables import read_surveys

KEY = ["POP_ID", "ANALYSIS_YR"]
PRIORITY = ["CREATED_DTT", "TOTAL_RETURN_TO_RIVER", "MAX_ESTIMATE"]


def version_order(*others: str) -> Column:
    """A row's version as a struct, the greatest of which is current. ``others`` are carried at its end."""
    rest = [c for c in SURVEY_COLUMNS if c not in PRIORITY and c not in KEY]
    return F.struct(*PRIORITY, *rest, *others)


def current_versions(rows: DataFrame) -> DataFrame:
    """One row per population-year: the winner of the version order.

    A population-year has few versions, so the rows are shuffled as they are.
    Combining them before would sort whole rows in tasks as large as the files.
    """
    best = rows.repartition(*KEY).groupBy(*KEY).agg(F.max(version_order()).alias("__best"))
    return best.select(*[F.col(c) if c in KEY else F.col(f"__best.{c}").alias(c) for c in SURVEY_COLUMNS])


def merge_batch(spark: SparkSession, batch: DataFrame, table_dir: str, buckets: int = 32) -> DataFrame:
    """Upsert ``batch`` into the current-version table at ``table_dir`` and
    return the new table as written. Only the buckets of POP_ID that the batch
    touches are read and written."""
    table = current_table(spark, table_dir, buckets)
    table.merge(batch, lambda current, new: current_versions(current.unionByName(new)))
    return table.read()


def current_table(spark: SparkSession, table_dir: str, buckets: int = 32) -> BucketedTable:
    return BucketedTable(spark, table_dir, SURVEY_SCHEMA, ["POP_ID"], buckets)


def incremental_survey_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the survey extract into the current-version table."""
    table_dir = table_dir or sinks.shared_output_dir(spark, "current_surveys", data_dir)
    return merge_batch(spark, read_surveys(spark, data_dir), table_dir)
