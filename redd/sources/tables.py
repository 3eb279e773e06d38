"""Readers of the five survey tables under fixed schemas.

Tables are Parquet, one dataset per table under a data folder:
``survey_records``, ``system_sites``, ``interest_streams``, ``member_sites``
and ``display_overrides``. Only the columns a plan uses are read (Catalyst
prunes the projection into the scan), and filters on them are pushed down.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from redd.schemas import (
    INTEREST_SCHEMA,
    MEMBER_SCHEMA,
    OVERRIDE_SCHEMA,
    SITE_SCHEMA,
    SITE_TEXT_COLUMNS,
    SURVEY_SCHEMA,
)
from redd.sources.records import read_records
from redd.sources.sinks import CSV_READ_OPTIONS

TABLE_SCHEMAS = {
    "survey_records": SURVEY_SCHEMA,
    "system_sites": SITE_SCHEMA,
    "interest_streams": INTEREST_SCHEMA,
    "member_sites": MEMBER_SCHEMA,
    "display_overrides": OVERRIDE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table in a data folder (``name.parquet``, file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table under its fixed schema, columns in schema order."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*[f.name for f in schema.fields])


def read_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_records")


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site list with missing text read as empty text.

    The site sheet keeps a blank text cell as text, so a blank indicator is
    "not an indicator" rather than unknown; numbers keep NULL.
    """
    df = read_table(spark, data_dir, "system_sites")
    return df.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in SITE_TEXT_COLUMNS else F.col(c) for c in df.columns]
    )


def read_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interest_streams")


def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_sites")


def read_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "display_overrides")


def read_text_fields(spark: SparkSession, text_dir: str, name: str) -> DataFrame:
    """The fields of ``<name>.csv``, a file or folder of comma-separated text, as the texts that stand there.

    Columns are found by the header line, in any order and beside others. A
    leading byte order mark is skipped. Missing text is NULL: an empty field or
    NA, but in the site list only NA, while an empty field stays empty text.
    Records may span lines. A large file is still read by many tasks.
    Where lines end with CR LF, such a break inside a field is read as LF.
    """
    rows = read_records(spark, os.path.join(text_dir, f"{name}.csv"), CSV_READ_OPTIONS)

    def field(column: str) -> Column:
        text = F.coalesce(F.col(f"`{column}`"), F.lit(""))
        return F.when(text.isin(*(["NA"] if name == "system_sites" else ["NA", ""])), None).otherwise(text).alias(column)

    return rows.select(*(field(f.name) for f in TABLE_SCHEMAS[name].fields))


def typed_field(column: str, kind: DataType) -> Column:
    """A text field as a value of its type, NULL where it doesn't fit. Timestamps are taken as written, without a time-zone shift."""
    if isinstance(kind, TimestampType):
        return F.coalesce(F.concat(column, F.lit("Z")).try_cast(kind), F.col(column).try_cast(kind)).alias(column)
    return F.col(column).try_cast(kind).alias(column)


@dataclass(frozen=True)
class SurveyTables:
    """The input tables of one data folder."""

    surveys: DataFrame
    sites: DataFrame
    interest: DataFrame
    members: DataFrame
    overrides: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "SurveyTables":
        return cls(
            surveys=read_surveys(spark, data_dir),
            sites=read_sites(spark, data_dir),
            interest=read_interest(spark, data_dir),
            members=read_members(spark, data_dir),
            overrides=read_overrides(spark, data_dir),
        )
