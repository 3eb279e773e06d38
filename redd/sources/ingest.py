"""Ingest of the raw extracts into typed, laid-out tables.

Every reader applies a fixed schema (never inferred). The survey extract is
split into accepted rows, laid out by SPECIES, and a quarantine with a reason
in a table of its own. A rerun writes a new identical version (no double load).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from redd.functions.text import squish_upper
from redd.schemas import SITE_COLUMNS, SURVEY_COLUMNS, SURVEY_SCHEMA, YEAR_RANGE
from redd.sources import sinks
from redd.sources.tables import TABLE_SCHEMAS, read_interest, read_sites, read_surveys, read_text_fields, table_path, typed_field


def survey_reject_reason(year_range=YEAR_RANGE) -> F.Column:
    """Why a survey row breaks the schema, or NULL when it is accepted."""
    lo, hi = year_range
    yr = F.col("ANALYSIS_YR")
    return (
        F.when(F.col("POP_ID").isNull(), F.lit("POP_ID is missing"))
        .when(yr.isNull(), F.lit("ANALYSIS_YR is missing"))
        .when(F.col("SPECIES").isNull(), F.lit("SPECIES is missing"))
        .when(F.col("WATERBODY").isNull(), F.lit("WATERBODY is missing"))
        .when((yr < lo) | (yr > hi), F.lit(f"ANALYSIS_YR outside {lo}-{hi}"))
    )


def ingest_surveys(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted and quarantined survey rows; return both as read back."""
    rows = read_surveys(spark, data_dir).withColumn("REJECT_REASON", survey_reject_reason())
    good, bad = rows.where("REJECT_REASON is null").drop("REJECT_REASON"), rows.where("REJECT_REASON is not null")
    version = sinks.write_versioned(good, out_dir, partition_by=["SPECIES"])
    accepted = sinks.read_version(spark, out_dir, version, schema=SURVEY_SCHEMA)
    # A partition folder can't tell empty text from NULL, and an accepted row has a species.
    accepted = accepted.withColumn("SPECIES", F.coalesce("SPECIES", F.lit(""))).select(*SURVEY_COLUMNS)
    quarantine_dir = f"{out_dir}-quarantine"
    version = sinks.write_versioned(bad, quarantine_dir)
    schema = StructType(SURVEY_SCHEMA.fields + [StructField("REJECT_REASON", StringType())])
    return accepted, sinks.read_version(spark, quarantine_dir, version, schema=schema)


def load_text_extracts(
    spark: SparkSession, text_dir: str, data_dir: str, names: Sequence[str] = tuple(TABLE_SCHEMAS)
) -> dict[str, dict[str, int]]:
    """Turn the extracts in ``text_dir``, as delivered in comma-separated text,
    into a data folder that every job reads. Fails where a table exists already.

    Values that don't fit their column's type become NULL. The result counts them: {table: {column: values}}, without zeros.
    """
    unfit = {}
    for name in names:
        types = {f.name: f.dataType for f in TABLE_SCHEMAS[name].fields}
        fields = read_text_fields(spark, text_dir, name)
        counts = [F.count("*").alias("rows")] + [
            F.count_if(F.col(c).isNotNull() & (F.col(c) != "") & typed_field(c, t).isNull()).alias(c)
            for c, t in types.items()
            if not isinstance(t, StringType)
        ]
        seen = Observation()
        fields.observe(seen, *counts).select(*(typed_field(c, t) for c, t in types.items())).write.parquet(table_path(data_dir, name))
        unfit[name] = {column: n for column, n in seen.get.items() if column in types and n}
    return unfit


def survey_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the survey extract under its fixed schema into a species-laid-out
    table; rows breaking the schema go to a quarantine with a reason."""
    out_dir = out_dir or sinks.shared_output_dir(spark, "survey_table")
    accepted, _ = ingest_surveys(spark, data_dir, out_dir)
    return accepted


def site_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the site list under its fixed schema (blank text kept as text) and
    write it; return the written rows."""
    out_dir = out_dir or sinks.shared_output_dir(spark, "site_table")
    version = sinks.write_versioned(read_sites(spark, data_dir), out_dir)
    return sinks.read_version(spark, out_dir, version).select(*SITE_COLUMNS)


def interest_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the interest list with a normalised stream key and write it."""
    out_dir = out_dir or sinks.shared_output_dir(spark, "interest_table")
    rows = read_interest(spark, data_dir).select(
        squish_upper(F.col("WATERBODY")).alias("WATERBODY_KEY"),
        "SPECIES",
        "Interest",
        "DataQual",
        "Enhanced",
        "MarkPerc",
        "Average09",
    )
    version = sinks.write_versioned(rows, out_dir)
    return sinks.read_version(spark, out_dir, version).select(*rows.columns)
