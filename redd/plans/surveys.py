"""Survey standardisation: recomputed return, run type and standard score.

The standard score compares a row's return with every row of the same
stream (exact text), species and standard run type. Group statistics come
from a map-side combined aggregate attached back to the rows, so a stream
holding a large share of all rows never becomes one oversized window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redd.functions import classify, returns
from redd.functions.text import is_plain_number
from redd.operators.joins import hashed, join_null_safe
from redd.schemas import SURVEY_COLUMNS
from redd.sources.tables import read_surveys

ZSCORE_KEYS = ["WATERBODY", "SPECIES", "RUN_TYPE_STD"]

STANDARDISED_COLUMNS = [
    "POP_ID",
    "ANALYSIS_YR",
    "WATERBODY",
    "SPECIES",
    "SPAWNERS",
    "BROODSTOCK",
    "TOTAL_RETURN_NEW",
    "ESCAPEMENT",
    "RUN_TYPE_STD",
    "Z",
    "ESC_CAT",
]


def with_returns(surveys: DataFrame, old_schema: bool = False) -> DataFrame:
    """Add SPAWNERS, BROODSTOCK, TOTAL_RETURN_NEW, ESCAPEMENT and RUN_TYPE_STD."""
    return surveys.withColumns(
        {
            "SPAWNERS": returns.spawners(),
            "BROODSTOCK": returns.broodstock(),
            "TOTAL_RETURN_NEW": returns.total_return_new(),
            "ESCAPEMENT": returns.escapement(old_schema),
            "RUN_TYPE_STD": classify.run_type_std(F.col("RUN_TYPE"), F.col("POPULATION")),
        }
    )


def zscore(x: Column, mean: Column, sd: Column) -> Column:
    """(x - mean) / sd, NULL for a missing value, a single value or zero spread."""
    return F.when(x.isNotNull() & sd.isNotNull() & (sd != 0), (x - mean) / sd)


def spread_of(x: Column) -> Column:
    """Aggregate: sample standard deviation, exactly 0 where all values are equal.

    Merging partial results of several tasks can leave a tiny remainder there.
    """
    return F.when(F.min(x) == F.max(x), F.stddev_samp(x) * 0).otherwise(F.stddev_samp(x))


def zscore_stats(rows: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of the return per score group.

    A partial (map-side combined) aggregate: a stream holding a large share
    of all rows is reduced where its rows lie, never gathered in one task.
    """
    esc = F.col("ESCAPEMENT")
    return rows.groupBy(*ZSCORE_KEYS).agg(F.avg(esc).alias("__mean"), spread_of(esc).alias("__sd"))


def attach_stats(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the group statistics ``stats`` to ``rows``, for ``score``.

    The statistics table has one row per group. It is hashed, so that the
    rows needn't be sorted, and AQE splits skewed partitions.
    """
    return join_null_safe(rows, hashed(stats), ZSCORE_KEYS, "left")


def score(rows: DataFrame) -> DataFrame:
    """Add Z and ESC_CAT to ``rows`` that hold the statistics of their group."""
    z = zscore(F.col("ESCAPEMENT"), F.col("__mean"), F.col("__sd"))
    return rows.withColumn("Z", z).withColumn("ESC_CAT", classify.escapement_category(F.col("Z"))).drop("__mean", "__sd")


def with_zscore(std: DataFrame) -> DataFrame:
    """Add Z and ESC_CAT from per-group mean and sample standard deviation."""
    return score(attach_stats(std, zscore_stats(std)))


def standardise(surveys: DataFrame, old_schema: bool = False) -> DataFrame:
    """Every survey column plus recomputed return, run type and standard score."""
    return with_zscore(with_returns(surveys, old_schema))


def standardised_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each survey row's return from its parts, normalise run type,
    and score the return against its stream, species and run history."""
    return standardise(read_surveys(spark, data_dir)).select(*STANDARDISED_COLUMNS)


def escapement_old_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise under the older extract layout: the return is the maximum estimate."""
    std = standardise(read_surveys(spark, data_dir), old_schema=True)
    return std.select("POP_ID", "ANALYSIS_YR", "WATERBODY", "SPECIES", "RUN_TYPE_STD", "ESCAPEMENT", "Z", "ESC_CAT")


def return_recalc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total return rebuilt from spawner, broodstock and other-removal parts."""
    return read_surveys(spark, data_dir).select(
        "POP_ID",
        "ANALYSIS_YR",
        returns.spawners_recalc().alias("SPAWNERS_RECALC"),
        returns.spawners().alias("SPAWNERS"),
        returns.broodstock_recalc().alias("BROODSTOCK_RECALC"),
        returns.broodstock().alias("BROODSTOCK"),
        returns.total_return_new().alias("TOTAL_RETURN_NEW"),
        returns.total_return_recalc().alias("TOTAL_RETURN_RECALC"),
    )


def reported_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit: rows whose reported total return differs from the recomputed one."""
    rows = read_surveys(spark, data_dir).select(
        "POP_ID", "ANALYSIS_YR", "WATERBODY", "SPECIES", returns.total_return_new().alias("TOTAL_RETURN_NEW"),
        "TOTAL_RETURN_TO_RIVER",
    )
    new, rep = F.col("TOTAL_RETURN_NEW"), F.col("TOTAL_RETURN_TO_RIVER")
    diff = rep - new
    return rows.where(new.isNotNull() & rep.isNotNull() & (new != rep)).select(
        "*", diff.alias("DIFF"), F.when(new != 0, diff / new).alias("REL")
    )


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Two hashes that are both equal for equal rows only.

    A hash skips nulls, so which values are missing is hashed as well.
    """
    missing = [F.isnull(c) for c in columns]
    return [F.xxhash64(F.lit(seed), *missing, *columns).alias(f"DIGEST_{seed}") for seed in (1, 2)]


def run_type_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard run type of each distinct (raw run type, population) pair."""
    pairs = read_surveys(spark, data_dir).groupBy("RUN_TYPE", "POPULATION").agg(F.count(F.lit(1)).alias("N"))
    return pairs.select(
        "RUN_TYPE", "POPULATION", classify.run_type_std(F.col("RUN_TYPE"), F.col("POPULATION")).alias("RUN_TYPE_STD"),
        "N",
    )


def population_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and spread of the returns of each standard-score group,
    with how many rows score high, average and low."""
    std = standardise(read_surveys(spark, data_dir))
    esc, cat = F.col("ESCAPEMENT"), F.col("ESC_CAT")
    return std.groupBy(*ZSCORE_KEYS).agg(
        F.count(esc).alias("N"),
        F.avg(esc).alias("MEAN"),
        spread_of(esc).alias("SD"),
        F.count(F.when(cat == "High", 1)).alias("N_HIGH"),
        F.count(F.when(cat == "Avg", 1)).alias("N_AVG"),
        F.count(F.when(cat == "Low", 1)).alias("N_LOW"),
    )


def escapement_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per species, standard run type and year: rows scoring high, average, low or none."""
    std = standardise(read_surveys(spark, data_dir))
    cat = F.col("ESC_CAT")
    return std.groupBy("SPECIES", "RUN_TYPE_STD", "ANALYSIS_YR").agg(
        F.count(F.when(cat == "High", 1)).alias("N_HIGH"),
        F.count(F.when(cat == "Avg", 1)).alias("N_AVG"),
        F.count(F.when(cat == "Low", 1)).alias("N_LOW"),
        F.count(F.when(cat.isNull(), 1)).alias("N_NONE"),
    )


def with_status(std: DataFrame) -> DataFrame:
    """Add AVAIL, STATUS and METHOD_TYPE of a standardised row."""
    esc = F.col("ESCAPEMENT")
    return (
        std.withColumn("AVAIL", classify.escapement_available(esc))
        .withColumn("STATUS", classify.survey_status(F.col("AVAIL"), esc, F.col("ADULT_PRESENCE")))
        .withColumn("METHOD_TYPE", classify.method_type(F.col("ESTIMATE_CLASSIFICATION")))
    )


def survey_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring status of every survey row from availability and presence."""
    rows = with_status(with_returns(read_surveys(spark, data_dir)))
    return rows.select("POP_ID", "ANALYSIS_YR", "ESCAPEMENT", "ADULT_PRESENCE", "AVAIL", "STATUS")


def survey_method_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method type of each distinct estimate classification, with its row count."""
    texts = read_surveys(spark, data_dir).groupBy("ESTIMATE_CLASSIFICATION").agg(F.count(F.lit(1)).alias("N"))
    return texts.select(
        "ESTIMATE_CLASSIFICATION", classify.method_type(F.col("ESTIMATE_CLASSIFICATION")).alias("METHOD_TYPE"), "N"
    )


def status_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legend category of the method tiles for every survey row, with its rank."""
    rows = with_status(with_returns(read_surveys(spark, data_dir)))
    sm = classify.status_method(F.col("STATUS"), F.col("METHOD_TYPE"))
    return rows.select(
        "POP_ID", "ANALYSIS_YR", "STATUS", "METHOD_TYPE", sm.alias("STATUS_METHOD"),
        classify.status_method_rank(sm).alias("RANK"),
    )


def repeated_population_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit: population-years on more than one row, exact copies versus versions.

    Rows are told apart by a digest of all their columns, 128 bits long, so
    that only keys and digests are shuffled. Copies are combined where they lie.
    """
    surveys = read_surveys(spark, data_dir)
    created = F.col("CREATED_DTT")
    versions = surveys.groupBy("POP_ID", "ANALYSIS_YR", *row_digest(surveys.columns)).agg(
        F.count(F.lit(1)).alias("N"), F.min(created).alias("FIRST"), F.max(created).alias("LAST")
    )
    found = versions.groupBy("POP_ID", "ANALYSIS_YR").agg(
        F.sum("N").alias("N_ROWS"),
        F.count(F.lit(1)).alias("N_DISTINCT"),
        F.min("FIRST").alias("FIRST_CREATED"),
        F.max("LAST").alias("LAST_CREATED"),
    )
    return found.where(F.col("N_ROWS") >= 2)


def mistyped_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit: non-numeric values of the sex-count text columns, with row counts."""
    surveys = read_surveys(spark, data_dir)
    long = surveys.select(
        F.explode(
            F.array(
                F.struct(F.lit("NATURAL_FEMALES").alias("COLUMN_NAME"), F.col("NATURAL_FEMALES").alias("RAW_VALUE")),
                F.struct(F.lit("NATURAL_MALES").alias("COLUMN_NAME"), F.col("NATURAL_MALES").alias("RAW_VALUE")),
            )
        ).alias("cell")
    ).select("cell.COLUMN_NAME", "cell.RAW_VALUE")
    bad = long.where(F.col("RAW_VALUE").isNotNull() & ~is_plain_number(F.col("RAW_VALUE")))
    return bad.groupBy("COLUMN_NAME", "RAW_VALUE").agg(F.count(F.lit(1)).alias("N"))


def survey_preview(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first ``n`` survey rows in a fixed order (a distributed top-k)."""
    surveys = read_surveys(spark, data_dir)
    first = ["POP_ID", "ANALYSIS_YR", "CREATED_DTT"]
    order = [F.col(c).asc_nulls_last() for c in first + [c for c in SURVEY_COLUMNS if c not in first]]
    return surveys.orderBy(*order).limit(n)


RETURN_RECALC_SQL = """
SELECT POP_ID, ANALYSIS_YR,
  CASE WHEN NATURAL_ADULT_SPAWNERS IS NULL AND NATURAL_JACK_SPAWNERS IS NULL THEN NULL
       ELSE coalesce(NATURAL_ADULT_SPAWNERS, 0) + coalesce(NATURAL_JACK_SPAWNERS, 0) END AS SPAWNERS_RECALC,
  coalesce(CASE WHEN NATURAL_ADULT_SPAWNERS IS NULL AND NATURAL_JACK_SPAWNERS IS NULL THEN NULL
       ELSE coalesce(NATURAL_ADULT_SPAWNERS, 0) + coalesce(NATURAL_JACK_SPAWNERS, 0) END, NATURAL_SPAWNERS_TOTAL, 0) AS SPAWNERS,
  CASE WHEN ADULT_BROODSTOCK_REMOVALS IS NULL AND JACK_BROODSTOCK_REMOVALS IS NULL THEN NULL
       ELSE coalesce(ADULT_BROODSTOCK_REMOVALS, 0) + coalesce(JACK_BROODSTOCK_REMOVALS, 0) END AS BROODSTOCK_RECALC,
  coalesce(CASE WHEN ADULT_BROODSTOCK_REMOVALS IS NULL AND JACK_BROODSTOCK_REMOVALS IS NULL THEN NULL
       ELSE coalesce(ADULT_BROODSTOCK_REMOVALS, 0) + coalesce(JACK_BROODSTOCK_REMOVALS, 0) END, TOTAL_BROODSTOCK_REMOVALS, 0) AS BROODSTOCK,
  {new} AS TOTAL_RETURN_NEW,
  coalesce({new}, TOTAL_RETURN_TO_RIVER) AS TOTAL_RETURN_RECALC
FROM survey_records
"""

# Recomputed total return of a survey row, as SQL over its raw columns.
TOTAL_RETURN_NEW_SQL_EXPR = """CASE WHEN coalesce(NATURAL_ADULT_SPAWNERS, NATURAL_JACK_SPAWNERS, NATURAL_SPAWNERS_TOTAL,
    ADULT_BROODSTOCK_REMOVALS, JACK_BROODSTOCK_REMOVALS, TOTAL_BROODSTOCK_REMOVALS, OTHER_REMOVALS) IS NULL THEN NULL ELSE
  coalesce(CASE WHEN NATURAL_ADULT_SPAWNERS IS NULL AND NATURAL_JACK_SPAWNERS IS NULL THEN NULL
       ELSE coalesce(NATURAL_ADULT_SPAWNERS, 0) + coalesce(NATURAL_JACK_SPAWNERS, 0) END, NATURAL_SPAWNERS_TOTAL, 0)
  + coalesce(CASE WHEN ADULT_BROODSTOCK_REMOVALS IS NULL AND JACK_BROODSTOCK_REMOVALS IS NULL THEN NULL
       ELSE coalesce(ADULT_BROODSTOCK_REMOVALS, 0) + coalesce(JACK_BROODSTOCK_REMOVALS, 0) END, TOTAL_BROODSTOCK_REMOVALS, 0)
  + coalesce(OTHER_REMOVALS, 0) END"""

RETURN_RECALC_SQL = RETURN_RECALC_SQL.replace("{new}", TOTAL_RETURN_NEW_SQL_EXPR)

# Standard run type, as SQL over RUN_TYPE and POPULATION.
RUN_TYPE_STD_SQL_EXPR = """CASE
  WHEN RUN_TYPE IS NULL AND contains(upper(POPULATION), 'SPRING') THEN 'Spring'
  WHEN RUN_TYPE IS NULL AND contains(upper(POPULATION), 'SUMMER') THEN 'Summer'
  WHEN upper(RUN_TYPE) = 'SPRING' THEN 'Spring'
  WHEN upper(RUN_TYPE) = 'SUMMER' THEN 'Summer'
  WHEN upper(RUN_TYPE) = 'FALL' THEN 'Fall'
  WHEN RUN_TYPE = '1' THEN 'Fall'
  WHEN RUN_TYPE = '2' THEN 'Spring'
  WHEN RUN_TYPE IS NULL THEN 'Fall' END"""

RUN_TYPE_NORMALISE_SQL = f"""
SELECT RUN_TYPE, POPULATION, {RUN_TYPE_STD_SQL_EXPR} AS RUN_TYPE_STD, count(*) AS N
FROM survey_records GROUP BY RUN_TYPE, POPULATION
"""

STANDARDISED_SURVEYS_SQL = f"""
WITH r AS (
  SELECT *, coalesce(CASE WHEN NATURAL_ADULT_SPAWNERS IS NULL AND NATURAL_JACK_SPAWNERS IS NULL THEN NULL
       ELSE coalesce(NATURAL_ADULT_SPAWNERS, 0) + coalesce(NATURAL_JACK_SPAWNERS, 0) END, NATURAL_SPAWNERS_TOTAL, 0) AS SPAWNERS,
    coalesce(CASE WHEN ADULT_BROODSTOCK_REMOVALS IS NULL AND JACK_BROODSTOCK_REMOVALS IS NULL THEN NULL
       ELSE coalesce(ADULT_BROODSTOCK_REMOVALS, 0) + coalesce(JACK_BROODSTOCK_REMOVALS, 0) END, TOTAL_BROODSTOCK_REMOVALS, 0) AS BROODSTOCK,
    {TOTAL_RETURN_NEW_SQL_EXPR} AS TOTAL_RETURN_NEW,
    coalesce({TOTAL_RETURN_NEW_SQL_EXPR}, TOTAL_RETURN_TO_RIVER) AS ESCAPEMENT,
    {RUN_TYPE_STD_SQL_EXPR} AS RUN_TYPE_STD
  FROM survey_records
),
z AS (
  SELECT *, CASE WHEN ESCAPEMENT IS NOT NULL AND s <> 0 THEN (ESCAPEMENT - m) / s END AS Z
  FROM (SELECT *, avg(ESCAPEMENT) OVER g AS m, stddev_samp(ESCAPEMENT) OVER g AS s FROM r
        WINDOW g AS (PARTITION BY WATERBODY, SPECIES, RUN_TYPE_STD))
)
SELECT POP_ID, ANALYSIS_YR, WATERBODY, SPECIES, SPAWNERS, BROODSTOCK, TOTAL_RETURN_NEW, ESCAPEMENT, RUN_TYPE_STD, Z,
  CASE WHEN Z > 1 THEN 'High' WHEN Z < -1 THEN 'Low' WHEN Z IS NOT NULL THEN 'Avg' END AS ESC_CAT
FROM z
"""

METHOD_TYPE_SQL_EXPR = """CASE
  WHEN contains(ESTIMATE_CLASSIFICATION, 'TYPE-6') THEN 'Presence/Absence'
  WHEN contains(ESTIMATE_CLASSIFICATION, 'TYPE-5') THEN 'Relative Abundance'
  WHEN contains(ESTIMATE_CLASSIFICATION, 'TYPE-4') THEN 'Relative Abundance'
  WHEN contains(ESTIMATE_CLASSIFICATION, 'TYPE-3') THEN 'Relative Abundance'
  WHEN contains(ESTIMATE_CLASSIFICATION, 'TYPE-2') THEN 'True Abundance'
  WHEN contains(ESTIMATE_CLASSIFICATION, 'TYPE-1') THEN 'True Abundance'
  WHEN contains(ESTIMATE_CLASSIFICATION, 'RELATIVE') THEN 'Relative Abundance'
  WHEN contains(ESTIMATE_CLASSIFICATION, 'UNKNOWN') THEN 'Unknown' END"""

SURVEY_METHOD_TYPE_SQL = f"""
SELECT ESTIMATE_CLASSIFICATION, {METHOD_TYPE_SQL_EXPR} AS METHOD_TYPE, count(*) AS N
FROM survey_records GROUP BY ESTIMATE_CLASSIFICATION
"""

SURVEY_STATUS_SQL = f"""
WITH r AS (
  SELECT POP_ID, ANALYSIS_YR, coalesce({TOTAL_RETURN_NEW_SQL_EXPR}, TOTAL_RETURN_TO_RIVER) AS ESCAPEMENT, ADULT_PRESENCE
  FROM survey_records
), a AS (
  SELECT *, CASE WHEN ESCAPEMENT IS NULL THEN false WHEN ESCAPEMENT = 0 THEN false WHEN ESCAPEMENT > 0 THEN true END AS AVAIL FROM r
)
SELECT POP_ID, ANALYSIS_YR, ESCAPEMENT, ADULT_PRESENCE, AVAIL,
  CASE WHEN NOT AVAIL AND (ADULT_PRESENCE IN ('NOT INSPECTED', 'UNKNOWN') OR ADULT_PRESENCE IS NULL) THEN 'Not Inspected'
       WHEN NOT AVAIL AND ADULT_PRESENCE = 'NONE OBSERVED' THEN 'No Escapement'
       WHEN NOT AVAIL AND ESCAPEMENT = 0 AND ADULT_PRESENCE = 'PRESENT' THEN 'No Escapement'
       WHEN AVAIL AND ADULT_PRESENCE IN ('PRESENT', 'NONE OBSERVED') THEN 'Escapement'
       ELSE 'Other' END AS STATUS
FROM a
"""

REPORTED_TOTAL_MISMATCH_SQL = f"""
SELECT POP_ID, ANALYSIS_YR, WATERBODY, SPECIES, n AS TOTAL_RETURN_NEW, TOTAL_RETURN_TO_RIVER,
  TOTAL_RETURN_TO_RIVER - n AS DIFF, (TOTAL_RETURN_TO_RIVER - n) / nullif(n, 0) AS REL
FROM (SELECT *, {TOTAL_RETURN_NEW_SQL_EXPR} AS n FROM survey_records)
WHERE n IS NOT NULL AND TOTAL_RETURN_TO_RIVER IS NOT NULL AND n <> TOTAL_RETURN_TO_RIVER
"""

REPEATED_POPULATION_YEARS_SQL = """
WITH k AS (
  SELECT POP_ID, ANALYSIS_YR, count(*) AS N_ROWS, min(CREATED_DTT) AS FIRST_CREATED, max(CREATED_DTT) AS LAST_CREATED
  FROM survey_records GROUP BY POP_ID, ANALYSIS_YR HAVING count(*) >= 2
), d AS (
  SELECT POP_ID, ANALYSIS_YR, count(*) AS N_DISTINCT FROM (SELECT DISTINCT * FROM survey_records) GROUP BY POP_ID, ANALYSIS_YR
)
SELECT k.POP_ID, k.ANALYSIS_YR, k.N_ROWS, d.N_DISTINCT, k.FIRST_CREATED, k.LAST_CREATED
FROM k JOIN d ON k.POP_ID IS NOT DISTINCT FROM d.POP_ID AND k.ANALYSIS_YR IS NOT DISTINCT FROM d.ANALYSIS_YR
"""

MISTYPED_COLUMN_AUDIT_SQL = """
SELECT COLUMN_NAME, RAW_VALUE, count(*) AS N FROM (
  SELECT 'NATURAL_FEMALES' AS COLUMN_NAME, NATURAL_FEMALES AS RAW_VALUE FROM survey_records
  UNION ALL SELECT 'NATURAL_MALES', NATURAL_MALES FROM survey_records
) WHERE RAW_VALUE IS NOT NULL AND NOT regexp_full_match(RAW_VALUE, '[+-]?[0-9]+(\\.[0-9]+)?')
GROUP BY COLUMN_NAME, RAW_VALUE
"""

ESCAPEMENT_CATEGORY_COUNTS_SQL = f"""
WITH s AS ({STANDARDISED_SURVEYS_SQL})
SELECT SPECIES, RUN_TYPE_STD, ANALYSIS_YR,
  count(*) FILTER (WHERE ESC_CAT = 'High') AS N_HIGH, count(*) FILTER (WHERE ESC_CAT = 'Avg') AS N_AVG,
  count(*) FILTER (WHERE ESC_CAT = 'Low') AS N_LOW, count(*) FILTER (WHERE ESC_CAT IS NULL) AS N_NONE
FROM s GROUP BY SPECIES, RUN_TYPE_STD, ANALYSIS_YR
"""

POPULATION_ZSCORE_SQL = f"""
WITH s AS ({STANDARDISED_SURVEYS_SQL})
SELECT WATERBODY, SPECIES, RUN_TYPE_STD, count(ESCAPEMENT) AS N, avg(ESCAPEMENT) AS MEAN, stddev_samp(ESCAPEMENT) AS SD,
  count(*) FILTER (WHERE ESC_CAT = 'High') AS N_HIGH, count(*) FILTER (WHERE ESC_CAT = 'Avg') AS N_AVG,
  count(*) FILTER (WHERE ESC_CAT = 'Low') AS N_LOW
FROM s GROUP BY WATERBODY, SPECIES, RUN_TYPE_STD
"""

ESCAPEMENT_OLD_SCHEMA_SQL = f"""
WITH r AS (SELECT *, MAX_ESTIMATE AS ESCAPEMENT, {RUN_TYPE_STD_SQL_EXPR} AS RUN_TYPE_STD FROM survey_records),
z AS (
  SELECT *, CASE WHEN ESCAPEMENT IS NOT NULL AND s <> 0 THEN (ESCAPEMENT - m) / s END AS Z
  FROM (SELECT *, avg(ESCAPEMENT) OVER g AS m, stddev_samp(ESCAPEMENT) OVER g AS s FROM r
        WINDOW g AS (PARTITION BY WATERBODY, SPECIES, RUN_TYPE_STD))
)
SELECT POP_ID, ANALYSIS_YR, WATERBODY, SPECIES, RUN_TYPE_STD, ESCAPEMENT, Z,
  CASE WHEN Z > 1 THEN 'High' WHEN Z < -1 THEN 'Low' WHEN Z IS NOT NULL THEN 'Avg' END AS ESC_CAT
FROM z
"""

STATUS_METHOD_SQL = f"""
WITH r AS (
  SELECT POP_ID, ANALYSIS_YR, coalesce({TOTAL_RETURN_NEW_SQL_EXPR}, TOTAL_RETURN_TO_RIVER) AS ESCAPEMENT, ADULT_PRESENCE,
    {METHOD_TYPE_SQL_EXPR} AS METHOD_TYPE
  FROM survey_records
), a AS (
  SELECT *, CASE WHEN ESCAPEMENT IS NULL THEN false WHEN ESCAPEMENT = 0 THEN false WHEN ESCAPEMENT > 0 THEN true END AS AVAIL FROM r
), s AS (
  SELECT POP_ID, ANALYSIS_YR, METHOD_TYPE,
    CASE WHEN NOT AVAIL AND (ADULT_PRESENCE IN ('NOT INSPECTED', 'UNKNOWN') OR ADULT_PRESENCE IS NULL) THEN 'Not Inspected'
         WHEN NOT AVAIL AND ADULT_PRESENCE = 'NONE OBSERVED' THEN 'No Escapement'
         WHEN NOT AVAIL AND ESCAPEMENT = 0 AND ADULT_PRESENCE = 'PRESENT' THEN 'No Escapement'
         WHEN AVAIL AND ADULT_PRESENCE IN ('PRESENT', 'NONE OBSERVED') THEN 'Escapement'
         ELSE 'Other' END AS STATUS
  FROM a
), m AS (
  SELECT POP_ID, ANALYSIS_YR, STATUS, METHOD_TYPE,
    CASE WHEN STATUS = 'Escapement' THEN METHOD_TYPE
         WHEN STATUS IN ('Not Inspected', 'No Record') THEN 'Not Inspected/No Record'
         WHEN STATUS = 'No Escapement' THEN 'No Escapement' END AS STATUS_METHOD
  FROM s
)
SELECT *, CASE STATUS_METHOD WHEN 'True Abundance' THEN 1 WHEN 'Relative Abundance' THEN 2 WHEN 'Presence/Absence' THEN 3
  WHEN 'Unknown' THEN 4 WHEN 'No Escapement' THEN 5 WHEN 'Not Inspected/No Record' THEN 6 END AS RANK
FROM m
"""

SURVEY_PREVIEW_SQL = """
SELECT AREA, WATERBODY, GAZETTED_NAME, LOCAL_NAME_1, LOCAL_NAME_2, POPULATION, RUN_TYPE, POP_ID, ANALYSIS_YR, SPECIES,
  ADULT_PRESENCE, ESTIMATE_CLASSIFICATION, NATURAL_FEMALES, NATURAL_MALES, CREATED_DTT, MAX_ESTIMATE,
  NATURAL_ADULT_SPAWNERS, NATURAL_JACK_SPAWNERS, NATURAL_SPAWNERS_TOTAL, ADULT_BROODSTOCK_REMOVALS,
  JACK_BROODSTOCK_REMOVALS, TOTAL_BROODSTOCK_REMOVALS, OTHER_REMOVALS, TOTAL_RETURN_TO_RIVER
FROM survey_records
ORDER BY POP_ID NULLS LAST, ANALYSIS_YR NULLS LAST, CREATED_DTT NULLS LAST, AREA NULLS LAST, WATERBODY NULLS LAST,
  GAZETTED_NAME NULLS LAST, LOCAL_NAME_1 NULLS LAST, LOCAL_NAME_2 NULLS LAST, POPULATION NULLS LAST, RUN_TYPE NULLS LAST,
  SPECIES NULLS LAST, ADULT_PRESENCE NULLS LAST, ESTIMATE_CLASSIFICATION NULLS LAST, NATURAL_FEMALES NULLS LAST,
  NATURAL_MALES NULLS LAST, MAX_ESTIMATE NULLS LAST, NATURAL_ADULT_SPAWNERS NULLS LAST, NATURAL_JACK_SPAWNERS NULLS LAST,
  NATURAL_SPAWNERS_TOTAL NULLS LAST, ADULT_BROODSTOCK_REMOVALS NULLS LAST, JACK_BROODSTOCK_REMOVALS NULLS LAST,
  TOTAL_BROODSTOCK_REMOVALS NULLS LAST, OTHER_REMOVALS NULLS LAST, TOTAL_RETURN_TO_RIVER NULLS LAST
LIMIT 6
"""
