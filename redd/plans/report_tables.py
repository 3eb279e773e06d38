"""Summary tables of the survey report: unit coverage and stream methods.

Both tables hang on the outputs of the tile preparation. The unit table
counts, per focus species, species group, conservation unit and epoch, the
interest populations of the unit and how many of them were surveyed and
monitored (a return above zero), with the survey effort in population-years.
The stream table counts, per display stream of a focus group and epoch, the
years shown in each legend category of the method tiles.

Every count is a combinable aggregate over keyed rows; the epoch fan-out of
the unit list is a fixed three-way explode, not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redd.functions import classify
from redd.operators.joins import join_null_safe
from redd.schemas import EPOCH_CUTS, EPOCH_LEVELS, STATUS_METHOD_LEVELS

UNIT_KEYS = ["FOCUS_SPECIES", "SPP_GROUP", "CU_INDEX"]

CU_COVERAGE_COLUMNS = [
    "FOCUS_SPECIES",
    "SPP_GROUP",
    "CU_INDEX",
    "CU_NAME",
    "EPOCH",
    "EPOCH_RANK",
    "N_POPS",
    "N_SURVEYED",
    "N_MONITORED",
    "SHARE_MONITORED",
    "EFFORT",
    "FIRST_YR",
    "LAST_YR",
]


def cu_coverage_table(isites: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per focus species, species group, unit and epoch: interest populations,
    populations surveyed and monitored, effort and surveyed year range.

    Units are those of the interest sites plus any unit key that enriched rows
    carry without a site match (NULL group and unit), so every row is counted.
    Every unit gets all three epochs; an epoch without surveys has zero counts.
    """
    pops = isites.groupBy(*UNIT_KEYS).agg(
        F.min("CU_NAME").alias("CU_NAME"), F.countDistinct("POP_ID").alias("N_POPS")
    )
    esc = F.col("ESCAPEMENT")
    surveyed = enriched.groupBy(*UNIT_KEYS, "EPOCH").agg(
        F.countDistinct("POP_ID").alias("N_SURVEYED"),
        F.countDistinct(F.when(esc > 0, F.col("POP_ID"))).alias("N_MONITORED"),
        F.countDistinct("POP_ID", "ANALYSIS_YR").alias("EFFORT"),
        F.min("ANALYSIS_YR").alias("FIRST_YR"),
        F.max("ANALYSIS_YR").alias("LAST_YR"),
    )
    units = pops.select(*UNIT_KEYS).unionByName(surveyed.select(*UNIT_KEYS)).distinct()
    epochs = F.explode(F.array(*[F.lit(e) for e in EPOCH_LEVELS]))
    cells = units.select(*UNIT_KEYS, epochs.alias("EPOCH"))
    out = join_null_safe(cells, pops, UNIT_KEYS, "left")
    out = join_null_safe(out, surveyed, [*UNIT_KEYS, "EPOCH"], "left")
    n_pops = F.coalesce(F.col("N_POPS"), F.lit(0)).cast("bigint")
    n_mon = F.coalesce(F.col("N_MONITORED"), F.lit(0)).cast("bigint")
    return out.select(
        *UNIT_KEYS,
        "CU_NAME",
        "EPOCH",
        classify.rank_of(F.col("EPOCH"), EPOCH_LEVELS).alias("EPOCH_RANK"),
        n_pops.alias("N_POPS"),
        F.coalesce(F.col("N_SURVEYED"), F.lit(0)).cast("bigint").alias("N_SURVEYED"),
        n_mon.alias("N_MONITORED"),
        F.when(n_pops > 0, n_mon / n_pops).alias("SHARE_MONITORED"),
        F.coalesce(F.col("EFFORT"), F.lit(0)).cast("bigint").alias("EFFORT"),
        "FIRST_YR",
        "LAST_YR",
    ).select(*CU_COVERAGE_COLUMNS)


def legend_column(label: str) -> str:
    """Column name of a legend category: upper case, words joined by ``_``."""
    return "".join(ch if ch.isalnum() else "_" for ch in label.upper())


STREAM_METHOD_COLUMNS = [
    "FOCUS_GROUP",
    "DISPLAY_NAME",
    "EPOCH",
    "EPOCH_RANK",
    *[legend_column(label) for label in STATUS_METHOD_LEVELS],
    "N_YEARS",
    "N_YEARS_MONITORED",
]

# Legend categories that stand for a survey with an estimate.
MONITORED_LEVELS = STATUS_METHOD_LEVELS[:4]


def stream_methods_table(method_tiles: DataFrame, cuts=EPOCH_CUTS) -> DataFrame:
    """Per focus group, display stream and epoch: the years in each legend
    category of the method tiles, the years on the grid, and the years with
    an estimate of any method. A year with several categories counts in each.
    """
    rows = method_tiles.select(
        "FOCUS_GROUP", "DISPLAY_NAME", "ANALYSIS_YR", "STATUS_METHOD",
        classify.epoch(F.col("ANALYSIS_YR"), cuts).alias("EPOCH"),
    )
    cat, yr = F.col("STATUS_METHOD"), F.col("ANALYSIS_YR")
    counts = [
        F.countDistinct(F.when(cat == F.lit(label), yr)).alias(legend_column(label)) for label in STATUS_METHOD_LEVELS
    ]
    out = rows.groupBy("FOCUS_GROUP", "DISPLAY_NAME", "EPOCH").agg(
        *counts,
        F.countDistinct(yr).alias("N_YEARS"),
        F.countDistinct(F.when(cat.isin(*MONITORED_LEVELS), yr)).alias("N_YEARS_MONITORED"),
    )
    return out.withColumn("EPOCH_RANK", classify.rank_of(F.col("EPOCH"), EPOCH_LEVELS)).select(*STREAM_METHOD_COLUMNS)


# Unit coverage as SQL over the tables (default run list and cuts); the
# enriched rows and interest sites come from their own SQL.
CU_COVERAGE_TABLE_SQL = """
WITH isites AS ({isites}),
e AS ({enriched}),
pops AS (SELECT FOCUS_SPECIES, SPP_GROUP, CU_INDEX, min(CU_NAME) AS CU_NAME, count(DISTINCT POP_ID) AS N_POPS
         FROM isites GROUP BY ALL),
s AS (SELECT FOCUS_SPECIES, SPP_GROUP, CU_INDEX, EPOCH, count(DISTINCT POP_ID) AS N_SURVEYED,
        count(DISTINCT POP_ID) FILTER (WHERE ESCAPEMENT > 0) AS N_MONITORED,
        count(DISTINCT (POP_ID, ANALYSIS_YR)) AS EFFORT, min(ANALYSIS_YR) AS FIRST_YR, max(ANALYSIS_YR) AS LAST_YR
      FROM e GROUP BY ALL),
units AS (SELECT FOCUS_SPECIES, SPP_GROUP, CU_INDEX FROM pops UNION SELECT FOCUS_SPECIES, SPP_GROUP, CU_INDEX FROM s),
cells AS (SELECT u.*, ep.EPOCH, ep.EPOCH_RANK FROM units u,
          (VALUES ('Historical', 1), ('Transition', 2), ('Recent', 3)) ep(EPOCH, EPOCH_RANK))
SELECT c.FOCUS_SPECIES, c.SPP_GROUP, c.CU_INDEX, p.CU_NAME, c.EPOCH, c.EPOCH_RANK,
  coalesce(p.N_POPS, 0) AS N_POPS, coalesce(s.N_SURVEYED, 0) AS N_SURVEYED, coalesce(s.N_MONITORED, 0) AS N_MONITORED,
  CASE WHEN coalesce(p.N_POPS, 0) > 0 THEN coalesce(s.N_MONITORED, 0) / p.N_POPS END AS SHARE_MONITORED,
  coalesce(s.EFFORT, 0) AS EFFORT, s.FIRST_YR, s.LAST_YR
FROM cells c
LEFT JOIN pops p ON c.FOCUS_SPECIES IS NOT DISTINCT FROM p.FOCUS_SPECIES
  AND c.SPP_GROUP IS NOT DISTINCT FROM p.SPP_GROUP AND c.CU_INDEX IS NOT DISTINCT FROM p.CU_INDEX
LEFT JOIN s ON c.FOCUS_SPECIES IS NOT DISTINCT FROM s.FOCUS_SPECIES AND c.SPP_GROUP IS NOT DISTINCT FROM s.SPP_GROUP
  AND c.CU_INDEX IS NOT DISTINCT FROM s.CU_INDEX AND c.EPOCH = s.EPOCH
"""


def _cu_coverage_sql() -> str:
    from redd.plans.enrichment import ENRICHED_SURVEYS_SQL
    from redd.plans.sites import INTEREST_SITES_SQL

    return CU_COVERAGE_TABLE_SQL.replace("{isites}", INTEREST_SITES_SQL).replace("{enriched}", ENRICHED_SURVEYS_SQL)


CU_COVERAGE_TABLE_SQL = _cu_coverage_sql()
