"""Site list operators: species groups, interest sites, crosswalk, cross-tabs.

Each focus species is a key column (FOCUS_SPECIES), so all species run in
one plan instead of a loop over species.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redd.functions import classify
from redd.functions.text import squish_upper
from redd.operators.joins import bounded_broadcast, join_null_safe
from redd.schemas import FOCUS_SPECIES, SITE_CODES, SITE_COLUMNS

INTEREST_SITE_COLUMNS = [
    "FOCUS_SPECIES",
    "SYSTEM_SITE",
    "Y_LAT",
    "X_LONGT",
    "SPECIES",
    "SPECIES_QUALIFIED",
    "SPP_GROUP",
    "POP_ID",
    "GFE_TYPE",
    "CU_NAME",
    "CU_INDEX",
    "JAZ_ACRO",
    "IS_INDICATOR",
    "WATERSHED_CDE",
    "FWA_WATERSHED_CDE",
]

CROSSWALK_KEYS = ["FOCUS_SPECIES", "SYSTEM_SITE", "Y_LAT", "X_LONGT", "WATERSHED_CDE", "FWA_WATERSHED_CDE"]


def distinct_sites(sites: DataFrame) -> DataFrame:
    """Distinct site rows over the twelve site columns."""
    return sites.select(*SITE_COLUMNS).distinct()


def with_species_group(sites: DataFrame) -> DataFrame:
    """Add SPECIES and SPP_GROUP from the qualified code; FULL_CU_IN as CU_INDEX."""
    code = F.col("SPECIES_QUALIFIED")
    return sites.withColumnRenamed("FULL_CU_IN", "CU_INDEX").withColumns(
        {"SPECIES": classify.species_from_code(code), "SPP_GROUP": classify.species_group(code)}
    )


def interest_keys(interest: DataFrame, focus: Sequence[str] = FOCUS_SPECIES) -> DataFrame:
    """Distinct (FOCUS_SPECIES, stream key) of the interest list of each focus species."""
    return (
        interest.where(F.col("SPECIES").isin(*focus))
        .select(F.col("SPECIES").alias("FOCUS_SPECIES"), squish_upper(F.col("WATERBODY")).alias("KEY"))
        .distinct()
    )


def interest_sites(sites: DataFrame, interest: DataFrame, focus: Sequence[str] = FOCUS_SPECIES) -> DataFrame:
    """Per focus species, the distinct site rows of its interest streams.

    The interest keys are joined first (broadcast when size-checked small)
    so the distinct runs over matching site rows only.
    """
    keys = bounded_broadcast(interest_keys(interest, focus))
    matched = sites.select(*SITE_COLUMNS).join(keys, sites["SYSTEM_SITE"] == keys["KEY"], "inner").drop("KEY")
    return with_species_group(matched.distinct()).select(*INTEREST_SITE_COLUMNS)


def site_species_groups(sites: DataFrame) -> DataFrame:
    """Every distinct site row of the whole list with its species and group."""
    return with_species_group(distinct_sites(sites)).select(
        "SYSTEM_SITE", "POP_ID", "SPECIES_QUALIFIED", "SPECIES", "SPP_GROUP", "CU_INDEX", "CU_NAME", "IS_INDICATOR"
    )


def population_crosswalk(isites: DataFrame, codes: Sequence[str] = SITE_CODES) -> DataFrame:
    """Wide table of population ids per site and location, one column per code.

    A cell lists the distinct ids of that site and code, ascending as numbers,
    joined by ", ", with a missing id written NA last; NULL when the site has
    no row with the code. One combinable aggregate, no pivot discovery job.
    """
    code, pop = F.col("SPECIES_QUALIFIED"), F.col("POP_ID")
    cells = []
    for c in codes:
        hit = code == F.lit(c)
        ids = F.transform(F.sort_array(F.collect_set(F.when(hit, pop))), lambda x: x.cast("string"))
        has_null = F.max((hit & pop.isNull()).cast("int")) == 1
        cell = F.concat_ws(", ", ids, F.when(has_null, F.lit("NA")))
        cells.append(F.when(F.max(hit.cast("int")) == 1, cell).alias(c))
    return isites.groupBy(*CROSSWALK_KEYS).agg(*cells)


def code_group_crosstab(isites: DataFrame, codes: Sequence[str] = SITE_CODES) -> DataFrame:
    """Per focus species and unit name: interest site rows by code (NULL, not 0, if none)."""
    code = F.col("SPECIES_QUALIFIED")

    def nonzero(cond):
        n = F.count(F.when(cond, F.lit(1)))
        return F.when(n > 0, n)

    cols = [nonzero(code == F.lit(c)).alias(c) for c in codes]
    other = nonzero(~code.isin(*codes) | code.isNull()).alias("OTHER")
    return isites.groupBy("FOCUS_SPECIES", "CU_NAME").agg(*cols, other)


def unmapped_site_codes(sites: DataFrame, codes: Sequence[str] = SITE_CODES) -> DataFrame:
    """Qualified codes outside the mapped set, with distinct site rows and populations."""
    d = distinct_sites(sites)
    return (
        d.where(~F.col("SPECIES_QUALIFIED").isin(*codes))
        .groupBy("SPECIES_QUALIFIED")
        .agg(F.count(F.lit(1)).alias("N_ROWS"), F.countDistinct("POP_ID").alias("N_POPS"))
    )


def indicator_status_join(isites: DataFrame, sites: DataFrame) -> DataFrame:
    """Attach indicator status from the full site list by code and population."""
    status = bounded_broadcast(
        sites.select("SPECIES_QUALIFIED", "POP_ID", F.col("IS_INDICATOR").alias("INDICATOR")).distinct()
    )
    left = isites.select("FOCUS_SPECIES", "SYSTEM_SITE", "SPECIES_QUALIFIED", "POP_ID")
    return join_null_safe(left, status, ["SPECIES_QUALIFIED", "POP_ID"], "left")


def species_slug_names(sites: DataFrame, focus: Sequence[str] = FOCUS_SPECIES) -> DataFrame:
    """Group names of the run: focus species plus every group the site codes give."""
    groups = with_species_group(sites.select("SPECIES_QUALIFIED").distinct()).select(F.col("SPP_GROUP").alias("GROUP_NAME"))
    spark = sites.sparkSession
    run = spark.createDataFrame([(s,) for s in focus], "GROUP_NAME string")
    return groups.where(F.col("GROUP_NAME").isNotNull()).unionByName(run).distinct()


INTEREST_KEYS_SQL_EXPR = "upper(trim(regexp_replace(WATERBODY, '\\s+', ' ', 'g')))"

SPECIES_FROM_CODE_SQL_EXPR = """CASE SPECIES_QUALIFIED WHEN 'PKE' THEN 'Pink' WHEN 'PKO' THEN 'Pink' WHEN 'CM' THEN 'Chum'
  WHEN 'CO' THEN 'Coho' WHEN 'CK' THEN 'Chinook' WHEN 'SEL' THEN 'Sockeye' WHEN 'SER' THEN 'Sockeye' END"""

SPP_GROUP_SQL_EXPR = f"""CASE SPECIES_QUALIFIED WHEN 'PKE' THEN 'Pink (even)' WHEN 'PKO' THEN 'Pink (odd)'
  WHEN 'SEL' THEN 'Sockeye (Lake)' WHEN 'SER' THEN 'Sockeye (River)' ELSE {SPECIES_FROM_CODE_SQL_EXPR} END"""

DISTINCT_SITES_SQL = """SELECT DISTINCT coalesce(SYSTEM_SITE, '') AS SYSTEM_SITE, Y_LAT, X_LONGT,
  coalesce(SPECIES_QUALIFIED, '') AS SPECIES_QUALIFIED, POP_ID, coalesce(GFE_TYPE, '') AS GFE_TYPE,
  coalesce(CU_NAME, '') AS CU_NAME, coalesce(FULL_CU_IN, '') AS FULL_CU_IN, coalesce(JAZ_ACRO, '') AS JAZ_ACRO,
  coalesce(IS_INDICATOR, '') AS IS_INDICATOR, coalesce(WATERSHED_CDE, '') AS WATERSHED_CDE,
  coalesce(FWA_WATERSHED_CDE, '') AS FWA_WATERSHED_CDE FROM system_sites"""

INTEREST_SITES_SQL = f"""
WITH k AS (
  SELECT DISTINCT SPECIES AS FOCUS_SPECIES, {INTEREST_KEYS_SQL_EXPR} AS KEY FROM interest_streams
  WHERE SPECIES IN ('Chinook', 'Coho', 'Chum', 'Sockeye', 'Steelhead')
), s AS ({DISTINCT_SITES_SQL})
SELECT k.FOCUS_SPECIES, s.SYSTEM_SITE, s.Y_LAT, s.X_LONGT, {SPECIES_FROM_CODE_SQL_EXPR} AS SPECIES, s.SPECIES_QUALIFIED,
  {SPP_GROUP_SQL_EXPR} AS SPP_GROUP, s.POP_ID, s.GFE_TYPE, s.CU_NAME, s.FULL_CU_IN AS CU_INDEX, s.JAZ_ACRO,
  s.IS_INDICATOR, s.WATERSHED_CDE, s.FWA_WATERSHED_CDE
FROM s JOIN k ON s.SYSTEM_SITE = k.KEY
"""

SITE_SPECIES_GROUPS_SQL = f"""
SELECT SYSTEM_SITE, POP_ID, SPECIES_QUALIFIED, {SPECIES_FROM_CODE_SQL_EXPR} AS SPECIES, {SPP_GROUP_SQL_EXPR} AS SPP_GROUP,
  FULL_CU_IN AS CU_INDEX, CU_NAME, IS_INDICATOR
FROM ({DISTINCT_SITES_SQL})
"""

UNMAPPED_SITE_CODES_SQL = f"""
SELECT SPECIES_QUALIFIED, count(*) AS N_ROWS, count(DISTINCT POP_ID) AS N_POPS FROM ({DISTINCT_SITES_SQL})
WHERE SPECIES_QUALIFIED NOT IN ('CK', 'CM', 'CO', 'PKE', 'PKO', 'SEL', 'SER') GROUP BY SPECIES_QUALIFIED
"""

CODE_GROUP_CROSSTAB_SQL = f"""
SELECT FOCUS_SPECIES, CU_NAME,
  nullif(count(*) FILTER (WHERE SPECIES_QUALIFIED = 'CK'), 0) AS CK,
  nullif(count(*) FILTER (WHERE SPECIES_QUALIFIED = 'CM'), 0) AS CM,
  nullif(count(*) FILTER (WHERE SPECIES_QUALIFIED = 'CO'), 0) AS CO,
  nullif(count(*) FILTER (WHERE SPECIES_QUALIFIED = 'PKE'), 0) AS PKE,
  nullif(count(*) FILTER (WHERE SPECIES_QUALIFIED = 'PKO'), 0) AS PKO,
  nullif(count(*) FILTER (WHERE SPECIES_QUALIFIED = 'SEL'), 0) AS SEL,
  nullif(count(*) FILTER (WHERE SPECIES_QUALIFIED = 'SER'), 0) AS SER,
  nullif(count(*) FILTER (WHERE SPECIES_QUALIFIED NOT IN ('CK', 'CM', 'CO', 'PKE', 'PKO', 'SEL', 'SER')), 0) AS OTHER
FROM ({INTEREST_SITES_SQL}) GROUP BY FOCUS_SPECIES, CU_NAME
"""

INDICATOR_STATUS_JOIN_SQL = f"""
WITH l AS ({INTEREST_SITES_SQL}),
r AS (SELECT DISTINCT SPECIES_QUALIFIED, POP_ID, IS_INDICATOR FROM ({DISTINCT_SITES_SQL}))
SELECT l.FOCUS_SPECIES, l.SYSTEM_SITE, l.SPECIES_QUALIFIED, l.POP_ID, r.IS_INDICATOR AS INDICATOR
FROM l LEFT JOIN r ON l.SPECIES_QUALIFIED IS NOT DISTINCT FROM r.SPECIES_QUALIFIED AND l.POP_ID IS NOT DISTINCT FROM r.POP_ID
"""

POPULATION_CROSSWALK_SQL = f"""
WITH c AS (
  SELECT FOCUS_SPECIES, SYSTEM_SITE, Y_LAT, X_LONGT, WATERSHED_CDE, FWA_WATERSHED_CDE, SPECIES_QUALIFIED,
    concat_ws(', ', array_to_string(list_sort(list_distinct(list(POP_ID))), ', ') ||
      CASE WHEN count(*) FILTER (WHERE POP_ID IS NULL) > 0 AND count(POP_ID) > 0 THEN ', NA'
           WHEN count(*) FILTER (WHERE POP_ID IS NULL) > 0 THEN 'NA' ELSE '' END) AS ids
  FROM ({INTEREST_SITES_SQL})
  GROUP BY ALL
)
SELECT FOCUS_SPECIES, SYSTEM_SITE, Y_LAT, X_LONGT, WATERSHED_CDE, FWA_WATERSHED_CDE,
  max(ids) FILTER (WHERE SPECIES_QUALIFIED = 'CK') AS CK, max(ids) FILTER (WHERE SPECIES_QUALIFIED = 'CM') AS CM,
  max(ids) FILTER (WHERE SPECIES_QUALIFIED = 'CO') AS CO, max(ids) FILTER (WHERE SPECIES_QUALIFIED = 'PKE') AS PKE,
  max(ids) FILTER (WHERE SPECIES_QUALIFIED = 'PKO') AS PKO, max(ids) FILTER (WHERE SPECIES_QUALIFIED = 'SEL') AS SEL,
  max(ids) FILTER (WHERE SPECIES_QUALIFIED = 'SER') AS SER
FROM c GROUP BY FOCUS_SPECIES, SYSTEM_SITE, Y_LAT, X_LONGT, WATERSHED_CDE, FWA_WATERSHED_CDE
"""

SPECIES_SLUGS_SQL = f"""
WITH n AS (
  SELECT DISTINCT {SPP_GROUP_SQL_EXPR} AS GROUP_NAME FROM ({DISTINCT_SITES_SQL})
  UNION SELECT * FROM (VALUES ('Chinook'), ('Coho'), ('Chum'), ('Sockeye'), ('Steelhead')) AS f(GROUP_NAME)
)
SELECT GROUP_NAME, lower(regexp_replace(regexp_replace(GROUP_NAME, '[()]', '', 'g'), '\\s', '_', 'g')) AS SLUG
FROM n WHERE GROUP_NAME IS NOT NULL
"""
