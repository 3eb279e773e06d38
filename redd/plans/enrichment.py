"""Enrichment of interest-population survey rows with site and unit data.

For every focus species F the survey rows of the populations on F's
interest sites are kept, classified by epoch and year type, joined to the
site rows on population and year parity (fan-out kept), and scored against
the population's maximum overall and per epoch.

Scale notes: what is attached to a row depends only on its population,
stream, run type, epoch and year type. So the survey rows are first reduced
to one row per such level, and site rows, maxima and the statistics of the
standard score are joined to these few rows. The survey rows themselves are
joined once, at the end, and sent at most once, before they are repeated for
several focus species and site rows. The maxima and statistics are
aggregates, not windows: a population holding a large share of all rows is
combined map-side rather than sent to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redd.functions import classify
from redd.functions.text import squish_upper
from redd.operators.joins import anti_null_safe, bounded_broadcast, hashed, join_null_safe
from redd.session import cut_lineage
from redd.schemas import ENRICHED_SPECIES, EPOCH_CUTS, RUN_TYPE_LEVELS
from redd.plans.sites import interest_keys
from redd.plans.surveys import attach_stats, score, zscore_stats

ENRICHED_COLUMNS = [
    "FOCUS_SPECIES",
    "AREA",
    "POP_ID",
    "ANALYSIS_YR",
    "WB",
    "GAZETTED_NAME",
    "LOCAL_NAME_1",
    "LOCAL_NAME_2",
    "SPECIES",
    "RUN_TYPE",
    "RUN_TYPE_STD",
    "ESCAPEMENT",
    "Z",
    "ADULT_PRESENCE",
    "ESTIMATE_CLASSIFICATION",
    "EPOCH",
    "YEAR_TYPE",
    "SYSTEM_SITE",
    "SPECIES_QUALIFIED",
    "SPP_GROUP",
    "CU_INDEX",
    "CU_NAME",
    "IS_INDICATOR",
    "MAX_ESC",
    "PMAX",
    "MAX_ESC_EPOCH",
    "PMAX_EPOCH",
]

# What a population's maximum is taken over.
POPULATION_KEYS = ["FOCUS_SPECIES", "WB", "POP_ID", "SPP_GROUP"]

# What decides a row's site rows, maxima and score statistics.
LEVEL_KEYS = ["POP_ID", "WATERBODY", "SPECIES", "RUN_TYPE_STD", "EPOCH", "YEAR_TYPE"]

SITE_JOIN_COLUMNS = ["SPECIES_QUALIFIED", "SPP_GROUP", "CU_NAME", "CU_INDEX", "SYSTEM_SITE", "IS_INDICATOR"]


def surveyed_rows(rows: DataFrame, species: Sequence[str] = ENRICHED_SPECIES, cuts=EPOCH_CUTS) -> DataFrame:
    """Survey rows with a return, of the enriched species, with WB, EPOCH and
    YEAR_TYPE. The species filter reaches the scan."""
    rows = rows.where(F.col("ESCAPEMENT").isNotNull() & F.col("SPECIES").isin(*species))
    return rows.withColumns(
        {
            "WB": F.upper(F.col("WATERBODY")),
            "EPOCH": classify.epoch(F.col("ANALYSIS_YR"), cuts),
            "YEAR_TYPE": classify.year_type(F.col("SPECIES"), F.col("ANALYSIS_YR")),
        }
    )


def site_side(sites: DataFrame, focus_col: str | None = "FOCUS_SPECIES") -> DataFrame:
    """Site columns joined to survey rows, with the year type a code applies to."""
    keep = ([focus_col] if focus_col else []) + ["POP_ID"] + SITE_JOIN_COLUMNS
    return sites.select(*keep).withColumn("YEAR_TYPE", classify.year_type_from_code(F.col("SPECIES_QUALIFIED")))


def attach_maxima(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add MAX_ESC over ``group_cols`` and MAX_ESC_EPOCH per epoch as well.

    One aggregate per group and epoch (map-side combined); the overall
    maximum is the maximum of its epochs, taken over that small table (at
    most one row per epoch in a group). Joined back to the rows once.
    """
    keys = [*group_cols, "EPOCH"]
    per_epoch = rows.groupBy(*keys).agg(F.max("ESCAPEMENT").alias("MAX_ESC_EPOCH"))
    maxima = per_epoch.withColumn("MAX_ESC", F.max("MAX_ESC_EPOCH").over(Window.partitionBy(*group_cols)))
    return join_null_safe(rows, hashed(maxima), keys, "left")


def shares_of_maximum(rows: DataFrame) -> DataFrame:
    """Add PMAX and PMAX_EPOCH, the return's shares of the maxima that its row holds."""
    esc = F.col("ESCAPEMENT")
    return rows.withColumns(
        {
            "PMAX": F.when(F.col("MAX_ESC") != 0, esc / F.col("MAX_ESC")),
            "PMAX_EPOCH": F.when(F.col("MAX_ESC_EPOCH") != 0, esc / F.col("MAX_ESC_EPOCH")),
        }
    )


def with_maxima(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add MAX_ESC and PMAX over ``group_cols``, then per epoch as well."""
    return shares_of_maximum(attach_maxima(rows, group_cols))


def match_sites(rows: DataFrame, isites: DataFrame, isites_bound: int | None = None) -> DataFrame:
    """``rows`` (POP_ID, YEAR_TYPE) of the interest populations per focus species, with their site rows (one row per match).

    ``isites_bound`` is a proven row bound of ``isites`` (site rows times focus
    species); within the broadcast limit both site sides are broadcast.
    """
    pops = bounded_broadcast(isites.select("FOCUS_SPECIES", "POP_ID").distinct(), isites_bound)
    per_focus = join_null_safe(rows, pops, ["POP_ID"], "inner")
    site_rows = bounded_broadcast(site_side(isites), isites_bound)
    return join_null_safe(per_focus, site_rows, ["FOCUS_SPECIES", "POP_ID", "YEAR_TYPE"], "left")


def matched_rows(
    returns_rows: DataFrame, isites: DataFrame, cuts=EPOCH_CUTS, isites_bound: int | None = None
) -> DataFrame:
    """Surveyed rows of the interest populations per focus species, with their site rows (one row per match).

    ``returns_rows`` are survey rows with the recomputed return and standard
    run type. ``isites_bound`` is as for ``match_sites``.
    """
    joined = match_sites(surveyed_rows(returns_rows, cuts=cuts), isites, isites_bound)
    later = {"Z", "MAX_ESC", "PMAX", "MAX_ESC_EPOCH", "PMAX_EPOCH"}
    return joined.select("WATERBODY", *[c for c in ENRICHED_COLUMNS if c not in later])


def with_shares(matched: DataFrame) -> DataFrame:
    """Matched rows with their population's maxima. The rows, few beside the
    survey table, are stored first, because they are read twice."""
    return with_maxima(cut_lineage(matched, "interest-rows"), POPULATION_KEYS)


def interest_levels(rows: DataFrame, isites: DataFrame, isites_bound: int | None = None) -> DataFrame:
    """The levels of the interest populations per focus species, with site rows and the level's greatest return."""
    levels = rows.groupBy(*LEVEL_KEYS).agg(F.max("ESCAPEMENT").alias("ESCAPEMENT")).withColumn("WB", F.upper(F.col("WATERBODY")))
    return match_sites(levels, isites, isites_bound)


def enrich(returns_rows: DataFrame, isites: DataFrame, cuts=EPOCH_CUTS, isites_bound: int | None = None) -> DataFrame:
    """Matched rows with the population's maxima and the standard score.

    The levels, few beside the survey table, are stored, first because they
    are read twice, and then with all that is known of them, so that their
    size is known when the survey rows are joined.
    """
    # Score groups are (stream, species, run type): dropping rows without a
    # return or of other species leaves every kept group whole, and the
    # mean and spread ignore missing returns anyway.
    rows = surveyed_rows(returns_rows, cuts=cuts)
    levels = cut_lineage(interest_levels(rows, isites, isites_bound), "interest-levels")
    known = attach_stats(attach_maxima(levels, POPULATION_KEYS), zscore_stats(rows)).drop("WB", "ESCAPEMENT")
    known = cut_lineage(known, "known-levels")
    joined = join_null_safe(rows, bounded_broadcast(known), LEVEL_KEYS, "inner")
    return score(shares_of_maximum(joined)).select(*ENRICHED_COLUMNS)


def population_qualifier_join(std: DataFrame, site_groups: DataFrame, sites_bound: int | None = None) -> DataFrame:
    """Every surveyed row of the five species joined to the whole site list on
    population and year parity (``std`` needs the return columns only). The site side is broadcast only when its
    size is checked small; otherwise both sides shuffle on POP_ID, whose
    groups are bounded by the years of one population."""
    rows = surveyed_rows(std).select("POP_ID", "ANALYSIS_YR", "SPECIES", "ESCAPEMENT", "YEAR_TYPE")
    right = bounded_broadcast(
        site_groups.select("POP_ID", "SYSTEM_SITE", "SPECIES_QUALIFIED", "SPP_GROUP", "CU_INDEX").withColumn(
            "YEAR_TYPE", classify.year_type_from_code(F.col("SPECIES_QUALIFIED"))
        ),
        sites_bound,
    )
    joined = join_null_safe(rows, right, ["POP_ID", "YEAR_TYPE"], "left")
    return joined.select(
        "POP_ID", "ANALYSIS_YR", "SPECIES", "ESCAPEMENT", "YEAR_TYPE", "SYSTEM_SITE", "SPECIES_QUALIFIED", "SPP_GROUP",
        "CU_INDEX",
    )


def missing_streams(enriched: DataFrame, interest: DataFrame, focus: Sequence[str]) -> DataFrame:
    """Interest streams of each focus species with no enriched survey row."""
    names = interest_keys(interest, focus).withColumnRenamed("KEY", "WATERBODY")
    present = enriched.select("FOCUS_SPECIES", F.col("WB").alias("WATERBODY")).distinct()
    return anti_null_safe(names, present, ["FOCUS_SPECIES", "WATERBODY"])


def population_maxima(matched: DataFrame) -> DataFrame:
    """Maximum return per stream, population, group and epoch, with the overall maximum."""
    epochs = matched.groupBy(*POPULATION_KEYS, "EPOCH").agg(
        F.max("ESCAPEMENT").alias("MAX_ESC_EPOCH"),
        F.countDistinct("ANALYSIS_YR").alias("N_YEARS"),
    )
    overall = F.max("MAX_ESC_EPOCH").over(Window.partitionBy(*POPULATION_KEYS))
    return epochs.select(*POPULATION_KEYS, "EPOCH", overall.alias("MAX_ESC"), "MAX_ESC_EPOCH", "N_YEARS")


def epoch_mean_returns(enriched: DataFrame) -> DataFrame:
    """Mean return and mean shares of maximum per population and epoch."""
    keys = ["FOCUS_SPECIES", "WB", "POP_ID", "SPP_GROUP", "EPOCH"]
    return enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("N"),
        F.avg("ESCAPEMENT").alias("MEAN_ESC"),
        F.avg("PMAX").alias("MEAN_PMAX"),
        F.avg("PMAX_EPOCH").alias("MEAN_PMAX_EPOCH"),
    )


def epoch_crosstab(enriched: DataFrame) -> DataFrame:
    """Rows per epoch for each stream and population, wide (NULL where none)."""
    ep = F.col("EPOCH")

    def nonzero(label):
        n = F.count(F.when(ep == F.lit(label), F.lit(1)))
        return F.when(n > 0, n).alias(label.upper())

    return enriched.groupBy("FOCUS_SPECIES", "WB", "POP_ID").agg(
        nonzero("Historical"), nonzero("Transition"), nonzero("Recent")
    )


def cu_window_means(enriched: DataFrame, from5: int, from15: int) -> DataFrame:
    """Recent-window mean return per focus species, species group and unit."""
    yr, esc = F.col("ANALYSIS_YR"), F.col("ESCAPEMENT")
    aggs = []
    for tag, start in (("5Y", from5), ("15Y", from15)):
        inside = yr >= F.lit(start)
        aggs += [
            F.avg(F.when(inside, esc)).alias(f"MEAN{tag}"),
            F.count(F.when(inside, F.lit(1))).alias(f"N{tag}"),
            F.countDistinct(F.when(inside, F.col("POP_ID"))).alias(f"N_POPS{tag}"),
        ]
    return enriched.groupBy("FOCUS_SPECIES", "SPP_GROUP", "CU_INDEX").agg(*aggs)


def coverage_summary(enriched: DataFrame) -> DataFrame:
    """Monitoring coverage per focus species, species, group and epoch.

    Two combinable aggregates: first per monitoring unit (stream and
    population), then per cell.
    """
    cell = ["FOCUS_SPECIES", "SPECIES", "SPP_GROUP", "EPOCH"]
    units = enriched.groupBy(*cell, "WB", "POP_ID").agg(
        F.countDistinct("ANALYSIS_YR").alias("n_years"),
        F.min("ANALYSIS_YR").alias("first"),
        F.max("ANALYSIS_YR").alias("last"),
        F.max((F.col("ESCAPEMENT") > 0).cast("int")).alias("monitored"),
    )
    return units.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("N_UNITS"),
        F.countDistinct("POP_ID").alias("N_POPS"),
        F.min("first").alias("START"),
        F.max("last").alias("END"),
        F.countDistinct(F.when(F.col("monitored") == 1, F.col("POP_ID"))).alias("N_MONITORED"),
        F.sum("n_years").cast("bigint").alias("EFFORT"),
    )


def infill_missing(
    enriched: DataFrame,
    missing: DataFrame,
    species: str = "Chinook",
    year: int = 2020,
    run_type: str = "Fall",
) -> DataFrame:
    """Enriched rows plus one placeholder row per missing interest stream."""
    cols = ["FOCUS_SPECIES", "WB", "SPECIES", "ANALYSIS_YR", "RUN_TYPE_STD", "POP_ID", "ESCAPEMENT"]
    existing = enriched.select(*cols).withColumn("INFILLED", F.lit(False))
    added = missing.select(
        "FOCUS_SPECIES",
        F.col("WATERBODY").alias("WB"),
        F.lit(species).alias("SPECIES"),
        F.lit(year).cast("int").alias("ANALYSIS_YR"),
        F.lit(run_type).alias("RUN_TYPE_STD"),
    )
    added = anti_null_safe(added, existing, ["FOCUS_SPECIES", "WB", "SPECIES", "ANALYSIS_YR", "RUN_TYPE_STD"])
    added = added.withColumns(
        {
            "POP_ID": F.lit(None).cast("bigint"),
            "ESCAPEMENT": F.lit(None).cast("double"),
            "INFILLED": F.lit(True),
        }
    ).select(*cols, "INFILLED")
    out = existing.unionByName(added)
    return out.withColumn("RUN_RANK", classify.rank_of(F.col("RUN_TYPE_STD"), RUN_TYPE_LEVELS)).select(
        *cols, "RUN_RANK", "INFILLED"
    )


def indicator_style(enriched: DataFrame) -> DataFrame:
    """Styling of each distinct indicator flag among enriched rows."""
    flags = enriched.select("IS_INDICATOR").distinct()
    face, width, colour = classify.indicator_style(F.col("IS_INDICATOR"))
    return flags.select("IS_INDICATOR", face.alias("FONT_FACE"), width.alias("LINE_WIDTH"), colour.alias("LINE_COLOR"))


def interest_coverage(
    interest: DataFrame, dsites: DataFrame, enriched: DataFrame, missing: DataFrame
) -> DataFrame:
    """For every interest entry: site rows, populations, surveyed years, missing flag."""
    keys = interest.select(squish_upper(F.col("WATERBODY")).alias("KEY"), "SPECIES").distinct()
    site_counts = dsites.groupBy(F.col("SYSTEM_SITE").alias("KEY")).agg(
        F.count(F.lit(1)).alias("N_SITE_ROWS"), F.countDistinct("POP_ID").alias("N_POPS")
    )
    years = enriched.groupBy(F.col("FOCUS_SPECIES").alias("SPECIES"), F.col("WB").alias("KEY")).agg(
        F.min("ANALYSIS_YR").alias("FIRST_YR"),
        F.max("ANALYSIS_YR").alias("LAST_YR"),
        F.countDistinct(F.when(F.col("ESCAPEMENT") > 0, F.col("ANALYSIS_YR"))).alias("N_YEARS_POSITIVE"),
    )
    miss = missing.select(
        F.col("FOCUS_SPECIES").alias("SPECIES"), F.col("WATERBODY").alias("KEY"), F.lit(True).alias("MISSING")
    )
    out = join_null_safe(keys, site_counts, ["KEY"], "left")
    out = join_null_safe(out, years, ["SPECIES", "KEY"], "left")
    out = join_null_safe(out, miss, ["SPECIES", "KEY"], "left")
    return out.select(
        "KEY",
        "SPECIES",
        F.coalesce("N_SITE_ROWS", F.lit(0)).cast("bigint").alias("N_SITE_ROWS"),
        F.coalesce("N_POPS", F.lit(0)).cast("bigint").alias("N_POPS"),
        "FIRST_YR",
        "LAST_YR",
        F.coalesce("N_YEARS_POSITIVE", F.lit(0)).cast("bigint").alias("N_YEARS_POSITIVE"),
        F.coalesce("MISSING", F.lit(False)).alias("MISSING"),
    )


def _enriched_sql() -> str:
    from redd.plans.sites import INTEREST_SITES_SQL
    from redd.plans.surveys import STANDARDISED_SURVEYS_SQL

    std = STANDARDISED_SURVEYS_SQL.replace(
        "SELECT POP_ID, ANALYSIS_YR, WATERBODY, SPECIES, SPAWNERS,",
        "SELECT AREA, GAZETTED_NAME, LOCAL_NAME_1, LOCAL_NAME_2, RUN_TYPE, ADULT_PRESENCE, ESTIMATE_CLASSIFICATION,"
        " POP_ID, ANALYSIS_YR, WATERBODY, SPECIES, SPAWNERS,",
    )
    return f"""
WITH std AS ({std}),
isites AS ({INTEREST_SITES_SQL}),
pops AS (SELECT DISTINCT FOCUS_SPECIES, POP_ID FROM isites),
rows AS (
  SELECT p.FOCUS_SPECIES, s.*, upper(s.WATERBODY) AS WB,
    CASE WHEN ANALYSIS_YR < 1995 THEN 'Historical' WHEN ANALYSIS_YR < 2005 THEN 'Transition' ELSE 'Recent' END AS EPOCH,
    CASE WHEN SPECIES <> 'Pink' THEN 'Normal' WHEN ANALYSIS_YR % 2 = 0 THEN 'Even' ELSE 'Odd' END AS YEAR_TYPE
  FROM std s JOIN pops p ON s.POP_ID IS NOT DISTINCT FROM p.POP_ID
  WHERE s.ESCAPEMENT IS NOT NULL AND s.SPECIES IN ('Chinook', 'Chum', 'Coho', 'Pink', 'Sockeye')
),
site_side AS (
  SELECT FOCUS_SPECIES, POP_ID, SPECIES_QUALIFIED, SPP_GROUP, CU_NAME, CU_INDEX, SYSTEM_SITE, IS_INDICATOR,
    CASE SPECIES_QUALIFIED WHEN 'PKE' THEN 'Even' WHEN 'PKO' THEN 'Odd' ELSE 'Normal' END AS YEAR_TYPE
  FROM isites
),
j AS (
  SELECT r.*, t.SYSTEM_SITE, t.SPECIES_QUALIFIED, t.SPP_GROUP, t.CU_INDEX, t.CU_NAME, t.IS_INDICATOR
  FROM rows r LEFT JOIN site_side t ON r.FOCUS_SPECIES = t.FOCUS_SPECIES
    AND r.POP_ID IS NOT DISTINCT FROM t.POP_ID AND r.YEAR_TYPE = t.YEAR_TYPE
),
m AS (
  SELECT *, max(ESCAPEMENT) OVER (PARTITION BY FOCUS_SPECIES, WB, POP_ID, SPP_GROUP) AS MAX_ESC,
    max(ESCAPEMENT) OVER (PARTITION BY FOCUS_SPECIES, WB, POP_ID, SPP_GROUP, EPOCH) AS MAX_ESC_EPOCH
  FROM j
)
SELECT FOCUS_SPECIES, AREA, POP_ID, ANALYSIS_YR, WB, GAZETTED_NAME, LOCAL_NAME_1, LOCAL_NAME_2, SPECIES, RUN_TYPE,
  RUN_TYPE_STD, ESCAPEMENT, Z, ADULT_PRESENCE, ESTIMATE_CLASSIFICATION, EPOCH, YEAR_TYPE, SYSTEM_SITE,
  SPECIES_QUALIFIED, SPP_GROUP, CU_INDEX, CU_NAME, IS_INDICATOR, MAX_ESC, ESCAPEMENT / nullif(MAX_ESC, 0) AS PMAX,
  MAX_ESC_EPOCH, ESCAPEMENT / nullif(MAX_ESC_EPOCH, 0) AS PMAX_EPOCH
FROM m
"""


# Enriched survey rows as SQL over the tables (default run list and cuts).
ENRICHED_SURVEYS_SQL = _enriched_sql()

MISSING_STREAMS_SQL = f"""
SELECT DISTINCT SPECIES AS FOCUS_SPECIES, upper(trim(regexp_replace(WATERBODY, '\\s+', ' ', 'g'))) AS WATERBODY
FROM interest_streams i
WHERE SPECIES IN ('Chinook', 'Coho', 'Chum', 'Sockeye', 'Steelhead')
  AND NOT EXISTS (SELECT 1 FROM ({ENRICHED_SURVEYS_SQL}) e
                  WHERE e.FOCUS_SPECIES = i.SPECIES AND e.WB = upper(trim(regexp_replace(i.WATERBODY, '\\s+', ' ', 'g'))))
"""

POPULATION_MAXIMA_SQL = f"""
SELECT FOCUS_SPECIES, WB, POP_ID, SPP_GROUP, EPOCH, max(MAX_ESC) AS MAX_ESC, max(ESCAPEMENT) AS MAX_ESC_EPOCH,
  count(DISTINCT ANALYSIS_YR) AS N_YEARS
FROM ({ENRICHED_SURVEYS_SQL}) GROUP BY FOCUS_SPECIES, WB, POP_ID, SPP_GROUP, EPOCH
"""

EPOCH_MEAN_RETURNS_SQL = f"""
SELECT FOCUS_SPECIES, WB, POP_ID, SPP_GROUP, EPOCH, count(*) AS N, avg(ESCAPEMENT) AS MEAN_ESC,
  avg(PMAX) AS MEAN_PMAX, avg(PMAX_EPOCH) AS MEAN_PMAX_EPOCH
FROM ({ENRICHED_SURVEYS_SQL}) GROUP BY FOCUS_SPECIES, WB, POP_ID, SPP_GROUP, EPOCH
"""

EPOCH_CROSSTAB_SQL = f"""
SELECT FOCUS_SPECIES, WB, POP_ID,
  nullif(count(*) FILTER (WHERE EPOCH = 'Historical'), 0) AS HISTORICAL,
  nullif(count(*) FILTER (WHERE EPOCH = 'Transition'), 0) AS TRANSITION,
  nullif(count(*) FILTER (WHERE EPOCH = 'Recent'), 0) AS RECENT
FROM ({ENRICHED_SURVEYS_SQL}) GROUP BY FOCUS_SPECIES, WB, POP_ID
"""

CU_WINDOW_MEANS_SQL = f"""
SELECT FOCUS_SPECIES, SPP_GROUP, CU_INDEX,
  avg(ESCAPEMENT) FILTER (WHERE ANALYSIS_YR >= 2019) AS MEAN5Y, count(*) FILTER (WHERE ANALYSIS_YR >= 2019) AS N5Y,
  count(DISTINCT POP_ID) FILTER (WHERE ANALYSIS_YR >= 2019) AS N_POPS5Y,
  avg(ESCAPEMENT) FILTER (WHERE ANALYSIS_YR >= 2009) AS MEAN15Y, count(*) FILTER (WHERE ANALYSIS_YR >= 2009) AS N15Y,
  count(DISTINCT POP_ID) FILTER (WHERE ANALYSIS_YR >= 2009) AS N_POPS15Y
FROM ({ENRICHED_SURVEYS_SQL}) GROUP BY FOCUS_SPECIES, SPP_GROUP, CU_INDEX
"""

COVERAGE_SUMMARY_SQL = f"""
WITH u AS (
  SELECT FOCUS_SPECIES, SPECIES, SPP_GROUP, EPOCH, WB, POP_ID, count(DISTINCT ANALYSIS_YR) AS n_years,
    min(ANALYSIS_YR) AS first, max(ANALYSIS_YR) AS last, bool_or(ESCAPEMENT > 0) AS monitored
  FROM ({ENRICHED_SURVEYS_SQL}) GROUP BY ALL
)
SELECT FOCUS_SPECIES, SPECIES, SPP_GROUP, EPOCH, count(*) AS N_UNITS, count(DISTINCT POP_ID) AS N_POPS,
  min(first) AS START, max(last) AS "END", count(DISTINCT POP_ID) FILTER (WHERE monitored) AS N_MONITORED,
  sum(n_years) AS EFFORT
FROM u GROUP BY FOCUS_SPECIES, SPECIES, SPP_GROUP, EPOCH
"""

INDICATOR_STYLE_SQL = f"""
SELECT DISTINCT IS_INDICATOR,
  CASE WHEN IS_INDICATOR = 'Y' THEN 'bold' WHEN IS_INDICATOR IS NOT NULL THEN 'plain' END AS FONT_FACE,
  CASE WHEN IS_INDICATOR = 'Y' THEN 0.5 WHEN IS_INDICATOR IS NOT NULL THEN 0.25 END AS LINE_WIDTH,
  CASE WHEN IS_INDICATOR = 'Y' THEN 'grey60' WHEN IS_INDICATOR IS NOT NULL THEN 'grey92' END AS LINE_COLOR
FROM ({ENRICHED_SURVEYS_SQL})
"""

POPULATION_QUALIFIER_JOIN_SQL = f"""
WITH std AS ({{std}}),
rows AS (
  SELECT POP_ID, ANALYSIS_YR, SPECIES, ESCAPEMENT,
    CASE WHEN SPECIES <> 'Pink' THEN 'Normal' WHEN ANALYSIS_YR % 2 = 0 THEN 'Even' ELSE 'Odd' END AS YEAR_TYPE
  FROM std WHERE ESCAPEMENT IS NOT NULL AND SPECIES IN ('Chinook', 'Chum', 'Coho', 'Pink', 'Sockeye')
),
g AS (SELECT *, CASE SPECIES_QUALIFIED WHEN 'PKE' THEN 'Even' WHEN 'PKO' THEN 'Odd' ELSE 'Normal' END AS YEAR_TYPE
      FROM ({{groups}}))
SELECT r.POP_ID, r.ANALYSIS_YR, r.SPECIES, r.ESCAPEMENT, r.YEAR_TYPE, g.SYSTEM_SITE, g.SPECIES_QUALIFIED, g.SPP_GROUP, g.CU_INDEX
FROM rows r LEFT JOIN g ON r.POP_ID IS NOT DISTINCT FROM g.POP_ID AND r.YEAR_TYPE = g.YEAR_TYPE
"""


def _qualifier_sql() -> str:
    from redd.plans.sites import SITE_SPECIES_GROUPS_SQL
    from redd.plans.surveys import STANDARDISED_SURVEYS_SQL

    return POPULATION_QUALIFIER_JOIN_SQL.replace("{std}", STANDARDISED_SURVEYS_SQL).replace(
        "{groups}", SITE_SPECIES_GROUPS_SQL
    )


POPULATION_QUALIFIER_JOIN_SQL = _qualifier_sql()

INTEREST_COVERAGE_SQL = f"""
WITH k AS (SELECT DISTINCT upper(trim(regexp_replace(WATERBODY, '\\s+', ' ', 'g'))) AS KEY, SPECIES FROM interest_streams),
d AS ({{sites}}),
sc AS (SELECT SYSTEM_SITE AS KEY, count(*) AS N_SITE_ROWS, count(DISTINCT POP_ID) AS N_POPS FROM d GROUP BY SYSTEM_SITE),
e AS ({ENRICHED_SURVEYS_SQL}),
y AS (SELECT FOCUS_SPECIES AS SPECIES, WB AS KEY, min(ANALYSIS_YR) AS FIRST_YR, max(ANALYSIS_YR) AS LAST_YR,
        count(DISTINCT ANALYSIS_YR) FILTER (WHERE ESCAPEMENT > 0) AS N_YEARS_POSITIVE FROM e GROUP BY ALL),
m AS ({MISSING_STREAMS_SQL})
SELECT k.KEY, k.SPECIES, coalesce(sc.N_SITE_ROWS, 0) AS N_SITE_ROWS, coalesce(sc.N_POPS, 0) AS N_POPS,
  y.FIRST_YR, y.LAST_YR, coalesce(y.N_YEARS_POSITIVE, 0) AS N_YEARS_POSITIVE,
  EXISTS (SELECT 1 FROM m WHERE m.FOCUS_SPECIES = k.SPECIES AND m.WATERBODY = k.KEY) AS MISSING
FROM k LEFT JOIN sc ON sc.KEY = k.KEY LEFT JOIN y ON y.SPECIES = k.SPECIES AND y.KEY = k.KEY
"""


def _coverage_sql() -> str:
    from redd.plans.sites import DISTINCT_SITES_SQL

    return INTEREST_COVERAGE_SQL.replace("{sites}", DISTINCT_SITES_SQL)


INTEREST_COVERAGE_SQL = _coverage_sql()

INFILL_MISSING_SQL = f"""
WITH e AS ({ENRICHED_SURVEYS_SQL}),
m AS ({MISSING_STREAMS_SQL}),
rows AS (
  SELECT FOCUS_SPECIES, WB, SPECIES, ANALYSIS_YR, RUN_TYPE_STD, POP_ID, ESCAPEMENT, false AS INFILLED FROM e
  UNION ALL
  SELECT FOCUS_SPECIES, WATERBODY, 'Chinook', 2020, 'Fall', NULL, NULL, true FROM m
  WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.FOCUS_SPECIES = m.FOCUS_SPECIES AND e.WB = m.WATERBODY
                    AND e.SPECIES = 'Chinook' AND e.ANALYSIS_YR = 2020 AND e.RUN_TYPE_STD = 'Fall')
)
SELECT FOCUS_SPECIES, WB, SPECIES, ANALYSIS_YR, RUN_TYPE_STD, POP_ID, ESCAPEMENT,
  CASE RUN_TYPE_STD WHEN 'Early and Summer' THEN 1 WHEN 'Spring' THEN 2 WHEN 'Summer' THEN 3 WHEN 'Fall' THEN 4 END AS RUN_RANK,
  INFILLED
FROM rows
"""

# Stream entries of the species focus groups: one per distinct stream-population key.
STREAM_ENTRIES_SQL = f"""
SELECT FOCUS_SPECIES AS FOCUS_GROUP, AREA, WB, GAZETTED_NAME, LOCAL_NAME_1, LOCAL_NAME_2, SYSTEM_SITE, RUN_TYPE, POP_ID,
  CU_INDEX, CU_NAME, SPECIES_QUALIFIED, IS_INDICATOR, bool_or(ESCAPEMENT > 0) AS ESC_AVAILABLE
FROM ({ENRICHED_SURVEYS_SQL}) WHERE SPECIES = FOCUS_SPECIES
GROUP BY ALL
"""

DUPLICATE_STREAM_NAMES_SQL = f"""
SELECT FOCUS_GROUP, WB, count(*) AS N FROM ({STREAM_ENTRIES_SQL}) GROUP BY FOCUS_GROUP, WB HAVING count(*) >= 2
"""

MULTI_RUN_TYPE_STREAMS_SQL = f"""
SELECT FOCUS_GROUP, WB, count(*) AS N_RUN_TYPES
FROM (SELECT DISTINCT FOCUS_GROUP, WB, RUN_TYPE FROM ({STREAM_ENTRIES_SQL}))
GROUP BY FOCUS_GROUP, WB HAVING count(*) >= 2
"""

NAME_MISMATCH_AUDIT_SQL = f"""
SELECT FOCUS_GROUP, WB, SYSTEM_SITE, POP_ID, RUN_TYPE FROM ({STREAM_ENTRIES_SQL})
WHERE WB IS NOT NULL AND SYSTEM_SITE IS NOT NULL AND WB <> SYSTEM_SITE
"""
