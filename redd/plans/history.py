"""Returns over the years: units, watersheds, trends, gaps in monitoring, and changes between releases.

All but the gaps work on current versions, one row per population and year.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redd.functions import classify, returns
from redd.operators.joins import bounded_broadcast, join_null_safe, semi_null_safe
from redd.plans.merge import KEY, PRIORITY, current_versions, version_order
from redd.plans.surveys import TOTAL_RETURN_NEW_SQL_EXPR
from redd.schemas import ENRICHED_SPECIES, SURVEY_COLUMNS, WINDOW_FROM_15
from redd.session import cut_lineage
from redd.sources.tables import read_surveys, read_table

UNIT = ["SPECIES_QUALIFIED", "CU_INDEX"]


def current_returns(surveys: DataFrame) -> DataFrame:
    """POP_ID, ANALYSIS_YR, SPECIES and RETURN of every current row that has a return.

    The first columns of the version order nearly always decide, so only these and the two
    values are compared. Whole rows are compared for population-years where versions with other values tie in them.
    """
    values = surveys.select(*KEY, *PRIORITY, "SPECIES", returns.total_return_recalc().alias("RETURN"))
    # Equal for equal values only. The hash skips nulls, so it also takes which values are missing.
    mark = F.xxhash64(F.isnull("SPECIES"), F.isnull("RETURN"), "SPECIES", "RETURN")
    best = values.groupBy(*KEY).agg(
        F.max(F.struct(*PRIORITY, mark.alias("MARK"), "SPECIES", "RETURN")).alias("BEST"),
        F.max(F.struct(*PRIORITY, F.bitwise_not(mark).alias("MARK"))).alias("LEAST"),
    )
    best = best.select(*KEY, "BEST.SPECIES", "BEST.RETURN", (F.col("BEST.MARK") != F.bitwise_not("LEAST.MARK")).alias("TIED"))
    best = cut_lineage(best.where("TIED or RETURN is not null"), "current-returns")
    tied = bounded_broadcast(best.where("TIED").select(*KEY))
    resolved = current_versions(semi_null_safe(surveys, tied, KEY)).select(*KEY, "SPECIES", returns.total_return_recalc().alias("RETURN"))
    return best.where("not TIED").drop("TIED").unionByName(resolved.where("RETURN is not null"))


def plausible(value: Column) -> Column:
    """Whether a return is a finite number of 0 or more."""
    return (value >= 0) & (value < float("inf"))


def unit_rows(surveys: DataFrame, sites: DataFrame) -> DataFrame:
    """Returns of the populations of each conservation unit, once in each unit whose code fits the year.

    A population may belong to several units, and a Pink one to an even-year and an odd-year unit.
    """
    rows = current_returns(surveys).where(F.col("SPECIES").isin(*ENRICHED_SPECIES))
    rows = rows.withColumn("YEAR_TYPE", classify.year_type(F.col("SPECIES"), F.col("ANALYSIS_YR")))
    units = sites.where("FULL_CU_IN <> ''").select("SPECIES_QUALIFIED", F.col("FULL_CU_IN").alias("CU_INDEX"), "POP_ID").distinct()
    units = units.withColumn("YEAR_TYPE", classify.year_type_from_code(F.col("SPECIES_QUALIFIED")))
    return join_null_safe(rows, units, ["POP_ID", "YEAR_TYPE"], "inner").select(*UNIT, "POP_ID", "ANALYSIS_YR", "RETURN")


def expanded_returns(rows: DataFrame) -> DataFrame:
    """Yearly returns of units, expanded for the populations that weren't counted in the year.

    A population stands for its mean over all its counted years. The share of a
    year is what the counted populations' means make up of all populations' means.
    """
    means = rows.groupBy(*UNIT, "POP_ID").agg(F.avg("RETURN").alias("MEAN"))
    totals = means.groupBy(*UNIT).agg(F.count("*").alias("N_POPS"), F.sum("MEAN").alias("ALL_MEANS"))
    years = join_null_safe(rows, means, [*UNIT, "POP_ID"], "inner").groupBy(*UNIT, "ANALYSIS_YR")
    years = years.agg(F.count("*").alias("N_COUNTED"), F.sum("RETURN").alias("RETURN_COUNTED"), F.sum("MEAN").alias("MEANS"))
    # The same means, summed in another order, can differ in the last digit.
    share = F.when(F.col("N_COUNTED") == F.col("N_POPS"), F.lit(1.0)).otherwise(F.try_divide("MEANS", "ALL_MEANS"))
    found = join_null_safe(years, totals, UNIT, "inner").withColumn("SHARE", F.when(F.col("ALL_MEANS") != 0, share))
    expanded = F.when(F.col("SHARE") > 0, F.col("RETURN_COUNTED") / F.col("SHARE"))
    return found.select(*UNIT, "ANALYSIS_YR", "N_COUNTED", "N_POPS", "RETURN_COUNTED", "SHARE", expanded.alias("RETURN_EXPANDED"))


def unit_annual_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly return of every conservation unit, comparable between years although some populations went uncounted."""
    return expanded_returns(unit_rows(read_surveys(spark, data_dir), read_table(spark, data_dir, "system_sites")))


def gaps(surveys: DataFrame) -> DataFrame:
    """Stretches of years without a reported return, after each population's first one.

    Only the years with rows are looked at, never a full grid. A reported year
    and the unreported ones up to the next form a run; what lies between two runs' first years is a gap.
    """
    reported = returns.total_return_recalc().isNotNull()
    years = surveys.where("POP_ID is not null and ANALYSIS_YR is not null").groupBy(*KEY).agg(F.bool_or(reported).alias("REPORTED"))
    last = surveys.agg(F.max("ANALYSIS_YR").alias("LAST_OF_ALL"))
    order = Window.partitionBy("POP_ID").orderBy("ANALYSIS_YR")
    runs = years.withColumn("RUN", F.sum(F.col("REPORTED").cast("int")).over(order)).where("RUN > 0")
    runs = runs.groupBy("POP_ID", "RUN").agg(F.min("ANALYSIS_YR").alias("YR"), F.count_if(~F.col("REPORTED")).alias("N_VISITED"))
    runs = runs.withColumn("NEXT", F.lead("YR").over(Window.partitionBy("POP_ID").orderBy("RUN")))
    found = runs.join(F.broadcast(last)).select(
        "POP_ID",
        (F.col("YR") + 1).alias("FIRST_YR"),
        F.coalesce(F.col("NEXT") - 1, "LAST_OF_ALL").alias("LAST_YR"),
        "N_VISITED",
        F.col("NEXT").isNull().alias("ONGOING"),
    )
    length = F.col("LAST_YR") - F.col("FIRST_YR") + 1
    return found.where(length > 0).select("POP_ID", "FIRST_YR", "LAST_YR", length.alias("N_YEARS"), "N_VISITED", "ONGOING")


def monitoring_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of years in which a once-monitored population has no reported return."""
    return gaps(read_surveys(spark, data_dir))


def release_changes(surveys: DataFrame, old: date, new: date) -> DataFrame:
    """Population-years that are new or have another return in the release of ``new``, compared with that of ``old``.

    A release holds the rows created before its date. Both states come from one
    scan, as the greatest version created before each date.
    """

    def before(day: date) -> Column:
        # Timestamps are taken as written, whatever the session's time zone.
        start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        return F.col("CREATED_DTT") < F.timestamp_seconds(F.lit(int(start.timestamp())))

    # The return depends on the other columns, so at the end it doesn't change which version is the greatest.
    rows = surveys.where(before(new)).withColumn("RETURN", returns.total_return_recalc())
    version = version_order("RETURN")
    both = rows.groupBy(*KEY).agg(F.max(F.when(before(old), version)).alias("OLD"), F.max(version).alias("NEW"))
    change = F.when(F.col("OLD").isNull(), "Added").when(~F.col("OLD.RETURN").eqNullSafe(F.col("NEW.RETURN")), "Revised")
    found = both.select(
        *KEY,
        "NEW.WATERBODY",
        "NEW.SPECIES",
        change.alias("CHANGE"),
        F.col("OLD.RETURN").alias("OLD_RETURN"),
        F.col("NEW.RETURN").alias("NEW_RETURN"),
        (F.col("NEW.RETURN") - F.col("OLD.RETURN")).alias("DIFF"),
    )
    return found.where("CHANGE is not null")


def extract_release_changes(
    spark: SparkSession, data_dir: str, old: date = date(2023, 9, 6), new: date = date(2024, 1, 10)
) -> DataFrame:
    """New and revised population-years between two dated releases of the survey extract."""
    return release_changes(read_surveys(spark, data_dir), old, new)


def yearly_change(year: Column, value: Column) -> Column:
    """Aggregate: the factor by which a value changes from year to year, by a straight line through its logarithms.

    NULL under two years. Equal values give exactly 1.
    """
    slope = F.regr_slope(F.log1p(value), year.cast("double"))
    return F.when(F.count(value) > 1, F.when(F.min(value) == F.max(value), F.lit(1.0)).otherwise(F.exp(slope)))


def population_trends(spark: SparkSession, data_dir: str, since: int = WINDOW_FROM_15) -> DataFrame:
    """Yearly rate of change of every population's return, over the recent window and the whole record.

    The even and odd years of a Pink population are separate lines.
    """
    rows = current_returns(read_surveys(spark, data_dir)).where(plausible(F.col("RETURN")))
    rows = rows.withColumn("YEAR_TYPE", classify.year_type(F.col("SPECIES"), F.col("ANALYSIS_YR")))
    year, value = F.col("ANALYSIS_YR"), F.col("RETURN")
    recent = F.when(year >= since, value)
    return rows.groupBy("POP_ID", "SPECIES", "YEAR_TYPE").agg(
        F.count(recent).alias("N15Y"),
        yearly_change(year, recent).alias("CHANGE15Y"),
        F.count(value).alias("N_ALL"),
        yearly_change(year, value).alias("CHANGE_ALL"),
    )


def watersheds(code: Column) -> Column:
    """All watersheds that a code lies in, from the largest: its leading runs of segments, without closing zeros."""
    segments = F.split(F.regexp_replace(code, "(^|-)0+(-0+)*$", ""), "-")
    runs = F.transform(F.sequence(F.lit(1), F.array_size(segments)), lambda n: F.array_join(F.slice(segments, 1, n), "-"))
    return F.filter(runs, lambda name: name != "")


def watershed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly return of every watershed and species, each including all the waters within it."""
    sites = read_table(spark, data_dir, "system_sites").where("POP_ID is not null")
    codes = sites.select("POP_ID", "FWA_WATERSHED_CDE").distinct()
    members = codes.select("POP_ID", F.explode(watersheds(F.col("FWA_WATERSHED_CDE"))).alias("WATERSHED")).distinct()
    rows = current_returns(read_surveys(spark, data_dir)).join(members, "POP_ID")
    found = rows.groupBy("WATERSHED", "SPECIES", "ANALYSIS_YR").agg(F.count("*").alias("N_POPS"), F.sum("RETURN").alias("TOTAL_RETURN"))
    level = F.array_size(F.split("WATERSHED", "-"))
    return found.select("WATERSHED", "SPECIES", "ANALYSIS_YR", level.alias("LEVEL"), "N_POPS", "TOTAL_RETURN")


# Reference SQL (DuckDB) of the queries above.

_RETURN_SQL_EXPR = f"coalesce({TOTAL_RETURN_NEW_SQL_EXPR}, TOTAL_RETURN_TO_RIVER)"
_VERSION_SQL_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in PRIORITY + [c for c in SURVEY_COLUMNS if c not in PRIORITY + KEY])
_CURRENT_SQL = f"""
SELECT POP_ID, ANALYSIS_YR, SPECIES, WATERBODY, {_RETURN_SQL_EXPR} AS RETURN FROM survey_records {{where}}
QUALIFY row_number() OVER (PARTITION BY POP_ID, ANALYSIS_YR ORDER BY {_VERSION_SQL_ORDER}) = 1
"""
CURRENT_RETURNS_SQL = _CURRENT_SQL.replace("{where}", "")

UNIT_ANNUAL_RETURNS_SQL = f"""
WITH u AS (SELECT DISTINCT SPECIES_QUALIFIED, FULL_CU_IN AS CU_INDEX, POP_ID FROM system_sites WHERE FULL_CU_IN <> ''),
r AS (
  SELECT u.*, ANALYSIS_YR, RETURN FROM ({CURRENT_RETURNS_SQL}) c JOIN u ON u.POP_ID IS NOT DISTINCT FROM c.POP_ID
    AND CASE SPECIES_QUALIFIED WHEN 'PKE' THEN SPECIES = 'Pink' AND ANALYSIS_YR % 2 = 0
             WHEN 'PKO' THEN SPECIES = 'Pink' AND ANALYSIS_YR % 2 = 1 ELSE SPECIES <> 'Pink' END
  WHERE RETURN IS NOT NULL AND SPECIES IN ('Chinook', 'Chum', 'Coho', 'Pink', 'Sockeye')
),
m AS (SELECT SPECIES_QUALIFIED, CU_INDEX, POP_ID, avg(RETURN) AS MEAN FROM r GROUP BY ALL),
t AS (SELECT SPECIES_QUALIFIED, CU_INDEX, count(*) AS N_POPS, sum(MEAN) AS TOTAL FROM m GROUP BY ALL),
y AS (
  SELECT r.SPECIES_QUALIFIED, r.CU_INDEX, ANALYSIS_YR, count(*) AS N_COUNTED, sum(RETURN) AS RETURN_COUNTED, sum(MEAN) AS MEANS
  FROM r JOIN m ON m.SPECIES_QUALIFIED IS NOT DISTINCT FROM r.SPECIES_QUALIFIED AND m.CU_INDEX = r.CU_INDEX
    AND m.POP_ID IS NOT DISTINCT FROM r.POP_ID
  GROUP BY ALL
)
SELECT y.SPECIES_QUALIFIED, y.CU_INDEX, ANALYSIS_YR, N_COUNTED, N_POPS, RETURN_COUNTED,
  CASE WHEN TOTAL <> 0 THEN MEANS / TOTAL END AS SHARE,
  CASE WHEN TOTAL <> 0 AND MEANS / TOTAL > 0 THEN RETURN_COUNTED / (MEANS / TOTAL) END AS RETURN_EXPANDED
FROM y JOIN t ON t.SPECIES_QUALIFIED IS NOT DISTINCT FROM y.SPECIES_QUALIFIED AND t.CU_INDEX = y.CU_INDEX
"""

MONITORING_GAPS_SQL = f"""
WITH y AS (SELECT POP_ID, ANALYSIS_YR AS YR, bool_or({_RETURN_SQL_EXPR} IS NOT NULL) AS REPORTED FROM survey_records GROUP BY ALL),
span AS (
  SELECT POP_ID, unnest(range(min(YR) FILTER (WHERE REPORTED), (SELECT max(ANALYSIS_YR) + 1 FROM survey_records))) AS YR
  FROM y GROUP BY POP_ID
),
open AS (
  SELECT s.POP_ID, s.YR, y.YR IS NOT NULL AS VISITED, s.YR - row_number() OVER (PARTITION BY s.POP_ID ORDER BY s.YR) AS RUN
  FROM span s LEFT JOIN y ON y.POP_ID = s.POP_ID AND y.YR = s.YR WHERE NOT coalesce(REPORTED, false)
)
SELECT POP_ID, min(YR)::INT AS FIRST_YR, max(YR)::INT AS LAST_YR, count(*)::INT AS N_YEARS, count(*) FILTER (WHERE VISITED) AS N_VISITED,
  max(YR) = (SELECT max(ANALYSIS_YR) FROM survey_records) AS ONGOING
FROM open GROUP BY POP_ID, RUN
"""

EXTRACT_RELEASE_CHANGES_SQL = f"""
WITH o AS ({_CURRENT_SQL.replace("{where}", "WHERE CREATED_DTT < DATE '2023-09-06'")}),
n AS ({_CURRENT_SQL.replace("{where}", "WHERE CREATED_DTT < DATE '2024-01-10'")})
SELECT n.POP_ID, n.ANALYSIS_YR, n.WATERBODY, n.SPECIES, CASE WHEN o.POP_ID IS NULL THEN 'Added' ELSE 'Revised' END AS CHANGE,
  o.RETURN AS OLD_RETURN, n.RETURN AS NEW_RETURN, n.RETURN - o.RETURN AS DIFF
FROM n LEFT JOIN o ON o.POP_ID = n.POP_ID AND o.ANALYSIS_YR = n.ANALYSIS_YR
WHERE o.POP_ID IS NULL OR o.RETURN IS DISTINCT FROM n.RETURN
"""

POPULATION_TRENDS_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN SPECIES <> 'Pink' THEN 'Normal' WHEN ANALYSIS_YR % 2 = 0 THEN 'Even' ELSE 'Odd' END AS YEAR_TYPE, ln(RETURN + 1) AS Y
  FROM ({CURRENT_RETURNS_SQL}) WHERE RETURN >= 0 AND isfinite(RETURN)
)
SELECT POP_ID, SPECIES, YEAR_TYPE, count(*) FILTER (WHERE ANALYSIS_YR >= 2009) AS N15Y,
  CASE WHEN count(*) FILTER (WHERE ANALYSIS_YR >= 2009) > 1
       THEN exp(regr_slope(Y, ANALYSIS_YR) FILTER (WHERE ANALYSIS_YR >= 2009)) END AS CHANGE15Y,
  count(*) AS N_ALL, CASE WHEN count(*) > 1 THEN exp(regr_slope(Y, ANALYSIS_YR)) END AS CHANGE_ALL
FROM r GROUP BY POP_ID, SPECIES, YEAR_TYPE
"""

WATERSHED_RETURNS_SQL = f"""
WITH c AS (
  SELECT DISTINCT POP_ID, string_split(regexp_replace(FWA_WATERSHED_CDE, '(^|-)0+(-0+)*$', ''), '-') AS PARTS
  FROM system_sites WHERE POP_ID IS NOT NULL
),
m AS (
  SELECT DISTINCT POP_ID, LEVEL, array_to_string(PARTS[1:LEVEL], '-') AS WATERSHED
  FROM (SELECT *, unnest(range(1, len(PARTS) + 1)) AS LEVEL FROM c)
)
SELECT WATERSHED, SPECIES, ANALYSIS_YR, LEVEL::INT AS LEVEL, count(*) AS N_POPS, sum(RETURN) AS TOTAL_RETURN
FROM ({CURRENT_RETURNS_SQL}) JOIN m USING (POP_ID) WHERE RETURN IS NOT NULL AND WATERSHED <> '' GROUP BY ALL
"""
