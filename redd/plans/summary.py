"""Recent window means of reported returns per stream, area and species.

One pass over the survey rows: a partial aggregate per (AREA, WATERBODY,
SPECIES) carries the sum, non-NULL count and "window has rows" flag of both
windows (map-side combined, so a hot stream shrinks to one row per task
before the shuffle). A window over the small aggregated table then adds the
areas of one stream and species together, because the means are per stream
and species while the rows are per area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redd.functions.text import squish_upper
from redd.operators.joins import bounded_broadcast, join_null_safe, semi_null_safe
from redd.schemas import WINDOW_FROM_5, WINDOW_FROM_15
from redd.sources.tables import read_interest, read_members, read_surveys

SUMMARY_COLUMNS = ["AREA", "WATERBODY", "SPECIES", "MEAN5Y", "N5Y", "MEAN15Y", "N15Y"]


def member_site_names(members: DataFrame) -> DataFrame:
    """Distinct member site names, compared exactly; NULL names form one row."""
    return members.select("SYSTEM_SITE").distinct()


def window_partials(surveys: DataFrame, from5: int = WINDOW_FROM_5, from15: int = WINDOW_FROM_15) -> DataFrame:
    """Per (AREA, WATERBODY, SPECIES): sum, non-NULL count and has-rows flag
    of both windows. All three are combinable, so this is the map-side
    combined first step of the window means (and the state of the stream)."""
    x = F.col("TOTAL_RETURN_TO_RIVER")
    yr = F.col("ANALYSIS_YR")
    in5, in15 = yr >= F.lit(from5), yr >= F.lit(from15)
    return surveys.groupBy("AREA", "WATERBODY", "SPECIES").agg(
        F.sum(F.when(in5, x)).alias("s5"),
        F.count(F.when(in5, x)).alias("c5"),
        F.max(in5.cast("int")).alias("h5"),
        F.sum(F.when(in15, x)).alias("s15"),
        F.count(F.when(in15, x)).alias("c15"),
        F.max(in15.cast("int")).alias("h15"),
    )


def combine_partials(per_area: DataFrame) -> DataFrame:
    """Window means per stream and species from the per-area partials, one
    row per (AREA, WATERBODY, SPECIES). A window with rows but no value gives
    N = 0 and MEAN NULL; a window without rows gives both NULL."""
    stream = Window.partitionBy("WATERBODY", "SPECIES")
    out = per_area
    for tag, s, c, h in (("5Y", "s5", "c5", "h5"), ("15Y", "s15", "c15", "h15")):
        n = F.when(F.max(h).over(stream) == 1, F.sum(c).over(stream))
        out = out.withColumn(f"N{tag}", n).withColumn(
            f"MEAN{tag}", F.when(F.col(f"N{tag}") > 0, F.sum(s).over(stream) / F.col(f"N{tag}"))
        )
    return out.select(*SUMMARY_COLUMNS)


def window_means(surveys: DataFrame, from5: int = WINDOW_FROM_5, from15: int = WINDOW_FROM_15) -> DataFrame:
    """Mean and count of non-NULL reported returns in two recent windows,
    one row per distinct (AREA, WATERBODY, SPECIES)."""
    return combine_partials(window_partials(surveys, from5, from15))


def escapement_summary_df(
    surveys: DataFrame, members: DataFrame, from5: int = WINDOW_FROM_5, from15: int = WINDOW_FROM_15
) -> DataFrame:
    """Window means for the streams named on the member site sheet.

    The member filter is an exact (null-safe) semi-join on the stream name;
    the distinct name list is broadcast only when its size is checked small.
    """
    cols = surveys.select("AREA", "WATERBODY", "SPECIES", "ANALYSIS_YR", "TOTAL_RETURN_TO_RIVER")
    names = bounded_broadcast(member_site_names(members).withColumnRenamed("SYSTEM_SITE", "WATERBODY"))
    return window_means(semi_null_safe(cols, names, ["WATERBODY"]), from5, from15)


def escapement_summary(
    spark: SparkSession, data_dir: str, from5: int = WINDOW_FROM_5, from15: int = WINDOW_FROM_15
) -> DataFrame:
    """Mean reported return over the recent 5- and 15-year windows for every
    stream, area and species of the member sites."""
    return escapement_summary_df(read_surveys(spark, data_dir), read_members(spark, data_dir), from5, from15)


def all_streams_window_means(
    spark: SparkSession, data_dir: str, from5: int = WINDOW_FROM_5, from15: int = WINDOW_FROM_15
) -> DataFrame:
    """The same window means for every stream of the whole extract."""
    surveys = read_surveys(spark, data_dir).select(
        "AREA", "WATERBODY", "SPECIES", "ANALYSIS_YR", "TOTAL_RETURN_TO_RIVER"
    )
    return window_means(surveys, from5, from15)


def interest_average_check(spark: SparkSession, data_dir: str, from5: int = WINDOW_FROM_5) -> DataFrame:
    """Compare each interest entry's stated recent average with the
    recomputed 5-year mean of reported returns of the member sites."""
    summary = escapement_summary(spark, data_dir, from5=from5)
    means = summary.select(F.col("WATERBODY").alias("KEY"), "SPECIES", "MEAN5Y").distinct()
    interest = read_interest(spark, data_dir).where(F.col("Average09").isNotNull())
    rows = interest.select(
        squish_upper(F.col("WATERBODY")).alias("KEY"), "SPECIES", F.col("Average09").alias("AVERAGE09")
    )
    joined = join_null_safe(rows, means, ["KEY", "SPECIES"], "left")
    diff = F.col("AVERAGE09") - F.col("MEAN5Y")
    return joined.select(
        "KEY",
        "SPECIES",
        "AVERAGE09",
        "MEAN5Y",
        diff.alias("DIFF"),
        (F.abs(diff) <= 1).alias("WITHIN_1"),
    )


def member_site_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct site names of the member sheet, the stream filter of the summary."""
    return member_site_names(read_members(spark, data_dir))


ESCAPEMENT_SUMMARY_SQL = """
WITH kept AS (
  SELECT AREA, WATERBODY, SPECIES, ANALYSIS_YR, TOTAL_RETURN_TO_RIVER AS x
  FROM survey_records s
  WHERE EXISTS (SELECT 1 FROM member_sites m WHERE m.SYSTEM_SITE IS NOT DISTINCT FROM s.WATERBODY)
),
stocks AS (SELECT DISTINCT AREA, WATERBODY, SPECIES FROM kept),
w5 AS (SELECT WATERBODY, SPECIES, avg(x) AS MEAN5Y, count(x) AS N5Y FROM kept WHERE ANALYSIS_YR >= 2019 GROUP BY WATERBODY, SPECIES),
w15 AS (SELECT WATERBODY, SPECIES, avg(x) AS MEAN15Y, count(x) AS N15Y FROM kept WHERE ANALYSIS_YR >= 2009 GROUP BY WATERBODY, SPECIES)
SELECT s.AREA, s.WATERBODY, s.SPECIES, w5.MEAN5Y, w5.N5Y, w15.MEAN15Y, w15.N15Y
FROM stocks s
LEFT JOIN w5 ON w5.WATERBODY IS NOT DISTINCT FROM s.WATERBODY AND w5.SPECIES IS NOT DISTINCT FROM s.SPECIES
LEFT JOIN w15 ON w15.WATERBODY IS NOT DISTINCT FROM s.WATERBODY AND w15.SPECIES IS NOT DISTINCT FROM s.SPECIES
"""

ALL_STREAMS_WINDOW_MEANS_SQL = """
WITH kept AS (
  SELECT AREA, WATERBODY, SPECIES, ANALYSIS_YR, TOTAL_RETURN_TO_RIVER AS x FROM survey_records
),
stocks AS (SELECT DISTINCT AREA, WATERBODY, SPECIES FROM kept),
w5 AS (SELECT WATERBODY, SPECIES, avg(x) AS MEAN5Y, count(x) AS N5Y FROM kept WHERE ANALYSIS_YR >= 2019 GROUP BY WATERBODY, SPECIES),
w15 AS (SELECT WATERBODY, SPECIES, avg(x) AS MEAN15Y, count(x) AS N15Y FROM kept WHERE ANALYSIS_YR >= 2009 GROUP BY WATERBODY, SPECIES)
SELECT s.AREA, s.WATERBODY, s.SPECIES, w5.MEAN5Y, w5.N5Y, w15.MEAN15Y, w15.N15Y
FROM stocks s
LEFT JOIN w5 ON w5.WATERBODY IS NOT DISTINCT FROM s.WATERBODY AND w5.SPECIES IS NOT DISTINCT FROM s.SPECIES
LEFT JOIN w15 ON w15.WATERBODY IS NOT DISTINCT FROM s.WATERBODY AND w15.SPECIES IS NOT DISTINCT FROM s.SPECIES
"""

MEMBER_SITE_NAMES_SQL = "SELECT DISTINCT SYSTEM_SITE FROM member_sites"

INTEREST_AVERAGE_CHECK_SQL = f"""
WITH s AS ({ESCAPEMENT_SUMMARY_SQL}),
m AS (SELECT DISTINCT WATERBODY, SPECIES, MEAN5Y FROM s),
i AS (SELECT upper(trim(regexp_replace(WATERBODY, '\\s+', ' ', 'g'))) AS KEY, SPECIES, Average09 AS AVERAGE09
      FROM interest_streams WHERE Average09 IS NOT NULL)
SELECT i.KEY, i.SPECIES, i.AVERAGE09, m.MEAN5Y, i.AVERAGE09 - m.MEAN5Y AS DIFF, abs(i.AVERAGE09 - m.MEAN5Y) <= 1 AS WITHIN_1
FROM i LEFT JOIN m ON m.WATERBODY = i.KEY AND m.SPECIES = i.SPECIES
"""
