"""Stream names of all sources: which mean the same stream, and what names that no survey carries may mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redd.functions.text import squish_upper
from redd.operators.joins import hashed
from redd.session import cut_lineage
from redd.sources.tables import SurveyTables

MAX_DISTANCE = 2


def shortened(name: Column) -> Column:
    """The name's forms with one character left out."""
    places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(name)))
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name))))


def with_forms(names: DataFrame, name: str) -> DataFrame:
    """``names`` (distinct) with a row for each FORM that leaves out up to two characters.

    Two names whose edit distance is at most two have such a form in common. A
    name of n characters has about n * n / 2 forms, which are told apart within its row.
    """
    once = F.array_distinct(F.concat(F.array(name), shortened(F.col(name))))
    twice = F.flatten(F.transform(once, lambda form: F.concat(F.array(form), shortened(form))))
    return names.select(name, F.explode(F.array_distinct(F.transform(twice, lambda form: F.xxhash64(form)))).alias("FORM"))


def close_names(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pairs of a NAME and a CANDIDATE at an edit distance of at most MAX_DISTANCE, without comparing all names.

    The forms take many times the room of the names, so neither side is broadcast.
    """
    pairs = with_forms(names, "NAME").join(hashed(with_forms(candidates, "CANDIDATE")), "FORM").select("NAME", "CANDIDATE")
    return pairs.where(F.levenshtein("NAME", "CANDIDATE") <= MAX_DISTANCE).distinct()


def suggest_streams(tables: SurveyTables) -> DataFrame:
    """For each list and unmatched name, the survey streams with a close name or a shared population."""
    listed = [("interest", tables.interest, "WATERBODY"), ("site", tables.sites, "SYSTEM_SITE"), ("member", tables.members, "SYSTEM_SITE")]
    names = None
    for label, table, column in listed:
        part = table.select(F.lit(label).alias("LIST"), squish_upper(F.col(column)).alias("NAME")).where("NAME is not null").distinct()
        names = part if names is None else names.unionByName(part)
    surveyed = tables.surveys.select(squish_upper(F.col("WATERBODY")).alias("CANDIDATE"), "POP_ID").where("CANDIDATE is not null")
    surveyed = cut_lineage(surveyed.distinct(), "surveyed-streams")
    streams = surveyed.select("CANDIDATE").distinct()
    unmatched = cut_lineage(names.join(streams, F.col("NAME") == F.col("CANDIDATE"), "left_anti"), "unmatched-names")
    wanted = unmatched.select("NAME").distinct()

    held = tables.sites.select(squish_upper(F.col("SYSTEM_SITE")).alias("NAME"), "POP_ID").distinct().join(wanted, "NAME", "left_semi")
    shared = held.join(surveyed, "POP_ID").groupBy("NAME", "CANDIDATE").agg(F.count("*").alias("SHARED_POPS"))
    near = close_names(wanted, streams).select("NAME", "CANDIDATE", F.lit(0).cast("long").alias("SHARED_POPS"))
    pairs = shared.unionByName(near).groupBy("NAME", "CANDIDATE").agg(F.max("SHARED_POPS").alias("SHARED_POPS"))
    pairs = pairs.withColumn("DISTANCE", F.levenshtein("NAME", "CANDIDATE"))
    return unmatched.join(pairs, "NAME", "left").select("LIST", "NAME", "CANDIDATE", "DISTANCE", "SHARED_POPS")


def stream_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For interest, site and member names that no survey carries, the survey streams that may be meant."""
    return suggest_streams(SurveyTables.load(spark, data_dir))


def common_names(held: DataFrame) -> DataFrame:
    """The least name (STREAM) that each NAME is linked to, itself included.

    ``held`` (NAME, POP_ID, distinct): two names are linked if a population
    stands under both, directly or by a chain of such names. Every name takes the
    least name known to its populations, and then that name's own least name, so
    that long chains shrink fast. It ends when no name changes.
    """
    known = cut_lineage(held.select("NAME").distinct().withColumn("STREAM", F.col("NAME")), "stream-names")
    while True:
        least = held.join(known, "NAME").groupBy("POP_ID").agg(F.min("STREAM").alias("LEAST"))
        taken = held.join(least, "POP_ID").groupBy("NAME").agg(F.min("LEAST").alias("NEXT"))
        further = known.select(F.col("NAME").alias("NEXT"), F.col("STREAM").alias("FURTHER"))
        moved = known.join(taken, "NAME").join(further, "NEXT")
        moved = cut_lineage(moved.select("NAME", F.col("STREAM").alias("BEFORE"), F.least("NEXT", "FURTHER").alias("STREAM")), "stream-names")
        known = moved.select("NAME", "STREAM")
        if moved.where("STREAM <> BEFORE").isEmpty():
            return known


def register_streams(tables: SurveyTables) -> DataFrame:
    """Every name of the sources with its stream's common name, and where the name occurs."""
    sources = [
        ("IN_SURVEYS", tables.surveys, "WATERBODY"),
        ("IN_SITES", tables.sites, "SYSTEM_SITE"),
        ("IN_MEMBERS", tables.members, "SYSTEM_SITE"),
        ("IN_INTEREST", tables.interest, "WATERBODY"),
    ]
    flags = [flag for flag, _, _ in sources]
    rows = None
    for flag, table, column in sources:
        population = F.col("POP_ID") if "POP_ID" in table.columns else F.lit(None).cast("long").alias("POP_ID")
        part = table.select(squish_upper(F.col(column)).alias("NAME"), population).where("NAME <> ''").distinct()
        part = part.select("*", *(F.lit(f == flag).alias(f) for f in flags))
        rows = part if rows is None else rows.unionByName(part)
    rows = cut_lineage(rows, "named-populations")
    names = rows.groupBy("NAME").agg(*(F.bool_or(f).alias(f) for f in flags))
    held = cut_lineage(rows.select("NAME", "POP_ID").where("POP_ID is not null").distinct(), "held-populations")
    known = common_names(held)
    streams = names.join(known, "NAME", "left").withColumn("STREAM", F.coalesce("STREAM", "NAME"))
    sizes = streams.groupBy("STREAM").agg(F.count("*").alias("N_NAMES"))
    populations = held.join(known, "NAME").select("STREAM", "POP_ID").distinct().groupBy("STREAM").agg(F.count("*").alias("N_POPS"))
    found = streams.join(sizes, "STREAM").join(populations, "STREAM", "left")
    return found.select("NAME", "STREAM", "N_NAMES", F.coalesce("N_POPS", F.lit(0)).cast("long").alias("N_POPS"), *flags)


def stream_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """All names of a stream in the surveys, site list, member sheet and interest list under one common name."""
    return register_streams(SurveyTables.load(spark, data_dir))


def _key(column: str) -> str:
    return f"upper(trim(regexp_replace({column}, '\\s+', ' ', 'g')))"


# Reference SQL (DuckDB), which compares every name with every stream.
STREAM_NAME_MATCHES_SQL = f"""
WITH l AS (
  SELECT DISTINCT 'interest' AS LIST, {_key("WATERBODY")} AS NAME FROM interest_streams
  UNION SELECT 'site', {_key("SYSTEM_SITE")} FROM system_sites UNION SELECT 'member', {_key("SYSTEM_SITE")} FROM member_sites
),
v AS (SELECT DISTINCT {_key("WATERBODY")} AS CANDIDATE, POP_ID FROM survey_records),
s AS (SELECT DISTINCT CANDIDATE FROM v),
u AS (SELECT * FROM l WHERE NAME NOT IN (SELECT CANDIDATE FROM s)),
p AS (
  SELECT NAME, CANDIDATE, count(*) AS N FROM (SELECT DISTINCT {_key("SYSTEM_SITE")} AS NAME, POP_ID FROM system_sites) JOIN v USING (POP_ID)
  GROUP BY ALL
),
c AS (
  SELECT LIST, u.NAME, s.CANDIDATE, levenshtein(u.NAME, s.CANDIDATE) AS DISTANCE, coalesce(N, 0) AS SHARED
  FROM u CROSS JOIN s LEFT JOIN p ON p.NAME = u.NAME AND p.CANDIDATE = s.CANDIDATE
)
SELECT LIST, NAME, c.CANDIDATE, DISTANCE::INT AS DISTANCE, SHARED AS SHARED_POPS
FROM u LEFT JOIN (SELECT * FROM c WHERE DISTANCE <= 2 OR SHARED > 0) c USING (LIST, NAME)
"""
