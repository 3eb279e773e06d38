"""What uncounted populations may have returned, and which indicator populations can stand for others."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redd.functions import classify
from redd.operators.joins import join_null_safe
from redd.operators.nearest import EARTH_RADIUS_KM, nearest_places
from redd.plans.history import CURRENT_RETURNS_SQL, UNIT, current_returns, plausible, unit_rows
from redd.session import cut_lineage
from redd.sources.tables import read_surveys, read_table

# Smaller estimates are given as 0.
LEAST_ESTIMATE = 0.01

CODE = "SPECIES_QUALIFIED"


class YearSums(NamedTuple):
    """What populations of one unit add to the equations of its years.

    SHARED says how far two years share populations, ABOVE sums by how much a
    year's logarithms lie above their population's mean, and N counts them.
    """

    years: np.ndarray
    shared: np.ndarray
    above: np.ndarray
    n: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, years: np.ndarray, above: np.ndarray) -> YearSums:
        """The sums of populations with ``sizes`` counted years each, which lie one after another."""
        years, at = np.unique(years, return_inverse=True)
        counted = np.zeros((len(sizes), len(years)))
        counted[np.repeat(np.arange(len(sizes)), sizes), at] = 1
        return cls(years, counted.T @ (counted / sizes[:, None]), np.bincount(at, above), counted.sum(axis=0))

    def __add__(self, other: YearSums) -> YearSums:
        years = np.union1d(self.years, other.years)
        total = YearSums(years, np.zeros((len(years), len(years))), np.zeros(len(years)), np.zeros(len(years)))
        for part in (self, other):
            at = np.searchsorted(years, part.years)
            total.shared[np.ix_(at, at)] += part.shared
            total.above[at] += part.above
            total.n[at] += part.n
        return total


def _sum_rows(units: list[tuple[tuple, YearSums]]) -> pd.DataFrame:
    """A row for each unit and year."""
    sums = [s for _, s in units]
    names = {c: [unit[i] for unit, s in units for _ in s.years] for i, c in enumerate(UNIT)}
    values = {"YR": np.concatenate([s.years for s in sums]), "SHARED": [row for s in sums for row in s.shared]}
    return pd.DataFrame(names | values | {"ABOVE": np.concatenate([s.above for s in sums]), "N": np.concatenate([s.n for s in sums])})


def _add_populations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sums of every unit of a partition that is sorted by unit. A unit may go on in the next batch."""
    last = None
    for batch in batches:
        sizes = batch["YR"].str.len().to_numpy()
        years = np.concatenate(batch["YR"].to_list())
        above = np.concatenate(batch["LOG"].to_list()) - np.repeat(batch["MEAN"].to_numpy(), sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        units = list(zip(*(batch[c] for c in UNIT)))
        starts = [i for i, unit in enumerate(units) if i == 0 or unit != units[i - 1]]
        whole = []
        for start, end in pairwise([*starts, len(units)]):
            at = slice(ends[start], ends[end])
            sums = YearSums.of(sizes[start:end], years[at], above[at])
            if last and last[0] == units[start]:
                last = (last[0], last[1] + sums)
                continue
            if last:
                whole.append(last)
            last = (units[start], sums)
        if whole:
            yield _sum_rows(whole)
    if last:
        yield _sum_rows([last])


def _solve_years(parts: pd.DataFrame) -> pd.DataFrame:
    """The levels of one unit's years, from the sums of all partitions (PART) that hold its populations.

    Levels can only be compared within a chain of years that share populations, so the first year of each chain has level 0.
    """
    years, at = np.unique(parts["YR"], return_inverse=True)
    shared = np.zeros((len(years), len(years)))
    for places in parts.groupby("PART").indices.values():
        # The rows of a part are in the order of its years, as are their columns.
        places = places[np.argsort(at[places])]
        shared[np.ix_(at[places], at[places])] += np.stack(parts["SHARED"].iloc[places])
    above, n = (np.bincount(at, parts[c]) for c in ("ABOVE", "N"))
    chain, before = np.arange(len(years)), None
    while not np.array_equal(chain, before):
        chain, before = np.where(shared > 0, chain, len(years)).min(axis=1), chain
    later = chain != np.arange(len(years))
    level = np.zeros(len(years))
    level[later] = np.linalg.solve((np.diag(n) - shared)[np.ix_(later, later)], above[later])
    return pd.DataFrame({**{c: parts[c].iloc[0] for c in UNIT}, "YR": years, "CHAIN": chain, "LEVEL": level})


def year_levels(populations: DataFrame) -> DataFrame:
    """How good each year was for its unit: YR, CHAIN and LEVEL, by least squares over all populations.

    ``populations``: for each unit and population the mean of the logarithms
    (MEAN) and the counted YEARS with their logarithms. Given the years' levels, a population's own
    level follows from its mean. What remains is one equation for each year. The populations are added up
    where they lie, and those of a large unit lie in many partitions.
    """
    unit = ", ".join(f"{c} string" for c in UNIT)
    rows = populations.select(*UNIT, "MEAN", F.col("YEARS.YR").alias("YR"), F.col("YEARS.LOG").alias("LOG"))
    sums = rows.hint("rebalance", *UNIT).sortWithinPartitions(*UNIT)
    sums = sums.mapInPandas(_add_populations, f"{unit}, YR int, SHARED array<double>, ABOVE double, N double")
    sums = sums.withColumn("PART", F.spark_partition_id())
    return sums.groupBy(*UNIT).applyInPandas(_solve_years, f"{unit}, YR int, CHAIN int, LEVEL double")


def estimate_missing(rows: DataFrame) -> DataFrame:
    """Estimated returns of populations in years when only others of their unit were counted.

    ``rows`` are returns of 0 or more as from unit_rows. The logarithm of a return is taken as the sum of a level of
    the population and one of the year. Years before a population's first
    count are left out. ESTIMATE is NULL where no chain of counts links the population with the year.
    """
    log = F.log1p("RETURN")
    populations = rows.groupBy(*UNIT, "POP_ID").agg(
        F.avg(log).alias("MEAN"), F.collect_list(F.struct(F.col("ANALYSIS_YR").alias("YR"), log.alias("LOG"))).alias("YEARS")
    )
    populations = cut_lineage(populations, "unit-populations")
    levels = cut_lineage(year_levels(populations), "year-levels")

    member = [*UNIT, "POP_ID"]
    counted = populations.select(*member, "MEAN", F.explode("YEARS.YR").alias("YR")).join(levels, [*UNIT, "YR"])
    own = counted.groupBy(*member).agg((F.first("MEAN") - F.avg("LEVEL")).alias("OWN"), F.first("CHAIN").alias("OWN_CHAIN"))
    # One row for each population and later year of its unit.
    years = populations.select(*member, F.col("YEARS.YR").alias("COUNTED")).join(levels, UNIT)
    missing = years.where((F.col("YR") > F.array_min("COUNTED")) & ~F.array_contains("COUNTED", F.col("YR")))
    estimate = F.expm1(F.col("OWN") + F.col("LEVEL"))
    estimate = F.when(F.col("CHAIN") == F.col("OWN_CHAIN"), F.when(estimate < LEAST_ESTIMATE, 0.0).otherwise(estimate))
    found = join_null_safe(missing, own, member, "inner")
    return found.select(*member, F.col("YR").alias("ANALYSIS_YR"), estimate.alias("ESTIMATE"))


def missing_return_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated return of every population in the years it went uncounted while others of its conservation unit were counted."""
    rows = unit_rows(read_surveys(spark, data_dir), read_table(spark, data_dir, "system_sites"))
    return estimate_missing(rows.where(plausible(F.col("RETURN"))))


def nearest_indicators(sites: DataFrame) -> DataFrame:
    """For every population that is no indicator, the nearest indicator with the same species code, and the distance.

    A population lies wherever one of its site rows does; rows without a valid place don't count.
    """
    place = F.col("Y_LAT").between(-90, 90) & F.col("X_LONGT").between(-180, 180)
    rows = sites.where("POP_ID is not null").select(
        CODE,
        "POP_ID",
        F.coalesce(F.col("IS_INDICATOR") == "Y", F.lit(False)).alias("MARKED"),
        F.when(place, F.col("Y_LAT")).alias("LAT"),
        F.when(place, F.col("X_LONGT")).alias("LON"),
    )
    rows = cut_lineage(rows.distinct(), "population-places")
    populations = rows.groupBy(CODE, "POP_ID").agg(F.bool_or("MARKED").alias("INDICATOR"))
    placed = rows.where("LAT is not null").join(populations, [CODE, "POP_ID"])
    indicators = placed.where("INDICATOR").groupBy(CODE, "LAT", "LON").agg(F.min("POP_ID").alias("ID"))
    others = placed.where("not INDICATOR").select(CODE, "POP_ID", "LAT", "LON").distinct()
    near = nearest_places(others.select(CODE, "LAT", "LON").distinct(), cut_lineage(indicators, "indicator-places"), CODE)
    best = others.join(near, [CODE, "LAT", "LON"]).groupBy(CODE, "POP_ID").agg(F.min(F.struct("DISTANCE_KM", "ID")).alias("BEST"))
    found = populations.where("not INDICATOR").join(best, [CODE, "POP_ID"], "left")
    return found.select(CODE, "POP_ID", F.col("BEST.ID").alias("INDICATOR_POP_ID"), "BEST.DISTANCE_KM")


def compare_returns(pairs: DataFrame, counted: DataFrame) -> DataFrame:
    """``pairs`` of a population and its indicator with the years that both were counted in, and how their returns correlate.

    ``counted`` has POP_ID, ANALYSIS_YR and RETURN. Codes for even or odd years take only these.
    """
    logs = cut_lineage(counted.select("POP_ID", "ANALYSIS_YR", F.log1p("RETURN").alias("LOG")), "counted-returns")
    parity = F.when(F.pmod("ANALYSIS_YR", F.lit(2)) == 0, "Even").otherwise("Odd")
    own = pairs.join(logs, "POP_ID").where(classify.year_type_from_code(F.col(CODE)).isin(F.lit("Normal"), parity))
    indicator = logs.select(F.col("POP_ID").alias("INDICATOR_POP_ID"), "ANALYSIS_YR", F.col("LOG").alias("INDICATOR_LOG"))
    both = own.join(indicator, ["INDICATOR_POP_ID", "ANALYSIS_YR"])
    varied = (F.min("LOG") < F.max("LOG")) & (F.min("INDICATOR_LOG") < F.max("INDICATOR_LOG"))
    # F.corr fails where a side is constant.
    correlation = F.try_divide(F.covar_pop("LOG", "INDICATOR_LOG"), F.stddev_pop("LOG") * F.stddev_pop("INDICATOR_LOG"))
    measures = both.groupBy(CODE, "POP_ID").agg(
        F.count("*").alias("N_YEARS"), F.when((F.count("*") >= 3) & varied, correlation).alias("CORRELATION")
    )
    found = pairs.join(measures, [CODE, "POP_ID"], "left")
    return found.select(*pairs.columns, F.coalesce("N_YEARS", F.lit(0)).cast("long").alias("N_YEARS"), "CORRELATION")


def indicator_proxies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest indicator population for every other one, and how closely their returns move together."""
    pairs = cut_lineage(nearest_indicators(read_table(spark, data_dir, "system_sites")), "nearest-indicators")
    return compare_returns(pairs, current_returns(read_surveys(spark, data_dir)).where(plausible(F.col("RETURN"))))


# Reference SQL (DuckDB), which measures the distance to every indicator.
INDICATOR_PROXIES_SQL = f"""
WITH p AS (
  SELECT SPECIES_QUALIFIED, POP_ID, coalesce(bool_or(IS_INDICATOR = 'Y'), false) AS INDICATOR FROM system_sites WHERE POP_ID IS NOT NULL GROUP BY ALL
),
s AS (
  SELECT DISTINCT SPECIES_QUALIFIED, POP_ID, INDICATOR, radians(Y_LAT) AS LAT, radians(X_LONGT) AS LON
  FROM system_sites JOIN p USING (SPECIES_QUALIFIED, POP_ID) WHERE Y_LAT BETWEEN -90 AND 90 AND X_LONGT BETWEEN -180 AND 180
),
d AS (
  SELECT a.SPECIES_QUALIFIED, a.POP_ID, b.POP_ID AS INDICATOR_POP_ID, min(2 * {EARTH_RADIUS_KM} * asin(least(1,
    sqrt(sin((a.LAT - b.LAT) / 2) ** 2 + cos(a.LAT) * cos(b.LAT) * sin((a.LON - b.LON) / 2) ** 2)))) AS DISTANCE_KM
  FROM s a JOIN s b ON a.SPECIES_QUALIFIED = b.SPECIES_QUALIFIED AND b.INDICATOR AND NOT a.INDICATOR GROUP BY ALL
),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY SPECIES_QUALIFIED, POP_ID ORDER BY DISTANCE_KM, INDICATOR_POP_ID) = 1),
r AS (SELECT POP_ID, ANALYSIS_YR, ln(RETURN + 1) AS Y FROM ({CURRENT_RETURNS_SQL}) WHERE RETURN >= 0 AND isfinite(RETURN)),
c AS (
  SELECT SPECIES_QUALIFIED, n.POP_ID, count(*) AS N_YEARS,
    CASE WHEN count(*) >= 3 AND min(a.Y) < max(a.Y) AND min(b.Y) < max(b.Y) THEN corr(a.Y, b.Y) END AS CORRELATION
  FROM n JOIN r a ON a.POP_ID = n.POP_ID JOIN r b ON b.POP_ID = n.INDICATOR_POP_ID AND b.ANALYSIS_YR = a.ANALYSIS_YR
  WHERE CASE SPECIES_QUALIFIED WHEN 'PKE' THEN a.ANALYSIS_YR % 2 = 0 WHEN 'PKO' THEN a.ANALYSIS_YR % 2 = 1 ELSE true END GROUP BY ALL
)
SELECT p.SPECIES_QUALIFIED, p.POP_ID, INDICATOR_POP_ID, DISTANCE_KM, coalesce(N_YEARS, 0) AS N_YEARS, CORRELATION
FROM p LEFT JOIN n USING (SPECIES_QUALIFIED, POP_ID) LEFT JOIN c USING (SPECIES_QUALIFIED, POP_ID) WHERE NOT INDICATOR
"""
