"""Estimates for uncounted populations and proxies, on rows made up for the test."""

import random
from math import asin, cos, expm1, log1p, radians, sin, sqrt

import numpy as np
import pytest

from redd.operators.nearest import nearest_places
from redd.plans import estimates
from redd.schemas import SITE_SCHEMA
from tests.conftest import assert_rows_close, rows_of_spark


def _unit(spark, rows, unit="CO-1"):
    return spark.createDataFrame(
        [("CO", unit, *r) for r in rows], "SPECIES_QUALIFIED string, CU_INDEX string, POP_ID long, ANALYSIS_YR int, RETURN double"
    )


def _least_squares(rows):
    """The estimates of one unit, with a column for every population and every year."""
    counted = {(p, y): r for p, y, r in rows}
    pops, years = (sorted({key[i] for key in counted}) for i in (0, 1))

    def columns(p, y):
        return np.array([*(q == p for q in pops), *(z == y for z in years)], float)

    known = np.array([columns(*key) for key in counted])
    levels = np.linalg.lstsq(known, np.array([log1p(r) for r in counted.values()]), rcond=None)[0]
    rank, found = np.linalg.matrix_rank(known), []
    for p in pops:
        for y in years:
            if (p, y) not in counted and y > min(z for q, z in counted if q == p):
                fixed = np.linalg.matrix_rank(np.vstack([known, columns(p, y)])) == rank
                value = expm1(columns(p, y) @ levels)
                found.append(("CO", "CO-1", p, y, (value if value >= 0.01 else 0.0) if fixed else None))
    return found


@pytest.mark.parametrize("chance", [0.1, 0.3, 0.8])
def test_estimates_equal_a_full_least_squares_fit(spark, chance):
    choose = random.Random(round(chance * 10))
    rows = [(p, 1990 + y, float(choose.randrange(300) * choose.randrange(3))) for p in range(9) for y in range(12) if choose.random() < chance]
    both = _unit(spark, rows).union(_unit(spark, [(1, 1995, 7.0), (2, 1996, 9.0)], "CO-2")).repartition(4)
    got = rows_of_spark(estimates.estimate_missing(both).where("CU_INDEX = 'CO-1'"))
    want = _least_squares(rows)
    assert want and len(got) == len(want)
    assert_rows_close(got, rows_of_spark(spark.createDataFrame(want, estimates.estimate_missing(both).schema)))


def test_a_unit_in_several_batches_and_partitions(spark):
    choose = random.Random(5)
    rows = [(p, 1990 + y, float(choose.randrange(300))) for p in range(60) for y in range(p % 7, 12) if choose.random() < 0.3]
    small = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        found = estimates.estimate_missing(_unit(spark, rows).repartition(8))
        assert_rows_close(rows_of_spark(found), rows_of_spark(spark.createDataFrame(_least_squares(rows), found.schema)))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_equal_returns_are_estimated_as_such(spark):
    rows = [(1, 2000, 250.0), (1, 2002, 250.0), (2, 2000, 250.0), (2, 2001, 250.0), (3, 1999, 250.0)]
    got = rows_of_spark(estimates.estimate_missing(_unit(spark, rows)).select("POP_ID", "ANALYSIS_YR", "ESTIMATE"))
    # Population 3 shares no year with the others.
    want = [(1, 2001, 250.0), (2, 2002, 250.0), (3, 2000, None), (3, 2001, None), (3, 2002, None)]
    assert_rows_close(sorted(got, key=lambda r: r[:2]), want)


def _km(a, b):
    lat, lon, other_lat, other_lon = map(radians, (*a, *b))
    half = sin((lat - other_lat) / 2) ** 2 + cos(lat) * cos(other_lat) * sin((lon - other_lon) / 2) ** 2
    return 2 * 6371 * asin(min(1, sqrt(half)))


def test_nearest_places_equal_a_comparison_of_all(spark):
    choose = random.Random(3)

    def spots(n):
        wide = {(choose.uniform(-90, 90), choose.uniform(-180, 180)) for _ in range(n)}
        close = {(50 + choose.randrange(40) / 1e4, -125 + choose.randrange(40) / 1e4) for _ in range(n)}
        return sorted(wide | close | {(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0)})

    points = [(g, *spot) for g in "AB" for spot in spots(60)] + [("C", 1.0, 1.0)]
    places = [(g, *spot, i) for g in "AB" for i, spot in enumerate(spots(90 if g == "A" else 2))]
    got = nearest_places(
        spark.createDataFrame(points, "G string, LAT double, LON double"), spark.createDataFrame(places, "G string, LAT double, LON double, ID long"), "G"
    )
    found = {tuple(r)[:3]: (r.DISTANCE_KM, r.ID) for r in got.collect()}
    assert found.keys() == {p for p in points if p[0] != "C"}
    for (g, *point), (distance, place) in found.items():
        every = {i: _km(point, spot) for h, *spot, i in places if h == g}
        assert distance == pytest.approx(min(every.values()), abs=1e-6)
        assert every[place] == pytest.approx(distance, abs=1e-6)


def test_nearest_indicator_of_the_same_code(spark):
    def site(code, population, lat, lon, indicator=None):
        values = {"SPECIES_QUALIFIED": code, "POP_ID": population, "Y_LAT": lat, "X_LONGT": lon, "IS_INDICATOR": indicator}
        return tuple(values.get(f.name) for f in SITE_SCHEMA)

    rows = [site("CO", 1, 50.0, -125.0), site("CO", 1, 0.0, 10.0), site("CO", 1, 95.0, 10.0), site("CO", 2, None, -125.0), site("CM", 3, 50.0, -125.0)]
    rows += [site("CO", 9, 0.0, 11.0, "Y"), site("CO", 8, 0.0, 11.0), site("CO", 8, None, None, "Y"), site("CO", 7, 52.0, -125.0, "Y"), site("CO", None, 0.0, 10.0, "Y")]
    got = rows_of_spark(estimates.nearest_indicators(spark.createDataFrame(rows * 2, SITE_SCHEMA)))
    assert_rows_close(sorted(got, key=lambda r: r[1]), [("CO", 1, 8, 6371 * radians(1)), ("CO", 2, None, None), ("CM", 3, None, None)])


def test_returns_are_compared_in_the_years_of_both(spark):
    pairs = spark.createDataFrame([("PKE", 1, 2), ("CO", 1, 2), ("CO", 3, 2), ("CO", 4, None)], "SPECIES_QUALIFIED string, POP_ID long, INDICATOR_POP_ID long")
    series = {1: [1, 5, 3, 9, 7, 2], 2: [3, 11, 7, 19, 15, 5], 3: [4, 4, 4]}
    rows = [(p, 2000 + i, float(v)) for p, values in series.items() for i, v in enumerate(values)]
    got = estimates.compare_returns(pairs, spark.createDataFrame(rows, "POP_ID long, ANALYSIS_YR int, RETURN double")).collect()

    def correlation(step):
        return float(np.corrcoef(*(np.log1p(series[p][::step]) for p in (1, 2)))[0, 1])

    want = {("PKE", 1): (3, correlation(2)), ("CO", 1): (6, correlation(1)), ("CO", 3): (3, None), ("CO", 4): (0, None)}
    assert {(r.SPECIES_QUALIFIED, r.POP_ID): (r.N_YEARS, r.CORRELATION and pytest.approx(r.CORRELATION)) for r in got} == want
