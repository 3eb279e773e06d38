"""The survey jobs on a small data folder built here, full of odd rows.

The folder holds made-up surveys, sites, interest entries, members and
display overrides chosen to hit the hard cases at once: one population that
holds most of the rows (with exact and differing repeats of a year), a
population whose returns are all zero, rows without any return, a species
outside the enrichment, Pink parity codes on one population, two site rows
of one population (fan-out), a site row without a population, interest
names with stray blanks and case, an interest stream without surveys, run
types that map to nothing, and a score group of one row. Each job is
compared with its SQL in DuckDB and the tile data with the plain-Python
reference over the same folder.
"""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from redd.plans import enrichment, preparation, tiles
from redd.schemas import INTEREST_SCHEMA, MEMBER_SCHEMA, OVERRIDE_SCHEMA, SITE_SCHEMA, SURVEY_SCHEMA
from redd.sources.tables import table_path
from tests import tile_reference as ref
from tests.conftest import assert_rows_close, assert_same_rows, canon_rows, duck
from tests.test_oracles import CASES

ARROW_TYPES = {
    T.IntegerType: pa.int32(),
    T.LongType: pa.int64(),
    T.DoubleType: pa.float64(),
    T.StringType: pa.string(),
    T.TimestampType: pa.timestamp("us"),
}


def write_table(folder, name, schema, rows):
    arrow = pa.schema([(f.name, ARROW_TYPES[type(f.dataType)]) for f in schema.fields])
    table = pa.Table.from_pylist([{f.name: r.get(f.name) for f in schema.fields} for r in rows], schema=arrow)
    pq.write_table(table, table_path(str(folder), name))


def survey(pop, stream, species, year, spawners=None, total=None, **extra):
    row = {
        "AREA": 23,
        "WATERBODY": stream,
        "POPULATION": f"{stream} {species}",
        "POP_ID": pop,
        "ANALYSIS_YR": year,
        "SPECIES": species,
        "ADULT_PRESENCE": "PRESENT",
        "ESTIMATE_CLASSIFICATION": "TRUE ABUNDANCE (TYPE-2)",
        "CREATED_DTT": dt.datetime(2020, 1, 1),
        "NATURAL_ADULT_SPAWNERS": spawners,
        "TOTAL_RETURN_TO_RIVER": total,
    }
    row.update(extra)
    return row


def made_up_surveys():
    rows = []
    # The hot population: most rows of the table, every year 1960-2021, with
    # an exact copy of 2001 and a differing second version of 2010.
    for year in range(1960, 2022):
        rows.append(survey(1, "Kayo Creek", "Coho", year, spawners=float((year * 37) % 500)))
    rows.append(survey(1, "Kayo Creek", "Coho", 2001, spawners=float((2001 * 37) % 500)))
    rows.append(survey(1, "Kayo Creek", "Coho", 2010, spawners=999.0, RUN_TYPE="2"))
    # All-zero returns: the maximum is 0 and every share is missing.
    rows += [survey(2, "Zero River", "Chum", y, spawners=0.0) for y in (1990, 1999, 2008)]
    # No return at all, and a species the enrichment leaves out.
    rows.append(survey(1, "Kayo Creek", "Coho", 1950))
    rows.append(survey(1, "Kayo Creek", "Steelhead", 2000, spawners=5.0))
    # Pink on one population with even and odd codes.
    rows += [survey(3, "Pink Slough", "Pink", y, spawners=float(y % 7 + 1)) for y in range(2000, 2008)]
    # Run types: missing with SPRING in the population, and one that maps to nothing.
    rows.append(survey(4, "Twin Creek", "Chinook", 2015, spawners=40.0, POPULATION="Twin Creek Spring"))
    rows.append(survey(4, "Twin Creek", "Chinook", 2016, spawners=60.0, RUN_TYPE="3"))
    rows.append(survey(5, "twin creek", "Chinook", 2017, total=12.0))
    # A score group with a single row (no spread, no score).
    rows.append(survey(6, "Lone Brook", "Sockeye", 2012, total=300.0))
    return rows


def made_up_sites():
    def site(name, code, pop, cu, indicator=None):
        return {"SYSTEM_SITE": name, "SPECIES_QUALIFIED": code, "POP_ID": pop, "CU_NAME": f"{cu} unit",
                "FULL_CU_IN": cu, "IS_INDICATOR": indicator}

    return [
        site("KAYO CREEK", "CO", 1, "CO-01", "Y"),
        site("KAYO CREEK", "CO", 1, "CO-02"),  # second unit of one population: rows fan out
        site("ZERO RIVER", "CM", 2, "CM-01", "N"),
        site("PINK SLOUGH", "PKE", 3, "PKE-01"),
        site("PINK SLOUGH", "PKO", 3, "PKO-01"),
        site("TWIN CREEK", "CK", 4, "CK-01", "Y"),
        site("TWIN CREEK", "CK", 5, "CK-01"),
        site("TWIN CREEK", "CK", None, "CK-02"),  # no population
        site("LONE BROOK", "SEL", 6, "SEL-01"),
        site("OTHER CREEK", "XX", 7, "XX-01"),  # code of no species
    ]


def made_up_interest():
    return [
        {"WATERBODY": "  kayo   creek ", "SPECIES": "Coho"},
        {"WATERBODY": "Zero River", "SPECIES": "Chum"},
        {"WATERBODY": "Twin Creek", "SPECIES": "Chinook"},
        {"WATERBODY": "Lone Brook", "SPECIES": "Sockeye"},
        {"WATERBODY": "Dry Gulch", "SPECIES": "Coho"},  # no surveys at all
        {"WATERBODY": "Kayo Creek", "SPECIES": "Steelhead"},
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("hand-rows")
    write_table(root, "survey_records", SURVEY_SCHEMA, made_up_surveys())
    write_table(root, "system_sites", SITE_SCHEMA, made_up_sites())
    write_table(root, "interest_streams", INTEREST_SCHEMA, made_up_interest())
    write_table(root, "member_sites", MEMBER_SCHEMA, [{"SYSTEM_SITE": "Kayo Creek"}, {"SYSTEM_SITE": "Twin Creek"}])
    write_table(root, "display_overrides", OVERRIDE_SCHEMA, [{"NAME_TITLE": "Zero River", "DISPLAY_NAME": "Nil River"}])
    return str(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_odd_rows(spark, folder, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, folder), folder, sql)


def test_hot_population_and_zero_maximum(spark, folder):
    rows = preparation.enriched_surveys(spark, folder).where("POP_ID IN (1, 2)").collect()
    coho = [r for r in rows if r["POP_ID"] == 1 and r["FOCUS_SPECIES"] == "Coho"]
    # 62 years plus two repeats, each on two unit rows; the row without a return is gone.
    assert len(coho) == 64 * 2
    # The interest sites are matched by stream name only, so the Steelhead entry
    # of the same stream carries the same Coho rows (the Steelhead row has no
    # place in the enrichment).
    steelhead = [r for r in rows if r["POP_ID"] == 1 and r["FOCUS_SPECIES"] == "Steelhead"]
    assert len(steelhead) == len(coho) and {r["SPECIES"] for r in steelhead} == {"Coho"}
    assert {r["MAX_ESC"] for r in coho} == {999.0}
    assert all(0 <= r["PMAX"] <= 1 for r in coho)
    zero = [r for r in rows if r["POP_ID"] == 2]
    assert len(zero) == 3 and all(r["PMAX"] is None and r["MAX_ESC"] == 0.0 for r in zero)


def test_tiles_match_plain_python_on_odd_rows(spark, folder):
    con = duck(folder)
    cur = con.execute(enrichment.ENRICHED_SURVEYS_SQL)
    names = [d[0] for d in cur.description]
    enriched = [dict(zip(names, row)) for row in cur.fetchall()]
    overrides = con.execute("SELECT NAME_TITLE, DISPLAY_NAME FROM display_overrides").fetchall()
    rows = ref.group_rows(enriched)
    master = ref.name_master(rows, overrides)
    got = [r.asDict() for r in preparation.name_master(spark, folder).collect()]
    assert_rows_close(canon_rows(got, tiles.NAME_MASTER_COLUMNS), canon_rows(master, tiles.NAME_MASTER_COLUMNS))
    got = [r.asDict() for r in preparation.pmax_tiles(spark, folder).collect()]
    want = ref.pmax_tiles(rows, master)
    assert_rows_close(canon_rows(got, tiles.PMAX_TILE_COLUMNS), canon_rows(want, tiles.PMAX_TILE_COLUMNS))
    got = [r.asDict() for r in preparation.method_tiles(spark, folder).collect()]
    want = ref.method_tiles(rows, master)
    assert_rows_close(canon_rows(got, tiles.METHOD_TILE_COLUMNS), canon_rows(want, tiles.METHOD_TILE_COLUMNS))
