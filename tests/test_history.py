"""Returns over the years, on rows made up for the test with results worked out by hand."""

import random
from datetime import date, datetime

import pytest

from redd.plans import history, names
from redd.schemas import SITE_SCHEMA
from redd.sources.tables import SurveyTables
from tests.conftest import assert_rows_close, rows_of_spark
from tests.test_columns import survey_rows


def _counts(spark, rows):
    """Survey rows from (population, year, return or None)."""
    return survey_rows(
        spark, [{"POP_ID": p, "ANALYSIS_YR": y, "SPECIES": "Coho", "WATERBODY": "A", "NATURAL_ADULT_SPAWNERS": n} for p, y, n in rows]
    )


def _sites(spark, rows):
    values = [dict(zip(("SPECIES_QUALIFIED", "FULL_CU_IN", "POP_ID"), r)) for r in rows]
    return spark.createDataFrame([tuple(v.get(f.name) for f in SITE_SCHEMA) for v in values], SITE_SCHEMA)


def test_a_partly_counted_unit_is_expanded(spark):
    # Population 1 has a mean of 30, population 2 one of 10. In 2001 only 1 was counted, which stands for 3/4.
    surveys = _counts(spark, [(1, 2000, 20.0), (1, 2001, 40.0), (2, 2000, 10.0), (2, 2001, None), (3, 2000, 5.0)])
    sites = _sites(spark, [("CO", "CO-1", 1), ("CO", "CO-1", 1), ("CO", "CO-1", 2), ("CO", "", 3), ("PKE", "PK-1", 1)])
    got = rows_of_spark(history.expanded_returns(history.unit_rows(surveys, sites)))
    assert got == [("CO", "CO-1", 2000, 2, 2, 30.0, 1.0, 30.0), ("CO", "CO-1", 2001, 1, 2, 40.0, 0.75, 40.0 / 0.75)]


def test_means_of_zero_give_no_share(spark):
    surveys = _counts(spark, [(1, 2000, 0.0), (2, 2001, 0.0)])
    got = rows_of_spark(history.expanded_returns(history.unit_rows(surveys, _sites(spark, [("CO", "CO-1", 1), ("CO", "CO-1", 2)]))))
    assert [r[5:] for r in got] == [(0.0, None, None)] * 2


def test_gaps_between_and_after_reported_years(spark):
    rows = [(1, 2000, 5.0), (1, 2002, None), (1, 2004, 0.0), (1, 2005, None), (1, 2005, None), (1, 1990, None)]
    rows += [(2, 2006, 1.0), (2, 2007, 1.0), (2, 2007, None), (3, 2001, None), (4, 2003, 1.0), (4, 2007, None)]
    got = sorted(map(tuple, history.gaps(_counts(spark, rows * 2)).collect()))
    assert got == [(1, 2001, 2003, 3, 1, False), (1, 2005, 2007, 3, 1, True), (4, 2004, 2007, 4, 1, True)]


def test_release_changes(spark):
    def row(population, created, value, stream="A"):
        return {"POP_ID": population, "ANALYSIS_YR": 2000, "WATERBODY": stream, "CREATED_DTT": created, "NATURAL_ADULT_SPAWNERS": value}

    early, between, late = datetime(2020, 1, 1), datetime(2021, 6, 1), datetime(2022, 1, 1)
    rows = [row(1, early, 5.0), row(1, between, 8.0, "B"), row(2, early, 5.0), row(2, between, 5.0, "B"), row(3, between, None)]
    rows += [row(4, early, None), row(4, between, 1.0), row(5, late, 1.0), row(1, late, 99.0), row(6, None, 1.0), row(7, early, 2.0)]
    changes = history.release_changes(survey_rows(spark, rows * 2), date(2021, 1, 1), date(2022, 1, 1))
    assert sorted(map(tuple, changes.drop("ANALYSIS_YR", "SPECIES").collect())) == [
        (1, "B", "Revised", 5.0, 8.0, 3.0),
        (3, "A", "Added", None, None, None),
        (4, "A", "Revised", None, 1.0, None),
    ]


def test_watersheds_of_codes(spark):
    codes = {"930-004512-000000": ["930", "930-004512"], "100-200-0-3-00-0": ["100", "100-200", "100-200-0", "100-200-0-3"], "000-0": [], "": [], None: None}
    rows = spark.createDataFrame([(c,) for c in codes], "code string")
    assert {r[0]: r[1] for r in rows.select("code", history.watersheds(rows.code)).collect()} == codes


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("letters", ["AB", "ABCDEFGH É"])
def test_close_names_equal_a_comparison_of_all(spark, letters):
    choose = random.Random(len(letters))
    both = [{"".join(choose.choices(letters, k=choose.randrange(9))) for _ in range(150)} for _ in range(2)]
    left, right = (spark.createDataFrame([(n,) for n in side], f"{column} string") for side, column in zip(both, ("NAME", "CANDIDATE")))
    want = sorted((a, b) for a in both[0] for b in both[1] if _distance(a, b) <= 2)
    assert sorted(map(tuple, names.close_names(left, right).collect())) == want


def _registry(tables):
    """The registry worked out in plain Python from {flag: [(name, population)]}."""
    where, held = {}, {}
    for flag, rows in tables.items():
        for name, population in rows:
            name = " ".join((name or "").split()).upper()
            if name:
                where.setdefault(name, set()).add(flag)
                held.setdefault(name, set()).update({population} - {None})
    stream = {n: n for n in where}
    changed = True
    while changed:
        changed = False
        for a in where:
            for b in where:
                if held[a] & held[b] and stream[a] < stream[b]:
                    stream[b], changed = stream[a], True
    groups = {s: [n for n in where if stream[n] == s] for s in stream.values()}
    flags = ("surveys", "sites", "members", "interest")
    return sorted(
        (n, s, len(groups[s]), len(set().union(*(held[m] for m in groups[s]))), *(f in where[n] for f in flags)) for n, s in stream.items()
    )


def test_names_of_a_stream_are_joined_through_chains(spark):
    choose = random.Random(8)
    chain = [f"N{i:02}" for i in range(24)]
    choose.shuffle(chain)
    surveys = [(n, i) for i, n in enumerate(chain)] + [("  two  words", 99), ("ALONE", None), ("", 5), ("KEPT", 50)]
    sites = [(n.lower(), i) for i, n in enumerate(chain[1:])] + [("Two Words", 99), ("OTHER", 50), (None, 7), ("ALONE TOO", None)]
    single = [("N01", None), ("NEW", None), ("TWO WORDS ", None)]

    def table(rows, column, population=True):
        found = spark.createDataFrame(rows * 2, f"{column} string, POP_ID long")
        return found if population else found.drop("POP_ID")

    tables = SurveyTables(
        surveys=table(surveys, "WATERBODY"), sites=table(sites, "SYSTEM_SITE"), members=table(single, "SYSTEM_SITE", False),
        interest=table(single[:2], "WATERBODY", False), overrides=None,
    )
    want = _registry({"surveys": surveys, "sites": sites, "members": single, "interest": single[:2]})
    assert sorted(map(tuple, names.register_streams(tables).collect())) == want


def test_equal_returns_have_no_trend(spark, tmp_path):
    rows = [(1, 2000 + i, 7.3) for i in range(9)] + [(2, 2010, 5.0)] + [(3, 2010 + i, 2.0**i * 8 - 1) for i in range(4)]
    _counts(spark, rows).repartition(4).write.parquet(str(tmp_path / "survey_records.parquet"))
    got = rows_of_spark(history.population_trends(spark, str(tmp_path)).drop("SPECIES", "YEAR_TYPE"))
    assert_rows_close(got, [(1, 0, None, 9, 1.0), (2, 1, None, 1, None), (3, 4, 2.0, 4, 2.0)])
