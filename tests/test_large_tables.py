"""What a task holds, sorts or sends doesn't outgrow it on large tables. Rows are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from redd.operators.nearest import nearest_places
from redd.plans import enrichment, estimates, history, merge, names, surveys
from redd.schemas import SURVEY_COLUMNS, SURVEY_SCHEMA


def _surveys(spark, *rows):
    return spark.createDataFrame([tuple(({"POP_ID": 1, "ANALYSIS_YR": 2000} | r).get(c) for c in SURVEY_COLUMNS) for r in rows], SURVEY_SCHEMA)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_returns_leave_other_columns_unread(spark):
    table = _surveys(spark, {"SPECIES": "Coho", "TOTAL_RETURN_TO_RIVER": 4.0}, {"SPECIES": "Chum", "TOTAL_RETURN_TO_RIVER": 3.0})
    unread = table.withColumn("GAZETTED_NAME", F.raise_error(F.lit("read")).cast("string"))
    assert [tuple(r) for r in history.current_returns(unread).collect()] == [(1, 2000, "Coho", 4.0)]


@pytest.mark.parametrize("values", [[("Coho", 1.0), ("Chum", 2.0)], [(None, 1.0), ("Chum", None)], [("Coho", None), ("Coho", 5.0)]])
def test_current_returns_of_tied_versions(spark, values):
    # The area decides, as it comes before the values in the version order.
    rows = [{"AREA": -i, "SPECIES": s, "OTHER_REMOVALS": r} for i, (s, r) in enumerate(values)]
    found = [tuple(r) for r in history.current_returns(_surveys(spark, *rows, *rows)).collect()]
    assert found == ([(1, 2000, *values[0])] if values[0][1] is not None else [])


def test_repeated_years_compare_digests(spark, monkeypatch):
    # A value that changes its column makes another version, an equal row doesn't.
    rows = [{"LOCAL_NAME_1": "A"}, {"LOCAL_NAME_2": "A"}, {"LOCAL_NAME_2": "A"}, {"POP_ID": 2}]
    monkeypatch.setattr(surveys, "read_surveys", lambda *_: _surveys(spark, *rows))
    found = surveys.repeated_population_years(spark, "")
    assert "Join" not in _plan(found)
    assert [tuple(r)[:4] for r in found.collect()] == [(1, 2000, 3, 2)]


def test_shares_of_the_maximum_are_attached_without_a_sort(spark):
    rows = spark.createDataFrame([("a", "Recent", 2.0), ("a", "Historical", 4.0), (None, "Recent", 0.0)], "G string, EPOCH string, ESCAPEMENT double")
    found = enrichment.with_maxima(rows, ["G"])
    assert "ShuffledHashJoin" in _plan(found)
    assert {(r.G, r.EPOCH, r.PMAX, r.PMAX_EPOCH) for r in found.collect()} == {
        ("a", "Recent", 0.5, 1.0), ("a", "Historical", 1.0, 1.0), (None, "Recent", None, None)
    }


def test_enrichment_joins_survey_rows_once(spark):
    # However many focus species and site rows repeat a row, it isn't sent again for its maxima and score.
    rows = [{"ANALYSIS_YR": y, "WATERBODY": w, "SPECIES": "Coho", "TOTAL_RETURN_TO_RIVER": r} for y, w, r in ((2000, "A", 1.0), (2001, "a", 4.0), (2006, "A", 3.0))]
    returns = surveys.with_returns(_surveys(spark, *rows, {"POP_ID": 2, "WATERBODY": "A", "SPECIES": "Coho", "TOTAL_RETURN_TO_RIVER": 9.0}))
    returns = returns.withColumn("ESCAPEMENT", F.col("TOTAL_RETURN_TO_RIVER"))
    sites = [(focus, 1, code, "CO", "Unit", "CO-1", "A", "Y") for focus in ("Coho", "Chum") for code in ("CO", "CM")]
    isites = spark.createDataFrame(sites, "FOCUS_SPECIES string, POP_ID long, " + ", ".join(f"{c} string" for c in enrichment.SITE_JOIN_COLUMNS))
    found = enrichment.enrich(returns, isites, isites_bound=len(sites))
    assert _plan(found).count("Join") == 1
    got = [(r.ANALYSIS_YR, r.MAX_ESC, r.PMAX, r.MAX_ESC_EPOCH, r.Z is None) for r in found.collect()]
    assert sorted(got) == [(2000, 4.0, 0.25, 4.0, False)] * 4 + [(2001, 4.0, 1.0, 4.0, True)] * 4 + [(2006, 4.0, 0.75, 3.0, False)] * 4


def test_scores_are_attached_without_a_sort(spark):
    rows = spark.createDataFrame([("A", "Coho", "Fall", 1.0), ("A", "Coho", "Fall", 3.0)], "WATERBODY string, SPECIES string, RUN_TYPE_STD string, ESCAPEMENT double")
    found = surveys.with_zscore(rows)
    assert "ShuffledHashJoin" in _plan(found)
    assert sorted(round(r.Z, 3) for r in found.collect()) == [-0.707, 0.707]


def test_versions_are_shuffled_before_they_are_compared(spark):
    plan = _plan(merge.current_versions(_surveys(spark, {}, {"AREA": 1})))
    assert "Aggregate" in plan and "Aggregate" not in plan.split("Exchange")[-1]


def test_forms_of_names_are_not_broadcast(spark):
    left, right = spark.createDataFrame([("ABCD",)], "NAME string"), spark.createDataFrame([("ABXY",), ("WXYZ",)], "CANDIDATE string")
    found = names.close_names(left, right)
    assert "Broadcast" not in _plan(found)
    assert [tuple(r) for r in found.collect()] == [("ABCD", "ABXY")]


def test_parts_of_cells_are_not_gathered(spark):
    points = spark.createDataFrame([("CO", 50.0, -120.0)], "code string, LAT double, LON double")
    places = spark.createDataFrame([("CO", 51.0, -120.0, 7), ("CO", -50.0, 60.0, 8)], "code string, LAT double, LON double, ID long")
    found = nearest_places(points, places, "code")
    assert "collect_list" not in found._jdf.queryExecution().toString()
    assert [r.ID for r in found.collect()] == [7]


def test_sums_of_years_add_up(spark):
    sizes, years, above = np.array([2, 1, 2]), np.array([2001, 2000, 2002, 2000, 2002]), np.array([0.5, -0.5, 0.0, 1.0, -1.0])
    whole = estimates.YearSums.of(sizes, years, above)
    parts = estimates.YearSums.of(sizes[:1], years[:2], above[:2]) + estimates.YearSums.of(sizes[1:], years[2:], above[2:])
    for one, other in zip(whole, parts):
        np.testing.assert_allclose(one, other)
