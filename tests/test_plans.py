"""Shape of the physical plans: pruning, pushdown and the operators avoided.

These checks read the formatted plan of each job. They guard the properties
that matter on large tables: only needed columns reach the scan, the species
filter is pushed into it, no job pairs all rows of a group (no cartesian or
nested-loop join), no row-at-a-time Python runs in a plan, and the standard
score uses an aggregate instead of a whole-group window.
"""

import contextlib
import io
import re

import pytest

from redd.plans import preparation, summary, surveys

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]

JOBS = [
    summary.escapement_summary,
    summary.all_streams_window_means,
    summary.interest_average_check,
    surveys.standardised_surveys,
    surveys.population_zscore,
    surveys.escapement_category_counts,
    surveys.repeated_population_years,
    preparation.interest_sites,
    preparation.population_crosswalk,
    preparation.enriched_surveys,
    preparation.population_qualifier_join,
    preparation.missing_streams,
    preparation.coverage_summary,
    preparation.name_master,
    preparation.pmax_tiles,
    preparation.survey_year_grid,
    preparation.method_tiles,
    preparation.group_layout,
    preparation.group_cuts,
    preparation.all_species_tiles,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def survey_scans(text: str) -> list[str]:
    """The formatted detail blocks of every scan of the survey table."""
    blocks = re.split(r"\n(?=\(\d+\) )", text)
    return [b for b in blocks if "Scan parquet" in b.splitlines()[0] and "survey_records" in b]


def read_columns(block: str) -> set[str]:
    schema = re.search(r"ReadSchema: struct<(.*)>", block).group(1)
    return {field.split(":")[0] for field in schema.split(",")}


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_pairing_or_python_operators(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for name in FORBIDDEN:
        assert name not in text, name


def test_window_means_read_five_columns(spark, small_dir):
    scans = survey_scans(plan_text(summary.escapement_summary(spark, small_dir)))
    assert scans
    for block in scans:
        assert read_columns(block) == {"AREA", "WATERBODY", "SPECIES", "ANALYSIS_YR", "TOTAL_RETURN_TO_RIVER"}


def test_enrichment_prunes_and_pushes_species(spark, small_dir):
    p = preparation.TilePreparation.load(spark, small_dir)
    plan = preparation.enrichment.enrich(p.returns, p.interest_sites, p.epoch_cuts, p.site_rows * len(p.focus))
    scans = survey_scans(plan_text(plan)) + survey_scans(plan_text(p.matched))
    assert len(scans) == 2
    for block in scans:
        assert re.search(r"PushedFilters: \[.*In\(SPECIES", block), block
        cols = read_columns(block)
        assert "CREATED_DTT" not in cols and "NATURAL_FEMALES" not in cols and "MAX_ESTIMATE" not in cols


def test_standard_score_is_an_aggregate_not_a_window(spark, small_dir):
    text = plan_text(surveys.standardised_surveys(spark, small_dir))
    assert "Window" not in text
    assert "HashAggregate" in text and "stddev_samp" in text


@pytest.mark.parametrize("job", [preparation.epoch_crosstab, preparation.cu_window_means, preparation.population_maxima])
def test_summaries_scan_the_surveys_once(spark, small_dir, job):
    assert len(survey_scans(plan_text(job(spark, small_dir)))) == 1
