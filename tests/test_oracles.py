"""Every query with reference SQL against DuckDB over the same tables."""

import pytest

from redd.plans import enrichment, estimates, history, names, preparation, report_tables, sites, summary, surveys
from redd.streaming import summary as stream_summary
from tests.conftest import assert_same_rows

CASES = {
    "escapement_summary": (summary.escapement_summary, summary.ESCAPEMENT_SUMMARY_SQL),
    "all_streams_window_means": (summary.all_streams_window_means, summary.ALL_STREAMS_WINDOW_MEANS_SQL),
    "member_site_ingest": (summary.member_site_ingest, summary.MEMBER_SITE_NAMES_SQL),
    "standardised_surveys": (surveys.standardised_surveys, surveys.STANDARDISED_SURVEYS_SQL),
    "return_recalc": (surveys.return_recalc, surveys.RETURN_RECALC_SQL),
    "reported_total_mismatch": (surveys.reported_total_mismatch, surveys.REPORTED_TOTAL_MISMATCH_SQL),
    "run_type_normalise": (surveys.run_type_normalise, surveys.RUN_TYPE_NORMALISE_SQL),
    "population_zscore": (surveys.population_zscore, surveys.POPULATION_ZSCORE_SQL),
    "escapement_category_counts": (surveys.escapement_category_counts, surveys.ESCAPEMENT_CATEGORY_COUNTS_SQL),
    "survey_status": (surveys.survey_status, surveys.SURVEY_STATUS_SQL),
    "survey_method_type": (surveys.survey_method_type, surveys.SURVEY_METHOD_TYPE_SQL),
    "repeated_population_years": (surveys.repeated_population_years, surveys.REPEATED_POPULATION_YEARS_SQL),
    "mistyped_column_audit": (surveys.mistyped_column_audit, surveys.MISTYPED_COLUMN_AUDIT_SQL),
    "interest_sites": (preparation.interest_sites, sites.INTEREST_SITES_SQL),
    "site_species_groups": (preparation.site_species_groups, sites.SITE_SPECIES_GROUPS_SQL),
    "unmapped_site_codes": (preparation.unmapped_site_codes, sites.UNMAPPED_SITE_CODES_SQL),
    "code_group_crosstab": (preparation.code_group_crosstab, sites.CODE_GROUP_CROSSTAB_SQL),
    "indicator_status_join": (preparation.indicator_status_join, sites.INDICATOR_STATUS_JOIN_SQL),
    "population_crosswalk": (preparation.population_crosswalk, sites.POPULATION_CROSSWALK_SQL),
    "enriched_surveys": (preparation.enriched_surveys, enrichment.ENRICHED_SURVEYS_SQL),
    "missing_streams": (preparation.missing_streams, enrichment.MISSING_STREAMS_SQL),
    "population_maxima": (preparation.population_maxima, enrichment.POPULATION_MAXIMA_SQL),
    "epoch_mean_returns": (preparation.epoch_mean_returns, enrichment.EPOCH_MEAN_RETURNS_SQL),
    "epoch_crosstab": (preparation.epoch_crosstab, enrichment.EPOCH_CROSSTAB_SQL),
    "cu_window_means": (preparation.cu_window_means, enrichment.CU_WINDOW_MEANS_SQL),
    "coverage_summary": (preparation.coverage_summary, enrichment.COVERAGE_SUMMARY_SQL),
    "indicator_style": (preparation.indicator_style, enrichment.INDICATOR_STYLE_SQL),
    "escapement_old_schema": (surveys.escapement_old_schema, surveys.ESCAPEMENT_OLD_SCHEMA_SQL),
    "status_method": (surveys.status_method, surveys.STATUS_METHOD_SQL),
    "survey_preview": (surveys.survey_preview, surveys.SURVEY_PREVIEW_SQL),
    "interest_average_check": (summary.interest_average_check, summary.INTEREST_AVERAGE_CHECK_SQL),
    "population_qualifier_join": (preparation.population_qualifier_join, enrichment.POPULATION_QUALIFIER_JOIN_SQL),
    "interest_coverage": (preparation.interest_coverage, enrichment.INTEREST_COVERAGE_SQL),
    "infill_missing": (preparation.infill_missing, enrichment.INFILL_MISSING_SQL),
    "duplicate_stream_names": (preparation.duplicate_stream_names, enrichment.DUPLICATE_STREAM_NAMES_SQL),
    "multi_run_type_streams": (preparation.multi_run_type_streams, enrichment.MULTI_RUN_TYPE_STREAMS_SQL),
    "name_mismatch_audit": (preparation.name_mismatch_audit, enrichment.NAME_MISMATCH_AUDIT_SQL),
    "species_slugs": (preparation.species_slugs, sites.SPECIES_SLUGS_SQL),
    "unit_annual_returns": (history.unit_annual_returns, history.UNIT_ANNUAL_RETURNS_SQL),
    "monitoring_gaps": (history.monitoring_gaps, history.MONITORING_GAPS_SQL),
    "extract_release_changes": (history.extract_release_changes, history.EXTRACT_RELEASE_CHANGES_SQL),
    "population_trends": (history.population_trends, history.POPULATION_TRENDS_SQL),
    "watershed_returns": (history.watershed_returns, history.WATERSHED_RETURNS_SQL),
    "indicator_proxies": (estimates.indicator_proxies, estimates.INDICATOR_PROXIES_SQL),
    "stream_name_matches": (names.stream_name_matches, names.STREAM_NAME_MATCHES_SQL),
    "cu_coverage_table": (preparation.cu_coverage_table, report_tables.CU_COVERAGE_TABLE_SQL),
}


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, scale, name):
    folder = request.getfixturevalue(scale)
    query, sql = CASES[name]
    assert_same_rows(query(spark, folder), folder, sql)


def test_streaming_summary_matches_batch_sql(spark, odd_dir, tmp_path):
    df = stream_summary.run_summary_stream(
        spark,
        f"{odd_dir}/survey_records.parquet",
        spark.read.parquet(f"{odd_dir}/member_sites.parquet"),
        str(tmp_path / "state"),
    )
    assert_same_rows(df, odd_dir, summary.ESCAPEMENT_SUMMARY_SQL)
