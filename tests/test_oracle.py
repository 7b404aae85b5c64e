"""Each read-only job against its reference SQL, run by DuckDB on the same tables."""

import os

import pytest

from helpers import assert_same_rows, duck
from incidentlake.plans import jobs as J
from incidentlake.plans import reference_sql as R
from incidentlake.plans.appending import append_deliveries_job
from incidentlake.plans.pipeline import incident_versions_job

PAIRS = {
    "validate_archives": (J.validate_archives_job, R.VALIDATE_ARCHIVES_SQL),
    "discover_files": (J.discover_files_job, R.DISCOVER_FILES_SQL),
    "check_file_sizes": (J.check_file_sizes_job, R.CHECK_FILE_SIZES_SQL),
    "check_month_folders": (J.check_month_folders_job, R.CHECK_MONTH_FOLDERS_SQL),
    "check_required_columns": (J.check_required_columns_job, R.CHECK_REQUIRED_COLUMNS_SQL),
    "read_places": (J.read_places_job, R.READ_PLACES_SQL),
    "read_outcomes": (J.read_outcomes_job, R.READ_OUTCOMES_SQL),
    "staged_places": (J.staged_places_job, R.STAGED_PLACES_SQL),
    "staged_outcomes": (J.staged_outcomes_job, R.STAGED_OUTCOMES_SQL),
    "merged": (J.merged_job, R.MERGED_SQL),
    "merged_sentinel": (J.merged_sentinel_job, R.MERGED_SENTINEL_SQL),
    "staged_file_manifest": (J.staged_file_manifest_job, R.STAGED_FILE_MANIFEST_SQL),
    "skipped_files_report": (J.skipped_files_report_job, R.SKIPPED_FILES_REPORT_SQL),
    "file_quality_report": (J.file_quality_report_job, R.FILE_QUALITY_REPORT_SQL),
    "redelivery_diff": (J.redelivery_diff_job, R.REDELIVERY_DIFF_SQL),
    "audit_row_counts": (J.audit_row_counts_job, R.AUDIT_ROW_COUNTS_SQL),
    "kpi_crime_types": (J.kpi_crime_types_job, R.KPI_CRIME_TYPES_SQL),
    "kpi_crime_types_by_district": (J.kpi_crime_types_by_district_job, R.KPI_CRIME_TYPES_BY_DISTRICT_SQL),
    "kpi_outcomes_by_district": (J.kpi_outcomes_by_district_job, R.KPI_OUTCOMES_BY_DISTRICT_SQL),
    "kpi_districts": (J.kpi_districts_job, R.KPI_DISTRICTS_SQL),
    "kpi_outcomes": (J.kpi_outcomes_job, R.KPI_OUTCOMES_SQL),
    "all_kpis": (J.all_kpis_job, R.ALL_KPIS_SQL),
    "check_percent_sum": (J.check_percent_sum_job, R.CHECK_PERCENT_SUM_SQL),
    "crime_type_outcome_matrix": (J.crime_type_outcome_matrix_job, R.CRIME_TYPE_OUTCOME_MATRIX_SQL),
    "outcome_share_within_district": (J.outcome_share_within_district_job, R.OUTCOME_SHARE_WITHIN_DISTRICT_SQL),
    "top_crime_types_per_district": (J.top_crime_types_per_district_job, R.TOP_CRIME_TYPES_PER_DISTRICT_SQL),
    "outcome_type_counts": (J.outcome_type_counts_job, R.OUTCOME_TYPE_COUNTS_SQL),
    "last_outcome_category_counts": (J.last_outcome_category_counts_job, R.LAST_OUTCOME_CATEGORY_COUNTS_SQL),
    "crime_id_multiplicity": (J.crime_id_multiplicity_job, R.CRIME_ID_MULTIPLICITY_SQL),
    "top_crime_ids_by_rows": (J.top_crime_ids_by_rows_job, R.TOP_CRIME_IDS_BY_ROWS_SQL),
    "duplicate_place_rows": (J.duplicate_place_rows_job, R.DUPLICATE_PLACE_ROWS_SQL),
    "duplicate_joined_rows": (J.duplicate_joined_rows_job, R.DUPLICATE_JOINED_ROWS_SQL),
    "missing_value_counts": (J.missing_value_counts_job, R.MISSING_VALUE_COUNTS_SQL),
    "incident_lookup": (J.incident_lookup_job, R.INCIDENT_LOOKUP_SQL),
    "sample_merged": (J.sample_merged_job, R.SAMPLE_MERGED_SQL),
    "invalid_month_values": (J.invalid_month_values_job, R.INVALID_MONTH_VALUES_SQL),
    "orphan_outcomes": (J.orphan_outcomes_job, R.ORPHAN_OUTCOMES_SQL),
    "incidents_without_outcome": (J.incidents_without_outcome_job, R.INCIDENTS_WITHOUT_OUTCOME_SQL),
    "incidents_with_multiple_outcomes": (
        J.incidents_with_multiple_outcomes_job, R.INCIDENTS_WITH_MULTIPLE_OUTCOMES_SQL),
    "latest_outcome_per_incident": (J.latest_outcome_per_incident_job, R.LATEST_OUTCOME_PER_INCIDENT_SQL),
    "outcome_lag_distribution": (J.outcome_lag_distribution_job, R.OUTCOME_LAG_DISTRIBUTION_SQL),
    "repeated_incident_months": (J.repeated_incident_months_job, R.REPEATED_INCIDENT_MONTHS_SQL),
    "suspect_coordinates": (J.suspect_coordinates_job, R.SUSPECT_COORDINATES_SQL),
    "category_spelling_variants": (J.category_spelling_variants_job, R.CATEGORY_SPELLING_VARIANTS_SQL),
    "district_month_coverage": (J.district_month_coverage_job, R.DISTRICT_MONTH_COVERAGE_SQL),
    "monthly_crime_type_counts": (J.monthly_crime_type_counts_job, R.MONTHLY_CRIME_TYPE_COUNTS_SQL),
    "geo_grid_counts": (J.geo_grid_counts_job, R.GEO_GRID_COUNTS_SQL),
    "distinct_incidents_by_district": (J.distinct_incidents_by_district_job, R.DISTINCT_INCIDENTS_BY_DISTRICT_SQL),
    "kpi_delta_after_redelivery": (J.kpi_delta_after_redelivery_job, R.KPI_DELTA_AFTER_REDELIVERY_SQL),
    "outcome_resolution_time": (J.outcome_resolution_time_job, R.OUTCOME_RESOLUTION_TIME_SQL),
    "neighbourhood_profile": (J.neighbourhood_profile_job, R.NEIGHBOURHOOD_PROFILE_SQL),
    "near_repeat_patterns": (J.near_repeat_patterns_job, R.NEAR_REPEAT_PATTERNS_SQL),
    "append_deliveries": (append_deliveries_job, R.APPEND_DELIVERIES_SQL),
    "incident_versions": (incident_versions_job, R.INCIDENT_VERSIONS_SQL),
    "case_pathways": (J.case_pathways_job, R.CASE_PATHWAYS_SQL),
    "annual_crime_rates": (J.annual_crime_rates_job, R.ANNUAL_CRIME_RATES_SQL),
    "beat_incidents": (J.beat_incidents_job, R.BEAT_INCIDENTS_SQL),
    "kpi_monthly_trend": (J.kpi_monthly_trend_job, R.KPI_MONTHLY_TREND_SQL),
}

# The tables with nulls, repeated rows and repeated keys get the core chain.
ODD = ["validate_archives", "staged_places", "staged_outcomes", "merged", "merged_sentinel", "all_kpis",
       "file_quality_report", "redelivery_diff", "duplicate_joined_rows", "latest_outcome_per_incident",
       "category_spelling_variants", "geo_grid_counts", "skipped_files_report", "check_percent_sum",
       "outcome_resolution_time", "neighbourhood_profile", "near_repeat_patterns", "append_deliveries",
       "incident_versions", "case_pathways", "annual_crime_rates", "beat_incidents"]


@pytest.fixture(scope="module")
def con001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def con_odd(data_root):
    return duck(os.path.join(data_root, "odd"))


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, sf001, con001, name):
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, sf001), con001, sql)


@pytest.mark.parametrize("name", ODD)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, con_odd, name):
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, os.path.join(data_root, "odd")), con_odd, sql)
