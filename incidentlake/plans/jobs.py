"""Ready-made jobs over a delivery store: one function per report or table.

Each function takes a session and the folder of a delivery store (the four
Parquet tables of ``incidentlake.sources.deliveries``) and returns a DataFrame.
The ones here only read; the jobs that write staged, merged or statistics
tables are in ``incidentlake.plans.pipeline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlake.operators import areas as ar
from incidentlake.operators import histories as hi
from incidentlake.operators import hotspots as hs
from incidentlake.operators import incidents as inc
from incidentlake.operators import models as md
from incidentlake.operators import kpis as kp
from incidentlake.operators import manifest as mf
from incidentlake.operators import patterns as pt
from incidentlake.operators import profiling as pr
from incidentlake.operators import quality as qa
from incidentlake.operators import redelivery as rd
from incidentlake.operators import trends as tr
from incidentlake.operators.cleaning import read_outcomes, read_places
from incidentlake.operators.merge import id_multiplicity, joined_tuple_counts, merge_incidents, stage_row_counts
from incidentlake.plans.staging import Stages
from incidentlake.schemas import PLACE_COLUMNS
from incidentlake.session import new_run_dir
from incidentlake.sources.deliveries import load_deliveries, table_path

# Parameters of the interactive sample of the merged rows.
SAMPLE_FRACTION = 0.3
SAMPLE_SEED = 140


# Manifest and validation ---------------------------------------------------


def discover_files_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """The file manifest of all archives: folder, file name, month check, kind."""
    return mf.discover_files(load_deliveries(spark, store_dir).members)


def check_file_sizes_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Archives below 1,000,000 bytes are failed downloads."""
    return mf.check_file_sizes(load_deliveries(spark, store_dir).archives)


def check_month_folders_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every (archive, folder) with its file count and whether it is named like a month."""
    return mf.check_month_folders(load_deliveries(spark, store_dir).members)


def check_required_columns_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Data files whose header lacks a required column, one row per missing column."""
    return mf.check_required_columns(load_deliveries(spark, store_dir).members)


def validate_archives_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """The accept/reject verdict of every archive with the three checks behind it."""
    return mf.validate_archives(load_deliveries(spark, store_dir))


def staged_file_manifest_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current version of every staged file path and the rows it contributes."""
    return qa.staged_file_manifest(load_deliveries(spark, store_dir))


def skipped_files_report_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every member that adds no staged row, with the reason."""
    return qa.skipped_files_report(load_deliveries(spark, store_dir))


def file_quality_report_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Defects per current data file: keyless rows, missing coordinates, tokens, repeats."""
    return qa.file_quality_report(load_deliveries(spark, store_dir))


def redelivery_diff_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Incidents whose lines changed between the last two versions of a street file."""
    return rd.redelivery_diff(load_deliveries(spark, store_dir))


# Raw readers ---------------------------------------------------------------


def read_places_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Street rows as the seven typed place columns, uncleaned."""
    d = load_deliveries(spark, store_dir)
    return read_places(d.members, d.street_records)


def read_outcomes_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Outcome rows as (member_id, crime_id, outcome_type), uncleaned."""
    d = load_deliveries(spark, store_dir)
    return read_outcomes(d.members, d.outcome_records)


# Staged and merged rows ----------------------------------------------------


def staged_places_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Cleaned incident rows of the current street files, computed without writing."""
    return Stages.load(spark, store_dir).places


def staged_outcomes_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Cleaned outcome rows of the current outcomes files, computed without writing."""
    return Stages.load(spark, store_dir).outcomes


def merged_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """The merged rows, computed without writing."""
    return Stages.load(spark, store_dir).merged


def merged_sentinel_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """The merged rows in the legacy placeholder form ('null' text, -0.0 coordinates)."""
    return Stages.load(spark, store_dir, sentinels=True).merged


def audit_row_counts_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Row counts of places, outcomes, joined and merged rows."""
    s = Stages.load(spark, store_dir)
    return stage_row_counts(s.places, s.outcomes, s.merged)


# Statistics ----------------------------------------------------------------


def kpi_crime_types_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Share of merged cases per crime type."""
    return kp.kpi_crime_types(Stages.load(spark, store_dir).merged)


def kpi_crime_types_by_district_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Share of all merged cases per crime type and district."""
    return kp.kpi_crime_types_by_district(Stages.load(spark, store_dir).merged)


def kpi_outcomes_by_district_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Share of all merged cases per resolved outcome and district."""
    return kp.kpi_outcomes_by_district(Stages.load(spark, store_dir).merged)


def kpi_districts_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Share of merged cases per district."""
    return kp.kpi_districts(Stages.load(spark, store_dir).merged)


def kpi_outcomes_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Share of merged cases per resolved outcome."""
    return kp.kpi_outcomes(Stages.load(spark, store_dir).merged)


def all_kpis_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """All five statistics from one grouping-sets aggregate, without writing."""
    return kp.all_kpis(Stages.load(spark, store_dir).merged)


def check_percent_sum_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """The pre-publication check of the five statistics."""
    merged = Stages.load(spark, store_dir).merged
    return kp.check_percent_sum(kp.all_kpis(merged), merged.select(F.count(F.lit(1))).scalar())


def crime_type_outcome_matrix_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Cases and share per (crime type, resolved outcome)."""
    return tr.crime_type_outcome_matrix(Stages.load(spark, store_dir).merged)


def outcome_share_within_district_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Outcome mix of each district as a share of its own cases."""
    return tr.outcome_share_within_district(Stages.load(spark, store_dir).merged)


def top_crime_types_per_district_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """The three crime types with most merged cases per district."""
    return tr.top_crime_types_per_district(Stages.load(spark, store_dir).merged)


def kpi_delta_after_redelivery_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """The crime-type statistic before and after the newest accepted archive."""
    deliveries = load_deliveries(spark, store_dir)
    # One archive id: fetched once so that both plans filter on a literal.
    newest = spark.createDataFrame(
        [(r.archive_id,) for r in rd.newest_accepted_archive(deliveries).collect()], "archive_id bigint"
    )
    before = kp.count_and_share(Stages(deliveries.without_archives(newest)).merged, ["crimeType"])
    after = kp.count_and_share(Stages(deliveries).merged, ["crimeType"])
    return rd.compare_shares(before, after, "crimeType")


def approx_crime_type_shares_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimated crime-type shares from sketches over all staged rows."""
    s = Stages.load(spark, store_dir)
    return kp.estimate_shares(s.places, s.outcomes, "crimeType")


# Profiling -----------------------------------------------------------------


def outcome_type_counts_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Frequency of each staged outcome type."""
    return pr.value_counts(Stages.load(spark, store_dir).outcomes, "outcome_type")


def last_outcome_category_counts_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Frequency of each staged last outcome category."""
    return pr.value_counts(Stages.load(spark, store_dir).places, "last_outcome_category")


def crime_id_multiplicity_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Joined rows per crime id before deduplication, largest first."""
    s = Stages.load(spark, store_dir)
    return id_multiplicity(s.places, s.outcomes).orderBy(F.col("counted").desc(), F.col("crime_id").asc())


def top_crime_ids_by_rows_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """The 20 crime ids with the most joined rows, ranked."""
    s = Stages.load(spark, store_dir)
    return pr.top_rows(
        id_multiplicity(s.places, s.outcomes), [F.col("counted").desc(), F.col("crime_id").asc()], 20, "rank"
    )


def duplicate_place_rows_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Staged incident rows occurring more than once, with their count."""
    return pr.duplicate_rows(Stages.load(spark, store_dir).places.select(*PLACE_COLUMNS))


def duplicate_joined_rows_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Joined 8-tuples occurring more than once: what deduplication removes."""
    s = Stages.load(spark, store_dir)
    return joined_tuple_counts(s.places, s.outcomes).where(F.col("count") > 1)


def missing_value_counts_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Missing values per column of the staged places and outcomes."""
    s = Stages.load(spark, store_dir)
    return pr.missing_counts(s.places, "places", PLACE_COLUMNS).unionByName(
        pr.missing_counts(s.outcomes, "outcomes", ["crime_id", "outcome_type"])
    )


def incident_lookup_job(spark: SparkSession, store_dir: str, crime_id: str | None = None) -> DataFrame:
    """All merged rows of a crime id; without one, of the id with the most merged rows.

    A given id is looked up in both staged tables before they are joined.
    """
    s = Stages.load(spark, store_dir)
    if crime_id is None:
        return pr.rows_of_top_key(s.merged, "crimeId")
    return merge_incidents(pr.lookup_by_key(s.places, "crime_id", crime_id), pr.lookup_by_key(s.outcomes, "crime_id", crime_id))


def sample_merged_job(
    spark: SparkSession, store_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """A repeatable sample of merged rows, 30% by default, whole incidents at a time."""
    return pr.sample_by_key(Stages.load(spark, store_dir).merged, "crimeId", fraction, seed)


# Incidents and data quality ------------------------------------------------


def invalid_month_values_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Profile of the Month texts of staged incidents."""
    return qa.invalid_month_values(Stages.load(spark, store_dir).places)


def orphan_outcomes_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Outcome ids without a staged incident."""
    s = Stages.load(spark, store_dir)
    return inc.orphan_outcomes(s.places, s.outcomes)


def incidents_without_outcome_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Staged incidents with no outcome row yet."""
    s = Stages.load(spark, store_dir)
    return inc.incidents_without_outcome(s.places, s.outcomes)


def incidents_with_multiple_outcomes_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Incidents with two or more distinct outcome types."""
    s = Stages.load(spark, store_dir)
    return inc.incidents_with_multiple_outcomes(s.places, s.outcomes)


def latest_outcome_per_incident_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """The latest recorded outcome of each incident."""
    s = Stages.load(spark, store_dir)
    return inc.latest_outcome(s.places, s.outcomes)


def outcome_lag_distribution_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Months between incidents and their outcomes."""
    s = Stages.load(spark, store_dir)
    return inc.outcome_lag_distribution(s.places, s.outcomes)


def repeated_incident_months_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Crime ids staged under more than one month."""
    return inc.repeated_incident_months(Stages.load(spark, store_dir).places)


def suspect_coordinates_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rows without coordinates or on the zero meridian or equator, per district."""
    return tr.suspect_coordinates(Stages.load(spark, store_dir).places)


def category_spelling_variants_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Category values differing only in case or surrounding white space."""
    s = Stages.load(spark, store_dir)
    return qa.category_spelling_variants(s.places, s.outcomes)


def district_month_coverage_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Span of staged months per district and the months missing in it."""
    return qa.district_month_coverage(Stages.load(spark, store_dir).places)


# Trends and maps -----------------------------------------------------------


def monthly_crime_type_counts_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Staged rows and distinct incidents per month and crime type."""
    return tr.monthly_crime_type_counts(Stages.load(spark, store_dir).places)


def kpi_monthly_trend_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Share of merged cases per crime type within each incident month."""
    s = Stages.load(spark, store_dir)
    return tr.monthly_crime_type_shares(s.places, s.outcomes)


def geo_grid_counts_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Staged rows and distinct incidents per 0.01-degree cell."""
    return tr.geo_grid_counts(Stages.load(spark, store_dir).places)


def distinct_incidents_by_district_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Distinct incidents and staged rows per district."""
    return tr.distinct_incidents_by_district(Stages.load(spark, store_dir).places)


def approx_distinct_incidents_by_district_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Sketch estimate of distinct incidents per district."""
    return tr.approx_distinct_incidents_by_district(Stages.load(spark, store_dir).places)


# Models --------------------------------------------------------------------


def hotspot_clusters_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Five hotspots per district by k-means over the staged incident coordinates."""
    return hs.hotspot_clusters(Stages.load(spark, store_dir).places)


def charge_likelihood_model_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Predicted and observed charge rates per crime type, district and calendar month."""
    s = Stages.load(spark, store_dir)
    examples = md.incident_examples(s.places, s.outcomes).cache()
    model_dir = new_run_dir(spark, "charge-model")
    model = md.fit_charge_model(examples, model_dir) if md.has_training_data(examples) else None
    return md.charge_likelihood(model, examples)


# Patterns in time and place ---------------------------------------------------


def outcome_resolution_time_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Months from incident to first charge or disposal, per crime type and district."""
    stages = Stages.load(spark, store_dir)
    return pt.resolution_times(stages.places, stages.outcomes)


def neighbourhood_profile_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Incidents, leading crime type and rank of every small area."""
    return pt.neighbourhood_profile(load_deliveries(spark, store_dir))


def near_repeat_patterns_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Pairs of incidents close in place and time, against their number by chance."""
    return pt.near_repeats(Stages.load(spark, store_dir).places)


def incident_forecast_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Incidents expected in the next three months, per district and crime type."""
    return pt.incident_forecast(Stages.load(spark, store_dir).places)


# With tables from elsewhere: population estimates, patrol beats, the case system's log ----


def annual_crime_rates_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Yearly incidents per 1,000 residents and their change, per district and crime type."""
    population = spark.read.parquet(table_path(store_dir, "area_population"))
    return ar.annual_crime_rates(Stages.load(spark, store_dir).places, population)


def beat_incidents_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Incidents located in each patrol beat, and those in none."""
    return ar.beat_incidents(Stages.load(spark, store_dir).places, spark.read.parquet(table_path(store_dir, "beats")))


def case_pathways_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Steps from one outcome of an incident to the next, with their share and median duration."""
    return hi.case_pathways(spark.read.parquet(table_path(store_dir, "outcome_log")))
