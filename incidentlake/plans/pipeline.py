"""The monthly run: ingest, merge and statistics, as jobs that write tables.

Layout under an output folder ``out``::

    out/validation/            verdict of every archive (the rejection report)
    out/staged/places/         staged incidents, partitioned by source_month
    out/staged/outcomes/       staged outcomes, partitioned by source_month
    out/merged/                merged rows, partitioned by districtName
    out/audit/                 row counts of the merge stages
    out/statistics/<name>/     the five statistics, one sorted file each

Each stage reads what the previous one wrote, so a retried stage starts from
stored tables instead of recomputing the whole lineage. The merged table is
rebuilt in full every run, because outcomes arrive months after incidents.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from incidentlake.operators.cleaning import fill_sentinels, staged_outcomes, staged_places
from incidentlake.operators.histories import incident_versions
from incidentlake.operators.kpis import all_kpis, check_percent_sum
from incidentlake.operators.manifest import current_data_files, validate_archives
from incidentlake.operators.merge import joined_tuple_counts, project_merged
from incidentlake.schemas import MERGED_COLUMNS, MIN_KEYED_ROWS, PLACE_COLUMNS
from incidentlake.session import new_run_dir
from incidentlake.sinks import files
from incidentlake.sinks.tables import (
    export_merged,
    kpi_documents,
    read_kpis,
    read_merged,
    read_staged_outcomes,
    read_staged_places,
    write_kpis,
    write_merged,
    write_partitioned,
    write_staged,
)
from incidentlake.sources.deliveries import load_deliveries

log = logging.getLogger(__name__)


class StatisticsCheckFailed(RuntimeError):
    """A statistic does not add up; nothing was published."""


def paths(out: str) -> dict:
    out = out.rstrip("/")
    return {
        "validation": f"{out}/validation",
        "places": f"{out}/staged/places",
        "outcomes": f"{out}/staged/outcomes",
        "merged": f"{out}/merged",
        "audit": f"{out}/audit",
        "statistics": f"{out}/statistics",
        "work": f"{out}/_work",
        "lock": f"{out}/_lock",
    }


def ingest(spark: SparkSession, store_dir: str, out: str, kinds=("street", "outcomes"),
           min_rows: int = MIN_KEYED_ROWS) -> DataFrame:
    """Validate every archive and stage the current data files.

    Writes the validation report first; the staging then reads the verdicts
    back from it instead of validating again. Staged places and outcomes
    replace the previous staged data as a whole, so they always reflect every
    delivery in the store. Returns the validation report.
    """
    p = paths(out)
    deliveries = load_deliveries(spark, store_dir)
    validate_archives(deliveries).write.mode("overwrite").parquet(p["validation"])
    report = spark.read.parquet(p["validation"])
    rejected = report.where(~F.col("accepted")).count()
    if rejected:
        log.warning("%s archives rejected; %s has the reasons", rejected, p["validation"])
    accepted = deliveries.archives.join(report.where("accepted").select("archive_id"), "archive_id", "left_semi")
    current = current_data_files(deliveries, accepted=accepted)
    if "street" in kinds:
        write_staged(staged_places(deliveries, min_rows, current=current), p["places"])
    if "outcomes" in kinds:
        write_staged(staged_outcomes(deliveries, min_rows, current=current), p["outcomes"])
    return report


def merge(spark: SparkSession, out: str, sentinels: bool = False, merged_path: str | None = None) -> dict:
    """Join the staged tables, deduplicate, resolve outcomes and write merged.

    One action: the write of the merged rows. Each distinct joined tuple
    carries the number of times the join produces it, so an ``Observation`` on
    that write yields both the joined and the merged row counts. The staged
    counts come from the stored staged tables. Returns the four stage counts,
    which are also stored under ``audit``.
    """
    p = paths(out)
    places = read_staged_places(spark, p["places"])
    outcomes = read_staged_outcomes(spark, p["outcomes"])
    if sentinels:
        places = fill_sentinels(places.select(*PLACE_COLUMNS))
        outcomes = fill_sentinels(outcomes.select("crime_id", "outcome_type"))
    counts = {"places": places.count(), "outcomes": outcomes.count(), "joined": 0, "merged": 0}
    tuples = joined_tuple_counts(places, outcomes)
    target = merged_path or p["merged"]
    if counts["places"] == 0:
        # Adaptive execution prunes a plan over empty input together with any
        # observation on it, so an empty merge is written without one.
        write_merged(project_merged(tuples, sentinels=sentinels).select(*MERGED_COLUMNS), target)
    else:
        observation = Observation("merge_counts")
        observed_tuples = tuples.observe(
            observation, F.count(F.lit(1)).alias("merged"), F.sum("count").alias("joined")
        )
        write_merged(project_merged(observed_tuples, sentinels=sentinels).select(*MERGED_COLUMNS), target)
        observed = observation.get
        counts["joined"] = int(observed.get("joined") or 0)
        counts["merged"] = int(observed.get("merged") or 0)
    spark.createDataFrame(list(counts.items()), "stage string, rows long").coalesce(1).write.mode(
        "overwrite").parquet(p["audit"])
    log.info("merge row counts: %s", counts)
    return counts


def merged_row_count(spark: SparkSession, out: str, merged_path: str | None = None) -> int:
    """Rows of the stored merged table: from the audit of its merge, else from file footers."""
    p = paths(out)
    if merged_path is None and files.exists(spark, p["audit"]):
        row = spark.read.parquet(p["audit"]).where(F.col("stage") == "merged").first()
        if row is not None:
            return int(row.rows)
    return read_merged(spark, merged_path or p["merged"]).count()


def collect_kpis(spark: SparkSession, out: str, merged_path: str | None = None) -> DataFrame:
    """Compute, check and publish the five statistics from the stored merged table.

    All five come from one grouping-sets aggregate, one scan of the merged
    table, written once as a candidate in this run's work folder. Every check
    runs on the candidate before any statistic is written; if one fails,
    nothing is published and ``StatisticsCheckFailed`` is raised.
    """
    p = paths(out)
    merged = read_merged(spark, merged_path or p["merged"])
    candidate = f"{p['work']}/kpis-{uuid.uuid4().hex[:12]}"
    all_kpis(merged).write.mode("overwrite").parquet(candidate)
    try:
        kpis = spark.read.parquet(candidate)
        checks = check_percent_sum(kpis, merged_row_count(spark, out, merged_path)).collect()
        failed = [r.asDict() for r in checks if not r.passed]
        if failed:
            raise StatisticsCheckFailed(f"statistics not published: {failed}")
        write_kpis(spark, kpis, p["statistics"])
    finally:
        files.remove_tree(spark, candidate)
    return read_kpis(spark, p["statistics"])


def _with_retry(step, name: str, attempts: int = 2):
    for attempt in range(1, attempts + 1):
        try:
            return step()
        except Exception:
            if attempt == attempts:
                raise
            log.exception("stage %s failed, retrying", name)


def refresh_incident_statistics(spark: SparkSession, store_dir: str, out: str) -> DataFrame:
    """The monthly run: validate and stage, merge, then publish the statistics.

    One run at a time (a lock file in ``out``); each stage starts only after
    the previous one succeeded and is retried once. A failed run leaves the
    published statistics as they were.
    """
    p = paths(out)
    with files.RunLock(spark, p["lock"], uuid.uuid4().hex):
        _with_retry(lambda: ingest(spark, store_dir, out), "ingest")
        _with_retry(lambda: merge(spark, out), "merge")
        _with_retry(lambda: collect_kpis(spark, out), "statistics")
    return read_kpis(spark, p["statistics"])


def district_incidents(spark: SparkSession, merged_path: str, district: str) -> DataFrame:
    """All merged rows of one district, reading only that district's folder.

    The filter is on the partition column, so the scan lists and reads only
    the matching folder (``PartitionFilters`` in the plan).
    """
    return read_merged(spark, merged_path).where(F.col("districtName") == F.lit(district))


# Jobs over a delivery store, writing into a fresh folder of the shared folder.


def ingest_street_files_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stage the street files of accepted archives; returns the stored rows."""
    out = new_run_dir(spark, "ingest")
    ingest(spark, store_dir, out, kinds=("street",))
    return read_staged_places(spark, paths(out)["places"])


def ingest_outcome_files_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stage the outcomes files of accepted archives; returns the stored rows."""
    out = new_run_dir(spark, "ingest")
    ingest(spark, store_dir, out, kinds=("outcomes",))
    return read_staged_outcomes(spark, paths(out)["outcomes"])


def _staged_and_merged(spark: SparkSession, store_dir: str, name: str, sentinels: bool = False) -> str:
    out = new_run_dir(spark, name)
    ingest(spark, store_dir, out)
    merge(spark, out, sentinels=sentinels)
    return out


def merge_incidents_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stage, merge and write the merged table; returns the stored table."""
    out = _staged_and_merged(spark, store_dir, "merge")
    return read_merged(spark, paths(out)["merged"])


def merge_incidents_sentinel_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """The merged table written in the legacy placeholder form."""
    out = _staged_and_merged(spark, store_dir, "merge-sentinel", sentinels=True)
    return read_merged(spark, paths(out)["merged"])


def collect_kpis_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stage, merge, then check and publish the five statistics; returns them tagged."""
    out = _staged_and_merged(spark, store_dir, "statistics")
    return collect_kpis(spark, out)


def refresh_incident_statistics_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """The whole monthly run into a fresh output folder."""
    return refresh_incident_statistics(spark, store_dir, new_run_dir(spark, "refresh"))


def export_merged_file_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """The merged table flattened into one file with the district as a column."""
    out = _staged_and_merged(spark, store_dir, "export")
    return export_merged(spark, paths(out)["merged"], f"{out}/export")


def kpi_json_export_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """The five published statistics rendered as service JSON documents."""
    out = _staged_and_merged(spark, store_dir, "json")
    collect_kpis(spark, out)
    return kpi_documents(spark, paths(out)["statistics"])


# The district fetched by the district job unless another is given.
DEFAULT_DISTRICT = "Greyhaven Metropolitan Police"


def district_incidents_job(spark: SparkSession, store_dir: str, district: str = DEFAULT_DISTRICT) -> DataFrame:
    """Merged rows of one district, read from its partition of the stored table."""
    out = _staged_and_merged(spark, store_dir, "district")
    return district_incidents(spark, paths(out)["merged"], district)


def incident_versions_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Writes the version history of the staged incidents, by source month; returns the stored table."""
    history = incident_versions(load_deliveries(spark, store_dir))
    path = f"{new_run_dir(spark, 'versions')}/incident_versions"
    write_partitioned(history, path, "source_month")
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)
