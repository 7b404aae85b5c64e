"""Staging newly arrived deliveries, resumable after a stop.

The staged tables are a function of the set of archives seen so far: every
month folder holds the current version of each of its files (latest arrival
wins) among the accepted archives seen. Applying archives therefore only
rewrites the source months their accepted data files touch, recomputed from the
seen archives, with dynamic partition overwrite. Spark writes the new month
folders into a staging folder and moves them in on commit, so readers never
see a half-written file, and a month is rewritten whole, so applying the same
archive twice gives the same result.

Progress is a small table of applied archive ids under ``_progress``. An
archive is recorded only after its months are written; after a stop, the run
skips recorded archives and applies the rest together, so catching up reads the
record tables as often for many archives as for one.

A month whose every file is dropped after a re-delivery keeps one placeholder
row with a NULL crime id, so that its old rows are replaced; readers of the
staged tables drop rows without a crime id.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlake.operators.cleaning import outcome_rows, place_rows, staged_files
from incidentlake.operators.manifest import current_data_files, data_files, validate_archives
from incidentlake.plans.pipeline import paths
from incidentlake.schemas import MIN_KEYED_ROWS, OUTCOMES_KIND, STREET_KIND
from incidentlake.session import new_run_dir
from incidentlake.sinks import files
from incidentlake.sinks.tables import read_staged_places, write_staged
from incidentlake.sources.deliveries import Deliveries, load_deliveries

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = "received_at timestamp, accepted boolean, archive_id bigint"


def progress_path(out: str) -> str:
    return f"{out.rstrip('/')}/_progress"


def applied_verdicts(spark: SparkSession, out: str) -> DataFrame:
    """archive_id, received_at and accepted of every archive already applied under ``out``."""
    path = progress_path(out)
    if not files.exists(spark, path):
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).parquet(path)


def applied_archives(spark: SparkSession, out: str) -> DataFrame:
    """archive_id of every archive already applied to the staged tables under ``out``."""
    return applied_verdicts(spark, out).select("archive_id").distinct()


def mark_applied(spark: SparkSession, out: str, verdicts: DataFrame) -> None:
    """Mark archives as applied; rewriting a mark is harmless."""
    verdicts.select("received_at", "accepted", "archive_id").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("archive_id").parquet(progress_path(out))


def _placeholders(months: DataFrame, kept_files: DataFrame, like: DataFrame) -> DataFrame:
    """One all-NULL row, shaped like ``like``, for every month without a kept file."""
    empty = months.join(kept_files.select("source_month"), "source_month", "left_anti")
    fill = [F.lit(None).cast(t).alias(c) for c, t in like.dtypes if c != "source_month"]
    return empty.select(*fill, "source_month")


def _sized(files: DataFrame) -> DataFrame:
    """A list of files, computed now, so that joins know its size.

    Of a list still to be computed Spark expects the worst, and shuffles all record rows to join it.
    """
    files = files.cache()
    files.count()
    return files


def apply_archives(spark: SparkSession, deliveries: Deliveries, out: str, archive_ids: list[int],
                   min_rows: int = MIN_KEYED_ROWS) -> DataFrame:
    """Apply newly arrived archives to the staged tables under ``out``.

    Returns the validation verdicts of the new archives, which are recorded as
    applied once their months are written.
    """
    p = paths(out)
    new = spark.createDataFrame([(int(a),) for a in archive_ids], "archive_id bigint")
    earlier = applied_verdicts(spark, out).join(new, "archive_id", "left_anti")
    arrived = Deliveries(
        deliveries.archives.join(new, "archive_id", "left_semi"),
        deliveries.members.join(new, "archive_id", "left_semi"),
        deliveries.street_records,
        deliveries.outcome_records,
    )
    verdicts = validate_archives(arrived).join(
        deliveries.archives.select("archive_id", "received_at"), "archive_id"
    ).cache()
    for row in verdicts.where(~F.col("accepted")).collect():
        log.warning("archive %s rejected: size_ok=%s folders_ok=%s headers_ok=%s",
                    row.archive_id, row.size_ok, row.folders_ok, row.headers_ok)
    accepted = verdicts.where("accepted").select("archive_id")
    touched = data_files(arrived.members).join(accepted, "archive_id", "left_semi")
    # Earlier verdicts are read back from the progress table, not recomputed.
    seen_accepted = (
        earlier.where("accepted").select("archive_id", "received_at")
        .unionByName(verdicts.where("accepted").select("archive_id", "received_at"))
    )
    for kind, build_rows, target in (
        (STREET_KIND, place_rows, p["places"]),
        (OUTCOMES_KIND, outcome_rows, p["outcomes"]),
    ):
        months = touched.where(F.col("kind") == kind).select(F.col("folder").alias("source_month")).distinct()
        # Only the files of the touched months are read: a month's rows depend on its files alone.
        current = _sized(current_data_files(deliveries, kind, accepted=seen_accepted).join(
            months, "source_month", "left_semi"
        ))
        touched_files = deliveries.only_files(current)
        kept = _sized(staged_files(touched_files, kind, min_rows, current=current))
        rows = build_rows(touched_files, kept)
        write_staged(rows.unionByName(_placeholders(months, kept, rows)), target, dynamic=True)
        kept.unpersist()
        current.unpersist()
    mark_applied(spark, out, verdicts)
    verdicts.unpersist()
    return verdicts


def pending_archives(spark: SparkSession, deliveries: Deliveries, out: str, limit: int | None = None) -> list[int]:
    """Ids of archives not yet applied, in arrival order (ties by archive id)."""
    pending = deliveries.archives.join(applied_archives(spark, out), "archive_id", "left_anti").orderBy(
        "received_at", "archive_id"
    )
    if limit is not None:
        pending = pending.limit(limit)
    return [r.archive_id for r in pending.select("archive_id").collect()]


def ingest_incrementally(spark: SparkSession, store_dir: str, out: str, max_archives: int | None = None,
                         min_rows: int = MIN_KEYED_ROWS) -> list[int]:
    """Apply the pending archives together; returns their ids in arrival order.

    ``max_archives`` bounds the work of one run; the next run carries on where
    this one stopped.
    """
    deliveries = load_deliveries(spark, store_dir)
    pending = pending_archives(spark, deliveries, out, max_archives)
    if pending:
        apply_archives(spark, deliveries, out, pending, min_rows)
    return pending


def resume_after_stop_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """An incremental ingest that stops after two archives and is started again.

    The second run skips what the first one recorded and stages the rest; the
    result is the staged places of an uninterrupted run.
    """
    out = new_run_dir(spark, "resume")
    ingest_incrementally(spark, store_dir, out, max_archives=2)
    ingest_incrementally(spark, store_dir, out)
    return read_staged_places(spark, paths(out)["places"])
