"""Staging deliveries continuously with Structured Streaming.

New deliveries show up as new files of the ``archives`` table. A file-source
stream over that table yields the newly arrived archives in micro-batches; each
batch applies its archives to the staged tables with ``apply_archives``, together or,
for an ``after_archive`` callback, in arrival order. That rewrites
only the source months they touch and retracts the rows of replaced file
versions by rewriting those months whole.

Restarts are exact: the stream checkpoint records which table files each batch
consumed, a batch that did not commit is replayed after a restart, and
applying an archive twice gives the same staged data. After each micro-batch the
optional ``after_batch`` callback refreshes what depends on the staged
tables: the merged table, a statistic, or running counts.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlake.plans.current_merge import read_current, update_merged
from incidentlake.operators.histories import crime_type_history
from incidentlake.operators.kpis import kpi_crime_types
from incidentlake.plans.incremental import applied_archives, applied_verdicts, apply_archives, mark_applied
from incidentlake.plans.pipeline import merge, paths
from incidentlake.schemas import ARCHIVES_SCHEMA
from incidentlake.session import new_run_dir
from incidentlake.sinks import files
from incidentlake.sinks.tables import read_merged, read_staged_places
from incidentlake.sources.deliveries import load_deliveries, table_path

log = logging.getLogger(__name__)


def arrivals(spark: SparkSession, store_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of newly delivered archive rows, read from the archives table.

    A micro-batch takes all files that wait, or ``files_per_batch`` of them. Deliveries mostly
    touch the same months, so a backlog taken in pieces would rewrite those months for each piece.

    The table is a folder of Parquet files that grows with each delivery, or a
    single file; a single file is streamed from its folder through a file-name
    filter, since a file source watches folders.
    """
    path = table_path(store_dir, "archives")
    reader = spark.readStream.schema(ARCHIVES_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def stage_deliveries_stream(
    spark: SparkSession,
    store_dir: str,
    out: str,
    checkpoint: str,
    after_archive: Callable[[SparkSession, str, int], None] | None = None,
    available_now: bool = True,
    after_batch: Callable[[SparkSession, str, int], None] | None = None,
    interval: str = "1 minute",
):
    """Start the staging stream; returns the StreamingQuery.

    ``out`` receives the staged tables (as in ``incidentlake.plans.pipeline``)
    and a ``rejected`` report of archives that failed validation, appended as
    they arrive. ``available_now`` processes what has arrived and stops;
    otherwise the stream polls for new deliveries every ``interval``. ``after_archive``
    runs after each applied archive, ``after_batch`` once per micro-batch
    (for tables that need to be current per batch, not per archive).
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch holds the archives of the newly arrived table files.
        # A replayed batch applies them again, which changes nothing, and
        # refreshes what depends on them in case the stop came in between.
        arrived = batch.select("archive_id", "received_at").orderBy("received_at", "archive_id")
        ids = [r.archive_id for r in arrived.collect()]
        # Loaded for each batch: a loaded table keeps the files that it had at the time.
        deliveries = load_deliveries(spark, store_dir)
        # Archives are applied together unless something wants the state after each of them.
        for step in [[i] for i in ids] if after_archive is not None else [ids] if ids else []:
            verdicts = apply_archives(spark, deliveries, out, step)
            missing = set(step) - {r.archive_id for r in verdicts.select("archive_id").collect()}
            if missing:
                raise RuntimeError(f"archives {sorted(missing)} have arrived, but their tables do not show them yet")
            verdicts.where(~F.col("accepted")).withColumn("batch_id", F.lit(batch_id)).write.mode(
                "overwrite"
            ).option("partitionOverwriteMode", "dynamic").partitionBy("archive_id").parquet(f"{out}/rejected")
            if after_archive is not None:
                after_archive(spark, out, step[0])
        if after_batch is not None and ids:
            after_batch(spark, out, batch_id)
        log.info("batch %s applied archives %s", batch_id, ids)

    writer = (
        arrivals(spark, store_dir)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .queryName(f"stage-deliveries-{abs(hash(out)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_until_caught_up(spark: SparkSession, store_dir: str, out: str, checkpoint: str,
                        after_archive=None, after_batch=None) -> None:
    """Process every delivery that has arrived, then stop."""
    query = stage_deliveries_stream(spark, store_dir, out, checkpoint, after_archive, available_now=True,
                                    after_batch=after_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# What depends on the staged tables, refreshed after each micro-batch.


def keep_merged(store_dir: str) -> Callable[[SparkSession, str, int], None]:
    """An ``after_batch`` that merges the incidents touched by each micro-batch anew."""

    def update(spark: SparkSession, out: str, batch_id: int) -> None:
        update_merged(spark, store_dir, out)

    return update


def keep_crime_type_statistic(store_dir: str) -> Callable[[SparkSession, str, int], None]:
    """An ``after_batch`` that rebuilds merged and emits the crime-type statistic as of each new archive.

    The statistics of a batch are computed together, from the changes that each archive made.
    Archives are marked as reported last, so a stopped batch reports them again.
    """

    def update(spark: SparkSession, out: str, batch_id: int) -> None:
        merge(spark, out)
        verdicts = applied_verdicts(spark, out)
        new = verdicts.join(applied_archives(spark, f"{out}/reported"), "archive_id", "left_anti")
        crime_type_history(load_deliveries(spark, store_dir), verdicts, new).coalesce(1).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("archive_id").parquet(f"{out}/crime_type_updates")
        mark_applied(spark, f"{out}/reported", new)

    return update


def refresh_monthly_district_counts(spark: SparkSession, out: str, batch_id: int) -> None:
    """Recount staged rows and incidents per (incident month, district)."""
    places = read_staged_places(spark, paths(out)["places"])
    monthly_district_counts(places).write.mode("overwrite").parquet(f"{out}/monthly_district_counts")


def monthly_district_counts(places: DataFrame) -> DataFrame:
    """Staged rows and distinct incidents per (Month text, district)."""
    return places.groupBy("month", F.col("reported_by").alias("districtName")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("crime_id").alias("incidents")
    )


def _stream_run(spark: SparkSession, store_dir: str, name: str, after_archive=None, after_batch=None) -> str:
    out = new_run_dir(spark, name)
    run_until_caught_up(spark, store_dir, out, f"{out}/_checkpoint", after_archive, after_batch)
    return out


def stream_ingest_deliveries_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stage every delivered archive through the stream; returns the staged places."""
    out = _stream_run(spark, store_dir, "stream-ingest")
    return read_staged_places(spark, paths(out)["places"])


def stream_merge_late_outcomes_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Keep the merged table current while deliveries stream in; returns the final table."""
    out = _stream_run(spark, store_dir, "stream-merge", after_batch=keep_merged(store_dir))
    return read_current(spark, out)


def stream_kpi_crime_types_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Emit the crime-type statistic after each archive; returns the final statistic."""
    out = _stream_run(spark, store_dir, "stream-kpi", after_batch=keep_crime_type_statistic(store_dir))
    return kpi_crime_types(read_merged(spark, paths(out)["merged"]))


def stream_monthly_district_counts_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Running counts per incident month and district; returns the final counts."""
    out = _stream_run(spark, store_dir, "stream-monthly", after_batch=refresh_monthly_district_counts)
    return spark.read.parquet(f"{out}/monthly_district_counts")
