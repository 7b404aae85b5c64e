"""A store of staged files to which every delivery is added, with a log of what it changed.

The store keeps the cleaned rows of each data file in a folder of its own, named by the
file's path in the deliveries::

    out/files/street/member_path=<path>/      cleaned incident rows
    out/files/outcomes/member_path=<path>/    cleaned outcome rows
    out/log/archive_id=<id>/                  what each archive added or replaced

Adding a delivery writes the folders of the files that it holds and leaves all others
alone. A file without rows that count keeps one placeholder row with a NULL crime id, so
that the rows of its earlier version go; readers drop it.

The log is written after the files, and archives are marked as added last. Row counts
before a change come from the log, never from the files, so a call that was stopped
anywhere can be repeated and gives the same files and log.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from incidentlake.operators.cleaning import keyed_row_counts, outcome_rows, place_rows
from incidentlake.operators.manifest import data_files, validate_archives
from incidentlake.plans.incremental import mark_applied, pending_archives
from incidentlake.schemas import MIN_KEYED_ROWS, OUTCOMES_KIND, STAGED_OUTCOMES_SCHEMA, STAGED_PLACES_SCHEMA, STREET_KIND
from incidentlake.session import new_run_dir
from incidentlake.sinks import files
from incidentlake.sinks.tables import write_partitioned
from incidentlake.sources.deliveries import Deliveries, load_deliveries

LOG_COLUMNS = ("archive_id", "member_id", "member_path", "kind", "action", "rows_before", "rows_after")
_LOG_SCHEMA = (
    "member_id bigint, member_path string, kind string, action string, rows_before bigint, rows_after bigint,"
    " received_at timestamp, archive_id bigint"
)


def _log_path(out: str) -> str:
    return f"{out.rstrip('/')}/log"


def _read_log(spark: SparkSession, out: str) -> DataFrame:
    if not files.exists(spark, _log_path(out)):
        return spark.createDataFrame([], _LOG_SCHEMA)
    return spark.read.schema(_LOG_SCHEMA).parquet(_log_path(out))


def read_log(spark: SparkSession, out: str) -> DataFrame:
    """One row per data file of each added archive: what it did to the stored rows of its path."""
    return _read_log(spark, out).select(*LOG_COLUMNS)


def read_files(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """The stored rows of all 'street' or 'outcomes' files, with their ``member_path``."""
    schema = STAGED_PLACES_SCHEMA if kind == STREET_KIND else STAGED_OUTCOMES_SCHEMA
    schema = StructType([*schema.fields, StructField("member_path", StringType())])
    return spark.read.schema(schema).parquet(f"{out.rstrip('/')}/files/{kind}").where(F.col("crime_id").isNotNull())


def _changes(deliveries: Deliveries, arrived: DataFrame, logged: DataFrame, min_rows: int) -> DataFrame:
    """The log rows of the files in ``arrived``, and whether each one is the last of its path."""
    held = deliveries.only_files(arrived)
    counts = keyed_row_counts(held.street_records.select("member_id", "crime_id").union(held.outcome_records.select("member_id", "crime_id")))
    rows = F.when(F.col("keyed_rows") >= min_rows, F.col("keyed_rows")).otherwise(0)
    earlier = logged.groupBy("member_path").agg(F.max_by("rows_after", F.struct("received_at", "archive_id")).alias("stored"))
    in_order = Window.partitionBy("member_path").orderBy("received_at", "archive_id")
    return (
        arrived.join(counts, "member_id", "left")
        .join(earlier, "member_path", "left")
        .withColumn("rows_after", rows.cast("bigint"))
        .withColumn("before", F.coalesce(F.lag("rows_after").over(in_order), "stored"))
        .withColumn("is_last", F.lead("archive_id").over(in_order).isNull())
        .withColumn("action", F.when(F.col("before").isNull(), "added").otherwise("replaced"))
        .withColumn("rows_before", F.coalesce("before", F.lit(0)).cast("bigint"))
    )


def append_deliveries(spark: SparkSession, store_dir: str, out: str, max_archives: int | None = None, min_rows: int = MIN_KEYED_ROWS) -> DataFrame:
    """Add the archives of a delivery store that ``out`` does not hold yet; returns the whole log.

    Accepted archives are added in the order in which they arrived (ties by id), up to
    ``max_archives`` of them. They are applied together: each file is written once, in its
    last version, and the log still tells what every archive on its own did. With nothing
    new to add, nothing is written.
    """
    deliveries = load_deliveries(spark, store_dir)
    pending = pending_archives(spark, deliveries, out, max_archives)
    if not pending:
        return read_log(spark, out)
    new = deliveries.archives.where(F.col("archive_id").isin(pending))
    members = deliveries.members.where(F.col("archive_id").isin(pending))
    work = f"{out.rstrip('/')}/_work-{uuid.uuid4().hex[:12]}"
    validate_archives(replace(deliveries, archives=new, members=members)).join(
        new.select("archive_id", "received_at"), "archive_id").write.parquet(f"{work}/verdicts")
    verdicts = spark.read.parquet(f"{work}/verdicts")

    arrived = data_files(members).join(verdicts.where("accepted").select("archive_id", "received_at"), "archive_id")
    # A stopped call may have logged archives that it did not mark as added.
    logged = _read_log(spark, out).where(~F.col("archive_id").isin(pending))
    _changes(deliveries, arrived, logged, min_rows).write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")

    last = changes.where("is_last").withColumnRenamed("folder", "source_month")
    held = deliveries.only_files(last.where("rows_after > 0"))
    for kind, build_rows in ((STREET_KIND, place_rows), (OUTCOMES_KIND, outcome_rows)):
        of_kind = last.where(F.col("kind") == kind)
        rows = build_rows(held, of_kind.where("rows_after > 0").select("member_id", "source_month", "member_path"), "member_path")
        placeholders = of_kind.where("rows_after = 0").select(
            *(F.lit(None).cast(t).alias(c) for c, t in rows.dtypes if c not in ("source_month", "member_path")), "source_month", "member_path")
        write_partitioned(rows.unionByName(placeholders), f"{out.rstrip('/')}/files/{kind}", "member_path", dynamic=True)
    changes.select(*LOG_COLUMNS, "received_at").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "archive_id").parquet(_log_path(out))
    mark_applied(spark, out, verdicts)
    files.remove_tree(spark, work)
    return read_log(spark, out)


def append_deliveries_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """A store that begins with the first delivery and then gets all later ones; returns its log."""
    out = new_run_dir(spark, "files")
    append_deliveries(spark, store_dir, out, max_archives=1)
    return append_deliveries(spark, store_dir, out)
