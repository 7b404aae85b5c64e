"""A merged table that follows deliveries without being rebuilt.

Each row stands in the folder of its home month, the first source month that reports its
incident with the same details::

    out/current/merged/home_month=YYYY-MM/

The first time, everything staged is merged. After further archives are staged, only the
incidents named by the files they touched are merged again, whether those files added,
changed or dropped them, and only the months that hold such incidents are rewritten. Late
outcomes mostly concern recent months, so older ones stay as they are.

Archives are marked as merged last. After a stop the same incidents are merged again from the
staged tables, which gives the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from incidentlake.functions.text import null_if_missing
from incidentlake.operators.manifest import data_files
from incidentlake.operators.merge import project_merged
from incidentlake.plans.incremental import applied_archives, applied_verdicts, mark_applied
from incidentlake.plans.pipeline import paths
from incidentlake.schemas import MERGED_COLUMNS, MERGED_SCHEMA, PLACE_COLUMNS
from incidentlake.sinks import files
from incidentlake.sinks.tables import read_staged_outcomes, read_staged_places, write_partitioned
from incidentlake.sources.deliveries import load_deliveries

_SCHEMA = StructType([*MERGED_SCHEMA.fields, StructField("home_month", StringType())])


def _table(out: str) -> str:
    return f"{out.rstrip('/')}/current/merged"


def _read(spark: SparkSession, out: str) -> DataFrame:
    if not files.exists(spark, _table(out)):
        return spark.createDataFrame([], _SCHEMA)
    # A month that lost all its incidents keeps one row without an id.
    return spark.read.schema(_SCHEMA).parquet(_table(out)).where(F.col("crimeId").isNotNull())


def read_current(spark: SparkSession, out: str) -> DataFrame:
    """The merged rows of everything staged and merged under ``out`` so far."""
    return _read(spark, out).select(*MERGED_COLUMNS)


def _touched_incidents(spark: SparkSession, store_dir: str, out: str, new: DataFrame) -> DataFrame:
    """Ids in any delivered version of the files that the ``new`` archives hold."""
    deliveries = load_deliveries(spark, store_dir)
    staged = data_files(deliveries.members).join(applied_verdicts(spark, out).where("accepted").select("archive_id"), "archive_id", "left_semi")
    touched = staged.join(new, "archive_id", "left_semi").select("member_path")
    held = deliveries.only_files(staged.join(touched, "member_path", "left_semi"))
    ids = held.street_records.select("crime_id").union(held.outcome_records.select("crime_id"))
    return ids.select(null_if_missing("crime_id").alias("crime_id")).where("crime_id IS NOT NULL").distinct()


def _merge(places: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The rows of ``merge_incidents`` with their home months."""
    homes = places.groupBy(*PLACE_COLUMNS).agg(F.min("source_month").alias("home_month"))
    pairs = outcomes.select("crime_id", "outcome_type").distinct()
    return project_merged(homes.join(pairs, "crime_id", "left"), also=("home_month",)).select(*_SCHEMA.names)


def update_merged(spark: SparkSession, store_dir: str, out: str) -> list[str]:
    """Bring the merged table up to the staged tables; returns the home months that it rewrote."""
    done = f"{out.rstrip('/')}/current"
    verdicts = applied_verdicts(spark, out).join(applied_archives(spark, done), "archive_id", "left_anti")
    if verdicts.isEmpty():
        return []
    staged = paths(out)
    places, outcomes = read_staged_places(spark, staged["places"]), read_staged_outcomes(spark, staged["outcomes"])
    if applied_archives(spark, done).isEmpty():
        write_partitioned(_merge(places, outcomes), _table(out), "home_month")
        mark_applied(spark, done, verdicts)
        return sorted(r.home_month for r in _read(spark, out).select("home_month").distinct().collect())

    work = f"{done}/_work-{uuid.uuid4().hex[:12]}"
    _touched_incidents(spark, store_dir, out, verdicts.select("archive_id")).write.parquet(f"{work}/ids")
    ids = spark.read.parquet(f"{work}/ids")

    _merge(places.join(ids, "crime_id", "left_semi"), outcomes.join(ids, "crime_id", "left_semi")).write.parquet(f"{work}/new")
    new = spark.read.schema(_SCHEMA).parquet(f"{work}/new")

    current, changed = _read(spark, out), ids.withColumnRenamed("crime_id", "crimeId")
    months = new.select("home_month").union(current.join(changed, "crimeId", "left_semi").select("home_month")).distinct()
    rewritten = sorted(r.home_month for r in months.collect())
    kept = current.where(F.col("home_month").isin(rewritten)).join(changed, "crimeId", "left_anti").select(*_SCHEMA.names)
    kept.union(new).write.parquet(f"{work}/months")
    rows = spark.read.schema(_SCHEMA).parquet(f"{work}/months")
    emptied = set(rewritten) - {r.home_month for r in rows.select("home_month").distinct().collect()}
    placeholders = spark.createDataFrame([(None,) * len(MERGED_COLUMNS) + (month,) for month in sorted(emptied)], _SCHEMA)
    write_partitioned(rows.union(placeholders), _table(out), "home_month", dynamic=True)
    mark_applied(spark, done, verdicts)
    files.remove_tree(spark, work)
    return rewritten
