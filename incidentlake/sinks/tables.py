"""Writing and reading the staged, merged and statistics tables.

* Staged places and outcomes: Parquet partitioned by ``source_month``.
* Merged: Parquet partitioned by ``districtName``, rebuilt in full each run.
* Statistics: one folder per published version, in it one folder per statistic holding
  one sorted file.

Writes rebalance on the partition column first: adaptive execution then sizes
the write tasks from the data and splits a district or month that holds a large
share of the rows, instead of a fixed number of write tasks. Reads
always declare the schema, so partition values such as '007' come back as
text, not as the number 7.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlake.operators.kpis import kpi_rows
from incidentlake.schemas import (
    KPI_KEY_COLUMNS,
    KPI_KEYS,
    MERGED_COLUMNS,
    MERGED_SCHEMA,
    STAGED_OUTCOMES_SCHEMA,
    STAGED_PLACES_SCHEMA,
    kpi_schema,
)
from incidentlake.sinks import files
from incidentlake.sinks.packed import pack, unpack

# Marker file of a complete version of the statistics.
PUBLISHED = "_PUBLISHED"


def write_partitioned(df: DataFrame, path: str, column: str, dynamic: bool = False) -> None:
    """Write ``df`` as Parquet partitioned by ``column``, overwriting.

    With ``dynamic`` only the partitions present in ``df`` are replaced and the
    others are kept; Spark writes into a staging folder and moves the files on
    commit, so readers never see a half-written partition.
    """
    writer = df.hint("rebalance", column).write.mode("overwrite").partitionBy(column)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_staged(df: DataFrame, path: str, dynamic: bool = False) -> None:
    """Staged rows by source month."""
    write_partitioned(df, path, "source_month", dynamic)


def read_staged_places(spark: SparkSession, path: str) -> DataFrame:
    """Staged places with the source month restored from the folder names.

    Rows without a crime id are placeholders of emptied months (see
    ``incidentlake.plans.incremental``) and are dropped.
    """
    return spark.read.schema(STAGED_PLACES_SCHEMA).parquet(path).where(F.col("crime_id").isNotNull())


def read_staged_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Staged outcomes with their source month; placeholders dropped."""
    return spark.read.schema(STAGED_OUTCOMES_SCHEMA).parquet(path).where(F.col("crime_id").isNotNull())


def write_merged(df: DataFrame, path: str) -> None:
    """The merged table, one folder per district, replacing the previous table."""
    write_partitioned(df, path, "districtName")


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The stored merged table in its column order, district as text."""
    return spark.read.schema(MERGED_SCHEMA).parquet(path).select(*MERGED_COLUMNS)


def write_kpi(df: DataFrame, path: str) -> None:
    """One statistic as a single file sorted by cases, overwriting.

    A statistic has one row per category value, so one writer task suffices.
    """
    keys = [c for c in df.columns if c not in ("cases", "percent")]
    order = [F.col("cases").desc(), *[F.col(k).asc_nulls_last() for k in keys]]
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


def write_kpis(spark: SparkSession, kpis: DataFrame, stats_dir: str) -> None:
    """Publishes all five statistics at once, as a new version under ``stats_dir``.

    Each version is a folder of its own. A marker file, created last, publishes it;
    readers take the newest version with a marker, so a failed write changes nothing
    for them.
    """
    version = f"{stats_dir.rstrip('/')}/version-{time.time_ns():020d}"
    for name in KPI_KEYS:
        write_kpi(kpi_rows(kpis, name), f"{version}/{name}")
    files.write_marker(spark, f"{version}/{PUBLISHED}")


def published_version(spark: SparkSession, stats_dir: str) -> str:
    """Folder of the newest published version of the statistics."""
    published = [v for v in files.list_dir(spark, stats_dir) if files.exists(spark, f"{v}/{PUBLISHED}")]
    if not published:
        raise FileNotFoundError(f"no published statistics in {stats_dir}")
    return max(published)


def read_kpi(spark: SparkSession, stats_dir: str, name: str) -> DataFrame:
    """One statistic of the newest published version."""
    return spark.read.schema(kpi_schema(name)).parquet(f"{published_version(spark, stats_dir)}/{name}")


def read_kpis(spark: SparkSession, stats_dir: str) -> DataFrame:
    """The five stored statistics as one table tagged by kpi."""
    parts = []
    for name in KPI_KEYS:
        df = read_kpi(spark, stats_dir, name)
        parts.append(
            df.select(
                F.lit(name).alias("kpi"),
                *[
                    (F.col(k) if k in KPI_KEYS[name] else F.lit(None).cast("string")).alias(k)
                    for k in KPI_KEY_COLUMNS
                ],
                "cases",
                "percent",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_merged(spark: SparkSession, merged_path: str, out_path: str, n_files: int = 1) -> DataFrame:
    """Flatten the partitioned merged table into ``n_files`` Parquet files.

    The district becomes an ordinary text column. ``n_files=1`` gives the single
    downloadable file; raise it for large tables, since one file means one
    writer task. That task receives the whole table, so the rows are packed
    on their way to it. ``repartition`` rather than ``coalesce`` keeps the scan of
    the partitioned table parallel; only the write is narrowed.
    """
    merged = read_merged(spark, merged_path)
    rows = unpack(pack(merged).repartition(1)) if n_files == 1 else merged.repartition(n_files)
    rows.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(MERGED_SCHEMA).parquet(out_path)


def kpi_documents(spark: SparkSession, stats_dir: str) -> DataFrame:
    """Each stored statistic as the JSON document of the service.

    One row per statistic: kpi, document = {"results": [...], "success": true}.
    Records keep their stored order, cases descending and then the keys with
    NULLs last, and a NULL key is written as JSON null. The records of one
    statistic are gathered into one array: a statistic has one row per category
    value, which is what a service returns in one response.
    """
    docs = []
    for name, keys in KPI_KEYS.items():
        df = read_kpi(spark, stats_dir, name)
        record = F.struct(*[F.col(k) for k in keys], "cases", "percent")
        order_key = F.struct(
            (-F.col("cases")).alias("o0"),
            *[f for i, k in enumerate(keys) for f in (F.col(k).isNull().alias(f"n{i}"), F.col(k).alias(f"k{i}"))],
            record.alias("record"),
        )
        items = df.agg(F.sort_array(F.collect_list(order_key)).alias("items"))
        results = F.transform(F.coalesce("items", F.array()), lambda x: x["record"])
        docs.append(
            items.select(
                F.lit(name).alias("kpi"),
                F.to_json(
                    F.struct(results.alias("results"), F.lit(True).alias("success")),
                    {"ignoreNullFields": "false"},
                ).alias("document"),
            )
        )
    out = docs[0]
    for d in docs[1:]:
        out = out.unionByName(d)
    return out
