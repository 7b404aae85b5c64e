"""What a re-delivered file or the newest archive changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.operators.manifest import accepted_archives, data_files
from incidentlake.schemas import STREET_KIND, STREET_RECORD_COLUMNS
from incidentlake.sources.deliveries import Deliveries


def redelivery_diff(deliveries: Deliveries) -> DataFrame:
    """Incidents whose lines changed between the previous and current version of a street file.

    For every street path held by two or more accepted archives, the current
    version is the latest arrival (ties to the larger archive id) and the
    previous one the next latest. A crime id's lines are the multiset of its raw
    rows; keyless lines group under a NULL id. One row per (member_path,
    crime_id) whose multisets differ, with change 'added', 'removed' or
    'changed' and the multiset sizes before and after.

    The comparison is one aggregate over whole lines with a count per version,
    so no row-by-row join with NULL-safe keys is needed.
    """
    files = (
        data_files(deliveries.members)
        .where(F.col("kind") == STREET_KIND)
        .join(accepted_archives(deliveries), "archive_id")
    )
    # The ranking runs over the versions of one path, a handful of rows each.
    w = Window.partitionBy("member_path").orderBy(F.col("received_at").desc(), F.col("archive_id").desc())
    versions = files.select(
        "member_path", "member_id", F.row_number().over(w).alias("version"), F.count(F.lit(1)).over(
            Window.partitionBy("member_path")).alias("versions")
    ).where((F.col("versions") >= 2) & (F.col("version") <= 2))
    lines = deliveries.street_records.join(versions.select("member_id", "member_path", "version"), "member_id")
    per_line = lines.groupBy("member_path", *STREET_RECORD_COLUMNS).agg(
        F.count_if(F.col("version") == 2).alias("before"),
        F.count_if(F.col("version") == 1).alias("after"),
    )
    per_id = per_line.groupBy("member_path", "crime_id").agg(
        F.sum("before").alias("lines_before"),
        F.sum("after").alias("lines_after"),
        F.max((F.col("before") != F.col("after")).cast("int")).alias("differs"),
    )
    change = (
        F.when(F.col("lines_before") == 0, F.lit("added"))
        .when(F.col("lines_after") == 0, F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return per_id.where(F.col("differs") == 1).select(
        "member_path",
        "crime_id",
        change.alias("change"),
        F.col("lines_before").cast("long").alias("lines_before"),
        F.col("lines_after").cast("long").alias("lines_after"),
    )


def newest_accepted_archive(deliveries: Deliveries) -> DataFrame:
    """The accepted archive with the latest arrival, ties to the larger id: one archive_id row."""
    return (
        accepted_archives(deliveries)
        .orderBy(F.col("received_at").desc(), F.col("archive_id").desc())
        .limit(1)
        .select("archive_id")
    )


def compare_shares(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Side by side (key, cases, percent) tables; a missing group reads 0.

    A union and one aggregate rather than a full outer join, so a NULL key
    matches itself.
    """
    tagged = before.select(
        key,
        F.col("cases").alias("cases_before"),
        F.lit(0).cast("long").alias("cases_after"),
        F.col("percent").alias("percent_before"),
        F.lit(0.0).alias("percent_after"),
    ).unionByName(
        after.select(
            key,
            F.lit(0).cast("long").alias("cases_before"),
            F.col("cases").alias("cases_after"),
            F.lit(0.0).alias("percent_before"),
            F.col("percent").alias("percent_after"),
        )
    )
    agg = tagged.groupBy(key).agg(
        F.sum("cases_before").alias("cases_before"),
        F.sum("cases_after").alias("cases_after"),
        F.sum("percent_before").alias("percent_before"),
        F.sum("percent_after").alias("percent_after"),
    )
    return agg.select(
        key,
        "cases_before",
        "cases_after",
        (F.col("cases_after") - F.col("cases_before")).alias("delta"),
        "percent_before",
        "percent_after",
    )
