"""Data-quality reports over the manifest, the raw rows and the staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.functions.text import (
    file_name_of,
    folder_of,
    full_match,
    is_csv_name,
    is_missing,
    is_token,
    month_index,
    normal_form,
)
from incidentlake.operators.cleaning import keyed_row_counts
from incidentlake.operators.manifest import current_data_files, data_file_versions, validate_archives
from incidentlake.schemas import (
    FOLDER_MONTH_PATTERN,
    MIN_KEYED_ROWS,
    OUTCOME_RECORD_COLUMNS,
    STREET_KIND,
    STREET_RECORD_COLUMNS,
)
from incidentlake.sources.deliveries import Deliveries


def member_row_counts(deliveries: Deliveries) -> DataFrame:
    """Per member with rows: raw_rows and keyed_rows over both record tables."""
    street = keyed_row_counts(deliveries.street_records.select("member_id", "crime_id"))
    outcome = keyed_row_counts(deliveries.outcome_records.select("member_id", "crime_id"))
    return (
        street.unionByName(outcome)
        .groupBy("member_id")
        .agg(F.sum("raw_rows").alias("raw_rows"), F.sum("keyed_rows").alias("keyed_rows"))
    )


def staged_file_manifest(deliveries: Deliveries, min_rows: int = MIN_KEYED_ROWS) -> DataFrame:
    """The current version of every data file path and what it adds to the staged data.

    Columns: member_path, kind, source_month, file_name, archive_id, member_id,
    raw_rows, kept_rows (0 for a dropped file), versions.
    """
    files = current_data_files(deliveries)
    counts = member_row_counts(deliveries)
    raw = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long")
    keyed = F.coalesce(F.col("keyed_rows"), F.lit(0)).cast("long")
    return files.join(counts, "member_id", "left").select(
        "member_path",
        "kind",
        "source_month",
        "file_name",
        "archive_id",
        "member_id",
        raw.alias("raw_rows"),
        F.when(keyed >= min_rows, keyed).otherwise(F.lit(0).cast("long")).alias("kept_rows"),
        "versions",
    )


def skipped_files_report(deliveries: Deliveries, min_rows: int = MIN_KEYED_ROWS) -> DataFrame:
    """Every member that adds no staged row, with the first reason that applies.

    Reasons in order: archive_rejected, outside_month_folder, not_csv, replaced,
    too_few_rows. rows counts the member's lines in both record tables.
    """
    verdict = validate_archives(deliveries).select("archive_id", "accepted")
    versions = data_file_versions(deliveries).select("member_id", "is_current")
    counts = member_row_counts(deliveries)
    m = (
        deliveries.members.select("member_id", "archive_id", "member_path")
        .join(verdict, "archive_id", "left")
        .join(versions, "member_id", "left")
        .join(counts, "member_id", "left")
    )
    keyed = F.coalesce(F.col("keyed_rows"), F.lit(0))
    reason = (
        F.when(~F.coalesce(F.col("accepted"), F.lit(False)), F.lit("archive_rejected"))
        .when(folder_of("member_path").isNull(), F.lit("outside_month_folder"))
        .when(~is_csv_name(file_name_of("member_path")), F.lit("not_csv"))
        .when(~F.col("is_current"), F.lit("replaced"))
        .when(keyed < min_rows, F.lit("too_few_rows"))
    )
    return m.select(
        "member_id",
        "archive_id",
        "member_path",
        reason.alias("reason"),
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long").alias("rows"),
    ).where(F.col("reason").isNotNull())


def _line_profile(records: DataFrame, columns, kind: str) -> DataFrame:
    """Per member: raw, keyless, no-coordinate, token-field and repeated-line counts.

    The first aggregate groups whole lines, so repeated lines collapse map-side
    and a huge file spreads over tasks by line hash rather than by member.
    """
    token_fields = sum((is_token(c).cast("int") for c in columns), F.lit(0))
    no_coords = (is_missing("longitude") | is_missing("latitude")) if kind == STREET_KIND else F.lit(False)
    lines = records.groupBy("member_id", *columns).agg(F.count(F.lit(1)).alias("n"))
    return lines.groupBy("member_id").agg(
        F.sum("n").alias("raw_rows"),
        F.sum(F.when(is_missing("crime_id"), F.col("n")).otherwise(F.lit(0))).alias("keyless_rows"),
        F.sum(F.when(no_coords, F.col("n")).otherwise(F.lit(0))).alias("no_coordinates"),
        F.sum(token_fields * F.col("n")).alias("token_fields"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
    )


def file_quality_report(deliveries: Deliveries) -> DataFrame:
    """Defect counts per current data file, dropped files included.

    Columns: member_id, member_path, kind, raw_rows, keyless_rows,
    no_coordinates, token_fields, repeated_rows.
    """
    files = current_data_files(deliveries).select("member_id", "member_path", "kind")
    street_files = files.where(F.col("kind") == STREET_KIND).select("member_id")
    outcome_files = files.where(F.col("kind") != STREET_KIND).select("member_id")
    street = _line_profile(
        deliveries.street_records.join(street_files, "member_id", "left_semi"), STREET_RECORD_COLUMNS, STREET_KIND
    )
    outcome = _line_profile(
        deliveries.outcome_records.join(outcome_files, "member_id", "left_semi"), OUTCOME_RECORD_COLUMNS, "outcomes"
    )
    profile = street.unionByName(outcome)
    zero = F.lit(0).cast("long")
    cols = ["raw_rows", "keyless_rows", "no_coordinates", "token_fields", "repeated_rows"]
    return files.join(profile, "member_id", "left").select(
        "member_id", "member_path", "kind", *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in cols]
    )


def invalid_month_values(places: DataFrame, month_pattern: str = FOLDER_MONTH_PATTERN) -> DataFrame:
    """Per Month text of the staged incidents: rows, whether it is valid, rows off their folder."""
    return places.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("month").eqNullSafe(F.col("source_month"))).alias("off_folder"),
    ).select(
        "month",
        "rows",
        F.coalesce(full_match("month", month_pattern), F.lit(False)).alias("valid"),
        "off_folder",
    )


def district_month_coverage(places: DataFrame) -> DataFrame:
    """Per district: first and last source month, months present, months missing in that span."""
    agg = places.groupBy(F.col("reported_by").alias("districtName")).agg(
        F.min("source_month").alias("first_month"),
        F.max("source_month").alias("last_month"),
        F.count_distinct("source_month").alias("months_present"),
        F.count(F.lit(1)).alias("rows"),
    )
    span = month_index("last_month") - month_index("first_month") + F.lit(1)
    return agg.select(
        "districtName",
        "first_month",
        "last_month",
        "months_present",
        (span - F.col("months_present")).cast("long").alias("months_missing"),
        "rows",
    )


def category_spelling_variants(places: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Category values that differ only in case or surrounding white space.

    Covers crime_type and last_outcome_category of the places and outcome_type
    of the outcomes. One row per (column, variant) whose normal form has two or
    more variants; rows counts the staged rows of that exact variant.
    """
    values = places.select(
        F.expr("stack(2, 'crime_type', crime_type, 'last_outcome_category', last_outcome_category)")
        .alias("column", "variant")
    ).unionByName(outcomes.select(F.lit("outcome_type").alias("column"), F.col("outcome_type").alias("variant")))
    counts = (
        values.where(F.col("variant").isNotNull())
        .groupBy("column", "variant")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normal_form", normal_form("variant"))
    )
    w = Window.partitionBy("column", "normal_form")
    return (
        counts.withColumn("variants", F.count(F.lit(1)).over(w))
        .where(F.col("variants") >= 2)
        .select("column", "normal_form", "variant", "rows")
    )
