"""The file manifest of the deliveries and the checks made before ingest.

The member table is the manifest of the deliveries: every rule is a column
expression or an aggregate over it, so all archives are checked in one
distributed pass rather than file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.functions.text import (
    file_kind,
    file_name_of,
    folder_of,
    is_csv_name,
    is_folder_month,
    missing_headers,
)
from incidentlake.schemas import (
    FOLDER_MONTH_PATTERN,
    MIN_ARCHIVE_BYTES,
    OUTCOMES_KIND,
    REQUIRED_OUTCOME_HEADERS,
    REQUIRED_STREET_HEADERS,
    STREET_KIND,
)
from incidentlake.sources.deliveries import Deliveries


def discover_files(members: DataFrame, month_pattern: str = FOLDER_MONTH_PATTERN) -> DataFrame:
    """One row per archive member: folder, file name, month check, CSV check and kind.

    ``folder`` is the path before its last '/', NULL for files beside the month
    folders. ``kind`` ('street' or 'outcomes') is set only for CSV files inside
    a folder, the files the ingest reads.
    """
    folder = folder_of("member_path")
    name = file_name_of("member_path")
    in_leaf = folder.isNotNull()
    is_csv = is_csv_name(name)
    return members.select(
        "member_id",
        "archive_id",
        folder.alias("folder"),
        name.alias("file_name"),
        in_leaf.alias("in_leaf_folder"),
        is_folder_month(folder, month_pattern).alias("month_ok"),
        is_csv.alias("is_csv"),
        F.when(in_leaf & is_csv, file_kind(name)).alias("kind"),
        "size_bytes",
    )


def data_files(members: DataFrame) -> DataFrame:
    """The CSV members inside month folders, with their kind and folder.

    Columns: member_id, archive_id, member_path, folder, file_name, kind,
    header_line.
    """
    folder = folder_of("member_path")
    name = file_name_of("member_path")
    return members.where(folder.isNotNull() & is_csv_name(name)).select(
        "member_id",
        "archive_id",
        "member_path",
        folder.alias("folder"),
        name.alias("file_name"),
        file_kind(name).alias("kind"),
        "header_line",
    )


def _missing_for_kind(kind_col: str = "kind", header_col: str = "header_line"):
    return F.when(
        F.col(kind_col) == OUTCOMES_KIND, missing_headers(header_col, REQUIRED_OUTCOME_HEADERS)
    ).otherwise(missing_headers(header_col, REQUIRED_STREET_HEADERS))


def check_file_sizes(archives: DataFrame, min_bytes: int = MIN_ARCHIVE_BYTES) -> DataFrame:
    """One row per archive; passed when its declared size is at least ``min_bytes``."""
    return archives.select(
        "archive_id", "size_bytes", F.coalesce(F.col("size_bytes") >= min_bytes, F.lit(False)).alias("passed")
    )


def check_month_folders(members: DataFrame, month_pattern: str = FOLDER_MONTH_PATTERN) -> DataFrame:
    """One row per (archive, folder): the number of files in it and whether its name is a month."""
    folder = folder_of("member_path")
    return (
        members.select("archive_id", folder.alias("folder"))
        .where(F.col("folder").isNotNull())
        .groupBy("archive_id", "folder")
        .agg(F.count(F.lit(1)).alias("files"))
        .select("archive_id", "folder", "files", is_folder_month("folder", month_pattern).alias("passed"))
    )


def check_required_columns(members: DataFrame) -> DataFrame:
    """One row per (data file, required column absent from its header line).

    The output is empty exactly when every data file carries its columns.
    """
    return data_files(members).select(
        "member_id",
        "archive_id",
        "member_path",
        "kind",
        F.explode(_missing_for_kind()).alias("missing_column"),
    )


def validate_archives(
    deliveries: Deliveries,
    min_bytes: int = MIN_ARCHIVE_BYTES,
    month_pattern: str = FOLDER_MONTH_PATTERN,
) -> DataFrame:
    """One row per archive with the three checks and the verdict.

    size_ok: the declared size is at least ``min_bytes``. folders_ok: every
    member folder is named like a month. headers_ok: every data file carries
    the columns of its kind. An archive without members passes the member
    checks. Only accepted archives feed the staged data.
    """
    folder = folder_of("member_path")
    name = file_name_of("member_path")
    is_data = folder.isNotNull() & is_csv_name(name)
    member_checks = (
        deliveries.members.select(
            "archive_id",
            "header_line",
            folder.alias("folder"),
            is_data.alias("is_data"),
            file_kind(name).alias("kind"),
        )
        .select(
            "archive_id",
            # NULL for members beside the folders or not data files, which bool_and ignores.
            F.when(F.col("folder").isNotNull(), is_folder_month("folder", month_pattern)).alias("folder_ok"),
            F.when(F.col("is_data"), F.size(_missing_for_kind()) == 0).alias("header_ok"),
        )
        .groupBy("archive_id")
        .agg(F.bool_and("folder_ok").alias("folders_ok"), F.bool_and("header_ok").alias("headers_ok"))
    )
    size_ok = F.coalesce(F.col("size_bytes") >= min_bytes, F.lit(False))
    folders_ok = F.coalesce(F.col("folders_ok"), F.lit(True))
    headers_ok = F.coalesce(F.col("headers_ok"), F.lit(True))
    return deliveries.archives.join(member_checks, "archive_id", "left").select(
        "archive_id",
        size_ok.alias("size_ok"),
        folders_ok.alias("folders_ok"),
        headers_ok.alias("headers_ok"),
        (size_ok & folders_ok & headers_ok).alias("accepted"),
    )


def accepted_archives(deliveries: Deliveries, **checks) -> DataFrame:
    """archive_id and received_at of the archives that pass validation."""
    verdict = validate_archives(deliveries, **checks).where("accepted").select("archive_id")
    return deliveries.archives.join(verdict, "archive_id", "left_semi").select("archive_id", "received_at")


def data_file_versions(deliveries: Deliveries, **checks) -> DataFrame:
    """Every data file of an accepted archive, ranked among the versions of its path.

    A path delivered again replaces its earlier versions: the latest arrival
    wins, and on equal arrival times the larger archive id. Columns: member_id,
    archive_id, member_path, folder, file_name, kind, received_at, is_current,
    versions.
    """
    files = data_files(deliveries.members).join(accepted_archives(deliveries, **checks), "archive_id")
    winners = files.groupBy("member_path").agg(
        F.max(F.struct("received_at", "archive_id")).alias("latest"),
        F.count(F.lit(1)).alias("versions"),
    )
    return files.join(winners, "member_path").select(
        "member_id",
        "archive_id",
        "member_path",
        "folder",
        "file_name",
        "kind",
        "received_at",
        (
            (F.col("latest.received_at") == F.col("received_at"))
            & (F.col("latest.archive_id") == F.col("archive_id"))
        ).alias("is_current"),
        "versions",
    )


def current_data_files(deliveries: Deliveries, kind: str | None = None, accepted: DataFrame | None = None,
                       **checks) -> DataFrame:
    """The winning version of every data file path of the accepted archives.

    Columns: member_path, member_id, archive_id, kind, source_month (the folder
    name), file_name, versions. ``kind`` limits the result to 'street' or
    'outcomes' files. ``accepted`` (archive_id, received_at) replaces the
    validation when the verdicts are already known, e.g. read back from a
    stored validation report.
    """
    if accepted is None:
        accepted = accepted_archives(deliveries, **checks)
    files = data_files(deliveries.members).join(accepted.select("archive_id", "received_at"), "archive_id")
    if kind is not None:
        files = files.where(F.col("kind") == kind)
    latest = files.groupBy("member_path").agg(
        F.max(F.struct("received_at", "archive_id", "member_id", "folder", "file_name", "kind")).alias("v"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select(
        "member_path",
        F.col("v.member_id").alias("member_id"),
        F.col("v.archive_id").alias("archive_id"),
        F.col("v.kind").alias("kind"),
        F.col("v.folder").alias("source_month"),
        F.col("v.file_name").alias("file_name"),
        "versions",
    )


__all__ = [
    "STREET_KIND",
    "OUTCOMES_KIND",
    "accepted_archives",
    "check_file_sizes",
    "check_month_folders",
    "check_required_columns",
    "current_data_files",
    "data_file_versions",
    "data_files",
    "discover_files",
    "validate_archives",
]
