"""Reading and cleaning the rows of the current data files into staged rows.

The rules, applied to every field of the current version of each data file of
an accepted archive:

* a field that is NULL or a missing-value token becomes NULL; other text is kept
  exactly, with no trimming and no case folding;
* coordinates become doubles, NULL when the text is not a finite number;
* rows without a crime id are dropped;
* a file left with fewer than ``min_rows`` rows is dropped whole.

The per-file row test is a partial aggregate per member, joined back through
the small file table, not a window over the rows: a window would send every
row of a huge file to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.functions.text import is_missing, null_if_missing, to_coordinate
from incidentlake.operators.manifest import current_data_files
from incidentlake.schemas import (
    COORDINATE_COLUMNS,
    COORDINATE_SENTINEL,
    MIN_KEYED_ROWS,
    OUTCOMES_KIND,
    PLACE_COLUMNS,
    PLACE_STRING_COLUMNS,
    STREET_KIND,
    STRING_SENTINEL,
)
from incidentlake.sources.deliveries import Deliveries


def read_places(members: DataFrame, street_records: DataFrame) -> DataFrame:
    """Street rows typed into the seven place columns, without cleaning.

    Covers every member whose path ends in '.csv' and whose file name does not
    mention outcomes. Text is unchanged; coordinates are the decimal value of
    their text, NULL when the text is not a number ('NaN' included).
    """
    street_members = members.where(
        F.col("member_path").endswith(".csv")
        & ~F.substring_index("member_path", "/", -1).contains("outcomes")
    ).select("member_id")
    rows = street_records.join(street_members, "member_id", "left_semi")
    return rows.select(
        "member_id",
        "crime_id",
        "month",
        "reported_by",
        to_coordinate("longitude").alias("longitude"),
        to_coordinate("latitude").alias("latitude"),
        "crime_type",
        "last_outcome_category",
    )


def read_outcomes(members: DataFrame, outcome_records: DataFrame) -> DataFrame:
    """Outcome rows as (member_id, crime_id, outcome_type), without cleaning."""
    outcome_members = members.where(
        F.col("member_path").endswith(".csv")
        & F.substring_index("member_path", "/", -1).contains("outcomes")
    ).select("member_id")
    return outcome_records.join(outcome_members, "member_id", "left_semi").select(
        "member_id", "crime_id", "outcome_type"
    )


def keyed_row_counts(records: DataFrame) -> DataFrame:
    """Per member: raw_rows and keyed_rows (rows whose crime id is not missing)."""
    return records.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~is_missing("crime_id")).alias("keyed_rows"),
    )


def staged_files(deliveries: Deliveries, kind: str, min_rows: int = MIN_KEYED_ROWS,
                 accepted: DataFrame | None = None, current: DataFrame | None = None) -> DataFrame:
    """Current data files of ``kind`` that keep at least ``min_rows`` keyed rows.

    Columns: member_id, source_month. ``accepted`` is as in
    ``current_data_files``; ``current`` is its result when already built.
    """
    records = deliveries.street_records if kind == STREET_KIND else deliveries.outcome_records
    if current is None:
        current = current_data_files(deliveries, kind, accepted)
    files = current.where(F.col("kind") == kind).select("member_id", "source_month")
    # Counted before the join, so a huge file is combined where its rows are read.
    kept = keyed_row_counts(records).where(F.col("keyed_rows") >= min_rows).select("member_id")
    return files.join(kept, "member_id", "left_semi")


def clean_places(rows: DataFrame) -> DataFrame:
    """Missing tokens to NULL and coordinates to doubles; other text unchanged.

    ``rows`` holds the seven raw place columns; any other column passes through.
    """
    strings = {c: null_if_missing(c).alias(c) for c in PLACE_STRING_COLUMNS}
    coords = {c: to_coordinate(null_if_missing(c)).alias(c) for c in COORDINATE_COLUMNS}
    exprs = {**strings, **coords}
    extra = [c for c in rows.columns if c not in exprs]
    return rows.select(*[exprs[c] for c in PLACE_COLUMNS], *extra)


def place_rows(deliveries: Deliveries, files: DataFrame, *also: str) -> DataFrame:
    """Cleaned rows of the given street files (member_id, source_month), keyed rows only.

    ``also`` names further columns of ``files`` to keep.
    """
    rows = deliveries.street_records.select("member_id", *PLACE_COLUMNS).join(files, "member_id")
    cleaned = clean_places(rows.drop("member_id"))
    return cleaned.where(F.col("crime_id").isNotNull()).select(*PLACE_COLUMNS, "source_month", *also)


def outcome_rows(deliveries: Deliveries, files: DataFrame, *also: str) -> DataFrame:
    """Cleaned rows of the given outcomes files (member_id, source_month), keyed rows only."""
    rows = deliveries.outcome_records.select("member_id", "crime_id", "outcome_type").join(files, "member_id")
    return rows.select(
        null_if_missing("crime_id").alias("crime_id"),
        null_if_missing("outcome_type").alias("outcome_type"),
        "source_month",
        *also,
    ).where(F.col("crime_id").isNotNull())


def staged_places(deliveries: Deliveries, min_rows: int = MIN_KEYED_ROWS,
                  accepted: DataFrame | None = None, current: DataFrame | None = None) -> DataFrame:
    """Cleaned incident rows of the current street files, one per kept line.

    Columns: crime_id, month, reported_by, longitude, latitude, crime_type,
    last_outcome_category, source_month. Repeated lines are kept.
    """
    return place_rows(deliveries, staged_files(deliveries, STREET_KIND, min_rows, accepted, current))


def staged_outcomes(deliveries: Deliveries, min_rows: int = MIN_KEYED_ROWS,
                    accepted: DataFrame | None = None, current: DataFrame | None = None) -> DataFrame:
    """Cleaned outcome rows of the current outcomes files: crime_id, outcome_type, source_month.

    Repeated lines are kept, and so are outcomes whose incident is unknown.
    """
    return outcome_rows(deliveries, staged_files(deliveries, OUTCOMES_KIND, min_rows, accepted, current))


def fill_sentinels(df: DataFrame, strings=None, coordinates=None) -> DataFrame:
    """Missing text becomes 'null' and missing coordinates -0.0, the legacy placeholders."""
    strings = [c for c in df.columns if c in set(strings or PLACE_STRING_COLUMNS + ("outcome_type",))]
    coordinates = [c for c in df.columns if c in set(coordinates or COORDINATE_COLUMNS)]
    exprs = []
    for c in df.columns:
        if c in strings:
            exprs.append(F.coalesce(F.col(c), F.lit(STRING_SENTINEL)).alias(c))
        elif c in coordinates:
            exprs.append(F.coalesce(F.col(c), F.lit(COORDINATE_SENTINEL)).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)
