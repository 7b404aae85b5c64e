"""Table layouts, column names and the fixed vocabularies of the pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# Minimum declared archive size; anything smaller is a broken download.
MIN_ARCHIVE_BYTES = 1_000_000

# A staged file needs at least this many rows with a crime id, or it is dropped.
MIN_KEYED_ROWS = 2

# Month folder pattern the ingest has always enforced: four digits 0-3, a
# hyphen, two digits. It rejects 2019 and accepts month 99; kept as the rule.
FOLDER_MONTH_PATTERN = r"[0-3]{4}-[0-9]{2}"

# A real calendar month, YYYY-MM with the month 01 to 12.
CALENDAR_MONTH_PATTERN = r"[0-9]{4}-(0[1-9]|1[0-2])"

# Field texts that count as missing: the empty string and the usual NA tokens
# of CSV exports (the default NA tokens of pandas).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Placeholders of the legacy output: missing text and missing coordinates.
STRING_SENTINEL = "null"
COORDINATE_SENTINEL = -0.0

# CSV header names that a street file and an outcomes file must carry.
REQUIRED_STREET_HEADERS = (
    "Crime ID",
    "Month",
    "Reported by",
    "Longitude",
    "Latitude",
    "Crime type",
    "Last outcome category",
)
REQUIRED_OUTCOME_HEADERS = ("Crime ID", "Outcome type")

# CSV header name -> column name, for every column a delivery may hold.
HEADER_TO_COLUMN = {
    "Crime ID": "crime_id",
    "Month": "month",
    "Reported by": "reported_by",
    "Falls within": "falls_within",
    "Longitude": "longitude",
    "Latitude": "latitude",
    "Location": "location",
    "LSOA code": "lsoa_code",
    "LSOA name": "lsoa_name",
    "Crime type": "crime_type",
    "Last outcome category": "last_outcome_category",
    "Context": "context",
    "Outcome type": "outcome_type",
}

STREET_KIND = "street"
OUTCOMES_KIND = "outcomes"

# Raw text columns of the record tables, in file order, without member_id.
STREET_RECORD_COLUMNS = (
    "crime_id",
    "month",
    "reported_by",
    "falls_within",
    "longitude",
    "latitude",
    "location",
    "lsoa_code",
    "lsoa_name",
    "crime_type",
    "last_outcome_category",
    "context",
)
OUTCOME_RECORD_COLUMNS = (
    "crime_id",
    "month",
    "reported_by",
    "falls_within",
    "longitude",
    "latitude",
    "location",
    "lsoa_code",
    "lsoa_name",
    "outcome_type",
)

PLACE_COLUMNS = (
    "crime_id",
    "month",
    "reported_by",
    "longitude",
    "latitude",
    "crime_type",
    "last_outcome_category",
)
PLACE_STRING_COLUMNS = ("crime_id", "month", "reported_by", "crime_type", "last_outcome_category")
COORDINATE_COLUMNS = ("longitude", "latitude")
OUTCOME_COLUMNS = ("crime_id", "outcome_type")

ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("archive_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

MEMBERS_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("archive_id", T.LongType()),
        T.StructField("member_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("header_line", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

STREET_RECORDS_SCHEMA = T.StructType(
    [T.StructField("member_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in STREET_RECORD_COLUMNS]
)

OUTCOME_RECORDS_SCHEMA = T.StructType(
    [T.StructField("member_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in OUTCOME_RECORD_COLUMNS]
)

PLACES_SCHEMA = T.StructType(
    [
        T.StructField("crime_id", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("reported_by", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("crime_type", T.StringType()),
        T.StructField("last_outcome_category", T.StringType()),
    ]
)

STAGED_PLACES_SCHEMA = T.StructType(
    PLACES_SCHEMA.fields + [T.StructField("source_month", T.StringType())]
)

OUTCOMES_SCHEMA = T.StructType(
    [
        T.StructField("crime_id", T.StringType()),
        T.StructField("outcome_type", T.StringType()),
    ]
)

STAGED_OUTCOMES_SCHEMA = T.StructType(
    OUTCOMES_SCHEMA.fields + [T.StructField("source_month", T.StringType())]
)

MERGED_COLUMNS = ("crimeId", "districtName", "latitude", "longitude", "crimeType", "lastOutcome")

MERGED_SCHEMA = T.StructType(
    [
        T.StructField("crimeId", T.StringType()),
        T.StructField("districtName", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("crimeType", T.StringType()),
        T.StructField("lastOutcome", T.StringType()),
    ]
)

# The five published statistics: stored name (its long-standing spelling kept, since
# consumers look the tables up by it) and the merged columns it groups by.
KPI_KEYS = {
    "crime_types_count": ("crimeType",),
    "crime_types_by_disctrict_count": ("crimeType", "districtName"),
    "outcome_by_disctrict_count": ("lastOutcome", "districtName"),
    "occurences_by_district": ("districtName",),
    "outcomes_count": ("lastOutcome",),
}

# Every key column of the combined statistics table, in output order.
KPI_KEY_COLUMNS = ("crimeType", "lastOutcome", "districtName")

KPIS_SCHEMA = T.StructType(
    [
        T.StructField("kpi", T.StringType()),
        T.StructField("crimeType", T.StringType()),
        T.StructField("lastOutcome", T.StringType()),
        T.StructField("districtName", T.StringType()),
        T.StructField("cases", T.LongType()),
        T.StructField("percent", T.DoubleType()),
    ]
)


def kpi_schema(name: str) -> T.StructType:
    """Schema of one stored statistic: its key columns, cases and percent."""
    fields = [T.StructField(k, T.StringType()) for k in KPI_KEYS[name]]
    fields += [T.StructField("cases", T.LongType()), T.StructField("percent", T.DoubleType())]
    return T.StructType(fields)
