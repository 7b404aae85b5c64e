"""Column expressions shared by the operators."""

from incidentlake.functions.stats import keyed_hash32, keyed_sample, percent_half_up
from incidentlake.functions.text import (
    file_kind,
    file_name_of,
    folder_of,
    full_match,
    header_names,
    is_calendar_month,
    is_csv_name,
    is_folder_month,
    is_missing,
    is_token,
    missing_headers,
    month_index,
    normal_form,
    null_if_missing,
    to_coordinate,
)

__all__ = [
    "file_kind",
    "file_name_of",
    "folder_of",
    "full_match",
    "header_names",
    "is_calendar_month",
    "is_csv_name",
    "is_folder_month",
    "is_missing",
    "is_token",
    "keyed_hash32",
    "keyed_sample",
    "missing_headers",
    "month_index",
    "normal_form",
    "null_if_missing",
    "percent_half_up",
    "to_coordinate",
]
