"""Column expressions for field text, member paths and months.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from incidentlake.schemas import (
    CALENDAR_MONTH_PATTERN,
    FOLDER_MONTH_PATTERN,
    MISSING_TOKENS,
    OUTCOMES_KIND,
    STREET_KIND,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)


def _in_tokens(c: str | Column, tokens) -> Column:
    """``c IN (tokens)`` built as one SQL expression when ``c`` is a column name.

    A single expression string costs one call into the JVM, where a Python
    ``isin`` makes one per token; it matters for plans built from many of them.
    """
    if isinstance(c, str):
        return F.expr(f"`{c}` IN ({_sql_list(tokens)})")
    return c.isin(list(tokens))


def is_missing(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    """True when the field is NULL or exactly one of the missing-value tokens."""
    return _col(c).isNull() | F.coalesce(_in_tokens(c, tokens), F.lit(False))


def is_token(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    """True when the field is present but holds a missing-value token."""
    return F.coalesce(_in_tokens(c, tokens), F.lit(False))


def null_if_missing(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    """The field text, or NULL when it is missing. Other text is kept unchanged."""
    return F.when(~_in_tokens(c, tokens), _col(c))


def to_coordinate(c: str | Column) -> Column:
    """Decimal degrees from text; NULL for text that is not a finite number."""
    if isinstance(c, str):
        d = f"try_cast(`{c}` AS DOUBLE)"
        return F.expr(f"CASE WHEN NOT isnan({d}) AND abs({d}) != double('inf') THEN {d} END")
    d = _col(c).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def full_match(c: str | Column, pattern: str) -> Column:
    """True when the whole text matches ``pattern``; NULL for NULL text.

    ``\\A`` and ``\\z`` anchor the match, so a trailing line break fails too.
    """
    return _col(c).rlike(r"\A(?:" + pattern + r")\z")


def is_folder_month(c: str | Column, pattern: str = FOLDER_MONTH_PATTERN) -> Column:
    """The folder rule of the ingest; false, not NULL, for a missing value."""
    return F.coalesce(full_match(c, pattern), F.lit(False))


def is_calendar_month(c: str | Column) -> Column:
    """True for YYYY-MM with a month from 01 to 12."""
    return F.coalesce(full_match(c, CALENDAR_MONTH_PATTERN), F.lit(False))


def month_index(c: str | Column) -> Column:
    """Months since year 0 for a YYYY-MM text: year * 12 + month - 1."""
    if isinstance(c, str):
        return F.expr(f"try_cast(substr(`{c}`, 1, 4) AS INT) * 12 + try_cast(substr(`{c}`, 6, 2) AS INT) - 1")
    c = _col(c)
    return (
        F.substring(c, 1, 4).try_cast("int") * F.lit(12) + F.substring(c, 6, 2).try_cast("int") - F.lit(1)
    )


# Member paths. With a column name each of these is one SQL expression, a
# single call into the JVM when a plan is built.

_FILE_NAME = "substring_index(`{c}`, '/', -1)"
_FOLDER = (
    "CASE WHEN instr(`{c}`, '/') > 0 "
    "THEN substr(`{c}`, 1, length(`{c}`) - length(substring_index(`{c}`, '/', -1)) - 1) END"
)


def file_name_of(path: str | Column) -> Column:
    """The part of a member path after its last '/', or the whole path."""
    if isinstance(path, str):
        return F.expr(_FILE_NAME.format(c=path))
    return F.substring_index(path, "/", -1)


def folder_of(path: str | Column) -> Column:
    """The part of a member path before its last '/', or NULL without one."""
    if isinstance(path, str):
        return F.expr(_FOLDER.format(c=path))
    name_len = F.length(F.substring_index(path, "/", -1))
    return F.when(F.instr(path, "/") > 0, path.substr(F.lit(1), F.length(path) - name_len - F.lit(1)))


def is_csv_name(file_name: str | Column) -> Column:
    """A data file ends in '.csv', lower case exactly."""
    return _col(file_name).endswith(".csv")


def file_kind(file_name: str | Column) -> Column:
    """'outcomes' when the file name mentions outcomes, else 'street'."""
    return F.when(_col(file_name).contains("outcomes"), F.lit(OUTCOMES_KIND)).otherwise(F.lit(STREET_KIND))


def header_names(header_line: str | Column) -> Column:
    """The comma-separated column names of a header line; empty when NULL."""
    return F.coalesce(F.split(_col(header_line), ",", -1), F.array().cast("array<string>"))


def missing_headers(header_line: str | Column, required) -> Column:
    """Required header names absent from the header line, compared exactly."""
    if isinstance(header_line, str):
        names = f"coalesce(split(`{header_line}`, ',', -1), cast(array() AS array<string>))"
        return F.expr(f"array_except(array({_sql_list(required)}), {names})")
    req = F.array(*[F.lit(h) for h in required])
    return F.array_except(req, header_names(header_line))


def normal_form(c: str | Column) -> Column:
    """Lower-cased text without surrounding white space, Unicode rules."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))
