"""Per-incident views of the staged rows: unmatched ids, outcome histories and lags.

Rows are grouped by crime id before any join, so an id with many rows is combined
where its rows are read, and a join sees each id once on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.functions.text import is_calendar_month, month_index


def _ids(rows: DataFrame) -> DataFrame:
    return rows.select("crime_id").distinct()


def orphan_outcomes(places: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Outcome ids that match no staged incident, which the merge drops.

    Columns: crime_id, rows, outcome_types (distinct, NULL excluded),
    first_month and last_month (of the outcome files).
    """
    per_id = outcomes.groupBy("crime_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("outcome_type").alias("outcome_types"),
        F.min("source_month").alias("first_month"),
        F.max("source_month").alias("last_month"),
    )
    return per_id.join(_ids(places), "crime_id", "left_anti")


def incidents_without_outcome(places: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Staged incident ids with no outcome row at all: crime_id, place_rows, districts."""
    per_id = places.groupBy("crime_id").agg(
        F.count(F.lit(1)).alias("place_rows"),
        F.count_distinct("reported_by").alias("districts"),
    )
    return per_id.join(_ids(outcomes), "crime_id", "left_anti")


def incidents_with_multiple_outcomes(places: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Incidents whose outcomes carry two or more distinct types, each a merged row.

    Columns: crime_id, outcome_types, outcomes (sorted by code point),
    outcome_rows. The set of types per id is bounded by the outcome vocabulary,
    and collect_set combines map-side, so a hot id does not gather its rows.
    """
    per_id = outcomes.groupBy("crime_id").agg(
        F.array_sort(F.collect_set("outcome_type")).alias("outcomes"),
        F.count(F.lit(1)).alias("outcome_rows"),
    )
    several = per_id.select(
        "crime_id", F.size("outcomes").cast("long").alias("outcome_types"), "outcomes", "outcome_rows"
    ).where(F.col("outcome_types") >= 2)
    return several.join(_ids(places), "crime_id", "left_semi")


def latest_outcome(places: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The latest recorded outcome of each incident, by the month of its outcomes file.

    Among several types in the latest month the smallest by code point wins, and
    ``tied`` counts them. Columns: crime_id, latest_month, outcome_type, tied,
    outcome_rows. Three partial aggregates; no window over an incident's rows.
    """
    rows = outcomes.where(F.col("outcome_type").isNotNull())
    by_type = rows.groupBy("crime_id", "source_month", "outcome_type").agg(F.count(F.lit(1)).alias("n"))
    by_month = by_type.groupBy("crime_id", "source_month").agg(
        F.min("outcome_type").alias("outcome_type"),
        F.count(F.lit(1)).alias("tied"),
        F.sum("n").alias("n"),
    )
    per_id = by_month.groupBy("crime_id").agg(
        F.max(F.struct("source_month", "outcome_type", "tied")).alias("latest"),
        F.sum("n").alias("outcome_rows"),
    )
    return per_id.join(_ids(places), "crime_id", "left_semi").select(
        "crime_id",
        F.col("latest.source_month").alias("latest_month"),
        F.col("latest.outcome_type").alias("outcome_type"),
        F.col("latest.tied").alias("tied"),
        "outcome_rows",
    )


def outcome_lag_distribution(places: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Months from an incident to each of its outcomes, counted per lag.

    An incident's month is the smallest valid YYYY-MM among its rows; an outcome
    row's month is that of its file. Columns: lag_months (int), outcomes.
    """
    incident_month = (
        places.where(is_calendar_month("month"))
        .groupBy("crime_id")
        .agg(F.min("month").alias("incident_month"))
    )
    lag = (month_index("source_month") - month_index("incident_month")).cast("int")
    per_month = outcomes.groupBy("crime_id", "source_month").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_month.join(incident_month, "crime_id")
        .groupBy(lag.alias("lag_months"))
        .agg(F.sum("n").alias("outcomes"))
    )


def repeated_incident_months(places: DataFrame) -> DataFrame:
    """Crime ids staged under two or more distinct months: months, first/last month, rows."""
    return (
        places.groupBy("crime_id")
        .agg(
            F.count_distinct("month").alias("months"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("months") >= 2)
    )
