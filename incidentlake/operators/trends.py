"""Breakdowns of staged and merged rows: trends, maps, rankings and district shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.operators.kpis import count_and_share
from incidentlake.operators.merge import distinct_joined


def monthly_crime_type_counts(places: DataFrame) -> DataFrame:
    """Staged rows and distinct incidents per (month text, crime type)."""
    return places.groupBy("month", "crime_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("crime_id").alias("incidents"),
    )


def grid_cell(c: str, cells_per_degree: int = 100):
    """floor(coordinate x cells_per_degree) on the decimal value, not the binary one.

    A double such as 0.29 is 0.28999...; the cast to decimal goes through its
    shortest decimal text, so the cell is that of the value written in the file.
    Numbers too large for the decimal type have no fraction as doubles either.
    """
    exact = F.floor(F.col(c).try_cast("decimal(30,15)") * F.lit(cells_per_degree)).cast("long")
    return F.coalesce(exact, F.floor(F.col(c) * F.lit(cells_per_degree)))


def geo_grid_counts(places: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Staged rows and distinct incidents per occupied grid cell (0.01 degree by default)."""
    return (
        places.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        .groupBy(
            grid_cell("longitude", cells_per_degree).alias("cell_x"),
            grid_cell("latitude", cells_per_degree).alias("cell_y"),
        )
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("crime_id").alias("incidents"))
    )


def top_per_group(df: DataFrame, group: str, item: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent values of ``item`` per ``group``, ties by value.

    The ranking window runs over the aggregated (group, item) rows, whose number
    per group is bounded by the item vocabulary. Columns: group, rank, item,
    cases.
    """
    counts = df.groupBy(group, item).agg(F.count(F.lit(1)).alias("cases"))
    w = Window.partitionBy(group).orderBy(F.col("cases").desc(), F.col(item).asc())
    return (
        counts.select(group, F.row_number().over(w).alias("rank"), item, "cases")
        .where(F.col("rank") <= n)
    )


def top_crime_types_per_district(merged: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` crime types with most merged cases in each district."""
    return top_per_group(merged.where(F.col("crimeType").isNotNull()), "districtName", "crimeType", n)


def outcome_share_within_district(merged: DataFrame) -> DataFrame:
    """Outcome mix per district as a share of the district's own cases."""
    shares = count_and_share(merged, ["districtName", "lastOutcome"], within=["districtName"])
    return shares.select(
        "districtName",
        "lastOutcome",
        "cases",
        F.sum("cases").over(Window.partitionBy("districtName")).alias("district_cases"),
        "percent",
    )


def crime_type_outcome_matrix(merged: DataFrame) -> DataFrame:
    """Cases and share of all merged cases per (crime type, resolved outcome)."""
    return count_and_share(merged, ["crimeType", "lastOutcome"])


def distinct_incidents_by_district(places: DataFrame) -> DataFrame:
    """Distinct crime ids and staged rows per district."""
    return places.groupBy(F.col("reported_by").alias("districtName")).agg(
        F.count_distinct("crime_id").alias("incidents"), F.count(F.lit(1)).alias("rows")
    )


def approx_distinct_incidents_by_district(places: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct crime ids per district; rows stay exact.

    The sketch merges map-side in fixed memory, where an exact distinct count
    has to shuffle every (district, id) pair.
    """
    return places.groupBy(F.col("reported_by").alias("districtName")).agg(
        F.approx_count_distinct("crime_id", rsd=rsd).alias("incidents"),
        F.count(F.lit(1)).alias("rows"),
    )


def suspect_coordinates(places: DataFrame) -> DataFrame:
    """Per district: rows, rows without coordinates, rows on longitude 0 or latitude 0."""
    return places.groupBy(F.col("reported_by").alias("districtName")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("longitude").isNull() | F.col("latitude").isNull()).alias("missing_coordinates"),
        F.count_if(F.col("longitude") == 0.0).alias("zero_longitude"),
        F.count_if(F.col("latitude") == 0.0).alias("zero_latitude"),
    )


def monthly_crime_type_shares(places: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Share of merged cases per crime type within each incident month.

    The merged rows are counted before their month is dropped: each distinct
    joined row counts once under its Month text (NULL a month of its own).
    Columns: month, crimeType, cases, month_cases, percent (of month_cases).
    The share window runs over the aggregated (month, crime type) rows.
    """
    rows = distinct_joined(places, outcomes).select("month", F.col("crime_type").alias("crimeType"))
    shares = count_and_share(rows, ["month", "crimeType"], within=["month"])
    return shares.select(
        "month", "crimeType", "cases",
        F.sum("cases").over(Window.partitionBy("month")).alias("month_cases"), "percent",
    )
