"""The five count-and-share statistics of the merged table, and their checks.

Each statistic groups the merged rows, counts them as ``cases`` and adds
``percent``: 100 x cases / T, where T is the number of merged rows, also for
the tables grouped by district. The percent is rounded half up on the exact
fraction (see ``percent_half_up``).

T is the sum of ``cases`` over the aggregated rows, taken with a window over
that small aggregated table: it has one row per category value, never one per
input row, so the map-side partial aggregation does all the heavy work and no
second pass over the merged rows is needed.

``collect_kpis`` computes all five with one ``GROUPING SETS`` aggregate, a
single scan and a single shuffle of the merged rows; the rows of each table are
told apart by ``grouping_id()``, never by which keys are NULL, because NULL is
a real group value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.functions.stats import percent_half_up
from incidentlake.operators.merge import join_outcomes
from incidentlake.schemas import KPI_KEY_COLUMNS, KPI_KEYS


def order_by_cases(df: DataFrame, keys, measure: str = "cases") -> DataFrame:
    """Sort by the measure descending, then the keys ascending with NULLs last.

    The keys break ties, so the order is the same on every run.
    """
    return df.orderBy(F.col(measure).desc(), *[F.col(k).asc_nulls_last() for k in keys])


def count_and_share(df: DataFrame, keys, within=None) -> DataFrame:
    """Rows per group of ``keys`` as cases, and their percent of the total.

    ``within`` names key columns whose groups form the denominator instead of
    the grand total (a share within each district, say). Output columns: the
    keys, cases, percent.
    """
    keys = list(keys)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cases"))
    total = F.sum("cases").over(Window.partitionBy(*(within or [])))
    return agg.select(*keys, "cases", percent_half_up("cases", total).alias("percent"))


def kpi_table(merged: DataFrame, name: str) -> DataFrame:
    """One of the five statistics by its stored name, sorted for publishing."""
    keys = KPI_KEYS[name]
    return order_by_cases(count_and_share(merged, keys), keys)


def kpi_crime_types(merged: DataFrame) -> DataFrame:
    """Share of merged cases per crime type."""
    return kpi_table(merged, "crime_types_count")


def kpi_crime_types_by_district(merged: DataFrame) -> DataFrame:
    """Share of all merged cases per crime type and district."""
    return kpi_table(merged, "crime_types_by_disctrict_count")


def kpi_outcomes_by_district(merged: DataFrame) -> DataFrame:
    """Share of all merged cases per resolved outcome and district."""
    return kpi_table(merged, "outcome_by_disctrict_count")


def kpi_districts(merged: DataFrame) -> DataFrame:
    """Share of merged cases per district; rows without a crime type count too."""
    return kpi_table(merged, "occurences_by_district")


def kpi_outcomes(merged: DataFrame) -> DataFrame:
    """Share of merged cases per resolved outcome."""
    return kpi_table(merged, "outcomes_count")


def _grouping_id(keys) -> int:
    """grouping_id() of a grouping set over KPI_KEY_COLUMNS: a bit per absent key."""
    gid = 0
    for i, c in enumerate(KPI_KEY_COLUMNS):
        if c not in keys:
            gid |= 1 << (len(KPI_KEY_COLUMNS) - 1 - i)
    return gid


def all_kpis(merged: DataFrame) -> DataFrame:
    """All five statistics in one aggregate, tagged by kpi.

    Columns: kpi, crimeType, lastOutcome, districtName, cases, percent. A key
    that a statistic does not group by is NULL in its rows.
    """
    names = list(KPI_KEYS)
    sets = [[F.col(k) for k in KPI_KEYS[n]] for n in names]
    grouped = merged.groupingSets(sets, *[F.col(k) for k in KPI_KEY_COLUMNS]).agg(
        F.count(F.lit(1)).alias("cases"), F.grouping_id().alias("gid")
    )
    kpi = F.lit(None).cast("string")
    for n in names:
        kpi = F.when(F.col("gid") == _grouping_id(KPI_KEYS[n]), F.lit(n)).otherwise(kpi)
    total = F.sum("cases").over(Window.partitionBy("gid"))
    return grouped.select(
        kpi.alias("kpi"),
        *KPI_KEY_COLUMNS,
        "cases",
        percent_half_up("cases", total).alias("percent"),
    )


def kpi_rows(kpis: DataFrame, name: str) -> DataFrame:
    """The rows of one statistic out of ``all_kpis``, with its own key columns, sorted."""
    keys = KPI_KEYS[name]
    return order_by_cases(
        kpis.where(F.col("kpi") == name).select(*keys, "cases", "percent"), keys
    )


def check_percent_sum(kpis: DataFrame, merged_rows) -> DataFrame:
    """One row per statistic: does it add up before it is published?

    groups, sum_cases and percent_sum summarise the table. reference_passed is
    the strict rule, percent_sum rounding to 100 as a whole number, which
    rejects correct tables with many small groups; passed allows max(0.5, 0.005 x groups) of
    rounding drift and also requires the cases to add up to ``merged_rows`` (a
    Column or a number). A statistic without rows passes.
    """
    spark = kpis.sparkSession
    names = spark.createDataFrame([(n,) for n in KPI_KEYS], "kpi string")
    sums = kpis.groupBy("kpi").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("cases").alias("sum_cases"),
        F.sum("percent").alias("percent_sum"),
    )
    groups = F.coalesce(F.col("groups"), F.lit(0)).cast("long")
    sum_cases = F.coalesce(F.col("sum_cases"), F.lit(0)).cast("long")
    total = merged_rows if not isinstance(merged_rows, (int, float)) else F.lit(int(merged_rows))
    tolerance = F.greatest(F.lit(0.5), F.lit(0.005) * groups)
    rounded_ok = F.coalesce(F.col("percent_sum").between(99.5, 100.5), F.lit(False))
    drift_ok = F.coalesce(F.abs(F.col("percent_sum") - F.lit(100.0)) <= tolerance, F.lit(False))
    passed = (groups == 0) | (drift_ok & (sum_cases == total.cast("long")))
    return names.join(sums, "kpi", "left").select(
        "kpi",
        groups.alias("groups"),
        sum_cases.alias("sum_cases"),
        "percent_sum",
        rounded_ok.alias("reference_passed"),
        passed.alias("passed"),
    )


def estimate_shares(places: DataFrame, outcomes: DataFrame, key: str, error: float = 0.01) -> DataFrame:
    """Estimated cases and percent per ``key`` of the merged rows, by distinct-count sketches.

    A merged row is a distinct joined row, so cases are estimated with one
    HyperLogLog sketch per group over all joined rows, with relative standard
    error ``error``. Only sketches are shuffled after the join, not the rows.
    """
    joined = join_outcomes(places, outcomes.select("crime_id", "outcome_type").distinct())
    # Hashing skips NULLs, so each column is hashed with whether it is NULL.
    row = F.xxhash64(*[part for c in joined.columns for part in (F.col(c).isNull(), F.col(c))])
    named = {"crimeType": "crime_type", "districtName": "reported_by"}
    counts = joined.groupBy(F.col(named[key]).alias(key)).agg(F.approx_count_distinct(row, error).alias("cases"))
    total = F.sum("cases").over(Window.partitionBy())
    return counts.select(key, "cases", F.round(100 * F.col("cases") / total, 2).alias("percent"))
