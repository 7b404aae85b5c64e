"""Joining staged incidents to their outcomes.

The merged table has one row per distinct joined 8-tuple (the seven place
columns plus the outcome type), projected to six columns after deduplication,
so rows that differed only in their month survive as identical rows.

Deduplicating after a many-to-many join first multiplies every repeated line
and then removes the copies. Here each side is deduplicated first: the
distinct places joined to the distinct (crime_id, outcome_type) pairs give
exactly the distinct joined tuples, each once, because the join keeps every
column. The big shuffle then carries distinct rows only, and both
deduplications are hash aggregates with map-side combine, which also absorbs
ids that repeat as identical lines many times over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.operators.cleaning import fill_sentinels
from incidentlake.schemas import MERGED_COLUMNS, PLACE_COLUMNS, STRING_SENTINEL


def resolve_last_outcome(outcome_type: str = "outcome_type", fallback: str = "last_outcome_category",
                         sentinels: bool = False):
    """The outcome of a joined row: its outcome type, else the place's last category.

    With ``sentinels`` an outcome type of 'null' falls back as NULL does.
    """
    o = F.col(outcome_type)
    if sentinels:
        o = F.when(o != F.lit(STRING_SENTINEL), o)
    return F.coalesce(o, F.col(fallback))


def project_merged(joined: DataFrame, sentinels: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """Joined 8-column rows to the six merged columns; ``also`` names further columns to keep."""
    return joined.select(
        F.col("crime_id").alias("crimeId"),
        F.col("reported_by").alias("districtName"),
        "latitude",
        "longitude",
        F.col("crime_type").alias("crimeType"),
        resolve_last_outcome(sentinels=sentinels).alias("lastOutcome"),
        *also,
    )


def join_outcomes(places: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every place row paired with each outcome row of its crime id, or alone (8 columns).

    The joined rows before deduplication;
    outcomes without a place drop out. ``merge_incidents`` does not build
    this fan-out: it deduplicates both sides first.
    """
    return places.select(*PLACE_COLUMNS).join(
        outcomes.select("crime_id", "outcome_type"), "crime_id", "left"
    ).select(*PLACE_COLUMNS, "outcome_type")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns; NULLs equal each other and -0.0 equals 0.0."""
    return df.dropDuplicates()


def distinct_joined(places: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Distinct joined 8-tuples of places left-joined to outcomes on crime_id."""
    p = places.select(*PLACE_COLUMNS).distinct()
    q = outcomes.select("crime_id", "outcome_type").distinct()
    return p.join(q, "crime_id", "left").select(*PLACE_COLUMNS, "outcome_type")


def merge_incidents(places: DataFrame, outcomes: DataFrame, sentinels: bool = False) -> DataFrame:
    """The merged table: crimeId, districtName, latitude, longitude, crimeType, lastOutcome.

    ``places`` and ``outcomes`` are staged rows. With ``sentinels`` missing text
    reads 'null' and missing coordinates -0.0 before pairing, the legacy
    output form.
    """
    if sentinels:
        places = fill_sentinels(places.select(*PLACE_COLUMNS))
        outcomes = fill_sentinels(outcomes.select("crime_id", "outcome_type"))
    return project_merged(distinct_joined(places, outcomes), sentinels=sentinels).select(*MERGED_COLUMNS)


def id_multiplicity(places: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per crime id of the places: place_rows, outcome_rows and counted joined rows.

    counted = place_rows x max(1, outcome_rows), the rows the join produces
    before deduplication, computed from two aggregates instead of the join.
    """
    p = places.groupBy("crime_id").agg(F.count(F.lit(1)).alias("place_rows"))
    q = outcomes.groupBy("crime_id").agg(F.count(F.lit(1)).alias("outcome_rows"))
    outcome_rows = F.coalesce(F.col("outcome_rows"), F.lit(0)).cast("long")
    return p.join(q, "crime_id", "left").select(
        "crime_id",
        (F.col("place_rows") * F.greatest(outcome_rows, F.lit(1))).alias("counted"),
        "place_rows",
        outcome_rows.alias("outcome_rows"),
    )


def joined_tuple_counts(places: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each distinct joined 8-tuple with the number of times the join produces it.

    A tuple's count is (copies of its place row) x (copies of its outcome pair),
    or the place copies alone when the id has no outcome, so the fan-out is
    never materialised.
    """
    p = places.groupBy(*PLACE_COLUMNS).agg(F.count(F.lit(1)).alias("n_place"))
    q = outcomes.groupBy("crime_id", "outcome_type").agg(F.count(F.lit(1)).alias("n_outcome"))
    return p.join(q, "crime_id", "left").select(
        *PLACE_COLUMNS,
        "outcome_type",
        (F.col("n_place") * F.coalesce(F.col("n_outcome"), F.lit(1))).alias("count"),
    )


def stage_row_counts(places: DataFrame, outcomes: DataFrame, merged: DataFrame) -> DataFrame:
    """Row counts at each merge stage: places, outcomes, joined and merged.

    Each count is an aggregate with a single-row result; 'joined' sums the
    per-id fan-out of ``id_multiplicity`` rather than running the join.
    """
    joined = id_multiplicity(places, outcomes).agg(F.sum("counted").alias("rows"))
    return (
        places.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("places").alias("stage"), "rows")
        .unionByName(outcomes.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("outcomes").alias("stage"), "rows"))
        .unionByName(joined.select(F.lit("joined").alias("stage"), F.coalesce("rows", F.lit(0)).alias("rows")))
        .unionByName(merged.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("merged").alias("stage"), "rows"))
    )
