"""Incidents against areas: rates per resident, and patrol beats by their boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.functions.text import is_calendar_month
from incidentlake.operators.patterns import null_safe_join


def latest(table: DataFrame, keys: list[str], *order: str) -> DataFrame:
    """The row of each key that is last by ``order``."""
    last = F.max_by(F.struct(*table.columns), F.struct(*order))
    return table.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(last.alias("row")).select("row.*")


def annual_crime_rates(places: DataFrame, population: DataFrame) -> DataFrame:
    """Incidents per 1,000 residents and their change on the year before, per district, crime type and year.

    Every pair of district and crime type has a row for each year of the data. Of several
    estimates for an area and year the last published counts. A rate without residents,
    and a change from no incidents, are NULL.
    """
    pair = ["reported_by", "crime_type"]
    dated = places.where(is_calendar_month("month")).select(*pair, "crime_id", F.substring("month", 1, 4).cast("int").alias("year"))
    counts = dated.groupBy(*pair, "year").agg(F.count_distinct("crime_id").alias("n"))
    years = dated.agg(F.collect_set("year")).scalar()
    grid = counts.select(*pair).distinct().withColumn("year", F.explode(years)).withColumn("n", F.lit(0))
    filled = grid.unionByName(counts).groupBy(*pair, "year").agg(F.sum("n").alias("incidents"))
    year_before = Window.partitionBy(*pair).orderBy("year").rangeBetween(-1, -1)
    residents = latest(population, ["lsoa_code", "year"], "published_on", "estimate_id").groupBy(
        F.col("district_name").alias("reported_by"), "year"
    ).agg(F.sum("residents").alias("residents"))
    before, n = F.col("before"), F.col("incidents")
    return (
        filled.withColumn("before", F.sum("incidents").over(year_before))
        .join(residents, ["reported_by", "year"], "left")
        .select(
            F.col("reported_by").alias("districtName"), "crime_type", "year", "incidents", "residents",
            F.when(F.col("residents") > 0, 1000 * n / F.col("residents")).alias("per_1000"),
            F.when(before > 0, 100 * (n - before) / before).alias("change_percent"),
        )
    )


# The finest grid for beats, as a power of two of a degree: about 30 m.
_FINEST = -12


def _cell(value: Column, level: Column) -> Column:
    return F.floor(value / F.pow(F.lit(2.0), level))


def _edges_east(ring: Column, longitude: Column, latitude: Column) -> Column:
    """Edges of a ring that cross a location's latitude at a greater longitude.

    Each edge is taken from its lower end, so neighbouring beats judge a shared edge alike.
    """

    def is_east(edge: Column) -> Column:
        rise = edge["high"]["latitude"] - edge["low"]["latitude"]
        run = edge["high"]["longitude"] - edge["low"]["longitude"]
        crosses = (edge["low"]["latitude"] <= latitude) & (edge["high"]["latitude"] > latitude)
        return crosses & ((latitude - edge["low"]["latitude"]) * run > (longitude - edge["low"]["longitude"]) * rise)

    return F.size(F.filter(ring, is_east))


def _beat_cells(beats: DataFrame) -> DataFrame:
    """Edges of each beat, and the grid cells, at most four, that its bounding box touches.

    The grid's level is the finest whose cells are no smaller than the box. Beats whose
    boundary is or holds NULL, or isn't finite, have no cells.
    """
    # NaN is greater than infinity.
    whole = F.forall("boundary", lambda p: F.coalesce((F.abs(p["longitude"]) < float("inf")) & (F.abs(p["latitude"]) < float("inf")), F.lit(False)))
    edges = F.transform(
        "boundary",
        lambda p, i: F.when(p["latitude"] <= F.get("next", i)["latitude"], F.struct(p.alias("low"), F.get("next", i).alias("high"))).otherwise(
            F.struct(F.get("next", i).alias("low"), p.alias("high"))
        ),
    )
    boxed = beats.where(whole & (F.size("boundary") > 0))
    for axis in ("longitude", "latitude"):
        values = F.col(f"boundary.{axis}")
        boxed = boxed.withColumn(f"{axis}_from", F.array_min(values)).withColumn(f"{axis}_to", F.array_max(values))
    extent = F.greatest(F.col("longitude_to") - F.col("longitude_from"), F.col("latitude_to") - F.col("latitude_from"))
    level = F.greatest(F.ceil(F.log2(F.greatest(extent, F.lit(2.0**_FINEST)))), F.lit(_FINEST)).cast("int")
    placed = boxed.withColumn("level", level).withColumn("next", F.expr("concat(slice(boundary, 2, size(boundary)), slice(boundary, 1, 1))"))
    for axis, name in (("longitude", "x"), ("latitude", "y")):
        ends = F.array(*[_cell(F.col(f"{axis}_{end}"), F.col("level")) for end in ("from", "to")])
        placed = placed.withColumn(name, F.explode(F.array_distinct(ends)))
    return placed.select("beat_code", "level", "x", "y", edges.alias("edges"))


def beat_incidents(places: DataFrame, beats: DataFrame) -> DataFrame:
    """Incidents located in each patrol beat, by its latest boundary, and those in none (NULL).

    A beat holds a location that has an odd number of its edges to the east. Incidents
    count once in every beat that holds one of their rows. Locations meet only beats of
    their own grid cell. Incidents with the same locations are counted together, and where
    beats overlap, only counts are moved, never pairs of an incident and a beat.
    """
    current = latest(beats, ["beat_code"], "effective_from", "beat_id")
    cells = _beat_cells(current)
    # Beats are of similar size, so few levels occur.
    levels = F.coalesce(cells.agg(F.collect_set("level")).scalar(), F.array().cast("array<int>"))
    location = F.when(F.col("longitude").isNotNull() & F.col("latitude").isNotNull(), F.struct("longitude", "latitude"))
    per_incident = places.groupBy("crime_id").agg(F.array_sort(F.collect_set(location)).alias("locations"))
    spots = per_incident.groupBy("locations").agg(F.count("*").alias("n"))
    located = spots.select("*", F.posexplode("locations").alias("i", "at")).withColumn("level", F.explode(levels))
    located = located.withColumn("x", _cell(F.col("at.longitude"), F.col("level"))).withColumn("y", _cell(F.col("at.latitude"), F.col("level")))

    def holds(at: Column) -> Column:
        return _edges_east(F.col("edges"), at["longitude"], at["latitude"]) % 2 == 1

    inside = located.join(cells, ["level", "x", "y"]).where(holds(F.col("at")))
    # An incident counts at the first of its locations that the beat holds.
    first = ~F.exists(F.slice("locations", F.lit(1), F.col("i")), holds)
    counts = inside.where(first).groupBy("beat_code").agg(F.sum("n").alias("incidents"))
    outside = spots.join(inside.select("locations").distinct(), "locations", "left_anti").agg(F.sum("n").alias("incidents"))
    counts = counts.unionByName(outside.withColumn("beat_code", F.lit(None).cast("string")))
    nowhere = beats.sparkSession.range(1).select(F.lit(None).cast("string").alias("beat_code"), F.lit(None).cast("string").alias("district_name"))
    rows = current.select("beat_code", "district_name").unionByName(nowhere)
    return null_safe_join(rows, counts, ["beat_code"], "left").select("beat_code", "district_name", F.coalesce("incidents", F.lit(0)).alias("incidents"))
