"""Spatial hotspots per district by weighted k-means over grid cells.

Incident coordinates are first counted into small grid cells (0.005 degrees by
default, about 500 m): a partial aggregate whose size is bounded by the area
covered, not by the number of incidents. Every district then runs its own
k-means over its cells, all districts in the same DataFrame steps:

1. the k busiest cells of a district are its first centres;
2. each cell joins the one row that lists its district's centres and keeps the
   nearest;
3. the centres move to the weighted mean of their cells.

The lists hold k centres per district, so the join adds no rows. Lineage is cut with
``checkpoint()`` after every iteration, in the session's checkpoint folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KM_PER_DEGREE = 111.32


def grid_cells(places: DataFrame, cell_degrees: float = 0.005) -> DataFrame:
    """Weighted points: (district, cell_x, cell_y, n, x, y) with the mean coordinates of each cell."""
    return (
        places.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        .groupBy(
            F.col("reported_by").alias("district"),
            F.floor(F.col("longitude") / cell_degrees).alias("cell_x"),
            F.floor(F.col("latitude") / cell_degrees).alias("cell_y"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.avg("longitude").alias("x"), F.avg("latitude").alias("y"))
    )


def _squared_km(x1, y1, x2, y2):
    """Squared distance in km on an equirectangular projection (fine at city scale)."""
    scale = F.cos(F.radians((y1 + y2) / 2.0))
    dx = (x1 - x2) * scale * _KM_PER_DEGREE
    dy = (y1 - y2) * _KM_PER_DEGREE
    return dx * dx + dy * dy


def _nearest(cells: DataFrame, centres: DataFrame) -> DataFrame:
    """Each cell with its nearest centre; a NULL district is a district of its own."""
    lists = centres.groupBy(F.col("district").alias("of")).agg(F.collect_list(F.struct("cluster", "cx", "cy")).alias("centres"))
    distances = F.transform(
        "centres", lambda c: F.struct(_squared_km(F.col("x"), F.col("y"), c["cx"], c["cy"]).alias("d2"), c["cluster"].alias("cluster"))
    )
    return (
        cells.join(lists, F.col("district").eqNullSafe(F.col("of")))
        .withColumn("near", F.array_min(distances))
        .select("district", "cell_x", "cell_y", "n", "x", "y", "near.cluster", "near.d2")
    )


def hotspot_clusters(places: DataFrame, k: int = 5, iterations: int = 10, cell_degrees: float = 0.005) -> DataFrame:
    """Up to ``k`` hotspots per district.

    Columns: districtName, cluster (1..k), longitude and latitude of the
    centre, incidents (staged rows with coordinates), cells, radius_km (the
    farthest cell centre).
    """
    cells = grid_cells(places, cell_degrees).checkpoint()
    rank = Window.partitionBy("district").orderBy(F.col("n").desc(), "cell_x", "cell_y")
    centres = (
        cells.select("district", F.row_number().over(rank).alias("cluster"), F.col("x").alias("cx"),
                     F.col("y").alias("cy"))
        .where(F.col("cluster") <= k)
        .checkpoint()
    )
    for _ in range(iterations):
        assigned = _nearest(cells, centres)
        centres = (
            assigned.groupBy("district", "cluster")
            .agg(
                (F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("cx"),
                (F.sum(F.col("n") * F.col("y")) / F.sum("n")).alias("cy"),
            )
            .checkpoint()
        )
    final = _nearest(cells, centres)
    result = final.groupBy("district", "cluster").agg(
        F.sum("n").alias("incidents"),
        F.count(F.lit(1)).alias("cells"),
        F.sqrt(F.max("d2")).alias("radius_km"),
    )
    at = centres.select(F.col("district").alias("of"), F.col("cluster").alias("number"), "cx", "cy")
    return result.join(at, F.col("district").eqNullSafe(F.col("of")) & (F.col("cluster") == F.col("number"))).select(
        F.col("district").alias("districtName"),
        F.col("cluster").cast("int").alias("cluster"),
        F.col("cx").alias("longitude"),
        F.col("cy").alias("latitude"),
        "incidents",
        "cells",
        "radius_km",
    )


def within_cluster_km(places: DataFrame, clusters: DataFrame, cell_degrees: float = 0.005) -> float:
    """Weighted mean distance from each cell to its nearest hotspot centre, in km.

    A quality measure for choosing ``k`` and for tests.
    """
    cells = grid_cells(places, cell_degrees)
    centres = clusters.select(
        F.col("districtName").alias("district"), "cluster", F.col("longitude").alias("cx"),
        F.col("latitude").alias("cy"),
    )
    near = _nearest(cells, centres)
    row = near.agg((F.sum(F.col("n") * F.sqrt("d2")) / F.sum("n")).alias("km")).first()
    return float(row.km) if row.km is not None and not math.isnan(row.km) else 0.0
