"""Version history, case pathways, beats and rates, on small made-up tables."""

import os
from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from incidentlake.operators.areas import annual_crime_rates, beat_incidents
from incidentlake.operators.cleaning import staged_places
from incidentlake.operators.histories import case_pathways, incident_versions, incidents_at
from incidentlake.operators.trends import geo_grid_counts
from incidentlake.sources.deliveries import load_deliveries

BEAT = "beat_id long, beat_code string, district_name string, effective_from date, boundary array<struct<longitude: double, latitude: double>>"
PLACE = "crime_id string, longitude double, latitude double"


def test_versions_reproduce_the_state_after_each_delivery(spark, data_root):
    store = load_deliveries(spark, os.path.join(data_root, "sf0.001"))
    versions = incident_versions(store).cache()
    moments = [r.received_at for r in store.archives.select("received_at").distinct().orderBy("received_at").collect()]
    for moment in (moments[0], moments[len(moments) // 2], moments[-2], moments[-1]):
        later = store.archives.where(F.col("received_at") > F.lit(moment)).select("archive_id")
        expected = Counter(tuple(r) for r in staged_places(store.without_archives(later)).collect())
        assert Counter(tuple(r) for r in incidents_at(versions, F.lit(moment)).collect()) == expected
    assert versions.where("valid_to <= valid_from").isEmpty()
    versions.unpersist()


def _square(west, south, size, start=0, back=False):
    ring = [(west, south), (west + size, south), (west + size, south + size), (west, south + size)]
    ring = ring[start:] + ring[:start]
    return ring[::-1] if back else ring


def test_beats_hold_incidents_whatever_the_start_and_direction_of_their_ring(spark):
    day = date(2022, 1, 1)
    for start, back in ((0, False), (2, True)):
        beats = [
            (1, "old", "D", date(2020, 1, 1), _square(0.0, 0.0, 9.0)), (2, "old", "D", day, _square(0.0, 0.0, 1.0, start, back)),
            (3, "next", "D", day, _square(1.0, 0.0, 1.0, start, back)), (4, "wide", "E", day, _square(-150.0, -80.0, 160.0, start, back)),
            (5, "none", "E", day, None), (6, "hole", "E", day, [*_square(0.0, 0.0, 1.0), None]), (7, "part", "E", day, [(0.0, None), (1.0, 1.0), (2.0, 0.0)]),
            (8, "empty", "E", day, []), (9, "closed", "E", day, [*_square(5.0, 5.0, 2.0), (5.0, 5.0)]),
        ]
        # "edge" lies on the border of two beats and belongs to one; the last ones lie nowhere.
        places = [("a", 0.5, 0.5), ("a", 0.5, 0.5), ("a", 1.5, 0.5), ("edge", 1.0, 0.5), ("far", -100.0, 40.0), ("c", 6.0, 6.0), ("huge", 1e300, -1e300), ("no", None, None)]
        got = {r.beat_code: r.incidents for r in beat_incidents(spark.createDataFrame(places, PLACE), spark.createDataFrame(beats, BEAT)).collect()}
        assert got == {"old": 1, "next": 2, "wide": 4, "none": 0, "hole": 0, "part": 0, "empty": 0, "closed": 1, None: 2}
    none = beat_incidents(spark.createDataFrame(places, PLACE), spark.createDataFrame([], BEAT))
    assert [tuple(r) for r in none.collect()] == [(None, None, 6)]


def test_overlapping_beats_share_incidents_without_pairs_of_both(spark):
    corners = [(0.0, 50.0), (0.02, 50.0), (0.02, 50.02), (0.0, 50.02)]
    beats = [(i, f"B{i}", "North", date(2022, 1, 1), corners) for i in range(5)] + [(9, "B9", "North", date(2022, 1, 1), [(x + 1, y) for x, y in corners])]
    spots = {"two rows in one beat": [(0.001, 50.001), (0.015, 50.015)], "two beats": [(0.001, 50.001), (1.01, 50.01)], "outside": [(3.0, 50.0)], "nowhere": [(None, None)]}
    places = spark.createDataFrame([(i, *at) for i, ats in spots.items() for at in ats], "crime_id string, longitude double, latitude double")
    found = beat_incidents(places, spark.createDataFrame(beats, BEAT))
    assert {r.beat_code: r.incidents for r in found.collect()} == {**{f"B{i}": 2 for i in range(5)}, "B9": 1, None: 2}
    # Sets of beats per incident would grow with incidents times beats.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "collect_set" in line and "beat_code" in line]


def test_pathways_take_the_median_of_an_even_number_of_steps(spark):
    log = [(f"i{n}", "Charged", date(2021, 1, 1)) for n in range(4)] + [(f"i{n}", "Fined", date(2021, 1, 1 + days)) for n, days in enumerate([0, 2, 5, 9])]
    log += [("i0", "Charged", date(2021, 1, 1)), (None, "Charged", date(2021, 1, 1)), ("i1", "N/A", date(2021, 1, 1)), ("i1", "Fined", None), ("j", "Charged", date(2021, 1, 1))]
    got = {tuple(r) for r in case_pathways(spark.createDataFrame(log, "crime_id string, outcome_type string, outcome_date date")).collect()}
    assert got == {("Charged", "Fined", 4, 0.8, 3.5), ("Charged", None, 1, 0.2, None), ("Fined", None, 4, 1.0, None)}


def test_rates_cover_years_without_incidents(spark):
    places = [("a", "2020-01", "D", "x"), ("b", "2020-02", "D", "x"), ("c", "2021-02", "D", "x"), ("c", "2021-03", "D", "x"), ("d", "2023-01", None, "x"), ("e", "2021-13", "D", "x")]
    people = [(1, "L1", "D", 2020, 900, date(2021, 1, 1)), (2, "L1", "D", 2020, 1000, date(2022, 1, 1)), (3, "L2", "D", 2020, None, date(2021, 1, 1)), (4, "L1", "D", 2021, 0, date(2022, 1, 1))]
    got = annual_crime_rates(
        spark.createDataFrame(places, "crime_id string, month string, reported_by string, crime_type string"),
        spark.createDataFrame(people, "estimate_id long, lsoa_code string, district_name string, year int, residents long, published_on date"),
    )
    assert {tuple(r) for r in got.collect()} == {
        ("D", "x", 2020, 2, 1000, 2.0, None), ("D", "x", 2021, 1, 0, None, -50.0), ("D", "x", 2023, 0, None, None, None),
        (None, "x", 2020, 0, None, None, None), (None, "x", 2021, 0, None, None, None), (None, "x", 2023, 1, None, None, None),
    }


def test_grid_takes_coordinates_of_any_size(spark):
    places = spark.createDataFrame([("a", 1e16, 0.29), ("b", -0.000001, 1.23)], PLACE)
    assert {tuple(r) for r in geo_grid_counts(places).collect()} == {(10**18, 29, 1, 1), (-1, 123, 1, 1)}
