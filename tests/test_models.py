"""Charge model, hotspots and estimates: checked on held-out data, planted structure and exact counts.

The incidents in the model and hotspot tests are made up for the test, with a
signal or clusters planted on purpose.
"""

import random

import pytest

from helpers import duck, rows_of
from incidentlake.operators import hotspots as hs
from incidentlake.operators import models as md
from incidentlake.operators.kpis import count_and_share, estimate_shares
from incidentlake.operators.merge import merge_incidents
from incidentlake.operators.trends import approx_distinct_incidents_by_district, distinct_incidents_by_district
from incidentlake.plans.staging import Stages
from incidentlake.schemas import OUTCOMES_SCHEMA, STAGED_PLACES_SCHEMA


def _planted(spark, n=3000):
    rnd = random.Random(5)
    places, outcomes = [], []
    for i in range(n):
        crime = rnd.choice(["Robbery", "Drugs", "Burglary"])
        district = rnd.choice(["North", "South"])
        places.append((f"id{i}", f"2022-{rnd.randint(1, 12):02d}", district, None, None, crime, None, "2022-01"))
        p = {"Drugs": 0.8, "Robbery": 0.3, "Burglary": 0.05}[crime]
        outcomes.append((f"id{i}", "Suspect charged" if rnd.random() < p else "Unable to prosecute suspect"))
    return (spark.createDataFrame(places, STAGED_PLACES_SCHEMA), spark.createDataFrame(outcomes, OUTCOMES_SCHEMA))


def test_charge_model_beats_chance_on_held_out_incidents(spark, tmp_path):
    places, outcomes = _planted(spark)
    examples = md.incident_examples(places, outcomes).cache()
    model = md.fit_charge_model(examples, str(tmp_path / "model"))
    assert md.held_out_auc(model, examples) > 0.8
    rates = {r.crime_type: r.predicted_probability
             for r in md.charge_likelihood(model, examples).groupBy("crime_type").avg("predicted_probability")
             .withColumnRenamed("avg(predicted_probability)", "predicted_probability").collect()}
    assert rates["Drugs"] > rates["Robbery"] > rates["Burglary"]


def test_model_job_runs_after_an_observed_merge(spark, sf001, tmp_path):
    from incidentlake.plans import jobs, pipeline

    out = str(tmp_path / "run")
    pipeline.ingest(spark, sf001, out)
    pipeline.merge(spark, out)
    assert jobs.charge_likelihood_model_job(spark, sf001).count() > 0


def test_hotspots_find_planted_clusters(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(2000):
        cx, cy = rnd.choice([(-1.50, 53.40), (-1.40, 53.50)])
        rows.append((f"h{i}", "2022-01", "North", cx + rnd.gauss(0, 0.003), cy + rnd.gauss(0, 0.003), "Theft",
                     None, "2022-01"))
    places = spark.createDataFrame(rows, STAGED_PLACES_SCHEMA)
    clusters = hs.hotspot_clusters(places, k=2, iterations=5).collect()
    centres = sorted((round(r.longitude, 2), round(r.latitude, 2)) for r in clusters)
    assert centres == [(-1.5, 53.4), (-1.4, 53.5)]
    assert sum(r.incidents for r in clusters) == 2000


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_share_estimate_within_ten_percent(spark, data_root, scale):
    s = Stages.load(spark, f"{data_root}/{scale}")
    exact = {r.crimeType: r for r in count_and_share(merge_incidents(s.places, s.outcomes), ["crimeType"]).collect()}
    est = {r.crimeType: r for r in estimate_shares(s.places, s.outcomes, "crimeType").collect()}
    assert set(est) == set(exact)
    for key, row in exact.items():
        if row.percent >= 1.0:
            assert abs(est[key].percent - row.percent) <= 0.1 * row.percent
            assert abs(est[key].cases - row.cases) <= 0.1 * row.cases


def test_hotspots_count_incidents_without_a_district(spark):
    place = {f.name: None for f in STAGED_PLACES_SCHEMA}
    made = [place | {"crime_id": str(i), "reported_by": d, "longitude": -1.0 - i / 1000, "latitude": 53.0} for i, d in enumerate([None, "North"] * 5)]
    places = spark.createDataFrame([tuple(m[f.name] for f in STAGED_PLACES_SCHEMA) for m in made], STAGED_PLACES_SCHEMA)
    found = hs.hotspot_clusters(places, k=2, iterations=2).groupBy("districtName").sum("incidents").collect()
    assert {tuple(r) for r in found} == {(None, 5), ("North", 5)}


def test_distinct_estimate_within_five_percent(spark, sf001):
    s = Stages.load(spark, sf001)
    exact = {r.districtName: r for r in distinct_incidents_by_district(s.places).collect()}
    approx = {r.districtName: r for r in approx_distinct_incidents_by_district(s.places).collect()}
    assert set(exact) == set(approx)
    for d, row in exact.items():
        assert approx[d].rows == row.rows
        assert abs(approx[d].incidents - row.incidents) <= 0.05 * row.incidents


@pytest.mark.parametrize("name", ["hotspot_clusters_job", "charge_likelihood_model_job", "approx_crime_type_shares_job"])
def test_jobs_run_over_the_tables(spark, sf001, name):
    from incidentlake.plans import jobs

    assert getattr(jobs, name)(spark, sf001).count() > 0
    assert duck(sf001) is not None


def test_court_results_count_as_charges(spark):
    from incidentlake.operators.models import is_charge

    charged = ["Suspect charged", "Offender fined ", "Offender sent to prison", "Defendant found not guilty", "awaiting court outcome"]
    other = ["Offender given a caution", "Offender given penalty notice", "Local resolution", "Under investigation", "Unable to prosecute suspect"]
    df = spark.createDataFrame([(o,) for o in charged + other], "o string").withColumn("c", is_charge("o"))
    assert {r.o for r in df.where("c").collect()} == set(charged)
