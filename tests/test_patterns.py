"""Resolution times, near repeats, forecasts and the appended store, on made-up incidents."""

import math
import random
from itertools import combinations
from statistics import median

import pytest

from helpers import assert_same_rows, duck
from incidentlake.operators.patterns import incident_forecast, near_repeats, resolution_times
from incidentlake.plans import appending
from incidentlake.plans import reference_sql as R
from incidentlake.schemas import OUTCOMES_KIND, STREET_KIND

PLACES = "crime_id string, month string, reported_by string, longitude double, latitude double, crime_type string"


def test_resolution_times_with_even_groups_and_negative_lags(spark):
    lags = {"a": [-2, 0, 3, 4], "b": [5, 5, 7], None: [1], "none": []}
    places, outcomes = [("x", "2021-05", "North", None, None, "none"), ("bad", "2021-13", "North", None, None, "none")], []
    for kind, values in lags.items():
        for i, lag in enumerate(values):
            key, month = f"{kind}{i}", 2021 * 12 + 4 + lag
            # The second row of an incident is later and changes nothing.
            places += [(key, "2021-05", "North", None, None, kind), (key, "2021-07", "North", None, None, kind)]
            outcomes += [(key, "Offender fined", f"{month // 12}-{month % 12 + 1:02d}"), (key, "Suspect charged", "2023-01"), (key, "Under investigation", "2019-01")]
    got = resolution_times(spark.createDataFrame(places, PLACES), spark.createDataFrame(outcomes, "crime_id string, outcome_type string, source_month string"))
    rows = {r.crime_type: tuple(r)[2:] for r in got.collect()}
    for kind, values in lags.items():
        mean, middle = (sum(values) / len(values), median(values)) if values else (None, None)
        assert rows[kind] == (len(values) or 2, len(values), mean, middle)


def _meters(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def test_near_repeats_match_all_pairs(spark):
    rng = random.Random(4)
    rows = []
    for i in range(240):
        # A third lies in one crowded cell; others around the pole and on both sides of the date line.
        lon, lat = rng.choice([(10.0, 50.0), (rng.choice([-180.0, 179.9999]), 5.0), (rng.uniform(-180, 180), 89.9999)])
        lat, lon = round(min(90.0, lat + rng.random() / 300), 4), round(lon + rng.random() / 400 * (lon < 179), 4)
        rows.append((f"c{i}", f"2022-{rng.randint(1, 5):02d}", "North", lon, lat, rng.choice(["theft", "theft", "arson"])))
    rows += [("alone", "2022-01", "North", 1.0, 1.0, "fraud"), ("c1", "2022-12", "North", 3.0, 3.0, rows[1][5])]
    got = {(r.crime_type, r.within_m, r.lag_months): (r.pairs, r.expected) for r in near_repeats(spark.createDataFrame(rows, PLACES)).collect()}
    assert len(got) == 18
    for kind in ("theft", "arson"):
        places = [(int(r[1][-2:]), (r[3], r[4])) for r in rows[:240] if r[5] == kind]
        pairs = [(abs(a[0] - b[0]), _meters(a[1], b[1])) for a, b in combinations(places, 2)]
        for within in (100, 200, 400):
            near = [lag for lag, m in pairs if m <= within]
            for lag in (0, 1, 2):
                count, expected = got[kind, within, lag]
                assert count == near.count(lag)
                assert expected == pytest.approx(len(near) * sum(x == lag for x, _ in pairs) / len(pairs))


def test_forecast_beats_the_same_month_of_last_year(spark):
    rng = random.Random(2)
    rows = []
    for district in range(12):
        for m in range(36 + 3):
            mean = (10 + district) * (1 + 0.7 * math.sin(m * math.pi / 6))
            n = max(0, round(rng.gauss(mean, math.sqrt(mean))))
            rows += [(f"{district}-{m}-{i}", f"{2020 + m // 12}-{m % 12 + 1:02d}", f"D{district}", None, None, "theft") for i in range(n)]
    got = incident_forecast(spark.createDataFrame(rows + [("x", None, "D1", None, None, "theft")], PLACES)).collect()
    assert len(got) == 36 and {r.month for r in got} == {"2023-04", "2023-05", "2023-06"}
    assert sum(r.error for r in got) < 0.9 * sum(r.last_year_error for r in got)
    for r in got:
        truth = (10 + int(r.districtName[1:])) * (1 + 0.7 * math.sin((int(r.month[-2:]) - 1) * math.pi / 6))
        assert r.forecast == pytest.approx(truth, rel=0.35)
    assert incident_forecast(spark.createDataFrame([], PLACES)).collect() == []


def test_appended_store_equals_the_staged_rows(spark, sf001, tmp_path):
    out, con = str(tmp_path / "store"), duck(sf001)
    while appending.pending_archives(spark, appending.load_deliveries(spark, sf001), out):
        log = appending.append_deliveries(spark, sf001, out, max_archives=2)
    assert_same_rows(log, con, R.APPEND_DELIVERIES_SQL)
    assert_same_rows(appending.read_files(spark, out, STREET_KIND).drop("member_path"), con, R.STAGED_PLACES_SQL)
    assert_same_rows(appending.read_files(spark, out, OUTCOMES_KIND).drop("member_path"), con, R.STAGED_OUTCOMES_SQL)
    stored = appending.read_files(spark, out, STREET_KIND).count() + appending.read_files(spark, out, OUTCOMES_KIND).count()
    assert log.selectExpr("sum(rows_after - rows_before)").first()[0] == stored


def test_a_stopped_append_can_be_repeated(spark, sf001, tmp_path, monkeypatch):
    out = str(tmp_path / "store")
    appending.append_deliveries(spark, sf001, out, max_archives=2)
    real = appending.mark_applied
    monkeypatch.setattr(appending, "mark_applied", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        appending.append_deliveries(spark, sf001, out)
    monkeypatch.setattr(appending, "mark_applied", real)
    assert_same_rows(appending.append_deliveries(spark, sf001, out), duck(sf001), R.APPEND_DELIVERIES_SQL)
