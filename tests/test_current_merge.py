"""The merged table that follows deliveries. The incidents are made up for the test."""

import os
import zipfile

from helpers import assert_same_rows, duck, rows_of
from incidentlake.operators.merge import merge_incidents
from incidentlake.plans import current_merge
from incidentlake.plans import reference_sql as R
from incidentlake.plans.current_merge import read_current, update_merged
from incidentlake.plans.incremental import ingest_incrementally
from incidentlake.plans.pipeline import paths
from incidentlake.sinks.tables import read_staged_outcomes, read_staged_places
from incidentlake.sources.archives import unpack_archives

STREET = "Crime ID,Month,Reported by,Longitude,Latitude,Crime type,Last outcome category\n"


def _street(*ids):
    return STREET + "".join(f"{i},2022-01,North,1.0,50.0,Theft,Open\n" for i in ids)


def test_a_small_delivery_rewrites_only_its_months(spark, tmp_path):
    store, out = str(tmp_path / "store"), str(tmp_path / "out")

    def deliver(name, members):
        with zipfile.ZipFile(tmp_path / f"{name}.zip", "w") as zf:
            for path, text in members.items():
                zf.writestr(path, text)
            zf.writestr("padding.bin", os.urandom(1_000_000))  # as large as a real delivery
        unpack_archives(spark, str(tmp_path / f"{name}.zip"), store)
        ingest_incrementally(spark, store, out)
        months = update_merged(spark, store, out)
        places, outcomes = read_staged_places(spark, paths(out)["places"]), read_staged_outcomes(spark, paths(out)["outcomes"])
        rows = rows_of(map(tuple, read_current(spark, out).collect()))
        assert rows == rows_of(map(tuple, merge_incidents(places, outcomes).collect()))
        return months, sorted((r[0], r[5]) for r in rows)

    months, rows = deliver("first", {"2022-01/n-street.csv": _street("a", "b"), "2022-02/n-street.csv": _street("c", "d")})
    assert months == ["2022-01", "2022-02"] and len(rows) == 4
    # A late outcome of an incident in February, and one whose incident is not known yet.
    months, rows = deliver("second", {"2022-03/n-outcomes.csv": "Crime ID,Outcome type\nc,Charged\ne,Fined\n"})
    assert months == ["2022-02"] and ("c", "Charged") in rows and ("c", "Open") not in rows
    # January is delivered again and loses all its incidents; the awaited one arrives.
    months, rows = deliver("third", {"2022-01/n-street.csv": _street(), "2022-03/n-street.csv": _street("e", "f")})
    assert months == ["2022-01", "2022-03"]
    assert rows == [("c", "Charged"), ("d", "Open"), ("e", "Fined"), ("f", "Open")]
    assert update_merged(spark, store, out) == []


def test_the_first_merge_takes_the_staged_tables_whole(spark, sf001, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    ingest_incrementally(spark, sf001, out)
    # With nothing merged yet, no delivered row is read to look for changed incidents.
    monkeypatch.delattr(current_merge, "load_deliveries")
    assert update_merged(spark, sf001, out)
    assert_same_rows(read_current(spark, out), duck(sf001), R.MERGED_SQL)


def test_following_the_stored_deliveries_gives_the_merged_table(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    while ingest_incrementally(spark, sf001, out, max_archives=2):
        update_merged(spark, sf001, out)
    assert_same_rows(read_current(spark, out), duck(sf001), R.MERGED_SQL)
