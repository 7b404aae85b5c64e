"""A small delivery built as real ZIP files, through unpacking, staging, merge and statistics.

The incident rows below are made up for the test. They pin down quoted
commas, doubled quotes, column order, missing tokens, repeated lines, files
with one keyed row and files that are not CSV.
"""

import os
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from incidentlake.operators.cleaning import staged_outcomes, staged_places
from incidentlake.operators.kpis import all_kpis, kpi_rows
from incidentlake.operators.manifest import accepted_archives
from incidentlake.operators.merge import merge_incidents, stage_row_counts
from incidentlake.sources.archives import expand_archives, unpack_archives

FILES = {
    "2022-01/2022-01-north-street.csv": (
        "Crime ID,Month,Reported by,Longitude,Latitude,Location,Crime type,Last outcome category\n"
        'a1,2022-01,North,-1.5,53.1,"The ""Bell"", east",Burglary,Under investigation\n'
        "a2,2022-01,North,0.0,51.5,Park,Theft,Under investigation\n"
        "a2,2022-01,North,0.0,51.5,Park,Theft,Under investigation\n"
        ",2022-01,North,-1.0,53.0,Lane,Anti-social behaviour,\n"
        "a3,2022-01,North,,,,Theft,\n"
        "a4,2022-01,North,-1.2,53.2,Quay,NA,Under investigation\n"
    ),
    "2022-01/2022-01-north-outcomes.csv": (
        "Crime ID,Month,Outcome type\n"
        "a1,2022-01,Suspect charged\n"
        "a1,2022-01,Suspect charged\n"
        "a4,2022-01,\n"
        ",2022-01,Local resolution\n"
        "zz,2022-01,Local resolution\n"
    ),
    "2022-02/2022-02-south-street.csv": (
        "Month,Crime ID,Reported by,Latitude,Longitude,Crime type,Last outcome category\n"
        "2022-02,b1,South,50.8,-0.1,Burglary,Under investigation\n"
        "2022-03,b1,South,50.8,-0.1,Burglary,Under investigation\n"
    ),
    "2022-02/2022-02-south-outcomes.csv": (
        "Crime ID,Month,Outcome type\n"
        "a1,2022-02,Offender fined\n"
        "b1,2022-02,Suspect charged\n"
    ),
    "2022-02/2022-02-west-street.csv": (
        "Crime ID,Month,Reported by,Longitude,Latitude,Crime type,Last outcome category\n"
        "c1,2022-02,West,-3.2,51.4,Theft,Under investigation\n"
        ",2022-02,West,-3.3,51.4,Theft,\n"
    ),
    "2022-02/notes.txt": "not a table\n",
}

EXPECTED_MERGED = [
    ("a1", "North", 53.1, -1.5, "Burglary", "Offender fined"),
    ("a1", "North", 53.1, -1.5, "Burglary", "Suspect charged"),
    ("a2", "North", 51.5, 0.0, "Theft", "Under investigation"),
    ("a3", "North", None, None, "Theft", None),
    ("a4", "North", 53.2, -1.2, None, "Under investigation"),
    ("b1", "South", 50.8, -0.1, "Burglary", "Suspect charged"),
    ("b1", "South", 50.8, -0.1, "Burglary", "Suspect charged"),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    zpath = root / "incoming" / "delivery-2022-02.zip"
    zpath.parent.mkdir()
    with zipfile.ZipFile(zpath, "w") as zf:
        for name, text in FILES.items():
            zf.writestr(name, text)
    deliveries = unpack_archives(spark, str(zpath.parent) + "/*.zip", str(root / "store"))
    # The test archive is far below the size of a real delivery, so the size check is off.
    accepted = accepted_archives(deliveries, min_bytes=0)
    return deliveries, accepted


def test_unpacked_tables(golden):
    deliveries, _ = golden
    assert deliveries.archives.count() == 1
    assert deliveries.members.count() == 6
    assert deliveries.street_records.count() == 10
    assert deliveries.outcome_records.count() == 7
    first = deliveries.street_records.where(F.col("crime_id") == "a1").first()
    assert first.location == 'The "Bell", east'


def test_merge_gives_the_expected_rows(golden):
    deliveries, accepted = golden
    places = staged_places(deliveries, accepted=accepted)
    outcomes = staged_outcomes(deliveries, accepted=accepted)
    merged = merge_incidents(places, outcomes)
    assert rows_of(tuple(r) for r in merged.collect()) == rows_of(EXPECTED_MERGED)
    counts = {r.stage: r.rows for r in stage_row_counts(places, outcomes, merged).collect()}
    assert counts == {"places": 7, "outcomes": 6, "joined": 9, "merged": 7}


def test_min_rows_one_keeps_the_single_row_file(golden):
    deliveries, accepted = golden
    merged = merge_incidents(staged_places(deliveries, 1, accepted), staged_outcomes(deliveries, 1, accepted))
    assert merged.count() == 8
    assert merged.where(F.col("crimeId") == "c1").count() == 1


def test_sentinel_form(golden):
    deliveries, accepted = golden
    merged = merge_incidents(staged_places(deliveries, accepted=accepted),
                             staged_outcomes(deliveries, accepted=accepted), sentinels=True)
    rows = {(r.crimeId, r.crimeType, r.lastOutcome, r.latitude) for r in merged.collect()}
    assert ("a3", "Theft", "null", 0.0) in rows
    assert ("a4", "null", "Under investigation", 53.2) in rows
    assert merged.count() == 7


def test_statistics(golden):
    deliveries, accepted = golden
    merged = merge_incidents(staged_places(deliveries, accepted=accepted),
                             staged_outcomes(deliveries, accepted=accepted))
    kpis = all_kpis(merged)

    def as_list(name):
        return [tuple(r) for r in kpi_rows(kpis, name).collect()]

    assert as_list("crime_types_count") == [("Burglary", 4, 57.14), ("Theft", 2, 28.57), (None, 1, 14.29)]
    assert as_list("occurences_by_district") == [("North", 5, 71.43), ("South", 2, 28.57)]
    assert as_list("outcomes_count") == [
        ("Suspect charged", 3, 42.86), ("Under investigation", 2, 28.57), ("Offender fined", 1, 14.29),
        (None, 1, 14.29)]
    assert as_list("outcome_by_disctrict_count") == [
        ("Suspect charged", "South", 2, 28.57), ("Under investigation", "North", 2, 28.57),
        ("Offender fined", "North", 1, 14.29), ("Suspect charged", "North", 1, 14.29), (None, "North", 1, 14.29)]
    assert as_list("crime_types_by_disctrict_count") == [
        ("Burglary", "North", 2, 28.57), ("Burglary", "South", 2, 28.57), ("Theft", "North", 2, 28.57),
        (None, "North", 1, 14.29)]


def test_size_check_rejects_the_small_archive(golden, spark):
    from incidentlake.operators.manifest import validate_archives

    deliveries, _ = golden
    row = validate_archives(deliveries).first()
    assert (row.size_ok, row.folders_ok, row.headers_ok, row.accepted) == (False, True, True, False)
    assert os.path.basename(deliveries.archives.first().archive_name) == "delivery-2022-02.zip"


def test_a_new_delivery_under_an_old_name_is_added(spark, tmp_path):
    path, store = tmp_path / "raw_data.zip", str(tmp_path / "store")

    def deliver(month, at):
        # Made-up incidents.
        with zipfile.ZipFile(path, "w") as zf:
            zf.writestr(f"{month}/{month}-north-street.csv", f"Crime ID,Month,Reported by\n{month}-1,{month},North\n")
        os.utime(path, (at, at))

    def stored():
        deliveries = unpack_archives(spark, str(path), store)
        return deliveries.archives.count(), deliveries.members.count(), sorted(r.crime_id for r in deliveries.street_records.collect())

    deliver("2022-02", 1_650_000_000)
    assert stored() == stored() == (1, 1, ["2022-02-1"])
    deliver("2022-03", 1_660_000_000)
    assert stored() == stored() == (2, 2, ["2022-02-1", "2022-03-1"])


def test_csv_members_in_any_letter_case_and_broken_downloads(spark, tmp_path):
    # Made-up incidents. Latin-1 text, an upper-case ending, a file without lines and a cut-off download.
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as zf:
        zf.writestr("2022-01/north-street.CSV", "Month,Crime ID\n2022-01, a1 \nNA,\n".encode())
        zf.writestr("2022-01/north-outcomes.csv", "Crime ID,Outcome type\nx,caf\xe9\n".encode("latin-1"))
        zf.writestr("2022-01/empty-street.csv", "")
        zf.writestr("README.txt", "hello")
    (tmp_path / "b.zip").write_bytes(b"PK\x03\x04 cut off")
    got = expand_archives(spark, str(tmp_path / "*.zip")).select("member_path", "month", "crime_id", "outcome_type")
    assert rows_of(tuple(r) for r in got.collect()) == rows_of([
        ("2022-01/north-street.CSV", "2022-01", " a1 ", None), ("2022-01/north-street.CSV", "NA", None, None),
        ("2022-01/north-outcomes.csv", None, "x", "caf\xe9")])
    deliveries = unpack_archives(spark, str(tmp_path / "*.zip"), str(tmp_path / "store"))
    assert (deliveries.archives.count(), deliveries.members.count()) == (2, 4)


def test_archive_and_member_above_two_gib(spark, tmp_path):
    # Made up: 2,200 lines whose context fills a mebibyte each, stored without compression.
    with zipfile.ZipFile(tmp_path / "large.zip", "w") as zf, zf.open("2022-01/x-street.csv", "w", force_zip64=True) as member:
        member.write(b"Crime ID,Context\n")
        for i in range(2200):
            member.write(b"%d," % i + b"x" * 2**20 + b"\n")
    assert os.path.getsize(tmp_path / "large.zip") > 2**31
    got = expand_archives(spark, str(tmp_path / "large.zip")).agg(F.count("crime_id"), F.sum(F.length("context"))).first()
    assert tuple(got) == (2200, 2200 * 2**20)
    os.remove(tmp_path / "large.zip")


def test_an_incremental_run_reads_only_the_folders_of_its_archives(spark, tmp_path):
    for month in ("2022-02", "2022-03"):
        with zipfile.ZipFile(tmp_path / f"{month}.zip", "w") as zf:
            zf.writestr(f"{month}/{month}-north-street.csv", f"Crime ID,Month\n{month}-1,{month}\n")
    deliveries = unpack_archives(spark, str(tmp_path / "*.zip"), str(tmp_path / "store"))
    march = deliveries.members.where(F.col("member_path").contains("2022-03"))
    street = deliveries.only_files(march).street_records
    assert [r.crime_id for r in street.collect()] == ["2022-03-1"]
    plan = street._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*archive_id", plan), re.findall("PartitionFilters.{0,200}", plan)
