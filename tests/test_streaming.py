"""The staging stream: the final staged rows equal the batch ingest, also after restarts."""

import zipfile

import pytest

from helpers import assert_same_rows, duck, rows_of
from incidentlake.operators.kpis import kpi_crime_types
from incidentlake.plans import incremental
from incidentlake.plans import reference_sql as R
from incidentlake.plans.current_merge import read_current
from incidentlake.plans.incremental import ingest_incrementally
from incidentlake.plans.pipeline import merge, paths
from incidentlake.sinks.tables import read_merged, read_staged_places
from incidentlake.sources.archives import unpack_archives
from incidentlake.streaming import deliveries as S


def test_stream_stages_every_delivery_and_restarts_cleanly(spark, sf001, tmp_path, monkeypatch):
    out, ckpt = str(tmp_path / "run"), str(tmp_path / "ckpt")
    real = S.apply_archives

    def failing(*args, **kwargs):
        real(*args, **kwargs)
        raise RuntimeError("stopped after staging, before the batch is committed")

    monkeypatch.setattr(S, "apply_archives", failing)
    with pytest.raises(Exception):
        S.run_until_caught_up(spark, sf001, out, ckpt, after_batch=S.keep_merged(sf001))
    monkeypatch.setattr(S, "apply_archives", real)
    S.run_until_caught_up(spark, sf001, out, ckpt, after_batch=S.keep_merged(sf001))
    con = duck(sf001)
    assert_same_rows(read_staged_places(spark, paths(out)["places"]), con, R.STAGED_PLACES_SQL)
    assert_same_rows(read_current(spark, out), con, R.MERGED_SQL)
    # Started again with nothing new, the stream changes nothing.
    S.run_until_caught_up(spark, sf001, out, ckpt, after_batch=S.keep_merged(sf001))
    assert_same_rows(read_current(spark, out), con, R.MERGED_SQL)


def test_crime_types_after_each_archive_need_no_step_per_archive(spark, sf001, tmp_path, monkeypatch):
    stepped, out = str(tmp_path / "stepped"), str(tmp_path / "run")
    expected = {}
    while ids := ingest_incrementally(spark, sf001, stepped, max_archives=1):
        merge(spark, stepped)
        expected[ids[0]] = rows_of(map(tuple, kpi_crime_types(read_merged(spark, paths(stepped)["merged"])).collect()))
    assert any(expected.values())
    real, applied = S.apply_archives, []
    monkeypatch.setattr(S, "apply_archives", lambda *args: applied.append(args[-1]) or real(*args))
    S.run_until_caught_up(spark, sf001, out, str(tmp_path / "ckpt"), after_batch=S.keep_crime_type_statistic(sf001))
    emitted = spark.read.parquet(f"{out}/crime_type_updates").collect()
    for archive_id, rows in expected.items():
        assert rows_of((r.crimeType, r.cases, r.percent) for r in emitted if r.archive_id == archive_id) == rows
    assert len(applied) == 1


@pytest.mark.parametrize("job, sql", [
    (S.stream_ingest_deliveries_job, R.STAGED_PLACES_SQL),
    (S.stream_merge_late_outcomes_job, R.MERGED_SQL),
    (S.stream_monthly_district_counts_job, R.STREAM_MONTHLY_DISTRICT_COUNTS_SQL),
])
def test_a_backlog_of_many_files_writes_each_month_once(spark, sf001, tmp_path, monkeypatch, job, sql):
    store = str(tmp_path)
    for name in ("archive_members", "street_records", "outcome_records"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{store}/{name}.parquet")
    spark.read.parquet(f"{sf001}/archives.parquet").repartitionByRange(4, "archive_id").write.parquet(f"{store}/archives.parquet")
    assert len(spark.read.parquet(f"{store}/archives.parquet").inputFiles()) > 2
    real, applied = S.apply_archives, []
    monkeypatch.setattr(S, "apply_archives", lambda *args: applied.append(args[-1]) or real(*args))
    assert_same_rows(job(spark, store), duck(sf001), sql)
    assert len(applied) == 1


@pytest.mark.parametrize("job", [S.stream_ingest_deliveries_job, S.stream_monthly_district_counts_job])
def test_staging_knows_how_few_files_it_joins(spark, sf001, monkeypatch, job):
    """Joined to a list of unknown size, all record rows would be shuffled."""
    real, sizes = incremental.place_rows, []

    def measured(deliveries, files):
        sizes.append(int(str(files.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())))
        return real(deliveries, files)

    monkeypatch.setattr(incremental, "place_rows", measured)
    job(spark, sf001)
    assert len(sizes) == 1 and sizes[0] < 1 << 20


def test_monthly_district_counts(spark, sf001):
    assert_same_rows(S.stream_monthly_district_counts_job(spark, sf001), duck(sf001),
                     R.STREAM_MONTHLY_DISTRICT_COUNTS_SQL)


def test_archives_that_arrive_later_are_staged(spark, tmp_path):
    """One archive before the stream starts, one while it runs and one before a restart."""
    store, out, ckpt = (str(tmp_path / name) for name in ("store", "run", "ckpt"))

    def deliver(month):
        # Made-up incidents; the note brings the archive to the size of a whole download.
        lines = ["Crime ID,Month,Reported by,Longitude,Latitude,Crime type,Last outcome category"]
        lines += [f"{month}-{i},{month},North,-1.5,53.1,Theft,Under investigation" for i in range(3)]
        with zipfile.ZipFile(tmp_path / f"{month}.zip", "w", zipfile.ZIP_STORED) as archive:
            archive.writestr(f"{month}/{month}-north-street.csv", "\n".join(lines))
            archive.writestr(f"{month}/{month}-north-outcomes.csv", f"Crime ID,Month,Outcome type\n{month}-0,{month},Charged\n{month}-1,{month},Charged\n")
            archive.writestr(f"{month}/notes.txt", "-" * 1_100_000)
        # Archives that the store already holds match the pattern, too.
        return unpack_archives(spark, str(tmp_path / "*.zip"), store)

    deliver("2022-01")
    query = S.stage_deliveries_stream(spark, store, out, ckpt, available_now=False, interval="1 second", after_batch=S.keep_merged(store))
    try:
        query.processAllAvailable()
        deliver("2022-02")
        query.processAllAvailable()
    finally:
        query.stop()
    assert deliver("2022-03").street_records.count() == 9
    S.run_until_caught_up(spark, store, out, ckpt, after_batch=S.keep_merged(store))
    expected = [f"2022-0{m}-{i}" for m in (1, 2, 3) for i in range(3)]
    assert sorted(r.crime_id for r in read_staged_places(spark, paths(out)["places"]).collect()) == expected
    assert sorted(r.crimeId for r in read_current(spark, out).collect()) == expected
