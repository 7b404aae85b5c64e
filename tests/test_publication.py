"""Publishing statistics as one unit, looking up incidents, and deliveries that arrive later."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from incidentlake.plans import jobs
from incidentlake.plans import reference_sql as R
from incidentlake.plans.pipeline import paths
from incidentlake.plans.staging import Stages
from incidentlake.operators.kpis import all_kpis
from incidentlake.sinks import tables
from incidentlake.sinks.tables import read_staged_places
from incidentlake.streaming import deliveries as S


@pytest.mark.parametrize("failing_write", [1, 3, 5])
def test_a_failed_write_leaves_all_published_statistics(spark, data_root, tmp_path, monkeypatch, failing_write):
    out = str(tmp_path / "statistics")
    kpis = all_kpis(Stages.load(spark, f"{data_root}/sf0.001").merged).cache()
    tables.write_kpis(spark, kpis, out)
    before = sorted(map(str, tables.read_kpis(spark, out).collect()))
    real, calls = tables.write_kpi, []

    def failing(df, path):
        calls.append(path)
        if len(calls) == failing_write:
            raise RuntimeError("executor lost")
        real(df.withColumn("cases", F.lit(0).cast("long")), path)

    monkeypatch.setattr(tables, "write_kpi", failing)
    with pytest.raises(RuntimeError):
        tables.write_kpis(spark, kpis, out)
    assert sorted(map(str, tables.read_kpis(spark, out).collect())) == before


def test_lookup_of_a_given_incident(spark, data_root):
    store = f"{data_root}/sf0.001"
    merged = Stages.load(spark, store).merged
    known = merged.select(F.min("crimeId")).first()[0]
    expected = sorted(map(str, merged.where(F.col("crimeId") == known).collect()))
    assert sorted(map(str, jobs.incident_lookup_job(spark, store, known).collect())) == expected
    assert jobs.incident_lookup_job(spark, store, known.upper()).count() == 0
    assert jobs.incident_lookup_job(spark, store, "unknown").count() == 0


def test_a_running_stream_stages_archives_that_arrive_later(spark, data_root, tmp_path):
    source, store, out = f"{data_root}/sf0.001", tmp_path / "store", str(tmp_path / "out")
    names = ["archive_members", "street_records", "outcome_records"]
    archives = spark.read.parquet(f"{source}/archives.parquet").orderBy("received_at", "archive_id").collect()
    members = spark.read.parquet(f"{source}/archive_members.parquet")

    def deliver(part):
        """Adds files for some archives to the store, the archives table last."""
        ids = [r.archive_id for r in part]
        mine = members.where(F.col("archive_id").isin(ids))
        for name in names:
            table = mine if name == "archive_members" else spark.read.parquet(f"{source}/{name}.parquet").join(mine.select("member_id"), "member_id", "left_semi")
            table.write.mode("append").parquet(f"{store}/{name}.parquet")
        spark.createDataFrame(part, spark.read.parquet(f"{source}/archives.parquet").schema).coalesce(1).write.mode("append").parquet(f"{store}/archives.parquet")

    deliver(archives[:2])
    query = S.stage_deliveries_stream(spark, str(store), out, str(tmp_path / "ckpt"), available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
        deliver(archives[2:])
        query.processAllAvailable()
    finally:
        query.stop()
    S.run_until_caught_up(spark, str(store), out, str(tmp_path / "ckpt"))
    assert_same_rows(read_staged_places(spark, paths(out)["places"]), duck(source), R.STAGED_PLACES_SQL)
