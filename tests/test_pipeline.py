"""The writing jobs: staged, merged and statistics tables, exports, checks and plans."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck, rows_of
from incidentlake.operators.kpis import all_kpis, check_percent_sum
from incidentlake.plans import pipeline as P
from incidentlake.plans import reference_sql as R
from incidentlake.schemas import KPI_KEYS, MERGED_SCHEMA
from incidentlake.sinks.tables import kpi_documents, read_kpi, read_merged, write_merged


@pytest.fixture(scope="module")
def run(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("run"))
    result = P.refresh_incident_statistics(spark, sf001, out)
    return out, result


def test_refresh_publishes_the_statistics(spark, sf001, run):
    out, result = run
    assert_same_rows(result, duck(sf001), R.ALL_KPIS_SQL)
    con = duck(sf001)
    assert_same_rows(read_merged(spark, P.paths(out)["merged"]), con, R.MERGED_SQL)
    audit = {r.stage: r.rows for r in spark.read.parquet(P.paths(out)["audit"]).collect()}
    assert audit["merged"] <= audit["joined"] and audit["joined"] >= audit["places"]


def test_each_statistic_is_one_sorted_file(spark, run):
    out, _ = run
    import glob

    for name in KPI_KEYS:
        files = glob.glob(f"{P.paths(out)['statistics']}/version-*/{name}/*.parquet")
        assert len(files) == 1
        cases = [r.cases for r in read_kpi(spark, P.paths(out)["statistics"], name).collect()]
        assert cases == sorted(cases, reverse=True)


def test_rerun_changes_nothing(spark, sf001, run):
    out, result = run
    before = rows_of(tuple(r) for r in result.collect())
    again = P.refresh_incident_statistics(spark, sf001, out)
    assert rows_of(tuple(r) for r in again.collect()) == before


def test_json_documents(spark, run):
    out, result = run
    docs = {r.kpi: json.loads(r.document) for r in kpi_documents(spark, P.paths(out)["statistics"]).collect()}
    assert set(docs) == set(KPI_KEYS)
    for name, doc in docs.items():
        assert doc["success"] is True
        want = [tuple(r) for r in read_kpi(spark, P.paths(out)["statistics"], name).collect()]
        got = [tuple(rec[k] for k in (*KPI_KEYS[name], "cases", "percent")) for rec in doc["results"]]
        assert got == want
        assert all(list(rec) == [*KPI_KEYS[name], "cases", "percent"] for rec in doc["results"])


def test_district_read_prunes_partitions(spark, run):
    out, _ = run
    df = P.district_incidents(spark, P.paths(out)["merged"], "Greyhaven Metropolitan Police")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(districtName" in plan and "Greyhaven" in plan
    assert df.where(F.col("districtName") != "Greyhaven Metropolitan Police").count() == 0


def test_district_values_round_trip(spark, tmp_path):
    rows = [("x1", "007", 1.0, 2.0, "T", "O"), ("x2", "A & B/C", 1.0, 2.0, "T", "O"), ("x3", None, 1.0, 2.0, "T", "O")]
    write_merged(spark.createDataFrame(rows, MERGED_SCHEMA), str(tmp_path / "m"))
    back = read_merged(spark, str(tmp_path / "m"))
    assert rows_of(tuple(r) for r in back.collect()) == rows_of(rows)


def test_export_is_one_file_with_the_district_column(spark, sf001, run, tmp_path):
    out, _ = run
    from incidentlake.sinks.tables import export_merged
    import glob

    df = export_merged(spark, P.paths(out)["merged"], str(tmp_path / "export"))
    assert len(glob.glob(str(tmp_path / "export" / "*.parquet"))) == 1
    assert df.columns == ["crimeId", "districtName", "latitude", "longitude", "crimeType", "lastOutcome"]
    assert_same_rows(df, duck(sf001), R.MERGED_SQL)


def test_export_keeps_values_of_any_form(spark, tmp_path):
    from incidentlake.sinks.tables import export_merged

    digest = "fb334918f078514d6ca953755b3a36b4"
    ids = [digest, digest.upper(), digest + "\n", digest[1:], "", None, "x1"]
    numbers = [54.25689, -3.39581, 0.1 + 0.2, -0.0, 0.0, None, float("nan"), float("inf"), 1e300, 5e-324, 179.999999, 2147.483648]
    rows = [(i, "007", n, m, None, "O") for i in ids for n, m in zip(numbers, reversed(numbers))]
    write_merged(spark.createDataFrame(rows + rows[:5], MERGED_SCHEMA), str(tmp_path / "m"))
    back = export_merged(spark, str(tmp_path / "m"), str(tmp_path / "e")).collect()
    # repr tells -0.0 from 0.0 and shows every digit.
    assert sorted(repr(tuple(r)) for r in back) == sorted(map(repr, rows + rows[:5]))


def test_export_of_an_empty_table(spark, tmp_path):
    from incidentlake.sinks.tables import export_merged

    spark.createDataFrame([], MERGED_SCHEMA).write.parquet(str(tmp_path / "m"))
    assert export_merged(spark, str(tmp_path / "m"), str(tmp_path / "e")).collect() == []


def test_export_sends_the_single_writer_little_data(spark, tmp_path, monkeypatch):
    from incidentlake.sinks import tables

    step = F.pmod(F.hash("id"), F.lit(300000))
    merged = spark.range(50000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("crimeId"),
        F.lit("D").alias("districtName"),
        ((step + 54000000) / F.lit(1e6)).alias("latitude"),
        (-step / F.lit(1e6)).alias("longitude"),
        F.lit("T").alias("crimeType"),
        F.lit("O").alias("lastOutcome"),
    )
    write_merged(merged, str(tmp_path / "m"))
    received = []
    unpack = tables.unpack
    monkeypatch.setattr(tables, "unpack", lambda blocks: received.append(blocks) or unpack(blocks))
    assert tables.export_merged(spark, str(tmp_path / "m"), str(tmp_path / "e")).count() == 50000
    size = received[0].agg(F.sum(F.length("block"))).first()[0]
    # An id of 64 digits is 32 random bytes, two coordinates are under 8; as text and doubles they are 80.
    assert size < 50000 * 45


def test_statistics_are_one_scan_and_stay_in_the_jvm(spark, run):
    out, _ = run
    plan = all_kpis(read_merged(spark, P.paths(out)["merged"]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan
    assert "Python" not in plan


def test_percent_check_allows_rounding_drift(spark):
    kpis = spark.createDataFrame(
        [("crime_types_count", None, None, f"d{i}", 1, 0.17) for i in range(600)],
        "kpi string, crimeType string, lastOutcome string, districtName string, cases long, percent double",
    )
    rows = {r.kpi: r for r in check_percent_sum(kpis, 600).collect()}
    assert rows["crime_types_count"].percent_sum == pytest.approx(102.0)
    assert rows["crime_types_count"].reference_passed is False
    assert rows["crime_types_count"].passed is True
    assert rows["outcomes_count"].groups == 0 and rows["outcomes_count"].passed is True


def test_failed_check_publishes_nothing(spark, sf001, tmp_path, monkeypatch):
    out = str(tmp_path / "run")
    P.ingest(spark, sf001, out)
    P.merge(spark, out)
    # Break the totals the check compares against.
    monkeypatch.setattr(P, "check_percent_sum", lambda kpis, total: check_percent_sum(kpis, 1))
    with pytest.raises(P.StatisticsCheckFailed):
        P.collect_kpis(spark, out)
    import os

    assert not os.path.exists(P.paths(out)["statistics"])


def test_one_run_at_a_time(spark, sf001, tmp_path):
    from incidentlake.sinks.files import RunLock

    out = str(tmp_path / "run")
    with RunLock(spark, P.paths(out)["lock"], "someone-else"):
        with pytest.raises(RuntimeError):
            P.refresh_incident_statistics(spark, sf001, out)


def test_merge_plan_has_no_python(spark, sf001):
    from incidentlake.plans.staging import Stages

    plan = Stages.load(spark, sf001).merged._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from incidentlake.plans.staging import Stages
    from incidentlake.operators.kpis import kpi_crime_types

    a = kpi_crime_types(Stages.load(spark, sf001).merged).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = kpi_crime_types(Stages.load(spark, sf001).merged).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_a_failed_check_is_retried_once():
    results = iter([P.StatisticsCheckFailed("first"), "published", P.StatisticsCheckFailed("second"), P.StatisticsCheckFailed("third")])

    def step():
        result = next(results)
        if isinstance(result, Exception):
            raise result
        return result

    assert P._with_retry(step, "statistics") == "published"
    with pytest.raises(P.StatisticsCheckFailed, match="third"):
        P._with_retry(step, "statistics")
