"""Incremental ingest: stops after any archive or in the middle of a write, then resumes."""

import pytest

from helpers import assert_same_rows, duck
from incidentlake.plans import incremental as inc
from incidentlake.plans import reference_sql as R
from incidentlake.plans.pipeline import paths
from incidentlake.sinks.tables import read_staged_outcomes, read_staged_places


def _check(spark, store, out):
    con = duck(store)
    assert_same_rows(read_staged_places(spark, paths(out)["places"]), con, R.STAGED_PLACES_SQL)
    assert_same_rows(read_staged_outcomes(spark, paths(out)["outcomes"]), con, R.STAGED_OUTCOMES_SQL)


def test_stop_after_every_archive(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    while inc.ingest_incrementally(spark, sf001, out, max_archives=1):
        pass
    _check(spark, sf001, out)


def test_stop_in_the_middle_of_a_write(spark, sf001, tmp_path, monkeypatch):
    out = str(tmp_path / "run")
    real = inc.write_staged
    calls = {"n": 0}

    def failing(df, path, dynamic=False):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped while writing")
        return real(df, path, dynamic)

    monkeypatch.setattr(inc, "write_staged", failing)
    with pytest.raises(RuntimeError):
        inc.ingest_incrementally(spark, sf001, out)
    monkeypatch.setattr(inc, "write_staged", real)
    inc.ingest_incrementally(spark, sf001, out)
    _check(spark, sf001, out)


def test_stop_before_the_progress_mark(spark, sf001, tmp_path, monkeypatch):
    out = str(tmp_path / "run")
    real = inc.mark_applied

    def failing(spark_, out_, verdicts):
        raise RuntimeError("stopped before recording")

    monkeypatch.setattr(inc, "mark_applied", failing)
    with pytest.raises(RuntimeError):
        inc.ingest_incrementally(spark, sf001, out, max_archives=3)
    monkeypatch.setattr(inc, "mark_applied", real)
    inc.ingest_incrementally(spark, sf001, out)
    _check(spark, sf001, out)
