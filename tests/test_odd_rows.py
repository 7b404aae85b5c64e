"""Staging and merging the tables with nulls, repeated rows and repeated keys.

Every archive of those tables fails validation (NULL header lines, small or
malformed deliveries), so these tests accept all archives to push their odd rows
through the cleaning, version, merge and statistics rules.
"""

import os

import pytest

from helpers import assert_same_rows, duck
from incidentlake.operators.cleaning import staged_outcomes, staged_places
from incidentlake.operators.kpis import all_kpis
from incidentlake.operators.merge import joined_tuple_counts, merge_incidents
from incidentlake.plans import reference_sql as R
from incidentlake.sources.deliveries import load_deliveries

ACCEPT_ALL = R.STAGING_CTES.replace(
    "SELECT a.archive_id, a.received_at FROM archives a JOIN validated USING (archive_id) WHERE accepted",
    "SELECT a.archive_id, a.received_at FROM archives a",
)


def _sql(body):
    return "WITH " + ACCEPT_ALL.strip() + "\n" + body


@pytest.fixture(scope="module")
def odd(spark, data_root):
    store = os.path.join(data_root, "odd")
    d = load_deliveries(spark, store)
    accepted = d.archives.select("archive_id", "received_at")
    return d, accepted, duck(store)


def test_the_acceptance_override_is_in_place():
    assert ACCEPT_ALL != R.STAGING_CTES


def test_staged_places(odd):
    d, accepted, con = odd
    assert_same_rows(staged_places(d, accepted=accepted), con, _sql("SELECT * FROM places"))


def test_staged_outcomes(odd):
    d, accepted, con = odd
    assert_same_rows(staged_outcomes(d, accepted=accepted), con, _sql("SELECT * FROM outcomes"))


def test_merged_and_statistics(odd):
    d, accepted, con = odd
    places, outcomes = staged_places(d, accepted=accepted), staged_outcomes(d, accepted=accepted)
    merged = merge_incidents(places, outcomes)
    assert_same_rows(merged, con, _sql("SELECT * FROM merged"))
    assert_same_rows(all_kpis(merged), con, R.ALL_KPIS_SQL.replace(R.STAGING_CTES.strip(), ACCEPT_ALL.strip()))
    assert_same_rows(
        joined_tuple_counts(places, outcomes).where("count > 1"), con,
        _sql("SELECT *, count(*) AS count FROM joined GROUP BY ALL HAVING count(*) > 1"),
    )
