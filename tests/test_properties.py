"""Properties of the merge on small generated tables with odd rows.

The generated incident and outcome rows are made up for the test; values are
drawn from tiny vocabularies so that repeats, NULLs and shared ids are common.
"""

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import rows_of
from incidentlake.operators.kpis import all_kpis
from incidentlake.operators.merge import (
    drop_duplicate_rows,
    id_multiplicity,
    join_outcomes,
    joined_tuple_counts,
    merge_incidents,
    project_merged,
)
from incidentlake.operators.profiling import missing_counts
from incidentlake.schemas import OUTCOMES_SCHEMA, PLACES_SCHEMA

ids = st.sampled_from(["a", "b", "c", "d"])
text = st.sampled_from(["x", "y", None])
coord = st.sampled_from([0.0, -0.0, 1.5, None])
place = st.tuples(ids, text, text, coord, coord, text, text)
outcome = st.tuples(ids, text)


def naive_merge(places, outcomes):
    """Join first, then deduplicate the 8-tuples, then project: the naive order of steps."""
    joined = []
    for p in places:
        matches = [o for o in outcomes if o[0] == p[0]]
        joined += [p + (o[1],) for o in matches] if matches else [p + (None,)]
    distinct = {tuple(0.0 if v == 0.0 and isinstance(v, float) else v for v in t) for t in joined}
    return [(t[0], t[2], t[4], t[3], t[5], t[7] if t[7] is not None else t[6]) for t in distinct], joined


@settings(max_examples=15, deadline=None)
@given(st.lists(place, max_size=12), st.lists(outcome, max_size=12))
def test_early_deduplication_equals_late(spark, places, outcomes):
    p = spark.createDataFrame(places, PLACES_SCHEMA)
    q = spark.createDataFrame(outcomes, OUTCOMES_SCHEMA)
    want, joined = naive_merge(places, outcomes)
    merged = merge_incidents(p, q)
    assert rows_of(tuple(r) for r in merged.collect()) == rows_of(want)
    counts = id_multiplicity(p, q).collect()
    assert sum(r.counted for r in counts) == len(joined)
    assert sum(r["count"] for r in joined_tuple_counts(p, q).collect()) == len(joined)
    late = project_merged(drop_duplicate_rows(join_outcomes(p, q)))
    assert rows_of(tuple(r) for r in late.collect()) == rows_of(want)
    assert join_outcomes(p, q).count() == len(joined)
    missing = {r.column: r.missing for r in missing_counts(p, "places").collect()}
    assert missing["crime_type"] == sum(1 for x in places if x[5] is None)
    kpis = all_kpis(merged).collect()
    for name in {r.kpi for r in kpis}:
        assert sum(r.cases for r in kpis if r.kpi == name) == len(want)
