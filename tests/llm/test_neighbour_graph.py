"""Nearest neighbours against all inner products, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from incidentlake.llm import neighbour_graph
from incidentlake.llm.neighbour_graph import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, s string, node long"


def _nearest(ids, x, query, k):
    scores = x @ x[query]
    order = [i for i in np.lexsort([ids, -scores]) if i != query][:k]
    return ids[order].tolist(), scores[order]


@pytest.fixture()
def small_cells(monkeypatch):
    """Cells and groups so small that the graph needs its rounds and hot groups are split."""
    monkeypatch.setattr(neighbour_graph, "CELL", 128)
    monkeypatch.setattr(neighbour_graph, "MEETING", 32)


def test_recall_on_clusters_of_different_lengths(spark, small_cells):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 24))
    # A third of all rows lies around one centre.
    which = np.where(rng.random(1500) < 0.33, 0, rng.integers(0, 12, 1500))
    x = ((centres[which] + 0.4 * rng.standard_normal((1500, 24))) * rng.uniform(0.5, 2, (1500, 1))).astype(np.float32)
    ids = rng.permutation(1500)
    rows = [(int(i), v.tolist(), "x", 1) for i, v in zip(ids, x, strict=True)]
    got: dict[int, list] = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "id % 20 = 0", k=10, beam=128).collect():
        got.setdefault(r.query_id, []).append(r)
    assert sorted(got) == list(range(0, 1500, 20))
    found = 0
    for at in np.flatnonzero(ids % 20 == 0):
        answer = sorted(got[ids[at]], key=lambda r: r["rank"])
        assert [r["rank"] for r in answer] == list(range(1, 11))
        exact, _ = _nearest(ids, x.astype(np.float64), at, 10)
        found += len(set(exact) & {r.vec_id for r in answer})
        place = {int(i): n for n, i in enumerate(ids)}
        assert [r.score for r in answer] == pytest.approx([float(x[place[r.vec_id]].astype(np.float64) @ x[at]) for r in answer])
    assert found / (75 * 10) >= 0.9


def test_odd_rows_and_equal_vectors(spark):
    same = [1.0, 0.0]
    rows = [(i, same, "x", 1) for i in range(40)] + [
        (40, [0.5, 0.5], None, None), (60, None, "x", 1), (80, [0.0, 0.0], "x", 1), (100, [1.0, None], "x", 1), (120, [float("nan"), 1.0], "x", 1),
        (140, [float("inf"), 1.0], "x", 1), (160, [], "x", 1), (None, same, "x", 1), (180, [-1.0], "x", 1), (180, [-1.0], "x", 1)]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "id % 20 = 0", k=5).orderBy("query_id", "rank").collect()
    answers = {q: [r.vec_id for r in got if r.query_id == q] for q in {r.query_id for r in got}}
    assert answers == {0: [1, 2, 3, 4, 5], 20: [0, 1, 2, 3, 4], 40: [0, 1, 2, 3, 4], 180: [40, 0, 1, 2, 3]}
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), "true").collect() == []
