"""Periodic passages against a brute-force search. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from incidentlake.llm.periodic_runs import agreement, collapse, compress, periodic_runs


def runs_by_search(words: list[str], min_length: int = 6) -> list[tuple[int, int, int]]:
    """Every run of at least four periods, by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, 4 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(seed: int, n: int) -> list[str | None]:
    """Words from small alphabets, with passages repeated at random places."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "Aa aa " * 4]
    for _ in range(n):
        words = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = [rng.choice("xyzé") for _ in range(rng.randint(1, 6))] * rng.randint(1, 9)
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\t ", "\x0b"]) for w in words))
    return texts


def test_runs_and_collapsed_texts_match_a_search():
    texts = made_up_texts(1, 600)
    for text, got in zip(texts, collapse(pa.array(texts), 6).to_pylist(), strict=True):
        words = (text or "").split()
        runs = runs_by_search(words)
        assert [(r["start"], r["length"], r["period"]) for r in got["runs"]] == runs
        assert got["collapsed"] == without_repeats(words, runs)


def test_agreement_of_positions():
    rng = np.random.default_rng(3)
    for alphabet in (1, 2, 5):
        symbols = rng.integers(0, alphabet, 300)
        symbols[[0, -1]] = [alphabet, alphabet + 1]
        fixed = symbols >= alphabet
        i, j = np.triu_indices(299, 1)
        i, j = i[i > 0], j[i > 0]
        got = agreement(compress(symbols, fixed), i, j)
        for a, b, n in list(zip(i, j, got, strict=True))[::97]:
            assert (symbols[a : a + n] == symbols[b : b + n]).all() and symbols[a + n] != symbols[b + n]


def test_very_long_text():
    words = ["one", "two", "three"] * 100_000 + ["end"]
    (got,) = collapse(pa.array([" ".join(words)]), 6).to_pylist()
    assert got == {"runs": [{"start": 0, "length": 300_000, "period": 3}], "collapsed": "one two three end"}


def test_rows_of_the_table(spark):
    rows = [(1, "a b " * 5 + "c c c c c c", 7), (1, None, 7), (None, "x y z", 7), (2, "q " * 6 + "and " + "q " * 6, 7)]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert got[0].strongest.asDict() == {"start": 10, "length": 6, "period": 1}
    assert [r.start for r in got[0].runs] == [0, 10] and got[0].collapsed == "a b c"
    assert (got[1].doc_id, got[1].runs, got[1].strongest, got[1].collapsed) == (1, [], None, "")
    assert (got[2].doc_id, got[2].collapsed) == (None, "x y z")
    assert got[3].strongest.start == 0 and got[3].collapsed == "q and q"
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs(empty).collect() == []
