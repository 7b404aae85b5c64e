"""Phrase mining against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from incidentlake.llm import phrases
from incidentlake.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string"


def by_counting(rows, max_words, min_count, inside_percent, top):
    """The same result from counts in memory."""
    f, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = [w for w in re.split("[ \t]+", piece) if w]
            n[lang] += len(words)
            for size in range(1, max_words + 1):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in candidates.items():
            longer = (b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * b >= inside_percent * a for b in longer):
                continue
            score, _, left, right = min(
                (10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p))
            )
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def made_up_rows(seed: int, n: int):
    rng = random.Random(seed)
    words = ["New", "york", "new", "the", "THE", "of", "é", "Émile", "zoo", "a-b", "\U0001f600", "x"]
    breaks = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\x0c", "? !"]
    rows = []
    for i in range(n):
        text = "".join(rng.choice(words) + rng.choice(breaks) for _ in range(rng.randint(0, 40)))
        rows.append((i // 2, text + "strong coffee bar" * rng.randint(0, 1), rng.choice(["en", "en", "en", "de", None, "und"])))
    return rows + [(None, None, "en"), (1, "", "fr"), (1, " \n", None), (5, "only one", "it")]


@pytest.mark.parametrize("max_words, min_count, inside_percent, top", [(3, 10, 50, 2000), (4, 3, 30, 25), (2, 1, 50, 7)])
def test_phrases_match_plain_counting(spark, monkeypatch, max_words, min_count, inside_percent, top):
    monkeypatch.setattr(phrases, "ROWS_AT_ONCE", 50)
    rows = made_up_rows(5, 300)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = collocations(df, max_words=max_words, min_count=min_count, inside_percent=inside_percent, top=top)
    assert sorted(map(tuple, got.collect())) == by_counting(rows, max_words, min_count, inside_percent, top)


def test_shards_of_one_task_add_up(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 1000)
    rows = made_up_rows(6, 200)
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS f", "2 AS phrase").coalesce(1)
    assert sorted(map(tuple, collocations(df).collect())) == by_counting(rows, 3, 10, 50, 2000)


def test_counting_needs_little_memory_for_its_texts():
    rng = np.random.default_rng(1)
    text = " ".join(f"w{n}" for n in rng.zipf(1.3, 400_000) % 50_000)
    marked = np.full(1 << 13, 255, np.uint8)
    list(phrases._shard_counts({"en": pa.array(["warm up"])}, 3, marked, 16))
    tracemalloc.start()
    try:
        for _ in phrases._shard_counts({"en": pa.array([text])}, 3, marked, 16):
            pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 200 * 400_000  # bytes a word


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
