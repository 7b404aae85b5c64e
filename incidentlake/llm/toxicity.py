"""Toxicity scores from compression distance.

Two zstandard dictionaries are built, one from toxic and one from ordinary
text. A window, one word between fixed paddings, is compressed with both; the
difference in length is its evidence. Windows above a calibrated threshold
count as hits, and the number of hits and words gives the score.

Everything is learned from a bounded sample of labelled rows. Words count once
for each pair of neighbours, so copied passages cannot pass for evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_AT = 0.3
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_GRAM = 5
_CACHED_WORDS = 300_000
# Ordinary words that show the compressor plain text. Any that resemble toxic ones are kept besides, however many.
_PLAIN_WORDS = 3000
# The paddings match the end of each dictionary, so even a short window is stored compressed.
_HEAD = bytes(range(128, 176))
_TAIL = bytes(range(244, 256))


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _grams(word: str) -> set[str]:
    padded = f" {word} "
    return {padded[i : i + _GRAM] for i in range(max(1, len(padded) - _GRAM + 1))}


def _contexts(texts: list[str]) -> Counter:
    """Words by the number of different neighbour pairs that they stand between."""
    seen = set()
    for text in texts:
        words = _words(text)
        seen.update(zip(["", *words], words, [*words[1:], ""], strict=False))
    return Counter(word for _, word, _ in seen)


def _weighted_grams(words: Counter) -> Counter:
    grams: Counter = Counter()
    for word, n in words.items():
        for gram in _grams(word):
            grams[gram] += n
    return grams


def _surprise(a: int, b: int, all_a: int, all_b: int) -> float:
    """Log-likelihood ratio (G squared) of ``a`` of ``all_a`` against ``b`` of ``all_b``."""
    expected = (a + b) * all_a / (all_a + all_b)
    return 2 * (a * np.log(a / expected) + (b * np.log(b / (a + b - expected)) if b else 0))


def dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Dictionary contents (ordinary, toxic), the most telling words last.

    The toxic one holds the words with a typical character run: one at least
    eight times as frequent in toxic text, and surely so. The ordinary one
    holds all ordinary words with such a run, after the most frequent words. Both grow
    with the labelled sample, whose size ``fit_toxicity`` bounds.
    """
    in_toxic, in_ordinary = _contexts(toxic), _contexts(ordinary)
    a, b = _weighted_grams(in_toxic), _weighted_grams(in_ordinary)
    all_a, all_b = max(1, a.total()), max(1, b.total())
    typical = {
        g for g, n in a.items() if n / all_a > 8 * (b[g] + 0.5) / all_b and _surprise(n, b[g], all_a, all_b) > 20
    }
    telling = [w for w in in_toxic if not typical.isdisjoint(_grams(w)) and in_toxic[w] / all_a > 2 * (in_ordinary[w] + 0.1) / all_b]
    telling.sort(key=lambda w: (in_toxic[w], w))
    known = set(telling)
    harmless = sorted(w for w in in_ordinary if w not in known and not typical.isdisjoint(_grams(w)))
    frequent = sorted(in_ordinary, key=lambda w: (in_ordinary[w], w))[-_PLAIN_WORDS:]
    return (
        " ".join(["", *frequent, *harmless, ""]).encode(errors="replace"),
        " ".join(["", *telling, ""]).encode(errors="replace"),
    )


class _Evidence(dict):
    """Bytes that the toxic dictionary saves on a word over the ordinary one; keeps recent words."""

    def __init__(self, contents: tuple[bytes, bytes]):
        # Window and tables reach over the whole of the longer dictionary.
        reach = max(map(len, contents)).bit_length()
        settings = zstandard.ZstdCompressionParameters(
            window_log=max(18, reach + 1), hash_log=max(16, reach), chain_log=max(16, reach), search_log=6, min_match=4, target_length=64,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_checksum=0, write_dict_id=0,
        )
        self.ordinary, self.toxic = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(content + _HEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=settings,
            )
            for content in contents
        )

    def __missing__(self, word: str) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        window = _HEAD + f" {word} ".encode(errors="replace") + _TAIL
        self[word] = saved = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
        return saved


def _features(hits: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(hits)), np.log(hits + 0.5), np.log(words + 10.0)], axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    contents: tuple[bytes, bytes]
    least_saved: int
    weights: tuple[float, float, float]

    def scores(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        saved = _Evidence(self.contents)
        for texts in batches:
            counts = []
            for text in texts:
                words = _words(text.as_py())
                counts.append((sum(saved[w] >= self.least_saved for w in words), len(words)))
            hits, n = np.array(counts, float).reshape(-1, 2).T
            yield pa.array(1 / (1 + np.exp(-np.clip(_features(hits, n) @ np.array(self.weights), -30, 30))))

    def score(self, text: Column) -> Column:
        """Toxicity of a text column, from 0 to 1. NULL and blank texts score like texts without a hit."""
        scores = self.scores

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from scores(batches)

        return F.arrow_udf(run, "double")(text)


def _fitted(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression weights with a light ridge penalty, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def _best_cut(z: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """F1 and position of the best threshold on ``z``, midway between neighbours."""
    order = np.argsort(-z, kind="stable")
    z, right = z[order], np.cumsum(y[order])
    f1 = 2 * right / (np.arange(1, len(z) + 1) + y.sum())
    f1[:-1][z[:-1] == z[1:]] = 0
    k = int(f1.argmax())
    return float(f1[k]), float((z[k] + z[k + 1]) / 2 if k + 1 < len(z) else z[k] - 1)


def train(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Model from labelled texts; without both kinds it scores every text 0.

    Thresholds are calibrated on texts that the dictionaries of their fold have
    not seen.
    """
    if len(toxic) < 2 or len(ordinary) < 2:
        return ToxicityModel((b" ", b" "), 1, (-30.0, 0.0, 0.0))
    counts, labels = [], []
    for fold in (0, 1):
        saved = _Evidence(dictionaries(toxic[fold::2], ordinary[fold::2]))
        for label, texts in ((1, toxic[1 - fold :: 2]), (0, ordinary[1 - fold :: 2])):
            for text in texts:
                gains = np.array([saved[w] for w in _words(text)] or [0])
                counts.append([*((gains >= t).sum() for t in range(2, 7)), len(gains)])
                labels.append(label)
    table, y = np.array(counts, float), np.array(labels, float)
    best = None
    for i in range(5):
        x = _features(table[:, i], table[:, 5])
        w = _fitted(x, y)
        f1, cut = _best_cut(x @ w, y)
        if best is None or f1 > best[0] + 1e-3:
            w[0] += np.log(REJECT_AT / (1 - REJECT_AT)) - cut
            best = (f1, i + 2, tuple(w.tolist()))
    return ToxicityModel(dictionaries(toxic, ordinary), best[1], best[2])


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
    max_toxic: int = 400, max_ordinary: int = 1600,
) -> ToxicityModel:
    """Trains on at most ``max_toxic`` and ``max_ordinary`` labelled documents, chosen by a hash of their id."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id IS NOT NULL")

    def chosen(label: int, most: int) -> list[str]:
        ids = known.where(F.col("label") == label).select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(most)
        rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(ids, "id").orderBy(F.xxhash64("id"), "text")
        return [r.text for r in rows.collect() if r.text]

    return train(chosen(1, max_toxic), chosen(0, max_ordinary))
