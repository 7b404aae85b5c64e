"""Stupid-backoff language-model scores of documents against the rest of the corpus.

Each word is scored by how often it follows its predecessor: the count of the
pair over the count of the predecessor, or, for a pair that no other document
has, 0.4 times the word's share of all words. All counts leave out the document
being scored, which would otherwise vouch for itself.

Documents are dealt into blocks. A block asks for each of its n-grams once, so a
word or pair that most documents share travels once per block. The requests,
partitioned by ranges of the n-gram's hash, are the corpus count table; totals go back
to the blocks that asked, only where other blocks have the n-gram as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.llm.groups import runs
from incidentlake.llm.words import sequence_hashes, word_hashes

BACKOFF = 0.4
BLOCK_CHARACTERS = 12_000_000
_ALL_WORDS = 0


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word keys, where each text starts, pair keys (0 at a text's first word), and each word's text."""
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    pairs = np.zeros(len(words), np.uint64)
    follows = np.ones(len(words), bool)
    follows[offsets[:-1][counts > 0]] = False
    sequences, run_offsets = sequence_hashes(words, offsets, 2)
    whole = np.repeat(counts > 1, np.diff(run_offsets))
    pairs[follows] = sequences[whole]
    return words, offsets, pairs, np.repeat(np.arange(len(counts)), counts)


def _packed(values: np.ndarray) -> bytes:
    """An array as bytes, those of equal rank together: the high ones hardly differ and compress away."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(packed: Iterable[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(p, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for p in packed]
    return np.concatenate([np.zeros(0, kind), *parts])


def _requests(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """Counts of the n-grams of each block, one block after another: a row for each range of keys."""
    limits = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    for table in runs(batches, ["block"]):
        block = table["block"][0].as_py()
        words, _, pairs, _ = _ngrams(table["text"].combine_chunks())
        keys, counts = np.unique(np.concatenate([words, pairs[pairs != 0]]), return_counts=True)
        keys, counts = np.insert(keys, 0, _ALL_WORDS), np.insert(counts, 0, len(words))
        edges = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
        for number, (start, stop) in enumerate(zip(edges, edges[1:], strict=False)):
            if stop > start:
                row = [number], [block], [_packed(keys[start:stop])], [_packed(counts[start:stop])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)],
                    ["range", "block", "keys", "counts"],
                )


def _answers(requests: pa.Table) -> pa.Table:
    """Corpus totals of one range of keys, for each block: those of its n-grams that other blocks have too."""
    blocks = requests["block"].to_numpy()
    key, n = _unpacked(requests["keys"].to_pylist(), np.uint64), _unpacked(requests["counts"].to_pylist(), np.int64)
    ends = np.cumsum([len(k) // 8 for k in requests["keys"].to_pylist()])
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
    total = np.empty_like(n)
    total[order] = np.repeat(np.add.reduceat(n[order], first), np.diff(np.append(first, len(key))))
    shared = total > n
    found = [(key[a:b][shared[a:b]], total[a:b][shared[a:b]]) for a, b in zip([0, *ends], ends, strict=False)]
    return pa.table(
        {
            "block": pa.array(blocks),
            "keys": pa.array([_packed(k) for k, _ in found], pa.binary()),
            "totals": pa.array([_packed(t) for _, t in found], pa.binary()),
        }
    )


def _elsewhere(keys: np.ndarray, text: np.ndarray, known: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs outside its own text."""
    distinct, index, in_block = np.unique(keys, return_inverse=True, return_counts=True)
    overall = in_block.astype(np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
        found = known[at] == distinct
        overall[found] = totals[at[found]]
    _, own_index, own = np.unique(text * np.int64(len(distinct)) + index, return_inverse=True, return_counts=True)
    return overall[index] - own[own_index]


def _scored(documents: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores of one block's documents."""
    words, offsets, pairs, text = _ngrams(documents["text"].combine_chunks())
    known, totals = _unpacked(answers["keys"].to_pylist(), np.uint64), _unpacked(answers["totals"].to_pylist(), np.int64)
    order = np.argsort(known)
    known, totals = known[order], totals[order]
    everything = totals[0] if len(known) and known[0] == _ALL_WORDS else len(words)
    counts = np.diff(offsets)
    alone = _elsewhere(words, text, known, totals)
    share = np.maximum(alone, 0.5) / np.maximum(everything - counts[text], 1)
    score = np.log(BACKOFF * np.minimum(share, 1))
    follows = np.flatnonzero(pairs != 0)
    if len(follows):
        together = _elsewhere(pairs[follows], text[follows], known, totals)
        seen = together > 0
        score[follows[seen]] = np.log(together[seen] / np.maximum(alone[follows[seen] - 1], together[seen]))
    total = np.bincount(text, weights=score, minlength=len(counts))
    return pa.table(
        {
            "id": documents["id"],
            "n_words": pa.array(counts.astype(np.int64)),
            "log_score": pa.array(total),
            "mean_log_score": pa.array(np.where(counts > 0, total / np.maximum(counts, 1), np.nan), from_pandas=True),
        }
    )


def lm_scores(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language-model score of each document.

    Returns one row per input row: ``id_col``, ``n_words``, ``log_score`` (sum of
    the natural logarithms of all word scores) and ``mean_log_score`` (NULL
    without words). A word that no other document has counts as half an
    occurrence. NULL and blank texts have no words and a sum of 0.
    """
    size = documents.agg(F.sum(F.length(text_col))).first()[0] or 0
    n_blocks = size // BLOCK_CHARACTERS + 1
    blocks = documents.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.pmod(F.xxhash64(id_col, text_col), F.lit(n_blocks)).cast("int").alias("block"),
    ).repartition("block").sortWithinPartitions("block")
    # The whole rows, so that Spark shuffles the documents once for both uses.
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    requests = blocks.mapInArrow(lambda batches: _requests(batches, ranges), "range int, block int, keys binary, counts binary")
    answers = requests.groupBy("range").applyInArrow(_answers, "block int, keys binary, totals binary")
    id_type = documents.schema[id_col].dataType.simpleString()
    scored = (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(_scored, f"id {id_type}, n_words bigint, log_score double, mean_log_score double")
    )
    return scored.withColumnRenamed("id", id_col)
