"""Phrases whose words occur together far more often than apart.

Texts are lower-cased (A-Z) and split into pieces at punctuation and line breaks, and pieces
into words. Every task takes its texts in shards and builds an FM-index over word
numbers for each: all suffixes in the order of their first words, with the word before
each of them (the Burrows-Wheeler transform). A phrase is an interval of that order.
Putting one more word in front of it leads to another interval, so all phrases up to a
given length follow level by level, with their counts; the words that can follow a phrase
are the parts of its own interval. Counts are summed across shards by Spark.

Most phrases are rare, so a first pass counts hashes of phrases in a table of cells, one
byte each. A phrase in a cell that stays below the wanted count is rare for certain and is
left out, as is every longer phrase around it. The table has a cell for every 8 bytes of
text, up to 2**27 cells (16 MB are sent to the executors). Beyond about one gigabyte
of text more rare phrases travel through the shuffle; the result stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.llm.storage import stored
from incidentlake.llm.words import LOWER, chunks, mix, span_hashes, text_bytes, word_spans

SHARD_BYTES = 8 << 20  # larger shards repeat fewer phrases; a task needs about 30 times as much memory
ROWS_AT_ONCE = 1 << 17

_SLOT = 1 << 16
_MOST_CELLS = 1 << 27
_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)  # factors of a phrase's first, second... word

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_OUTSIDE = _BREAKS.copy()
_OUTSIDE[[32, 9]] = True


def extend_left(before: np.ndarray, earlier: np.ndarray, inside: np.ndarray):
    """Puts every possible word in front of each phrase of an FM-index.

    ``before`` holds the word before each suffix (0: none), ``earlier`` the place of the
    suffix that begins with it, and ``inside`` the phrase of each place (-1: none).
    Returns the same for the longer phrases, and each one's first word, rest and count.
    """
    rows = np.flatnonzero((inside >= 0) & (before > 0))
    rest = np.full(len(before), -1, np.int32)
    word = np.zeros(len(before), np.int32)
    rest[earlier[rows]], word[earlier[rows]] = inside[rows], before[rows]
    # Suffixes that begin with the same longer phrase lie side by side.
    places = np.flatnonzero(rest >= 0)
    new = np.append(True, (np.diff(rest[places]) != 0) | (np.diff(word[places]) != 0))[: len(places)]
    number = np.cumsum(new, dtype=np.int32) - 1
    longer = np.full(len(before), -1, np.int32)
    longer[places] = number
    heads = places[new]
    return longer, word[heads], rest[heads], np.bincount(number, minlength=len(heads))


def count_phrases(words: np.ndarray, max_words: int, frequent) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases of one word, two words and so on, as word numbers, with their counts.

    ``words`` (32-bit) numbers the words from 1 and holds a 0 between pieces and at both ends.
    ``frequent`` tells which of some phrases to return and to extend.
    """
    n, span = len(words), int(words.max()) + 1
    # Suffixes are ordered by as many words as the longest phrase has.
    order_by, size = words.astype(np.int64), span
    for k in range(1, max_words):
        if size > (1 << 62) // span:
            order_by = np.unique(order_by, return_inverse=True)[1]
            size = int(order_by.max()) + 1
        order_by *= span
        order_by[: n - k] += words[k:]
        size *= span
    suffixes = np.argsort(order_by).astype(np.int32)
    del order_by
    place = np.empty(n, np.int32)
    place[suffixes] = np.arange(n, dtype=np.int32)
    before, earlier = words[suffixes - 1], place[suffixes - 1]

    inside = words[suffixes] - 1
    del suffixes, place
    phrases, counts = np.arange(1, span, dtype=np.int32)[:, None], np.bincount(words, minlength=span)[1:]
    for size in range(1, max_words + 1):
        if size > 1:
            inside, word, rest, counts = extend_left(before, earlier, inside)
            phrases = np.column_stack([word, phrases[rest]])
        keep = frequent(phrases)
        yield phrases[keep], counts[keep]
        inside[~np.append(keep, False)[inside]] = -1


def _split(lang: str, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Lower-cased bytes of all texts; start, end and hash of each word, and whether its piece ends with it."""
    parts, at = [], 0
    for first, stop in chunks(texts):
        raw, bounds = text_bytes(texts.slice(first, stop - first))
        raw = LOWER[raw]
        starts, ends = word_spans(~_OUTSIDE[raw], bounds)
        hashes = mix(span_hashes(raw, starts, ends) ^ np.uint64(xxhash.xxh3_64_intdigest(lang))) | np.uint64(1)
        piece = np.cumsum(_BREAKS[raw])[starts] + np.searchsorted(bounds, starts, side="right") if len(starts) else starts
        last = np.append(np.diff(piece) > 0, True)[: len(starts)]
        parts.append((raw, starts + at, ends + at, hashes, last))
        at += len(raw)
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _place(words: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The words with a 0 after the last one of each piece."""
    placed = np.zeros(len(words) + np.count_nonzero(last), words.dtype)
    placed[np.arange(len(words)) + np.cumsum(last) - last] = words
    return placed


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
    """Texts of a task by language, in shards of about SHARD_BYTES."""
    held: dict[str, list[pa.Array]] = {}
    size = 0
    parts = (batch.slice(start, stop - start) for batch in batches for start, stop in chunks(batch.column("text"), SHARD_BYTES))
    for part in parts:
        column = part.column("lang")
        for lang in column.unique().to_pylist():
            texts = part.filter(pc.equal(column, lang)).column("text").cast(pa.large_binary())
            held.setdefault(lang, []).append(texts)
            size += texts.nbytes
        if size >= SHARD_BYTES:
            yield {lang: pa.concat_arrays(texts) for lang, texts in held.items()}
            held, size = {}, 0
    if held:
        yield {lang: pa.concat_arrays(texts) for lang, texts in held.items()}


def _frequent_cells(texts: DataFrame, max_words: int, min_count: int, bits: int) -> bytes:
    """One bit for each of 2**bits cells: whether the phrases in it occur ``min_count`` times together."""
    limit = min(min_count, 255)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << bits, np.uint8)
        for shard in _shards(batches):
            for lang, text in shard.items():
                _, _, _, hashes, last = _split(lang, text)
                words = _place(hashes, last)
                sums, whole = np.zeros(len(words), np.uint64), np.ones(len(words), bool)
                for k in range(max_words):
                    sums[: len(words) - k] += words[k:] * _PLACES[k]
                    whole[: len(words) - k] &= words[k:] > 0
                    found = np.sort((mix(sums[whole]) >> np.uint64(64 - bits)).astype(np.uint32))
                    heads = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
                    at = found[heads]
                    cells[at] = np.minimum(cells[at] + np.diff(np.append(heads, len(found))), limit)
        pack = zstandard.ZstdCompressor(level=1)
        for slot in range(0, len(cells), _SLOT * 16):
            part = cells[slot : slot + _SLOT * 16]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([slot]), pa.array([pack.compress(part.tobytes())], pa.binary())], ["slot", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, totals = zstandard.ZstdDecompressor(), {}
        for batch in batches:
            for slot, cells in zip(batch["slot"].to_pylist(), batch["cells"].to_pylist(), strict=True):
                part = np.frombuffer(unpack.decompress(cells), np.uint8)
                totals[slot] = np.minimum(totals[slot] + part.astype(np.uint16), limit).astype(np.uint8) if slot in totals else part
        for slot, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([slot]), pa.array([np.packbits(total >= limit).tobytes()], pa.binary())], ["slot", "bits"])

    out = np.zeros((1 << bits) // 8, np.uint8)
    slots = texts.mapInArrow(count, "slot bigint, cells binary").repartition("slot").mapInArrow(add, "slot bigint, bits binary")
    for row in slots.toLocalIterator():
        out[row.slot // 8 :][: len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return out.tobytes()


def _vocabulary(lang: str, text: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, int]:
    """Hash and spelling of each different word, the texts as numbers of these words from 1, and how many words they have."""
    raw, starts, ends, hashes, last = _split(lang, text)
    hashes, at, number = np.unique(hashes, return_index=True, return_inverse=True)
    lengths = (ends - starts)[at]
    offsets = np.append(0, np.cumsum(lengths))
    taken = np.arange(offsets[-1]) + np.repeat(starts[at] - offsets[:-1], lengths)
    spelling = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw[taken]))
    return hashes, spelling, _place((number + 1).astype(np.int32), last), len(starts)


def _shard_counts(shard: dict[str, pa.Array], max_words: int, marked: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases in marked cells; the empty phrase stands for all words."""
    words, hash_of, spellings, lang_of = [np.zeros(1, np.int32)], [np.zeros(1, np.uint64)], [], []
    top = 0
    for code, (lang, text) in enumerate(shard.items()):
        hashes, spelling, placed, n_words = _vocabulary(lang, text)
        if not n_words:
            continue
        placed[placed > 0] += top
        words.append(placed)
        hash_of.append(hashes)
        spellings.append(spelling)
        lang_of.append(np.full(len(hashes), code))
        top += len(hashes)
        yield _batch([lang], pa.array([""]), np.array([n_words]), 0)
    if not top:
        return
    spelling, names = pa.concat_arrays(spellings), pa.array(list(shard), pa.string())
    hash_of, lang_of = np.concatenate(hash_of), np.concatenate(lang_of)

    def frequent(phrases: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(phrases), np.uint64)
        for k, column in enumerate(phrases.T):
            sums += hash_of[column] * _PLACES[k]
        cell = (mix(sums) >> np.uint64(64 - bits)).astype(np.int64)
        return marked[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1 == 1

    words = np.concatenate(words)
    for phrases, counts in count_phrases(words, max_words, frequent):
        for start in range(0, len(counts), ROWS_AT_ONCE):
            part = phrases[start : start + ROWS_AT_ONCE] - 1
            text = pc.binary_join_element_wise(*[spelling.take(pa.array(column)) for column in part.T], " ")
            yield _batch(names.take(pa.array(lang_of[part[:, 0]])), text, counts[start : start + ROWS_AT_ONCE], part.shape[1])


def _batch(langs, phrases: pa.Array, counts: np.ndarray, n_words: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(langs, pa.string()), phrases, pa.array(np.full(len(counts), n_words, np.int32)), pa.array(counts, pa.int64())],
        ["lang", "phrase", "n_words", "f"],
    )


def phrase_counts(documents: DataFrame, lang_col: str, text_col: str, max_words: int, min_count: int) -> DataFrame:
    """How often each phrase of up to ``max_words`` words occurs in each language, from ``min_count`` on.

    Columns: lang, phrase, n_words, f. The empty phrase, with ``n_words`` 0, counts all
    words and is always there.
    """

    texts = documents.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    texts = texts.where("text IS NOT NULL")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (min(_MOST_CELLS, max(_SLOT, size // 8)) - 1).bit_length()
    cells = documents.sparkSession.sparkContext.broadcast(_frequent_cells(texts, max_words, min_count, bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.frombuffer(cells.value, np.uint8)
        for shard in _shards(batches):
            yield from _shard_counts(shard, max_words, marked, bits)

    return (
        texts.mapInArrow(count, "lang string, phrase string, n_words int, f bigint")
        .groupBy("lang", "phrase", "n_words")
        .agg(F.sum("f").alias("f"))
        .where((F.col("f") >= min_count) | (F.col("n_words") == 0))
    )


def _part(first: str, last: str) -> F.Column:
    """The words of a phrase from number ``first`` to number ``last``, counted from 1."""
    return F.expr(f"array_join(slice(split(phrase, ' '), {first}, {last} - {first} + 1), ' ')")


def collocations(
    documents: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    max_words: int = 3,
    min_count: int = 10,
    inside_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """The phrases of each language that hold together best.

    A candidate has 2 to ``max_words`` words and occurs a >= ``min_count`` times.
    Cut in two, its parts occur l and r times; its score is a * a / (l * r) in millionths,
    rounded down, for the cut with the lowest score (ties: the earliest). A candidate
    goes when a longer one holds its words side by side and occurs at least
    ``inside_percent`` percent as often. Returns the ``top`` best of each language: lang,
    rank, phrase, a, l, r, n (all words of the language) and score; ties go to the larger
    a, then to the smaller phrase.

    NULL languages count as 'und'. NULL, empty and blank texts have no words. Repeated rows
    count as often as they occur. Other columns are not read.
    """
    counts = stored(phrase_counts(documents, lang_col, text_col, max_words, min_count), "phrases")
    f = counts.select("lang", "phrase", "f")
    candidates = counts.where("n_words >= 2").withColumnRenamed("f", "a")

    # Both parts of a candidate occur at least as often as it does, so they are in the table.
    cuts = candidates.select("lang", "phrase", "a", "n_words", F.explode(F.expr("sequence(1, n_words - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part("1", "k").alias("left"), _part("k + 1", "n_words").alias("right"))
    cuts = cuts.join(f.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(f.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    exact = {c: f"cast({c} AS decimal(19, 0))" for c in "alr"}
    cuts = cuts.withColumn("score", F.expr(f"(1000000 * ({exact['a']} * {exact['a']})) DIV ({exact['l']} * {exact['r']})"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    held = (
        candidates.where("n_words > 2")
        .select("lang", "phrase", "a", "n_words", F.explode(F.expr("sequence(2, n_words - 1)")).alias("size"))
        .select("lang", "phrase", "a", "size", F.explode(F.expr("sequence(1, n_words - size + 1)")).alias("at"))
        .groupBy("lang", _part("at", "at + size - 1").alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    left = scored.join(held, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {int(inside_percent)} * a")
    left = left.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.spark_partition_id().alias("part"))

    # Ranked within partitions first, so that no task gets all phrases of a language.
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    left = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    left = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    total = counts.where("n_words = 0").select("lang", F.col("f").alias("n"))
    return left.join(total, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
