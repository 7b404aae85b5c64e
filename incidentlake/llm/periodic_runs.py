"""Passages of documents that repeat with a short period, found by recompression.

A run is a stretch of consecutive words with smallest period q (words q apart are
identical) that no neighbouring word extends. The texts of a batch are compressed
together into a run-length grammar: maximal blocks of one symbol become one symbol,
then neighbouring pairs do, by a split of all symbols into left and right ones, in
turn until one symbol is left of each text. Equal passages are compressed alike but for
a few symbols at their ends, so the grammar tells in one walk up and down its levels
how far two positions agree.

A run of at least four periods covers a point of the grid 0, 3p, 6p, ... for its period
p, together with the word p further on. These two are extended to both sides, which
gives the run exactly. There are about n log n such points for n words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.llm.words import IS_SPACE, chunks, mix, span_hashes, text_bytes, word_spans

MIN_PERIODS = 4  # the grid is laid out for runs of four periods or more
POINTS_AT_ONCE = 1 << 21

FOUND_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


@dataclass
class Level:
    """One level of the grammar, and how its symbols join into those of the next level."""

    symbols: np.ndarray
    parent: np.ndarray | None = None  # next level's symbol that holds each of this level's
    first: np.ndarray | None = None  # where each of the next level's symbols starts here; one entry more
    blocks: bool = False

    def mirrored(self) -> Level:
        if self.parent is None:
            return Level(self.symbols[::-1])
        parent = (len(self.first) - 2 - self.parent)[::-1]
        return Level(self.symbols[::-1], parent, (len(self.symbols) - self.first)[::-1], self.blocks)


def compress(symbols: np.ndarray, fixed: np.ndarray) -> list[Level]:
    """Grammar levels of a sequence. Symbols marked ``fixed`` occur once and never join others."""
    levels, top, attempt = [Level(symbols)], int(symbols.max()) + 1, 0

    def join(heads: np.ndarray, keys: np.ndarray, blocks: bool) -> None:
        """Joins the symbols from one head to the next; ``keys`` name those with several (-1: one)."""
        nonlocal symbols, fixed, top
        first = np.append(np.flatnonzero(heads), len(symbols))
        levels[-1].parent, levels[-1].first, levels[-1].blocks = np.cumsum(heads) - 1, first, blocks
        symbols, fixed = symbols[first[:-1]].copy(), fixed[first[:-1]]
        several = keys >= 0
        names, numbers = np.unique(keys[several], return_inverse=True)
        symbols[several] = top + numbers
        top += len(names)
        levels.append(Level(symbols))

    while (~fixed[1:] & ~fixed[:-1]).any():
        heads = np.append(True, symbols[1:] != symbols[:-1])
        if not heads.all():
            first = np.flatnonzero(heads)
            lengths = np.diff(np.append(first, len(symbols)))
            join(heads, np.where(lengths > 1, symbols[first] * (len(symbols) + 1) + lengths, -1), True)
        left = mix(symbols.astype(np.uint64) + np.uint64(attempt << 40)) & np.uint64(1) == 1
        free = ~fixed[:-1] & ~fixed[1:]
        pairs = max(left[:-1] & ~left[1:] & free, ~left[:-1] & left[1:] & free, key=np.count_nonzero)
        if pairs.any():
            heads = np.append(True, ~pairs)
            first = np.flatnonzero(heads)
            second = np.minimum(first + 1, len(symbols) - 1)
            join(heads, np.where(np.append(pairs, False)[first], symbols[first] * top + symbols[second], -1), False)
        attempt += 1
    return levels


def agreement(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many symbols agree from ``i`` and from ``j`` on, for each pair of different positions."""
    a, b, height = i.copy(), j.copy(), np.zeros(len(i), np.int64)
    climbing = np.arange(len(i))
    for h, level in enumerate(levels):
        x, y = a[climbing], b[climbing]
        equal = level.symbols[x] == level.symbols[y]
        if level.parent is not None:
            # Inside a symbol of the next level, the rest of it is compared here.
            rest_x, rest_y = (level.first[level.parent[z] + 1] - z for z in (x, y))
            inner = equal & ((level.first[level.parent[x]] != x) | (level.first[level.parent[y]] != y))
            step = np.where(inner, np.minimum(rest_x, rest_y) if level.blocks else 1, 0)
            x, y = x + step, y + step
            equal &= level.symbols[x] == level.symbols[y]
        a[climbing], b[climbing], height[climbing] = x, y, h
        climbing = climbing[equal]
        if not len(climbing):
            break
        a[climbing], b[climbing] = level.parent[x[equal]], level.parent[y[equal]]
    for h in range(int(height.max(initial=0)), 0, -1):
        level, down = levels[h - 1], np.flatnonzero(height >= h)
        x, y = level.first[a[down]], level.first[b[down]]
        equal = level.symbols[x] == level.symbols[y]
        if level.blocks:
            step = np.minimum(level.first[a[down] + 1] - x, level.first[b[down] + 1] - y)
        else:
            step = 1
        a[down], b[down] = x + equal * step, y + equal * step
    return a - i


def _grid(counts: np.ndarray, starts: np.ndarray):
    """Pairs of positions p apart, at every third multiple of p, for each text and each period p."""
    periods = counts // MIN_PERIODS
    text = np.repeat(np.arange(len(counts)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = -(-(counts[text] - period) // (3 * period))
    total = np.cumsum(points)
    begin = 0
    while begin < len(text):
        before = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, before + POINTS_AT_ONCE, side="right")))
        n = points[begin:end]
        p = np.repeat(period[begin:end], n)
        number = np.arange(len(p)) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(starts[text[begin:end]], n) + 3 * number * p, p
        begin = end


def find_runs(words: np.ndarray, counts: np.ndarray, min_length: int) -> tuple[np.ndarray, ...]:
    """Text number, start, length and period of every run, in order.

    ``words`` holds the hashes of all words, text by text, ``counts`` how many each
    text has. Runs have at least ``min_length`` words and four periods.
    """
    n_texts = len(counts)
    # Every text stands between two symbols that occur nowhere else.
    starts = np.cumsum(counts) - counts + np.arange(n_texts) + 1
    fixed = np.ones(len(words) + n_texts + 1, bool)
    fixed[np.arange(len(words)) + np.repeat(np.arange(n_texts), counts) + 1] = False
    symbols = np.empty(len(fixed), np.int64)
    symbols[~fixed] = np.unique(words, return_inverse=True)[1]
    symbols[fixed] = len(words) + np.arange(n_texts + 1)

    found = [np.zeros((3, 0), np.int64)]
    levels = compress(symbols, fixed)
    mirrored = [level.mirrored() for level in levels]
    for at, period in _grid(counts, starts):
        near = symbols[at] == symbols[at + period]
        at, period = at[near], period[near]
        after = agreement(levels, at, at + period)
        before = agreement(mirrored, len(symbols) - at, len(symbols) - at - period)
        length = before + period + after
        enough = length >= np.maximum(min_length, MIN_PERIODS * period)
        found.append(np.stack([at - before, length, period])[:, enough])
    start, length, period = np.concatenate(found, axis=1)
    # A run is also found by multiples of its period.
    order = np.lexsort([period, length, start])
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    start, length, period = start[new], length[new], period[new]
    text = np.searchsorted(starts, start, side="right") - 1
    order = np.lexsort([period, start, text])
    return text[order], (start - starts[text])[order], length[order], period[order]


def collapse(texts: pa.Array, min_length: int) -> pa.Array:
    """Runs of each text, and the text without the repeats in them."""
    parts = [pa.array([], _ARROW_TYPE)]
    for first, stop in chunks(texts.cast(pa.large_binary())):
        raw, bounds = text_bytes(texts.slice(first, stop - first))
        starts, ends = word_spans(~IS_SPACE[raw], bounds)
        offsets = np.searchsorted(starts, bounds)
        counts = np.diff(offsets)
        text, start, length, period = find_runs(span_hashes(raw, starts, ends), counts, min_length)

        # Words after a run's first period are dropped.
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, offsets[text] + start + period, 1)
        np.add.at(change, offsets[text] + start + length, -1)
        kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
        of_text = np.searchsorted(offsets, kept, side="right") - 1
        # The byte after a kept word becomes the space before the next one.
        followed = np.append(of_text[1:] == of_text[:-1], False)[: len(kept)]
        change = np.zeros(len(raw) + 2, np.int8)
        change[starts[kept]] += 1
        np.subtract.at(change, ends[kept] + followed, 1)
        taken = np.cumsum(change[: len(raw)], dtype=np.int8) > 0
        data = np.where(IS_SPACE[raw], np.uint8(32), raw)[taken]
        sizes = np.append(0, np.cumsum(taken))[bounds].astype(np.int32)
        collapsed = pa.StringArray.from_buffers(stop - first, pa.py_buffer(sizes), pa.py_buffer(data))
        runs = pa.ListArray.from_arrays(
            np.searchsorted(text, np.arange(stop - first + 1)).astype(np.int32),
            pa.StructArray.from_arrays([start, length, period], ["start", "length", "period"]),
        )
        parts.append(pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"]))
    return pa.concat_arrays(parts)


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_ARROW_TYPE = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def periodic_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 6) -> DataFrame:
    """Periodic passages of each document, and its text without their repeats.

    Returns one row per input row: ``id_col``; ``runs``, an array of (start, length,
    period) in words, by start and then period; ``strongest``, the run with the greatest
    length / period (ties: smallest start, then period; NULL without runs); and
    ``collapsed``, the words that lie in no run or within the first period of every run
    that holds them, joined by single spaces. Words are separated by ASCII white space and
    compared exactly. Runs have at least ``min_length`` words and four periods.
    NULL, empty and blank texts have no runs and an empty ``collapsed``. Rows are
    treated one by one: repeated or NULL ids change nothing, and other columns are not read.
    """
    found = F.arrow_udf(lambda texts: collapse(texts, min_length), FOUND_TYPE)
    by_exponent = (
        "array_sort(runs, (x, y) -> CASE"
        " WHEN x.length * y.period <> y.length * x.period THEN IF(x.length * y.period > y.length * x.period, -1, 1)"
        " WHEN x.start <> y.start THEN IF(x.start < y.start, -1, 1)"
        " ELSE CAST(x.period - y.period AS INT) END)"
    )
    return (
        documents.select(F.col(id_col).alias(id_col), found(F.col(text_col)).alias("found"))
        .select(id_col, "found.*")
        .select(id_col, "runs", F.expr(f"get({by_exponent}, 0)").alias("strongest"), "collapsed")
    )
