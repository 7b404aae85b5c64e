"""Vectorised word hashing for Arrow text columns.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return; ASCII letters count as lower
case. Words, and sequences of words, are represented by 64-bit hashes, which
are computed over whole batches of texts with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, kept for later calls."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        size = max(length, _CHUNK_BYTES)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits; distinct inputs stay distinct."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def chunks(texts: pa.Array, max_bytes: int = _CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` of text each; a longer text stands alone."""
    ends = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, stop
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of binary texts in one array, and where each text starts; NULL texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start.

    The second array has one more entry than there are texts. NULL and blank
    texts have no words.
    """
    texts = texts.cast(pa.large_binary())
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for start, stop in chunks(texts):
        raw, bounds = text_bytes(texts.slice(start, stop - start))
        found, per_text = _chunk_hashes(LOWER[raw], bounds)
        hashes.append(found)
        counts.append(per_text)
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def word_spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last.

    ``inside`` marks the bytes that belong to words; a word ends where its text
    does. ``bounds`` holds where each text starts, and the end of the last.
    """
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(inside)]
    starts_here[first] = inside[first]
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:] | starts_here[1:]
    return np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges from ``starts`` to ``ends``."""
    # A word's hash is its polynomial in _BASE: a difference of running sums, shifted back to power 0.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data) + 1)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])


def _chunk_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = word_spans(~IS_SPACE[data], bounds)
    per_text = np.searchsorted(starts, bounds[1:]) - np.searchsorted(starts, bounds[:-1])
    return span_hashes(data, starts, ends), per_text


def sequence_hashes(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` consecutive words, text by text.

    A text with fewer words, but at least one, has its whole sequence as its
    only run. The second array holds where each text's runs start.
    """
    counts = np.diff(offsets)
    total = len(words)
    runs = np.full(total, length, np.uint64)
    factors = _power_table(_BASE, length + 1)
    text_end = np.repeat(offsets[1:], counts)
    for i in range(length):
        at = np.arange(i, total)
        inside = at < text_end[: len(at)]
        runs[: len(at)][inside] += words[at[inside]] * factors[i + 1]
    position = np.arange(total) - np.repeat(offsets[:-1], counts)
    n_runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    keep = position < np.repeat(n_runs, counts)
    short = np.repeat(counts < length, counts)
    runs[short] -= (length - np.repeat(counts, counts)[short]).astype(np.uint64)
    return mix(runs[keep]), np.concatenate([[0], np.cumsum(n_runs)])
