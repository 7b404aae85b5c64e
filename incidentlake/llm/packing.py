"""Packs tokenised documents into training sequences of a fixed length.

Documents are tokenised once; a Python worker encodes each distinct word once while it remembers it.
Pieces of full length are sequences of their own. The others are dealt at random
into shards, and each shard is packed by best fit and then improved by local
search: documents move or change places, up to two for two, between any two underfull
sequences, so that fuller ones fill up and the emptiest run empty.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.llm.storage import stored

SHARD_PIECES = 20_000
_CACHED_CHARACTERS = 6_000_000
_SLICE_BYTES = 4_000_000
# The tokenizer takes some hundred bytes for each token of a call.
_PARTS_AT_ONCE = 20_000
# A space with white space before it, and white space or the end of the text after it.
_SPACE_IN_RUN = re.compile(r"\s (?:\s|\Z)")


class _WordTokens:
    """Token ids of whole texts, from the ids of their space-separated parts.

    The tokenizer joins a space to what precedes it only inside a run of white
    space, so the parts can be encoded apart. Texts with such a run are encoded whole.
    Parts stay in columns, so that a word met before costs a look-up and no Python object.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # The names of special tokens inside a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        # Byte-level tokens write a space as "Ġ".
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        # The parts met so far, how many tokens each has, and these tokens one after another.
        self.known = pa.array([], pa.large_string())
        self.counts = np.empty(0, np.int64)
        self.tokens = np.empty(0, "<u4")
        self.held = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_apart(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each part, and the tokens of all."""
        encoded = self._encode(parts)
        return np.array([len(e) // 4 for e in encoded], np.int64), np.frombuffer(b"".join(encoded), "<u4")

    def _encode_spaced(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts that begin with their only space: encoded as one text, cut at the tokens that begin with a space."""
        joined = "".join(parts)
        if not _SPACE_IN_RUN.search(joined):
            tokens = np.frombuffer(self._encode([joined])[0], "<u4")
            starts = np.flatnonzero(self.opens[tokens])
            if len(starts) == len(parts):
                return np.diff(starts, append=len(tokens)), tokens
        return self._encode_apart(parts)

    def _places(self, parts: pa.Array) -> np.ndarray:
        """Place of each of these distinct parts among the known ones, which they join if they are new."""
        places = pc.index_in(parts, value_set=self.known).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = np.flatnonzero(places < 0)
        characters = pc.sum(pc.utf8_length(parts.take(pa.array(new)))).as_py() or 0
        if self.held and self.held + characters > _CACHED_CHARACTERS:
            self._forget()
            return self._places(parts)
        spaced = pc.and_(pc.starts_with(parts, " "), pc.equal(pc.count_substring(parts, " "), 1)).to_numpy(zero_copy_only=False)[new]
        for wanted, encode in ((new[spaced], self._encode_spaced), (new[~spaced], self._encode_apart)):
            for at in range(0, len(wanted), _PARTS_AT_ONCE):
                chosen = wanted[at : at + _PARTS_AT_ONCE]
                words = parts.take(pa.array(chosen))
                counts, tokens = encode(words.to_pylist())
                places[chosen] = len(self.known) + np.arange(len(chosen))
                self.known = pa.concat_arrays([self.known, words])
                self.counts = np.concatenate([self.counts, counts])
                self.tokens = np.concatenate([self.tokens, tokens])
        self.held += characters
        return places

    def ids(self, texts: list[str]) -> list[bytes]:
        # A NUL before each space marks the cuts; a text that has one of its own is not cut.
        column = pa.array(texts, pa.large_string())
        cut = pc.split_pattern(pc.replace_substring(column, " ", "\0 "), "\0")
        whole = ["\0" in t or _SPACE_IN_RUN.search(t) is not None for t in texts]
        if any(whole):
            cut = pc.if_else(pa.array(whole), pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), column), cut)
        parts = cut.flatten().dictionary_encode()
        part = self._places(parts.dictionary)[parts.indices.to_numpy()]
        lengths = self.counts[part]
        ends = np.cumsum(lengths)
        # Each token's place among the known tokens: its part's start there, and its place in the part.
        shift = (np.cumsum(self.counts) - self.counts)[part] - (ends - lengths)
        ids = self.tokens[np.repeat(shift, lengths) + np.arange(lengths.sum())]
        edges = np.append(0, ends)[np.append(0, np.cumsum(pc.list_value_length(cut).to_numpy()))].tolist()
        return [ids[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> _WordTokens:
    """The tokenizer and the words it has met, kept for the next tasks of the same Python worker."""
    return _WordTokens(path)


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, about ``_SLICE_BYTES`` or one longer text at a time. NULLs are empty."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // _SLICE_BYTES, prepend=-1)).tolist()
    for a, b in zip(starts, [*starts[1:], len(texts)], strict=False):
        yield [t or "" for t in texts.slice(a, b - a).to_pylist()]


def token_pieces(documents: DataFrame, tokenizer_path: str, length: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of each document: ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its text's ids and ``end_id``. One longer than ``length`` is cut into
    pieces of ``length``, of which only the first may be shorter. NULL and empty texts are
    ``end_id`` alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _word_tokens(tokenizer_path)
        kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))
        for batch in batches:
            out = []
            for texts in _slices(batch):
                for ids in words.ids(texts):
                    ids += end
                    total = len(ids) // 4
                    edges = [0, *range((total - 1) % length + 1, total + 1, length)]
                    out.append([
                        {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a : 4 * b])}
                        for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
                    ])
            yield pa.array(out, kind)

    pieces = F.arrow_udf(cut, "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>")
    return documents.select(F.col(id_col), F.explode(pieces(text_col)).alias("p")).select(id_col, "p.*")


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item indexes: largest items first, each into the fullest bin that has room."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while some bin has room r
    bins: list[list[int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                open_rooms &= ~(1 << room)
        else:
            room, target = capacity, len(bins)
            bins.append([])
        bins[target].append(item)
        by_room[room - size].append(target)
        if room > size:
            open_rooms |= 1 << (room - size)
    return bins


def _sums(items: list[int], sizes: list[int]) -> dict[int, tuple[int, ...]]:
    """Every total size of none, one or two of the items, with items that make it up."""
    by_size: dict[int, list[int]] = {}
    for item in items:
        by_size.setdefault(sizes[item], []).append(item)
    found: dict[int, tuple[int, ...]] = {0: ()} | {size: (same[0],) for size, same in by_size.items()}
    kinds = list(by_size.items())
    for i, (size, same) in enumerate(kinds):
        if len(same) > 1:
            found.setdefault(2 * size, (same[0], same[1]))
        for other, others in kinds[i + 1 :]:
            found.setdefault(size + other, (same[0], others[0]))
    return found


class _Exchanges:
    """Bins that give each other up to two items for up to two smaller ones, or for none.

    Every exchange raises the sum of squared fills, so their number is finite.
    """

    def __init__(self, bins: list[list[int]], sizes: np.ndarray, capacity: int):
        self.sizes, self.capacity = sizes.tolist(), capacity
        self.bins = [list(b) for b in bins]
        self.fill = [sum(self.sizes[i] for i in b) for b in self.bins]
        self.sums: list[dict[int, tuple[int, ...]]] = [{}] * len(bins)
        self.version = [0] * len(bins)
        # For each sum, a heap of the bins that can give it, the emptiest first; and at most that bin's fill.
        self.givers: list[list[tuple[int, int, int]]] = [[] for _ in range(capacity + 1)]
        self.least = np.full(capacity + 1, 2 * capacity + 1)
        self.gains = np.arange(1, capacity + 1)
        for b in range(len(bins)):
            self.offer(b)

    def offer(self, b: int) -> None:
        """Makes the present contents of a bin known to the others; full bins never give."""
        self.version[b] += 1
        self.sums[b] = {}
        if 0 < self.fill[b] < self.capacity:
            self.sums[b] = _sums(self.bins[b], self.sizes)
            for total in self.sums[b]:
                heapq.heappush(self.givers[total], (self.fill[b], b, self.version[b]))
                if self.fill[b] < self.least[total]:
                    self.least[total] = self.fill[b]

    def emptiest_giver(self, total: int) -> int:
        """The emptiest bin that can give this sum, or -1."""
        heap = self.givers[total]
        while heap and self.version[heap[0][1]] != heap[0][2]:
            heapq.heappop(heap)
        self.least[total] = heap[0][0] if heap else 2 * self.capacity + 1
        return heap[0][1] if heap else -1

    def fill_up(self, b: int) -> int:
        """Makes the exchange that fills a bin most. Returns the other bin, or -1 if none raises the squared fills."""
        self.version[b] += 1  # it does not give to itself
        room, best = self.capacity - self.fill[b], (0, 0, -1)
        for given in self.sums[b]:
            while best[0] < room:
                rises = self.gains[best[0] : room] > self.least[given + best[0] + 1 : given + room + 1] - self.fill[b]
                if not rises.any():
                    break
                gain = room - int(rises[::-1].argmax())
                known = self.least[given + gain]
                other = self.emptiest_giver(given + gain)
                if self.least[given + gain] == known:
                    best = (gain, given, other)
        gain, given, other = best
        if other >= 0:
            out, into = self.sums[b][given], self.sums[other][given + gain]
            self.bins[b] = [i for i in self.bins[b] if i not in out] + list(into)
            self.bins[other] = [i for i in self.bins[other] if i not in into] + list(out)
            self.fill[b] += gain
            self.fill[other] -= gain
            self.offer(other)
        self.offer(b)
        return other


def empty_bins(bins: list[list[int]], sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Local search: exchanges between any two underfull bins fill the fuller ones until others run empty.

    It goes on until no exchange of up to two items for up to two raises the sum of
    squared fills, or until no fewer bins could hold the items.
    """
    fewest = -(-int(sizes.sum()) // capacity)
    used = len(bins)
    if used <= fewest:
        return bins
    search = _Exchanges(bins, sizes, capacity)
    changed = True
    while changed and used > fewest:
        changed = False
        for b in sorted(range(len(bins)), key=lambda b: -search.fill[b]):
            while 0 < search.fill[b] < capacity and used > fewest and (other := search.fill_up(b)) >= 0:
                changed = True
                used -= search.fill[other] == 0
    return [b for b in search.bins if b]


def pack(
    documents: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place of each document piece: its columns of ``token_pieces``, ``sequence_id`` and ``offset``.

    Offsets leave no gaps inside a sequence. Every input row is packed, repeated ids
    and rows included.
    """
    pieces = stored(token_pieces(documents, tokenizer_path, length, end_id, id_col, text_col), "pieces")
    short = F.col("length") < length
    shards = pieces.where(short).count() // SHARD_PIECES + 1
    dealt = pieces.withColumn(
        "shard", F.when(short, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)))
    )

    def place(shard: pa.Table) -> pa.Table:
        sizes = shard["length"].to_numpy()
        sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
        for number, items in enumerate(empty_bins(best_fit(sizes, length), sizes, length)):
            sequence[items] = number
            offset[items] = np.cumsum(sizes[items]) - sizes[items]
        sequence += shard["shard"][0].as_py() << 32
        return shard.drop_columns("shard").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    packed = dealt.where(short).groupBy("shard").applyInArrow(place, f"{kinds}, sequence_id bigint, offset bigint")
    alone = pieces.where(~short).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    return packed.union(alone)
