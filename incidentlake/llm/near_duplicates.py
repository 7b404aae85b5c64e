"""Near-duplicate documents by SetSketch registers over word shingles.

A document's set holds its distinct runs of ``shingle_words`` words. Two
documents are linked when the Jaccard similarity of their sets reaches
``similarity``. Documents with equal sets are grouped first and take part once.
Each set is summarised by 160 registers: the smallest of exponentially
distributed hash values, kept on an exponential scale in one byte. Registers
merge by taking the larger and agree more often the more similar two sets are.
Documents that agree on all registers of some band are compared: the joint likelihood
of their registers says whether the similarity can reach the threshold. Only documents with
such a partner are read again, and the whole shingle sets decide. A pair at a similarity of
0.8 meets in some band with a chance of 99.98%. Documents that are already connected are not compared again, so
a group gives links that span it, not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.llm.components import connected_components
from incidentlake.llm.groups import deal_into_block_pairs, runs
from incidentlake.llm.storage import stored
from incidentlake.llm.words import chunks, mix, sequence_hashes, word_hashes

REGISTERS = 160
BAND_REGISTERS = 6
SCALE = 1.12  # ratio of neighbouring register steps
BLOCK = 2048
MOST_SENT_IDS = 1 << 21  # 16 MB of ids sent to the executors; with more, all texts are shuffled once
_HIGHEST = 255
_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)

SKETCH_TYPE = "struct<n_shingles: bigint, set_low: bigint, set_high: bigint, registers: binary>"


def sketch(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Size, 128-bit digest and registers of each text's shingle set (NULL registers: empty set)."""
    sizes, low, high, registers = [], [], [], []
    for start, stop in chunks(texts):
        found, offsets = sequence_hashes(*word_hashes(texts.slice(start, stop - start)), shingle_words)
        filled = np.flatnonzero(np.diff(offsets))
        rows = np.zeros((stop - start, REGISTERS), np.uint8)
        if len(filled):
            lowest = np.empty((len(filled), REGISTERS), np.uint64)
            for i, factor in enumerate(_FACTORS):
                lowest[:, i] = np.minimum.reduceat(found * factor, offsets[filled])
            uniform = (lowest.astype(np.float64) + 1) / 2.0**64
            steps = np.floor(-np.log(-np.log1p(-np.minimum(uniform, 1 - 2**-53))) / np.log(SCALE)) + 32
            rows[filled] = np.clip(steps, 0, _HIGHEST)
        for i in range(stop - start):
            distinct = np.unique(found[offsets[i] : offsets[i + 1]])
            sizes.append(len(distinct))
            low.append(distinct.sum(dtype=np.uint64).astype(np.int64))
            high.append(mix(distinct ^ np.uint64(SEED_HIGH)).sum(dtype=np.uint64).astype(np.int64))
            registers.append(rows[i].tobytes() if len(distinct) else None)
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(registers, pa.binary())],
        ["n_shingles", "set_low", "set_high", "registers"],
    )


SEED_HIGH = 0x5851F42D4C957F2D


def _share_above(x: np.ndarray) -> np.ndarray:
    """Chance that a register of one set exceeds the other's, given that set's own share of the union."""
    return -np.log1p(-x * (SCALE - 1) / SCALE) / np.log(SCALE)


def plausible(above, below, sizes_a, sizes_b, threshold: float) -> np.ndarray:
    """Whether the joint likelihood of two sets' registers allows a Jaccard similarity of ``threshold``.

    ``above`` and ``below`` count registers where the first set's is larger or
    smaller. The most likely similarity must reach the threshold, or the
    threshold's log-likelihood lie within 12 of the best (about five standard errors).
    """
    part_a = sizes_a / (sizes_a + sizes_b)
    part_b = 1 - part_a
    most = np.minimum(part_a / part_b, part_b / part_a)
    similarity = np.concatenate([np.minimum(threshold, most)[None], most * np.linspace(0, 1, 21)[:, None]])
    larger = np.clip(_share_above(np.maximum(part_a - part_b * similarity, 0)), 1e-9, 1)
    smaller = np.clip(_share_above(np.maximum(part_b - part_a * similarity, 0)), 1e-9, 1)
    equal = np.maximum(1 - larger - smaller, 1e-9)
    values = above * np.log(larger) + below * np.log(smaller) + (REGISTERS - above - below) * np.log(equal)
    best = values[1:].argmax(axis=0) + 1
    estimate = similarity[best, np.arange(len(best))]
    return (most >= threshold) & ((estimate >= threshold) | (values.max(axis=0) - values[0] <= 12))


def _fewest_equal(threshold: float) -> float:
    """Below this many equal registers the threshold lies over five standard errors away."""
    chance = 1 - 2 * float(_share_above(np.array((1 - threshold) / 2)))
    return REGISTERS * chance - 5.5 * np.sqrt(REGISTERS * chance * (1 - chance))


def _partnered(table: pa.Table, threshold: float) -> np.ndarray:
    """Rows of one pair of blocks whose registers allow a partner in it."""
    registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
    sizes, own = table["n_shingles"].to_numpy(), table["own"].to_numpy()
    across = table["lo"][0].as_py() != table["hi"][0].as_py()
    fewest, found = _fewest_equal(threshold), np.zeros(len(registers), bool)
    for i in range(len(registers)):
        if found[i]:
            continue
        near = (registers == registers[i]).sum(axis=1) >= fewest
        near[i] = False
        if across:
            near &= own != own[i]
        others = np.flatnonzero(near)
        if len(others):
            above = (registers[i] > registers[others]).sum(axis=1)
            below = (registers[i] < registers[others]).sum(axis=1)
            others = others[plausible(above, below, sizes[i], sizes[others], threshold)]
            found[others] = True
            found[i] = len(others) > 0
    return np.flatnonzero(found)


def _links(table: pa.Table, shingle_words: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all linked members of one pair of blocks, as row numbers."""
    registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
    n, own = len(registers), table["own"].to_numpy()
    across = table["lo"][0].as_py() != table["hi"][0].as_py()
    found, offsets = sequence_hashes(*word_hashes(table["text"].combine_chunks()), shingle_words)
    sets = [np.unique(found[offsets[i] : offsets[i + 1]]) for i in range(n)]
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sets = np.split(numbers, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(numbers) + 1, np.int64)
    fewest = _fewest_equal(threshold)
    part, left, right = np.arange(n), [], []
    for i in range(n - 1):
        # Members that are already connected need no further link.
        apart = part[i + 1 :] != part[i]
        others = np.flatnonzero(apart & (own[i + 1 :] != own[i]) if across else apart) + i + 1
        others = others[(registers[others] == registers[i]).sum(axis=1) >= fewest]
        if len(others):
            above = (registers[i] > registers[others]).sum(axis=1)
            below = (registers[i] < registers[others]).sum(axis=1)
            others = others[plausible(above, below, sizes[i], sizes[others], threshold)]
        if len(others):
            marked[sets[i]] = 1
            starts = np.cumsum(sizes[others]) - sizes[others]
            both = np.add.reduceat(marked[np.concatenate([sets[j] for j in others])], starts)
            marked[sets[i]] = 0
            others = others[100 * both >= round(100 * threshold) * (sizes[i] + sizes[others] - both)]
            left += [i] * len(others)
            right += others.tolist()
            part[np.isin(part, part[others])] = part[i]
    return np.array(left, int), np.array(right, int)


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Duplicate group of each document.

    Returns one row per input row: ``id_col``, ``n_shingles`` (size of its
    shingle set), ``component_id`` (the smallest id that it reaches over
    links, its own included) and ``kept`` (whether it is that document). Texts
    with fewer words than a shingle count as one shingle. NULL and blank texts
    have an empty set and no link. Rows that share an id count as one
    document. A row with a NULL id joins the group of equal texts and is kept
    if no row of the group has an id.
    """
    sketches = F.arrow_udf(lambda texts: sketch(texts, shingle_words), SKETCH_TYPE)
    docs = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    rows = stored(docs.select("id", sketches("text").alias("s")).select("id", "s.*"), "sketches")

    same_set = ["set_low", "set_high"]
    sets = (
        rows.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy(*same_set)
        .agg(F.min("id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    )
    sets = stored(sets, "sets")
    nodes = sets.select("node", "n_shingles", "registers")

    bands = nodes.select(
        "node",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(REGISTERS // BAND_REGISTERS - 1)),
                lambda i: F.xxhash64(i, F.substring("registers", i * BAND_REGISTERS + 1, F.lit(BAND_REGISTERS))),
            )
        ).alias("key"),
    )
    # Bands in which the same documents meet are compared once.
    buckets = (
        bands.groupBy("key")
        .agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(node))").alias("who"))
        .where("n > 1")
        .groupBy("n", "who")
        .agg(F.min("key").alias("key"))
        .select("key", "n")
    )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["key", "lo", "hi"]):
            rows = _partnered(table, similarity)
            yield pa.RecordBatch.from_arrays([pa.array(table[c].to_numpy()[rows]) for c in ("key", "node")], ["key", "node"])

    met = deal_into_block_pairs(bands.join(buckets, "key").join(nodes, "node"), ["key"], "n", "node", BLOCK)
    met = stored(met.select("key", "lo", "hi", "own", "node", "n_shingles", "registers").mapInArrow(meet, "key bigint, node bigint").distinct(), "partners")
    # The same documents may be left of several buckets.
    buckets = (
        met.groupBy("key")
        .agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(node))").alias("who"))
        .groupBy("n", "who")
        .agg(F.min("key").alias("key"))
        .select("key", "n")
    )
    members = stored(met.join(buckets, "key"), "buckets")
    wanted = members.select(F.col("node").alias("id")).distinct()
    if wanted.count() <= MOST_SENT_IDS:
        wanted = F.broadcast(wanted)  # other texts are dropped before the shuffle
    texts = (
        docs.join(wanted, "id")
        .groupBy(F.col("id").alias("node"))
        .agg(F.min("text").alias("text"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["key", "lo", "hi"]):
            left, right = _links(table, shingle_words, similarity)
            node = table["node"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(node[left]), pa.array(node[right])], ["a", "b"])

    dealt = deal_into_block_pairs(members.join(nodes.join(texts, "node"), "node"), ["key"], "n", "node", BLOCK)
    links = dealt.select("key", "lo", "hi", "own", "node", "registers", "text").mapInArrow(compare, "a bigint, b bigint")
    parts = connected_components(links)

    groups = sets.join(parts, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component_id"))
    return (
        rows.join(groups, same_set, "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
