"""Near-duplicate vectors: an exact join of all vectors with equal labels, in large blocks.

A block holds as many vectors as fit a few megabytes, so most labels are one block and
their vectors travel once. Larger labels are dealt into blocks, and each pair of blocks is
one comparison. A product in single precision finds the vectors that may have links; only
those are compared in double precision.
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

# Numbers in the vectors of one block, and pairs compared at a time.
BLOCK_VALUES = 2**20
PAIRS = 2**22
# More than the error of a cosine in single precision.
SLACK = 1e-4


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors as rows, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spanning(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the matrix ``linked`` connects: each node to the smallest of its part."""
    ids, at = np.unique(np.concatenate([rows, columns]), return_inverse=True)
    of_row, of_column = at[: len(rows)], at[len(rows) :]
    label = np.arange(len(ids))
    a, b = np.nonzero(linked)
    a, b = of_row[a], of_column[b]
    while True:
        low = label.copy()
        np.minimum.at(low, a, label[b])
        np.minimum.at(low, b, label[a])
        low = low[low]
        if (low == label).all():
            break
        label = low
    moved = label != np.arange(len(ids))
    return ids[moved], ids[label[moved]]


def vector_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", min_cosine: float = 0.98
) -> DataFrame:
    """Groups of vectors with equal labels whose cosine reaches ``min_cosine``.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable, its own included) and ``kept``
    (whether it is that vector). A vector that is NULL, empty, zero or has a NULL or
    non-finite component, or whose label or id is NULL, links with nothing; so do
    vectors of different lengths. Equal vectors are compared once and counted each.
    """
    # Single-precision vectors travel as they are, in half the space.
    kind = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    cast = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast(kind).alias("v"))
    usable = (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & F.coalesce(F.exists("v", lambda x: x != 0), F.lit(False))
        & F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    )
    rows = cast.withColumn("key", F.when(usable, F.xxhash64("label", F.size("v"))))
    same = ["key", "label", "v"]
    distinct = stored(
        rows.where("key IS NOT NULL").groupBy(*same).agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors"
    )
    sizes = distinct.groupBy("key").agg(F.sum(F.size("v")).alias("values"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["key", "lo", "hi"]):
            unit, node = _matrix(table["v"]), table["node"].to_numpy()
            copies, own = table["copies"].to_numpy(), table["own"].to_numpy()
            lo, hi = table["lo"][0].as_py(), table["hi"][0].as_py()
            left, right = np.flatnonzero(own == lo), np.flatnonzero(own == hi)
            if not len(left) or not len(right):
                continue
            single = unit.astype(np.float32)
            others = single[right].T
            found = np.zeros(len(node), np.int64)
            step = max(1, PAIRS // len(right))
            for start in range(0, len(left), step):
                part = left[start : start + step]
                near = single[part] @ others >= min_cosine - SLACK
                if lo == hi:
                    near[np.arange(len(part)), start + np.arange(len(part))] = False
                rows, columns = part[near.any(axis=1)], right[near.any(axis=0)]
                if not len(rows):
                    continue
                linked = unit[rows] @ unit[columns].T >= min_cosine
                linked &= node[rows][:, None] != node[columns][None, :]
                found[rows] += linked @ copies[columns]
                if lo != hi:
                    found[columns] += copies[rows] @ linked
                a, b = _spanning(linked, node[rows], node[columns])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(np.zeros(len(a), np.int64)), pa.array(b)], ["a", "n", "b"])
            counted = found > 0
            yield pa.RecordBatch.from_arrays([pa.array(node[counted]), pa.array(found[counted]), pa.array(node[counted])], ["a", "n", "b"])

    dealt = deal_into_block_pairs(distinct.join(sizes, "key"), ["key"], "values", "node", BLOCK_VALUES)
    columns = ["key", "lo", "hi", "own", "node", "copies", "v"]
    found = stored(dealt.select(*columns).mapInArrow(compare, "a bigint, n bigint, b bigint"), "found")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("links"))
    parts = connected_components(found.select("a", "b"))
    groups = distinct.join(counts, "node", "left").join(parts, "node", "left")
    described = groups.select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    return (
        rows.join(described, same, "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )
