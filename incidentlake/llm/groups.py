"""Bounded groups for pairwise comparisons inside Spark tasks.

Members of a group that may be very large are dealt into blocks of a fixed
size, and each pair of blocks is compared by one task. So a group that holds a
third of all rows spreads over many tasks, and no task holds more than two
blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_into_block_pairs(df: DataFrame, keys: list[str], size: str, member: str, block: int) -> DataFrame:
    """Repeats each member for every pair of blocks that its own block is part of.

    ``size`` names the column with the group's number of members. Adds the
    columns ``own``, ``lo`` and ``hi`` (block numbers) and brings the rows of
    each (keys, lo, hi) together, in order.
    """
    blocks = F.ceil(F.col(size) / F.lit(block)).cast("int")
    dealt = (
        df.withColumn("own", F.pmod(F.xxhash64(member), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("lo", F.least("own", "other"))
        .withColumn("hi", F.greatest("own", "other"))
        .drop("other")
    )
    by = [*keys, "lo", "hi"]
    # A stated number keeps Spark from merging partitions that are small but take long to compare.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(partitions, *by).sortWithinPartitions(*by)


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Splits sorted batches into one table for each combination of non-NULL keys."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = np.stack([table[k].to_numpy().astype(np.int64) for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        edges = [0, *cuts.tolist(), table.num_rows]
        for start, stop in zip(edges, edges[1:], strict=False):
            key = tuple(values[:, start])
            if key != last and held:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, stop - start))
            last = key
    if held:
        yield pa.concat_tables(held)
