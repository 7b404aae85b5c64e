"""Mixes document sources to target weights by weighted fair queueing.

The documents of each source stand in a shuffled queue, which repeats up to
``most_copies`` times. A copy's virtual finish time is the number of words that
its source has sent up to it, divided by the source's weight. The mix is the front
of all copies in order of finish time, up to the time at which the total budget is
spent: all sources advance at the pace of their weights, and a source whose queue
has ended leaves its share to the others. That time follows from the sizes of the
sources, so the front is a range of finish times and needs no sorted copy of the data.

Running totals are built in two steps, over slices and inside each slice, so no
source has to fit one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.llm.storage import stored

SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def _running_total(df: DataFrame, group: list[str], order: list[str], size: str, name: str) -> DataFrame:
    """Adds the sum of ``size`` up to and with each row, in order of ``slice`` and ``order`` within ``group``."""
    slices = df.groupBy(*group, "slice").agg(F.sum(size).alias("in_slice"))
    earlier = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(*group, "slice", F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy(*group, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.join(starts, [*group, "slice"])
        .withColumn(name, F.col("before") + F.sum(size).over(inside))
        .drop("before")
    )


def source_targets(sizes: DataFrame, most_copies: int) -> DataFrame:
    """Words to take from each source: the common budget by weight, none above ``most_copies`` times its size.

    ``sizes`` has ``place`` (one per source), ``weight`` and ``source_size``; adds ``target`` and
    ``level``, the virtual time at which the budget is spent.
    """
    full = F.col("most") / F.col("weight")
    by_end = Window.orderBy("full", "place")
    up_to = by_end.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (
        sizes.withColumn("most", F.col("source_size") * most_copies)
        .withColumn("full", full)
        .withColumn("budget", F.sum("source_size").over(everything))
        .withColumn("ended", F.coalesce(F.sum("most").over(up_to), F.lit(0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(up_to), F.lit(0)))
        .withColumn("reached", (F.col("budget") - F.col("ended")) / F.col("open"))
        # The first source, by the time its queue ends, that the common level does not exhaust.
        .withColumn("level", F.max(F.when(F.col("reached") <= F.col("full"), F.col("reached"))).over(everything))
    )
    return level.withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.col("level"))).drop(
        "most", "full", "budget", "ended", "open", "reached"
    )


def _place(seed: int, columns: list[Column]) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def _columns(df: DataFrame, without: tuple[str, ...] = ()) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in without]


def _with_plan(
    documents: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[int, ...], most_copies: int, seed: int
) -> tuple[DataFrame, Column]:
    """The documents beside a struct of their size, copies and source's figures, and that struct's column.

    The struct has a name that no column of ``documents`` has. The figures of the sources
    are read from a written table, so Spark knows its size and sends it to the
    documents while it is small; the texts stay where they are.
    """
    spot = _place(seed, [F.col(id_col), F.col(text_col)])
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint")
    queue = stored(
        documents.select(F.col(source_col).alias("source"), spot.alias("spot"), size.alias("size"))
        .groupBy("source", "spot")
        .agg(F.sum("size").alias("size")),
        "queue",
    )
    in_order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = reduce(
        lambda rest, i: F.when((F.col("place") - 1) % len(weights) == i, F.lit(weights[i])).otherwise(rest),
        range(len(weights)),
        F.lit(weights[0]),
    )
    sizes = queue.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("place", in_order).withColumn("weight", turn)
    sources = stored(source_targets(sizes, most_copies), "sources")
    numbered = queue.join(sources, queue["source"].eqNullSafe(sources["source"])).select("place", "weight", "source_size", "level", "spot", "size")
    queued = _running_total(numbered.withColumn("slice", F.pmod("spot", F.lit(SLICES))), ["place"], ["spot"], "size", "sent").drop("slice")
    copies = queued.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most_copies - 1)))).withColumn(
        "finish", (F.col("round") * F.col("source_size") + F.col("sent") - F.col("size") / 2) / F.col("weight")
    )
    # A copy belongs to the front when more than half of it is sent in time.
    front = copies.where(F.col("finish") <= F.col("level"))
    # A source's part of the front ends in one round, at one spot of its queue.
    ends = front.groupBy("place").agg(F.max(F.struct("round", F.pmod("spot", F.lit(SLICES)).alias("slice"), "spot")).alias("end"))
    name = "mix_plan"
    while name in [c.lower() for c in documents.columns]:
        name += "_"
    figures = F.struct(F.col("source"), "source_size", "target", "end")
    plan = stored(sources.join(ends, "place", "left").select(figures.alias(name)), "plan")

    here = F.struct(F.pmod(spot, F.lit(SLICES)).alias("slice"), spot.alias("spot"))
    mine = F.col(name)
    end = mine["end"]
    there = F.struct(end["slice"].alias("slice"), end["spot"].alias("spot"))
    copies = F.coalesce(end["round"] + F.when(here <= there, 1).otherwise(0), F.lit(0)).cast("bigint")
    joined = documents.join(plan, F.col(source_col).eqNullSafe(mine["source"]), "left")
    found = F.struct(size.alias("size"), mine["source_size"].alias("source_size"), mine["target"].alias("target"), copies.alias("copies"))
    return joined.select(*_columns(documents), found.alias(name)), mine


def mix_plan(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3, seed: int = 1,
) -> DataFrame:
    """Adds to each document how often the mix takes it.

    Sources weigh ``weights`` in turn, ordered by code point with NULL last, and
    share as many words as all documents have. New columns, which replace others
    of these names: ``size`` (words), ``source_size``, ``target`` (words to take from its
    source), ``copies`` and ``taken`` (``copies * size``). NULL and blank texts have
    size 0. Whole documents are taken, so a source misses its target by
    at most about half its boundary document. The same input gives the same mix; rows
    equal in id and text share one place in the queue.
    """
    planned, mine = _with_plan(documents, id_col, text_col, source_col, weights, most_copies, seed)
    added = ("size", "source_size", "target", "copies")
    return planned.select(
        *_columns(documents, without=(*added, "taken")), *[mine[c].alias(c) for c in added], (mine["copies"] * mine["size"]).alias("taken")
    )


def mixed(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3, seed: int = 1,
) -> DataFrame:
    """The mix itself: each document as often as ``mix_plan`` takes it, in the input's columns, all unchanged."""
    planned, mine = _with_plan(documents, id_col, text_col, source_col, weights, most_copies, seed)
    # Expands the plan's column itself, whose name is free.
    repeated = planned.withColumn(planned.columns[-1], F.explode(F.array_repeat(F.lit(1), mine["copies"].cast("int"))))
    return repeated.select(_columns(documents))
