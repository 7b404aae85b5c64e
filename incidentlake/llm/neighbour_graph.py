"""Approximate nearest neighbours by inner product, over a graph built by NN-descent.

Vectors that are equal are one node. Each node keeps links to the nodes most similar to it.
The first links come from comparing nodes that lie on the same side of some random planes.
Then each round joins the links with themselves: nodes that link to the same node are
neighbours of neighbours, so they are compared, and the better ones replace worse links.
Rounds go on until few links change.

A query walks the graph greedily. It holds a beam of the best nodes found, follows the links
of those it has not followed yet, scores what they lead to, and ends when the whole beam has
been followed. All queries take each step together, as joins.

Links compare directions after every vector got one more component that makes all of them
equally long; by that, the largest inner product is also the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlake.llm.groups import runs
from incidentlake.llm.storage import stored

LINKS = 32
CELL = 1024  # nodes compared with each other for the first links
CELLINGS = 8  # how often nodes are dealt into cells
MEETING = 64  # most nodes compared at once because they link to the same node
MOST_ROUNDS = 8
FEW = 0.1  # rounds end when a smaller share of links changes
STEP = 64  # beam nodes whose links a query follows at once

_NEAR = "node bigint, near array<struct<s: float, id: bigint>>"


def _matrix(column, kind) -> np.ndarray:
    """Rows of equally long binaries as a matrix."""
    column = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).cast(pa.binary())
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset :][: len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]].view(kind).reshape(len(column), -1)


def _packed(kind: str, width: int):
    """Vectors as binaries; NULL for those that take no part. Shorter ones are filled up with zeros."""

    def pack(vectors: pa.Array) -> pa.Array:
        out = []
        for vector in vectors:
            if not vector.is_valid or vector.values.null_count:
                out.append(None)
                continue
            x = np.zeros(width, kind)
            x[: len(vector.values)] = vector.values.to_numpy(zero_copy_only=False)
            out.append(x.tobytes() if np.isfinite(x).all() and x.any() else None)
        return pa.array(out, pa.binary())

    return F.arrow_udf(pack, "binary")


def _best(nodes: np.ndarray, others: np.ndarray, similar: np.ndarray) -> pa.RecordBatch:
    """The best links of each node among all pairs with a similarity above -inf."""
    keep = min(LINKS, similar.shape[1])
    top = np.argpartition(-similar, keep - 1, axis=1)[:, :keep]
    s = np.take_along_axis(similar, top, 1)
    real = s > -np.inf
    offsets = np.append(0, np.cumsum(real.sum(axis=1))).astype(np.int32)
    links = pa.StructArray.from_arrays([pa.array(s[real].astype(np.float32)), pa.array(others[top][real])], ["s", "id"])
    batch = pa.RecordBatch.from_arrays([pa.array(nodes), pa.ListArray.from_arrays(offsets, links)], ["node", "near"])
    return batch.filter(pa.array(np.diff(offsets) > 0))


def _compare(batches: Iterator[pa.RecordBatch], keys: list[str], most: int) -> Iterator[pa.RecordBatch]:
    """Compares the nodes of each group, at most ``most`` at once; only links better than ``worst`` count."""
    for table in runs(batches, keys):
        for start in range(0, table.num_rows, most):
            part = table.slice(start, most)
            if part.num_rows > 1:
                nodes, x = part["node"].to_numpy(), _matrix(part["direction"], np.float16).astype(np.float32)
                similar = np.round(x @ x.T, 4)  # a pair scores the same wherever it meets
                similar[similar <= part["worst"].to_numpy()[:, None]] = -np.inf
                similar[nodes[:, None] == nodes] = -np.inf
                yield _best(nodes, nodes, similar)


def _dealt(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """Brings the rows of each group together; groups larger than ``most`` are split at random."""
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / F.lit(most)).alias("parts")).where("parts > 1")
    split = rows.join(sizes, keys, "left").withColumn("part", F.expr(f"coalesce(pmod(xxhash64(node, {keys[0]}), parts), 0)")).drop("parts")
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return split.repartition(partitions, *keys, "part").sortWithinPartitions(*keys, "part")


def _merged(links: DataFrame) -> DataFrame:
    """The best links of each node; every row brings a few, and the same link may come again."""
    found = links.groupBy("node").agg(F.sort_array(F.flatten(F.collect_list("near")), asc=False).alias("all"))
    new = F.expr("filter(all, (link, i) -> i = 0 OR link.id <> all[i - 1].id)")
    return found.select("node", F.slice(new, 1, LINKS).alias("near"))


def build_graph(nodes: DataFrame, width: int, kind: str) -> DataFrame:
    """Links of each node, as (node, near); ``nodes`` has distinct vectors ``v`` and their ``node`` ids."""
    count = nodes.count()

    def norms(vectors: pa.Array) -> pa.Array:
        return pa.array((_matrix(vectors, kind).astype(np.float64) ** 2).sum(axis=1))

    longest = nodes.agg(F.max(F.arrow_udf(norms, "double")("v"))).first()[0] or 1.0

    def direct(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors, kind).astype(np.float64)
        rest = np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0))
        return pa.array([row.tobytes() for row in (np.column_stack([x, rest]) / np.sqrt(longest)).astype(np.float16)], pa.binary())

    bits = max(0, int(np.ceil(np.log2(max(count, 1) / CELL))))
    planes = np.random.default_rng(7).standard_normal((CELLINGS, width + 1, bits))

    def cells(directions: pa.Array) -> pa.Array:
        x = _matrix(directions, np.float16).astype(np.float32)
        codes = np.stack([(x @ p > 0) @ (1 << np.arange(bits, dtype=np.int64)) * CELLINGS + i for i, p in enumerate(planes)], axis=1)
        return pa.array(list(codes.astype(np.int64)), pa.list_(pa.int64()))

    directions = stored(nodes.select("node", F.arrow_udf(direct, "binary")("v").alias("direction")), "directions")
    placed = directions.select("node", "direction", F.lit(-np.inf).cast("float").alias("worst"), F.explode(F.arrow_udf(cells, "array<bigint>")("direction")).alias("cell"))
    first = _dealt(placed, ["cell"], CELL).mapInArrow(lambda b: _compare(b, ["cell", "part"], CELL), _NEAR)
    graph = stored(_merged(first), "links")

    for _ in range(MOST_ROUNDS if bits else 0):
        worst = F.when(F.size("near") == LINKS, F.element_at("near", -1)["s"]).otherwise(F.lit(-np.inf)).cast("float")
        meeting = graph.join(directions, "node").select(
            "node", "direction", worst.alias("worst"), F.explode(F.concat(F.array("node"), F.col("near.id"))).alias("at")
        )
        better = _dealt(meeting, ["at"], MEETING).mapInArrow(lambda b: _compare(b, ["at", "part"], MEETING), _NEAR)
        new = stored(_merged(graph.union(better)), "links")
        changed = (
            new.join(graph.select("node", F.col("near").alias("old")), "node", "left")
            .agg(F.sum(F.size(F.array_except("near.id", F.coalesce("old.id", F.array().cast("array<bigint>"))))) / F.sum(F.size("near")))
            .first()[0]
        )
        graph = new
        if changed < FEW:
            break
    return graph


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, kind: str, beam: int) -> DataFrame:
    """The best nodes found for each query, as (query, beam), best first.

    ``queries`` has a vector ``q`` for each ``query``, the id of the node to start from.
    """

    def product(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(np.einsum("ij,ij->i", _matrix(a, kind).astype(np.float64), _matrix(b, kind).astype(np.float64)))

    inner = F.arrow_udf(product, "double")
    partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = graph.select("node", F.col("near.id").alias("ids"))
    nothing = "cast(array() AS array<{}>)".format
    beams = nodes.sparkSession.createDataFrame([], "query bigint, beam array<struct<s: double, id: bigint>>, followed array<bigint>")
    found = queries.select("query", F.col("query").alias("node"))
    while True:
        # What the beam holds, or would not take, is dropped.
        held = beams.select("query", F.col("beam.id").alias("held"), F.when(F.size("beam") == beam, F.element_at("beam", -1)["s"]).alias("bar"))
        new = found.join(held, "query", "left").where("held IS NULL OR NOT array_contains(held, node)").select("query", "node", "bar")
        # A stated number keeps Spark from merging partitions that are small but take long to score.
        scored = (
            new.repartition(partitions, "node")
            .join(nodes.select("node", "v"), "node")
            .join(queries, "query")
            .select("query", "bar", F.struct(inner("v", "q").alias("s"), F.col("node").alias("id")).alias("hit"))
            .where("bar IS NULL OR hit.s > bar")
        )
        hits = scored.groupBy("query").agg(F.collect_list("hit").alias("hits"))
        best = F.sort_array(F.concat(*(F.coalesce(c, F.array().cast(beams.schema["beam"].dataType)) for c in ("beam", "hits"))), asc=False)
        beams = stored(
            queries.select("query")
            .join(beams, "query", "left")
            .join(hits, "query", "left")
            .select("query", F.slice(best, 1, beam).alias("beam"), F.coalesce("followed", F.array().cast("array<bigint>")).alias("done"))
            .withColumn("next", F.slice(F.array_except("beam.id", "done"), 1, STEP))
            .select("query", "beam", "next", F.concat("done", "next").alias("followed")),
            "beams",
        )
        asked = beams.select("query", F.explode("next").alias("node"))
        if asked.isEmpty():
            return beams.select("query", "beam")
        found = asked.join(links, "node").select("query", F.explode("ids").alias("node")).repartition(partitions, "query").distinct()


def nearest_neighbours(
    vectors: DataFrame, is_query: str, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20, beam: int = 256
) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query row.

    ``is_query`` is an SQL condition on the id, which it calls ``id``. Returns query_id,
    rank (from 1), ``id_col`` and score, the inner product in double precision; ties go to
    the smaller id, and a row is no neighbour of itself. The search is approximate: a wider
    ``beam`` finds more of the true neighbours and costs more. Equal vectors are found together.

    Vectors that are NULL, empty or zero, or hold a NULL, NaN or infinite component take
    no part, nor do rows with a NULL id. Shorter vectors count as filled up with zeros. Of rows
    that share an id one takes part. Other columns are not read.
    """
    element = vectors.schema[vector_col].dataType.elementType
    kind = "<f4" if isinstance(element, T.FloatType) else "<f8"
    width = vectors.agg(F.max(F.size(vector_col))).first()[0] or 0
    width = max(int(width), 1)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), _packed(kind, width)(F.col(vector_col)).alias("v"))
    rows = rows.where("id IS NOT NULL AND v IS NOT NULL").groupBy("id").agg(F.min("v").alias("v"))
    # Of equal vectors, the k + 1 smallest ids are enough for every answer.
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    equal = rows.withColumn("place", place).where(F.col("place") <= k + 1)
    nodes = stored(equal.groupBy("v").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("members")), "nodes")

    asked = stored(rows.where(is_query).join(nodes.select("v", F.col("node").alias("query")), "v"), "queries")
    starts = stored(asked.groupBy("query").agg(F.first("v").alias("q")), "starts")
    graph = build_graph(nodes, width, kind)
    beams = search(graph, nodes, starts, kind, beam)

    hits = beams.select("query", F.explode(F.slice("beam", 1, k + 1)).alias("hit")).select("query", "hit.s", F.col("hit.id").alias("node"))
    hits = hits.join(nodes.select("node", "members"), "node")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("s").desc(), F.col("found")))
    return (
        asked.select("query", F.col("id").alias("query_id"))
        .join(hits, "query")
        .select("query_id", "s", F.explode("members").alias("found"))
        .where("found <> query_id")
        .withColumn("rank", best)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("found").alias(id_col), F.col("s").alias("score"))
    )
