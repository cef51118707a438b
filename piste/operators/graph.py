"""Graph algorithms as iterated joins and aggregations.

Each iteration brings edges and the current values of nodes together and adds up what
arrives at each node, so the work is spread over the cluster by node.  Lineage is cut
with reliable checkpoints under the session's checkpoint directory, so a lost executor
recomputes at most a few iterations.  Only a few sums per convergence check reach the
driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from piste.session import ensure_checkpoint_dir

#: Nodes that one task holds while scores move along edges.
BLOCK_NODES = 50_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its connected component.

    ``nodes(node)``, ``edges(src, dst)`` (treated as undirected).  Each round
    links every node's larger neighbours, then its smaller ones, to the
    smallest node it knows, until only stars around the smallest nodes are
    left.  The number of rounds grows with the logarithm of the size of a
    component, not with the length of its longest path.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    edges = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    edges = edges.where("u > v").distinct().checkpoint()
    before = None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("of"), F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, F.col("u") == F.col("of")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "of")
        small = large.join(least, F.col("u") == F.col("of")).where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.unionByName(least.select(F.col("of").alias("u"), F.col("m").alias("v"))).distinct().checkpoint()
    return nodes.select("node").distinct().join(edges, F.col("node") == F.col("u"), "left").select(
        "node", F.coalesce("v", "node").alias("label"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 1000) -> DataFrame:
    """Weighted PageRank: ``nodes(node)``, ``edges(src, dst, weight)``.

    Teleport is uniform; a node with no out-edges spreads its score over
    all nodes.  Scores sum to 1.  See :func:`relative_pagerank`.
    """
    graph = F.lit(0).alias("graph")
    found = relative_pagerank(nodes.select(graph, "node"), edges.select(graph, "src", "dst", "weight"), "graph", damping, tol,
                              max_iter=max_iter)
    return found.select("node", (F.col("strength") / found.count()).alias("score"))


def relative_pagerank(nodes: DataFrame, edges: DataFrame, group: str, damping: float = 0.85, tol: float = 1e-10,
                      steps: int = 8, max_iter: int = 1000) -> DataFrame:
    """Weighted PageRank of many separate graphs at once: ``group, node, strength``.

    ``nodes(group, node)``, ``edges(group, src, dst, weight)``.  ``strength`` is the
    score times the number of the graph's nodes, so 1 is its average.

    Teleport and the scores of nodes without out-edges both spread evenly, so
    they only scale the scores.  Leaving them out and scaling at the end gives the
    same result, and a step then needs no sums over whole graphs.

    Nodes lie in blocks of about ``BLOCK_NODES``.  A step sends one number for each
    block and node that it has edges to, in an order that both sides know, so names
    and numbers of nodes never travel again.  Every ``steps`` steps the remaining
    change is worked out anew in full precision, and the steps after it only follow
    that change, for which 32 bits a number are enough.  The next ones start from the
    mean of the results whose weights make the remaining change smallest (reduced rank
    extrapolation).  Iterates until no score changes by more than ``tol`` of itself.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    nodes = nodes.select(group, "node").distinct().checkpoint()
    blocks = nodes.count() // BLOCK_NODES + 1
    nodes = nodes.withColumn("block", F.pmod(F.xxhash64(group, "node"), F.lit(blocks)).cast("int"))
    nodes = nodes.withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy(group, "node")) - 1).checkpoint()
    for end in ("src", "dst"):
        edges = edges.join(nodes.select(group, F.col("node").alias(end), F.struct("block", "place").alias(f"{end}_at")), [group, end])
    links = edges.select(F.col("src_at.block").alias("src_block"), F.col("src_at.place").alias("src"), F.col("dst_at.block").alias("dst_block"),
                         F.col("dst_at.place").alias("dst"), F.col("weight").cast("double").alias("weight"))
    links = links.groupBy("src_block").applyInArrow(
        lambda rows: _links(rows, damping), "src_block int, dst_block int, src binary, part binary, slot binary, places binary").checkpoint()
    sending = links.drop("places").rdd.map(lambda r: (r.src_block, (r.dst_block, np.frombuffer(r.src, np.int32), np.frombuffer(r.part), np.frombuffer(
        r.slot, np.int32)))).partitionBy(blocks).persist(StorageLevel.MEMORY_AND_DISK)
    places = links.select("src_block", "dst_block", "places").rdd.map(
        lambda r: (r.dst_block, (r.src_block, np.frombuffer(r.places, np.int32)))).partitionBy(blocks)
    sizes = nodes.groupBy("block").count().rdd.map(lambda r: (r.block, r["count"])).partitionBy(blocks)
    receiving = sizes.cogroup(places, blocks).mapValues(lambda v: (next(iter(v[0])), dict(v[1]))).persist(StorageLevel.MEMORY_AND_DISK)

    def moved(values: RDD, kind: type) -> RDD:
        """What each node gets when all pass on their values along their edges."""
        def send(item):
            block, (links, own) = item
            for value in own:
                for to, src, part, slot in links:
                    yield to, (block, np.bincount(slot, part * value[src]).astype(kind))

        def receive(item):
            ((size, places),), sent = item
            total = np.zeros(size)
            for block, value in sorted(sent, key=lambda s: s[0]):
                total[places[block]] += value
            return total

        sent = sending.cogroup(values, blocks).flatMap(send).partitionBy(blocks)
        return receiving.cogroup(sent, blocks).mapValues(receive)

    flows = receiving.mapValues(lambda v: np.ones(v[0]))
    for _ in range(0, max_iter, steps):
        changes = [moved(flows, np.float64).join(flows, blocks).mapValues(lambda v: 1 + v[0] - v[1]).persist(StorageLevel.MEMORY_AND_DISK)]
        while len(changes) < steps:
            changes.append(moved(changes[-1], np.float32).persist(StorageLevel.MEMORY_AND_DISK))
        path = reduce(RDD.union, (r.mapValues(lambda v, k=k: (k, v)) for k, r in enumerate([flows, *changes])))
        path = path.groupByKey(blocks).mapValues(lambda found: np.stack([v for _, v in sorted(found, key=lambda f: f[0])]))
        change, products = path.values().map(_progress).fold((0.0, np.zeros((steps, steps))), lambda a, b: (max(a[0], b[0]), a[1] + b[1]))
        done = change <= tol
        shares = np.full(steps, 1.0)
        if not done:
            size, axes = np.linalg.eigh(products)
            shares = axes @ (axes.sum(0) / np.maximum(size, 1e-15 * size[-1]))
            shares = np.cumsum((shares / shares.sum())[::-1])[::-1]
        before, flows = flows, path.mapValues(lambda p, shares=shares: p[0] + shares @ p[1:]).persist(StorageLevel.MEMORY_AND_DISK)
        flows.checkpoint()
        flows.count()
        for old in (before, *changes):
            old.unpersist()
        if done:
            break
    else:
        raise RuntimeError(f"scores still change by {change} of themselves after {max_iter} steps")

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, values in zip(*(c.to_pylist() for c in batch.columns)):
                flow = np.frombuffer(values)
                yield pa.record_batch({"block": np.full(len(flow), block, np.int32), "place": np.arange(len(flow), dtype=np.int32), "flow": flow})

    found = nodes.sparkSession.createDataFrame(flows.map(lambda f: (f[0], f[1].tobytes())), "block int, flow binary")
    found = nodes.join(found.mapInArrow(spread, "block int, place int, flow double"), ["block", "place"]).select(group, "node", "flow").checkpoint()
    for old in (sending, receiving, flows):
        old.unpersist()
    mean = found.groupBy(F.col(group).alias("of")).agg(F.avg("flow").alias("mean"))
    return found.join(mean, F.col(group).eqNullSafe(F.col("of"))).select(group, "node", (F.col("flow") / F.col("mean")).alias("strength"))


def _links(rows: pa.Table, damping: float) -> pa.Table:
    """The edges out of one block, a row for each block that they lead to.

    ``places`` are the nodes there that they reach; ``slot`` says which of them each edge leads to.
    """
    block, src, to, dst, weight = (rows.column(c).to_numpy() for c in ("src_block", "src", "dst_block", "dst", "weight"))
    part = damping * weight / np.bincount(src, weight)[src]
    order = np.argsort(to, kind="stable")
    found = []
    for at in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
        places, slot = np.unique(dst[at], return_inverse=True)
        found.append((int(block[0]), int(to[at[0]]), src[at].astype(np.int32).tobytes(), part[at].tobytes(),
                      slot.astype(np.int32).tobytes(), places.astype(np.int32).tobytes()))
    names = ("src_block", "dst_block", "src", "part", "slot", "places")
    kinds = (pa.int32(), pa.int32(), *[pa.binary()] * 4)
    return pa.table({name: pa.array(values, kind) for name, kind, values in zip(names, kinds, zip(*found))})


def _progress(path: np.ndarray) -> tuple[float, np.ndarray]:
    """By how much of themselves scores still change, rounding of what was sent included, and the products of all changes."""
    changes = path[1:]
    still = np.abs(changes[-1]) + np.finfo(np.float32).eps * np.abs(changes).sum(0)
    return float(np.max(still / (path[0] + changes.sum(0)))), changes @ changes.T


def rank_desc(df: DataFrame, col: str, digits: int = 12) -> DataFrame:
    """Add ``rank``: 1 for the highest ``col``, ties sharing the smaller rank.

    Values are compared by their first ``digits`` significant digits, so
    scores equal up to floating-point noise tie, however small they are.  The sort is range-partitioned
    and positions come from ``zipWithIndex`` (per-partition counts only
    reach the driver), so no single task holds the whole table.
    """
    spark = df.sparkSession
    keyed = df.withColumn("_key", F.format_string(f"%.{digits - 1}e", F.col(col)).cast("double"))
    ordered = keyed.select("_key").orderBy(F.desc("_key"))
    indexed = ordered.rdd.zipWithIndex().map(lambda r: (r[0][0], r[1])).toDF("_key double, _pos long")
    first = indexed.groupBy("_key").agg((F.min("_pos") + 1).cast("int").alias("rank"))
    return keyed.join(first, "_key").drop("_key")
