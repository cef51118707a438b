"""Near copies: groups of documents linked by the Jaccard similarity of their word shingles.

Two documents link when they share at least ``SIMILARITY`` percent of their shingles.  In
any global order of all shingles, linked documents then share one among the first fifth
of each.  So only documents that share such a prefix shingle are compared, and they must
do so under two different orders.  Both orders put shingles that are common in the corpus
last, which keeps texts that only have a popular passage in common apart.

Documents with the same shingles form a class, and only classes are compared.  No group of
them is paired out in full:

1. in each group that shares one of the first ``FIRST_SHINGLES``, every class is paired with the least;
2. candidates under both orders are compared by small sketches, which rule out most of
   them for certain, then by their whole shingle sets; links are followed into components;
3. groups that share any prefix shingle and still span several components are paired across
   these, under both orders again, so that no link is missed.  The group's largest component
   is never paired with itself, and two texts only where enough shingles are left from the
   shared one on: they can't have more in common if it is the first that they share.

Prefix shingles that occur once are kept out of the shuffle by a Bloom filter.

A text of fewer words than a shingle has its whole sequence as the only one.  Texts without
words, null included, have none and stay alone.  Repeated rows link like any equal texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from piste.llm.bloom import among, common_keys, repeated_keys
from piste.llm.text import LOWER, distinct, documents, mix, text_slices, window_hashes, word_hashes
from piste.operators.graph import connected_components
from piste.session import ensure_checkpoint_dir, stored

WORDS = 5
SIMILARITY = 80
#: Tells the two orders apart: shingles are ordered by their hash, mixed with one of these.
ORDERS = (np.uint64(0), np.uint64(0x5851F42D4C957F2D))
#: A shingle is common when it makes up one in so many; there can't be more of them than that.  Any
#: choice of common shingles gives the same links, a good one with fewer comparisons.
COMMON_SHARE = 1 << 20
FIRST_SHINGLES = 4


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, starts = word_hashes([t.translate(LOWER) for t in texts])
    windows = window_hashes(hashes, WORDS)
    out = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        whole = windows[a:b - WORDS + 1] if b - a >= WORDS else window_hashes(hashes[a:b], b - a) if b > a else hashes[:0]
        out.append(distinct(whole))
    return out


def class_of(shingles: np.ndarray) -> int:
    """A signed 64-bit name for a set of shingles."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for part, texts in text_slices(batches):
        yield part, shingle_sets(texts)


def prefix(found: list[np.ndarray], common: np.ndarray, order: np.uint64) -> list[np.ndarray]:
    """The shingles of each set of which a similar set must have one, rare ones first."""
    shingles = np.concatenate([np.zeros(0, np.uint64), *found])
    rank = mix(shingles ^ order) >> np.uint64(1) | among(shingles, common).astype(np.uint64) << np.uint64(63)
    out, start = [], 0
    for own in found:
        size = len(own) + (SIMILARITY * -len(own) // 100) + 1 if len(own) else 0
        out.append(own[rank[start:start + len(own)].argsort()[:size]])
        start += len(own)
    return out


def prefixes(docs: DataFrame, common: Broadcast, expected: int) -> DataFrame:
    """``class, n, order, shingles``: the prefixes of each class, less what no other document has.

    Each shingle comes with ``room``, how many of the class follow it in the order, itself included.
    """
    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, found in sets(batches):
            for order in ORDERS:
                yield mix(np.concatenate(prefix(found, common.value, order)) ^ order)

    shared = docs.sparkSession.sparkContext.broadcast(repeated_keys(docs, keys, expected))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in sets(batches):
            found = {class_of(s): s for s in found if len(s)}
            if not found:
                continue
            for i, order in enumerate(ORDERS):
                parts = prefix(list(found.values()), common.value, order)
                flat = np.concatenate(parts)
                keep = shared.value(mix(flat ^ order))
                room = np.concatenate([np.arange(len(s), len(s) - len(p), -1, np.int32) for s, p in zip(found.values(), parts)])
                kept = pa.StructArray.from_arrays([flat[keep].view(np.int64), room[keep]], ["shingle", "room"])
                ends = np.cumsum([0, *map(len, parts)])
                ends = np.concatenate([[0], np.cumsum(keep)])[ends].astype(np.int32)
                yield pa.record_batch({
                    "class": np.array(list(found), np.int64), "n": np.array([len(s) for s in found.values()]),
                    "order": np.full(len(found), i, np.int32),
                    "shingles": pa.ListArray.from_arrays(ends, kept)}).filter(pa.array(np.diff(ends) > 0))

    found = docs.mapInArrow(rows, "class long, n long, order int, shingles array<struct<shingle: long, room: int>>")
    return found.groupBy("class", "order").agg(F.any_value("n").alias("n"), F.any_value("shingles").alias("shingles"))


def filter_of(classes: DataFrame) -> Broadcast:
    """A broadcast filter that lets the rows of a ``class`` column pass."""
    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (b.column("class").to_numpy().view(np.uint64) for b in batches)

    return classes.sparkSession.sparkContext.broadcast(repeated_keys(classes.select("class"), keys, classes.count(), times=1))


def parity(shingles: np.ndarray) -> bytes:
    """Whether an odd or even number of shingles falls into each of about as many places as there are shingles.

    Every place where two texts differ takes a shingle that only one of them has.
    """
    places = max(64, 1 << max(0, len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1).tobytes()


def may_link(x: bytes, y: bytes, size: int) -> bool:
    """Whether texts with these sketches and ``size`` shingles together can be similar enough; false is certain."""
    short, long = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    while len(long) > len(short):
        long = long[:len(long) // 2] ^ long[len(long) // 2:]
    return int(np.bitwise_count(short ^ long).sum()) * (100 + SIMILARITY) <= (100 - SIMILARITY) * size


def sets_of(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``class, shingles`` for (at least) the given classes."""
    wanted = filter_of(classes)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in sets(batches):
            found = {class_of(s): s for s in found if len(s)}
            names = np.array(list(found), np.int64)
            keep = names[wanted.value(names.view(np.uint64))] if len(names) else names
            yield pa.record_batch({"class": keep, "shingles": pa.array([found[c].tobytes() for c in keep.tolist()], pa.binary())})

    return docs.mapInArrow(rows, "class long, shingles binary").groupBy("class").agg(F.any_value("shingles").alias("shingles"))


def verified(pairs: DataFrame, docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The ``a, b`` pairs that are similar enough; only sets of pairs that pass by their sketches are shuffled."""
    def both(table: DataFrame, pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(table.toDF(side, *(f"{c}_{side}" for c in table.columns[1:])), side)
        return pairs

    def sift(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("parity_a", "parity_b", "n_a", "n_b"))
            yield batch.select(["a", "b"]).filter(pa.array([may_link(x, y, n + m) for x, y, n, m in zip(*columns)], pa.bool_()))

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                same = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * same >= SIMILARITY * (len(x) + len(y) - same))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    likely = both(sketches, pairs).mapInArrow(sift, "a long, b long").checkpoint()
    named = likely.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    return both(stored(sets_of(docs, named), "shingle-sets"), likely).mapInArrow(check, "a long, b long")


def under_both_orders(pairs: DataFrame) -> DataFrame:
    """Pairs from ``a, b, order`` rows that are candidates under either order."""
    return pairs.groupBy("a", "b").agg(F.min("order").alias("x"), F.max("order").alias("y")).where("x < y").select("a", "b")


def enough_room(n: str, room: str, other_n: str, other_room: str) -> Column:
    """Whether texts of ``n`` shingles can be similar enough if the first shared one leaves ``room`` in each."""
    return (100 + SIMILARITY) * F.least(room, other_room) >= SIMILARITY * (F.col(n) + F.col(other_n))


def across_components(placed: DataFrame) -> DataFrame:
    """``a, b, order``: classes of different components that share a prefix shingle and may be similar enough.

    The shorter text of a pair needs more room than the longer one, so only classes with as much
    are taken for it.  Classes of a group's largest component are paired only with the others.
    """
    group = ["order", "shingle"]
    sizes = placed.groupBy(*group, "label").agg(F.count("*").alias("size"))
    largest = sizes.groupBy(*group).agg(F.max(F.struct("size", "label")).alias("most"), F.count("*").alias("labels"))
    rows = placed.join(largest.where("labels > 1").select(*group, F.col("most.label").alias("main")), group)
    rows = stored(rows.select(*group, "class", "n", "room", "label", (F.col("label") == F.col("main")).alias("in_main")), "split-groups")
    shorter = rows.where(enough_room("n", "room", "n", "room")).select(
        *group, F.col("class").alias("a"), "n", "room", "label",
        F.explode(F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("in_main"))
    longer = rows.select(*group, "in_main", F.col("class").alias("b"), F.col("n").alias("other_n"),
                         F.col("room").alias("other_room"), F.col("label").alias("other_label"))
    pairs = shorter.join(longer, [*group, "in_main"]).where("label != other_label").where(
        "n < other_n or n = other_n and a < b").where(enough_room("n", "room", "other_n", "other_room"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "order")


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that links lead to from each document."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in sets(batches):
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_shingles": pa.array(map(len, found), pa.int64()),
                                   "class": pa.array([class_of(s) if len(s) else None for s in found], pa.int64()),
                                   "parity": pa.array(map(parity, found), pa.binary())})

    members = docs.mapInArrow(describe, f"doc_id {kind}, n_shingles long, class long, parity binary").checkpoint()
    sketches = members.where("class is not null").groupBy("class").agg(
        F.any_value("n_shingles").alias("n"), F.any_value("parity").alias("parity"))
    total = members.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]

    def drawn(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (s for _, found in sets(batches) for s in found)

    common = spark.sparkContext.broadcast(common_keys(docs, drawn, total / COMMON_SHARE))
    heads = stored(prefixes(docs, common, len(ORDERS) * total // 5), "prefixes")

    rows = heads.select("class", "n", "order", F.inline(F.slice("shingles", 1, FIRST_SHINGLES)))
    least = rows.groupBy("order", "shingle").agg(F.min(F.struct(
        F.col("class").alias("other"), F.col("n").alias("other_n"), F.col("room").alias("other_room"))).alias("least"))
    first = rows.join(least.select("order", "shingle", "least.*"), ["order", "shingle"]).where("other < class").where(
        enough_room("n", "room", "other_n", "other_room"))
    first = under_both_orders(first.select(F.col("other").alias("a"), F.col("class").alias("b"), "order")).checkpoint()
    links = verified(first, docs, sketches).checkpoint()

    compared = heads.select(F.col("class").alias("node")).distinct()
    parts = connected_components(compared, links.select(F.col("a").alias("src"), F.col("b").alias("dst"))).checkpoint()
    placed = heads.join(parts.withColumnRenamed("node", "class"), "class").select(
        "class", "n", "label", "order", F.inline("shingles"))
    across = under_both_orders(across_components(placed)).join(first, ["a", "b"], "left_anti").checkpoint()
    # The components found so far are already stars, so only what links them takes more rounds.
    links = parts.toDF("a", "b").unionByName(verified(across, docs, sketches))
    parts = connected_components(compared, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))

    # Equal texts meet in their class; the smallest document of each class and component names the group.
    smallest = members.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    grouped = smallest.join(parts.withColumnRenamed("node", "class"), "class", "left").withColumn("label", F.coalesce("label", "class"))
    named = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(named, "label").select(F.col("class").alias("of"), "component_id")
    return members.join(named, members["class"] == named["of"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest id stays, unchanged.

    Rows are told apart by a number of their own, so ids may be missing or repeated.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("doc")), "numbered")
    groups = near_copies(rows.select(F.col("number").alias("doc_id"), F.col("doc.text").alias("text")))
    ids = rows.select("number", F.col("doc.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "number"))
    kept = (groups.select(F.col("doc_id").alias("number"), "component_id").join(ids, "number")
            .groupBy("component_id").agg(first.alias("first")).select("first.number"))
    return rows.join(kept, "number", "left_semi").select("doc.*")


def near_copies_at(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among the documents of a data folder."""
    return near_copies(documents(spark, root))
