"""Shards of nearly equal size that keep alike documents together, by a k-d tree.

Every document is a point in a few metadata dimensions, weighted by its bytes.  Starting from
all documents, a group is split at the weighted median of its widest dimension (or at two
fifths for five shards, and so on) until each part is one shard of the target size.

The medians are exact to a small share of a shard and found without sorting: each pass over the
stored points sums the bytes of a thousand ranges per group, and the next pass looks into the
range that the cut falls into.  Only these few cuts reach the driver.  The finished tree is a
plain column expression, so that documents find their shard where they are read.

Within one value of a dimension, texts are ordered by a checksum and then by id.  Copies so
stay together unless a cut has to pass through them, and no common value or text can fill a
shard beyond its size.  Null values come first in their dimension, and a null text has no
bytes.  Rows equal in text and id (null ids included) share a shard.  With fewer documents
than shards, some shards stay empty; an empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from piste.llm.text import documents
from piste.operators.ranking import numbered
from piste.session import stored

#: Bytes that a document takes up besides its text.
OVERHEAD = 16
#: Ranges that a pass over the points tells apart in each group.
RANGES = 1024
#: A cut may miss its place by this share of a shard.
TOLERANCE = 0.001
#: Bits of a key for its dimension's value, the text's checksum and the id.
VALUE_BITS, TEXT_BITS, ID_BITS = 24, 20, 18
TIE_BITS = TEXT_BITS + ID_BITS


@dataclass
class Part:
    """A part of the tree: shards ``first`` to ``first + shards - 1``, cut in two unless it is one shard."""

    first: int
    shards: int
    dimension: str = ""
    cut: int = -1
    below: tuple[Part, Part] | None = None


def document_size(text: Column) -> Column:
    """Bytes of the text in UTF-8 and the fixed share of a document."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def _points(docs: DataFrame, dimensions: tuple[str, ...]) -> dict[str, Column]:
    """A key for each dimension: its value first, on a scale of ``VALUE_BITS``, then checksum and id.

    Numbers count by their logarithm, so that a few very large ones don't stretch the scale.  Only
    equality matters for other values, which take a place by their checksum.
    """
    text = F.coalesce(F.crc32("text"), F.lit(0))
    tie = (F.shiftleft(F.shiftright(text, 32 - TEXT_BITS), ID_BITS)
           + F.pmod(F.xxhash64("doc_id"), F.lit(1 << ID_BITS)))
    keys = {}
    for name in dimensions:
        if isinstance(docs.schema[name].dataType, NumericType):
            place = F.floor(F.log2(F.greatest(F.col(name).cast("double"), F.lit(0.0)) + 1) * ((1 << VALUE_BITS) / 64))
        else:
            place = F.shiftright(F.crc32(F.col(name).cast("string")), 32 - VALUE_BITS)
        keys[name] = F.shiftleft(F.coalesce(place.cast("long"), F.lit(0)), TIE_BITS) + tie
    return keys


def _place(part: Part, keys: dict[str, Column]) -> Column:
    """The first shard of the smallest part of the tree that a point lies in."""
    if part.below is None:
        return F.lit(part.first)
    low, high = (_place(p, keys) for p in part.below)
    return F.when(keys[part.dimension] <= part.cut, low).otherwise(high)


def _of_part(values: dict[int, int | str]) -> Column:
    """A value for each part, looked up by the column ``part``."""
    kind = "string" if isinstance(next(iter(values.values())), str) else "long"
    return F.create_map(*(c for k, v in values.items() for c in (F.lit(k), F.lit(v).cast(kind))))[F.col("part")]


def _cuts(points: DataFrame, parts: dict[int, Part], dimensions: tuple[str, ...], slack: float) -> None:
    """Set dimension and cut of all ``parts``, given by their first shard, in ``points(part, size, ...)``."""
    points = points.where(F.col("part").isin(list(parts)))
    extents = points.groupBy("part").agg(
        F.sum("size").alias("size"), *(f(d).alias(f"{f.__name__}_{d}") for d in dimensions for f in (F.min, F.max))).collect()
    ranges, wanted = {}, {}
    for row in extents:
        part = parts[row.part]
        part.dimension = max(dimensions, key=lambda d: (row[f"max_{d}"] >> TIE_BITS) - (row[f"min_{d}"] >> TIE_BITS))
        ranges[row.part] = (row[f"min_{part.dimension}"], row[f"max_{part.dimension}"])
        wanted[row.part] = row["size"] * (part.shards // 2) / part.shards
    while ranges:
        name = _of_part({k: parts[k].dimension for k in ranges})
        inside = points.where(F.col("part").isin(list(ranges))).select(
            "part", "size", F.coalesce(*(F.when(name == d, F.col(d)) for d in dimensions)).alias("key"),
            _of_part({k: low for k, (low, _) in ranges.items()}).alias("low"),
            _of_part({k: high for k, (_, high) in ranges.items()}).alias("high"))
        inside = inside.where("key between low and high").withColumn(
            "range", F.floor((F.col("key") - F.col("low")) / ((F.col("high") - F.col("low") + 1) / RANGES)))
        sums = inside.groupBy("part", "range").agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
        found: dict[int, list] = {}
        for row in sums.orderBy("part", "range").collect():
            found.setdefault(row.part, []).append(row)
        for k, rows in found.items():
            part, left = parts[k], wanted[k]
            for row in rows:
                if row["size"] >= left:
                    break
                left -= row["size"]
                part.cut = row.high
            wanted[k] = left
            if row.low < row.high and row["size"] > slack:
                ranges[k] = (row.low, row.high)
                continue
            if 2 * left > row["size"]:
                part.cut = row.high
            del ranges[k]


def fit_tree(points: DataFrame, dimensions: tuple[str, ...], shards: int) -> Part:
    """The tree that splits ``points(size, ...)``, with a key for each dimension, into equal shares."""
    slack = TOLERANCE * (points.agg(F.sum("size")).first()[0] or 0) / shards
    root = Part(0, shards)
    level = [root]
    keys = {d: F.col(d) for d in dimensions}
    while level := [p for p in level if p.shards > 1]:
        _cuts(points.withColumn("part", _place(root, keys)), {p.first: p for p in level}, dimensions, slack)
        for p in level:
            half = p.shards // 2
            p.below = (Part(p.first, half), Part(p.first + half, p.shards - half))
            if not p.dimension:
                p.dimension = dimensions[0]
        level = [q for p in level for q in p.below]
    return root


def assign_shards(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30,
                  dimensions: tuple[str, ...] = ("lang", "source", "n_chars"), carry: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id, size, shard, slot`` of each document, and what ``carry`` names.

    Without ``shards``, there are as many as it takes for none to exceed ``target_bytes`` by more than
    a document.  ``slot`` counts a shard's documents from 0, by id.
    """
    keys = _points(docs, dimensions)
    names = {d: f"key{k}" for k, d in enumerate(dimensions)}
    extra = {f"extra{k}": c for k, c in enumerate((carry or {}).values())}
    points = stored(docs.select("doc_id", document_size(F.col("text")).alias("size"), *(keys[d].alias(names[d]) for d in dimensions),
                                *(c.alias(name) for name, c in extra.items())), "points")
    if shards is None:
        shards = max(1, -(-(points.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    tree = fit_tree(points, tuple(names.values()), shards)
    placed = points.withColumn("shard", _place(tree, {n: F.col(n) for n in names.values()}))
    return numbered(placed.select("doc_id", "size", "shard", *extra), ["shard"], ["doc_id"], size="rows").select(
        "doc_id", "size", "shard", F.col("position").alias("slot"),
        *(F.col(e).alias(name) for e, name in zip(extra, carry or {})))


def write_shards(docs: DataFrame, path: str, shards: int, dimensions: tuple[str, ...] = ("lang", "source", "n_chars")) -> None:
    """Write whole documents as Parquet, one folder ``shard=K`` for each shard."""
    keys = _points(docs, dimensions)
    points = stored(docs.select(document_size(F.col("text")).alias("size"), *(k.alias(d) for d, k in keys.items())), "points")
    shard = _place(fit_tree(points, dimensions, shards), keys)
    docs.withColumn("shard", shard).repartitionByRange("shard", "doc_id").write.partitionBy("shard").parquet(path)


def sharded_documents_at(spark: SparkSession, root: str) -> DataFrame:
    """A folder's documents in 40 shards of nearly equal bytes."""
    found = assign_shards(documents(spark, root), 40, carry={"text_crc32": F.coalesce(F.crc32("text"), F.lit(0))})
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
