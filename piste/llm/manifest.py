"""A Merkle tree over a dataset, with a proof for every row.

Each row is a leaf.  The leaves of a group (a language) are ranked, and the digits of
the rank name the way up the tree.  Blocks of consecutive ranks lie in one partition each,
where the digits are grouped away one after the other: every step nests the nodes of a run
below their parent.  A block then is one row that holds its part of the tree.  The roots
of all blocks are ranked by their block and rolled up in the same way, until one node a
group is left, and once more over the groups.

On the way down, each block meets the siblings of its root in one grouping.  A transform
over the nested nodes collects the siblings of each leaf, and an explode gives the rows.

Null fields have their own encoding.  Rows with a null group form a group, which comes
first, as do null ids within it.  Repeated rows are separate, equal leaves.  An empty table
has no tree and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from piste.llm.text import documents
from piste.operators.ranking import numbered
from piste.session import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 2
#: Tree levels in a block; it holds up to FANOUT ** LEVELS leaves.
LEVELS = 10


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 over the fields, each as its length in bytes, a colon and its value, or ``-`` for null."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def siblings_digest(path: Column) -> Column:
    """SHA-256 over all siblings on a path, from the leaf to the root."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: F.concat(step.left, step.right))), 256)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Roll ``nodes(kind, size, position, digest, inner)`` up to one row per block of positions."""
    digits = [f"digit{k}" for k in range(LEVELS)]
    rows = nodes.select(
        "kind", "size", "digest", "inner", F.expr(f"position div {FANOUT ** LEVELS}").alias("block"),
        *(F.expr(f"position div {FANOUT ** k} % {FANOUT}").cast("int").alias(d) for k, d in enumerate(digits)))
    rows = rows.repartition("kind", "block")
    for k, digit in enumerate(digits):
        # The partitioning by block still holds, so no step shuffles.
        rows = rows.groupBy("kind", "size", "block", *digits[k + 1:]).agg(
            F.array_sort(F.collect_list(F.struct(digit, "digest", "inner")), lambda a, b: a[digit] - b[digit]).alias("inner"))
        parent = F.sha2(F.concat_ws("", "inner.digest"), 256)
        rows = rows.withColumn("digest", F.when(F.col("size") > FANOUT ** k, parent).otherwise(F.col("inner")[0].digest))
    return stored(rows, "blocks")


def _leaves(inner: Column, path: Column, level: int) -> Column:
    """All nodes at the bottom of a block, each with its path to the root."""
    def below(node: Column, place: Column) -> Column:
        digests = inner.getField("digest")
        step = F.struct(F.concat_ws("", F.slice(digests, 1, place)).alias("left"),
                        F.concat_ws("", F.slice(digests, place + 2, FANOUT)).alias("right"))
        up = F.concat(F.filter(F.array(step), lambda _: F.col("size") > FANOUT ** level), path)
        if level == 0:
            return F.array(F.struct(node.digest.alias("digest"), node.inner.alias("inner"), up.alias("path")))
        return _leaves(node.inner, up, level - 1)

    return F.flatten(F.transform(inner, below))


def _descend(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes at the bottom of all blocks, given ``above(kind, block, top)`` with the path of each block's root."""
    both = blocks.select("kind", "block", "size", "inner").unionByName(above, allowMissingColumns=True)
    met = both.groupBy("kind", "block").agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("size", "inner", "top")))
    found = met.select("kind", "top", F.explode(_leaves(F.col("inner"), F.col("top.path"), LEVELS - 1)).alias("node"))
    return found.select("kind", "node.digest", "node.inner", F.col("top").withField("path", F.col("node.path")).alias("top"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of each round, from the leaves up, until each kind has a single one."""
    rounds = [_blocks(nodes)]
    most = rounds[0].agg(F.max("size")).first()[0] or 0
    while (most := -(-most // FANOUT ** LEVELS)) > 1:
        rounds.append(_blocks(rounds[-1].select(
            "kind", F.expr(f"(size + {FANOUT ** LEVELS - 1}) div {FANOUT ** LEVELS}").alias("size"),
            F.col("block").alias("position"), "digest", F.col("block").alias("inner"))))
    return rounds


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, group: str = "lang", order: str = "doc_id",
                   carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``order``, ``group``, ``leaf, path, subroot, root`` and what ``carry`` names.

    ``path`` lists the siblings from the leaf to the root, each step with those to the
    left and to the right; ``fold`` recomputes the root from it.
    """
    leaves = stored(docs.select(
        F.col(group).alias("kind"), F.col(order).alias("place"), row_digest(*fields).alias("digest"),
        F.struct(F.col(order).alias("id"), *(c.alias(name) for name, c in (carry or {}).items())).alias("inner")), "leaves")
    rounds = _climb(numbered(leaves, ["kind"], ["place", "digest"]))
    groups = numbered(rounds[-1].select(F.col("kind").alias("inner"), "digest"), [], ["inner"])
    tops = _climb(groups.withColumn("kind", F.lit(0)))
    none = F.array().cast("array<struct<left:string,right:string>>")
    above = tops[-1].select("kind", "block", F.struct(none.alias("path"), F.col("digest").alias("root")).alias("top"))
    for blocks in tops[:0:-1]:
        above = _descend(blocks, above).select("kind", F.col("inner").alias("block"), "top")
    above = _descend(tops[0], above).select(
        F.col("inner").alias("kind"), F.lit(0).cast("long").alias("block"), F.col("top").withField("subroot", F.col("digest")).alias("top"))
    for blocks in rounds[:0:-1]:
        above = _descend(blocks, above).select("kind", F.col("inner").alias("block"), "top")
    return _descend(rounds[0], above).select(
        F.col("inner.id").alias(order), F.col("kind").alias(group), F.col("digest").alias("leaf"),
        "top.path", "top.subroot", "top.root", *(F.col("inner")[name].alias(name) for name in carry or {}))


def manifest_check_at(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of a folder's documents, tried on rows of which about a seventh were altered.

    An altered row has one character more in ``n_chars``; its path must not lead to the root.
    """
    docs = documents(spark, root)
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    now = F.when(altered, row_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text"))
    proofs = build_manifest(docs, carry={"now": now})
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"),
        fold(F.coalesce("now", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
