"""Exact copies, found by a two-pass Bloom filter.

Two texts are copies when they are equal after deleting every character of
``[\\x20\\x09-\\x0D]``.  The first pass puts a hash of each text into a Bloom filter
that remembers which bits were set twice.  The second pass tests each text: where a
bit was set only once the text is alone and passes straight through.  Only the rest,
the possible copies, are shuffled and compared by SHA-256.

Null text counts as empty, and empty texts are copies of each other.  Of repeated rows
exactly one stays.  A null ``doc_id`` ranks after all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from piste.llm.bloom import repeated_keys
from piste.llm.text import SPACES, documents
from piste.session import ensure_checkpoint_dir


def digest(text: str | None) -> str:
    """SHA-256 of the text without white space."""
    return hashlib.sha256((text or "").encode().translate(None, SPACES)).hexdigest()


@F.pandas_udf(StructType([StructField("sha", StringType()), StructField("points", LongType())]))
def text_key(texts: pd.Series) -> pd.DataFrame:
    """The text's digest, and the length of the whole text in code points."""
    return pd.DataFrame([(digest(t), len(t or "")) for t in texts], columns=["sha", "points"])


def short(shas: Iterable[str]) -> np.ndarray:
    """The first 64 bits of each SHA-256."""
    return np.array([int(s[:16], 16) for s in shas], np.uint64)


def possibly_repeated(keys: DataFrame, sha: Column) -> Column:
    """Whether a SHA-256 may occur more than once in the ``sha`` column of ``keys``; false is certain."""
    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (short(b.column("sha").to_pylist()) for b in batches)

    shared = keys.sparkSession.sparkContext.broadcast(repeated_keys(keys.select("sha"), draw, keys.count()))

    @F.pandas_udf("boolean")
    def test(shas: pd.Series) -> pd.Series:
        return pd.Series(shared.value(short(shas)))

    return test(sha)


def _rank(points: str, doc_id: str) -> Column:
    """Smallest for the row that stays: the longest original text, then the smallest id."""
    return F.struct((-F.col(points)).alias("p"), F.col(doc_id).isNull().alias("n"), F.col(doc_id).alias("d"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    ensure_checkpoint_dir(docs.sparkSession)
    keys = (docs.select("doc_id", text_key("text").alias("k"))
            .select("doc_id", "k.sha", "k.points", F.monotonically_increasing_id().alias("row")).checkpoint())
    keys = keys.withColumn("maybe", possibly_repeated(keys, F.col("sha")))
    alone = keys.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("sha").alias("text_sha256"))
    rest = keys.where("maybe")
    groups = rest.groupBy("sha").agg(
        F.min(F.struct(_rank("points", "doc_id").alias("rank"), "row")).alias("best"), F.count("*").alias("group_size"))
    # As binary the key is no longer the one grouped by, so the join gets exchanges of its own, and adaptive
    # execution can split the partition of a text with very many copies.
    groups = groups.select(F.unhex("sha").alias("same"), "best", "group_size")
    judged = rest.join(groups, F.unhex("sha") == groups.same).select(
        "doc_id", F.col("best.rank.d").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("sha").alias("text_sha256"))
    return alone.unionByName(judged)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without copies, all columns unchanged; single texts don't shuffle.

    Digest and filter share one Python function, so that a task needs a single Python worker.
    """
    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (short(map(digest, b.column("text").to_pylist())) for b in batches)

    shared = docs.sparkSession.sparkContext.broadcast(repeated_keys(docs.select("text"), draw, docs.count()))

    @F.pandas_udf("sha string, points long, maybe boolean")
    def look(texts: pd.Series) -> pd.DataFrame:
        shas = [digest(t) for t in texts]
        return pd.DataFrame({"sha": shas, "points": [len(t or "") for t in texts], "maybe": shared.value(short(shas))})

    keyed = docs.select(F.struct("*").alias("row"), look("text").alias("k")).select("row", "k.*")
    best = (keyed.where("maybe").withColumn("doc_id", F.col("row.doc_id"))
            .groupBy("sha").agg(F.min_by("row", _rank("points", "doc_id")).alias("row")))
    return keyed.where(~F.col("maybe")).select("row.*").unionByName(best.select("row.*"))


def exact_copies_at(spark: SparkSession, root: str) -> DataFrame:
    """Which documents of a data folder are copies, and which copy stays."""
    return mark_copies(documents(spark, root))
