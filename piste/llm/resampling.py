"""Draw the documents that look most like a target text collection.

Importance resampling over hashed word n-grams: the gain of a bucket is the log-ratio of its
smoothed shares in the target and in all documents.  A document's weight is the mean gain of
its n-grams, looked up in one array.  Gumbel noise, fixed by the document's id, turns the
highest scores into a random draw in proportion to the weights.

The cutoff is found exactly by weighted medians of medians.  Each step takes the median of
the keys left in every partition, and the median of these, weighted by how many keys each
stands for.  At least a quarter of the keys lies on either side of it, so each step discards
a fixed share.  Only a few numbers per partition reach the driver.  The winners alone are
sorted.

Null and empty texts have no n-grams and weight 0.  Ties go to the smaller id, a null id
comes last, and of repeated rows each counts for itself.  Empty tables give no rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from piste.llm.text import documents, text_slices
from piste.operators.ranking import numbered
from piste.session import stored

BUCKETS = 10_000
#: Letters and digits; A-Z becomes a-z, all other ASCII characters become spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
NO_ID = (1 << 63) - 1
#: Distinct n-grams that a task remembers the buckets of.
REMEMBERED = 200_000


class _Buckets(dict):
    """The bucket of each n-gram seen lately."""

    def __missing__(self, gram: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[gram] = bucket = zlib.crc32(gram) % BUCKETS
        return bucket


def _feature_buckets(texts: list[bytes], longest: int, known: _Buckets) -> Iterator[np.ndarray]:
    """The buckets of all runs of 1 to ``longest`` words of each text."""
    for text in texts:
        words = text.translate(WORD_BYTES).split()
        grams = list(words)
        for n in range(2, longest + 1):
            grams += map(b" ".join, zip(*(words[k:] for k in range(n))))
        yield np.fromiter(map(known.__getitem__, grams), np.int64, len(grams))


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known = np.zeros(BUCKETS, np.int64), _Buckets()
        for _, slice_ in text_slices(batches):
            for found in _feature_buckets(slice_, longest, known):
                total += np.bincount(found, minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.record_batch({"bucket": at, "n": total[at]})

    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(every: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log-ratio of each bucket's smoothed shares in the target and in all texts, in thousandths."""
    s, t = float(every.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(every.tolist(), target.tolist())])


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id, n_features, n_words, weight`` of each document."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets()
        for rows, texts in text_slices(batches):
            found = [(len(b), int(gains[b].sum())) for b in _feature_buckets(texts, longest, known)]
            words = [len(t.translate(WORD_BYTES).split()) for t in texts] if longest > 1 else [n for n, _ in found]
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_features": pa.array([n for n, _ in found], pa.int64()),
                                   "n_words": pa.array(words, pa.int64()),
                                   "weight": pa.array([total // n if n else 0 for n, total in found], pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_features long, n_words long, weight long")


def gumbel_noise(seed: int, doc_id: Column) -> Column:
    """Noise of the standard Gumbel distribution in thousandths, the same for an id at every run."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


KEY = ("loss", "id", "row")


def _medians(low: tuple, pivot: tuple, high: tuple) -> Callable:
    """A step over partitions: size and median of the keys after ``low`` up to ``pivot``, and of those up to ``high``."""
    def upto(keys: list[np.ndarray], edge: tuple) -> np.ndarray:
        (a, b, c), (x, y, z) = keys, edge
        return (a < x) | (a == x) & ((b < y) | (b == y) & (c <= z))

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[b.column(k).to_numpy() for k in KEY] for b in batches]
        keys = [np.concatenate(column) for column in zip(*parts)] or [np.zeros(0, np.int64)] * 3
        first = upto(keys, pivot)
        for side, chosen in enumerate((first & ~upto(keys, low), ~first & upto(keys, high))):
            if n := int(chosen.sum()):
                some = [k[chosen] for k in keys]
                middle = np.lexsort(some[::-1])[(n - 1) // 2]
                yield pa.record_batch({"side": [side], "n": [n], **{k: [int(v[middle])] for k, v in zip(KEY, some)}})

    return step


def cutoff(keys: DataFrame, wanted: int) -> tuple:
    """The last of the ``wanted`` first rows of ``keys(loss, id, row)``; no two rows are equal in ``row``."""
    low, high = (-NO_ID, 0, 0), (NO_ID, NO_ID, NO_ID)
    pivot, before = low, 0
    while before < wanted:
        # The filter on the first column reaches the files.
        left = keys.where(F.col("loss").between(low[0], high[0]))
        found = left.mapInArrow(_medians(low, pivot, high), "side long, n long, loss long, id long, row long").collect()
        reached = before + sum(r.n for r in found if r.side == 0)
        if reached > wanted:
            high, side = pivot, 0
        else:
            low, before, side = pivot, reached, 1
        medians = sorted((tuple(r[k] for k in KEY), r.n) for r in found if r.side == side)
        passed = np.cumsum([n for _, n in medians])
        if before < wanted:
            pivot = medians[int(np.searchsorted(passed, passed[-1] / 2))][0]
    return low


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             seed: int = 2024) -> DataFrame:
    """Weigh all documents against ``target(text)`` and draw ``percent`` of those with ``least_words`` words.

    Returns ``doc_id, n_features, weight, score, rank`` for each document; ``rank`` counts the
    drawn ones from 1 and is null for all others.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    scored = weigh(docs, gains, longest).withColumn("score", F.col("weight") + gumbel_noise(seed, F.col("doc_id")))
    scored = stored(scored.select("*", (-F.col("score")).alias("loss"), F.coalesce("doc_id", F.lit(NO_ID)).alias("id"),
                                  F.monotonically_increasing_id().alias("row")), "scored")
    able = scored.where(F.col("n_words") >= least_words)
    last = cutoff(able.select(*KEY), able.count() * percent // 100)
    drawn = (F.col("n_words") >= least_words) & (F.struct(*KEY) <= F.struct(*(F.lit(v).cast("long") for v in last)))
    columns = ["doc_id", "n_features", "weight", "score"]
    winners = numbered(scored.where(drawn).select(*columns, *KEY), [], list(KEY))
    return winners.select(*columns, (F.col("position") + 1).alias("rank")).unionByName(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def draw(docs: DataFrame, target: DataFrame, **settings: int) -> DataFrame:
    """The drawn documents themselves, all columns unchanged; ids must be unique."""
    ids = resample(docs, target, **settings).where("rank is not null").select(F.col("doc_id").alias("_drawn"))
    return docs.join(ids, F.col("doc_id") == F.col("_drawn"), "left_semi")


def resampled_documents_at(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of a folder's documents, drawn to resemble its benchmark texts."""
    return resample(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
