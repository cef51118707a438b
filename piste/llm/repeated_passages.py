"""Removing passages that occur more than once, with suffix trees split by prefix.

A passage is repeated when a window of ``WINDOW`` words also starts anywhere else, in the
same text or another.  Every word that such a window covers is removed, in all places.

Not every suffix goes into a tree.  Each window points to the least ``PREFIX`` words within
it, in an order by hash, so equal windows point to the same words at the same distance.
The trees hold the suffixes that start at such anchors, with the words before them:

1. a Bloom filter finds anchors that occur once; their windows can't be repeated;
2. the other suffixes are sorted into groups by their first ``PREFIX`` words.  Where that
   would make a group of over ``GROUP_SUFFIXES``, each window is a suffix of its own and its
   prefix is the whole window;
3. a task takes up groups until they fill its share of memory and grows their trees word by
   word, after the anchor and before it.  Nodes with several suffixes below them are repeats;
   where their depths on both sides add up to a window, that window is repeated.

Windows repeated within a slice of texts are settled there, and one of them stands for all
elsewhere, so very common passages and endless repetitions stay small.

Texts shorter than a window stay whole.  Null and empty texts have no words.  Repeated rows
repeat each other's passages.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from piste.llm.bloom import among, common_keys, repeated_keys
from piste.llm.text import covered, distinct, documents, inside, mix, text_slices, window_hashes, word_hashes

WINDOW = 35
PREFIX = 8
GROUP_SUFFIXES = 50_000
#: Suffixes whose trees are grown together.
HELD_SUFFIXES = 100_000
WORD = re.compile(rb"[ \t-\r]*[^ \t-\r]+")
SUFFIXES = "prefix long, text_key binary, start int, windows int, anchor int, words binary"


def anchors(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows that lie in one text, the word at which each one's anchor starts, and hashes of all prefixes."""
    windows = np.flatnonzero(inside(starts, WINDOW))
    prefixes = window_hashes(hashes, PREFIX)
    if not len(windows):
        return windows, windows, prefixes
    near = np.lib.stride_tricks.sliding_window_view(mix(prefixes), WINDOW - PREFIX + 1)
    return windows, windows + near.argmin(axis=1)[windows], prefixes


def anchor_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Prefix hashes of the anchors of each slice of texts."""
    for _, texts in text_slices(batches):
        _, at, prefixes = anchors(*word_hashes(texts))
        yield prefixes[distinct(at)]


def suffixes(docs: DataFrame, group_limit: int) -> DataFrame:
    """Suffixes for the trees; rows without ``words`` are windows already known to be repeated.

    ``anchor`` counts the words before the anchor; it is -1 where the prefix is a whole window.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    context = docs.sparkSession.sparkContext
    large = context.broadcast(common_keys(docs, anchor_keys, group_limit))
    repeated = context.broadcast(repeated_keys(docs, anchor_keys, size // 60))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            hashes, starts = word_hashes(texts)
            windows, at, prefixes = anchors(hashes, starts)
            keep = repeated.value(prefixes[at])
            windows, at = windows[keep], at[keep]
            keys = pa.array([hashlib.md5(t).digest() for t in texts], pa.binary())
            owner = np.searchsorted(starts, windows, "right") - 1
            words = mix(hashes).astype(np.uint32)
            whole = window_hashes(hashes, WINDOW)[windows] if len(windows) else prefixes[:0]
            _, first, where, counts = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
            first.sort()

            def rows(chosen: np.ndarray, run: np.ndarray, prefix: np.ndarray, anchor: np.ndarray, more: int) -> pa.RecordBatch:
                """A row for each run of adjacent windows alike in ``run``, with ``more`` words after the first of each."""
                breaks = (np.diff(windows[chosen]) != 1) | (np.diff(run[chosen]) != 0)
                head = np.flatnonzero(np.append(True, breaks)[:len(chosen)])
                n = np.diff(np.append(head, len(chosen)))
                head = chosen[head]
                begin = windows[head]
                return pa.record_batch({
                    "prefix": prefix[head].view(np.int64), "text_key": keys.take(pa.array(owner[head])),
                    "start": (begin - starts[owner[head]]).astype(np.int32), "windows": n.astype(np.int32),
                    "anchor": anchor[head].astype(np.int32),
                    "words": pa.array([words[b:b + k + more].tobytes() if more else b"" for b, k in zip(begin.tolist(), n.tolist())], pa.binary())})

            long = among(prefixes[at[first]], large.value)
            yield rows(np.flatnonzero(counts[where] > 1), owner, whole, windows, 0)
            yield rows(first[~long], at, prefixes[at], at - windows, WINDOW - 1)
            yield rows(first[long], np.arange(len(windows)), whole, np.full(len(windows), -1), WINDOW - 1)

    return docs.select("text").mapInArrow(cut, SUFFIXES)


def grow(node: np.ndarray, words: np.ndarray, at: np.ndarray, left: np.ndarray, step: int, levels: int) -> Iterator[np.ndarray]:
    """The node of each suffix at each further level of the trees, or -1 where it is alone.

    ``at`` is where the next word of each suffix lies in ``words``, ``left`` how many more it has.
    """
    yield node
    for level in range(levels):
        live = np.flatnonzero((node >= 0) & (left > level))
        below = np.full(len(node), -1)
        if len(live):
            key = node[live].astype(np.uint64) << np.uint64(32) | words[at[live] + step * level]
            _, where, counts = np.unique(key, return_inverse=True, return_counts=True)
            below[live] = np.where(counts[where] > 1, where, -1)
        node = below
        yield node


def repeated_windows(table: pa.Table) -> pa.RecordBatch:
    """Runs of repeated windows, from all suffixes of some groups."""
    prefix, begin, n, anchor = (table.column(c).to_numpy() for c in ("prefix", "start", "windows", "anchor"))
    anchor = np.maximum(anchor, 0)
    joined = table.column("words").to_pylist()
    words = np.frombuffer(b"".join(joined), np.uint32)
    first = np.cumsum([0, *(len(w) // 4 for w in joined)])
    at, end = first[:-1] + anchor, first[1:]
    _, root = np.unique(prefix, return_inverse=True)
    after = list(grow(root, words, at, end - at, 1, WINDOW))
    before = list(grow(root, words, at - 1, anchor, -1, WINDOW - PREFIX))
    rows, starts = [], []
    for back in range(WINDOW - PREFIX + 1):
        own = np.flatnonzero((anchor >= back) & (anchor - back < n) & (before[back] >= 0) & (after[WINDOW - back] >= 0))
        _, where, counts = np.unique(before[back][own] << 32 | after[WINDOW - back][own], return_inverse=True, return_counts=True)
        own = own[counts[where] > 1]
        rows.append(own)
        starts.append(begin[own] + anchor[own] - back)
    rows, starts = np.concatenate(rows), np.concatenate(starts)
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    head = np.flatnonzero(np.append(True, (np.diff(rows) != 0) | (np.diff(starts) != 1))[:len(rows)])
    return runs(table.take(pa.array(rows[head])), starts[head], np.diff(np.append(head, len(rows))))


def runs(table: pa.Table, starts: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    """Each run of repeated windows as one number: its first word and its length in windows."""
    return pa.record_batch({"text_key": pa.concat_arrays(table.column("text_key").chunks) if table.num_rows else pa.array([], pa.binary()),
                            "run": starts.astype(np.int64) << 32 | windows})


def grow_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows from suffixes sorted by prefix, some groups at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        known = pc.equal(pc.binary_length(batch.column("words")), 0)
        settled = pa.Table.from_batches([batch.filter(known)])
        yield runs(settled, settled.column("start").to_numpy(), settled.column("windows").to_numpy())
        held.append(batch.filter(pc.invert(known)))
        if sum(b.num_rows for b in held) < HELD_SUFFIXES:
            continue
        table = pa.Table.from_batches(held)
        prefix = table.column("prefix").to_numpy()
        last = int(np.searchsorted(prefix, prefix[-1]))  # the last group may go on
        if last:
            yield repeated_windows(table.slice(0, last))
        elif table.column("anchor")[0].as_py() < 0:  # equal windows: one is enough to find the rest by
            yield repeated_windows(table)
            last = table.num_rows - 1
        held = table.slice(last).to_batches()
    if sum(b.num_rows for b in held):
        yield repeated_windows(pa.Table.from_batches(held))


def find_repeats(docs: DataFrame, group_limit: int = GROUP_SUFFIXES) -> DataFrame:
    """``text_key, runs`` for each text with repeated windows; the key is the MD5 of the text."""
    found = (suffixes(docs, group_limit).repartition("prefix").sortWithinPartitions("prefix")
             .mapInArrow(grow_trees, "text_key binary, run long"))
    return found.groupBy("text_key").agg(F.collect_set("run").alias("runs"))


@F.pandas_udf(StructType([StructField("text", StringType()), StructField("n_words", LongType()),
                          StructField("n_removed", LongType()), StructField("kept_sha256", StringType())]))
def without_runs(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
    """The text without the words that its runs of repeated windows cover."""
    out = []
    for text, own in zip(texts, found):
        data = (text or "").encode()
        words, removed = data.split(), 0
        if own is not None:
            first = np.zeros(len(words), bool)
            for run in own.tolist():
                first[run >> 32:(run >> 32) + (run & 0xFFFFFFFF)] = True
            gone = covered(first, WINDOW, len(words))
            removed = int(gone.sum())
            text = b"".join(compress(WORD.findall(data), ~gone)).decode()
            words = list(compress(words, ~gone))
        out.append((text, len(words) + removed, removed, hashlib.sha256(b" ".join(words)).hexdigest()))
    return pd.DataFrame(out, columns=["text", "n_words", "n_removed", "kept_sha256"])


def remove_repeats(docs: DataFrame, group_limit: int = GROUP_SUFFIXES) -> DataFrame:
    """Each document as ``row``, and as ``cut`` its remaining text, counts of words and a digest of the kept words."""
    found = find_repeats(docs, group_limit).select(F.hex("text_key").alias("of"), "runs")
    keyed = docs.select(F.struct("*").alias("row"), F.upper(F.md5(F.coalesce("text", F.lit("")))).alias("key"))
    return keyed.join(found, F.col("key") == F.col("of"), "left").select("row", without_runs("row.text", "runs").alias("cut"))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents with their remaining texts; a column ``n_chars`` follows the text."""
    rest = remove_repeats(docs).select(F.col("row").withField("text", F.col("cut.text")).alias("row")).select("row.*")
    return rest.withColumn("n_chars", F.length("text").cast(rest.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rest


def repeated_passages_at(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document of a data folder is repeated passages, and what is left."""
    return remove_repeats(documents(spark, root)).select("row.doc_id", "cut.n_words", "cut.n_removed", "cut.kept_sha256")
