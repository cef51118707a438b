"""Keys that occur often, and Bloom filters of keys that occur more than once.

Filters are built and broadcast in blocks.  A first pass over the data feeds the filter, a second pass tests it: a key that fails
occurs once, for certain, and needs no shuffle.  A key falls wholly into one block of
``BLOCK_BITS``, so each block is built by one task from 4 bytes for each key.  The number
of blocks follows the expected number of keys up to ``MAX_BLOCKS`` (128 MB).  Beyond that
more unique keys pass, and results stay the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piste.llm.text import mix

BLOCK_BITS = 1 << 20
KEYS_PER_BLOCK = BLOCK_BITS // 16
MAX_BLOCKS = 1 << 10
BUFFERED_KEYS = 1 << 20


def probes(keys: np.ndarray) -> np.ndarray:
    """The bits of each 32-bit key within its block, a row for each probe."""
    spread = mix(keys.astype(np.uint64) + np.uint64(1))
    return np.stack([spread >> np.uint64(20 * i) & np.uint64(BLOCK_BITS - 1) for i in range(3)]).astype(np.int64)


class RepeatFilter:
    """Tells 64-bit keys that may occur at least twice from those that occur once."""

    def __init__(self, blocks: dict[int, bytes], count: int):
        self.count = count
        self.bits = np.zeros((count, BLOCK_BITS // 8), np.uint8)
        for block, packed in blocks.items():
            self.bits[block] = np.frombuffer(packed, np.uint8)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        block, low = split(keys, self.count)
        at = probes(low)
        return ((self.bits[block, at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=0)


def split(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each key, and the 32 bits that stand for it there."""
    return ((keys >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64), keys.astype(np.uint32)


def common_keys(rows: DataFrame, keys_of: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]], least: float) -> np.ndarray:
    """Sorted keys that occur about ``least`` times or more among those that ``keys_of`` draws.

    Counted are keys that a task meets four times among 4 million, so there can't be many more
    than a million of them, and rarer ones are never found.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for keys in keys_of(batches):
            buffer.append(keys)
            size += len(keys)
            if size > 4 * BUFFERED_KEYS:
                yield often(buffer)
                buffer, size = [], 0
        if buffer:
            yield often(buffer)

    def often(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.record_batch({"key": keys[counts > 3].view(np.int64), "n": counts[counts > 3]})

    found = (rows.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= float(least)).select("key").toPandas())
    return np.sort(found.key.to_numpy(np.int64).view(np.uint64))


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are in the sorted ``known``."""
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys if len(known) else np.zeros(len(keys), bool)


def repeated_keys(rows: DataFrame, keys_of: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]],
                  expected: int, times: int = 2) -> RepeatFilter:
    """A filter of the keys that ``keys_of`` draws at least ``times`` (1 or 2) times from the rows."""
    blocks = min(MAX_BLOCKS, expected // KEYS_PER_BLOCK + 1)

    def deal(buffer: list[np.ndarray]) -> pa.RecordBatch:
        """One row for each block.  A key goes out twice at most, however common it is."""
        keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        keys = np.concatenate([keys, keys[counts > 1]])
        block, low = split(keys, blocks)
        order = np.argsort(block, kind="stable")
        found, starts = np.unique(block[order], return_index=True)
        return pa.record_batch({"block": found, "keys": [x.tobytes() for x in np.split(low[order], starts[1:])]})

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for keys in keys_of(batches):
            buffer.append(keys)
            size += len(keys)
            if size > BUFFERED_KEYS:
                yield deal(buffer)
                buffer, size = [], 0
        if size:
            yield deal(buffer)

    def build(block: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(block.column("keys").to_pylist()), np.uint32)
        seen = np.bincount(probes(keys).ravel(), minlength=BLOCK_BITS)
        return pa.table({"block": block.column("block")[:1], "bits": [np.packbits(seen >= times).tobytes()]})

    built = rows.mapInArrow(draw, "block long, keys binary").groupBy("block").applyInArrow(build, "block long, bits binary")
    return RepeatFilter({r.block: r.bits for r in built.collect()}, blocks)
