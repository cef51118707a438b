"""Texts as Arrow batches inside tasks, and their words as numpy arrays.

A word is a run of characters outside ``[\\x20\\x09-\\x0D]``, which is exactly how
``bytes.split()`` cuts UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

SPACES = b" \t\n\x0b\x0c\r"
STEP = np.uint64(0x9E3779B97F4A7C15)
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{root}/documents.parquet")


#: What a Python worker keeps from one task to the next.
KEPT: dict[str, object] = {}


def kept[T](name: str, make: Callable[[], T]) -> T:
    """What ``make`` gave when this worker first asked for ``name``; read texts with ``keeps=True`` then."""
    if name not in KEPT:
        KEPT.clear()
        KEPT[name] = make()
    return KEPT[name]


def text_slices(batches: Iterable[pa.RecordBatch], size: int = 1 << 20,
                keeps: bool = False) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their ``text`` as bytes, about ``size`` bytes each; a null text is empty.

    Unless told otherwise, the worker drops what an earlier operator kept.
    """
    if not keeps:
        KEPT.clear()
    for batch in batches:
        texts, start = batch.column("text").cast(pa.binary()), 0
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start), [t or b"" for t in texts.slice(start, stop - start).to_pylist()]
            start = stop


IS_SPACE = np.isin(np.arange(256), list(SPACES))
POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """At least ``n`` powers of ``STEP`` and of its inverse among 64-bit numbers."""
    if len(POWERS[0]) < n:
        for i, factor in enumerate((STEP, np.uint64(pow(int(STEP), -1, 1 << 64)))):
            steps = np.full(2 * n, factor)
            steps[0] = 1
            POWERS[i] = np.cumprod(steps)
    return POWERS


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, and where each text's words start (and the last ends).

    A word's hash is a polynomial of its bytes, taken from running sums over many words at once.
    """
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(IS_SPACE[data])) + 1
    begins, ends = edges[::2], edges[1::2]
    out = [np.zeros(0, np.uint64)]
    for k in range(0, len(begins), 100_000):
        first, last = begins[k:k + 100_000], ends[k:k + 100_000]
        low = first[0]
        forward, back = powers(last[-1] - low + 1)
        terms = (data[low:last[-1]].astype(np.uint64) + np.uint64(1)) * forward[:last[-1] - low]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        out.append(mix((total[last - low] - total[first - low]) * back[first - low]))
    sizes = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return np.concatenate(out), np.searchsorted(begins, sizes).astype(np.int64)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class WordCodes(dict):
    """Small integers for words, and what ``derive`` makes of each distinct word (a hash of it).

    It forgets all words beyond ``limit``, so codes hold until the next call only.
    """

    def __init__(self, derive: Callable[[list[bytes]], np.ndarray] = hash_words, limit: int = 400_000):
        super().__init__()
        self.derive, self.limit = derive, limit
        self.new: list[bytes] = []
        self.known = derive([])

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        self.new.append(word)
        return code

    def look_up(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """What was derived for every word of the texts, and where each text's words start (and the last ends)."""
        if len(self) > self.limit:
            self.clear()
            self.known = self.derive([])
        parts = [np.fromiter(map(self.__getitem__, w), np.int64, len(w)) for w in map(bytes.split, texts)]
        starts = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
        if self.new:
            self.known = np.concatenate([self.known, self.derive(self.new)])
            self.new = []
        return self.known[np.concatenate(parts)] if parts else self.known[:0], starts


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive entries; shorter input has none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    total, done, doubled, width = np.zeros(n, np.uint64), 0, hashes, 1
    power, factor = np.ones(1, np.uint64), np.full(1, STEP)
    while done < size:
        if size & width:
            total += power * doubled[done:done + n]
            done += width
            power = power * factor
        if done < size:
            doubled = doubled[:-width] + factor * doubled[width:]
            factor, width = factor * factor, width * 2
    return mix(total)


def inside(starts: np.ndarray, size: int) -> np.ndarray:
    """Which windows over the joined words lie within one text."""
    n = int(starts[-1]) - size + 1
    if n <= 0:
        return np.zeros(0, bool)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    return owner[:n] == owner[size - 1:]


def covered(first: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` entries lie in a window of ``size`` that starts where ``first`` is true."""
    edges = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(first)
    edges[at] += 1
    edges[at + size] -= 1
    return np.cumsum(edges[:-1]) > 0
