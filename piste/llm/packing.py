"""Packing tokenised documents into training sequences by best-fit decreasing.

Documents are tokenised where they lie, closed with an end token and cut only where
they are longer than a sequence.  What moves is a short row for each piece.  Pieces are
dealt at random into groups of about ``GROUP_PIECES``, and each group is packed by one
task: longest piece first, each into the open sequence with the least room that still
holds it.  A segment tree over the possible remaining capacities finds that sequence in
logarithmic time.  A group ends with few part-filled sequences, so the total stays close
to that of one global packing.

Null and empty texts are a single end token.  Repeated rows are packed each.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from piste.llm.text import LOWER, documents, kept, text_slices
from piste.session import ensure_checkpoint_dir

GROUP_PIECES = 400_000
CACHED_WORDS = 500_000


def ascii_lowered(text: bytes) -> list[bytes]:
    """The words of a text, those of ASCII characters in lower case, as the tokenizer ignores their case.

    Other words stay, as it composes letters and marks before it lowers them.  So do all in
    texts that may name special tokens, whose case counts.
    """
    if b"<|" in text:
        return text.split()
    if text.isascii():
        return text.translate(LOWER).split()
    return [w.lower() if w.isascii() else w for w in text.split()]


class WordIds(dict):
    """Token ids of words as little-endian 32-bit bytes.

    The tokenizer drops white space and never joins across it, so a text's ids are those
    of its words in a row.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's own core only
        self.tokenizer = Tokenizer.from_file(path)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self) > CACHED_WORDS:
            self.clear()
        split = [ascii_lowered(t) for t in texts]
        new = list(set(chain.from_iterable(split)).difference(self))
        found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        self.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(new, found))
        return [b"".join(map(self.__getitem__, words)) for words in split]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for each piece of at most ``capacity`` tokens."""
    size, end = 4 * capacity, np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept(f"ids {tokenizer}", lambda: WordIds(tokenizer))
        for part, texts in text_slices(batches, keeps=True):
            rows = [(i, k // size, k // 4, len(p := ids[k:k + size]) // 4, zlib.crc32(p))
                    for i, ids in enumerate(b + end for b in words.encode(texts)) for k in range(0, len(ids), size)]
            of, piece, start, length, crc = map(np.array, zip(*rows))
            yield pa.record_batch({"doc_id": part.column("doc_id").take(pa.array(of)), "piece": piece.astype(np.int32),
                                   "start": start, "length": length, "ids_crc32": crc})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece.

    Leaves of the tree are remaining capacities; a node counts the open sequences below it.
    """
    width = 1 << capacity.bit_length()
    tree = [0] * (2 * width)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0

    def count(room: int, by: int) -> None:
        node = room + width
        while node:
            tree[node] += by
            node >>= 1

    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        node = need + width
        while node and not tree[node]:  # up to the next subtree on the right that has an open sequence
            while node & 1:
                node >>= 1
            node = node + 1 if node else 0
        if node:
            while node < width:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - width
            at = open_at[room].pop()
            count(room, -1)
        else:
            room, at, made = capacity, made, made + 1
        sequence[i], offset[i] = at, capacity - room
        if room > need:
            open_at[room - need].append(at)
            count(room - need, 1)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``."""
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = pieces.count() // GROUP_PIECES + 1

    def fill(group: pa.Table) -> pa.Table:
        sequence, offset = best_fit(group.column("length").to_numpy(), capacity)
        base = group.column("group")[0].as_py() << 40
        return (group.drop_columns("group").append_column("sequence_id", pa.array(sequence + base))
                .append_column("offset", pa.array(offset)))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("group").applyInArrow(fill, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenise and pack: one row per piece with its sequence and place."""
    return pack(token_pieces(docs, tokenizer, capacity), capacity)


def packed_sequences_at(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a data folder packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
