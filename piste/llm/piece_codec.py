"""Encoding texts into piece ids and back, by a Viterbi search shared among words.

The distinct words of a slice of texts are sorted, which lines them up as a depth-first
walk through their trie: a word keeps the forward scores of the prefix that it shares
with the word before it, and only its remaining characters are searched.

Decoding gives back the text exactly, unless it holds the character U+2581, which the
encoding reserves for blanks.  Null and empty texts have no ids and decode to an empty text.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from piste.llm.pieces import SPACE, Pieces, marked_words
from piste.llm.text import documents, text_slices

CACHED_WORDS = 800_000


class WordEncoder(dict):
    """Ids of marked words, as 32-bit bytes."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def learn(self, words: set[str]) -> None:
        """Encode new words in one walk through their trie."""
        before, scores, starts = "", [0.0], [0]
        for word in sorted(words.difference(self)):
            shared = len(os.path.commonprefix((before, word)))
            del scores[shared + 1:], starts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                score, start = self.pieces.best_last(word, end, scores)
                scores.append(score)
                starts.append(start)
            self[word] = self.trace(word, starts)
            before = word

    def trace(self, word: str, starts: list[int]) -> bytes:
        """Ids of the best segmentation, read backwards from the end of the word."""
        ids, end = [], len(word)
        while end:
            piece = word[starts[end]:end]
            known = self.pieces.ids.get(piece)
            ids += [known] if known is not None else [self.pieces.bytes[b] for b in reversed(piece.encode())]
            end = starts[end]
        return np.array(ids[::-1], np.int32).tobytes()


@cache
def word_encoder(model: str) -> WordEncoder:
    """The words known so far to this Python worker, which runs many tasks."""
    return WordEncoder(Pieces(model))


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, text, ids`` of each document; ``model`` is a SentencePiece file."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(model)
        for part, texts in text_slices(batches):
            if len(encoder) > CACHED_WORDS:
                encoder.clear()
            words = [marked_words(t.decode()) for t in texts]
            encoder.learn(set(chain.from_iterable(words)))
            ids = [b"".join(map(encoder.__getitem__, w)) for w in words]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
            yield pa.record_batch({"doc_id": part.column("doc_id"), "text": part.column("text"),
                                   "ids": pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, text string, ids array<int>")


def decode_ids(model: str):
    """A column function that turns piece ids into text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = SentencePieceProcessor(model_file=model)
        texts = [bytes([int(p[3:5], 16)]) if table.is_byte(i) else b"" if table.is_control(i) else p.replace(SPACE, " ").encode()
                 for i in range(table.get_piece_size()) for p in [table.id_to_piece(i)]]
        for batch in batches:
            yield batch.map(lambda ids: b"".join(map(texts.__getitem__, ids.tolist()))[1:].decode(errors="replace"))

    return decode


def encoded_documents_at(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of the documents of a data folder, and whether they decode to the same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = encode_documents(documents(spark, root), model)
    return found.select("doc_id", "ids", F.size("ids").alias("n_tokens"),
                        (decode_ids(model)("ids") == F.coalesce("text", F.lit(""))).alias("decodes"))
