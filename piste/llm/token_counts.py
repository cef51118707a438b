"""Token counts of documents under a unigram piece table, without encoding them.

Each task puts its distinct words into a trie.  A node stands for a prefix and holds the
best score of any segmentation of it and that segmentation's number of tokens, worked out
once from the nodes above it, however many words share the prefix.  A word's count is read
off its last node, and a document's count is the sum over its words.

Nothing is shuffled.  A full trie makes way for a new one, and words of over
``LONG_WORD`` characters are scored outside it, so memory stays bounded.

Null and empty texts have no tokens.  A character without a piece counts as its bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from piste.llm.pieces import Pieces, marked_words
from piste.llm.text import documents, text_slices

MAX_NODES = 500_000
MAX_WORDS = 800_000
LONG_WORD = 200


class CountTrie(dict):
    """Token counts by marked word, filled from a trie of their prefixes."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces
        self.children: dict[int, int] = {}
        self.scores, self.counts = [0.0], [0]

    def trim(self) -> None:
        """Start a new trie when it is full; words keep their counts until they are too many themselves."""
        if len(self.scores) > MAX_NODES:
            self.children, self.scores, self.counts = {}, [0.0], [0]
        if len(self) > MAX_WORDS:
            self.clear()

    def __missing__(self, word: str) -> int:
        if len(word) > LONG_WORD:
            return self.count_long(word)
        node, scores, counts = 0, [0.0], [0]
        for end in range(1, len(word) + 1):
            edge = node << 21 | ord(word[end - 1])
            child = self.children.get(edge)
            if child is None:
                child = self.children[edge] = len(self.scores)
                score, start = self.pieces.best_last(word, end, scores)
                self.scores.append(score)
                self.counts.append(counts[start] + self.tokens(word[start:end]))
            node = child
            scores.append(self.scores[node])
            counts.append(self.counts[node])
        self[word] = counts[-1]
        return counts[-1]

    def tokens(self, piece: str) -> int:
        return 1 if piece in self.pieces.ids else len(piece.encode())

    def count_long(self, word: str) -> int:
        """The same forward pass, keeping only as many prefixes as the longest piece spans."""
        span = self.pieces.longest
        scores, counts = [0.0], [0]
        for end in range(1, len(word) + 1):
            first = max(0, end - span)
            score, start = self.pieces.best_last(word[first:end], end - first, scores)
            scores.append(score)
            counts.append(counts[start] + self.tokens(word[first + start:end]))
            if len(scores) > span:
                del scores[0], counts[0]
        return counts[-1]


@cache
def count_trie(model: str) -> CountTrie:
    """The words known so far to this Python worker, which runs many tasks."""
    return CountTrie(Pieces(model))


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_tokens, n_words`` of each document; ``model`` is a SentencePiece file."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = count_trie(model)
        for part, texts in text_slices(batches):
            words = [marked_words(t.decode()) for t in texts]
            yield pa.record_batch({"doc_id": part.column("doc_id"),
                                   "n_tokens": pa.array([sum(map(trie.__getitem__, w)) for w in words], pa.int64()),
                                   "n_words": pa.array([len(w) for w in words], pa.int64())})
            trie.trim()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_tokens long, n_words long")


def token_counts_at(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the documents of a data folder."""
    return count_tokens(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
