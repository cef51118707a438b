"""Document quality from lines labelled good or bad by a linear-chain random field.

Each line is described by its own measures and those of the lines before and after it,
and neighbouring labels influence each other.  Forward and backward messages give every
line its probability of being good.  The mean over the document, weighted by line length,
is calibrated into the score of the document.

Only documents carry labels.  A good document's lines start out as good, a bad one's as
bad, and one round of relabelling lets a bad document keep the lines that look good.
At most ``SAMPLE_ROWS`` labelled rows are used, a quarter of them for calibration alone.

Null and empty texts are one empty line and get a score like any other.  Without labels
every score is near 1; with labels of one kind it is that of the labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from piste.llm.learning import calibration, climb, labelled_sample, sigmoid
from piste.llm.text import documents, text_slices, word_hashes

SAMPLE_ROWS = 3000
GOOD_FROM = 0.3

#: Kinds of bytes whose share of a line is measured.
KINDS = (b"#*$%&|<>", b"!", bytes(range(65, 91)), b"0123456789", b".,;:?", b" \t")


def repeated_lines(texts: list[bytes]) -> np.ndarray:
    """1 for each line of over 20 bytes that is equal to an earlier line of its text."""
    out = []
    for text in texts:
        met: set[bytes] = set()
        for line in text.split(b"\n"):
            out.append(len(line) > 20 and line in met)
            met.add(line)
    return np.array(out, np.float64)


def line_measures(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of every line, its length in bytes, and where each text's lines start (and the last ends)."""
    lines = [x for t in texts for x in t.split(b"\n")]
    starts = np.concatenate([[0], np.cumsum([t.count(b"\n") + 1 for t in texts], dtype=np.int64)])
    data = np.frombuffer(b"\n".join(lines) + b"\n", np.uint8)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    at = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    out = []
    for kind in KINDS:
        member = np.zeros(256, np.int64)
        member[list(kind)] = 1
        out.append(np.add.reduceat(member[data], at) / (lengths + 1))
    hashes, words = word_hashes(lines)
    n = np.diff(words)
    same = np.zeros(len(hashes) + 1, np.int64)
    same[1:-1] = hashes[1:] == hashes[:-1]
    same[words[:-1]] = 0  # a line's first word has none before it
    total = np.concatenate([[0], np.cumsum(same[:len(hashes)])])
    out.append((total[words[1:]] - total[words[:-1]]) / np.maximum(n, 1))
    out += [repeated_lines(texts), np.minimum(lengths / np.maximum(n, 1), 30) / 10, np.log1p(lengths) / 5]
    return np.stack(out, axis=1), lengths, starts


def with_neighbours(measures: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each line's measures, those of the lines before and after it in the same text, and a constant."""
    before, after = np.zeros_like(measures), np.zeros_like(measures)
    before[1:], after[:-1] = measures[:-1], measures[1:]
    before[starts[:-1]] = 0
    after[starts[1:] - 1] = 0
    return np.concatenate([measures, before, after, np.ones((len(measures), 1))], axis=1)


def messages(own: np.ndarray, step: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds of a good line, all texts side by side.

    ``own`` holds each line's log-odds by itself, ``step[i, j]`` the weight of label j after i.
    """
    forward, backward, counts = own.copy(), np.zeros_like(own), np.diff(starts)
    order = np.argsort(-counts, kind="stable")
    first, last, counts = starts[:-1][order], starts[1:][order] - 1, counts[order]
    move = np.exp(step)
    reach = np.searchsorted(-counts, -np.arange(1, counts[0] + 1 if len(counts) else 1), "right")
    for t in range(1, len(reach)):
        at = first[:reach[t]] + t
        p = sigmoid(forward[at - 1])
        forward[at] += np.log(((1 - p) * move[0, 1] + p * move[1, 1]) / ((1 - p) * move[0, 0] + p * move[1, 0]))
        at = last[:reach[t]] - t
        p = sigmoid(own[at + 1] + backward[at + 1])
        backward[at] = np.log(((1 - p) * move[1, 0] + p * move[1, 1]) / ((1 - p) * move[0, 0] + p * move[0, 1]))
    return forward, backward


class LineField:
    """The trained random field and the calibration of documents."""

    def __init__(self, texts: list[bytes], good: np.ndarray):
        measures, lengths, starts = line_measures(texts)
        fit = np.repeat(np.arange(len(texts)) % 4 != 3, np.diff(starts))
        self.mean = measures.mean(axis=0) if len(measures) else np.zeros(measures.shape[1])
        self.scale = measures.std(axis=0) + 1e-3 if len(measures) else np.ones(measures.shape[1])
        x = with_neighbours((measures - self.mean) / self.scale, starts)
        size, n = x.shape[1], max(1, int(fit.sum()))
        label = np.repeat(good, np.diff(starts))
        alone = climb(lambda w: x.T @ ((label - sigmoid(x @ w)) * fit) / n - 1e-3 * w, size, 200, 0.1)
        label = label + (1 - label) * (sigmoid(x @ alone) > 0.5)
        chained = fit[1:] & np.repeat(np.arange(len(texts)) % 4 != 3, np.diff(starts))[:-1]
        chained[starts[1:-1] - 1] = False
        pairs = np.array([[(chained * (label[:-1] == i) * (label[1:] == j)).sum() for j in (0, 1)] for i in (0, 1)])

        def gradient(w: np.ndarray) -> np.ndarray:
            own, step = x @ w[:size], w[size:].reshape(2, 2)
            forward, backward = messages(own, step, starts)
            p, q = sigmoid(forward[:-1]), sigmoid((own + backward)[1:])
            joint = np.stack([(1 - p) * (1 - q), (1 - p) * q, p * (1 - q), p * q]) * np.exp(w[size:, None])
            expected = (joint / joint.sum(axis=0) * chained).sum(axis=1)
            lines = x.T @ ((label - sigmoid(forward + backward)) * fit)
            return np.concatenate([lines, pairs.ravel() - expected]) / n - 1e-3 * w

        w = climb(gradient, size + 4, 150, 0.1) if len(texts) else np.zeros(size + 4)
        self.weights, self.step, self.slope, self.offset = w[:size], w[size:].reshape(2, 2), 1.0, 0.0
        held = np.arange(len(texts)) % 4 == 3
        self.slope, self.offset = calibration(self.log_odds(measures, lengths, starts)[held], good[held])

    def log_odds(self, measures: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Calibrated log-odds that each text is good."""
        own = with_neighbours((measures - self.mean) / self.scale, starts) @ self.weights
        weight = lengths + 1.0
        share = (np.add.reduceat(sigmoid(sum(messages(own, self.step, starts))) * weight, starts[:-1])
                 / np.add.reduceat(weight, starts[:-1])) if len(own) else own
        share = np.clip(share, 1e-3, 1 - 1e-3)
        return self.slope * np.log(share / (1 - share)) + self.offset


def score_documents(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                    sample_rows: int = SAMPLE_ROWS, good_from: float = GOOD_FROM) -> DataFrame:
    """``doc_id, score, predicted`` for each document; labels are read where ``learn_from`` holds."""
    shared = docs.sparkSession.sparkContext.broadcast(LineField(*labelled_sample(docs, labels, sample_rows, learn_from)))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = sigmoid(shared.value.log_odds(*line_measures(texts)))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "score": found,
                                   "predicted": (found >= good_from).astype(np.int32)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def good_documents(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                   sample_rows: int = SAMPLE_ROWS, good_from: float = GOOD_FROM) -> DataFrame:
    """The documents that score as good, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(LineField(*labelled_sample(docs, labels, sample_rows, learn_from)))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield part.filter(pa.array(sigmoid(shared.value.log_odds(*line_measures(texts))) >= good_from))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """A fifth of the documents, chosen by id, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def line_quality_at(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of the documents of a data folder."""
    scored = score_documents(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
