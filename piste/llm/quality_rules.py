"""Quality rules: fixed rules on counts, then a linear model over hashed n-grams.

The counts of a document are exact.  Documents that pass the fixed rules are judged by a
logistic regression over hashed words, word pairs and character 3-grams.  It is trained
on at most ``SAMPLE_ROWS`` labelled rows, a quarter of which only calibrate it, and its
probability of a good document is compared with ``KEEP_FROM``.

Null and empty texts have no words and fail the rules.  Without labels, or with labels
of one kind only, the probability is that of the labels.  Repeated rows are judged each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from piste.llm.learning import calibration, climb, labelled_sample, sigmoid
from piste.llm.text import SPACES, STEP, WordCodes, covered, documents, hash_words, inside, mix, text_slices, window_hashes

SYMBOLS = b"#*$%&|<>"
FEATURES = 1 << 18
SAMPLE_ROWS = 2000
KEEP_FROM = 0.3
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def character_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 3-grams of words with a blank at either end, and where each word's begin.

    A word has as many as it has characters.
    """
    decoded = [w.decode() for w in words]
    points = np.frombuffer("".join(f" {w} " for w in decoded).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(w) for w in decoded], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(starts[-1]) + np.repeat(2 * np.arange(len(words)), lengths)
    grams = points[at] | points[at + 1] << np.uint64(21) | points[at + 2] << np.uint64(42)
    return (mix(grams) % np.uint64(FEATURES)).astype(np.int64), starts


def word_features(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs; a pair is counted at its first word."""
    pairs = mix(hashes[:-1] + STEP * hashes[1:])
    return (hashes % np.uint64(FEATURES)).astype(np.int64), (pairs % np.uint64(FEATURES)).astype(np.int64)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each text's values."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


class NgramModel:
    """Log-odds of a good document: the mean weight of its words, its pairs and its 3-grams."""

    def __init__(self, texts: list[bytes], good: np.ndarray):
        fit = np.arange(len(texts)) % 4 != 3
        rows, ids, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        table = WordCodes()
        for i in np.flatnonzero(fit):
            hashes, _ = table.look_up([texts[i]])
            if not len(hashes):
                continue
            words, pairs = word_features(hashes)
            grams, _ = character_grams(texts[i].split())
            kinds = [k for k in (words, pairs, grams) if len(k)]
            found, where = np.unique(np.concatenate(kinds), return_inverse=True)
            ids.append(found)
            values.append(np.bincount(where, np.concatenate([np.full(len(k), 1 / len(k)) for k in kinds])))
            rows.append(np.full(len(found), i))
        row, at, value = map(np.concatenate, (rows, ids, values))

        def gradient(w: np.ndarray) -> np.ndarray:
            error = np.where(fit, good - sigmoid(np.bincount(row, w[at] * value, len(texts))), 0)
            return np.bincount(at, error[row] * value, FEATURES) / len(texts) - 1e-7 * w

        self.slope, self.offset = 1.0, 0.0
        self.weights = climb(gradient, FEATURES, 120, 0.5) if len(at) else np.zeros(FEATURES)
        self.slope, self.offset = calibration(self.judge(*WordCodes(self.derive).look_up(texts))[~fit], good[~fit])

    def derive(self, words: list[bytes]) -> np.ndarray:
        """For each word: its hash, and the sum and number of its 3-grams' weights."""
        grams, starts = character_grams(words)
        return np.rec.fromarrays([hash_words(words), sums(self.weights[grams], starts), np.diff(starts)],
                                 names="hash, gram_sum, grams")

    def judge(self, found: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log-odds of each text from what was derived for its words."""
        words, pairs = word_features(found["hash"])
        n = np.diff(starts)
        pair = np.append(self.weights[pairs] * inside(starts, 2), 0.0)[:len(found)]
        score = (sums(self.weights[words], starts) / np.maximum(n, 1) + sums(pair, starts) / np.maximum(n - 1, 1)
                 + sums(found["gram_sum"], starts) / np.maximum(sums(found["grams"], starts), 1))
        return self.slope * score + self.offset


def repeated_words(hashes: np.ndarray, starts: np.ndarray, size: int = 5) -> np.ndarray:
    """Words of each text in a window of ``size`` words that the text has more than once."""
    within = inside(starts, size)
    owner = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))[:len(within)]
    keys = (window_hashes(hashes, size) ^ mix(owner + np.uint64(1)))[within]
    _, where, counts = np.unique(keys, return_inverse=True, return_counts=True)
    first = np.zeros(len(within), bool)
    first[within] = counts[where] > 1
    return sums(covered(first, size, len(hashes)), starts)


def judge_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, keep_from: float = KEEP_FROM) -> DataFrame:
    """Counts, rules and verdict for each document, with the calibrated probability."""
    model = NgramModel(*labelled_sample(docs, labels, sample_rows))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        table = WordCodes(model.derive)
        for part, texts in text_slices(batches):
            found, starts = table.look_up(texts)
            n_words, repeated = np.diff(starts), repeated_words(found["hash"], starts)
            lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
            probability = sigmoid(model.judge(found, starts))
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_words": n_words,
                "word_chars": pa.array([len(t.translate(None, SPACES).decode()) for t in texts], pa.int64()),
                "n_symbols": pa.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], pa.int64()),
                "n_dup_lines": pa.array([len(x) - len(set(x)) for x in lines], pa.int64()),
                "n_repeat_words": repeated, "base_failed": failed,
                "kept": ~failed & (probability >= keep_from), "probability": probability})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, base_failed boolean, kept boolean, probability double")


def quality_rules_at(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdicts for the documents of a data folder."""
    return judge_documents(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
