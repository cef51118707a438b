"""Language-model scores by mixing the predictions of several contexts, bit by bit.

A text is its words, letters A-Z in lower case, and one end token.  A word is spelled
byte by byte and bit by bit, up to the blank that closes it; the end token is an empty
word.  Predictors look at the last one to four bytes, at the word so far, and at the word
so far with the one or two words before it.  Only the start of the text bounds what they
see.  Each reads from a hashed table how often a zero or a one followed.  Their log-odds
are added with weights chosen by how often the word contexts were seen, and the result is
refined by what such predictions were worth.

The model runs over whole texts, three times:

1. every task counts what follows the contexts of its texts, and Spark sums the tables;
2. every task learns the weights and the refinement online; the results are averaged;
3. every document gets its score.

Texts that the model learned from are judged with each bit's own occurrence left out of
the tables, in the second step and in the third.

The base is a model of single words.  Counts of words with a share of at least one in
``FREQUENT_SHARE`` tokens, which can't be more than that many, are broadcast.  The others
are joined by word.

Null and empty texts consist of the end token.  Repeated rows are scored each.  Without
any text to learn from, all bits are equally likely.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from piste.llm.learning import sigmoid
from piste.llm.text import LOWER, STEP, documents, mix, powers, text_slices
from piste.session import ensure_checkpoint_dir

#: Context of each predictor (bytes, or from 0 down the word so far with so many words before it) and the bits of its table.
ORDERS = {1: 18, 2: 20, 3: 21, 4: 22, 0: 22, -1: 23, -2: 23}
TABLE_STARTS = np.cumsum([0, *(1 << bits for bits in ORDERS.values())])
SLOTS = int(TABLE_STARTS[-1])
BLOCK = 1 << 16
#: Half a byte is four bits, each with a node that stands for the bits before it.
HALVES = np.arange(16)
NODES = np.stack([(16 | HALVES) >> (4 - k) for k in range(4)], axis=1)
BITS = np.stack([(HALVES >> (3 - k)) & 1 for k in range(4)], axis=1).astype(bool)
SHIFTS = np.arange(3, -1, -1, dtype=np.int32)[:, None]
#: Log-odds are kept in steps of an eighth.
ODDS_STEP = np.float32(0.125)
#: Never seen, seldom, at times, often.
RARITY = np.digitize(np.arange(128), [1, 4, 32]).astype(np.uint8)
GATES = 64
LEVELS = 33
FREQUENT_SHARE = 1 << 21
SLICE_BYTES = 1 << 18
CHUNK_BYTES = 1 << 14
#: What stands before each text, so that no context reaches into another one.
START = b"\x01" * 4
#: Spreads the bits of 32-bit numbers upwards.
FACTOR = np.uint32(0x9E3779B1)
#: Tells the second halves of bytes apart by the first.
FIRST_HALVES = (mix(np.arange(1, 17, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def spelled(texts: list[list[bytes]], rarity: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The bytes to predict, some at a time: table slots by context and half, the gates, and the text's number.

    A slot is where a context's 16 places start, plus the half.  ``texts`` are lists of words
    that end with the end token.  With ``rarity``, how often each context was seen, bytes are put in
    the order of their gates.
    """
    texts = [START + b" ".join([*words, b""]) for words in texts]
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    closes, predicted = data == 32, np.ones(len(data), bool)
    for k in range(len(START)):
        closes[begins + k], predicted[begins + k] = True, False
    recent = np.zeros(len(data), np.uint32)  # the last four bytes
    for k in range(1, 5):
        recent[k:] |= data[:-k].astype(np.uint32) << np.uint32(8 * k - 8)
    power, back = powers(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(7)) * power[:len(data)])])
    ends = np.flatnonzero(closes)
    starts = np.concatenate([[0], ends[:-1] + 1])
    before, unit = total[starts], back[starts]
    last = np.concatenate([np.zeros(2, np.uint64), mix((total[ends] - before) * unit)])
    last, last_two = (x.astype(np.uint32) for x in (last[1:-1], mix(last[1:-1] + STEP * last[:-2])))
    word = np.cumsum(closes) - closes
    predicted = np.flatnonzero(predicted)
    for first in range(0, len(predicted), CHUNK_BYTES):
        at = predicted[first:first + CHUNK_BYTES]
        of = word[at]
        so_far = (total[at] - before[of]) * unit[of]
        so_far = ((so_far ^ (so_far >> np.uint64(32))) * STEP >> np.uint64(32)).astype(np.uint32)
        contexts, gate = {0: so_far, -1: so_far ^ last[of], -2: so_far ^ last_two[of]}, np.zeros(len(at), np.uint8)
        if rarity is not None:
            for (order, bits), start in zip(ORDERS.items(), TABLE_STARTS.tolist()):
                if order <= 0:
                    seen = rarity[start // 16:].take(contexts[order] >> np.uint32(36 - bits))
                    # A longer context can't be more frequent, but where two share a place it may look so.
                    gate = 4 * gate + np.minimum(seen, gate & 3 if order else 3)
            by_gate = gate.argsort(kind="stable")
            at, gate, contexts = at[by_gate], gate[by_gate], {k: c[by_gate] for k, c in contexts.items()}
        value, bytes_before = data[at], recent[at]
        halves = (value >> 4).astype(np.uint32), (value & 15).astype(np.uint32)
        after = FIRST_HALVES[value >> 4]
        slots = np.empty((len(ORDERS), 2, len(at)), np.uint32)
        for (order, bits), start, own in zip(ORDERS.items(), TABLE_STARTS.astype(np.uint32), slots):
            context = contexts[order] if order <= 0 else (bytes_before << np.uint32(32 - 8 * order)) * FACTOR
            for out, hashed, half in zip(own, (context, (context ^ after) * FACTOR), halves):
                np.right_shift(hashed, np.uint32(36 - bits), out=out)
                out <<= np.uint32(4)
                out += half + start
        yield slots.view(np.int32), gate, owner[at]


def predictions(counts: np.ndarray) -> np.ndarray:
    """The bytes of a block of the tables, from how often each half followed its contexts.

    For each slot, the log-odds of a one at the half's four nodes with the half itself left out;
    for each node, its log-odds; for each context, how often it was seen without and with its own.
    """
    sides = np.zeros((2, len(counts) // 16, 16), np.float32)
    for n in (1, 2, 4, 8):
        sides[:, :, n:2 * n] = counts.reshape(-1, n, 2, 8 // n).sum(3).transpose(2, 0, 1)
    zeros, ones = sides
    pairs = (zeros, ones), (np.maximum(zeros - 1, 0), ones), (zeros, np.maximum(ones - 1, 0))
    odds, less_zero, less_one = (
        np.clip(np.rint(np.log((b + np.float32(0.1)) / (a + np.float32(0.1))) / ODDS_STEP), -127, 127).astype(np.int8) for a, b in pairs)
    left_out = np.where(BITS, less_one[:, NODES], less_zero[:, NODES])
    seen = np.minimum(zeros[:, 1] + ones[:, 1], 127).astype(np.int64)
    parts = left_out, odds, RARITY[np.maximum(seen - 1, 0)], RARITY[seen]
    return np.concatenate([p.ravel().view(np.uint8) for p in parts])


class Mixer:
    """Predictions by table slot, the weights of each gate, and the refinement.

    The gate of a byte tells how often each of the three word contexts was seen.  Each of its
    bits has weights of its own.  ``packed`` are the numbered blocks of the tables, compressed,
    which every executor gets a copy of.
    """

    def __init__(self, packed: list[tuple[int, bytes]]):
        self.left_out, self.odds = np.zeros((SLOTS, 4), np.int8), np.zeros(SLOTS, np.int8)
        self.rarity = np.zeros((2, SLOTS // 16), np.uint8)
        tables = [t.reshape(SLOTS // BLOCK, -1).view(np.uint8) for t in (self.left_out, self.odds, *self.rarity)]
        ends = np.cumsum([t.shape[1] for t in tables])
        for k, values in packed:
            parts = np.split(np.frombuffer(pa.decompress(values, int(ends[-1]), "zstd"), np.uint8), ends[:-1])
            for table, part in zip(tables, parts):
                table[k] = part
        self.weights = np.full((GATES, 2, 4, len(ORDERS)), 0.2 * ODDS_STEP)
        self.curvature = np.tile(np.eye(len(ORDERS)) / ODDS_STEP ** 2, (GATES, 2, 4, 1, 1))
        self.refined = np.zeros((3, GATES, LEVELS))

    def mixed(self, texts: list[list[bytes]], own: bool) -> Iterator[tuple[np.ndarray, ...]]:
        """For some bytes at a time: the text's number, gates, and where each gate's bytes end; then, by half
        and bit, the log-odds by context, the bits, and the mixed log-odds.

        ``own``: whether the texts are in the tables themselves.
        """
        for slots, gate, of in spelled(texts, self.rarity[0 if own else 1]):
            half = slots[0] & 15
            if own:
                found = self.left_out.view(np.uint32).ravel().take(slots).view(np.int8).reshape(*slots.shape, 4)
            else:
                found = self.odds.take((slots - half)[..., None] + NODES[half])
            inputs = np.empty((2, 4, len(ORDERS), len(of)), np.float32)
            inputs[:] = found.transpose(1, 3, 0, 2)
            ends, odds = np.searchsorted(gate, np.arange(GATES + 1)), np.empty((2, 4, 1, len(of)), np.float32)
            weights = self.weights.astype(np.float32)[..., None, :]
            for g in np.flatnonzero(np.diff(ends)):
                at = slice(ends[g], ends[g + 1])
                np.matmul(weights[g], inputs[..., at], out=odds[..., at])
            yield of, gate, ends, inputs, (half[:, None] >> SHIFTS & 1).astype(np.float32), odds[:, :, 0]

    def learn(self, texts: list[list[bytes]]) -> None:
        """Online Newton steps over texts that are in the tables."""
        for _, gate, ends, inputs, bits, odds in self.mixed(texts, own=True):
            chance = sigmoid(odds)
            cell = cells(gate, odds).ravel()
            for total, value in zip(self.refined, (None, bits.ravel(), chance.ravel())):
                total += np.bincount(cell, value, GATES * LEVELS).reshape(total.shape)
            # Bits that seem certain count as well, so that a few surprises among them never move the weights too far.
            slope = np.maximum(chance * (1 - chance), np.float32(0.01))
            error, sloped = (bits - chance)[..., None], inputs * slope[:, :, None]
            gates, slopes = np.flatnonzero(np.diff(ends)), []
            for g in gates:
                at = slice(ends[g], ends[g + 1])
                self.curvature[g] += sloped[..., at] @ inputs[..., at].swapaxes(2, 3)
                slopes.append(inputs[..., at] @ error[:, :, at])
            self.weights[gates] += np.linalg.solve(self.curvature[gates], np.stack(slopes))[..., 0]

    def log10(self, texts: list[list[bytes]], learned: np.ndarray) -> np.ndarray:
        """Log-probability of each text; ``learned``: which texts are in the tables."""
        found, corrections = np.zeros(len(texts)), self.corrections().astype(np.float32).ravel()
        for own in (True, False):
            chosen = np.flatnonzero(learned == own)
            for of, gate, _, _, bits, odds in self.mixed([texts[i] for i in chosen], own) if len(chosen) else ():
                odds += corrections.take(cells(gate, odds))
                # One over the chance of what came, at most 10 million for each bit.
                odds *= 1 - 2 * bits
                against = 1 + np.exp(np.clip(odds, -16, 16, out=odds), out=odds)
                found[chosen] -= np.bincount(of, np.log10(against.prod(axis=1)).sum(axis=0), len(chosen))
        return found

    def corrections(self) -> np.ndarray:
        """What to add to mixed log-odds of each gate and level: how far the outcomes were from the predictions."""
        n, ones, expected = self.refined
        return np.log((ones + 20) / (expected + 20)) - np.log((n - ones + 20) / (n - expected + 20))


def cells(gate: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """The cell of the refinement that mixed log-odds fall on, by gate and level."""
    level = odds * np.float32(2)
    np.clip(np.rint(level, out=level), -(LEVELS // 2), LEVELS // 2, out=level)
    level += gate * np.float32(LEVELS) + np.float32(LEVELS // 2)
    return level.astype(np.int64)


def tokens(text: bytes) -> list[bytes]:
    """The words of a text and the end token."""
    return [*text.translate(LOWER).split(), b""]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, count`` of every distinct word of the texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def take() -> pa.RecordBatch:
            out = pa.record_batch({"word": pa.array([*found], pa.binary()).cast(pa.string()), "count": pa.array(found.values(), pa.int64())})
            found.clear()
            return out

        for _, texts in text_slices(batches):
            for text in texts:
                found.update(tokens(text))
            if len(found) > 500_000:
                yield take()
        yield take()

    return docs.select("text").mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def train(docs: DataFrame) -> Callable[[], Mixer]:
    """Learn the model from all texts; returns what opens it inside a task."""
    docs = docs.select("text")

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, one = np.zeros(SLOTS, np.uint32), np.uint32(1)
        for _, texts in text_slices(batches, SLICE_BYTES):
            for slots, *_ in spelled([tokens(t) for t in texts]):
                np.add.at(counts, slots.ravel(), one)
        for k, values in enumerate(counts.reshape(-1, BLOCK)):
            if most := values.max():
                values = values.astype(np.min_scalar_type(most))
                yield pa.record_batch({"block": pa.array([k], pa.int32()), "kind": [values.dtype.str], "values": [pa.compress(values.tobytes(), "zstd", asbytes=True)]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks are compressed where they are summed, so the tables are never whole on the driver."""
        counts = np.zeros(BLOCK)
        for batch in batches:
            block = batch.column("block")[:1]
            for kind, values in zip(batch.column("kind").to_pylist(), batch.column("values")):
                counts += np.frombuffer(pa.decompress(values.as_buffer(), BLOCK * np.dtype(kind).itemsize, "zstd"), kind)
        yield pa.record_batch({"block": block, "values": [pa.compress(predictions(counts), "zstd", asbytes=True)]})

    packed = (docs.mapInArrow(fill, "block int, kind string, values binary")
              .groupBy("block").applyInArrow(pack, "block int, values binary").checkpoint())
    # Fetched by partition, so the driver holds no further copies of them.
    shared = docs.sparkSession.sparkContext.broadcast([(r["block"], r["values"]) for r in packed.toLocalIterator()])

    def tune(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer(shared.value)
        for _, texts in text_slices(batches, SLICE_BYTES):
            mixer.learn([tokens(t) for t in texts])
        seen = mixer.refined[0].sum(1)
        values = np.concatenate([(mixer.weights.T * seen).T.ravel(), mixer.refined.ravel()])
        yield pa.record_batch({"place": np.arange(len(values), dtype=np.int32), "value": values})

    sums = docs.mapInArrow(tune, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    learned = sums.sort_values("place").value.to_numpy()

    def opened() -> Mixer:
        mixer = Mixer(shared.value)
        if len(learned):
            weights, refined = np.split(learned, [mixer.weights.size])
            mixer.refined = refined.reshape(mixer.refined.shape)
            seen = mixer.refined[0].sum(1)
            mixer.weights[seen > 0] = (weights.reshape(mixer.weights.shape).T / np.maximum(seen, 1)).T[seen > 0]
        return mixer

    return opened


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every document, learning from those where ``held_out`` isn't true.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``; the base is a
    word model with one added to each count.  Scores are log10 probabilities.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learned = docs.where("not held_out")
    words = word_counts(learned).checkpoint()
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    opened = train(learned)
    unseen = -float(np.log10(total + distinct + 1))
    words = words.withColumn("base", F.log10(F.col("count") + 1) + unseen)
    frequent = {r.word.encode(): r.base for r in words.where(F.col("count") >= total / FREQUENT_SHARE).toLocalIterator()}
    common = spark.sparkContext.broadcast(frequent)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the score and the sums over frequent words for each document, and one for each of its other words."""
        mixer, table, row = opened(), common.value, TaskContext.get().partitionId() << 40
        for part, texts in text_slices(batches, SLICE_BYTES):
            out, split = [], [tokens(t) for t in texts]
            scores = mixer.log10(split, ~np.array(part.column("held_out").to_pylist(), bool))
            for doc, found, score in zip(part.column("doc_id").to_pylist(), split, scores.tolist()):
                row += 1
                known = [b for b in map(table.get, found) if b is not None]
                rest = Counter(w for w in found if w not in table) if len(known) < len(found) else {}
                # A blank and the row's number is no word, so it finds no partner and keeps tasks even.
                out.append((row, doc, f" {row}".encode(), 0, len(known), sum(known), score))
                out += [(row, None, w, n, 0, 0.0, 0.0) for w, n in rest.items()]
            rows, ids, found, n, known, base, scores = zip(*out)
            yield pa.record_batch({
                "row": rows, "doc_id": pa.array(ids, part.column("doc_id").type), "word": pa.array(found, pa.binary()).cast(pa.string()),
                "n": n, "known_n": known, "base_sum": pa.array(base, pa.float64()), "score": scores})

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.mapInArrow(add_up, f"row long, doc_id {kind}, word string, n long, known_n long, base_sum double, score double")
    return (parts.join(words, "word", "left").select(
                "row", "doc_id", (F.col("known_n") + F.col("n")).alias("n_tokens"),
                F.when(F.col("count").isNull(), F.col("known_n")).otherwise(F.col("n")).alias("n_known"),
                (F.col("base_sum") + F.col("n") * F.coalesce("base", F.lit(unseen))).alias("base_sum"), "score")
            .groupBy("row").agg(
                F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                F.lit(total).cast("long").alias("train_tokens"), F.sum("base_sum").alias("base_score"), F.sum("score").alias("score"))
            .drop("row"))


def held_out() -> Column:
    """A seventh of the documents, chosen by id, that the model never learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def text_scores_at(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of the documents of a data folder."""
    found = score_texts(documents(spark, root), held_out())
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")
