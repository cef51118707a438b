import os
import re
import tracemalloc
from collections import Counter
from math import log10
from time import process_time

import numpy as np
import pytest
from pyspark.sql import functions as F

from piste.llm import line_quality, quality_rules
from piste.llm.context_mixing import SLOTS, Mixer, score_texts, tokens, train
from piste.llm.text import documents
from tests.llm.corpus import by_id, frame, odd_texts, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_rule_counts_match_plain_python(spark):
    texts = odd_texts()
    labels = spark.createDataFrame([(7, 1), (None, 0), (8, None)], "doc_id long, quality int")
    found = by_id(quality_rules.judge_documents(frame(spark, texts), labels))
    for i, text in texts.items():
        text = text or ""
        w = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        seen = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {j for k in range(len(w) - 4) if seen[tuple(w[k:k + 5])] > 1 for j in range(k, k + 5)}
        failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert r.kept == (not failed)  # the only label is a good one


def test_rules_judge_held_out_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    learned = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 0
    found = quality_rules.judge_documents(documents(spark, folder), labels.where(learned), sample_rows=1000)
    rows = found.join(labels.where(~learned), "doc_id").where("not base_failed").collect()
    right = sum(r.kept == (r.quality == 1) for r in rows)
    assert right / len(rows) > 0.97


def test_line_quality_judges_held_out_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = line_quality.score_documents(documents(spark, folder), labels, ~line_quality.held_out(), sample_rows=1500)
    rows = found.join(labels.where(line_quality.held_out()), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_line_quality_of_odd_texts(spark):
    docs = frame(spark, odd_texts())
    labels = spark.createDataFrame([(7, 1), (10, 1), (12, 0), (21, 0), (None, 1), (6, 1), (6, 1), (2, 0)], "doc_id long, quality int")
    assert by_id(line_quality.score_documents(docs, labels)).keys() == odd_texts().keys()
    none = labels.where("false")
    assert {r.predicted for r in line_quality.score_documents(docs, none).collect()} == {1}
    kept = line_quality.good_documents(docs, none)
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_text_scores(spark):
    texts = odd_texts()
    held = F.col("doc_id") % 4 == 0
    found = by_id(score_texts(frame(spark, texts), held))
    split = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in texts.items()}
    counts = Counter(w for i, own in split.items() if i % 4 for w in own)
    total = sum(counts.values())
    for i, own in split.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r.score < 0
    assert found[8].score / found[8].n_tokens > found[17].score / found[17].n_tokens  # known words against unknown ones


def test_text_scores_depend_on_the_order_of_words(spark):
    chain = words(11, 300, 10**6).split()  # each word is followed by the same one
    texts = {i: " ".join(chain[i:i + 60]) for i in range(200)}
    texts |= {500: " ".join(chain[100:150]), 501: " ".join(chain[100:150][::-1])}
    found = by_id(score_texts(frame(spark, texts), F.col("doc_id") >= 500))
    assert found[500].base_score == pytest.approx(found[501].base_score)
    assert found[500].score > found[501].score / 3


def test_tables_are_never_whole_on_the_driver(spark):
    docs = frame(spark, {1: words(12, 500)})
    tracemalloc.start()
    try:
        train(docs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < SLOTS  # the tables have four bytes a slot


def test_texts_are_scored_in_a_few_lookups_a_byte():
    texts = [tokens(words(k, 400).encode()) for k in range(100)]
    mixer, places = Mixer([]), np.random.default_rng(1).integers(0, SLOTS, sum(len(w) + 1 for t in texts for w in t))
    mixer.learn(texts[:9])
    start = process_time()
    for _ in range(50):
        np.sort(places)
    sorting = process_time() - start
    mixer.learn(texts)
    mixer.log10(texts, np.ones(len(texts), bool))
    assert process_time() - start < 6 * sorting  # looking up each bit in each context takes nine times as long


def test_held_out_texts_cost_well_under_8_bits_a_byte(spark, folder):
    docs = documents(spark, folder).limit(1500)
    found = score_texts(docs, F.col("doc_id") % 5 == 0).where("doc_id % 5 = 0").join(docs, "doc_id")
    assert found.agg(F.sum("score") / F.sum(F.octet_length("text")) / -log10(2)).first()[0] < 3


@pytest.mark.parametrize("operator", [
    lambda d, l: score_texts(d, F.lit(False)), lambda d, l: line_quality.score_documents(d, l),
    lambda d, l: line_quality.good_documents(d, l), lambda d, l: quality_rules.judge_documents(d, l)])
def test_empty_table(spark, operator):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert operator(frame(spark, []), labels).count() == 0
