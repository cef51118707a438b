import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from piste.llm.bloom import repeated_keys
from piste.llm.exact_copies import drop_copies, mark_copies
from piste.llm.near_copies import drop_near_copies, may_link, near_copies, parity
from piste.llm.text import distinct
from tests.llm.corpus import by_id, frame, odd_texts, words

SPACE = re.compile(r"[\x20\x09-\x0D]")


def test_copies_match_brute_force(spark):
    texts = odd_texts()
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[SPACE.sub("", t or "")].append(i)
    found = by_id(mark_copies(frame(spark, texts)))
    assert len(found) == len(texts)
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (keep, len(ids), i == keep)
            assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_drop_copies_keeps_one_of_each_and_all_columns(spark):
    docs = frame(spark, odd_texts())
    kept = {i for i, r in by_id(mark_copies(docs)).items() if r.kept}
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(kept)


def test_repeated_rows_and_missing_ids_keep_exactly_one(spark):
    docs = frame(spark, [(1, "a b"), (1, "a b"), (None, "ab"), (None, "alone")])
    rows = mark_copies(docs).collect()
    assert sorted((r.group_size, r.kept) for r in rows) == [(1, True), (3, False), (3, False), (3, True)]
    assert drop_copies(docs).count() == 2


def test_filter_never_misses_a_repeated_key(spark):
    keys = np.random.default_rng(5).integers(0, 1 << 63, 40_000, dtype=np.uint64)
    table = spark.createDataFrame(pa.table({"k": np.concatenate([keys, keys[:500]]).view(np.int64)})).repartition(7)
    found = repeated_keys(table, lambda batches: (b.column("k").to_numpy().view(np.uint64) for b in batches), 40_500)
    assert found(keys[:500]).all()
    assert found(keys[500:]).mean() < 0.02


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def components(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return sets, label


def chain_of_versions():
    """Each version changes a little of the one before, so the ends of the chain are unlike."""
    now, out = words(20, 200).split(), {}
    for i in range(12):
        out[100 + i] = " ".join(now)
        now[i * 15 + 3] = f"new{i}"
        now[i * 15 + 9] = f"other{i}"
    return out


def test_near_copies_match_brute_force(spark):
    passage = words(30, 40)
    texts = odd_texts() | chain_of_versions() | {200 + i: passage + " " + words(40 + i, 12 + i) for i in range(25)}
    sets, label = components(texts)
    found = by_id(near_copies(frame(spark, texts).repartition(5)))
    assert {i: r.component_id for i, r in found.items()} == label
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    left = drop_near_copies(frame(spark, texts))
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, c in label.items() if i == c)


@pytest.mark.parametrize("operator", [mark_copies, drop_copies, near_copies, drop_near_copies])
def test_empty_table(spark, operator):
    assert operator(frame(spark, [])).count() == 0


def test_dropping_near_copies_goes_by_row(spark):
    text, other = words(31, 60), words(32, 60)
    rows = [(1, text), (2, text + " more"), (2, other), (None, text), (None, words(33, 60)), (None, words(33, 60) + " more"), (None, None)]
    left = drop_near_copies(frame(spark, rows)).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:20]) for r in left) == sorted(
        [(1, text[:20]), (2, other[:20]), (0, words(33, 60)[:20]), (0, "")])


def test_sketches_never_rule_out_a_link():
    rng = np.random.default_rng(8)
    for size in (1, 5, 40, 700, 5000):
        for share in (0.5, 0.79, 0.8, 0.81, 1.0):
            pool = distinct(rng.integers(0, 1 << 63, 2 * size + 2, dtype=np.uint64))
            same = round(size * share)
            x, y = pool[:size], np.concatenate([pool[:same], pool[size:size + rng.integers(0, size - same + 1)]])
            both = len(np.intersect1d(x, y))
            if 100 * both >= 80 * (len(x) + len(y) - both):
                assert may_link(parity(x), parity(y), len(x) + len(y))
    x, y = rng.integers(0, 1 << 63, (2, 600), dtype=np.uint64)
    assert not may_link(parity(x), parity(y), 1200)
