import random
import zlib
from collections import Counter, defaultdict

import pytest

from piste.llm.sharding import assign_shards, fit_tree, sharded_documents_at, write_shards
from tests.llm.corpus import frame, odd_texts, words


def corpus(spark, n=1500):
    """Documents of four languages made up for the test; a third of them have the same text."""
    rng = random.Random(4)
    rows = [(k, "a copy of one text " * 9 if k % 3 == 0 else words(k, rng.randrange(1, 300)), rng.choice(["en", "en", "fr", "de", None]),
             "hot" if k % 2 else f"s{k % 11}", k) for k in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(5)


def test_shards_hold_equal_bytes(spark):
    docs = corpus(spark)
    rows = assign_shards(docs, 13).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in rows} == {i: len(t.encode()) + 16 for i, t in texts.items()} and len(rows) == len(texts)
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append((r.slot, r.doc_id))
        sizes[r.shard] += r["size"]
    assert sorted(slots) == list(range(13))
    for found in slots.values():
        assert [s for s, _ in sorted(found)] == list(range(len(found)))
        assert sorted(found) == sorted(found, key=lambda f: f[1])
    # Each of the four cuts on the way to a shard misses its place by half a document at most.
    longest = max(r["size"] for r in rows)
    assert max(abs(s - sizes.total() / 13) for s in sizes.values()) <= 2 * longest


@pytest.mark.parametrize("seed", range(3))
def test_cut_is_the_weighted_median_of_the_widest_dimension(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.randrange(1, 500), rng.randrange(2**61), rng.randrange(2**58)) for _ in range(200)]
    tree = fit_tree(spark.createDataFrame(rows, "size long, a long, b long"), ("a", "b"), 2)
    assert tree.dimension == "a"
    half = sum(r[0] for r in rows) / 2
    misses = {cut: abs(sum(r[0] for r in rows if r[1] <= cut) - half) for _, cut, _ in rows}
    assert misses[tree.cut] == min(misses.values())


def test_size_of_a_shard_decides_their_number(spark):
    rows = assign_shards(corpus(spark, 200), target_bytes=20_000).collect()
    assert max(r.shard for r in rows) + 1 == -(-sum(r["size"] for r in rows) // 20_000)


def test_odd_rows_repeated_rows_and_clashing_columns(spark):
    rows = [*odd_texts().items(), (None, None), (None, "x y"), (1, None), (4, "one")]
    docs = frame(spark, rows).selectExpr("*", "1 as size", "2 as shard", "3 as part", "4 as key0")
    found = assign_shards(docs, 40, dimensions=("word", "n_chars")).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in rows)
    assert assign_shards(docs.limit(0), 40, dimensions=("n_chars",)).count() == 0


def test_shards_of_a_folder_and_written_shards_agree(spark, tmp_path):
    docs = corpus(spark, 300)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in sharded_documents_at(spark, str(tmp_path)).collect()}
    write_shards(spark.read.parquet(f"{tmp_path}/documents.parquet"), f"{tmp_path}/shards", 40)
    written = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert {r.doc_id: r.shard for r in written} == {i: r.shard for i, r in found.items()} and len(written) == 300
    assert all(found[r.doc_id].text_crc32 == zlib.crc32(r.text.encode()) for r in written)
