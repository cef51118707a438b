import hashlib
import zlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from piste.llm import manifest
from piste.llm.manifest import build_manifest, fold, manifest_check_at, siblings_digest
from tests.llm.corpus import frame


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root of a list of digests, and each one's siblings as (left, right) from the bottom up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = nodes[k // 2 * 2:k // 2 * 2 + 2]
            paths[i].append(("".join(run[:k % 2]), "".join(run[k % 2 + 1:])))
            at[i] = k // 2
        nodes = [sha(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows):
    """Rows of (doc_id, source, lang, n_chars, text) to (doc_id, leaf, subroot, root, path)."""
    rows = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    groups = [[(r[0], leaf(r)) for r in g] for _, g in groupby(rows, key=lambda r: r[2])]
    below = [tree([d for _, d in g]) for g in groups]
    root, above = tree([r for r, _ in below])
    return sorted(((i, d, sub, root, path + up) for g, (sub, paths), up in zip(groups, below, above)
                   for (i, d), path in zip(g, paths)), key=str)


def made_up(sizes):
    rows = [(k * 37 % 1000 + 1000 * g, None if k % 7 == 0 else f"s{k}", lang, None if k % 11 == 0 else k, None if k % 13 == 0 else f"té {k}")
            for g, (lang, n) in enumerate(sizes.items()) for k in range(n)]
    return rows


@pytest.mark.parametrize("levels", [2, 10])
@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 37, None: 5, "": 1, "é": 8, "fr": 16, "de": 17}])
def test_manifest_equals_a_plain_tree(spark, tmp_path, monkeypatch, levels, sizes):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = made_up(sizes)
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in manifest_check_at(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    chars = {r[0]: r[3] for r in rows}
    for i, digest, subroot, root, path in expected(rows):
        r = found[i]
        assert (r.leaf, r.subroot, r.root) == (digest, subroot, root)
        assert r.proof_sha256 == sha(*(left + right for left, right in path))
        assert r.verified == (zlib.crc32(str(i).encode()) % 7 != 0 or chars[i] is None) == (r.folded_root == root)


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    docs = frame(spark, [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None)])
    docs = docs.selectExpr("*", "'x' as source", "'en' as lang", "1 as position", "2 as size", "3 as kind", "4 as digest")
    found = build_manifest(docs).select("doc_id", "leaf", "root", fold(F.col("leaf"), F.col("path")).alias("again")).collect()
    rows = [(r.doc_id, "x", "en", r.n_chars, r.text) for r in docs.collect()]
    assert sorted(((r.doc_id, r.leaf) for r in found), key=str) == sorted(((r[0], r[1]) for r in expected(rows)), key=str)
    assert {r.root for r in found} == {r.again for r in found} == {expected(rows)[0][3]}


def test_empty_table(spark):
    docs = frame(spark, []).selectExpr("*", "'x' as source", "'en' as lang")
    assert build_manifest(docs).select(siblings_digest(F.col("path"))).count() == 0
