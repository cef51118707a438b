import json
import threading
from contextlib import contextmanager, suppress
from pathlib import Path

import numpy as np

from piste import schemas
from piste.operators import graph
from piste.operators.graph import connected_components, pagerank, rank_desc
from piste.plans.ratings import club_strength, fencer_components, fencer_strength_rank


def test_components_on_a_small_graph(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node string")
    edges = spark.createDataFrame([("a", "b"), ("c", "b"), ("d", "e"), ("f", "f")], "src string, dst string")
    got = {r["node"]: r["label"] for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f", "g": "g"}


def brute_pagerank(names, edges, d=0.85):
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0)
        new = (1 - d) / n + d * (m @ flow + r[out == 0].sum() / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    return {name: r[i] for name, i in idx.items()}


def test_pagerank_matches_dense_power_iteration(spark):
    names = ["a", "b", "c", "d", "e"]
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("d", "a", 3.0), ("a", "c", 1.0)]
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    e = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r["node"]: r["score"] for r in pagerank(nodes, e).collect()}
    expected = brute_pagerank(names, edges)
    for k in names:
        assert abs(got[k] - expected[k]) < 1e-10
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_pagerank_needs_few_steps_when_many_are_apart(spark):
    """Two cycles that never meet: plain iteration takes some 170 steps."""
    edges = [(f"{c}{i}", f"{c}{j}", 1.0 + i) for c in "ab" for i in range(5) for j in ((i + 1) % 5, (i + 2) % 5)] + [("x", "a0", 1.0)]
    names = sorted({n for s, t, _ in edges for n in (s, t)})
    found = pagerank(spark.createDataFrame([(n,) for n in names], "node string"),
                     spark.createDataFrame(edges, "src string, dst string, weight double"), max_iter=80)
    expected = brute_pagerank(names, edges)
    assert all(abs(r["score"] - expected[r["node"]]) < 1e-12 for r in found.collect())


@contextmanager
def shuffle_files(spark):
    """The size of each shuffle file written meanwhile; they are looked for all the time, as Spark clears old ones away."""
    folders = list(spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirsString())
    sizes, done = {}, threading.Event()

    def files():
        return (f for folder in folders for f in Path(folder).rglob("shuffle_*.data"))

    earlier = {f.name for f in files()}

    def look():
        while not done.wait(0.05):
            for file in files():
                with suppress(FileNotFoundError):
                    if file.name not in earlier:
                        sizes[file.name] = file.stat().st_size

    look_on = threading.Thread(target=look)
    look_on.start()
    try:
        yield sizes
    finally:
        done.set()
        look_on.join()


def test_pagerank_steps_shuffle_little(spark, monkeypatch):
    """A random graph in several blocks: no names and no past scores may travel with every step."""
    monkeypatch.setattr(graph, "BLOCK_NODES", 400, raising=False)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    random = np.random.default_rng(5)
    names = [f"made-up fencer {i}" for i in range(1500)]
    edges = [(names[a], names[b], float(w)) for a, b, w in zip(*random.integers(0, 1500, (2, 6000)), random.integers(1, 5, 6000)) if a != b]
    try:
        with shuffle_files(spark) as sizes:
            found = pagerank(spark.createDataFrame([(n,) for n in names], "node string"),
                             spark.createDataFrame(edges, "src string, dst string, weight double")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = brute_pagerank(names, edges)
    assert len(found) == 1500 and all(abs(r["score"] - expected[r["node"]]) < 1e-12 for r in found)
    assert sum(sizes.values()) < 400 * len(edges)


def test_rank_ties_share_the_smaller_rank(spark):
    df = spark.createDataFrame([("a", 0.5), ("b", 0.3), ("c", 0.3), ("d", 0.1)], "name string, score double")
    got = {r["name"]: r["rank"] for r in rank_desc(df, "score").collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 4}


def test_fencer_graph_jobs_on_head_to_head(spark):
    # Made-up pool records between four fencers.
    h2h = spark.createDataFrame(
        [("A", "B", 2, 2), ("B", "A", 2, 0), ("C", "D", 1, 1), ("D", "C", 1, 0), ("B", "C", 1, 0), ("C", "B", 1, 1)],
        "name string, opponent_name string, bouts long, wins long")
    comps = {r["name"]: (r["component"], r["size"]) for r in fencer_components(h2h).collect()}
    assert comps == {n: ("A", 4) for n in "ABCD"}
    ranks = fencer_strength_rank(h2h).collect()
    scores = {r["name"]: r["score"] for r in ranks}
    expected = brute_pagerank(["A", "B", "C", "D"], [("B", "A", 2.0), ("D", "C", 1.0), ("B", "C", 1.0)])
    for k, v in expected.items():
        assert abs(scores[k] - v) < 1e-10


def test_club_strength_matches_a_dense_solution_for_each_year(spark):
    """Made-up pools of two years; F beats everyone in 2019 and nobody knows G's club."""
    years = {2018: [("A", "B", True), ("B", "C", True), ("C", "A", True), ("A", "D", True)],
             2019: [("F", "A", True), ("F", "B", True), ("A", "B", False), ("G", "A", False)]}
    clubs = {2018: [("A", "X"), ("A", "X"), ("A", "Y"), ("B", "X"), ("C", ""), ("D", None), ("Z", "X")],
             2019: [("F", "Y"), ("A", "X"), (None, "X"), ("G", None)]}
    rows = []
    for year, bouts in years.items():
        poules = {str(i): {"1": {"name": a, "matches": {"2": "V5" if won else "D2"}},
                           "2": {"name": b, "matches": {"1": "D2" if won else "V5"}}} for i, (a, b, won) in enumerate(bouts)}
        rows.append((json.dumps({"event_key": str(year), "comp_id": year, "comp_year": year, "drawPouleRound": {"poules": poules},
                                 "drawTournResults": [{"name": n, "club": c} for n, c in clubs[year]]}),))
    details = schemas.event_details(("drawPouleRound", "drawTournResults")).simpleString()[len("struct<"):-1]
    results = spark.createDataFrame(rows, "j string").selectExpr(
        f"from_json(j, 'struct<event_key:string,comp_id:int,comp_year:int,{details}>') r").select("r.*")

    got = {(r["club"], r["comp_year"]): (r["fencers"], r["mean_strength"]) for r in club_strength(results).collect()}
    strength = {}
    for year, bouts in years.items():
        names = sorted({n for a, b, _ in bouts for n in (a, b)})
        scores = brute_pagerank(names, [(b, a, 1.0) if won else (a, b, 1.0) for a, b, won in bouts])
        strength[year] = {n: s * len(names) for n, s in scores.items()}
    old, new = strength[2018], strength[2019]
    expected = {("X", 2018): (2, (old["A"] + old["B"]) / 2), ("Y", 2018): (1, old["A"]),
                ("Y", 2019): (1, new["F"]), ("X", 2019): (1, new["A"])}
    assert got.keys() == expected.keys()
    for key, (fencers, mean) in expected.items():
        assert got[key][0] == fencers and abs(got[key][1] - mean) < 1e-8
