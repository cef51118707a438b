from collections import defaultdict

import pytest

from piste.plans import details, reports, silver
from piste.sources.tables import comp_docs
from tests import brute


@pytest.fixture(scope="module")
def frames(spark, odd_dir):
    bronze = comp_docs(spark, odd_dir)
    events = silver.build_events(bronze)
    results = silver.build_results(bronze, events, fields=("drawTournResults",))
    return silver.build_competitions(bronze), events, results


@pytest.fixture(scope="module")
def expected_placings(odd_dir):
    raw = brute.rows(odd_dir, "comp_docs")
    comps = brute.competitions(raw)
    evs = brute.events(raw)
    out = []
    for key, r in brute.results(raw).items():
        places = r["details"].get("drawTournResults")
        if not isinstance(places, list):
            continue
        for p in places:
            out.append(dict(event_key=key, comp=comps.get(r["comp_id"]), event=evs[key], p=p))
    return out


def test_most_wins_matches_brute_force(frames, expected_placings):
    comps, events, results = frames
    got = {(r["name"], r["event"]): tuple(r)[2:] for r in reports.most_wins(results, comps, events).collect()}
    acc = defaultdict(lambda: [set(), set(), []])
    for row in expected_placings:
        c = row["comp"]
        if c is None or c["comp_year"] is None or c["comp_year"] < 2015 or c["category"] != "open":
            continue
        k = (row["p"].get("name"), row["event"]["short_desc"])
        acc[k][0].add(c["comp_id"])
        if row["p"].get("place") == "1":
            acc[k][1].add(c["comp_id"])
            acc[k][2].append(c["start_date"])
    expected = {k: (len(a), len(w), min(d) if d else None, max(d) if d else None)
                for k, (a, w, d) in acc.items() if w}
    assert got == expected


def test_most_wins_order(frames):
    comps, events, results = frames
    rows = reports.most_wins(results, comps, events).collect()
    keys = [(-r["tourns_won"], r["name"] or "", r["event"]) for r in rows]
    assert keys == sorted(keys)


def test_placings_match_brute_force(frames, expected_placings):
    _, _, results = frames
    got = sorted((r["event_key"], r["name"], r["place"], r["won"]) for r in details.placings(results).collect())
    exp = sorted((r["event_key"], r["p"].get("name"), r["p"].get("place"), r["p"].get("place") == "1")
                 for r in expected_placings)
    assert got == exp


def test_unrecorded_results_are_empty_lists(spark, frames, odd_dir):
    comps, events, results = frames
    got = {r["event_key"] for r in reports.unrecorded_results(results, comps, events).collect()}
    raw = brute.rows(odd_dir, "comp_docs")
    cids = set(brute.competitions(raw))
    exp = {k for k, r in brute.results(raw).items()
           if r["details"].get("drawTournResults") == [] and r["comp_id"] in cids}
    assert got == exp


def test_podium_and_career_totals_agree(frames):
    comps, events, results = frames
    podium = reports.podium_counts(results, events).collect()
    career = reports.fencer_career(results, comps).collect()
    assert sum(r["gold"] for r in podium) == sum(r["wins"] for r in career)


def test_golden_leaderboard(spark):
    # Made-up competitions: a reload (D8), a pre-2015 win, another category,
    # a '1=' place and a club named 'None Such'.
    rows = [
        ("a_load_0_9.parquet", 0, ("1", "Cup 1", "2016-03-05", "2016-03-05", "H", "open", "05/03/2016"), "1",
         [("11", "1", "open", "MF", "Men's Foil"), ("12", "2", "open", "WE", "Women's Epee")],
         "{'1': {'detailedResults': True, 'drawTournResults': [{'place': '1', 'name': 'A Reid'}, "
         "{'place': '2', 'name': \"B O'Neil\"}]}, '2': {'drawTournResults': []}}"),
        ("a_load_0_9.parquet", 0, ("2", "Cup 2", "2018-07-14", None, "H", "open", None), "1",
         [("21", "1", "open", "MF", "Men's Foil")],
         "{'1': {'drawTournResults': [{'place': '1', 'name': 'A Reid'}]}}"),
        ("b_load_0_9.parquet", 1, ("2", "Cup 2", "2018-07-14", None, "H", "open", None), "1",
         [("21", "1", "open", "MF", "Men's Foil")],
         '{"1": {"drawTournResults": [{"place": "1", "name": "B O\'Neil"}, {"place": "2", "name": "A Reid"}]}}'),
        ("a_load_0_9.parquet", 0, ("3", "Cup 3", "2014-12-31", None, "H", "open", None), "1",
         [("31", "1", "open", "MF", "Men's Foil")],
         "{'1': {'drawTournResults': [{'place': '1', 'name': 'C Tane'}]}}"),
        ("a_load_0_9.parquet", 0, ("4", "Cup 4", "2019-05-04", None, "H", "u20", None), "1",
         [("41", "1", "u20", "MF", "Men's Foil")],
         "{'1': {'drawTournResults': [{'place': '1', 'name': 'C Tane'}]}}"),
        ("a_load_0_9.parquet", 0, ("5", "Cup 5", "2015-01-01", None, "H", "open", None), "1",
         [("51", "01", "open", "MF", "Men's Foil")],
         "{'01': {'drawTournResults': [{'place': '1', 'name': 'A Reid'}, "
         "{'place': '1=', 'name': 'C Tane', 'club': 'None Such'}]}}"),
    ]
    schema = ("batch_file string, batch_seq long, cmp struct<cmp_id:string,name:string,comp_start:string,"
              "comp_end:string,host:string,category:string,date:string>, firstevent string, "
              "availEvents array<struct<event_id:string,event:string,category:string,short_desc:string,"
              "long_desc:string>>, events string")
    bronze = spark.createDataFrame(rows, schema)
    events = silver.build_events(bronze)
    results = silver.build_results(bronze, events, fields=("drawTournResults",))
    comps = silver.build_competitions(bronze)
    board = [tuple(r)[:4] for r in reports.most_wins(results, comps, events).collect()]
    assert board == [("A Reid", "MF", 3, 2), ("B O'Neil", "MF", 2, 1)]
    unrec = [tuple(r) for r in reports.unrecorded_results(results, comps, events).collect()]
    assert [u[0] for u in unrec] == ["1_12_WE"]
