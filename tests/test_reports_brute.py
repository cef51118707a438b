"""Reports and diagnostics against plain-Python statements of their rules."""

from collections import Counter, defaultdict

import pytest

from piste.plans import details, documents, reports, silver
from piste.sources.tables import comp_docs
from tests import brute


@pytest.fixture(scope="module")
def bronze(spark, odd_dir):
    return comp_docs(spark, odd_dir)


@pytest.fixture(scope="module")
def raw(odd_dir):
    return brute.rows(odd_dir, "comp_docs")


@pytest.fixture(scope="module")
def silver_frames(bronze):
    events = silver.build_events(bronze)
    return (silver.build_competitions(bronze), events,
            silver.build_results(bronze, events, fields=("drawTournResults",)))


def test_listed_without_details(bronze, raw):
    got = {r["event_key"]: r["reason"] for r in documents.listed_without_details(bronze).collect()}
    latest = brute.latest(raw)
    res = brute.results(raw)
    exp = {}
    for key, e in brute.events(raw).items():
        if key in res:
            continue
        doc = latest.get(e["comp_id"])
        if doc is None:
            exp[key] = "no_competition"
        elif not brute.is_event_map(brute.parse_events(doc["events"])):
            exp[key] = "unparsed"
        else:
            exp[key] = "no_entry"
    assert got == exp


def test_orphan_event_details(bronze, raw):
    got = {(r["comp_id"], r["map_key"]): r["placings"] for r in documents.orphan_event_details(bronze).collect()}
    listed = {(e["comp_id"], e["event_num"]) for e in brute.events(raw).values()}
    exp = {}
    for cid, doc in brute.latest(raw).items():
        value = brute.parse_events(doc["events"])
        if not brute.is_event_map(value):
            continue
        for k, d in value.items():
            if (cid, brute.as_int(str(k))) not in listed:
                places = d.get("drawTournResults")
                exp[(cid, k)] = len(places) if isinstance(places, list) else None
    assert got == exp


def test_event_parse_failures_counts(bronze, raw):
    got = {r["batch_file"]: (r["docs"], r["no_text"], r["failed"], r["entries"])
           for r in documents.event_parse_failures(bronze).collect()}
    exp = defaultdict(lambda: [0, 0, 0, 0])
    for r in raw:
        row = exp[r["batch_file"]]
        row[0] += 1
        if r["events"] is None:
            row[1] += 1
            continue
        value = brute.parse_events(r["events"])
        if brute.is_event_map(value):
            row[3] += len(value)
        else:
            row[2] += 1
    assert got == {k: tuple(v) for k, v in exp.items()}


def test_field_nulls_flag_wrong_shapes(spark):
    # Made-up texts: a list where the standings map belongs, a quoted pos, a list for a fencer's matches.
    texts = ["{'1': {'drawPouleResults': [], 'drawTournResults': []}}",
             "{'1': {'drawTableaux': {'T8': {'tableau_data': [{'name': 'A', 'pos': '3'}], 'tab_size': 8}}}}",
             "{'1': {'drawTableaux': {'T8': {'tableau_data': [{'name': 'A', 'pos': 3}], 'tab_size': 8}}}}",
             "{'1': {'drawTournResults': None}}",
             "{'1': {'drawPouleRound': {'poules': {'1': {'a': {'matches': [], 'name': 'A'}}}}}}"]
    bronze = spark.createDataFrame([("f", t) for t in texts], "batch_file string, events string")
    row = documents.event_parse_failures(bronze).first()
    assert (row["docs"], row["failed"], row["entries"], row["field_nulls"]) == (5, 0, 5, 3)


def test_normalize_event_text_parses_flag(bronze, raw):
    got = {r["events"]: r["parses"] for r in documents.normalize_event_text(bronze).collect()}
    exp = {r["events"]: brute.parse_events(r["events"]) is not None for r in raw if r["events"] is not None}
    assert got == exp


def test_competitions_per_year_and_hosts(silver_frames, raw):
    comps, events, results = silver_frames
    bc = brute.competitions(raw)
    evs = brute.events(raw)
    res = brute.results(raw)
    per_comp = defaultdict(lambda: [0, 0, 0])
    for e in evs.values():
        per_comp[e["comp_id"]][0] += 1
    for r in res.values():
        places = r["details"].get("drawTournResults")
        if isinstance(places, list) and places:
            per_comp[r["comp_id"]][1] += 1
            per_comp[r["comp_id"]][2] += len(places)
    exp = defaultdict(lambda: [0, 0, 0, 0])
    for cid, c in bc.items():
        row = exp[(c["comp_year"], c["category"])]
        row[0] += 1
        for i in range(3):
            row[i + 1] += per_comp[cid][i]
    got = {(r["comp_year"], r["category"]): tuple(r)[2:] for r in
           reports.competitions_per_year(comps, events, results).collect()}
    assert got == {k: tuple(v) for k, v in exp.items()}
    hosts = {r["host"]: (r["competitions"], r["events"], r["recorded_share"]) for r in
             reports.host_stats(comps, events, results).collect()}
    exp_h = defaultdict(lambda: [0, 0, 0])
    for cid, c in bc.items():
        exp_h[c["host"]][0] += 1
        exp_h[c["host"]][1] += per_comp[cid][0]
        exp_h[c["host"]][2] += per_comp[cid][1]
    for h, (n, ev, rec) in exp_h.items():
        assert hosts[h][:2] == (n, ev)
        assert hosts[h][2] == (pytest.approx(rec / ev) if ev else None)


def test_field_size_medians(silver_frames, raw):
    comps, events, results = silver_frames
    bc = brute.competitions(raw)
    evs = brute.events(raw)
    sizes = defaultdict(list)
    for key, r in brute.results(raw).items():
        places = r["details"].get("drawTournResults")
        if isinstance(places, list) and places and r["comp_id"] in bc:
            sizes[(evs[key]["short_desc"], bc[r["comp_id"]]["category"])].append(len(places))
    got = {(r["short_desc"], r["category"]): (r["events"], r["min_size"], r["max_size"], r["median_size"])
           for r in reports.field_size_stats(results, events, comps).collect()}
    exp = {k: (len(v), min(v), max(v), sorted(v)[(len(v) - 1) // 2]) for k, v in sizes.items()}
    assert got == exp


def test_uid_reports(silver_frames, raw):
    comps, events, results = silver_frames
    rows = brute.placing_rows(raw)
    names = defaultdict(set)
    count = Counter()
    for _, _, _, p in rows:
        if p.get("uid") is not None:
            count[p["uid"]] += 1
            if p.get("name") is not None:
                names[p["uid"]].add(p["name"])
    got = {r["uid"]: (r["placings"], r["names"], list(r["variants"])) for r in
           reports.uid_name_variants(results).collect()}
    assert got == {u: (count[u], len(names[u]), sorted(names[u])) for u in count}
    by_name = defaultdict(set)
    for _, _, _, p in rows:
        if p.get("name") is not None and p.get("uid") is not None:
            by_name[p["name"]].add(p["uid"])
    got_ns = {r["name"] for r in reports.namesake_report(results).collect()}
    assert got_ns == {n for n, u in by_name.items() if len(u) >= 2}


def test_club_changes(silver_frames, raw):
    comps, events, results = silver_frames
    bc = brute.competitions(raw)
    per_uid = defaultdict(list)
    for key, cid, idx, p in brute.placing_rows(raw):
        c = bc.get(cid)
        if c is None or c["start_date"] is None or p.get("uid") is None or p.get("club") is None:
            continue
        per_uid[p["uid"]].append(((c["start_date"], key, idx), p["club"]))
    exp = {}
    for uid, items in per_uid.items():
        clubs = {club for _, club in items}
        if len(clubs) >= 2:
            exp[uid] = (len(clubs), min(items)[1], max(items)[1])
    got = {r["uid"]: (r["clubs"], r["first_club"], r["last_club"]) for r in
           reports.club_changes(results, comps).collect()}
    assert got == exp


def test_tableau_slots(spark, bronze, raw):
    res = silver.build_results(bronze, fields=("drawTableaux",))
    got = sorted((r["event_key"], r["round"], r["slot"], r["name"], r["bye"]) for r in
                 details.tableau_bouts(res).collect())
    exp = []
    for key, r in brute.results(raw).items():
        tabs = r["details"].get("drawTableaux")
        if not isinstance(tabs, dict):
            continue
        for rnd, t in tabs.items():
            data = t.get("tableau_data") if isinstance(t, dict) else None
            if not isinstance(data, list):
                continue
            for i, s in enumerate(data):
                partner = i ^ 1
                pname = data[partner].get("name") if partner < len(data) else None
                exp.append((key, rnd, i + 1, s.get("name"), s.get("name") is None or pname is None))
    assert got == sorted(exp)


def test_date_consistency(silver_frames, raw):
    from datetime import datetime

    def shown(text):
        if text is None:
            return None
        for fmt in ("%d/%m/%Y", "%d %b %Y"):
            try:
                return datetime.strptime(text, fmt).date()
            except ValueError:
                pass
        return None

    comps, _, _ = silver_frames
    got = {r["comp_id"]: (r["display_date"], r["issue"]) for r in reports.date_consistency(comps).collect()}
    exp = {}
    for cid, c in brute.competitions(raw).items():
        d = shown(c["comp_display_date"])
        if c["start_date"] is None:
            issue = "no_start"
        elif c["end_date"] is not None and c["end_date"] < c["start_date"]:
            issue = "end_before_start"
        elif d is None:
            issue = "display_unreadable"
        elif d != c["start_date"]:
            issue = "display_differs"
        else:
            continue
        exp[cid] = (d, issue)
    assert got == exp


def _context_rows(raw):
    bc = brute.competitions(raw)
    evs = brute.events(raw)
    out = []
    for key, cid, idx, p in brute.placing_rows(raw):
        if cid in bc:
            out.append((key, bc[cid], evs[key], idx, p))
    return out


def test_most_wins_by_uid(silver_frames, raw):
    comps, events, results = silver_frames
    acc = defaultdict(lambda: [set(), set(), [], Counter()])
    for key, c, e, idx, p in _context_rows(raw):
        if c["comp_year"] is None or c["comp_year"] < 2015 or c["category"] != "open" or p.get("uid") is None:
            continue
        a = acc[(p["uid"], e["short_desc"])]
        a[0].add(c["comp_id"])
        if p.get("place") == "1":
            a[1].add(c["comp_id"])
            a[2].append(c["start_date"])
        if p.get("name") is not None:
            a[3][p["name"]] += 1
    exp = {}
    for k, (att, won, dates, names) in acc.items():
        if won:
            usual = min(names.items(), key=lambda kv: (-kv[1], kv[0]))[0] if names else None
            exp[k] = (usual, len(att), len(won), min(dates), max(dates))
    got = {(r["uid"], r["event"]): (r["name"], r["tourns_attended"], r["tourns_won"], r["first_win_date"],
                                    r["last_win_date"]) for r in reports.most_wins_by_uid(results, comps, events).collect()}
    assert got == exp


def test_activity_and_medal_tables(silver_frames, raw):
    comps, events, results = silver_frames
    rows = _context_rows(raw)
    act = defaultdict(lambda: [set(), set(), 0])
    clubs = defaultdict(lambda: [0, 0, 0, set()])
    regions = defaultdict(lambda: [0, 0, 0, 0])
    for key, c, e, idx, p in rows:
        place = p.get("place")
        if p.get("name") is not None and c["comp_year"] is not None:
            a = act[(p["name"], c["comp_year"])]
            a[0].add(c["comp_id"])
            a[1].add(key)
            a[2] += place == "1"
        if p.get("club") not in (None, "") and c["comp_year"] is not None and place in ("1", "2", "3"):
            m = clubs[(p["club"], c["comp_year"])]
            m["123".index(place)] += 1
            if p.get("name") is not None:
                m[3].add(p["name"])
        if p.get("region") is not None and e["short_desc"] is not None:
            g = regions[(p["region"], e["short_desc"])]
            g[0] += 1
            if place in ("1", "2", "3"):
                g[1 + "123".index(place)] += 1
    first = {}
    for (name, year) in act:
        first[name] = min(first.get(name, year), year)
    got = {(r["name"], r["comp_year"]): tuple(r)[2:] for r in reports.fencer_activity_by_year(results, comps).collect()}
    assert got == {k: (len(v[0]), len(v[1]), v[2], first[k[0]]) for k, v in act.items()}
    got = {(r["club"], r["comp_year"]): tuple(r)[2:] for r in reports.club_medal_table(results, comps).collect()}
    assert got == {k: (v[0], v[1], v[2], len(v[3])) for k, v in clubs.items()}
    got = {(r["region"], r["short_desc"]): tuple(r)[2:6] for r in reports.region_medal_table(results, events).collect()}
    assert got == {k: tuple(v) for k, v in regions.items()}


def test_top_fencers_and_distinct_names(silver_frames, raw):
    comps, events, results = silver_frames
    counts = Counter(p["name"] for _, _, _, p in brute.placing_rows(raw) if p.get("name") is not None)
    top = {r["name"]: r["count"] for r in reports.top_fencers(results).collect()}
    assert len(top) == min(50, len(counts))
    c50 = sorted(counts.values(), reverse=True)[len(top) - 1]
    assert all(counts[n] == c and c >= c50 for n, c in top.items())
    assert all(n in top for n, c in counts.items() if c > c50)
    per_year = defaultdict(set)
    for _, c, _, _, p in _context_rows(raw):
        if c["comp_year"] is not None and p.get("name") is not None:
            per_year[c["comp_year"]].add(p["name"])
    for r in reports.approx_distinct_fencers(results, comps).collect():
        exact = len(per_year[r["comp_year"]])
        assert abs(r["fencers"] - exact) <= 0.05 * exact


def test_pool_standings(spark, bronze, raw):
    res = silver.build_results(bronze, fields=("drawPouleResults",))
    got = sorted(((r["event_key"], r["entrant"], r["name"], r["poule_no"]) for r in
                  details.pool_standings(res).collect()), key=repr)
    exp = []
    for key, r in brute.results(raw).items():
        standings = r["details"].get("drawPouleResults")
        if isinstance(standings, dict):
            for k, v in standings.items():
                exp.append((key, k, v.get("name"), brute.as_int(v.get("poule"))))
    assert got == sorted(exp, key=repr)


# Declared shape of the detail fields: 's' text (any scalar or object is
# kept as text), 'b' boolean, 'i' integer, dicts are structs,
# ('map', t) and ('arr', t) containers.
_SHAPES = {
    "detailedResults": "b",
    "drawPouleRound": {"poules": ("map", ("map", {"matches": ("map", "s"), "name": "s"}))},
    "drawPouleResults": ("map", {k: "s" for k in ("name", "club", "poule", "poule_pos", "initial", "eligable")}),
    "drawTableaux": ("map", {"tableau_data": ("arr", {"name": "s", "points_for": "s", "points_against": "s",
                                                      "code": "s", "pos": "i"}), "tab_size": "i"}),
    "drawTournResults": ("arr", {k: "s" for k in ("place", "uid", "name", "region", "club", "country")}),
}


def _fits(value, shape):
    if value is None or shape == "s":
        return True
    if shape == "b":
        return isinstance(value, bool)
    if shape == "i":
        return isinstance(value, int) and not isinstance(value, bool)
    if isinstance(shape, dict):
        return isinstance(value, dict) and all(_fits(value.get(k), t) for k, t in shape.items())
    kind, inner = shape
    if kind == "map":
        return isinstance(value, dict) and all(_fits(v, inner) for v in value.values())
    return isinstance(value, list) and all(_fits(v, inner) for v in value)


def test_field_nulls_match_a_recursive_shape_check(bronze, raw):
    exp = Counter()
    for r in raw:
        value = brute.parse_events(r["events"])
        if brute.is_event_map(value):
            exp[r["batch_file"]] += sum(
                1 for e in value.values() if not all(_fits(e.get(f), t) for f, t in _SHAPES.items()))
    got = {r["batch_file"]: r["field_nulls"] for r in documents.event_parse_failures(bronze).collect()}
    assert got == {b: exp.get(b, 0) for b in got}


def test_quoted_text_is_no_object(spark):
    rows = [("b", "{'1': '{x'}"), ("b", "{'1': '{}'}"), ("b", "{'1': {}}, '2': {}"), ("b", "{'1': {}, '2': {}}"), ("b", None)]
    row = documents.event_parse_failures(spark.createDataFrame(rows, "batch_file string, events string")).first()
    assert (row.docs, row.no_text, row.failed, row.entries) == (5, 1, 3, 2)
