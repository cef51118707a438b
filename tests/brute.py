"""Plain-Python versions of the silver builds, for comparison in tests.

They read rows with pyarrow and parse event text with ``ast``/``json``; no
Spark is involved, so they are an independent statement of the rules.
"""

from __future__ import annotations

import ast
import json
import re
from datetime import date

import pyarrow.parquet as pq

INT_RE = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def as_int(text, bits=32):
    if text is None or not INT_RE.match(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def as_date(text):
    if text is None or not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$", text):
        return None
    try:
        return date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


def parse_events(text):
    """The events value as Python reads it, or None when it does not parse."""
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        pass
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None


def latest(bronze):
    best = {}
    for r in bronze:
        cid = as_int(r["cmp"]["cmp_id"]) if r["cmp"] else None
        if cid is None:
            continue
        key = (r["batch_seq"], r["batch_file"])
        if cid not in best or key > best[cid][0]:
            best[cid] = (key, r)
    return {cid: r for cid, (_, r) in best.items()}


def competitions(bronze):
    out = {}
    for cid, r in latest(bronze).items():
        c = r["cmp"]
        start = as_date(c["comp_start"])
        out[cid] = dict(comp_id=cid, comp_name=c["name"], start_date=start, end_date=as_date(c["comp_end"]),
                        host=c["host"], category=c["category"], first_event=as_int(r["firstevent"], 16),
                        comp_display_date=c["date"], comp_year=start.year if start else None)
    return out


def events(bronze, per_competition=False):
    best = {}
    for r in bronze:
        raw_cmp = r["cmp"]["cmp_id"] if r["cmp"] else None
        for e in r["availEvents"] or []:
            if raw_cmp is None or e["event_id"] is None or e["short_desc"] is None:
                continue
            key = f"{raw_cmp}_{e['event_id']}_{e['short_desc']}"
            cid = as_int(raw_cmp)
            if per_competition:
                dkey, rank = key, (r["batch_seq"], r["batch_file"])
            else:
                dkey = f"{e['event_id']}_{e['short_desc']}"
                rank = (r["batch_seq"], -(cid if cid is not None else 2 ** 40), r["batch_file"])
            row = dict(event_key=key, event_id=as_int(e["event_id"]), comp_id=cid, event_num=as_int(e["event"]),
                       category=e["category"], short_desc=e["short_desc"], long_desc=e["long_desc"])
            if dkey not in best or rank > best[dkey][0]:
                best[dkey] = (rank, row)
    return {row["event_key"]: row for _, row in best.values()}


def results(bronze):
    """event_key -> (comp_id, event_number, drawTournResults as Python lists)."""
    evs = events(bronze)
    by_num = {(e["comp_id"], e["event_num"]): e for e in evs.values()}
    out = {}
    for cid, r in latest(bronze).items():
        value = parse_events(r["events"])
        if not isinstance(value, dict) or not all(isinstance(v, dict) for v in value.values()):
            continue
        for k, d in value.items():
            e = by_num.get((cid, as_int(str(k))))
            if e is None:
                continue
            out[e["event_key"]] = dict(comp_id=cid, event_number=e["event_num"], details=d)
    return out


def is_event_map(value) -> bool:
    return isinstance(value, dict) and all(isinstance(v, dict) for v in value.values())


def placing_rows(bronze):
    """(event_key, comp_id, idx, placing dict) of every result's placings."""
    out = []
    for key, r in results(bronze).items():
        places = r["details"].get("drawTournResults")
        if isinstance(places, list):
            for i, p in enumerate(places, 1):
                out.append((key, r["comp_id"], i, p if isinstance(p, dict) else {}))
    return out
