"""Declared schemas of the bronze documents, their event details and silver.

The results service has changed its payload over the years, so bronze is
always read *under* these declared types: extra fields are dropped, missing
ones are null and leaves are strings unless the silver layer casts them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

CMP = T.StructType([T.StructField(n, S) for n in
                    ("cmp_id", "name", "comp_start", "comp_end", "host", "category", "date")])

AVAIL_EVENT = T.StructType([T.StructField(n, S) for n in
                            ("event_id", "event", "category", "short_desc", "long_desc")])

# The document fields that a landed batch keeps, in landing order.
DOCUMENT = T.StructType([
    T.StructField("cmp", CMP),
    T.StructField("firstevent", S),
    T.StructField("availEvents", T.ArrayType(AVAIL_EVENT)),
    T.StructField("events", S),
])

BRONZE = T.StructType([
    T.StructField("batch_file", S),
    T.StructField("batch_seq", T.LongType()),
    *DOCUMENT.fields,
])

# One entry of the events map: the five detail fields of an event.
POULE_ENTRANT = T.StructType([
    T.StructField("matches", T.MapType(S, S)),
    T.StructField("name", S),
])
DRAW_POULE_ROUND = T.StructType([
    T.StructField("poules", T.MapType(S, T.MapType(S, POULE_ENTRANT))),
])
POULE_RESULT = T.StructType([T.StructField(n, S) for n in
                             ("name", "club", "poule", "poule_pos", "initial", "eligable")])
TABLEAU_SLOT = T.StructType([
    T.StructField("name", S),
    T.StructField("points_for", S),
    T.StructField("points_against", S),
    T.StructField("code", S),
    T.StructField("pos", T.IntegerType()),
])
TABLEAU = T.StructType([
    T.StructField("tableau_data", T.ArrayType(TABLEAU_SLOT)),
    T.StructField("tab_size", T.IntegerType()),
])
PLACING = T.StructType([T.StructField(n, S) for n in
                        ("place", "uid", "name", "region", "club", "country")])

DETAIL_FIELDS = {
    "detailedResults": T.BooleanType(),
    "drawPouleRound": DRAW_POULE_ROUND,
    "drawPouleResults": T.MapType(S, POULE_RESULT),
    "drawTableaux": T.MapType(S, TABLEAU),
    "drawTournResults": T.ArrayType(PLACING),
}
DETAIL_ORDER = tuple(DETAIL_FIELDS)


def event_details(fields=DETAIL_ORDER) -> T.StructType:
    """Struct of the chosen detail fields, in declared order.

    Parsing only the fields a report reads lets the JSON reader skip the
    rest of each (possibly very large) document.
    """
    wanted = set(fields)
    unknown = wanted - set(DETAIL_FIELDS)
    if unknown:
        raise ValueError(f"unknown detail fields: {sorted(unknown)}")
    return T.StructType([T.StructField(n, DETAIL_FIELDS[n]) for n in DETAIL_ORDER if n in wanted])


def events_map(fields=DETAIL_ORDER) -> T.MapType:
    """The events text as typed: event number -> details."""
    return T.MapType(S, event_details(fields))


COMPETITIONS = T.StructType([
    T.StructField("comp_id", T.IntegerType()),
    T.StructField("comp_name", S),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("host", S),
    T.StructField("category", S),
    T.StructField("first_event", T.ShortType()),
    T.StructField("comp_display_date", S),
    T.StructField("comp_year", T.IntegerType()),
])

EVENTS = T.StructType([
    T.StructField("event_key", S),
    T.StructField("event_id", T.IntegerType()),
    T.StructField("comp_id", T.IntegerType()),
    T.StructField("event_num", T.IntegerType()),
    T.StructField("category", S),
    T.StructField("short_desc", S),
    T.StructField("long_desc", S),
])

RESULTS = T.StructType([
    T.StructField("event_key", S),
    T.StructField("event_id", T.IntegerType()),
    T.StructField("comp_id", T.IntegerType()),
    T.StructField("event_number", T.IntegerType()),
    *event_details().fields,
])
