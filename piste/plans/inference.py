"""Loading service documents without a declared schema.

The payload has drifted over the years, and a schema taken from a few documents would lose
fields of others.  So every document is walked once, and what it holds at each path is
merged by an aggregation into one schema that fits them all.  Keys that are data, such as
event numbers, count as one path ``*``, or the schema would grow with the documents.
Only that schema reaches the driver.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piste import schemas
from piste.plans.fetchlog import ATTEMPT_KEY, attempt_label, distinct_attempts
from piste.session import stored, work_dir
from piste.sources.tables import read_table

Steps = tuple[str, ...]

#: What a value can be, as bits of a path's ``kinds``.
OBJECT, ARRAY, EMPTY_LIST, STRING, BOOLEAN, BIGINT, DOUBLE, BEYOND_BIGINT = (1 << i for i in range(8))
NAMES = {OBJECT: "object", ARRAY: "array", STRING: "string", BOOLEAN: "boolean", BIGINT: "bigint", DOUBLE: "double"}
SCALARS = {"boolean": T.BooleanType(), "bigint": T.LongType(), "double": T.DoubleType()}
KEY, ELEMENT = "*", "[]"


def map_paths(kind: T.DataType, steps: Steps = ()) -> Iterator[Steps]:
    """The paths below ``steps`` whose objects are declared as maps."""
    if isinstance(kind, T.MapType):
        yield steps
        yield from map_paths(kind.valueType, (*steps, KEY))
    elif isinstance(kind, T.ArrayType):
        yield from map_paths(kind.elementType, (*steps, ELEMENT))
    elif isinstance(kind, T.StructType):
        for field in kind:
            yield from map_paths(field.dataType, (*steps, field.name))


MAPS = frozenset(map_paths(schemas.events_map(), ("events",)))


def kinds_of(document: dict) -> dict[Steps, int]:
    """The kinds of value at each path of a document; 0 where all are null."""
    found: dict[Steps, int] = defaultdict(int)
    waiting: list[tuple[Steps, object]] = [((), document)]
    while waiting:
        steps, value = waiting.pop()
        if isinstance(value, dict):
            kind = OBJECT
            waiting += [((*steps, KEY if steps in MAPS else name), v) for name, v in value.items()]
        elif isinstance(value, list):
            kind = ARRAY if value else EMPTY_LIST
            waiting += [((*steps, ELEMENT), v) for v in value]
        elif isinstance(value, bool):
            kind = BOOLEAN
        elif isinstance(value, int):
            kind = BIGINT if -1 << 63 <= value < 1 << 63 else BIGINT | BEYOND_BIGINT
        else:
            kind = 0 if value is None else DOUBLE if isinstance(value, float) else STRING
        found[steps] |= kind
    del found[()]
    return found


def type_name(kinds: int) -> str:
    """The one type that fits all of these kinds; an empty list may stand for an empty object."""
    kinds &= ~BEYOND_BIGINT
    if kinds & EMPTY_LIST:
        kinds = kinds & ~EMPTY_LIST | (0 if kinds & OBJECT else ARRAY)
    if kinds == BIGINT | DOUBLE:
        kinds = DOUBLE
    return NAMES.get(kinds, "string") if kinds else "null"


def merged_paths(documents: DataFrame) -> dict[Steps, tuple[int, int]]:
    """Per path in the ``body`` of any document: its kinds, and how many documents have a value there.

    Nothing is kept below a path whose values are held as text.
    """
    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds: dict[Steps, int] = defaultdict(int)
            docs: dict[Steps, int] = defaultdict(int)
            for body in batch.column("body"):
                for steps, kind in kinds_of(json.loads(body.as_py(), strict=False)).items():
                    kinds[steps] |= kind
                    docs[steps] += kind > 0
            # Written as JSON, since a name may hold half a surrogate pair, which text columns can't.
            yield pa.record_batch({"steps": pa.array(map(json.dumps, kinds), pa.string()),
                                   "kinds": pa.array(kinds.values(), pa.int64()),
                                   "docs": pa.array([docs[s] for s in kinds], pa.int64())})

    rows = documents.select("body").mapInArrow(walk, "steps string, kinds long, docs long").groupBy("steps").agg(
        F.bit_or("kinds").alias("kinds"), F.sum("docs").alias("docs"))
    found = {tuple(json.loads(r.steps)): (r.kinds, r.docs) for r in rows.toLocalIterator()}
    kept: dict[Steps, tuple[int, int]] = {}
    for steps in sorted(found, key=len):
        above = steps[:-1]
        if not above or above in kept and type_name(kept[above][0]) != "string":
            kept[steps] = found[steps]
    return kept


def merged_schema(paths: dict[Steps, tuple[int, int]]) -> T.DataType:
    """The Spark type that holds every document with these paths.

    Held as text are values of mixed types and whole numbers beyond 64 bits.  Objects without
    fields, and those with names that differ only in case, become maps of text.
    """
    below: dict[Steps, list[str]] = defaultdict(list)
    for steps in sorted(paths):
        below[steps[:-1]].append(steps[-1])

    def build(steps: Steps) -> T.DataType:
        kinds = paths[steps][0] if steps else OBJECT
        name, parts = type_name(kinds), below[steps]
        if name == "array":
            return T.ArrayType(build((*steps, ELEMENT)) if parts else T.StringType())
        if name == "object" and steps in MAPS:
            return T.MapType(T.StringType(), build((*steps, KEY)) if parts else T.StringType())
        if name == "object":
            if not parts or len({p.lower() for p in parts}) < len(parts):
                return T.MapType(T.StringType(), T.StringType())
            return T.StructType([T.StructField(p, build((*steps, p))) for p in parts])
        return T.StringType() if kinds & BEYOND_BIGINT else SCALARS.get(name, T.StringType())

    return build(())


def path_text(steps: Steps) -> str:
    """``events.*.tableau_data[].pos`` for the steps of a path."""
    return "".join(s if s == ELEMENT or not i else f".{s}" for i, s in enumerate(steps))


def load_without_schema(log: DataFrame, target: str) -> DataFrame:
    """Write all good documents of the fetch log under one inferred schema; return that schema.

    ``target`` gets a row for each attempt that brought a document: its keys and ``document``.
    Returned are ``path, type, docs``.
    """
    good = log.where(attempt_label(F.col("status"), F.col("body")) == "ok")
    good = stored(distinct_attempts(good.select(*ATTEMPT_KEY, "body")), "good-documents")
    paths = merged_paths(good)
    good.select(*ATTEMPT_KEY, F.from_json("body", merged_schema(paths)).alias("document")).write.parquet(target)
    rows = [(path_text(steps).encode("utf-8", "replace").decode(), type_name(kinds), docs)
            for steps, (kinds, docs) in paths.items()]
    return log.sparkSession.createDataFrame(rows, "path string, type string, docs long")


def load_without_schema_at(spark: SparkSession, root: str) -> DataFrame:
    """Load the good documents of a data folder's fetch log, and list the schema that was inferred."""
    return load_without_schema(read_table(spark, root, "api_responses"), work_dir(spark, "inferred-documents"))
