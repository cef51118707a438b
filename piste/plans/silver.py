"""Silver tables: competitions, events and results, built from bronze.

Bronze holds every landing of every competition, duplicates included.  The
builds here type, key and deduplicate it:

* **competitions** -- one row per integer ``comp_id``, from its latest
  landing (highest ``batch_seq``, then greatest ``batch_file``);
* **events** -- one row per listed event, keyed
  ``{cmp_id}_{event_id}_{short_desc}``; by default deduplicated on event id
  and code across competitions, or per competition on request;
* **results** -- one row per event that is both listed and detailed, with
  the parsed detail fields of the competition's latest document.

Rows that cannot be keyed are set aside (see :func:`quarantine_bad_rows`)
rather than failing the build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piste import schemas
from piste.functions.dates import calendar_date
from piste.functions.text import composite_key, int_text, with_parsed_events
from piste.operators.dedupe import first_per_key
from piste.session import work_dir
from piste.sources.tables import comp_docs

LANDING_KEY = ["comp_id", "batch_seq", "batch_file"]


def _latest_landing():
    """Order that puts a competition's latest landing first."""
    return [F.desc("batch_seq"), F.desc("batch_file")]


def with_comp_id(bronze: DataFrame) -> DataFrame:
    """Add ``comp_id``: the competition id as an integer, null if it is not one."""
    return bronze.withColumn("comp_id", int_text(F.col("cmp.cmp_id")))


def latest_landings(bronze: DataFrame) -> DataFrame:
    """One bronze row per integer ``comp_id``: its latest landing."""
    keyed = with_comp_id(bronze).where(F.col("comp_id").isNotNull())
    return first_per_key(keyed, ["comp_id"], _latest_landing(), deal_by=LANDING_KEY if "events" in bronze.columns else ())


def competition_columns() -> dict:
    """The typed competition columns, as expressions over a bronze row."""
    start = calendar_date(F.col("cmp.comp_start"))
    return {
        "comp_name": F.col("cmp.name"),
        "start_date": start,
        "end_date": calendar_date(F.col("cmp.comp_end")),
        "host": F.col("cmp.host"),
        "category": F.col("cmp.category"),
        "first_event": int_text(F.col("firstevent"), "smallint"),
        "comp_display_date": F.col("cmp.date"),
        "comp_year": F.year(start),
    }


def build_competitions(bronze: DataFrame, lineage: bool = False) -> DataFrame:
    """One typed row per competition, from its latest landing.

    ``lineage`` adds that landing's ``batch_seq`` and ``batch_file``.
    """
    slim = bronze.select("batch_file", "batch_seq", "cmp", "firstevent")
    cols = competition_columns()
    return latest_landings(slim).select(
        F.col("comp_id"), *[cols[f.name].alias(f.name) for f in schemas.COMPETITIONS.fields[1:]],
        *(["batch_seq", "batch_file"] if lineage else []))


def event_candidates(bronze: DataFrame) -> DataFrame:
    """One row per listed event of every bronze row, with its raw key parts."""
    # Take the id out of ``cmp`` before exploding, so the scan reads only
    # that field of the struct.
    slim = bronze.select("batch_file", "batch_seq", F.col("cmp.cmp_id").alias("raw_cmp_id"), "availEvents")
    return slim.select(
        "batch_file", "batch_seq", "raw_cmp_id",
        F.explode("availEvents").alias("e"),
    ).select(
        "batch_file", "batch_seq", "raw_cmp_id",
        F.col("e.event_id").alias("raw_event_id"),
        composite_key("raw_cmp_id", F.col("e.event_id"), F.col("e.short_desc")).alias("event_key"),
        int_text(F.col("e.event_id")).alias("event_id"),
        int_text(F.col("raw_cmp_id")).alias("comp_id"),
        int_text(F.col("e.event")).alias("event_num"),
        F.col("e.event").alias("raw_event"),
        F.col("e.category").alias("category"),
        F.col("e.short_desc").alias("short_desc"),
        F.col("e.long_desc").alias("long_desc"),
    )


# Columns that make the survivor of a dedupe deterministic once the
# documented order is exhausted.
def _tie_break():
    return [F.asc_nulls_last(c) for c in ("raw_cmp_id", "raw_event", "category", "long_desc")]


def build_events(bronze: DataFrame, per_competition: bool = False) -> DataFrame:
    """One row per listed event, keyed ``{cmp_id}_{event_id}_{short_desc}``.

    By default an event id and code reused by two competitions is kept
    once: the candidate from the latest landing, then the smallest integer
    competition id, then the greatest batch file.  ``per_competition=True``
    keeps it once per competition instead (dedupe on ``event_key``).
    Candidates with a null key part are left out (see
    :func:`quarantine_bad_rows`).
    """
    if per_competition:
        cands = event_candidates(bronze).where(F.col("event_key").isNotNull())
        kept = first_per_key(cands, ["event_key"], [*_latest_landing(), *_tie_break()])
    else:
        kept = kept_events(keyed_candidates(bronze))
    return kept.select([f.name for f in schemas.EVENTS.fields])


def keyed_candidates(bronze: DataFrame) -> DataFrame:
    """Listed events that can be keyed, with ``id_code``, their event id and code."""
    return event_candidates(bronze).where(F.col("event_key").isNotNull()).withColumn(
        "id_code", composite_key(F.col("raw_event_id"), F.col("short_desc")))


def kept_events(candidates: DataFrame, per=()) -> DataFrame:
    """The candidate that each event id and code is kept for, or one for each value of the columns ``per``."""
    return first_per_key(candidates, ["id_code", *per], [
        F.desc("batch_seq"), F.asc_nulls_last("comp_id"), F.desc("batch_file"), *_tie_break()])


def parse_documents_events(docs: DataFrame, fields=schemas.DETAIL_ORDER) -> DataFrame:
    """Parse each row's ``events`` text into ``details``: number -> details.

    Adds ``parsed``: whether the text is a Python literal or JSON of an
    object mapping keys to objects.  Only ``fields`` are typed, so reports
    that read one detail field skip the others while parsing.
    """
    typed = with_parsed_events(docs, "events", "details", schemas.events_map(fields))
    ok = F.col("details").isNotNull() & ~F.exists(F.map_values("details"), lambda v: v.isNull())
    return typed.withColumn("parsed", F.coalesce(ok, F.lit(False)))


def document_entries(bronze: DataFrame, fields=schemas.DETAIL_ORDER, comp_cols=(), failed: bool = False) -> DataFrame:
    """One row per events-map entry of each competition's latest document.

    ``comp_cols`` names competition columns (as in :func:`build_competitions`)
    to carry on each entry, taken from the same latest landing.  ``failed``
    adds a column of that name and one row without an entry for each document
    whose events text doesn't parse, so that they can be counted in the same pass.
    """
    keep = ["batch_file", "batch_seq", "cmp", "events"] + (["firstevent"] if "first_event" in comp_cols else [])
    latest = latest_landings(bronze.select(*keep))
    cols = competition_columns()
    docs = latest.select("comp_id", "events", *[cols[c].alias(c) for c in comp_cols])
    parsed = parse_documents_events(docs, fields)
    # Exploding a null map gives no rows; filtering on ``parsed`` instead
    # would be pushed below the projection and parse every document twice.
    kept = F.when(F.col("parsed"), F.col("details"))
    if failed:
        unread = (~F.col("parsed") & F.col("events").isNotNull()).alias("failed")
        entries = parsed.select("comp_id", *comp_cols, unread, F.explode_outer(kept).alias("map_key", "d")).where(
            "map_key is not null or failed")
    else:
        entries = parsed.select("comp_id", *comp_cols, F.explode(kept).alias("map_key", "d"))
    return entries.withColumn("event_num", int_text(F.col("map_key")))


def build_results(bronze: DataFrame, events: DataFrame | None = None,
                  fields=schemas.DETAIL_ORDER, event_cols=(), comp_cols=()) -> DataFrame:
    """One row per event both listed (in ``events``) and detailed.

    Each entry of a competition's latest events map joins the event with the
    same ``comp_id`` whose number equals the entry key read as an integer
    (``'01'`` matches 1; ``'x'`` matches nothing).  Documents whose text does
    not parse contribute no rows.

    ``event_cols`` and ``comp_cols`` carry extra columns of the matched event
    and of the competition (from the same latest landing) after the declared
    ones, so reports can skip joining back to those tables.
    """
    if events is None:
        events = build_events(bronze)
    entries = document_entries(bronze, fields, comp_cols)
    keys = events.select("comp_id", "event_num", "event_key", "event_id", *event_cols)
    return entries.join(keys, ["comp_id", "event_num"], "inner").select(
        *_result_columns(fields), *event_cols, *comp_cols)


def _result_columns(fields=schemas.DETAIL_ORDER) -> list:
    """The declared columns of results, from an entry joined with its event."""
    return ["event_key", "event_id", "comp_id", F.col("event_num").alias("event_number"),
            *(F.col(f"d.{name}").alias(name) for name in schemas.event_details(fields).fieldNames())]


def results_and_failures(bronze: DataFrame, events: DataFrame) -> DataFrame:
    """The rows of :func:`build_results`, and one with ``failed`` for each document whose text doesn't parse.

    A document with no events text at all has none: there is nothing that
    failed to parse.
    """
    keys = events.select("comp_id", "event_num", "event_key", "event_id")
    joined = document_entries(bronze, failed=True).join(keys, ["comp_id", "event_num"], "left")
    return joined.where("failed or event_key is not null").select(*_result_columns(), "failed")


def quarantine_bad_rows(bronze: DataFrame) -> DataFrame:
    """Bronze competitions and listed events that cannot be keyed, with why.

    A row whose ``cmp_id`` is not an integer gives one ``bad_comp_id`` row;
    every listed event with a null key part gives one ``null_key_part`` row.
    """
    bad_comp = with_comp_id(bronze.select("batch_file", "cmp")).where(F.col("comp_id").isNull()).select(
        "batch_file", F.col("cmp.cmp_id").alias("cmp_id"),
        F.lit(None).cast("string").alias("event_id"), F.lit("bad_comp_id").alias("reason"))
    null_key = event_candidates(bronze.select("batch_file", "batch_seq", "cmp", "availEvents")).where(
        F.col("event_key").isNull()).select(
        "batch_file", F.col("raw_cmp_id").alias("cmp_id"), F.col("raw_event_id").alias("event_id"),
        F.lit("null_key_part").alias("reason"))
    return bad_comp.unionByName(null_key)


def competitions_set_aside(bronze: DataFrame) -> DataFrame:
    """Bronze rows with no integer ``comp_id``."""
    return with_comp_id(bronze.select("batch_file", "cmp")).where(F.col("comp_id").isNull())


def events_set_aside(bronze: DataFrame) -> DataFrame:
    """Listed-event candidates with a null key part."""
    return event_candidates(bronze.select("batch_file", "batch_seq", "cmp", "availEvents")).where(
        F.col("event_key").isNull())


# Jobs over a data folder ----------------------------------------------------

def bronze_at(spark: SparkSession, root: str) -> DataFrame:
    """Bronze of a data folder, registered for SQL as ``results_bronze``."""
    bronze = comp_docs(spark, root)
    bronze.createOrReplaceTempView("results_bronze")
    return bronze


def events_per_competition_at(spark: SparkSession, root: str) -> DataFrame:
    return build_events(comp_docs(spark, root), per_competition=True)


def quarantine_at(spark: SparkSession, root: str) -> DataFrame:
    """Write the rows that cannot be keyed to a quarantine table of their own, and read it."""
    path = work_dir(spark, "quarantine")
    quarantine_bad_rows(comp_docs(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) over the raw ``comp_docs`` table, used to test the
# builds above.  It needs no event-text parsing, so it covers the builds
# that read only the competition header and the listed events.

_INT_SQL = "CASE WHEN regexp_full_match(trim({0}), '[+-]?[0-9]+') THEN TRY_CAST(trim({0}) AS {1}) END"
_DATE_SQL = ("CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ].*)?') "
             "THEN TRY_CAST(substr({0}, 1, 10) AS DATE) END")

BUILD_COMPETITIONS_SQL = f"""
WITH k AS (SELECT *, {_INT_SQL.format('cmp.cmp_id', 'INTEGER')} AS comp_id FROM comp_docs)
SELECT comp_id, cmp.name AS comp_name, {_DATE_SQL.format('cmp.comp_start')} AS start_date,
  {_DATE_SQL.format('cmp.comp_end')} AS end_date, cmp.host AS host, cmp.category AS category,
  {_INT_SQL.format('firstevent', 'SMALLINT')} AS first_event, cmp.date AS comp_display_date,
  year({_DATE_SQL.format('cmp.comp_start')}) AS comp_year
FROM k WHERE comp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY comp_id ORDER BY batch_seq DESC, batch_file DESC) = 1
"""

_EVENT_CANDIDATES_SQL = f"""
WITH c AS (SELECT batch_file, batch_seq, cmp.cmp_id AS raw_cmp_id, unnest(availEvents) AS e FROM comp_docs)
SELECT batch_file, batch_seq, raw_cmp_id, e.event_id AS raw_event_id, e.event AS raw_event,
  raw_cmp_id || '_' || e.event_id || '_' || e.short_desc AS event_key,
  {_INT_SQL.format('e.event_id', 'INTEGER')} AS event_id, {_INT_SQL.format('raw_cmp_id', 'INTEGER')} AS comp_id,
  {_INT_SQL.format('e.event', 'INTEGER')} AS event_num, e.category AS category, e.short_desc AS short_desc,
  e.long_desc AS long_desc
FROM c
"""

BUILD_EVENTS_SQL = f"""
SELECT event_key, event_id, comp_id, event_num, category, short_desc, long_desc
FROM ({_EVENT_CANDIDATES_SQL}) WHERE event_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY raw_event_id || '_' || short_desc
  ORDER BY batch_seq DESC, comp_id ASC NULLS LAST, batch_file DESC, raw_cmp_id, raw_event, category, long_desc) = 1
"""

BUILD_EVENTS_PER_COMPETITION_SQL = f"""
SELECT event_key, event_id, comp_id, event_num, category, short_desc, long_desc
FROM ({_EVENT_CANDIDATES_SQL}) WHERE event_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_key
  ORDER BY batch_seq DESC, batch_file DESC, raw_cmp_id, raw_event, category, long_desc) = 1
"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT batch_file, cmp.cmp_id AS cmp_id, NULL::VARCHAR AS event_id, 'bad_comp_id' AS reason
FROM comp_docs WHERE {_INT_SQL.format('cmp.cmp_id', 'INTEGER')} IS NULL
UNION ALL
SELECT batch_file, raw_cmp_id, raw_event_id, 'null_key_part' FROM ({_EVENT_CANDIDATES_SQL}) WHERE event_key IS NULL
"""
