"""Diagnostics of the landed documents: reloads, parse failures, gaps.

These explain what the silver build keeps and drops: which competitions
were landed more than once, which event texts fail to parse, which details
have no listed event and which listed events have no details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piste import schemas
from piste.functions.text import with_json_text, with_relaxed_json, with_whole_json
from piste.plans import silver


def normalize_event_text(bronze: DataFrame) -> DataFrame:
    """Each distinct events text with its JSON form and whether it parses."""
    texts = bronze.select("events").where(F.col("events").isNotNull()).distinct()
    return with_json_text(texts, "events", "json_text").withColumn("parses", F.col("json_text").isNotNull())


def reload_history(bronze: DataFrame) -> DataFrame:
    """Competitions landed more than once: landings, batches, versions, ties.

    Event texts are compared through their SHA-256 digest, so the shuffle
    carries 64 characters per landing instead of the whole document.  Both
    aggregations combine map-side, so a competition landed thousands of
    times (a live event) sends a few rows per task, not all its landings.
    """
    rows = silver.with_comp_id(bronze.select("batch_file", "batch_seq", "cmp", "events")).where(
        F.col("comp_id").isNotNull()).select(
        "comp_id", "batch_file", "batch_seq",
        F.coalesce(F.sha2("events", 256), F.lit("null")).alias("version"))
    totals = rows.groupBy("comp_id").agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_distinct("batch_file").alias("batches"),
        F.count_distinct("version").alias("versions"),
        F.max("batch_seq").alias("latest_seq"),
    ).where(F.col("landings") >= 2)
    ties = rows.groupBy("comp_id", "batch_seq").agg(F.count(F.lit(1)).alias("n")).groupBy("comp_id").agg(
        F.max_by("n", "batch_seq").alias("seq_ties"))
    return totals.join(ties, "comp_id").select(
        "comp_id", "landings", "batches", "versions", "latest_seq", "seq_ties")


# The declared details, and the text of an entry that doesn't fit them at some depth.
_CHECKED_ENTRY = T.StructType([*schemas.event_details(schemas.DETAIL_ORDER).fields, T.StructField("_misfit", T.StringType())])


# A quote and a brace after it, written as such or as an escape.
_QUOTED_BRACE = r"""['"]\\?(?:\{|u007[bB])"""


def event_parse_failures(bronze: DataFrame) -> DataFrame:
    """Per landed batch: documents, missing texts, failed parses, map entries
    and entries with a value of the wrong shape at any depth.

    Every landing is parsed (not only the latest), since the question is
    what each batch holds.  A document is first split into its entries, and
    the JSON reader itself says which of them don't fit the declared types.
    """
    docs = with_relaxed_json(bronze.select("batch_file", "events"), "events", "_json")
    typed = with_whole_json(docs, "_json", "entries", T.MapType(T.StringType(), T.StringType()))
    # A quoted text that begins with a brace looks like an object by now; such documents are read once more.
    text = F.col("_json")
    typed = typed.withColumn("_braces", F.when(text.rlike(_QUOTED_BRACE), text))
    typed = with_whole_json(typed, "_braces", "shapes", schemas.events_map(("detailedResults",)))
    objects = F.forall(F.map_values("entries"), lambda entry: F.coalesce(entry.startswith("{"), F.lit(False)))
    objects &= F.col("_braces").isNull() | F.forall(F.map_values("shapes"), lambda entry: entry.isNotNull())
    typed = typed.withColumn("parsed", F.coalesce(objects, F.lit(False)))
    # One pass: a row per entry, or one row for a document without entries;
    # a document's first row carries its own counts.
    rows = typed.select(
        "batch_file",
        F.col("events").isNull().alias("no_text"),
        (F.col("events").isNotNull() & ~F.col("parsed")).alias("failed"),
        F.posexplode_outer(F.when(F.col("parsed"), F.col("entries"))).alias("pos", "k", "text"))
    read = F.from_json("text", _CHECKED_ENTRY, {"columnNameOfCorruptRecord": "_misfit"})
    flagged = rows.withColumn("wrong", read.getField("_misfit").isNotNull())
    first = F.coalesce(F.col("pos") == 0, F.lit(True))
    return flagged.groupBy("batch_file").agg(
        F.count_if(first).alias("docs"),
        F.count_if(first & F.col("no_text")).alias("no_text"),
        F.count_if(first & F.col("failed")).alias("failed"),
        F.count_if(F.col("k").isNotNull()).alias("entries"),
        F.count_if(F.col("k").isNotNull() & F.col("wrong")).alias("field_nulls"),
    )


def orphan_event_details(bronze: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Details entries of a competition's latest document with no listed event."""
    if events is None:
        events = silver.build_events(bronze)
    entries = silver.document_entries(bronze, ("drawTournResults",))
    listed = events.select("comp_id", "event_num")
    return entries.join(listed, ["comp_id", "event_num"], "left_anti").select(
        "comp_id", "map_key", F.size("d.drawTournResults").alias("placings")).withColumn(
        "placings", F.when(F.col("placings") >= 0, F.col("placings")).cast("int"))


def listed_without_details(bronze: DataFrame, events: DataFrame | None = None,
                           results: DataFrame | None = None) -> DataFrame:
    """Listed events with no results row, and why: unparsed, no_competition or no_entry."""
    if events is None:
        events = silver.build_events(bronze)
    if results is None:
        results = silver.build_results(bronze, events, fields=("detailedResults",))
    docs = silver.latest_landings(bronze.select("batch_file", "batch_seq", "cmp", "events")).select(
        "comp_id", "events")
    status = silver.parse_documents_events(docs, ("detailedResults",)).select("comp_id", "parsed")
    missing = events.select("event_key", "comp_id", "event_num").join(
        results.select("event_key"), "event_key", "left_anti")
    return missing.join(status, "comp_id", "left").select(
        "event_key", "comp_id", "event_num",
        F.when(F.col("parsed").isNull(), "no_competition").when(~F.col("parsed"), "unparsed")
        .otherwise("no_entry").alias("reason"))


# Jobs over a data folder ----------------------------------------------------

def _bronze(spark, root):
    from piste.sources.tables import comp_docs
    return comp_docs(spark, root)


def normalize_event_text_at(spark, root):
    return normalize_event_text(_bronze(spark, root))


def reload_history_at(spark, root):
    return reload_history(_bronze(spark, root))


def event_parse_failures_at(spark, root):
    return event_parse_failures(_bronze(spark, root))


def orphan_event_details_at(spark, root):
    return orphan_event_details(_bronze(spark, root))


def listed_without_details_at(spark, root):
    return listed_without_details(_bronze(spark, root))


# Reference SQL (DuckDB) over the raw tables, used to test the jobs above.
RELOAD_HISTORY_SQL = """
WITH k AS (
  SELECT CASE WHEN regexp_full_match(trim(cmp.cmp_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(cmp.cmp_id) AS INTEGER) END
    AS comp_id, batch_file, batch_seq, coalesce(sha256(events), 'null') AS version FROM comp_docs)
SELECT comp_id, count(*) AS landings, count(DISTINCT batch_file) AS batches, count(DISTINCT version) AS versions,
  max(batch_seq) AS latest_seq,
  count(*) FILTER (WHERE batch_seq = (SELECT max(batch_seq) FROM k k2 WHERE k2.comp_id = k.comp_id)) AS seq_ties
FROM k WHERE comp_id IS NOT NULL GROUP BY comp_id HAVING count(*) >= 2
"""
