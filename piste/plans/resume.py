"""Resume loads that stopped or left ids without an answer.

``open_ranges`` plans what is left to fetch over all load runs at once: the requested ids
that no run settled, as unbroken ranges.  ``fetch_ranges`` fetches them in one job, lands
each range as its own batch and then appends the failures to the skip list.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piste.operators.dedupe import first_per_key
from piste.operators.ranking import in_order, numbered
from piste.plans import fetchlog, ingest, silver
from piste.session import stored, work_dir
from piste.sources import landing
from piste.sources.tables import comp_docs, read_table

#: Ids that one row stands for before it is taken apart.
CHUNK = 10_000


def requested_ids(runs: DataFrame) -> DataFrame:
    """``id, stopped`` for every id that a run requested; ``stopped`` if one of these runs didn't finish.

    Ranges are laid over each other first, so an id that many runs requested comes up once.
    """
    runs = runs.where("hi > lo").select("lo", "hi", F.col("ended_at").isNull().cast("int").alias("stopped"))
    edges = runs.select(F.col("lo").alias("edge"), F.lit(1).alias("runs"), "stopped").unionByName(
        runs.select(F.col("hi").alias("edge"), F.lit(-1).alias("runs"), (-F.col("stopped")).alias("stopped")))
    edges = in_order(edges.groupBy("edge").agg(F.sum("runs").alias("runs"), F.sum("stopped").alias("stopped")), "edge", ["runs", "stopped"])
    spans = edges.where("runs + runs_before > 0").select("edge", "next", (F.col("stopped") + F.col("stopped_before") > 0).alias("stopped"))
    chunks = spans.select(F.explode(F.sequence("edge", F.col("next") - 1, F.lit(CHUNK))).alias("start"), "next", "stopped")
    ids = F.sequence("start", F.least(F.col("start") + CHUNK, "next") - 1)
    return chunks.repartition("start").select(F.explode(ids).alias("id"), "stopped")


def open_ids(runs: DataFrame, log: DataFrame, skip: DataFrame, bronze: DataFrame) -> DataFrame:
    """``id, lo, hi, tried, stopped`` of requested ids without an answer, each with its unbroken range.

    Settled are ids on the skip list, landed competitions, and ids that any run fetched,
    was refused or got a bad body for.
    """
    tried = fetchlog.final_outcomes(log).groupBy(F.col("req_id").alias("id")).agg(
        F.max(F.col("outcome") != "exhausted").alias("answered"))
    known = skip.select("id").union(silver.with_comp_id(bronze.select("cmp")).select(F.col("comp_id").cast("long")))
    left = requested_ids(runs).join(known.distinct(), "id", "left_anti").join(tried, "id", "left").where("answered is not true")
    left = left.select("id", "stopped", F.col("answered").isNotNull().alias("tried"))
    # Along an unbroken range, id and position grow alike.
    left = numbered(left, [], ["id"]).select("id", "stopped", "tried", (F.col("id") - F.col("position")).alias("offset"))
    ranges = left.groupBy("offset").agg(F.min("id").alias("lo"), (F.max("id") + 1).alias("hi"))
    return left.join(ranges, "offset").select("id", "lo", "hi", "tried", "stopped")


def open_ranges(ids: DataFrame) -> DataFrame:
    """The ranges of :func:`open_ids`, with how many ids were tried and whether a stopped run wanted any."""
    return ids.groupBy("lo", "hi").agg(F.count_if("tried").alias("tried"), F.max("stopped").alias("stopped"))


def fetch_ranges(ids: DataFrame, fetch: Callable[[DataFrame], DataFrame], skip: DataFrame, landing_root: str,
                 skip_path: str, batch_seq: int, prefix: str = "resume") -> int:
    """Fetch open ids, land each range's good documents as a batch, then append new failures to the skip list.

    ``fetch`` turns ids into attempts, as :func:`piste.plans.ingest.fetch_by_id` does.  Returns how
    many ids were appended.  A range fetched again replaces its batch.
    """
    attempts = stored(fetch(ids.select("id")), "attempts")
    result = stored(ingest.outcomes(ids.select("id"), skip, attempts), "outcomes")
    docs = first_per_key(ingest.parse_documents(attempts), ["req_id"], [F.desc("attempt")], deal_by=["req_id"])
    good = result.where("outcome = 'ok'").join(ids.select("id", "lo", "hi"), "id")
    name = F.concat(F.lit(f"{prefix}_load_"), "lo", F.lit("_"), "hi", F.lit(".parquet"))
    batch = docs.join(good.select(F.col("id").alias("req_id"), name.alias("batch_file")), "req_id")
    (batch.select("batch_file", F.lit(batch_seq).cast("long").alias("batch_seq"), "cmp", "firstevent", "availEvents", "events",
                  F.col("batch_file").alias("batch"))
     .repartition("batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(landing_root))
    failed = stored(result.where(F.col("outcome").isin(*fetchlog.FAILURES)).select("id"), "new-failures")
    if appended := failed.count():
        landing.append_skip_ids(failed, skip_path)
    return appended


# Jobs over a data folder ----------------------------------------------------

def resume_loads_at(spark: SparkSession, root: str) -> DataFrame:
    """Plan what the folder's runs left open and fetch it, with the fetch log answering for the service."""
    log, base = read_table(spark, root, "api_responses"), work_dir(spark, "resume")
    skip_path = ingest.copy_skip_list(spark, root, base)
    skip = stored(fetchlog.skip_ids(landing.read_skip_file(spark, skip_path)), "skip")
    runs = read_table(spark, root, "load_runs")
    ids = stored(open_ids(runs, log, skip, comp_docs(spark, root)), "open-ids")
    last = log.groupBy("req_id").agg(F.max("run_id").alias("run_id"))

    def replay(wanted: DataFrame) -> DataFrame:
        found = log.join(last, ["req_id", "run_id"], "left_semi").join(wanted.select(F.col("id").alias("req_id")), "req_id", "left_semi")
        return fetchlog.distinct_attempts(found).select(*ingest.ATTEMPT_SCHEMA.fieldNames())

    number = (runs.agg(F.max("run_id")).first()[0] or 0) + 1
    fetch_ranges(ids, replay, skip, f"{base}/results", skip_path, number)
    return open_ranges(ids)


def ingest_restart_at(spark: SparkSession, root: str) -> DataFrame:
    """List stopped runs with their redo, after running the ranges that had none again."""
    listing = stored(fetchlog.ingest_restart(read_table(spark, root, "load_runs"), read_table(spark, root, "landed_files")), "stopped-runs")
    if left := [r.stopped_run_id for r in listing.where("not redone").select("stopped_run_id").collect()]:
        base = work_dir(spark, "restart")
        skip_path = ingest.copy_skip_list(spark, root, base)
        for run_id in sorted(left):
            ingest.replay_run(spark, root, run_id, base, skip_path)
    return listing


# Reference SQL (DuckDB) over the raw tables, used to test the plan above.
OPEN_RANGES_SQL = """
WITH s AS (""" + fetchlog.READ_SKIP_LIST_SQL + """),
f AS (""" + fetchlog._FINAL_OUTCOMES_SQL + """),
c AS (SELECT TRY_CAST(trim(cmp.cmp_id) AS INTEGER) AS id FROM comp_docs WHERE regexp_full_match(trim(cmp.cmp_id), '[+-]?[0-9]+')),
r AS (SELECT id, bool_or(stopped) AS stopped FROM (
  SELECT unnest(range(lo, hi)) AS id, ended_at IS NULL AS stopped FROM load_runs) GROUP BY id),
o AS (SELECT id, stopped, id IN (SELECT req_id FROM f) AS tried, id - row_number() OVER (ORDER BY id) AS island FROM r
  WHERE id NOT IN (SELECT id FROM s) AND id NOT IN (SELECT id FROM c WHERE id IS NOT NULL)
    AND id NOT IN (SELECT req_id FROM f WHERE outcome <> 'exhausted'))
SELECT min(id) AS lo, max(id) + 1 AS hi, count(*) FILTER (WHERE tried) AS tried, bool_or(stopped) AS stopped FROM o GROUP BY island
"""
