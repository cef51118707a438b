"""Analysis of the fetch log: one row per HTTP attempt of every load run.

The log (``api_responses``) is what the fetcher writes: id, run, attempt
number, status, body, error and timings.  Rows may be logged twice; such
copies are equal in every column, so every job first keeps one row per
``(run_id, req_id, attempt)``.  Rows are labelled before that, so response
bodies stay where they were read and never enter a shuffle.

Labels of one attempt:

* ``ok`` -- status 200 and a body that is a JSON object;
* ``bad_body`` -- any other status-200 response;
* ``retryable`` -- a network error (null status) or 429, 500, 502, 503, 504, 508;
* ``rejected`` -- any other status.

The outcome of an id in a run is decided by its highest attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from piste.functions.text import is_json, is_json_object
from piste.operators.ranking import count_below
from piste.session import work_dir
from piste.sources import landing
from piste.sources.tables import read_table

# HTTP statuses the fetcher retries, like a network error.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504, 508)
# Attempts per id before the fetcher gives up.
MAX_ATTEMPTS = 5
FAILURES = ("rejected", "exhausted", "bad_body")
ATTEMPT_KEY = ["run_id", "req_id", "attempt"]


def distinct_attempts(log: DataFrame) -> DataFrame:
    """One row per (run_id, req_id, attempt): copies of a logged row count once."""
    return log.dropDuplicates(ATTEMPT_KEY)


def attempt_label(status: Column, body: Column) -> Column:
    return _label(status, is_json_object(body))


def _label(status: Column, is_object: Column) -> Column:
    return (
        F.when(status == 200, F.when(is_object, "ok").otherwise("bad_body"))
        .when(status.isNull() | status.isin(*RETRYABLE_STATUSES), "retryable")
        .otherwise("rejected")
    )


def classify_responses(log: DataFrame) -> DataFrame:
    """Label every distinct attempt; ``json_ok`` says the body is any JSON value."""
    read = log.select("run_id", "req_id", "attempt", "status", "body", is_json_object(F.col("body")).alias("object"))
    return distinct_attempts(read.select(
        "run_id", "req_id", "attempt", "status",
        _label(F.col("status"), F.col("object")).alias("label"),
        F.when(F.col("object"), True).otherwise(is_json(F.col("body"))).alias("json_ok"),
    ))


def _labelled(log: DataFrame) -> DataFrame:
    return distinct_attempts(log.select(
        "run_id", "req_id", "attempt", "status", "fetched_at", "elapsed_ms",
        attempt_label(F.col("status"), F.col("body")).alias("label")))


def outcome_of(label: Column, attempt: Column) -> Column:
    """Outcome of an id from the label of its highest attempt."""
    return (F.when(label == "retryable",
                   F.when(attempt >= MAX_ATTEMPTS, "exhausted").otherwise("incomplete"))
            .otherwise(label))


def fetch_with_retry(log: DataFrame) -> DataFrame:
    """Final outcome of each id in each run, as the fetcher reports it."""
    per_id = _labelled(log).groupBy("run_id", "req_id").agg(
        F.max_by(F.struct("label", "attempt"), "attempt").alias("last"),
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per_id.select(
        "run_id", "req_id",
        outcome_of(F.col("last.label"), F.col("last.attempt")).alias("outcome"),
        "attempts", "first_fetched_at", "last_fetched_at")


def final_outcomes(log: DataFrame) -> DataFrame:
    """(run_id, req_id, outcome) with an unfinished retry counted as exhausted."""
    return fetch_with_retry(log).select(
        "run_id", "req_id",
        F.when(F.col("outcome") == "incomplete", "exhausted").otherwise(F.col("outcome")).alias("outcome"))


def first_attempt_outcomes(log: DataFrame) -> DataFrame:
    """What attempt 1 alone would have yielded against the final outcome."""
    first = _labelled(log).where(F.col("attempt") == 1).select(
        "run_id", "req_id", F.col("label").alias("first_label"))
    final = fetch_with_retry(log).select("run_id", "req_id", F.col("outcome").alias("final_outcome"))
    return final.join(first, ["run_id", "req_id"], "left").select(
        "run_id", "req_id", "first_label", "final_outcome",
        F.coalesce((F.col("first_label") == "retryable") & (F.col("final_outcome") == "ok"),
                   F.lit(False)).alias("recovered"))


def retry_stats(log: DataFrame) -> DataFrame:
    """Per status (null = network error): attempts, ids, later successes, latency."""
    attempts = _labelled(log)
    final = fetch_with_retry(log).select("run_id", "req_id", "outcome")
    per_id = attempts.groupBy("status", "run_id", "req_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("elapsed_ms").alias("ms"), F.count("elapsed_ms").alias("timed"))
    per_id = per_id.join(final, ["run_id", "req_id"], "left")
    out = per_id.groupBy("status").agg(
        F.sum("n").cast("long").alias("attempts"),
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("outcome") == "ok").alias("later_ok"),
        F.sum("ms").alias("_ms"), F.sum("timed").alias("_timed"),
    )
    return out.select("status", "attempts", "ids", "later_ok",
                      F.when(F.col("_timed") > 0, F.col("_ms").cast("double") / F.col("_timed"))
                      .alias("mean_elapsed_ms"))


def fetch_daily_stats(log: DataFrame) -> DataFrame:
    """Daily attempts, successes, errors, ids and latency (lower median, max)."""
    rows = _labelled(log).withColumn("day", F.to_date("fetched_at"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("label") == "ok").alias("ok"),
        F.count_if(F.col("label").isin("retryable", "rejected")).alias("errors"),
        F.count_distinct("req_id").alias("ids"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY elapsed_ms)").cast("int").alias("p50_ms"),
        F.max("elapsed_ms").alias("max_ms"),
    )


def late_log_rows(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Attempts logged over an hour late, or fetched before their run started."""
    rows = distinct_attempts(log.select("run_id", "req_id", "attempt", "fetched_at", "logged_at"))
    rows = rows.join(runs.select("run_id", "started_at"), "run_id", "left")
    delay_us = F.unix_micros("logged_at") - F.unix_micros("fetched_at")
    early = F.coalesce(F.col("fetched_at") < F.col("started_at"), F.lit(False))
    return rows.where((delay_us > 3600 * 1000000) | early).select(
        "run_id", "req_id", "attempt", "fetched_at", "logged_at",
        F.floor(delay_us / F.lit(1000000)).cast("long").alias("delay_s"),
        early.alias("early"))


# Skip list -------------------------------------------------------------------

def skip_ids(lines: DataFrame) -> DataFrame:
    """Distinct ids of a skip list, with the number of lines giving each.

    A line is an id when, trimmed of spaces and tabs, it is decimal digits
    only and fits in 64 bits; anything else (signs, exponents, words,
    blanks) is ignored.
    """
    text = F.regexp_replace(F.col("line"), r"^[ \t]+|[ \t]+$", "")
    ids = lines.select(F.when(text.rlike("^[0-9]+$"), text.try_cast("long")).alias("id"))
    return ids.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("lines"))


def new_failures(log: DataFrame, skip: DataFrame) -> DataFrame:
    """Ids that failed in some run and are not yet on the skip list."""
    failed = final_outcomes(log).where(F.col("outcome").isin(*FAILURES))
    failed = failed.join(skip.select(F.col("id").alias("req_id")), "req_id", "left_anti")
    return failed.groupBy(F.col("req_id").alias("id")).agg(
        F.min("run_id").alias("first_failed_run"),
        F.min_by("outcome", "run_id").alias("outcome"),
        F.count_distinct("run_id").alias("failed_runs"),
    )


def failure_history(log: DataFrame, skip: DataFrame) -> DataFrame:
    """Per id ever failing or listed: its record, and whether to re-admit it."""
    outcomes = final_outcomes(log)
    per_id = outcomes.groupBy(F.col("req_id").alias("id")).agg(
        F.count_if(F.col("outcome") == "ok").alias("runs_ok"),
        F.count_if(F.col("outcome").isin(*FAILURES)).alias("runs_failed"),
        F.max_by("outcome", "run_id").alias("last_outcome"),
    )
    listed = skip.select("id", F.lit(True).alias("listed"))
    rows = per_id.join(listed, "id", "full").where(
        F.col("listed").isNotNull() | (F.col("runs_failed") > 0))
    last = F.col("last_outcome")
    listed_flag = F.coalesce(F.col("listed"), F.lit(False))
    return rows.select(
        "id",
        F.coalesce("runs_ok", F.lit(0)).cast("long").alias("runs_ok"),
        F.coalesce("runs_failed", F.lit(0)).cast("long").alias("runs_failed"),
        "last_outcome",
        listed_flag.alias("listed"),
        F.coalesce((listed_flag & (last == "ok")) | (last == "exhausted"), F.lit(False)).alias("readmit"),
    )


def skip_list_update(skip: DataFrame, failures: DataFrame) -> DataFrame:
    """The skip list after appending new failures; ``added`` marks new ids."""
    old = skip.select("id", F.lit(False).alias("added"))
    new = failures.select("id", F.lit(True).alias("added")).join(old.select("id"), "id", "left_anti")
    return old.unionByName(new)


# Load runs -------------------------------------------------------------------

def load_summary_report(runs: DataFrame, log: DataFrame, skip: DataFrame) -> DataFrame:
    """Per load run: ids covered, skipped, missing, and each outcome's count."""
    r = runs.select("run_id", "lo", "hi")
    # Skipped ids below hi less those below lo are those of the range; no run meets its ids one by one.
    below = count_below(skip.select("id"), r.select("lo").union(r.select("hi")))
    r = r.join(below.select(F.col("point").alias("lo"), F.col("below").alias("_below_lo")), "lo").join(
        below.select(F.col("point").alias("hi"), F.col("below").alias("_below_hi")), "hi")
    outcomes = final_outcomes(log).withColumnRenamed("req_id", "id")
    logged = outcomes.join(runs.select("run_id", "lo", "hi"), "run_id").where((F.col("id") >= F.col("lo")) & (F.col("id") < F.col("hi")))
    logged = logged.join(skip.select("id", F.lit(True).alias("listed")), "id", "left").where(
        F.col("listed").isNull())
    counts = logged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("logged"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("ok", "rejected", "exhausted", "bad_body")],
        F.count_distinct(F.when(F.col("outcome").isin(*FAILURES), F.col("id"))).alias("new_failures"),
    )
    out = r.withColumn("skipped", F.col("_below_hi") - F.col("_below_lo")).join(counts, "run_id", "left").fillna(
        0, ["logged", "ok", "rejected", "exhausted", "bad_body", "new_failures"])
    total = (F.col("hi") - F.col("lo"))
    return out.select(
        "run_id", total.alias("total"), "ok", "skipped",
        (total - F.col("skipped") - F.col("logged")).alias("missing"),
        "rejected", "exhausted", "bad_body", "new_failures")


def ingest_restart(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Stopped runs, the later finished run that redid the range, and leftovers."""
    stopped = runs.where(F.col("ended_at").isNull()).select(
        F.col("run_id").alias("stopped_run_id"), "prefix", "lo", "hi", F.col("started_at").alias("_stopped_at"))
    done = runs.where(F.col("ended_at").isNotNull()).select(
        F.col("run_id").alias("_redo"), "prefix", "lo", "hi", F.col("started_at").alias("_redo_at"))
    redo = stopped.join(done, ["prefix", "lo", "hi"]).where(F.col("_redo_at") > F.col("_stopped_at")).groupBy(
        "stopped_run_id").agg(F.min_by("_redo", F.struct("_redo_at", "_redo")).alias("redo_run_id"))
    names = files.select(F.regexp_extract("path", r"([^/]*)$", 1).alias("_name"), "path").where(
        F.col("path").contains("/"))
    tmp_name = F.concat_ws("", "prefix", F.lit("_load_"), F.col("lo").cast("string"), F.lit("_"),
                           F.col("hi").cast("string"), F.lit(".parquet.tmp"))
    leftovers = stopped.select("stopped_run_id", tmp_name.alias("_name")).join(names, "_name").groupBy(
        "stopped_run_id").agg(F.lit(True).alias("leftover"))
    return stopped.join(redo, "stopped_run_id", "left").join(leftovers, "stopped_run_id", "left").select(
        "stopped_run_id", "prefix", "lo", "hi", "redo_run_id",
        F.col("redo_run_id").isNotNull().alias("redone"),
        F.coalesce("leftover", F.lit(False)).alias("leftover"))


# Jobs over a data folder ----------------------------------------------------

def _log(spark, root):
    return read_table(spark, root, "api_responses")


def _skip(spark, root):
    return skip_ids(read_table(spark, root, "skip_lines"))


def classify_responses_at(spark: SparkSession, root: str) -> DataFrame:
    return classify_responses(_log(spark, root))


def fetch_with_retry_at(spark: SparkSession, root: str) -> DataFrame:
    return fetch_with_retry(_log(spark, root))


def first_attempt_outcomes_at(spark: SparkSession, root: str) -> DataFrame:
    return first_attempt_outcomes(_log(spark, root))


def retry_stats_at(spark: SparkSession, root: str) -> DataFrame:
    return retry_stats(_log(spark, root))


def fetch_daily_stats_at(spark: SparkSession, root: str) -> DataFrame:
    return fetch_daily_stats(_log(spark, root))


def late_log_rows_at(spark: SparkSession, root: str) -> DataFrame:
    return late_log_rows(_log(spark, root), read_table(spark, root, "load_runs"))


def read_skip_list_at(spark: SparkSession, root: str) -> DataFrame:
    return _skip(spark, root)


def new_failures_at(spark: SparkSession, root: str) -> DataFrame:
    return new_failures(_log(spark, root), _skip(spark, root))


def failure_history_at(spark: SparkSession, root: str) -> DataFrame:
    return failure_history(_log(spark, root), _skip(spark, root))


def skip_list_update_at(spark: SparkSession, root: str) -> DataFrame:
    """Append new failures to a copy of the skip-list file; the result is read back from it."""
    path = work_dir(spark, "skip-list")
    read_table(spark, root, "skip_lines").select("line").write.text(path)
    skip = _skip(spark, root)
    landing.append_skip_ids(skip_list_update(skip, new_failures(_log(spark, root), skip)).where("added"), path)
    return skip_ids(landing.read_skip_file(spark, path)).join(
        skip.select("id", F.lit(False).alias("added")), "id", "left").select("id", F.coalesce("added", F.lit(True)).alias("added"))


def load_summary_report_at(spark: SparkSession, root: str) -> DataFrame:
    return load_summary_report(read_table(spark, root, "load_runs"), _log(spark, root), _skip(spark, root))


# Reference SQL (DuckDB) over the raw tables, used to test the jobs above.

CLASSIFY_RESPONSES_SQL = """
SELECT DISTINCT ON (run_id, req_id, attempt) run_id, req_id, attempt, status,
  CASE WHEN status = 200 THEN
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN 'ok' ELSE 'bad_body' END
       WHEN status IS NULL OR status IN (429, 500, 502, 503, 504, 508) THEN 'retryable'
       ELSE 'rejected' END AS label,
  coalesce(json_valid(body), false) AS json_ok
FROM api_responses
"""

FETCH_WITH_RETRY_SQL = """
WITH a AS (""" + CLASSIFY_RESPONSES_SQL + """),
t AS (SELECT DISTINCT ON (run_id, req_id, attempt) run_id, req_id, attempt, fetched_at FROM api_responses)
SELECT a.run_id, a.req_id,
  CASE WHEN arg_max(label, a.attempt) = 'retryable'
       THEN CASE WHEN max(a.attempt) >= 5 THEN 'exhausted' ELSE 'incomplete' END
       ELSE arg_max(label, a.attempt) END AS outcome,
  count(DISTINCT a.attempt)::INTEGER AS attempts,
  min(t.fetched_at) AS first_fetched_at, max(t.fetched_at) AS last_fetched_at
FROM a JOIN t USING (run_id, req_id, attempt)
GROUP BY a.run_id, a.req_id
"""

READ_SKIP_LIST_SQL = """
SELECT TRY_CAST(trim(line, ' \t') AS UBIGINT)::BIGINT AS id, count(*) AS lines
FROM skip_lines
WHERE regexp_full_match(trim(line, ' \t'), '[0-9]+')
  AND TRY_CAST(trim(line, ' \t') AS BIGINT) IS NOT NULL
GROUP BY 1
"""

LATE_LOG_ROWS_SQL = """
WITH a AS (SELECT DISTINCT ON (run_id, req_id, attempt) * FROM api_responses)
SELECT a.run_id, a.req_id, a.attempt, a.fetched_at, a.logged_at,
  floor(epoch_us(a.logged_at) / 1e6 - epoch_us(a.fetched_at) / 1e6)::BIGINT AS delay_s,
  coalesce(a.fetched_at < r.started_at, false) AS early
FROM a LEFT JOIN load_runs r USING (run_id)
WHERE a.logged_at - a.fetched_at > INTERVAL 1 HOUR OR coalesce(a.fetched_at < r.started_at, false)
"""

_FINAL_OUTCOMES_SQL = """
SELECT run_id, req_id, CASE WHEN outcome = 'incomplete' THEN 'exhausted' ELSE outcome END AS outcome
FROM (""" + FETCH_WITH_RETRY_SQL + """)
"""

FIRST_ATTEMPT_OUTCOMES_SQL = """
WITH a AS (""" + CLASSIFY_RESPONSES_SQL + """), o AS (""" + FETCH_WITH_RETRY_SQL + """)
SELECT o.run_id, o.req_id, a.label AS first_label, o.outcome AS final_outcome,
  coalesce(a.label = 'retryable' AND o.outcome = 'ok', false) AS recovered
FROM o LEFT JOIN a ON a.run_id = o.run_id AND a.req_id = o.req_id AND a.attempt = 1
"""

NEW_FAILURES_SQL = """
WITH f AS (""" + _FINAL_OUTCOMES_SQL + """), s AS (""" + READ_SKIP_LIST_SQL + """)
SELECT req_id AS id, min(run_id) AS first_failed_run, arg_min(outcome, run_id) AS outcome,
  count(DISTINCT run_id) AS failed_runs
FROM f
WHERE outcome IN ('rejected', 'exhausted', 'bad_body') AND req_id NOT IN (SELECT id FROM s)
GROUP BY req_id
"""

RETRY_STATS_SQL = """
WITH a AS (SELECT DISTINCT ON (run_id, req_id, attempt) * FROM api_responses),
o AS (""" + FETCH_WITH_RETRY_SQL + """)
SELECT a.status, count(*) AS attempts,
  count(DISTINCT a.run_id::VARCHAR || '_' || a.req_id::VARCHAR) AS ids,
  count(DISTINCT CASE WHEN o.outcome = 'ok' THEN a.run_id::VARCHAR || '_' || a.req_id::VARCHAR END) AS later_ok,
  avg(a.elapsed_ms) AS mean_elapsed_ms
FROM a JOIN o USING (run_id, req_id)
GROUP BY a.status
"""

FETCH_DAILY_STATS_SQL = """
WITH a AS (SELECT DISTINCT ON (run_id, req_id, attempt) * FROM api_responses),
l AS (SELECT a.*, c.label FROM a JOIN (""" + CLASSIFY_RESPONSES_SQL + """) c USING (run_id, req_id, attempt))
SELECT CAST(fetched_at AS DATE) AS day, count(*) AS attempts,
  count(*) FILTER (WHERE label = 'ok') AS ok,
  count(*) FILTER (WHERE label IN ('retryable', 'rejected')) AS errors,
  count(DISTINCT req_id) AS ids,
  quantile_disc(elapsed_ms, 0.5)::INTEGER AS p50_ms,
  max(elapsed_ms) AS max_ms
FROM l GROUP BY 1
"""

LOAD_SUMMARY_REPORT_SQL = """
WITH s AS (""" + READ_SKIP_LIST_SQL + """),
o AS (""" + _FINAL_OUTCOMES_SQL + """),
ids AS (SELECT run_id, unnest(range(lo, hi)) AS id FROM load_runs),
x AS (
  SELECT ids.run_id, ids.id, s.id IS NOT NULL AS listed, o.outcome
  FROM ids LEFT JOIN s ON ids.id = s.id LEFT JOIN o ON o.run_id = ids.run_id AND o.req_id = ids.id)
SELECT r.run_id, r.hi - r.lo AS total,
  count(x.id) FILTER (WHERE NOT listed AND outcome = 'ok') AS ok,
  count(x.id) FILTER (WHERE listed) AS skipped,
  count(x.id) FILTER (WHERE NOT listed AND outcome IS NULL) AS missing,
  count(x.id) FILTER (WHERE NOT listed AND outcome = 'rejected') AS rejected,
  count(x.id) FILTER (WHERE NOT listed AND outcome = 'exhausted') AS exhausted,
  count(x.id) FILTER (WHERE NOT listed AND outcome = 'bad_body') AS bad_body,
  count(DISTINCT x.id) FILTER (WHERE NOT listed AND outcome IN ('rejected', 'exhausted', 'bad_body'))
    AS new_failures
FROM load_runs r LEFT JOIN x USING (run_id)
GROUP BY r.run_id, r.hi, r.lo
"""
