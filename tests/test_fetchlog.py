import duckdb
import pytest

from piste.plans import fetchlog
from piste.sources.tables import read_table


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("api_responses", "skip_lines", "load_runs", "landed_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


def norm(rows):
    out = []
    for r in rows:
        out.append(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v is not None and hasattr(v, "hour")
                         else v for v in r))
    return sorted(out, key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_classify_matches_sql(spark, folder):
    got = fetchlog.classify_responses(read_table(spark, folder, "api_responses")).collect()
    assert norm(got) == norm(duck(folder, fetchlog.CLASSIFY_RESPONSES_SQL))


def test_fetch_with_retry_matches_sql(spark, folder):
    got = fetchlog.fetch_with_retry(read_table(spark, folder, "api_responses")).collect()
    assert norm(got) == norm(duck(folder, fetchlog.FETCH_WITH_RETRY_SQL))


def test_read_skip_list_matches_sql(spark, folder):
    got = fetchlog.skip_ids(read_table(spark, folder, "skip_lines")).collect()
    assert norm(got) == norm(duck(folder, fetchlog.READ_SKIP_LIST_SQL))


def test_late_log_rows_match_sql(spark, folder):
    log = read_table(spark, folder, "api_responses")
    got = fetchlog.late_log_rows(log, read_table(spark, folder, "load_runs")).collect()
    assert norm(got) == norm(duck(folder, fetchlog.LATE_LOG_ROWS_SQL))


def test_skip_list_lines(spark):
    # Made-up skip-list lines: blanks, padding, signs, exponents and repeats.
    lines = spark.createDataFrame([(s,) for s in ["12", " 12\t", "", "  ", "-5", "1e3", "12,5", "id", "007",
                                                   "99999999999999999999"]], "line string")
    got = {r["id"]: r["lines"] for r in fetchlog.skip_ids(lines).collect()}
    assert got == {12: 2, 7: 1}


def test_outcomes_add_up_per_run(spark, folder):
    runs = read_table(spark, folder, "load_runs")
    report = fetchlog.load_summary_report(runs, read_table(spark, folder, "api_responses"),
                                          fetchlog.skip_ids(read_table(spark, folder, "skip_lines")))
    for r in report.collect():
        assert r["ok"] + r["skipped"] + r["missing"] + r["rejected"] + r["exhausted"] + r["bad_body"] == r["total"]
        assert min(r["ok"], r["skipped"], r["missing"]) >= 0
    assert report.count() == runs.count()


def test_skip_list_update_is_idempotent(spark, folder):
    log = read_table(spark, folder, "api_responses")
    skip = fetchlog.skip_ids(read_table(spark, folder, "skip_lines"))
    once = fetchlog.skip_list_update(skip, fetchlog.new_failures(log, skip))
    again_skip = once.select("id").withColumn("lines", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(1))
    twice = fetchlog.skip_list_update(again_skip, fetchlog.new_failures(log, again_skip))
    assert sorted(r["id"] for r in once.collect()) == sorted(r["id"] for r in twice.collect())
    assert not any(r["added"] for r in twice.collect())


@pytest.mark.parametrize("job,sql", [
    ("first_attempt_outcomes", "FIRST_ATTEMPT_OUTCOMES_SQL"),
    ("new_failures", "NEW_FAILURES_SQL"),
    ("retry_stats", "RETRY_STATS_SQL"),
    ("fetch_daily_stats", "FETCH_DAILY_STATS_SQL"),
    ("load_summary_report", "LOAD_SUMMARY_REPORT_SQL"),
])
def test_jobs_match_reference_sql(spark, folder, job, sql):
    fn = getattr(fetchlog, f"{job}_at")
    got = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in fn(spark, folder).collect()]
    exp = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in duck(folder, getattr(fetchlog, sql))]
    assert norm(got) == norm(exp)
