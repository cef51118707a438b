"""Jobs against their DuckDB reference SQL over the raw tables."""

import datetime
import os

import duckdb
import pytest

from piste.plans import documents, fetchlog, resume, silver

TABLES = ("comp_docs", "api_responses", "skip_lines", "load_runs", "landed_files")


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


def norm(rows):
    def fix(v):
        if isinstance(v, datetime.datetime) and v.tzinfo is not None:
            return v.replace(tzinfo=None)
        return v
    return sorted((tuple(fix(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("job,sql", [
    (silver.events_per_competition_at, silver.BUILD_EVENTS_PER_COMPETITION_SQL),
    (silver.quarantine_at, silver.QUARANTINE_BAD_ROWS_SQL),
    (documents.reload_history_at, documents.RELOAD_HISTORY_SQL),
    (resume.resume_loads_at, resume.OPEN_RANGES_SQL),
])
def test_job_matches_reference_sql(spark, folder, job, sql):
    assert norm(job(spark, folder).collect()) == norm(duck(folder, sql))
