"""Physical-plan checks: pruning, map-side dedupe, partition filters, no Python."""

import tempfile

from piste.plans import details, reports, silver
from piste.sources.tables import comp_docs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_in_the_jvm(spark, odd_dir):
    bronze = comp_docs(spark, odd_dir)
    events = silver.build_events(bronze)
    results = silver.build_results(bronze, events, fields=("drawTournResults",))
    comps = silver.build_competitions(bronze)
    for df in (reports.most_wins(results, comps, events), reports.unrecorded_results(results, comps, events),
               details.head_to_head(silver.build_results(bronze, fields=("drawPouleRound",)))):
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_dedupe_limits_before_the_shuffle(spark, odd_dir):
    text = plan(silver.build_competitions(comp_docs(spark, odd_dir)))
    assert "WindowGroupLimit" in text


def test_competitions_scan_skips_event_text(spark, odd_dir):
    text = plan(silver.build_competitions(comp_docs(spark, odd_dir)))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("events" not in s and "availEvents" not in s for s in schemas)


def test_events_scan_reads_one_field_of_cmp(spark, odd_dir):
    text = plan(silver.build_events(comp_docs(spark, odd_dir)))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("comp_start" not in s and "events:" not in s for s in schemas)
