"""The change feed equals a comparison of whole tables, rebuilt at every landing."""

import json

import pytest
from pyspark.sql import functions as F

from piste import schemas
from piste.operators.ranking import carried_forward

KEYS = {"competitions": "comp_id", "events": "event_key", "results": "event_key"}


def landing(seq, comp, listed, details, name="Cup", file="a"):
    """A made-up landed document; ``listed`` holds (event id, number, code)."""
    return json.dumps({
        "batch_file": file, "batch_seq": seq, "events": details, "cmp": {"cmp_id": comp, "name": name},
        "availEvents": [{"event_id": i, "event": n, "short_desc": c} for i, n, c in listed]})


ROWS = [
    landing(1, "1", [("10", "1", "ME"), ("11", "2", "WE")], "{'1': {'detailedResults': True}, '2': {}}"),
    landing(1, "2", [("20", "1", "ME")], "{'1': {'drawPouleResults': {'a': {'name': 'x'}, 'b': {}}}}"),
    landing(2, "1", [("10", "1", "ME"), ("11", "2", "WE")], "{'1': {'detailedResults': True}, '2': {}}"),
    landing(2, "2", [("20", "1", "ME")], "{'01': {'drawPouleResults': {'b': {}, 'a': {'name': 'x'}}}}", name="Open"),
    landing(3, "2", [("10", "2", "ME"), ("20", "1", "ME")], "{'1': {}, '2': {}}"),  # takes event 10 over
    landing(4, "1", [("11", "3", "WE")], "{'3': {'detailedResults': False}}"),  # its number changes
    landing(5, "1", [("10", "1", "ME")], "{'1': {"),  # takes event 10 back, but can't be read
    landing(6, "1", [], "{'1': {}, '3': {}}"),
    landing(6, "1", [], "{'1': {'detailedResults': True}}", file="b"),
    landing(6, "x", [("30", "1", "ME")], "{'1': {}}"),
    landing(7, " 2 ", [], None),
]


@pytest.fixture(scope="module")
def bronze(spark):
    return spark.createDataFrame([(r,) for r in ROWS], "j string").selectExpr(
        f"from_json(j, '{schemas.BRONZE.simpleString()}') r").select("r.*").repartition(3).checkpoint()


def test_values_are_carried_over_partitions(spark):
    """One group holds most rows and spans all partitions."""
    rows = [("a" if i % 10 else "b", i, str(i) if i % 7 == 0 else None) for i in range(2000)]
    got = carried_forward(spark.createDataFrame(rows, "k string, i int, v string").repartition(5), ["k"], "i", ["v"])
    last, expected = {}, {}
    for k, i, v in rows:
        expected[i] = last.get(k)
        last[k] = v or last.get(k)
    assert {r["i"]: r["v_before"] for r in got.collect()} == expected


def test_rows_are_worked_out_once_before_values_are_carried(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(value):
        seen.add(1)
        return value

    rows = spark.range(100).select(F.lit("a").alias("k"), "id", noted(F.col("id").cast("string")).alias("v"))
    assert carried_forward(rows, ["k"], "id", ["v"]).where("v_before is not null").count() == 99
    assert seen.value == 100
