import pytest
from pyspark.sql import functions as F

from piste.plans import details, silver
from piste.sources.tables import comp_docs


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    return silver.build_results(comp_docs(spark, odd_dir), fields=("drawPouleRound", "drawTableaux")).persist()


def joined_head_to_head(results):
    """Head-to-head by joining each cell to the opponent's entry."""
    bouts = details.pool_bouts(results).where(F.col("victory").isNotNull() & F.col("name").isNotNull())
    opponents = details.poule_entries(results).select(
        "event_key", "poule", F.col("entrant").alias("opponent"), F.col("name").alias("opponent_name")
    ).where(F.col("opponent_name").isNotNull())
    return bouts.join(opponents, ["event_key", "poule", "opponent"]).groupBy("name", "opponent_name").agg(
        F.count(F.lit(1)).alias("bouts"), F.count_if("victory").alias("wins"))


def joined_indicators(results):
    """Pool indicators from the bout cells with a join for touches received."""
    bouts = details.pool_bouts(results)
    given = bouts.groupBy("event_key", "poule", "entrant").agg(
        F.max("name").alias("name"), F.count("victory").alias("bouts"),
        F.count_if("victory").alias("victories"),
        F.coalesce(F.sum("touches"), F.lit(0)).cast("long").alias("ts"))
    received = bouts.where(F.col("entrant") != F.col("opponent")).groupBy(
        "event_key", "poule", F.col("opponent").alias("entrant")).agg(F.sum("touches").cast("long").alias("tr"))
    out = given.join(received, ["event_key", "poule", "entrant"], "left").withColumn(
        "tr", F.coalesce("tr", F.lit(0)).cast("long"))
    return out.withColumn("indicator", F.col("ts") - F.col("tr"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_head_to_head_equals_join_form(results):
    assert rows(details.head_to_head(results)) == rows(joined_head_to_head(results))


def test_pool_indicators_equal_join_form(results):
    cols = ["event_key", "poule", "entrant", "name", "bouts", "victories", "ts", "tr", "indicator"]
    assert rows(details.pool_indicators(results).select(cols)) == rows(joined_indicators(results).select(cols))


def test_pool_bout_cells(spark):
    # Made-up poule: two entrants, one odd cell.
    text = ("{'1': {'drawPouleRound': {'poules': {'1': {'1': {'name': 'A', 'matches': {'2': 'V5'}}, "
            "'2': {'name': 'B', 'matches': {'1': 'D3', '3': 'X'}}}}}}}")
    bronze = spark.createDataFrame(
        [("f", 0, ("1", "c", None, None, None, "open", None), "1", [("11", "1", "open", "MF", "x")], text)],
        "batch_file string, batch_seq long, cmp struct<cmp_id:string,name:string,comp_start:string,"
        "comp_end:string,host:string,category:string,date:string>, firstevent string, availEvents "
        "array<struct<event_id:string,event:string,category:string,short_desc:string,long_desc:string>>, "
        "events string")
    res = silver.build_results(bronze, fields=("drawPouleRound",))
    cells = {(r["entrant"], r["opponent"]): (r["victory"], r["touches"]) for r in details.pool_bouts(res).collect()}
    assert cells == {("1", "2"): (True, 5), ("2", "1"): (False, 3), ("2", "3"): (None, None)}
    ind = {r["entrant"]: (r["bouts"], r["victories"], r["ts"], r["tr"]) for r in details.pool_indicators(res).collect()}
    assert ind == {"1": (1, 1, 5, 3), "2": (1, 0, 3, 5)}
    h2h = {(r["name"], r["opponent_name"]): (r["bouts"], r["wins"]) for r in details.head_to_head(res).collect()}
    assert h2h == {("A", "B"): (1, 1), ("B", "A"): (1, 0)}
