from pyspark.sql import functions as F

from piste.functions.text import int_text
from piste.plans import details, ratings, silver
from piste.sources.tables import comp_docs


def auc(pairs):
    """Area under the ROC curve from (score, label) pairs, ties counted half."""
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_top_eight_prediction_beats_the_bar(spark, small_dir):
    bronze = comp_docs(spark, small_dir)
    results = silver.build_results(bronze, fields=("drawPouleRound", "drawTournResults"))
    pred = ratings.predict_top_eight(results, silver.build_competitions(bronze))
    places = details.placings(results).select("event_key", "name", int_text(F.col("place")).alias("p")).groupBy(
        "event_key", "name").agg(F.min("p").alias("p"))
    ind = details.pool_indicators(results).select("event_key", "poule", "entrant", "name")
    labelled = pred.join(ind, ["event_key", "poule", "entrant"]).join(places, ["event_key", "name"])
    rows = labelled.select("probability", F.coalesce((F.col("p") >= 1) & (F.col("p") <= 8), F.lit(False)).alias("y"))
    pairs = [(r["probability"], r["y"]) for r in rows.collect()]
    assert pairs and all(0.0 <= s <= 1.0 for s, _ in pairs)
    assert auc(pairs) >= 0.7


def test_top_eight_prediction_reads_results_once(spark, small_dir):
    bronze, seen = comp_docs(spark, small_dir), spark.sparkContext.accumulator(0)
    results = silver.build_results(bronze, fields=("drawPouleRound", "drawTournResults")).checkpoint()

    @F.udf("string")
    def noted(key):
        seen.add(1)
        return key

    ratings.predict_top_eight(results.withColumn("event_key", noted("event_key")), silver.build_competitions(bronze)).count()
    assert seen.value == results.count()


def test_return_prediction_beats_the_bar(spark, small_dir):
    bronze = comp_docs(spark, small_dir)
    results, comps = details.results_with(bronze, "drawTournResults"), silver.build_competitions(bronze)
    years = {r["comp_id"]: r["comp_year"] for r in comps.collect()}
    active = {(r["uid"], years[r["comp_id"]]) for r in details.placings(results).select("uid", "comp_id").collect()
              if r["uid"] is not None and years.get(r["comp_id"]) is not None}
    got = {(r["uid"], r["comp_year"]): r["probability"] for r in ratings.predict_return(results, comps).collect()}
    assert got.keys() == {(u, y) for u, y in active if y > 2017}
    assert all(0.0 <= p <= 1.0 for p in got.values())
    held = {y for _, y in active}
    pairs = [(p, (u, y + 1) in active) for (u, y), p in got.items() if y + 1 in held]
    assert len(pairs) >= 500 and auc(pairs) >= 0.6


def test_seasons_count_only_what_was_known_by_then(spark):
    """Made-up placings of two fencers, one row entered twice in an event."""
    comps = spark.createDataFrame([(1, 2015), (2, 2015), (3, 2016), (4, 2019), (5, None)], "comp_id int, comp_year int")
    entries = [(1, [("a", "1"), ("a", "9")]), (2, [("a", "x"), ("b", "3")]), (3, [("a", "8")]), (4, [("a", None), (None, "1")]), (5, [("b", "1")])]
    results = spark.createDataFrame(
        [(str(c), c, [(p, u, None, None, None, None) for u, p in rows]) for c, rows in entries],
        "event_key string, comp_id int, drawTournResults array<struct<place:string,uid:string,name:string,region:string,club:string,country:string>>")
    got = {tuple(r) for r in ratings.seasons(results, comps).select(
        "uid", "comp_year", "competitions", "events", "finals", "earlier_years", "missed_years", "last_competitions", "returned").collect()}
    assert got == {("a", 2015, 2, 3, 1, 0, 0, 0, True), ("b", 2015, 1, 1, 1, 0, 0, 0, False),
                   ("a", 2016, 1, 1, 1, 1, 0, 2, False), ("a", 2019, 1, 1, 0, 2, 2, 0, False)}
    empty = ratings.predict_return(results.where("comp_id = 4"), comps).collect()
    assert [(r["uid"], r["probability"]) for r in empty] == [("a", 0.5)]
