"""Fencer ratings, communities, identities and finish predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from piste.functions.text import int_text
from piste.operators.graph import connected_components, pagerank, rank_desc, relative_pagerank
from piste.plans import details, silver
from piste.plans.details import head_to_head, placings, pool_indicators
from piste.session import stored


def _h2h_graph(h2h: DataFrame):
    nodes = h2h.select(F.col("name").alias("node")).unionByName(
        h2h.select(F.col("opponent_name").alias("node"))).distinct()
    return nodes


def fencer_components(h2h: DataFrame) -> DataFrame:
    """Names grouped by having met in pool bouts; component = smallest name."""
    nodes = _h2h_graph(h2h)
    edges = h2h.select(F.col("name").alias("src"), F.col("opponent_name").alias("dst"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("name"), F.col("label").alias("component"), "size")


def fencer_strength_rank(h2h: DataFrame) -> DataFrame:
    """PageRank over losers pointing at winners, weighted by wins."""
    h2h = stored(h2h, "bouts")
    nodes = _h2h_graph(h2h)
    edges = h2h.where((F.col("name") != F.col("opponent_name")) & (F.col("wins") > 0)).select(
        F.col("opponent_name").alias("src"), F.col("name").alias("dst"), F.col("wins").cast("double").alias("weight"))
    scores = pagerank(nodes, edges)
    ranked = rank_desc(scores, "score")
    return ranked.select(F.col("node").alias("name"), "score", F.col("rank").cast("int").alias("rank"))


def club_strength(results: DataFrame) -> DataFrame:
    """Mean strength of each club's fencers in each year, from who beat whom in that year's pools.

    ``results`` carry ``comp_year``.  A fencer's strength is the PageRank score of
    :func:`fencer_strength_rank` within the year, relative to the year's average.
    A fencer placed for two clubs counts in both, and once in each.
    """
    results = results.where("comp_year is not null")
    h2h = stored(head_to_head(results, by=["comp_year"]), "bouts-by-year")
    nodes = h2h.select("comp_year", F.explode(F.array("name", "opponent_name")).alias("node"))
    edges = h2h.where("name != opponent_name and wins > 0").select(
        "comp_year", F.col("opponent_name").alias("src"), F.col("name").alias("dst"), F.col("wins").alias("weight"))
    members = placings(results, carry=["comp_year"]).where("club != '' and name is not null").select(
        "club", "comp_year", F.col("name").alias("node")).distinct()
    return members.join(relative_pagerank(nodes, edges, "comp_year"), ["comp_year", "node"]).groupBy("club", "comp_year").agg(
        F.count("*").alias("fencers"), F.avg("strength").alias("mean_strength"))


def predict_top_eight(results: DataFrame, competitions: DataFrame, train_until: int = 2018,
                 predict_from: int = 2019) -> DataFrame:
    """Probability that an entrant finishes in the top eight, from its pool record.

    A logistic regression (Spark ML) is fitted on competitions up to
    ``train_until`` and scored on those from ``predict_from``.  Features are
    the entrant's own pool indicators in the event and the field size.
    Results and examples are each stored once, so no document is parsed
    again for a feature or a pass of the regression.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    results = stored(results, "results")
    ind = pool_indicators(results)
    places = placings(results).select("event_key", "name", int_text(F.col("place")).alias("place_no"))
    best = places.groupBy("event_key", "name").agg(F.min("place_no").alias("place_no"))
    field = places.groupBy("event_key").agg(F.count(F.lit(1)).alias("field"))
    years = results.select("event_key", "comp_id").join(competitions.select("comp_id", "comp_year"), "comp_id")
    rows = ind.join(best, ["event_key", "name"]).join(field, "event_key").join(years, "event_key").where(
        F.col("comp_year").isNotNull())
    bouts = F.greatest(F.col("bouts"), F.lit(1))
    rows = rows.select(
        "event_key", "poule", "entrant", "comp_year",
        F.coalesce((F.col("place_no") >= 1) & (F.col("place_no") <= 8), F.lit(False)).cast("double").alias("label"),
        (F.col("victories") / bouts).alias("win_rate"),
        (F.col("indicator") / bouts).alias("ind_rate"),
        (F.col("ts") / bouts).alias("ts_rate"),
        (F.col("tr") / bouts).alias("tr_rate"),
        F.col("bouts").cast("double").alias("bouts"),
        (F.lit(8.0) / F.col("field")).alias("top_eight_share"),
        F.col("field").cast("double").alias("field"),
    )
    features = ["win_rate", "ind_rate", "ts_rate", "tr_rate", "bouts", "top_eight_share", "field"]
    rows = stored(rows, "examples")
    assembled = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(rows)
    train = assembled.where(F.col("comp_year") <= train_until)
    test = assembled.where(F.col("comp_year") >= predict_from)
    model = LogisticRegression(maxIter=100, regParam=0.01, featuresCol="features", labelCol="label").fit(train)
    scored = model.transform(test)
    return scored.select("event_key", "poule", "entrant",
                         vector_to_array("probability").getItem(1).alias("probability"))


def seasons(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """One row per fencer (``uid``) and year with a placing: what they did by then, and whether they ``returned``.

    ``returned`` says whether the fencer also has a placing in the year after.
    """
    years = competitions.where("comp_year is not null").select("comp_id", "comp_year")
    place = int_text(F.col("place"))
    entered = placings(results).where("uid is not null").join(years, "comp_id").groupBy("uid", "comp_year", "comp_id").agg(
        F.count("*").alias("events"), F.count_if(place.between(1, 8)).alias("finals"))
    active = entered.groupBy("uid", "comp_year").agg(
        F.count("*").alias("competitions"), F.sum("events").alias("events"), F.sum("finals").alias("finals"))
    fencer = Window.partitionBy("uid").orderBy("comp_year")
    earlier, last = F.row_number().over(fencer) - 1, F.lag("comp_year").over(fencer)
    return active.withColumns({
        "earlier_years": earlier,
        "missed_years": F.coalesce(F.col("comp_year") - F.min("comp_year").over(fencer) - earlier, F.lit(0)),
        "last_competitions": F.when(last == F.col("comp_year") - 1, F.lag("competitions").over(fencer)).otherwise(0),
        "returned": F.coalesce(F.lead("comp_year").over(fencer) == F.col("comp_year") + 1, F.lit(False))})


def predict_return(results: DataFrame, competitions: DataFrame, train_until: int = 2017) -> DataFrame:
    """Probability that a fencer competes again in the year after, for each of their years after ``train_until``.

    A logistic regression (Spark ML) is fitted on the years up to ``train_until``.
    Its features are counts up to the end of the year in question.  Without
    any year to learn from, every probability is a half.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    counts = ["competitions", "events", "finals", "earlier_years", "missed_years", "last_competitions"]
    rows = stored(seasons(results, competitions), "seasons")
    rows = rows.select("uid", "comp_year", F.col("returned").cast("double").alias("label"), *(F.log1p(c).alias(c) for c in counts))
    rows = VectorAssembler(inputCols=counts, outputCol="features").transform(rows)
    known, asked = rows.where(F.col("comp_year") <= train_until), rows.where(F.col("comp_year") > train_until)
    if known.isEmpty():
        return asked.select("uid", "comp_year", F.lit(0.5).alias("probability"))
    model = LogisticRegression(maxIter=100, regParam=0.001, family="binomial").fit(known)
    return model.transform(asked).select("uid", "comp_year", vector_to_array("probability").getItem(1).alias("probability"))


def _norm_name(col):
    """Name for matching: no-break spaces and runs of spaces collapsed, trimmed, lower case."""
    return F.lower(F.trim(F.regexp_replace(col, r"[\s ]+", " ")))


def fencer_identity_resolution(results: DataFrame) -> DataFrame:
    """One identity per real fencer across spellings, uids and competitions.

    A placing with a uid belongs to that uid.  A placing without one joins
    the uid whose placings carry the same normalised name, when exactly one
    uid does; otherwise it forms an identity of its normalised name, so
    namesakes with different uids are never merged.  The identity's name is
    its most frequent spelling.
    """
    p = placings(results).where(F.col("name").isNotNull() | F.col("uid").isNotNull()).select(
        "uid", "name", _norm_name(F.col("name")).alias("norm"))
    owners = p.where(F.col("uid").isNotNull() & F.col("norm").isNotNull()).groupBy("norm").agg(
        F.count_distinct("uid").alias("_uids"), F.min("uid").alias("_owner"))
    p = p.join(owners, "norm", "left")
    identity = (F.when(F.col("uid").isNotNull(), F.concat(F.lit("uid:"), F.col("uid")))
                .when(F.col("_uids") == 1, F.concat(F.lit("uid:"), F.col("_owner")))
                .otherwise(F.concat(F.lit("name:"), F.col("norm"))))
    pairs = p.select("name", "uid", identity.alias("identity")).groupBy("name", "uid", "identity").agg(
        F.count(F.lit(1)).alias("placings"))
    usual = Window.partitionBy("identity").orderBy(F.desc("placings"), F.asc_nulls_last("name"))
    spelled = pairs.where(F.col("name").isNotNull()).groupBy("identity", "name").agg(
        F.sum("placings").alias("placings")).withColumn("_rn", F.row_number().over(usual)).where("_rn = 1").select(
        "identity", F.col("name").alias("identity_name"))
    return pairs.join(spelled, "identity", "left").select("name", "uid", "identity", "identity_name", "placings")


# Jobs over a data folder ----------------------------------------------------

def _h2h(spark, root):
    return head_to_head(details._results(spark, root, "drawPouleRound"))


def fencer_components_at(spark, root):
    return fencer_components(_h2h(spark, root))


def fencer_strength_rank_at(spark, root):
    return fencer_strength_rank(_h2h(spark, root))


def club_strength_at(spark, root):
    """Club strengths by year over a data folder; each document is parsed once."""
    from piste.sources.tables import comp_docs
    results = silver.build_results(comp_docs(spark, root), fields=("drawPouleRound", "drawTournResults"), comp_cols=("comp_year",))
    return club_strength(stored(results, "results"))


def predict_top_eight_at(spark, root):
    from piste.sources.tables import comp_docs
    bronze = comp_docs(spark, root)
    results = silver.build_results(bronze, fields=("drawPouleRound", "drawTournResults"))
    return predict_top_eight(results, silver.build_competitions(bronze))


def predict_return_at(spark, root):
    from piste.sources.tables import comp_docs
    bronze = comp_docs(spark, root)
    return predict_return(details.results_with(bronze, "drawTournResults"), silver.build_competitions(bronze))


def fencer_identity_resolution_at(spark, root):
    return fencer_identity_resolution(details._results(spark, root, "drawTournResults"))
