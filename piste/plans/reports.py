"""Gold reports over the silver tables.

Every report takes DataFrames (results, competitions, events) so that it
runs the same over freshly built silver or over written tables.  Counting
distinct competitions is done in two aggregation steps -- first one row
per fencer, event code and competition, then totals -- so each step
combines map-side and no ``Expand`` doubles the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from piste.functions.dates import display_date
from piste.plans.details import placings

MEDALS = {"gold": "1", "silver": "2", "bronze": "3"}


def _medal_counts():
    return [F.count_if(F.col("place") == v).alias(k) for k, v in MEDALS.items()]


def _win_board(rows: DataFrame, keys) -> DataFrame:
    """Attended/won counts and win dates per ``keys``, from placing rows.

    ``rows`` holds one row per placing with ``comp_id``, ``won`` and
    ``start_date``.
    """
    per_comp = rows.groupBy(*keys, "comp_id").agg(
        F.max("won").alias("won"), F.max("start_date").alias("start_date"))
    return per_comp.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tourns_attended"),
        F.count_if("won").alias("tourns_won"),
        F.min(F.when(F.col("won"), F.col("start_date"))).alias("first_win_date"),
        F.max(F.when(F.col("won"), F.col("start_date"))).alias("last_win_date"),
    ).where(F.col("tourns_won") > 0)


def with_context(results: DataFrame, competitions: DataFrame | None, events: DataFrame | None,
                 comp_cols=(), event_cols=()) -> DataFrame:
    """Results with the named competition and event columns attached.

    Columns the results already carry (see ``build_results(..., comp_cols,
    event_cols)``) are used as they are; the rest come from inner joins on
    ``comp_id`` and ``event_key``, exactly as the joins would give them.
    """
    need_c = [c for c in comp_cols if c not in results.columns]
    if need_c:
        results = results.join(competitions.select("comp_id", *need_c), "comp_id")
    need_e = [c for c in event_cols if c not in results.columns]
    if need_e:
        results = results.join(events.select("event_key", *need_e), "event_key")
    return results


def _placings_in(results, competitions, events, since_year, category=None):
    rows = with_context(results, competitions, events, ("comp_year", "category", "start_date"), ("short_desc",))
    rows = rows.where(F.col("comp_year") >= since_year)
    if category is not None:
        rows = rows.where(F.col("category") == category)
    rows = rows.select("event_key", "comp_id", "drawTournResults", "start_date",
                       F.col("category").alias("comp_category"), F.col("short_desc").alias("event"))
    return placings(rows, carry=("start_date", "comp_category", "event"))


def most_wins(results: DataFrame, competitions: DataFrame, events: DataFrame,
              since_year: int = 2015, category: str = "open") -> DataFrame:
    """Fencers by competitions won per event code, in one category since a year.

    Names are grouped as written (namesakes merge); a win is place exactly
    ``'1'``.  Ordered by wins, then name, then event code.
    """
    rows = _placings_in(results, competitions, events, since_year, category)
    board = _win_board(rows, ["name", "event"])
    return by_wins(board.select("name", "event", "tourns_attended", "tourns_won", "first_win_date", "last_win_date"))


def by_wins(board: DataFrame) -> DataFrame:
    """A leaderboard in its order: most wins first, then by name and event code."""
    return board.orderBy(F.desc("tourns_won"), F.asc("name"), F.asc("event"))


def most_wins_by_category(results, competitions, events, since_year: int = 2015) -> DataFrame:
    """The wins leaderboard of every competition category at once."""
    rows = _placings_in(results, competitions, events, since_year).where(
        F.col("comp_category").isNotNull()).withColumnRenamed("comp_category", "category")
    board = _win_board(rows, ["category", "name", "event"])
    return board.select("category", "name", "event", "tourns_attended", "tourns_won",
                        "first_win_date", "last_win_date")


def most_wins_by_uid(results, competitions, events, since_year: int = 2015,
                     category: str = "open") -> DataFrame:
    """The leaderboard grouped by fencer uid; ``name`` is the uid's usual name."""
    rows = _placings_in(results, competitions, events, since_year, category).where(
        F.col("uid").isNotNull())
    board = _win_board(rows, ["uid", "event"])
    name_counts = rows.where(F.col("name").isNotNull()).groupBy("uid", "event", "name").count()
    usual = Window.partitionBy("uid", "event").orderBy(F.desc("count"), F.asc("name"))
    names = name_counts.withColumn("_rn", F.row_number().over(usual)).where("_rn = 1").select(
        "uid", "event", "name")
    return board.join(names, ["uid", "event"], "left").select(
        "uid", "event", "name", "tourns_attended", "tourns_won", "first_win_date", "last_win_date")


def unrecorded_results(results, competitions, events) -> DataFrame:
    """Events whose results were published with an empty placings list."""
    empty = results.where(F.size("drawTournResults") == 0)
    rows = with_context(empty, competitions, events, ("comp_name", "comp_year", "start_date"),
                        ("short_desc", "long_desc"))
    return rows.select("event_key", "comp_name", "comp_year", "start_date", "short_desc", "long_desc")


def uid_name_variants(results) -> DataFrame:
    """Per uid: placings and the distinct spellings of its name."""
    return placings(results).where(F.col("uid").isNotNull()).groupBy("uid").agg(
        F.count(F.lit(1)).alias("placings"),
        F.count_distinct("name").alias("names"),
        F.array_sort(F.collect_set("name")).alias("variants"),
    )


def club_changes(results, competitions) -> DataFrame:
    """Fencers (by uid) recorded with two or more clubs, first and latest club."""
    rows = placings(with_context(results, competitions, None, ("start_date",)), carry=("start_date",)).where(
        F.col("uid").isNotNull() & F.col("club").isNotNull() & F.col("start_date").isNotNull())
    order = F.struct("start_date", "event_key", "idx")
    return rows.groupBy("uid").agg(
        F.count_distinct("club").alias("clubs"),
        F.min_by("club", order).alias("first_club"),
        F.max_by("club", order).alias("last_club"),
    ).where(F.col("clubs") >= 2)


def namesake_report(results) -> DataFrame:
    """Names shared by several uids, which the name-based leaderboard merges."""
    return placings(results).where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count_distinct("uid").alias("uids"),
        F.count(F.lit(1)).alias("placings"),
        F.count_if("won").alias("wins"),
    ).where(F.col("uids") >= 2)


def fencer_career(results, competitions) -> DataFrame:
    """Career summary per fencer name over all results."""
    rows = placings(with_context(results, competitions, None, ("start_date",)), carry=("start_date",)).where(
        F.col("name").isNotNull())
    return rows.groupBy("name").agg(
        F.count_distinct("comp_id").alias("competitions"),
        F.count_distinct("event_key").alias("events"),
        F.count_if("won").alias("wins"),
        F.count_if(F.col("place").isin("1", "2", "3")).alias("podiums"),
        F.min("start_date").alias("first_seen"),
        F.max("start_date").alias("last_seen"),
    )


def podium_counts(results, events) -> DataFrame:
    """Gold, silver and bronze per fencer name and event code."""
    rows = placings(with_context(results, None, events, (), ("short_desc",)), carry=("short_desc",)).where(
        F.col("name").isNotNull())
    return rows.groupBy("name", "short_desc").agg(*_medal_counts()).withColumn(
        "total", F.col("gold") + F.col("silver") + F.col("bronze")).where(F.col("total") > 0)


def club_medal_table(results, competitions) -> DataFrame:
    """Medals of clubs by competition year, with their medalling fencers."""
    rows = placings(with_context(results, competitions, None, ("comp_year",)), carry=("comp_year",)).where(
        F.col("club").isNotNull() & (F.col("club") != "") & F.col("comp_year").isNotNull())
    medal = F.col("place").isin(*MEDALS.values())
    return rows.groupBy("club", "comp_year").agg(
        *_medal_counts(), F.count_distinct(F.when(medal, F.col("name"))).alias("fencers"),
    ).where((F.col("gold") + F.col("silver") + F.col("bronze")) > 0)


def region_medal_table(results, events) -> DataFrame:
    """Medal and participation counts per region and event code."""
    rows = placings(with_context(results, None, events, (), ("short_desc",)), carry=("short_desc",)).where(
        F.col("region").isNotNull() & F.col("short_desc").isNotNull())
    return rows.groupBy("region", "short_desc").agg(
        F.count(F.lit(1)).alias("entries"), *_medal_counts()).withColumn(
        "win_rate", F.col("gold").cast("double") / F.col("entries"))


def fencer_activity_by_year(results, competitions) -> DataFrame:
    """Per fencer name and year: competitions, events, wins and first year."""
    rows = placings(with_context(results, competitions, None, ("comp_year",)), carry=("comp_year",)).where(
        F.col("name").isNotNull() & F.col("comp_year").isNotNull())
    per_year = rows.groupBy("name", "comp_year").agg(
        F.count_distinct("comp_id").alias("competitions"),
        F.count_distinct("event_key").alias("events"),
        F.count_if("won").alias("wins"),
    )
    return per_year.withColumn("first_year", F.min("comp_year").over(Window.partitionBy("name")))


def _per_competition_activity(events, results) -> DataFrame:
    """Per comp_id: events listed, events recorded and placings."""
    listed = events.groupBy("comp_id").agg(F.count(F.lit(1)).alias("events"))
    sized = results.select("comp_id", F.size("drawTournResults").alias("n"))
    recorded = sized.groupBy("comp_id").agg(
        F.count_if(F.col("n") > 0).alias("recorded"),
        F.sum(F.when(F.col("n") > 0, F.col("n"))).alias("placings"))
    return listed.join(recorded, "comp_id", "full")


def competitions_per_year(competitions, events, results) -> DataFrame:
    """Competitions, events, recorded events and placings by year and category."""
    act = _per_competition_activity(events, results)
    rows = competitions.select("comp_id", "comp_year", "category").join(act, "comp_id", "left")
    return rows.groupBy("comp_year", "category").agg(
        F.count(F.lit(1)).alias("competitions"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("events"),
        F.coalesce(F.sum("recorded"), F.lit(0)).cast("long").alias("recorded"),
        F.coalesce(F.sum("placings"), F.lit(0)).cast("long").alias("placings"),
    )


def host_stats(competitions, events, results) -> DataFrame:
    """Per host: competitions, date span and share of events with results."""
    act = _per_competition_activity(events, results)
    rows = competitions.select("comp_id", "host", "start_date").join(act, "comp_id", "left")
    out = rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("competitions"),
        F.min("start_date").alias("first_date"),
        F.max("start_date").alias("last_date"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("events"),
        F.coalesce(F.sum("recorded"), F.lit(0)).cast("long").alias("_recorded"),
    )
    return out.withColumn(
        "recorded_share",
        F.when(F.col("events") > 0, F.col("_recorded").cast("double") / F.col("events"))).drop("_recorded")


def _field_sizes(results, competitions=None, events=None, comp_cols=(), event_cols=()) -> DataFrame:
    rows = with_context(results.where(F.size("drawTournResults") > 0), competitions, events, comp_cols, event_cols)
    return rows.select("event_key", "comp_id", *comp_cols, *event_cols, F.size("drawTournResults").alias("size"))


def field_size_stats(results, events, competitions) -> DataFrame:
    """Field sizes per event code and competition category."""
    rows = _field_sizes(results, competitions, events, ("category",), ("short_desc",))
    return rows.groupBy("short_desc", "category").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
        F.avg("size").alias("avg_size"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY size)").cast("int").alias("median_size"),
    )


def approx_field_quantiles(results, events) -> DataFrame:
    """Approximate median and 90th percentile of field size per event code."""
    rows = _field_sizes(results, None, events, (), ("short_desc",))
    return rows.groupBy("short_desc").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("size", 0.5, 10000).cast("int").alias("p50"),
        F.percentile_approx("size", 0.9, 10000).cast("int").alias("p90"),
    )


def approx_distinct_fencers(results, competitions) -> DataFrame:
    """Approximate distinct fencer names per competition year (HyperLogLog++)."""
    rows = placings(with_context(results, competitions, None, ("comp_year",)), carry=("comp_year",)).where(
        F.col("comp_year").isNotNull())
    return rows.groupBy("comp_year").agg(
        F.approx_count_distinct("name", 0.01).alias("fencers"),
        F.count(F.lit(1)).alias("placings"),
    )


def top_fencers(results, n: int = 50) -> DataFrame:
    """The ``n`` names with the most placings.

    Counts are exact: a grouped count combines map-side, so it costs no more
    than a sketch here, and the top-``n`` is taken without a global sort.
    """
    counts = placings(results).where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc("name")).limit(n)


def date_consistency(competitions) -> DataFrame:
    """Competitions whose start, end and display dates are missing or disagree."""
    shown = display_date(F.col("comp_display_date"))
    issue = (
        F.when(F.col("start_date").isNull(), "no_start")
        .when(F.col("end_date") < F.col("start_date"), "end_before_start")
        .when(F.col("display_date").isNull(), "display_unreadable")
        .when(F.col("display_date") != F.col("start_date"), "display_differs")
    )
    return competitions.select("comp_id", "start_date", "end_date", "comp_display_date",
                               shown.alias("display_date")).withColumn("issue", issue).where(
        F.col("issue").isNotNull())


# Jobs over a data folder ----------------------------------------------------

# Competition and event columns the reports read, carried on results built
# from a folder so that reports need no joins back to those tables.
REPORT_COMP_COLS = ("comp_name", "start_date", "category", "comp_year", "host")
REPORT_EVENT_COLS = ("short_desc", "long_desc")


def silver_frames(spark, root: str, *fields: str):
    """(competitions, events, results) built from a folder's bronze.

    Results carry only ``fields`` of the event details, plus the competition
    and event columns the reports read.
    """
    from piste.plans import silver
    from piste.sources.tables import comp_docs
    bronze = comp_docs(spark, root)
    events = silver.build_events(bronze)
    results = silver.build_results(bronze, events, fields=fields or ("drawTournResults",),
                                   event_cols=REPORT_EVENT_COLS, comp_cols=REPORT_COMP_COLS)
    return silver.build_competitions(bronze), events, results


def most_wins_at(spark, root):
    return most_wins(*_rce(spark, root))


def most_wins_by_category_at(spark, root):
    return most_wins_by_category(*_rce(spark, root))


def most_wins_by_uid_at(spark, root):
    return most_wins_by_uid(*_rce(spark, root))


def unrecorded_results_at(spark, root):
    return unrecorded_results(*_rce(spark, root))


def _rce(spark, root):
    comps, events, results = silver_frames(spark, root, "drawTournResults")
    return results, comps, events


def uid_name_variants_at(spark, root):
    return uid_name_variants(silver_frames(spark, root)[2])


def namesake_report_at(spark, root):
    return namesake_report(silver_frames(spark, root)[2])


def top_fencers_at(spark, root):
    return top_fencers(silver_frames(spark, root)[2])


def club_changes_at(spark, root):
    comps, _, results = silver_frames(spark, root)
    return club_changes(results, comps)


def fencer_career_at(spark, root):
    comps, _, results = silver_frames(spark, root)
    return fencer_career(results, comps)


def club_medal_table_at(spark, root):
    comps, _, results = silver_frames(spark, root)
    return club_medal_table(results, comps)


def fencer_activity_by_year_at(spark, root):
    comps, _, results = silver_frames(spark, root)
    return fencer_activity_by_year(results, comps)


def approx_distinct_fencers_at(spark, root):
    comps, _, results = silver_frames(spark, root)
    return approx_distinct_fencers(results, comps)


def podium_counts_at(spark, root):
    _, events, results = silver_frames(spark, root)
    return podium_counts(results, events)


def region_medal_table_at(spark, root):
    _, events, results = silver_frames(spark, root)
    return region_medal_table(results, events)


def approx_field_quantiles_at(spark, root):
    _, events, results = silver_frames(spark, root)
    return approx_field_quantiles(results, events)


def field_size_stats_at(spark, root):
    comps, events, results = silver_frames(spark, root)
    return field_size_stats(results, events, comps)


def competitions_per_year_at(spark, root):
    comps, events, results = silver_frames(spark, root)
    return competitions_per_year(comps, events, results)


def host_stats_at(spark, root):
    comps, events, results = silver_frames(spark, root)
    return host_stats(comps, events, results)


def date_consistency_at(spark, root):
    from piste.plans import silver
    from piste.sources.tables import comp_docs
    return date_consistency(silver.build_competitions(comp_docs(spark, root)))
