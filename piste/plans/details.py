"""Flat tables of the nested event details, for ad hoc queries.

Results keep their poule, tableau and placing data nested, as the service
sends them.  These generators flatten one detail field each.  They parse
only the field they need, so a query over placings never types the pool
round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piste.functions.text import int_text
from piste.plans import silver


def results_with(bronze: DataFrame, *fields: str, events: DataFrame | None = None) -> DataFrame:
    """Results carrying only the chosen detail fields."""
    return silver.build_results(bronze, events, fields=fields)


def placings(results: DataFrame, carry=()) -> DataFrame:
    """One row per final placing: element ``idx`` (1-based) of drawTournResults.

    ``carry`` names further result columns to keep on every placing.
    """
    out = results.select(
        "event_key", "comp_id", *carry,
        F.posexplode("drawTournResults").alias("pos0", "p"),
    ).select(
        "event_key",
        (F.col("pos0") + 1).cast("int").alias("idx"),
        "comp_id",
        *[F.col(f"p.{c}").alias(c) for c in ("place", "uid", "name", "region", "club", "country")],
        (F.col("p.place") == "1").alias("won"),
        *carry,
    )
    return out.select(  # a null place is not a win
        "event_key", "idx", "comp_id", "place", "uid", "name", "region", "club", "country",
        F.coalesce(F.col("won"), F.lit(False)).alias("won"), *carry)


def pool_standings(results: DataFrame) -> DataFrame:
    """One row per entry of drawPouleResults."""
    return results.select("event_key", F.explode("drawPouleResults").alias("entrant", "r")).select(
        "event_key", "entrant",
        *[F.col(f"r.{c}").alias(c) for c in ("name", "club", "poule", "poule_pos", "initial", "eligable")],
        int_text(F.col("r.poule")).alias("poule_no"),
        int_text(F.col("r.poule_pos")).alias("pos_no"),
    )


def poule_entries(results: DataFrame, carry=()) -> DataFrame:
    """One row per entrant of each poule of the pool round.

    Keeps ``poule_map`` (entrant -> entry) beside each row, so opponents'
    names and cells are map lookups inside the row rather than a self-join.
    """
    return results.select(
        "event_key", *carry, F.explode("drawPouleRound.poules").alias("poule", "poule_map"),
    ).select(
        "event_key", *carry, "poule", "poule_map", F.explode("poule_map").alias("entrant", "e"),
    ).select("event_key", "poule", "entrant", F.col("e.name").alias("name"),
             F.col("e.matches").alias("matches"), "poule_map", *carry)


def _victory(cell: Column) -> Column:
    first = F.substring(cell, 1, 1)
    return F.when(first == "V", True).when(first == "D", False)


def _touches(cell: Column) -> Column:
    return int_text(F.substring(cell, F.lit(2), F.length(cell)))


def _bout_cells(results: DataFrame, carry=()) -> DataFrame:
    return poule_entries(results, carry).select(
        "event_key", "poule", "entrant", F.explode("matches").alias("opponent", "cell"), "name",
        "poule_map", *carry)


def pool_bouts(results: DataFrame) -> DataFrame:
    """One row per pool bout cell: entrant, opponent, victory, touches scored."""
    return _bout_cells(results).select(
        "event_key", "poule", "entrant", "opponent", "name", "cell",
        _victory(F.col("cell")).alias("victory"), _touches(F.col("cell")).alias("touches"))


def head_to_head(results: DataFrame, by=()) -> DataFrame:
    """Pool-bout record per ordered pair of fencer names, and per value of the result columns ``by``.

    The opponent's name is looked up in the poule's own entrant map, so the
    document is parsed once and no join is needed.
    """
    cells = _bout_cells(results, by).select(
        *by, "name", _victory(F.col("cell")).alias("victory"),
        F.element_at(F.col("poule_map"), F.col("opponent")).getField("name").alias("opponent_name"))
    kept = cells.where(F.col("victory").isNotNull() & F.col("name").isNotNull()
                       & F.col("opponent_name").isNotNull())
    return kept.groupBy(*by, "name", "opponent_name").agg(
        F.count(F.lit(1)).alias("bouts"), F.count_if("victory").alias("wins"))


def pool_indicators(results: DataFrame) -> DataFrame:
    """Per entrant: bouts, victories, touches scored (ts) and received (tr).

    Touches received are the touches of every other entrant of the poule
    whose matches name this entrant -- a fold over the poule's map, with no
    join.  Entrants without any bout cell are left out.
    """
    rows = poule_entries(results).where(F.size("matches") > 0)
    cells = F.map_values("matches")
    received = F.aggregate(
        F.map_entries("poule_map"), F.lit(0).cast("long"),
        lambda acc, o: acc + F.when(
            o.getField("key") != F.col("entrant"),
            F.coalesce(_touches(F.element_at(o.getField("value").getField("matches"), F.col("entrant"))),
                       F.lit(0))).otherwise(F.lit(0)))
    scored = F.aggregate(cells, F.lit(0).cast("long"),
                         lambda acc, c: acc + F.coalesce(_touches(c), F.lit(0)))
    return rows.select(
        "event_key", "poule", "entrant", "name",
        F.size(F.filter(cells, lambda c: _victory(c).isNotNull())).cast("long").alias("bouts"),
        F.size(F.filter(cells, lambda c: F.coalesce(_victory(c), F.lit(False)))).cast("long").alias("victories"),
        scored.alias("ts"),
        received.alias("tr"),
    ).withColumn("indicator", F.col("ts") - F.col("tr"))


def tableau_bouts(results: DataFrame) -> DataFrame:
    """One row per slot of each knock-out round; ``bye`` marks a missing partner."""
    slots = results.select("event_key", F.explode("drawTableaux").alias("round", "t")).select(
        "event_key", "round", F.col("t.tab_size").alias("tab_size"),
        F.posexplode("t.tableau_data").alias("pos0", "s"),
        F.col("t.tableau_data").alias("_data"),
    )
    slot = F.col("pos0") + 1
    # Slots pair as 1-2, 3-4, ...: the partner of 0-based p is p xor 1.
    partner = F.try_element_at("_data", (F.col("pos0").bitwiseXOR(F.lit(1)) + 1).cast("int"))
    return slots.select(
        "event_key", "round", slot.cast("int").alias("slot"), "tab_size",
        *[F.col(f"s.{c}").alias(c) for c in ("name", "points_for", "points_against", "code", "pos")],
        (F.col("s.name").isNull() | partner.isNull() | partner.getField("name").isNull()).alias("bye"),
    )


def tableau_depth(results: DataFrame) -> DataFrame:
    """Per event and name: knock-out rounds reached and the smallest tableau."""
    return tableau_bouts(results).where(F.col("name").isNotNull()).groupBy("event_key", "name").agg(
        F.count_distinct("round").alias("rounds"), F.min("tab_size").alias("best_tab_size"))


# Jobs over a data folder ----------------------------------------------------

def _results(spark, root, *fields):
    from piste.sources.tables import comp_docs
    return results_with(comp_docs(spark, root), *fields)


def placings_at(spark, root):
    return placings(_results(spark, root, "drawTournResults"))


def pool_standings_at(spark, root):
    return pool_standings(_results(spark, root, "drawPouleResults"))


def pool_bouts_at(spark, root):
    return pool_bouts(_results(spark, root, "drawPouleRound"))


def tableau_bouts_at(spark, root):
    return tableau_bouts(_results(spark, root, "drawTableaux"))


def head_to_head_at(spark, root):
    return head_to_head(_results(spark, root, "drawPouleRound"))


def pool_indicators_at(spark, root):
    return pool_indicators(_results(spark, root, "drawPouleRound"))


def tableau_depth_at(spark, root):
    return tableau_depth(_results(spark, root, "drawTableaux"))
