"""Lineup changes between consecutive gameweeks.

A manager's scoring lineup at gameweek ``w`` is their picks with
``multiplier > 0`` that have statistics at ``w``.  An arrival at ``g`` is
a player with exactly one such pick at ``g`` and none at ``g - 1``; a
departure has exactly one at ``g - 1`` and none at ``g``.  A player picked
twice in one lineup is neither.

Each pick is emitted twice by one generator, once as "current at w" and
once as "previous at w + 1"; one aggregate keyed by (manager, gameweek,
player) then holds both counts side by side, and a second one per
(manager, gameweek) summarises arrivals and departures together.  Groups
hold at most a few rows, and no window or self-join is needed.  The first
aggregate holds numbers only, so that it hashes its rows and need not sort
them; a player's name is the same for all managers and is added to the
changes that are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.functions.text import sorted_name_list
from league_analytics.plans.season import Season


def lineup_changes(mg: DataFrame, gameweeks: list[int]) -> DataFrame:
    """Arrivals and departures at each of ``gameweeks`` (those below 2
    give nothing): manager_id, period, id, direction, full_name and
    total_points (the arrival's points at ``period``; NULL for
    departures)."""
    targets = [int(g) for g in gameweeks if int(g) >= 2]
    inputs = sorted({w for g in targets for w in (g - 1, g)})
    # A matched pick's gameweek equals its period, so the period filter
    # prunes stored partitions.
    rows = mg.where(
        (F.col("multiplier") > 0) & F.col("gameweek").isNotNull() & F.col("period").isin(inputs)
    )
    null_l = F.lit(None).cast("bigint")
    roles = F.array(
        F.struct(
            F.col("gameweek").alias("period"),
            F.lit(1).alias("cur"),
            F.lit(0).alias("prev"),
            F.col("total_points").alias("points_cur"),
        ),
        F.struct(
            (F.col("gameweek") + 1).alias("period"),
            F.lit(0).alias("cur"),
            F.lit(1).alias("prev"),
            null_l.alias("points_cur"),
        ),
    )
    counts = (
        rows.select("manager_id", "id", F.inline(roles))
        .where(F.col("period").isin(targets))
        .groupBy("manager_id", "period", "id")
        .agg(F.sum("cur").alias("cur"), F.sum("prev").alias("prev"), F.max("points_cur").alias("points_cur"))
    )
    arrival = (F.col("cur") == 1) & (F.col("prev") == 0)
    departure = (F.col("prev") == 1) & (F.col("cur") == 0)
    changes = counts.where(arrival | departure).select(
        "manager_id",
        "period",
        "id",
        F.when(arrival, F.lit("in")).otherwise(F.lit("out")).alias("direction"),
        F.when(arrival, F.col("points_cur")).alias("total_points"),
        F.when(arrival, F.col("period")).otherwise(F.col("period") - 1).alias("_picked"),
    )
    names = (
        rows.select(F.col("gameweek").alias("_picked"), "id", "full_name")
        .distinct()
        .groupBy("_picked", "id")
        .agg(F.max("full_name").alias("full_name"))
    )
    return changes.join(F.broadcast(names), ["_picked", "id"], "left").select(
        "manager_id", "period", "id", "direction", "full_name", "total_points"
    )


def lineup_diff(season: Season) -> DataFrame:
    return lineup_changes(season.manager_gameweek, season.released).drop("total_points")


def _points_then(pg: DataFrame) -> DataFrame:
    """Per gameweek and player, the points in ``pg`` (summed over repeats)."""
    return pg.groupBy(F.col("gameweek").alias("period"), "id").agg(F.sum("total_points").alias("points_then"))


def change_summary(changes: DataFrame, pg: DataFrame) -> DataFrame:
    """Per manager and gameweek, both groups in one aggregate: number,
    points and sorted names of arrivals (raw points at the gameweek) and of
    departures (what they scored in that gameweek, NULL when none has
    statistics)."""
    is_in = F.col("direction") == "in"
    is_out = F.col("direction") == "out"
    return (
        changes.join(_points_then(pg), ["period", "id"], "left")
        .groupBy("manager_id", "period")
        .agg(
            F.count_if(is_in).alias("arrivals"),
            F.sum(F.when(is_in, F.col("total_points"))).alias("points_in"),
            sorted_name_list(F.collect_list(F.when(is_in, F.col("full_name")))).alias("players_in"),
            F.count_if(is_out).alias("departures"),
            F.sum(F.when(is_out, F.col("points_then"))).alias("points_out"),
            sorted_name_list(F.collect_list(F.when(is_out, F.col("full_name")))).alias("players_out"),
        )
    )


def players_in(season: Season) -> DataFrame:
    changes = lineup_changes(season.manager_gameweek, season.released).where(F.col("direction") == "in")
    return change_summary(changes, season.player_gameweek).select(
        "manager_id", "period", "arrivals", "points_in", "players_in"
    )


def players_out(season: Season) -> DataFrame:
    changes = lineup_changes(season.manager_gameweek, season.released).where(F.col("direction") == "out")
    return change_summary(changes, season.player_gameweek).select(
        "manager_id", "period", "departures", "points_out", "players_out"
    )


def _transfers(season: Season, gameweeks: list[int]) -> DataFrame:
    changes = lineup_changes(season.manager_gameweek, gameweeks)
    both = change_summary(changes, season.player_gameweek).where(
        (F.col("arrivals") > 0) & (F.col("departures") > 0)
    )
    return season.members.select("league_id", "manager_id").join(both, "manager_id").select(
        "league_id",
        "manager_id",
        F.col("points_in").alias("points_from_players_in"),
        F.col("points_out").alias("points_from_players_out"),
        F.col("players_in").alias("players_transferred_in"),
        F.col("players_out").alias("players_transferred_out"),
        F.col("period").alias("Gameweek"),
    )


def transfers(season: Season, g: int | None = None) -> DataFrame:
    """Lineup changes at ``g`` of every league member with both arrivals
    and departures."""
    return _transfers(season, [season.default_gameweek(g)])


def transfers_season(season: Season, gameweeks: list[int] | None = None) -> DataFrame:
    return _transfers(season, season.released if gameweeks is None else list(gameweeks))
