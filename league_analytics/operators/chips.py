"""Chip (one-off power-up) usage per league.

Each member's row carries the league's number of chip players at that
gameweek.  The per-league counts are a small aggregate, joined back with a
salted join so that one very large league does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.operators.joins import salted_join
from league_analytics.plans.season import Season


def _chip_rows(season: Season, gameweeks: list[int]) -> DataFrame:
    perf = season.histories.where(F.col("event").isin(gameweeks))
    return season.members.select("league_id", "manager_id").join(perf, "manager_id").select(
        "league_id", "manager_id", F.col("event").alias("Gameweek"), F.col("points").alias("Points"), "chip"
    )


def _with_shares(rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("league_id", "Gameweek").agg(F.count("chip").alias("_n"))
    joined = salted_join(rows, counts, ["league_id", "Gameweek"], F.col("manager_id"))
    return joined.select(
        "league_id",
        "manager_id",
        "Gameweek",
        "Points",
        F.coalesce(F.col("chip"), F.lit("None")).alias("Chip"),
        F.when(F.col("chip").isNotNull(), F.lit(1.0) / F.col("_n")).otherwise(F.lit(0.0)).alias("counter"),
    )


def chip_usage(season: Season, g: int | None = None) -> DataFrame:
    """Each member's chip at ``g`` and its share of the league's chips,
    ordered by league and manager."""
    g = season.default_gameweek(g)
    return _with_shares(_chip_rows(season, [g])).orderBy("league_id", "manager_id")


def chip_usage_season(season: Season, gameweeks: list[int] | None = None) -> DataFrame:
    """The chip report at every released gameweek (or at ``gameweeks``) at once."""
    return _with_shares(_chip_rows(season, season.released if gameweeks is None else list(gameweeks)))


def chip_player_count(season: Season) -> DataFrame:
    """Members and chip players of every league at every released gameweek."""
    perf = season.histories.where(F.col("event").isin(season.released))
    return (
        season.members.select("league_id", "manager_id")
        .join(perf, "manager_id")
        .groupBy("league_id", "event")
        .agg(F.count(F.lit(1)).alias("members"), F.count("chip").alias("chip_players"))
    )


def chip_share_by_chip(season: Season) -> DataFrame:
    """Share of each chip among the chips played, per league and gameweek."""
    return (
        chip_usage_season(season)
        .groupBy("league_id", "Gameweek", "Chip")
        .agg(F.sum("counter").alias("share"), F.count(F.lit(1)).alias("managers"))
    )
