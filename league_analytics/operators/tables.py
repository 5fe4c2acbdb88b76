"""The three season tables.

* ``player_gameweek``: typed statistics of every player in a released
  gameweek, with name, position and club.
* ``manager_gameweek``: every pick of every current squad, with the
  picked player's statistics and weighted points.
* ``manager_gameweek_performance``: one gameweek-history row per current
  squad.

Squads are the large, growing input; statistics and the player list are
fixed-size, so adaptive execution joins them by broadcast once it has seen
their size, and the pick table keeps the squads' partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.functions.metrics import METRICS, metric_value
from league_analytics.operators.joins import as_of_join
from league_analytics.sources import dimensions as D
from league_analytics.sources.squads import current_squad_rows

PLAYER_GAMEWEEK_COLUMNS = (
    "id",
    "gameweek",
    "total_points",
    "bonus",
    "yellow_cards",
    "in_dreamteam",
    *METRICS,
    "first_name",
    "second_name",
    "full_name",
    "team_id",
    "position",
    "team_name",
)
PLAYER_GAMEWEEK_SCHEMA = (
    "id bigint, gameweek bigint, total_points bigint, bonus bigint, yellow_cards bigint, "
    "in_dreamteam boolean, "
    + ", ".join(f"{m} double" for m in METRICS)
    + ", first_name string, second_name string, full_name string, team_id bigint, "
    "position bigint, team_name string, period bigint"
)
MANAGER_GAMEWEEK_SCHEMA = (
    "manager_id bigint, id bigint, multiplier bigint, gameweek bigint, total_points bigint, "
    "bonus bigint, yellow_cards bigint, in_dreamteam boolean, "
    + ", ".join(f"{m} double" for m in METRICS)
    + ", first_name string, second_name string, full_name string, team_id bigint, "
    "position bigint, team_name string, actual_points bigint, period bigint"
)
PERFORMANCE_FIELDS = (
    "event",
    "points",
    "total_points",
    "points_on_bench",
    "event_transfers_cost",
    "event_transfers",
    "bank",
    "value",
    "banked_transfers",
)
PERFORMANCE_SCHEMA = (
    "manager_id bigint, chip string, "
    + ", ".join(f"{f} bigint" for f in PERFORMANCE_FIELDS)
    + ", period bigint"
)


def _periods(df: DataFrame, periods: Iterable[int] | None) -> DataFrame:
    return df if periods is None else df.where(F.col("period").isin([int(p) for p in periods]))


def player_gameweek(live: DataFrame, bootstrap: DataFrame, periods: Iterable[int] | None) -> DataFrame:
    """Typed statistics of every listed player in the given gameweeks,
    with attributes from the current player list."""
    current = D.current_live(_periods(live, periods))
    stats = D.stats_rows(current).select(
        "id",
        "gameweek",
        "total_points",
        "bonus",
        "yellow_cards",
        "in_dreamteam",
        *[metric_value(F.col(m)).alias(m) for m in METRICS],
    )
    snapshot = D.current_bootstrap(bootstrap)
    people = D.players_of(snapshot).select(
        "id", "first_name", "second_name", "full_name", "team_id", "position"
    )
    clubs = D.teams_of(snapshot).select("team_id", "team_name")
    return (
        stats.join(people, "id", "left")
        .join(clubs, "team_id", "left")
        .select(*PLAYER_GAMEWEEK_COLUMNS, F.col("gameweek").alias("period"))
    )


def picks_from(current: DataFrame) -> DataFrame:
    """Every pick of current squads, before statistics are added."""
    return current.select("manager_id", "period", F.explode("picks").alias("p")).select(
        "manager_id",
        "period",
        F.col("p.element").alias("id"),
        F.col("p.multiplier").alias("multiplier"),
    )


def manager_gameweek_from(current: DataFrame, pg: DataFrame) -> DataFrame:
    """Picks of current squads joined to ``pg`` on (period, id)."""
    return with_statistics(picks_from(current), pg)


def with_statistics(picks: DataFrame, pg: DataFrame) -> DataFrame:
    """The pick table from ``manager_id``, ``period``, ``id`` and
    ``multiplier`` of every pick and the players' statistics."""
    other = [c for c in PLAYER_GAMEWEEK_COLUMNS if c != "id"]
    return picks.join(pg, ["period", "id"], "left").select(
        "manager_id",
        "id",
        "multiplier",
        *other,
        (F.col("total_points") * F.col("multiplier")).alias("actual_points"),
        "period",
    )


def performance_from(current: DataFrame) -> DataFrame:
    """Current squads to the per-manager gameweek table."""
    return current.select(
        "manager_id",
        "chip",
        *[F.col(f"history.{f}").alias(f) for f in PERFORMANCE_FIELDS],
        "period",
    )


def manager_gameweek(
    squads: DataFrame, live: DataFrame, bootstrap: DataFrame, periods: Iterable[int]
) -> DataFrame:
    pg = player_gameweek(live, bootstrap, periods)
    return manager_gameweek_from(current_squad_rows(squads, periods), pg)


def manager_gameweek_performance(squads: DataFrame, periods: Iterable[int]) -> DataFrame:
    return performance_from(current_squad_rows(squads, periods))


def player_gameweek_as_of(live: DataFrame, bootstrap: DataFrame, periods: Iterable[int] | None) -> DataFrame:
    """Every player's score in the given gameweeks, with the name, club and
    position that the player list gave when the gameweek's statistics first
    landed.  Later lists and corrections never change a gameweek's
    attributes; they are NULL for players whom that list lacks."""
    chosen = _periods(live, periods)
    times = D.live_parsed(chosen).where("valid").groupBy("period").agg(F.min("fetched_at").alias("fetched_at"))
    lists = D.bootstrap_snapshots(bootstrap).select("fetched_at", "snapshot_seq")
    valid_list = as_of_join(times, lists, "fetched_at", "snapshot_seq").select(F.col("period").alias("gameweek"), "snapshot_seq")
    people = D.player_snapshots(bootstrap).select("snapshot_seq", "id", "full_name", "team_id", "team_name", "position")
    scores = D.stats_rows(D.current_live(chosen)).select("id", "gameweek", "total_points")
    return (
        scores.join(valid_list, "gameweek")
        .join(people, ["snapshot_seq", "id"], "left")
        .select("id", "gameweek", "total_points", "full_name", "team_id", "team_name", "position", "snapshot_seq")
    )
