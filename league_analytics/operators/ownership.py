"""Player ownership within each league.

For every league and released gameweek: how many members own each player,
start him, captain him, and his effective ownership, the multiplier-
weighted share of the league's squads (a captained player counts twice, a
benched one not at all).  Managers who compare themselves with their
league use it to find differentials: players few rivals own.

Everything is aggregation with map-side combining, over numbers only: names
would make Spark sort all picks, so they are added to the finished counts.  A
player picked twice in one squad counts once for that manager, at his higher
multiplier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.plans.season import Season


def player_ownership(season: Season) -> DataFrame:
    mg = season.manager_gameweek.where(F.col("period").isin(season.released))
    per_manager = mg.groupBy("manager_id", "period", "id").agg(F.max("multiplier").alias("multiplier"))
    names = season.player_gameweek.groupBy("period", "id").agg(F.max("full_name").alias("full_name"))
    squads = mg.groupBy("manager_id", "period").agg(F.count(F.lit(1)).alias("_picks"))
    members = season.members.select("league_id", "manager_id")
    league_squads = (
        members.join(squads, "manager_id").groupBy("league_id", "period").agg(F.count(F.lit(1)).alias("squads"))
    )
    owned = (
        members.join(per_manager, "manager_id")
        .groupBy("league_id", "period", "id")
        .agg(
            F.count(F.lit(1)).alias("owners"),
            F.count_if(F.col("multiplier") > 0).alias("starters"),
            F.count_if(F.col("multiplier") > 1).alias("captains"),
            F.sum(F.coalesce(F.col("multiplier"), F.lit(0))).alias("_weight"),
        )
    )
    counted = owned.join(league_squads, ["league_id", "period"])
    return counted.join(F.broadcast(names), ["period", "id"], "left").select(
        "league_id",
        "period",
        "id",
        "full_name",
        "owners",
        "starters",
        "captains",
        "squads",
        (F.col("owners") / F.col("squads")).alias("ownership"),
        (F.col("_weight") / F.col("squads")).alias("effective_ownership"),
    )
