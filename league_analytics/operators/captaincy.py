"""How well league members chose their captains.

Each captain is held against the best captain of the member's own squad,
bench included, and against the captain that most of the league chose.
Everything is aggregation with map-side combining; a league's favourite is
joined back to its members over salted keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from league_analytics.operators.joins import salted_join
from league_analytics.plans.season import Season


def _first(condition: Column) -> Column:
    """Of the picks that meet a condition, the one with most points, then
    the highest multiplier, then the smallest id."""
    points, multiplier = F.col("total_points"), F.col("multiplier")
    order = F.struct(points.isNull(), -points, multiplier.isNull(), -multiplier, F.col("id"))
    return F.min_by(F.struct("id", "multiplier", "total_points"), F.when(condition, order))


def captain_outcomes(season: Season) -> DataFrame:
    """One row per league, member with a captain and released gameweek:
    what a better captain of their own would have added, and what theirs
    gained over the league's favourite."""
    chosen = season.manager_gameweek.groupBy("manager_id", "period").agg(
        _first(F.col("multiplier") > 1).alias("captain"), _first(F.col("position").between(1, 4)).alias("best")
    )
    chosen = chosen.where("captain is not null").select(
        "manager_id",
        "period",
        F.col("captain.id").alias("captain_id"),
        F.col("captain.multiplier").alias("multiplier"),
        F.col("captain.total_points").alias("captain_points"),
        F.col("best.id").alias("best_captain_id"),
        F.col("best.total_points").alias("best_captain_points"),
    )
    members = season.members.select("league_id", "manager_id").join(chosen, "manager_id")
    votes = members.groupBy("league_id", "period", "captain_id").agg(F.count("*").alias("votes"), F.max("captain_points").alias("points"))
    favourite = votes.groupBy("league_id", "period").agg(F.min_by(F.struct("captain_id", "points"), F.struct(-F.col("votes"), "captain_id")).alias("favourite"))
    extra = F.col("multiplier") - 1
    return salted_join(members, favourite, ["league_id", "period"], F.col("manager_id")).select(
        "league_id",
        "manager_id",
        "period",
        "captain_id",
        "multiplier",
        "captain_points",
        "best_captain_id",
        "best_captain_points",
        F.col("favourite.captain_id").alias("league_captain_id"),
        F.col("favourite.points").alias("league_captain_points"),
        (extra * (F.col("best_captain_points") - F.col("captain_points"))).alias("points_missed"),
        (extra * (F.col("captain_points") - F.col("favourite.points"))).alias("points_over_league"),
    )
