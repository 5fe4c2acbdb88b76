"""Points expected in the coming gameweek, and lineups chosen by them.

A player's forecast is the mean of the points so far, drawn towards the mean
of all players as long as there are few gameweeks to go by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from league_analytics.operators.best_lineup import select_best_eleven
from league_analytics.operators.decisions import FREE_HIT
from league_analytics.plans.season import Season
from league_analytics.sources import dimensions as D

# Gameweeks of an average player that every player's mean starts with.
PRIOR_GAMEWEEKS = 3.0
# Share by which older gameweeks count less than the next one.
FADING = 0.95


def points_forecast(season: Season) -> DataFrame:
    """Forecasts for every player and gameweek from the second to the coming
    one, each from earlier gameweeks only, with the points that followed."""
    coming = (season.last_released or 0) + 1
    # A gameweek's weight grows with its number; only ratios of weights
    # within one forecast matter.
    weight = F.pow(F.lit(FADING), -F.col("period"))
    found = season.player_gameweek.groupBy("id", "period").agg(
        F.sum("total_points").alias("points"), F.count("total_points").alias("n")
    )
    found = found.select("id", "period", "points", (weight * F.coalesce("points", F.lit(0))).alias("sum"), (weight * F.col("n")).alias("weight"))
    upto = lambda window: window.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    # One row per gameweek of a season.
    every = found.groupBy("period").agg(F.sum("sum").alias("sum"), F.sum("weight").alias("weight"))
    average = F.coalesce(F.try_divide(F.sum("sum").over(upto(Window.partitionBy())), F.sum("weight").over(upto(Window.partitionBy()))), F.lit(0.0))
    averages = every.select((F.col("period") + 1).alias("period"), average.alias("average"))

    of_player = Window.partitionBy("id")
    known = found.select(
        "id",
        "period",
        F.sum("sum").over(upto(of_player)).alias("sum"),
        F.sum("weight").over(upto(of_player)).alias("weight"),
        F.coalesce(F.lead("period").over(of_player.orderBy("period")), F.lit(coming)).alias("next"),
    ).select("id", "sum", "weight", F.explode(F.sequence(F.col("period") + 1, F.col("next"))).alias("period"))
    # A gameweek without statistics of anyone keeps the average before it.
    gameweeks = season.landed.live.sparkSession.range(2, coming + 1).select(F.col("id").alias("period"))
    latest = F.last("average", ignorenulls=True).over(upto(Window.partitionBy()))
    averages = gameweeks.join(averages, "period", "left").select("period", F.coalesce(latest, F.lit(0.0)).alias("average"))
    prior = PRIOR_GAMEWEEKS * F.pow(F.lit(FADING), 1 - F.col("period"))
    return (
        known.join(averages, "period")
        .join(found.select("id", "period", "points"), ["id", "period"], "left")
        .select(
            "id",
            F.col("period").cast("bigint").alias("period"),
            ((F.col("sum") + prior * F.col("average")) / (F.col("weight") + prior)).alias("forecast_points"),
            F.col("points").alias("actual_points"),
        )
    )


def lineup_advice(season: Season) -> DataFrame:
    """The eleven and the captain that every manager should field in the
    coming gameweek, from the last squad that lasts; squads that allow no
    legal eleven give no rows."""
    coming = (season.last_released or 0) + 1
    lasting = (F.size("picks") > 0) & (F.coalesce("chip", F.lit("")) != FREE_HIT)
    squads = season.current_squads.where(lasting).groupBy("manager_id").agg(F.max_by("picks.element", "period").alias("squad"))
    forecasts = points_forecast(season).where(F.col("period") == coming).select("id", "forecast_points")
    people = D.player_prices(season.landed.bootstrap).where("position between 1 and 4").select("id", "position")
    players = people.join(forecasts, "id", "left").select("id", "position", F.coalesce("forecast_points", F.lit(0.0)).alias("total_points"))
    picks = squads.select("manager_id", F.explode(F.array_distinct("squad")).alias("id")).join(players, "id")
    unplayed = {"period": F.lit(coming).cast("bigint"), "gameweek": F.lit(coming), "multiplier": F.lit(1), "actual_points": F.lit(0)}
    chosen = select_best_eleven(picks.withColumns(unplayed))
    fielded = F.count_if("selected").over(Window.partitionBy("manager_id", "period"))
    return chosen.withColumn("fielded", fielded).where("fielded = 11").select(
        "manager_id",
        "period",
        F.col("id").alias("element"),
        "position",
        F.col("total_points").alias("forecast_points"),
        (F.col("selected").cast("bigint") + F.col("is_best_captain").cast("bigint")).alias("multiplier"),
    )
