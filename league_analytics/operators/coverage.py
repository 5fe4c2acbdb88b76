"""What has been fetched, what is missing and what changed.

* ``request_paths``: the squad requests a fetch run must make, one per
  manager and released gameweek however many leagues list the manager.
* ``missing_payloads``: league members with no valid squad for a released
  gameweek.
* ``late_corrections``: released gameweeks whose current data landed after
  a given time, i.e. what a backfill must recompute.
* ``stale_scores``: squads whose landed score disagrees with the current
  statistics, with the requests that fetch them again.

Gameweek lists are generated with ``explode`` over the short list of
released gameweeks (a season has a few dozen), never with a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.functions.text import squad_request_path
from league_analytics.plans.season import Season
from league_analytics.sources import dimensions as D
from league_analytics.sources.squads import current_squad_rows, with_validity


def _released_array(season: Season):
    return F.array(*[F.lit(int(p)).cast("bigint") for p in season.released]).cast("array<bigint>")


def request_paths(season: Season) -> DataFrame:
    """One squad request per distinct member and released gameweek."""
    managers = season.members.groupBy("manager_id").agg(F.count(F.lit(1)).alias("leagues"))
    return managers.select(
        "manager_id", F.explode(_released_array(season)).alias("period"), "leagues"
    ).select(
        "manager_id",
        "period",
        squad_request_path(F.col("manager_id"), F.col("period")).alias("path"),
        "leagues",
    )


def missing_payloads(season: Season) -> DataFrame:
    """Members and released gameweeks without any valid squad landed.

    Each manager's valid gameweeks are gathered into an array (at most a
    season long), and only the missing ones are generated with
    ``array_except``: the work is proportional to the gaps, not to the
    full member-by-gameweek grid.
    """
    landed = (
        with_validity(season.landed.squads.where(F.col("period").isin(season.released)))
        .groupBy("manager_id", "period")
        .agg(F.count(F.lit(1)).alias("landed"), F.count_if("valid").alias("valid_rows"))
    )
    covered = (
        landed.where(F.col("valid_rows") > 0)
        .groupBy("manager_id")
        .agg(F.collect_set("period").alias("covered"))
    )
    invalid_only = landed.where(F.col("valid_rows") == 0).select("manager_id", "period", "landed")
    gaps = F.array_except(_released_array(season), F.coalesce(F.col("covered"), F.array().cast("array<bigint>")))
    return (
        season.members.select("league_id", "manager_id")
        .join(covered, "manager_id", "left")
        .select("league_id", "manager_id", F.explode(gaps).alias("period"))
        .join(invalid_only, ["manager_id", "period"], "left")
        .select(
            "league_id",
            "manager_id",
            "period",
            F.coalesce(F.col("landed"), F.lit(0)).cast("bigint").alias("landed_invalid"),
        )
    )


def late_corrections(season: Season, since: dt.datetime) -> DataFrame:
    """Released gameweeks whose current statistics body, or at least one
    current squad, landed after ``since``."""
    t = F.lit(since).cast("timestamp")
    live = (
        D.current_live(season.landed.live.where(F.col("period").isin(season.released)))
        .select("period", (F.col("fetched_at") > t).alias("live_changed"))
    )
    squads = (
        current_squad_rows(season.landed.squads, season.released)
        .groupBy("period")
        .agg(F.count_if(F.col("fetched_at") > t).alias("squads_changed"))
    )
    return (
        live.join(squads, "period", "full")
        .select(
            "period",
            F.coalesce(F.col("live_changed"), F.lit(False)).alias("live_changed"),
            F.coalesce(F.col("squads_changed"), F.lit(0)).cast("bigint").alias("squads_changed"),
        )
        .where(F.col("live_changed") | (F.col("squads_changed") > 0))
    )


def stale_scores(season: Season) -> DataFrame:
    """Squads of released gameweeks that report another score than their
    picks add up to, as happens after provisional fetches and corrections."""
    computed = season.manager_gameweek.groupBy("manager_id", "period").agg(F.sum("actual_points").alias("computed_points"))
    return (
        season.performance.select("manager_id", "period", F.col("points").alias("reported_points"))
        .join(computed, ["manager_id", "period"], "left")
        .withColumn("computed_points", F.coalesce("computed_points", F.lit(0)))
        .where(~F.col("reported_points").eqNullSafe(F.col("computed_points")))
        .withColumn("path", squad_request_path(F.col("manager_id"), F.col("period")))
    )
