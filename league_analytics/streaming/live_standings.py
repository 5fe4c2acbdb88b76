"""League tables that follow the matches of a gameweek.

Every micro-batch of landed statistics updates the keyed statistics table,
and the league tables of the gameweeks it holds are replaced.  Both depend
only on what has landed, not on how often or in which order, so a replay or
a late older response changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from league_analytics.operators.standings import league_rank
from league_analytics.plans import storage
from league_analytics.sources import dimensions as D
from league_analytics.sources.landed import Landed
from league_analytics.sources.squads import current_squad_rows
from league_analytics.streaming import upserts

TABLE = "live_standings"
SCHEMA = "league_id bigint, manager_id bigint, period bigint, live_points bigint, live_total bigint, live_rank bigint"


def live_tables(landed: Landed, statistics: DataFrame, periods: list[int]) -> DataFrame:
    """League tables at ``periods`` by the points that ``statistics`` gives
    to every member's picks so far."""
    squads = current_squad_rows(landed.squads, periods)
    scores = statistics.groupBy(F.col("gameweek").alias("period"), F.col("id").alias("element")).agg(F.sum("total_points").alias("score"))
    points = (
        squads.select("manager_id", "period", "history", F.inline_outer("picks"))
        .join(scores, ["period", "element"], "left")
        .groupBy("manager_id", "period")
        .agg(
            F.coalesce(F.sum(F.col("score") * F.col("multiplier")), F.lit(0)).alias("live_points"),
            F.first(F.col("history.total_points") - F.col("history.points")).alias("before"),
        )
    )
    rows = D.league_members(landed.pages).select("league_id", "manager_id").join(points, "manager_id")
    ranked = league_rank(rows.withColumn("live_total", F.col("before") + F.col("live_points")), ["league_id", "period"], score="live_total")
    return ranked.withColumnRenamed("Rank", "live_rank")


def update_standings(landed: Landed, batch: DataFrame, root: str, name: str) -> None:
    upserts.merge_live(batch, root, name)
    periods = [int(row.period) for row in batch.select("period").distinct().collect()]
    statistics = upserts.read_live_stats(batch.sparkSession, root).where(F.col("gameweek").isin(periods))
    valid = [int(row.gameweek) for row in upserts.stored_gameweeks(batch.sparkSession, root).collect()]
    periods = sorted(set(periods) & set(valid))
    storage.write_periods(live_tables(landed, statistics, periods), root, TABLE, periods, SCHEMA)


def run_live_standings(spark: SparkSession, data_dir: str, root: str, checkpoint: str) -> None:
    """Apply every response landed since the last run, then stop."""
    landed = Landed.read(spark, data_dir)
    upserts.run_upserts(spark, data_dir, "live_payloads", lambda batch, root, name: update_standings(landed, batch, root, name), root, checkpoint)


def read_live_standings(spark: SparkSession, root: str) -> DataFrame:
    return storage.read_season(spark, root, TABLE, SCHEMA)
