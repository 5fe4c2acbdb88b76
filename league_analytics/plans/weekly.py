"""One weekly run, from the match poll to the published reports."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from league_analytics.operators.release import released_periods
from league_analytics.plans import collect
from league_analytics.plans.reports import DeclaredReport, read_report_at
from league_analytics.plans.season import StoredSeason
from league_analytics.plans.backfill import tables_root
from league_analytics.plans.upkeep import update_season
from league_analytics.sources.fetch import Service
from league_analytics.sources.landed import Landed

RESULT_SCHEMA = (
    "league_id bigint, manager_id bigint, period bigint, rank bigint, points bigint, total_points bigint, lineup_points bigint"
)


def weekly_run(
    spark: SparkSession, data_dirs: Sequence[str], service: Service, work_dir: str, root: str, declared: Sequence[DeclaredReport] = ()
) -> DataFrame:
    """Collects the first gameweek that is not released and publishes it.

    Only its matches are requested at first; unless they have all finished,
    the run ends there, without rows.  Answers land in a new folder below
    ``work_dir``, which later runs name among their ``data_dirs``.  Tables
    and reports are written for this one gameweek below ``root``.  Returns
    the league tables with the scores behind them, as stored.
    """
    landed = Landed.read(spark, *data_dirs)
    g = collect.next_gameweek(landed)
    matches = os.path.join(work_dir, "landed-matches")
    collect.poll_matches(landed, service, work_dir, matches, g)
    landed = Landed.read(spark, *data_dirs, matches)
    if g not in released_periods(landed.fixtures):
        return spark.createDataFrame([], RESULT_SCHEMA)
    results = os.path.join(work_dir, "landed-results")
    collect.collect_results(landed, service, work_dir, results, g)
    landed = Landed.read(spark, *data_dirs, matches, results)
    update_season(landed, root, range(1, g + 1), declared, only=[g])
    return published(StoredSeason(landed, tables_root(root), [g]), root, g)


def published(season: StoredSeason, root: str, g: int) -> DataFrame:
    """The stored league tables at a gameweek with each member's points and
    the points of the lineup."""
    ranks = read_report_at(season.landed.squads.sparkSession, root, "manager_rank", g)
    scores = season.performance.select("manager_id", "points", "total_points")
    lineups = season.manager_gameweek.groupBy("manager_id").agg(F.sum("actual_points").alias("lineup_points"))
    return (
        ranks.join(scores, "manager_id")
        .join(lineups, "manager_id", "left")
        .select(
            "league_id",
            "manager_id",
            F.lit(g).cast("bigint").alias("period"),
            F.col("Rank").alias("rank"),
            "points",
            "total_points",
            F.coalesce("lineup_points", F.lit(0)).cast("bigint").alias("lineup_points"),
        )
    )
