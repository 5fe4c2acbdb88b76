"""League tables and score distributions.

A league table is a rank of every member by season total.  A plain
``rank()`` window partitioned by league sends a whole league to one task,
and one public league can hold a large share of all managers.  Instead:

1. count members per (league, score): a small table, at most one row per
   distinct score in each league;
2. a running sum over that table, ordered by score, gives how many members
   of the league score strictly more;
3. join those offsets back on (league, score) and number the members that
   share a score by manager id.

Only step 3 touches member rows, and it is keyed by (league, score), so a
big league is spread over as many tasks as it has distinct scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from league_analytics.plans.season import Season


# Manager ids per block when numbering members who share a score; bounds
# the rows any one window sees, however many members tie.
TIE_BLOCK_IDS = 1 << 20


def league_rank(
    rows: DataFrame,
    keys: list[str],
    score: str = "total_points",
    tie: str = "manager_id",
    block_ids: int = TIE_BLOCK_IDS,
) -> DataFrame:
    """Adds ``Rank``: 1 + the number of rows in the same ``keys`` group with
    a higher ``score``, or an equal score and a smaller ``tie``.  NULL
    scores rank after every non-NULL one.  Ranks run 1..n with no gaps.

    Rows are counted per (group, score, block of ``block_ids`` tie ids).
    Running sums over those small counts give, for every block, how many
    rows rank above it: those with a higher score, plus those with the
    same score in earlier blocks.  Only the numbering inside a block
    touches member rows, so no window ever sees more than ``block_ids``
    rows, even when a whole league shares one score.
    """
    marked = (
        rows.withColumn("_missing", F.col(score).isNull())
        .withColumn("_score", F.coalesce(F.col(score), F.lit(0)))
        .withColumn("_block", F.floor(F.col(tie) / F.lit(block_ids)))
    )
    bucket = [*keys, "_missing", "_score"]
    block = [*bucket, "_block"]
    counts = marked.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    per_score = counts.groupBy(*bucket).agg(F.sum("_n").alias("_n"))
    higher = Window.partitionBy(*keys).orderBy(F.col("_missing").asc(), F.col("_score").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    score_offsets = per_score.select(*bucket, F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above"))
    earlier = Window.partitionBy(*bucket).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*block, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")).join(
        score_offsets, bucket
    )
    within = Window.partitionBy(*block).orderBy(F.col(tie).asc())
    return (
        marked.join(offsets, block)
        .withColumn("Rank", (F.col("_above") + F.col("_before") + F.row_number().over(within)).cast("bigint"))
        .drop("_missing", "_score", "_block", "_above", "_before")
    )


def _member_perf(season: Season, event_filter: Column) -> DataFrame:
    perf = season.histories.where(event_filter)
    return season.members.select("league_id", "manager_id").join(perf, "manager_id")


def manager_rank(season: Season, g: int | None = None) -> DataFrame:
    """League table at gameweek ``g`` for every league."""
    g = season.default_gameweek(g)
    rows = _member_perf(season, F.col("event") == g).select("league_id", "manager_id", "total_points")
    return league_rank(rows, ["league_id"]).select(
        "league_id", "manager_id", F.lit(g).cast("bigint").alias("Gameweek"), "Rank"
    )


def manager_rank_season(season: Season, gameweeks: list[int] | None = None) -> DataFrame:
    """League tables at every released gameweek (or at ``gameweeks``) at once."""
    targets = season.released if gameweeks is None else list(gameweeks)
    rows = _member_perf(season, F.col("event").isin(targets)).select(
        "league_id", "manager_id", F.col("event").alias("Gameweek"), "total_points"
    )
    return league_rank(rows, ["league_id", "Gameweek"]).select(
        "league_id", "manager_id", "Gameweek", "Rank"
    )


def value_history(season: Season) -> DataFrame:
    """Squad value and bank of every league member in each released
    gameweek, with the member's place in the league's value ranking."""
    rows = season.members.select("league_id", "manager_id").join(season.histories.select("manager_id", "period", "value", "bank"), "manager_id")
    return league_rank(rows, ["league_id", "period"], score="value").select(
        "league_id", "manager_id", "period", "value", "bank", F.col("Rank").alias("value_rank")
    )


# Relative accuracy of the approximate percentiles (rank error <= n / this).
PERCENTILE_ACCURACY = 10_000


def approx_rank_percentiles(season: Season) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile season totals of every
    league at every released gameweek.  ``percentile_approx`` keeps a
    bounded sketch per group and merges partial sketches map-side, so a
    huge league is never sorted."""
    rows = _member_perf(season, F.col("event").isin(season.released)).where(
        F.col("total_points").isNotNull()
    )
    q = F.percentile_approx("total_points", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        rows.groupBy("league_id", "event")
        .agg(F.count(F.lit(1)).alias("members"), q.alias("q"))
        .select(
            "league_id",
            "event",
            "members",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )
