"""Best eleven in hindsight.

From a manager's squad at gameweek ``g`` (picks that have statistics),
ordered by raw points (NULL last), then multiplier, then player id:

* the first 1, 3, 2 and 1 players of positions 1 to 4 form the quota;
* the first 4 remaining outfield players (positions 2 to 4) are the flex.

Greedy selection is optimal here because every legal eleven contains the
quota and fills the rest from the outfield.  ``B`` scores the eleven with
their own multipliers (a benched player counts once); ``C`` scores them
raw and gives the top scorer the squad's best multiplier.

The picks come with each manager's in one partition; the three row numbers
and the totals reuse that partitioning, so single picks aren't shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from league_analytics.plans.season import Season

# Players required per position (1 goalkeeper, 2 defenders, 3 midfielders,
# 4 forwards) and the number of extra outfield places.
POSITION_QUOTA = {1: 1, 2: 3, 3: 2, 4: 1}
OUTFIELD = (2, 3, 4)
FLEX_PLACES = 4


def select_best_eleven(
    mg: DataFrame,
    gameweeks: list[int] | None = None,
    quota: dict[int, int] = POSITION_QUOTA,
    flex_places: int = FLEX_PLACES,
) -> DataFrame:
    """The pick rows with statistics, flagged ``selected``, ``selected_as``
    ('quota' or 'flex') and ``is_best_captain``."""
    # A matched pick's gameweek equals its period; filtering on the
    # period keeps the pick table's (manager, period) partitioning usable.
    rows = mg.where(F.col("gameweek").isNotNull())
    if gameweeks is not None:
        rows = rows.where(F.col("period").isin(gameweeks))
    squad = rows.select(
        "manager_id",
        "period",
        "id",
        "position",
        "total_points",
        "multiplier",
        "actual_points",
    )
    order = [
        F.col("total_points").desc_nulls_last(),
        F.col("multiplier").desc_nulls_last(),
        F.col("id").asc_nulls_last(),
    ]
    key = ["manager_id", "period"]
    places = F.lit(None).cast("int")
    for pos, n in quota.items():
        places = F.when(F.col("position") == pos, F.lit(n)).otherwise(places)
    in_quota = places.isNotNull() & (F.row_number().over(Window.partitionBy(*key, "position").orderBy(*order)) <= places)
    squad = squad.withColumn("_quota", in_quota).withColumn(
        "_candidate", F.col("position").isin(list(OUTFIELD)) & ~F.col("_quota")
    )
    flex = F.col("_candidate") & (
        F.row_number().over(Window.partitionBy(*key, "_candidate").orderBy(*order)) <= flex_places
    )
    squad = squad.withColumn("_flex", flex).withColumn("selected", F.col("_quota") | F.col("_flex"))
    first = F.row_number().over(Window.partitionBy(*key, "selected").orderBy(*order)) == 1
    return squad.select(
        *key,
        "id",
        "position",
        "total_points",
        "multiplier",
        "actual_points",
        "selected",
        F.when(F.col("_quota"), F.lit("quota")).when(F.col("_flex"), F.lit("flex")).alias("selected_as"),
        (F.col("selected") & first).alias("is_best_captain"),
    )


def best_eleven(season: Season) -> DataFrame:
    return (
        select_best_eleven(season.picks_by_manager, season.released)
        .where("selected")
        .select("manager_id", "period", "id", "position", "total_points", "multiplier", "selected_as", "is_best_captain")
    )


def team_totals(flagged: DataFrame) -> DataFrame:
    """Per manager and gameweek: ``best_total`` (B) and
    ``best_total_captain`` (C)."""
    sel = F.col("selected")
    as_played = F.when(F.col("multiplier") == 0, F.col("total_points")).otherwise(F.col("actual_points"))
    return flagged.groupBy("manager_id", "period").agg(
        F.sum(F.when(sel, as_played)).alias("best_total"),
        (
            F.sum(F.when(sel, F.col("total_points")))
            + (F.max("multiplier") - 1) * F.max(F.when(sel, F.col("total_points")))
        ).alias("best_total_captain"),
    )


def best_team_totals(
    season: Season, quota: dict[int, int] = POSITION_QUOTA, flex_places: int = FLEX_PLACES
) -> DataFrame:
    return team_totals(select_best_eleven(season.picks_by_manager, season.released, quota, flex_places))


def _points_on_bench(
    season: Season,
    gameweeks: list[int],
    quota: dict[int, int] = POSITION_QUOTA,
    flex_places: int = FLEX_PLACES,
) -> DataFrame:
    totals = team_totals(select_best_eleven(season.picks_by_manager, gameweeks, quota, flex_places))
    perf = season.performance.where(F.col("event").isin(gameweeks)).select(
        "manager_id", F.col("event").alias("period"), "points", "points_on_bench"
    )
    b, c, p = F.col("best_total"), F.col("best_total_captain"), F.col("points")
    short = b < p
    per_manager = totals.join(perf, ["manager_id", "period"]).select(
        "manager_id",
        p.alias("original_total"),
        F.when(short, p).otherwise(b).alias("best_team_total"),
        F.when(short, p + c - b).otherwise(c).alias("best_team_total_with_captain"),
        "points_on_bench",
        (b - p).alias("unutilised_bench_points"),
        F.col("period").alias("Gameweek"),
    )
    return (
        season.members.select("league_id", "manager_id")
        .join(per_manager, "manager_id")
        .select("league_id", *per_manager.columns)
    )


def points_on_bench(
    season: Season,
    g: int | None = None,
    quota: dict[int, int] = POSITION_QUOTA,
    flex_places: int = FLEX_PLACES,
) -> DataFrame:
    """Best eleven and best captain in hindsight against the actual score
    at ``g``, for every league member, highest actual score first.  The
    formation rules (players per position, extra outfield places) are
    parameters."""
    out = _points_on_bench(season, [season.default_gameweek(g)], quota, flex_places)
    return out.orderBy(F.col("original_total").desc(), F.col("manager_id").asc())


def points_on_bench_season(season: Season, gameweeks: list[int] | None = None) -> DataFrame:
    return _points_on_bench(season, season.released if gameweeks is None else list(gameweeks))
