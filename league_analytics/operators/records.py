"""Season-to-date league records.

Ten records, each "the extreme of a per-manager aggregate over a league".
All ten are computed in one pass per input table: one aggregate per
manager over the performance table, one over the pick table, a join to
league membership, and one aggregate per league.  Both aggregates merge
partial results map-side, so a very large league costs no more than many
small ones.

A record with no qualifying manager has no row, and a "fewest" record is
NULL as soon as one qualifying manager's value is NULL (NULL sorts first
when looking for the lowest value).  Each record therefore carries a count
of qualifying managers next to its value.

The season form (records as they stood at every released gameweek) keeps
running aggregates per manager, ordered by gameweek, and carries each
manager's latest running value forward across gameweeks where they have
no row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from league_analytics.plans.season import Season

EXCLUDED_GAMEWEEK = 7
NAMED_PLAYER = "Tavo Lindqvar"


@dataclass(frozen=True)
class Record:
    name: str
    label: str


# The ten record names and their exact statistic labels.
FEWEST_GAMEWEEK_POINTS = Record("fewest_gameweek_points", "Fewest Points in a Gameweek")
MOST_GAMEWEEK_POINTS = Record("most_gameweek_points", "Most Points in a Gameweek")
FEWEST_CAPTAIN_POINTS = Record("fewest_captain_points", "Fewest Total Points from Captains")
MOST_CAPTAIN_POINTS = Record("most_captain_points", "Greatest Total Points from Captains")
MOST_DREAMTEAM_PICKS = Record("most_dreamteam_picks", "Most players in the Dreamteam")
BONUS_POINTS = Record("bonus_points", "Greatest Total Bonus Points")
MOST_YELLOW_CARDS = Record("most_yellow_cards", "Most Yellow Cards in Total")
MOST_BENCH_POINTS = Record("most_bench_points", "Most Points on the Bench")
HIGHEST_TRANSFER_COST = Record("highest_transfer_cost", "Highest Total Transfer Cost")
MOST_CAPTAINCIES_OF_PLAYER = Record("most_captaincies_of_player", "Most times a manager captained ")

RECORDS = (
    FEWEST_GAMEWEEK_POINTS,
    MOST_GAMEWEEK_POINTS,
    FEWEST_CAPTAIN_POINTS,
    MOST_CAPTAIN_POINTS,
    MOST_DREAMTEAM_PICKS,
    BONUS_POINTS,
    MOST_YELLOW_CARDS,
    MOST_BENCH_POINTS,
    HIGHEST_TRANSFER_COST,
    MOST_CAPTAINCIES_OF_PLAYER,
)
BY_NAME = {r.name: r for r in RECORDS}


# -------------------------------------------------- per-manager aggregates
# Performance side: n_low/low (excluding one gameweek), n_perf, high,
# bench, cost.  Pick side: n_cap/cap, n_mg, dream, bonus, yellow, named.
PERF_AGGS = ("n_low", "low", "n_perf", "high", "bench", "cost")
PICK_AGGS = ("n_cap", "cap", "n_mg", "dream", "bonus", "yellow", "named")


def _perf_aggs(excluded: int) -> list[Column]:
    kept = F.col("event") != excluded
    return [
        F.count_if(kept).alias("n_low"),
        F.min(F.when(kept, F.col("points"))).alias("low"),
        F.count(F.lit(1)).alias("n_perf"),
        F.max("points").alias("high"),
        F.sum("points_on_bench").alias("bench"),
        F.sum("event_transfers_cost").alias("cost"),
    ]


def _pick_aggs(player: str) -> list[Column]:
    captain = F.col("multiplier") > 1
    return [
        F.count_if(captain).alias("n_cap"),
        F.sum(F.when(captain, F.col("actual_points"))).alias("cap"),
        F.count(F.lit(1)).alias("n_mg"),
        F.count_if(F.col("in_dreamteam")).alias("dream"),
        F.sum("bonus").alias("bonus"),
        F.sum("yellow_cards").alias("yellow"),
        F.count_if(captain & (F.col("full_name") == player)).alias("named"),
    ]


# ------------------------------------------------------ league aggregates


def _league_values(player: str, true_max_bonus: bool = False) -> dict[str, tuple[str, Column, Column]]:
    """Record name -> (label, qualifying-manager count, value).

    The bonus record reports the bonus total of the qualifying manager
    with the highest id, as the published report always has; with
    ``true_max_bonus`` it reports the largest total instead.
    """

    def fewest(n: str, v: str):
        q = F.col(n) > 0
        nulls = F.count_if(q & F.col(v).isNull())
        return F.count_if(q), F.when(nulls == 0, F.min(F.when(q, F.col(v))))

    def most(n: str, v: str):
        q = F.col(n) > 0
        return F.count_if(q), F.max(F.when(q, F.col(v)))

    by_top_id = F.max(F.when(F.col("n_mg") > 0, F.struct("manager_id", "bonus")))["bonus"]
    if true_max_bonus:
        by_top_id = F.max(F.when(F.col("n_mg") > 0, F.col("bonus")))
    named_q = F.col("named") > 0
    return {
        FEWEST_GAMEWEEK_POINTS.name: (FEWEST_GAMEWEEK_POINTS.label, *fewest("n_low", "low")),
        MOST_GAMEWEEK_POINTS.name: (MOST_GAMEWEEK_POINTS.label, *most("n_perf", "high")),
        FEWEST_CAPTAIN_POINTS.name: (FEWEST_CAPTAIN_POINTS.label, *fewest("n_cap", "cap")),
        MOST_CAPTAIN_POINTS.name: (MOST_CAPTAIN_POINTS.label, *most("n_cap", "cap")),
        MOST_DREAMTEAM_PICKS.name: (MOST_DREAMTEAM_PICKS.label, *most("n_mg", "dream")),
        BONUS_POINTS.name: (BONUS_POINTS.label, F.count_if(F.col("n_mg") > 0), by_top_id),
        MOST_YELLOW_CARDS.name: (MOST_YELLOW_CARDS.label, *most("n_mg", "yellow")),
        MOST_BENCH_POINTS.name: (MOST_BENCH_POINTS.label, *most("n_perf", "bench")),
        HIGHEST_TRANSFER_COST.name: (HIGHEST_TRANSFER_COST.label, *most("n_perf", "cost")),
        MOST_CAPTAINCIES_OF_PLAYER.name: (
            MOST_CAPTAINCIES_OF_PLAYER.label + player,
            F.count_if(named_q),
            F.max(F.when(named_q, F.col("named"))),
        ),
    }


def _needs(names: list[str]) -> tuple[bool, bool]:
    perf_side = {FEWEST_GAMEWEEK_POINTS.name, MOST_GAMEWEEK_POINTS.name, MOST_BENCH_POINTS.name, HIGHEST_TRANSFER_COST.name}
    return any(n in perf_side for n in names), any(n not in perf_side for n in names)


def _stack(per_member: DataFrame, keys: list[str], names: list[str], player: str, true_max_bonus: bool = False) -> DataFrame:
    values = _league_values(player, true_max_bonus)
    aggs = []
    for i, n in enumerate(names):
        label, present, value = values[n]
        aggs += [present.alias(f"_p{i}"), value.cast("bigint").alias(f"_v{i}")]
    wide = per_member.groupBy(*keys).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(values[n][0]).alias("Statistic"),
                F.col(f"_v{i}").alias("Value"),
                (F.col(f"_p{i}") > 0).alias("present"),
            )
            for i, n in enumerate(names)
        ]
    )
    return (
        wide.select(*keys, F.inline(entries))
        .where("present")
        .select(*keys, "Statistic", "Value")
    )


def _union_sides(perf_side: DataFrame | None, pick_side: DataFrame | None) -> DataFrame:
    if perf_side is None:
        return pick_side
    if pick_side is None:
        return perf_side
    return perf_side.unionByName(pick_side, allowMissingColumns=True)


def league_records(
    season: Season,
    g: int | None = None,
    names: list[str] | None = None,
    excluded: int = EXCLUDED_GAMEWEEK,
    player: str = NAMED_PLAYER,
    true_max_bonus: bool = False,
) -> DataFrame:
    """Records at ``g``: league_id, Statistic, Value (up to ten rows per
    league)."""
    g = season.default_gameweek(g)
    names = list(names or [r.name for r in RECORDS])
    need_perf, need_picks = _needs(names)
    perf_side = pick_side = None
    if need_perf:
        perf_side = (
            season.performance.where(F.col("event") <= g).groupBy("manager_id").agg(*_perf_aggs(excluded))
        )
    if need_picks:
        pick_side = (
            season.manager_gameweek.where(F.col("gameweek") <= g).groupBy("manager_id").agg(*_pick_aggs(player))
        )
    per_member = season.members.select("league_id", "manager_id").join(
        _union_sides(perf_side, pick_side), "manager_id"
    )
    return _stack(per_member, ["league_id"], names, player, true_max_bonus)


def summary_stats(
    season: Season,
    g: int | None = None,
    excluded: int = EXCLUDED_GAMEWEEK,
    player: str = NAMED_PLAYER,
    true_max_bonus: bool = False,
) -> DataFrame:
    """All ten league records at ``g``."""
    return league_records(season, g, None, excluded, player, true_max_bonus)


def record(season: Season, name: str, g: int | None = None, **kw) -> DataFrame:
    """One record at ``g``: league_id, Statistic, Value."""
    return league_records(season, g, [name], **kw)


# ------------------------------------------------------------ season form


def _running(per_event: DataFrame, event: str, released: list[int], sums: list[str], mins: list[str], maxs: list[str]) -> DataFrame:
    """Running aggregates per manager, carried to every released gameweek
    from the manager's first event on."""
    # Column names are case-insensitive: keep the event apart from the
    # ``Gameweek`` output column.
    per_event = per_event.withColumnRenamed(event, "_event")
    event = "_event"
    upto = Window.partitionBy("manager_id").orderBy(event).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nxt = Window.partitionBy("manager_id").orderBy(event)
    last = max(released)
    running = per_event.select(
        "manager_id",
        event,
        *[F.sum(c).over(upto).alias(c) for c in sums],
        *[F.min(c).over(upto).alias(c) for c in mins],
        *[F.max(c).over(upto).alias(c) for c in maxs],
        F.lead(event).over(nxt).alias("_next"),
    )
    start = F.greatest(F.col(event), F.lit(1)).cast("bigint")
    stop = F.least(F.coalesce(F.col("_next") - 1, F.lit(last)), F.lit(last)).cast("bigint")
    valid = F.when(start <= stop, F.sequence(start, stop)).otherwise(F.array().cast("array<bigint>"))
    return running.where(F.col(event) <= last).withColumn("Gameweek", F.explode(valid)).drop(event, "_next")


# One row per manager and gameweek for each side, as it stood after it.
TOTALS_SCHEMA = "manager_id bigint, " + ", ".join(f"{c} bigint" for c in (*PERF_AGGS, *PICK_AGGS)) + ", period bigint"


def season_totals(
    performance: DataFrame,
    picks: DataFrame,
    gameweeks: list[int],
    before: DataFrame | None = None,
    excluded: int = EXCLUDED_GAMEWEEK,
    player: str = NAMED_PLAYER,
) -> DataFrame:
    """Running totals of every manager after each of ``gameweeks``, which
    follow one another.

    ``before`` holds the totals after the gameweek before the first; then
    only rows from the first gameweek on are read.
    """
    first = min(gameweeks)
    perf_rows, pick_rows = performance.where(F.col("event").isNotNull()), picks.where(F.col("gameweek").isNotNull())
    if before is not None:
        perf_rows, pick_rows = perf_rows.where(F.col("event") >= first), pick_rows.where(F.col("gameweek") >= first)
    perf_event = perf_rows.groupBy("manager_id", "event").agg(*_perf_aggs(excluded))
    pick_event = pick_rows.groupBy("manager_id", F.col("gameweek").alias("event")).agg(*_pick_aggs(player))
    if before is not None:
        at = F.lit(first - 1).cast("bigint").alias("event")
        perf_event = perf_event.unionByName(before.where("n_perf is not null").select("manager_id", at, *PERF_AGGS))
        pick_event = pick_event.unionByName(before.where("n_mg is not null").select("manager_id", at, *PICK_AGGS))
    perf_side = _running(perf_event, "event", gameweeks, ["n_low", "n_perf", "bench", "cost"], ["low"], ["high"])
    pick_side = _running(pick_event, "event", gameweeks, list(PICK_AGGS), [], [])
    return _union_sides(perf_side, pick_side).where(F.col("Gameweek") >= first)


def summary_of_totals(members: DataFrame, totals: DataFrame, player: str = NAMED_PLAYER) -> DataFrame:
    """League records as they stood at every ``Gameweek`` of ``totals``."""
    per_member = members.select("league_id", "manager_id").join(totals, "manager_id")
    return _stack(per_member, ["league_id", "Gameweek"], [r.name for r in RECORDS], player).select(
        "league_id", "Gameweek", "Statistic", "Value"
    )


def summary_stats_season(
    season: Season,
    gameweeks: list[int] | None = None,
    excluded: int = EXCLUDED_GAMEWEEK,
    player: str = NAMED_PLAYER,
) -> DataFrame:
    """League records as they stood at every released gameweek (or at
    ``gameweeks``)."""
    released = season.released
    if not released:
        return season.members.sparkSession.createDataFrame([], "league_id bigint, Gameweek bigint, Statistic string, Value bigint")
    totals = season_totals(season.performance, season.manager_gameweek, released, None, excluded, player)
    if gameweeks is not None:
        totals = totals.where(F.col("Gameweek").isin(list(gameweeks)))
    return summary_of_totals(season.members, totals, player)
