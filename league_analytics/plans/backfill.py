"""Writing tables and reports for released gameweeks.

``write_current`` writes tables and reports for planned gameweeks;
``backfill`` plans every later report that a change can reach (lineup changes look one gameweek back, records accumulate over the
season).  Each dataset is written with one job covering all its target
gameweeks; untouched gameweeks keep their files as they were.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.operators import tables
from league_analytics.operators.payload_fields import metric_rows
from league_analytics.plans import reports, storage
from league_analytics.plans.season import Season, StoredSeason
from league_analytics.sources.landed import Landed
from league_analytics.sources.validate import validate_payloads

TABLES = {
    "player_gameweek": tables.PLAYER_GAMEWEEK_SCHEMA,
    "manager_gameweek": tables.MANAGER_GAMEWEEK_SCHEMA,
    "manager_gameweek_performance": tables.PERFORMANCE_SCHEMA,
}
RESULT_SCHEMA = "dataset string, period bigint, row_count bigint"


def tables_root(root: str) -> str:
    return os.path.join(root, "tables")


def write_tables_fresh(landed: Landed, root: str, gameweeks: list[int]) -> list[tuple[str, int, int]]:
    """Decode only ``gameweeks`` from the landed bodies and write their
    table partitions."""
    fresh = Season(landed, released=sorted(gameweeks), persist=True)
    try:
        return write_tables(fresh, root, gameweeks)
    finally:
        fresh.unpersist()


def picks_to_store(picks: DataFrame, statistics: DataFrame) -> DataFrame:
    """The pick table with the rows of a gameweek together.  Picks are
    gathered before they get their statistics, which are many times wider
    and as small a table as the player list."""
    return tables.with_statistics(storage.gathered(picks), F.broadcast(statistics))


def season_tables(season: Season) -> dict[str, DataFrame]:
    """The season tables, each with the rows of a gameweek together."""
    return {
        "player_gameweek": storage.gathered(season.player_gameweek),
        "manager_gameweek": picks_to_store(tables.picks_from(season.current_squads), season.player_gameweek),
        "manager_gameweek_performance": storage.gathered(season.performance),
    }


def write_tables(season: Season, root: str, gameweeks: list[int]) -> list[tuple[str, int, int]]:
    out = []
    for name, df in season_tables(season).items():
        counts = storage.write_periods(df, tables_root(root), name, gameweeks, TABLES[name], is_gathered=True)
        out += [(name, p, n) for p, n in counts.items()]
    return out


def write_reports(season: Season, root: str, plan: dict[str, list[int]]) -> list[tuple[str, int, int]]:
    out = []
    for name, gameweeks in plan.items():
        if not gameweeks:
            continue
        df = reports.REPORTS[name].over(season, gameweeks)
        counts = reports.publish_report_periods(df, root, name, gameweeks)
        out += [(name, p, n) for p, n in counts.items()]
    return out


def write_quarantine(season: Season, root: str) -> None:
    """Rejected landed rows, and metric texts that are not numbers,
    replaced as a whole on every run."""
    storage.write_snapshot(validate_payloads(season.landed), os.path.join(root, "quarantine", "payloads"))
    invalid = metric_rows(season.landed.live).where(F.col("status") == "invalid")
    storage.write_snapshot(invalid, os.path.join(root, "quarantine", "metrics"))


def write_current(landed: Landed, root: str, released: list[int], plan: dict[str, list[int]]) -> list[tuple[str, int, int]]:
    """Write the tables and reports of ``plan`` as the landed data stands
    now.

    Reports look at gameweeks beyond those that are rewritten, and a stored
    gameweek may be missing or older than a late correction.  So they read
    the stored tables only when these have all just been written, and else
    the landed bodies of every released gameweek.
    """
    chosen = plan["player_gameweek"]
    if not chosen:
        return []
    if chosen == released:
        out = write_tables_fresh(landed, root, chosen)
        season = StoredSeason(landed, tables_root(root), released, persist=True)
    else:
        season = Season(landed, released=released, persist=True)
        out = write_tables(season, root, chosen)
    try:
        return out + write_reports(season, root, {name: plan[name] for name in reports.DEFAULT_REPORTS})
    finally:
        season.unpersist()


def backfill_plan(released: list[int], chosen: list[int] | None) -> dict[str, list[int]]:
    """Gameweeks to rewrite per dataset after ``chosen`` gameweeks change."""
    rel = sorted(released)
    picked = sorted(set(rel if chosen is None else chosen) & set(rel))
    if not picked:
        return {name: [] for name in (*TABLES, *reports.DEFAULT_REPORTS)}
    plan = {name: picked for name in TABLES}
    plan.update({"manager_rank": picked, "chip_usage": picked, "points_on_bench": picked})
    plan["transfers"] = sorted({w for g in picked for w in (g, g + 1) if w in rel})
    plan["summary_stats"] = [g for g in rel if g >= picked[0]]
    return plan


def backfill(season: Season, root: str, gameweeks: list[int] | None = None) -> DataFrame:
    """Recompute the chosen gameweeks (default: all released) of every
    table and report, and the later reports they affect.  Returns one row
    per rewritten (dataset, period) with the rows now stored.

    Every report equals the one that a full backfill would store; use
    ``late_corrections`` to find the gameweeks that need rebuilding."""
    out = write_current(season.landed, root, season.released, backfill_plan(season.released, gameweeks))
    write_quarantine(season, root)
    spark = season.landed.squads.sparkSession
    return spark.createDataFrame(out, RESULT_SCHEMA)
