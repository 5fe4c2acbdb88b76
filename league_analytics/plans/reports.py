"""Reports: declared, evaluated for a gameweek and published.

A report is a function of the season tables and a gameweek.  The
registry below maps each report name to its single-gameweek form and its
many-gameweek form (used by backfills, which rewrite several gameweeks in
one pass).  Published results are stored under
``<root>/reports/<name>/period=<g>/``.

Users add their own reports as SQL over the season tables: a
``DeclaredReport`` is published like the built-in ones.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from league_analytics.operators import best_lineup, chips, lineup, records, standings
from league_analytics.plans import storage
from league_analytics.plans.season import Season


@dataclass(frozen=True)
class Report:
    name: str
    at: Callable[[Season, int], DataFrame]
    over: Callable[[Season, list[int]], DataFrame]
    schema: str
    # Columns that order the rows, with a minus for descending ones.
    order: tuple[str, ...] = ()


def _summary_over(season: Season, gameweeks: list[int]) -> DataFrame:
    return records.summary_stats_season(season, gameweeks)


REPORTS: dict[str, Report] = {
    r.name: r
    for r in (
        Report(
            "manager_rank",
            standings.manager_rank,
            standings.manager_rank_season,
            "league_id bigint, manager_id bigint, Gameweek bigint, Rank bigint, period bigint",
        ),
        Report(
            "chip_usage",
            chips.chip_usage,
            chips.chip_usage_season,
            "league_id bigint, manager_id bigint, Gameweek bigint, Points bigint, Chip string, "
            "counter double, period bigint",
            ("league_id", "manager_id"),
        ),
        Report(
            "transfers",
            lineup.transfers,
            lineup.transfers_season,
            "league_id bigint, manager_id bigint, points_from_players_in bigint, "
            "points_from_players_out bigint, players_transferred_in string, "
            "players_transferred_out string, Gameweek bigint, period bigint",
        ),
        Report(
            "points_on_bench",
            best_lineup.points_on_bench,
            best_lineup.points_on_bench_season,
            "league_id bigint, manager_id bigint, original_total bigint, best_team_total bigint, "
            "best_team_total_with_captain bigint, points_on_bench bigint, "
            "unutilised_bench_points bigint, Gameweek bigint, period bigint",
            ("-original_total", "manager_id"),
        ),
        Report(
            "summary_stats",
            records.summary_stats,
            _summary_over,
            "league_id bigint, Statistic string, Value bigint, period bigint",
        ),
    )
}
DEFAULT_REPORTS = tuple(REPORTS)


@dataclass(frozen=True)
class DeclaredReport:
    """A report that a user declares as SQL.

    ``sql`` names the season tables ``{first}`` and ``{second}`` and may use
    the parameters ``:gameweek`` and ``:prev_gameweek``; ``tables`` says
    which season tables they are, ``schema`` what the columns are.  At a
    gameweek the tables hold the season up to it, so that later gameweeks
    never change a report.
    """

    name: str
    sql: str
    tables: tuple[str, ...]
    schema: str

    def at(self, season: Season, g: int) -> DataFrame:
        frames = {"player_gameweek": season.player_gameweek, "manager_gameweek": season.manager_gameweek}
        frames["manager_gameweek_performance"] = season.performance
        upto = [frames[name].where(F.col("period") <= g) for name in self.tables]
        return parameterized_sql(season.landed.squads.sparkSession, self.sql, g, *upto)


DREAMTEAM_PICKS = DeclaredReport(
    "dreamteam_picks",
    """
    SELECT p.id, p.full_name, p.total_points,
           COALESCE(m.managers, 0) AS managers, COALESCE(m.previous_managers, 0) AS previous_managers
    FROM {first} AS p
    LEFT JOIN (
        SELECT id,
               COUNT(DISTINCT CASE WHEN gameweek = :gameweek THEN manager_id END) AS managers,
               COUNT(DISTINCT CASE WHEN gameweek = :prev_gameweek THEN manager_id END) AS previous_managers
        FROM {second} WHERE gameweek IN (:gameweek, :prev_gameweek) GROUP BY id
    ) AS m ON m.id = p.id
    WHERE p.gameweek = :gameweek AND p.in_dreamteam
    """,
    ("player_gameweek", "manager_gameweek"),
    "id bigint, full_name string, total_points bigint, managers bigint, previous_managers bigint, period bigint",
)


def reports_root(root: str) -> str:
    return os.path.join(root, "reports")


def publish_report(df: DataFrame, root: str, name: str, g: int) -> int:
    """Store one report result under gameweek ``g``, replacing any earlier
    result for ``g`` only.  Returns the rows stored."""
    return storage.write_partition(df, reports_root(root), name, g, REPORTS[name].schema)


def publish_report_periods(df: DataFrame, root: str, name: str, gameweeks: list[int]) -> dict[int, int]:
    """Store a many-gameweek report result (its ``Gameweek`` column names
    the gameweek) under each of ``gameweeks``."""
    return storage.write_periods(
        df.withColumn("period", F.col("Gameweek")), reports_root(root), name, gameweeks, REPORTS[name].schema
    )


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    return storage.read_season(spark, reports_root(root), name, REPORTS[name].schema)


def read_report_at(spark: SparkSession, root: str, name: str, g: int) -> DataFrame:
    """One gameweek's stored report, in the order that the report declares;
    files don't keep an order between them."""
    rows = storage.read_partition(spark, reports_root(root), name, g, REPORTS[name].schema).drop("period")
    order = REPORTS[name].order
    return rows.orderBy(*(c.lstrip("-") for c in order), ascending=[not c.startswith("-") for c in order]) if order else rows


def run_reports(
    season: Season, root: str, g: int | None = None, names: list[str] | None = None, declared: Sequence[DeclaredReport] = ()
) -> DataFrame:
    """Evaluate the built-in reports (or those in ``names``) and the
    ``declared`` ones at ``g`` and publish each under ``g``.  Returns one
    row per report with the rows stored."""
    g = season.default_gameweek(g)
    names = list(DEFAULT_REPORTS if names is None else names)
    out = []
    for name in names:
        n = publish_report(REPORTS[name].at(season, g), root, name, g)
        out.append((name, g, n))
    for report in declared:
        n = storage.write_partition(report.at(season, g), reports_root(root), report.name, g, report.schema)
        out.append((report.name, g, n))
    spark = season.landed.squads.sparkSession
    return spark.createDataFrame(out, "report string, period bigint, row_count bigint")


def parameterized_sql(
    spark: SparkSession,
    sql: str,
    gameweek: int,
    first: DataFrame,
    second: DataFrame | None = None,
) -> DataFrame:
    """Run a user's SQL over up to two bound tables.

    The text names the tables ``{first}`` and ``{second}`` and may use the
    named parameters ``:gameweek`` and ``:prev_gameweek``.  Values are bound
    as parameters, never pasted into the text.
    """
    frames = {"first": first}
    if second is not None:
        frames["second"] = second
    args = {"gameweek": int(gameweek), "prev_gameweek": int(gameweek) - 1}
    return spark.sql(sql, args=args, **frames)


def register_report_functions(season: Season) -> None:
    """Lets SQL in this session call every built-in report as a table
    function of a gameweek, such as ``manager_rank(12)``, as often as a
    statement needs.  The gameweek reaches the scan like any other filter.
    """
    spark = season.landed.squads.sparkSession
    for name, report in REPORTS.items():
        rows = report.over(season, season.released)
        rows.createOrReplaceTempView(f"{name}_by_gameweek")
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(at_gameweek BIGINT) RETURNS TABLE ({columns}) "
            f"RETURN SELECT * FROM {name}_by_gameweek AS r WHERE r.Gameweek = at_gameweek"
        )


# Each member's move in the league table since the gameweek before.
RANK_MOVERS_SQL = """
SELECT now.league_id, now.manager_id, now.Gameweek AS period, now.Rank AS rank,
       before.Rank AS previous_rank, before.Rank - now.Rank AS places_gained
FROM manager_rank(:gameweek) AS now
LEFT JOIN manager_rank(:prev_gameweek) AS before
  ON before.league_id = now.league_id AND before.manager_id = now.manager_id
"""
