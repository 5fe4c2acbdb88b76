"""Batch jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding the five landed
tables (``squad_payloads``, ``league_pages``, ``live_payloads``,
``bootstrap_payloads`` and ``fixture_payloads``, one Parquet dataset each)
and returns a lazy DataFrame.  Reports default to the last released
gameweek.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from league_analytics.operators import (
    best_lineup,
    captaincy,
    chips,
    coverage,
    decisions,
    forecast,
    lineup,
    ownership,
    payload_fields,
    records,
    release,
    standings,
    tables,
)
from league_analytics.plans import backfill, collect, reports, storage, weekly
from league_analytics.plans.season import Season
from league_analytics.plans.workspace import fresh_dir
from league_analytics.sources import dimensions as D
from league_analytics.sources import squads as S
from league_analytics.sources.fetch import Service, land_payloads, recorded_service
from league_analytics.sources.landed import Landed
from league_analytics.sources.validate import REJECT_COLUMNS, rejects, validate_payloads
from league_analytics.streaming import live_standings, refresh, upserts
from league_analytics.streaming import release as release_streams


def _season(spark: SparkSession, data_dir: str) -> Season:
    return Season.read(spark, data_dir)


def _written(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A season table, written by gameweek and read back; squads that could
    not be read go to a quarantine table with a reason."""
    season, root = _season(spark, data_dir), fresh_dir(spark, name)
    table = backfill.season_tables(season)[name]
    storage.write_periods(table, backfill.tables_root(root), name, season.released, backfill.TABLES[name], is_gathered=True)
    if name != "player_gameweek":
        storage.write_snapshot(rejects(season.landed.squads, "squad_payloads"), f"{root}/quarantine")
    return storage.read_season(spark, backfill.tables_root(root), name, backfill.TABLES[name]).select(*table.columns)


def _published(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A report at the last released gameweek, as published under it."""
    season, root = _season(spark, data_dir), fresh_dir(spark, name)
    g = season.default_gameweek(None)
    report = reports.REPORTS[name].at(season, g)
    reports.publish_report(report, root, name, g)
    return reports.read_report_at(spark, root, name, g).select(*report.columns)


# ----------------------------------------------------------------- sources


def league_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of every league, deduplicated across pages and crawls."""
    return D.league_members(Landed.read(spark, data_dir).pages)


def players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player dimension from the latest valid player list."""
    return D.players(Landed.read(spark, data_dir).bootstrap)


def teams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club dimension from the latest valid player list."""
    return D.teams(Landed.read(spark, data_dir).bootstrap)


def player_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player attributes as listed in every landed snapshot."""
    return D.player_snapshots(Landed.read(spark, data_dir).bootstrap)


def player_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest statistics of every player in every landed gameweek, metric texts as written."""
    return D.player_stats(Landed.read(spark, data_dir).live)


def fixtures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest match list of every gameweek, one row per match."""
    return D.fixtures(Landed.read(spark, data_dir).fixtures)


def current_squads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landing is current for each manager and gameweek."""
    return S.current_squads(Landed.read(spark, data_dir).squads)


def picks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pick of every current squad, in every landed gameweek."""
    return S.picks(Landed.read(spark, data_dir).squads)


def manager_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gameweek history and chip of every current squad."""
    return S.manager_history(Landed.read(spark, data_dir).squads)


def validate_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose bodies are not the expected JSON, with a reason."""
    path = fresh_dir(spark, "quarantine")
    storage.write_snapshot(validate_payloads(Landed.read(spark, data_dir)), path)
    return spark.read.parquet(path).select(*REJECT_COLUMNS)


def parse_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every metric text of the current statistics parses."""
    parsed = payload_fields.parse_metrics(Landed.read(spark, data_dir))
    storage.write_snapshot(parsed.where("status = 'invalid'"), fresh_dir(spark, "quarantine"))
    return parsed


def extra_payload_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared keys of history and statistics objects, with their JSON types."""
    return payload_fields.extra_payload_fields(Landed.read(spark, data_dir))


# ----------------------------------------------------------------- release


def gameweek_completed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each gameweek's matches have all finished."""
    return release.gameweek_completed(Landed.read(spark, data_dir).fixtures)


def ready_gameweeks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gameweeks that may be processed, in order from gameweek 1."""
    return release.ready_gameweeks(Landed.read(spark, data_dir).fixtures)


# ------------------------------------------------------------------ tables


def player_gameweek_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed statistics of every player in every released gameweek."""
    return _written(spark, data_dir, "player_gameweek")


def manager_gameweek_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pick of every released gameweek with statistics and weighted points."""
    return _written(spark, data_dir, "manager_gameweek")


def manager_gameweek_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manager and released gameweek: score, chip, totals and costs."""
    return _written(spark, data_dir, "manager_gameweek_performance")


def player_gameweek_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's score with the name, club and position of its time."""
    season = _season(spark, data_dir)
    return tables.player_gameweek_as_of(season.landed.live, season.landed.bootstrap, season.released)


def captain_picks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captain pick (multiplier above 1) of the released gameweeks."""
    mg = _season(spark, data_dir).manager_gameweek
    return mg.where("multiplier > 1").select(
        "manager_id", "period", "id", "full_name", "multiplier", "total_points", "actual_points"
    )


# ----------------------------------------------------------------- reports


def manager_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League tables at the last released gameweek."""
    return _published(spark, data_dir, "manager_rank")


def manager_rank_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League tables at every released gameweek."""
    return standings.manager_rank_season(_season(spark, data_dir))


def approx_rank_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate season-total percentiles of every league and gameweek."""
    return standings.approx_rank_percentiles(_season(spark, data_dir))


def chip_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chips played at the last released gameweek and their shares per league."""
    return _published(spark, data_dir, "chip_usage")


def chip_usage_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chip report at every released gameweek."""
    return chips.chip_usage_season(_season(spark, data_dir))


def chip_player_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and chip players of every league and gameweek."""
    return chips.chip_player_count(_season(spark, data_dir))


def chip_share_by_chip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chip's share of the chips played, per league and gameweek."""
    return chips.chip_share_by_chip(_season(spark, data_dir))


def transfers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineup changes at the last released gameweek, per league member."""
    return _published(spark, data_dir, "transfers")


def transfers_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineup changes at every released gameweek."""
    return lineup.transfers_season(_season(spark, data_dir))


def lineup_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players entering or leaving each scoring lineup, per gameweek."""
    return lineup.lineup_diff(_season(spark, data_dir))


def players_in_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals into each scoring lineup: names and points."""
    return lineup.players_in(_season(spark, data_dir))


def players_out_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures from each scoring lineup: names and what they went on to score."""
    return lineup.players_out(_season(spark, data_dir))


def points_on_bench_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best eleven and captain in hindsight against the actual score, at the last released gameweek."""
    return _published(spark, data_dir, "points_on_bench")


def points_on_bench_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-in-hindsight report at every released gameweek."""
    return best_lineup.points_on_bench_season(_season(spark, data_dir))


def best_eleven_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hindsight-best legal eleven of every squad."""
    return best_lineup.best_eleven(_season(spark, data_dir))


def best_team_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best eleven's score with the original and with the best captain."""
    return best_lineup.best_team_totals(_season(spark, data_dir))


def summary_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten season-to-date league records at the last released gameweek."""
    return _published(spark, data_dir, "summary_stats")


def summary_stats_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League records as they stood at every released gameweek."""
    return records.summary_stats_season(_season(spark, data_dir))


def fewest_gameweek_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League record: lowest single-gameweek score, skipping the excluded gameweek."""
    return records.record(_season(spark, data_dir), records.FEWEST_GAMEWEEK_POINTS.name)


def most_gameweek_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League record: highest single-gameweek score."""
    return records.record(_season(spark, data_dir), records.MOST_GAMEWEEK_POINTS.name)


def fewest_captain_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League record: lowest season total of weighted captain points."""
    return records.record(_season(spark, data_dir), records.FEWEST_CAPTAIN_POINTS.name)


def most_captain_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League record: highest season total of weighted captain points."""
    return records.record(_season(spark, data_dir), records.MOST_CAPTAIN_POINTS.name)


def most_dreamteam_picks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League record: most picks of team-of-the-week players."""
    return records.record(_season(spark, data_dir), records.MOST_DREAMTEAM_PICKS.name)


def bonus_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League record labelled greatest bonus total (the highest manager id's total)."""
    return records.record(_season(spark, data_dir), records.BONUS_POINTS.name)


def most_yellow_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League record: most yellow cards collected by one squad's picks."""
    return records.record(_season(spark, data_dir), records.MOST_YELLOW_CARDS.name)


def most_bench_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League record: most points left on the bench over the season."""
    return records.record(_season(spark, data_dir), records.MOST_BENCH_POINTS.name)


def highest_transfer_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League record: most points paid for transfers."""
    return records.record(_season(spark, data_dir), records.HIGHEST_TRANSFER_COST.name)


def most_captaincies_of_player_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League record: most captaincies of the named player."""
    return records.record(_season(spark, data_dir), records.MOST_CAPTAINCIES_OF_PLAYER.name)


def player_ownership_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many league members own, start and captain each player."""
    return ownership.player_ownership(_season(spark, data_dir))


def captain_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's captain against the best choice of their own squad and
    the league's favourite."""
    return captaincy.captain_outcomes(_season(spark, data_dir))


def value_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squad value and bank through the season, ranked within each league."""
    return standings.value_history(_season(spark, data_dir))


def player_spells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long every manager kept each player, and what that brought."""
    return decisions.player_spells(_season(spark, data_dir))


def chip_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every chip of the season earned."""
    return decisions.chip_returns(_season(spark, data_dir))


def best_transfer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The affordable swap that would have gained every manager most."""
    return decisions.best_transfer(_season(spark, data_dir))


def points_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast points of every player, beside what followed."""
    return forecast.points_forecast(_season(spark, data_dir))


def lineup_advice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven and captain that every manager should field next."""
    return forecast.lineup_advice(_season(spark, data_dir))


def declared_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A report declared as SQL, published at the last released gameweek."""
    season, root, report = _season(spark, data_dir), fresh_dir(spark, "declared"), reports.DREAMTEAM_PICKS
    reports.run_reports(season, root, names=[], declared=[report])
    return storage.read_partition(spark, reports.reports_root(root), report.name, season.last_released, report.schema)


# ---------------------------------------------------------------- coverage


def request_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squad requests to fetch: each member once per released gameweek."""
    return coverage.request_paths(_season(spark, data_dir))


def missing_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League members with no valid squad for a released gameweek."""
    return coverage.missing_payloads(_season(spark, data_dir))


def stale_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squads to fetch again, as their score disagrees with the statistics."""
    return coverage.stale_scores(_season(spark, data_dir))


# The fetching jobs take answers from the recording ``service_responses`` in
# the same folder, so they need no network.


def _recorded(spark: SparkSession, data_dir: str) -> Service:
    schema = "response_id bigint, path string, http_status int, body string"
    return recorded_service(spark.read.schema(schema).parquet(f"{data_dir}/service_responses.parquet"))


def fetch_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squads of all members in the first gameweek that is not released yet."""
    landed = Landed.read(spark, data_dir)
    gameweek = Season(landed, released=[len(release.released_periods(landed.fixtures)) + 1])
    return land_payloads(_recorded(spark, data_dir)(coverage.request_paths(gameweek)), fresh_dir(spark, "fetched"))


def collect_gameweek_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request of one weekly run, with its answer as landed."""
    work = fresh_dir(spark, "collect")
    return collect.collect_gameweek(Landed.read(spark, data_dir), _recorded(spark, data_dir), work, f"{work}/landed")


def weekly_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect and publish the first gameweek that is not released."""
    work = fresh_dir(spark, "weekly")
    declared = [reports.DREAMTEAM_PICKS]
    return weekly.weekly_run(spark, [data_dir], _recorded(spark, data_dir), work, f"{work}/season", declared)


# ------------------------------------------------- storage, runs, streams
# These jobs write under a fresh folder below the session's checkpoint
# root and return what they stored.


def run_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five reports at the last released gameweek."""
    root = fresh_dir(spark, "reports")
    season = Season.read(spark, data_dir, persist=True)
    try:
        return reports.run_reports(season, root)
    finally:
        season.unpersist()


def backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every released gameweek of every table and report."""
    root = fresh_dir(spark, "backfill")
    return backfill.backfill(Season.read(spark, data_dir, persist=True), root)


def incremental_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drive table and report builds from the release stream."""
    root = fresh_dir(spark, "refresh")
    refresh.run_incremental_refresh(spark, data_dir, root, fresh_dir(spark, "refresh-checkpoint"))
    return refresh.refresh_log(spark, root)


def release_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "releases")
    release_streams.run_release_stream(spark, data_dir, out, fresh_dir(spark, "releases-checkpoint"))
    return release_streams.read_releases(spark, out)


def squad_upsert_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "squad-upserts")
    upserts.run_squad_upsert_stream(spark, data_dir, root, fresh_dir(spark, "squad-upserts-checkpoint"))
    return upserts.read_squads(spark, root)


def live_stats_upsert_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "live-upserts")
    upserts.run_live_stats_upsert_stream(spark, data_dir, root, fresh_dir(spark, "live-upserts-checkpoint"))
    return upserts.read_live_stats(spark, root)


def live_standings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League tables kept live by every landed statistics response."""
    root = fresh_dir(spark, "live-standings")
    live_standings.run_live_standings(spark, data_dir, root, fresh_dir(spark, "live-standings-checkpoint"))
    return live_standings.read_live_standings(spark, root)


def league_members_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "member-upserts")
    upserts.run_league_members_stream(spark, data_dir, root, fresh_dir(spark, "member-upserts-checkpoint"))
    return upserts.read_members(spark, root)


# A custom report in SQL: each manager's gameweek score next to the
# previous gameweek's, over the performance table.
GAMEWEEK_MOVERS_SQL = """
SELECT cur.manager_id,
       cur.event AS gameweek,
       cur.points,
       prev.points AS previous_points,
       cur.points - prev.points AS change
FROM {first} AS cur
LEFT JOIN {first} AS prev
  ON prev.manager_id = cur.manager_id AND prev.event = :prev_gameweek
WHERE cur.event = :gameweek
"""


def parameterized_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gameweek-movers custom report at the last released gameweek."""
    season = _season(spark, data_dir)
    g = season.default_gameweek(None)
    return reports.parameterized_sql(spark, GAMEWEEK_MOVERS_SQL, g, season.performance)


def rank_movers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's move in the league table since the previous gameweek,
    by SQL that calls the rank report at both gameweeks."""
    season = _season(spark, data_dir)
    reports.register_report_functions(season)
    g = season.default_gameweek(None)
    return spark.sql(reports.RANK_MOVERS_SQL, args={"gameweek": g, "prev_gameweek": g - 1})
