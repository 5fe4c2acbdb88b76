import math

import duckdb
import pytest

from league_analytics import jobs
from league_analytics.operators.reference_sql import REFERENCE_SQL
from league_analytics.sources.landed import SCHEMAS, table_path

QUERIES = {
    "ready_gameweeks": jobs.ready_gameweeks_job,
    "current_squads": jobs.current_squads_job,
    "manager_gameweek_performance": jobs.manager_gameweek_performance_job,
    "league_members": jobs.league_members_job,
    "player_gameweek": jobs.player_gameweek_job,
    "manager_gameweek": jobs.manager_gameweek_job,
    "manager_rank": jobs.manager_rank_job,
    "chip_usage": jobs.chip_usage_job,
    "transfers": jobs.transfers_job,
    "points_on_bench": jobs.points_on_bench_job,
    "summary_stats": jobs.summary_stats_job,
    "missing_payloads": jobs.missing_payloads_job,
    "request_paths": jobs.request_paths_job,
    "chip_player_count": jobs.chip_player_count_job,
    "captain_picks": jobs.captain_picks_job,
    "best_team_totals": jobs.best_team_totals_job,
    "lineup_diff": jobs.lineup_diff_job,
    "players": jobs.players_job,
    "teams": jobs.teams_job,
    "player_stats": jobs.player_stats_job,
    "picks": jobs.picks_job,
    "manager_history": jobs.manager_history_job,
    "fixtures": jobs.fixtures_job,
    "gameweek_completed": jobs.gameweek_completed_job,
    "players_in": jobs.players_in_job,
    "players_out": jobs.players_out_job,
    "chip_share_by_chip": jobs.chip_share_by_chip_job,
    "player_snapshots": jobs.player_snapshots_job,
    "best_eleven": jobs.best_eleven_job,
    "parse_metrics": jobs.parse_metrics_job,
    "validate_payloads": jobs.validate_payloads_job,
    "player_spells": jobs.player_spells_job,
    "chip_returns": jobs.chip_returns_job,
    "best_transfer": jobs.best_transfer_job,
    "rank_movers": jobs.rank_movers_job,
    "player_gameweek_as_of": jobs.player_gameweek_as_of_job,
    "live_standings": jobs.live_standings_job,
}


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(small_dir, name)}')")
    return con


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = None if math.isnan(v) else round(v, 9)
        elif getattr(v, "tzinfo", None) is not None:
            v = v.replace(tzinfo=None)
        out.append(v)
    return tuple(out)


def test_every_reference_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, duck, small_dir, name):
    expected = duck.execute(REFERENCE_SQL[name]).fetchall()
    columns = [d[0] for d in duck.description]
    df = QUERIES[name](spark, small_dir)
    assert df.columns == columns
    assert sorted(map(_norm, df.collect()), key=repr) == sorted(map(_norm, expected), key=repr)
