"""Builders for small landed tables.

All managers, leagues, players and bodies built here are made up for the
tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from league_analytics.plans.season import Season
from league_analytics.sources.landed import SCHEMAS, Landed

T0 = dt.datetime(2026, 8, 1)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def squad_body(chip=None, history=None, picks=(), drop=()) -> str:
    body = {
        "active_chip": chip,
        "automatic_subs": [],
        "entry_history": history if history is not None else {},
        "picks": [
            {
                "element": e,
                "position": i + 1,
                "multiplier": m,
                "is_captain": m > 1,
                "is_vice_captain": False,
            }
            for i, (e, m) in enumerate(picks)
        ],
    }
    for key in drop:
        body.pop(key)
    return json.dumps(body)


def page_body(league_id, members, page=1) -> str:
    return json.dumps(
        {
            "league": {"id": league_id, "name": f"League {league_id}"},
            "standings": {
                "has_next": False,
                "page": page,
                "results": [{"entry": m, "entry_name": n, "player_name": p} for m, n, p in members],
            },
        }
    )


def live_body(stats: dict[int, dict]) -> str:
    return json.dumps({"elements": [{"id": i, "stats": s} for i, s in stats.items()]})


def bootstrap_body(players, teams) -> str:
    return json.dumps(
        {
            "elements": [
                {"id": i, "first_name": f, "second_name": s, "web_name": s, "team": t, "element_type": p}
                for i, f, s, t, p in players
            ],
            "teams": [{"id": i, "name": n, "short_name": n[:3]} for i, n in teams],
            "element_types": [],
        }
    )


def fixtures_body(finished) -> str:
    return json.dumps([{"id": i + 1, "event": 1, "team_h": 1, "team_a": 2, "finished": f} for i, f in enumerate(finished)])


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def landed(spark: SparkSession, squads=(), pages=(), live=(), bootstrap=(), fixtures=()) -> Landed:
    return Landed(
        squads=frame(spark, "squad_payloads", list(squads)),
        pages=frame(spark, "league_pages", list(pages)),
        live=frame(spark, "live_payloads", list(live)),
        bootstrap=frame(spark, "bootstrap_payloads", list(bootstrap)),
        fixtures=frame(spark, "fixture_payloads", list(fixtures)),
    )


def finished_polls(periods) -> list[tuple]:
    return [(p, 1, at(p * 24), fixtures_body([True])) for p in periods]


def season_of(spark: SparkSession, **tables) -> Season:
    """A season whose released gameweeks follow from its match polls."""
    return Season(landed(spark, **tables))


def stats(points, bonus=0, yellow=0, dream=False, metric="1.0") -> dict:
    s = {"total_points": points, "bonus": bonus, "yellow_cards": yellow, "in_dreamteam": dream}
    for m in (
        "influence",
        "creativity",
        "threat",
        "ict_index",
        "expected_goals",
        "expected_assists",
        "expected_goal_involvements",
        "expected_goals_conceded",
    ):
        s[m] = metric
    return s
