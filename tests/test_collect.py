"""Collecting a gameweek and finding squads to fetch again.  All answers are
made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from builders import at, bootstrap_body, finished_polls, fixtures_body, landed, live_body, page_body, season_of, squad_body, stats
from league_analytics.operators import coverage
from league_analytics.plans.collect import collect_gameweek
from league_analytics.sources import dimensions as D
from league_analytics.sources import squads as S
from league_analytics.sources.fetch import live_service, recorded_service
from league_analytics.sources.landed import Landed

BUSY = '"The game is being updated."'


def _page(members, has_next):
    body = json.loads(page_body(7, [(m, f"Team {m}", "Ann") for m in members]))
    body["standings"]["has_next"] = has_next
    return json.dumps(body)


ANSWERS = {
    "fixtures/?event=2": (200, fixtures_body([True])),
    "bootstrap-static/": (200, bootstrap_body([(5, "A", "B", 1, 4)], [(1, "Club")])),
    "event/2/live/": (200, live_body({5: stats(6)})),
    "leagues-classic/7/standings/": (200, _page([1], True)),
    "leagues-classic/7/standings/?page_standings=2": (200, _page([2], True)),
    "leagues-classic/7/standings/?page_standings=3": (200, _page([3], True)),
    "leagues-classic/7/standings/?page_standings=4": (503, BUSY),
    "entry/1/event/2/picks/": (200, squad_body(None, {"event": 2, "points": 6}, [(5, 1)])),
    "entry/3/event/2/picks/": (200, squad_body(None, {"event": 2, "points": 12}, [(5, 2)])),
}


class Answers:
    def __call__(self, path):
        return ANSWERS.get(path, (404, '{"detail":"Not found."}'))


def _start(spark):
    return landed(
        spark,
        squads=[(9, 7, 1, 2, 4, at(30), 503, BUSY)],
        pages=[(7, 1, 1, at(0), _page([1], False)), (7, 1, 1, at(0), _page([1], False))],
        fixtures=finished_polls([1]),
    )


def test_collect_follows_pages_and_lands_every_answer(spark, tmp_path):
    before = dt.datetime.now(dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = collect_gameweek(_start(spark), live_service(Answers(), 2), str(tmp_path / "w"), str(tmp_path / "in"))
        rows = {r.path: r for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(rows) == out.count()
    assert set(rows) == set(ANSWERS) | {"entry/2/event/2/picks/"}
    assert rows["entry/2/event/2/picks/"].http_status == 404
    assert rows["entry/1/event/2/picks/"].snapshot_seq == 5
    assert rows["leagues-classic/7/standings/?page_standings=3"].snapshot_seq == 2
    assert rows["leagues-classic/7/standings/?page_standings=4"].body == BUSY

    stored = Landed.read(spark, str(tmp_path / "in"))
    assert {(r.manager_id, r.points) for r in S.manager_history(stored.squads).collect()} == {(1, 6), (3, 12)}
    assert {r.manager_id for r in D.league_members(stored.pages).collect()} == {1, 2, 3}
    assert D.player_stats(stored.live).count() == D.players(stored.bootstrap).count() == D.fixtures(stored.fixtures).count() == 1
    ids = [r.request_id for r in stored.squads.collect()]
    assert len(ids) == len(set(ids)) == 3 and min(ids) > 9
    first = stored.squads.agg(F.min(F.unix_seconds("fetched_at"))).first()[0]
    assert 0 <= first - int(before.timestamp()) < 600


def test_recorded_service_counts_copies_once(spark):
    recording = spark.createDataFrame([("a", 200, "{}"), ("a", 200, "{}")], "path string, http_status int, body string")
    asked = spark.createDataFrame([(1, "a"), (2, "b")], "manager_id bigint, path string")
    got = sorted((r.manager_id, r.http_status, r.body) for r in recorded_service(recording)(asked).collect())
    assert got == [(1, 200, "{}"), (2, 404, '{"detail":"Not found."}')]


def test_stale_scores(spark):
    def squad(request, manager, points, picks):
        return (request, 7, manager, 1, 1, at(1), 200, squad_body(None, {"event": 1, "points": points}, picks))

    season = season_of(
        spark,
        squads=[
            squad(1, 1, 18, [(5, 2), (6, 1), (6, 1)]),  # right, a player picked twice counts twice
            squad(2, 2, 5, [(5, 1)]),
            squad(3, 3, None, [(5, 1)]),
            squad(4, 4, 0, []),
            squad(5, 5, 3, []),
            squad(6, 6, 6, [(5, 1), (99, 1)]),  # a player without statistics adds nothing
        ],
        live=[(1, 1, at(1), live_body({5: stats(6), 6: stats(3)}))],
        bootstrap=[(1, at(0), bootstrap_body([(5, "A", "B", 1, 4), (6, "C", "D", 1, 4)], [(1, "Club")]))],
        fixtures=finished_polls([1]),
    )
    got = sorted(tuple(r) for r in coverage.stale_scores(season).collect())
    assert got == [
        (2, 1, 5, 6, "entry/2/event/1/picks/"),
        (3, 1, None, 6, "entry/3/event/1/picks/"),
        (5, 1, 3, 0, "entry/5/event/1/picks/"),
    ]
