import os

from pyspark.sql import functions as F

from builders import at, fixtures_body, frame, live_body, page_body, squad_body, stats
from league_analytics.plans import backfill as B
from league_analytics.plans import reports
from league_analytics.plans.season import Season
from league_analytics.plans.storage import read_season
from league_analytics.sources import dimensions as D
from league_analytics.sources import squads as S
from league_analytics.sources.landed import Landed
from league_analytics.streaming import refresh, upserts
from league_analytics.streaming.release import read_releases, run_release_stream

HISTORY = {"event": 1, "points": 40, "total_points": 40, "points_on_bench": 3, "event_transfers_cost": 0}


def _land(spark, folder, name, part, rows):
    """Drop one more landed file into a folder, as a loader would."""
    os.makedirs(folder, exist_ok=True)
    pdf = frame(spark, name, rows).toPandas()
    pdf["fetched_at"] = pdf["fetched_at"].dt.tz_localize("UTC")
    pdf.to_parquet(os.path.join(folder, f"{name}-{part}.parquet"), coerce_timestamps="us")


def test_release_stream_survives_restart(spark, tmp_path):
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, folder, "fixture_payloads", 1, [
        (1, 1, at(1), fixtures_body([True, True])),
        (2, 1, at(2), "[]"),
        (3, 1, at(3), fixtures_body([True, None])),
        (4, 1, at(4), fixtures_body([True])),
    ])
    run_release_stream(spark, folder, out, ck)
    assert sorted(tuple(r) for r in read_releases(spark, out).collect()) == [(1, 1), (2, 2)]

    _land(spark, folder, "fixture_payloads", 2, [
        (1, 1, at(1), fixtures_body([True, True])),
        (3, 2, at(5), fixtures_body([True, True])),
    ])
    run_release_stream(spark, folder, out, ck)
    assert sorted(tuple(r) for r in read_releases(spark, out).collect()) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_release_is_never_withdrawn(spark, tmp_path):
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, folder, "fixture_payloads", 1, [
        (1, 1, at(1), fixtures_body([True])),
        (1, 2, at(9), fixtures_body([None])),
        (2, 1, at(10), "{truncated"),
    ])
    run_release_stream(spark, folder, out, ck)
    assert [tuple(r) for r in read_releases(spark, out).collect()] == [(1, 1)]


def test_squad_upserts_equal_batch_history(spark, tmp_path):
    folder, root, ck = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ck")
    first = [
        (1, 10, 100, 1, 1, at(1), 200, squad_body(None, dict(HISTORY, points=1), [(5, 1)])),
        (2, 11, 100, 1, 2, at(2), 200, squad_body("3xc", dict(HISTORY, points=2), [(5, 3)])),
        (3, 10, 101, 1, 1, at(2), 503, '"The game is being updated."'),
    ]
    second = [
        first[1],
        (4, 10, 100, 1, 1, at(9), 200, squad_body(None, dict(HISTORY, points=9), [(5, 1)])),
        (5, 10, 101, 2, 1, at(9), 200, squad_body(None, dict(HISTORY, event=2), [(6, 1)])),
    ]
    _land(spark, folder, "squad_payloads", 1, first)
    upserts.run_squad_upsert_stream(spark, folder, root, ck)
    _land(spark, folder, "squad_payloads", 2, second)
    upserts.run_squad_upsert_stream(spark, folder, root, ck)
    got = upserts.read_squads(spark, root)
    want = S.manager_history(frame(spark, "squad_payloads", first + second))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    assert [r.points for r in got.where("manager_id = 100").collect()] == [2]


def test_interrupted_batch_loses_no_stored_squad(spark, tmp_path):
    root = str(tmp_path / "t")
    first = [(1, 10, 100, 1, 1, at(1), 200, squad_body(None, dict(HISTORY, points=1), [(5, 1)]))]
    second = [(2, 10, 101, 1, 1, at(2), 200, squad_body(None, dict(HISTORY, points=2), [(5, 1)]))]
    upserts.merge_squads(frame(spark, "squad_payloads", first), root, "a-0")
    # The second batch stops before it has stored anything, then runs twice.
    os.makedirs(os.path.join(root, "squads", "batch=a-1", "_temporary"))
    assert [r.points for r in upserts.read_squads(spark, root).collect()] == [1]
    for _ in range(2):
        upserts.merge_squads(frame(spark, "squad_payloads", second), root, "a-1")
    assert sorted(r.points for r in upserts.read_squads(spark, root).collect()) == [1, 2]


def test_live_upserts_keep_the_highest_snapshot(spark, tmp_path):
    folder, root, ck = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ck")
    _land(spark, folder, "live_payloads", 1, [(1, 2, at(1), live_body({1: stats(5), 2: stats(3)}))])
    upserts.run_live_stats_upsert_stream(spark, folder, root, ck)
    _land(spark, folder, "live_payloads", 2, [
        (1, 1, at(2), live_body({1: stats(0)})),
        (1, 3, at(9), live_body({1: stats(6)})),
        (2, 1, at(9), '"The game is being updated."'),
    ])
    upserts.run_live_stats_upsert_stream(spark, folder, root, ck)
    got = upserts.read_live_stats(spark, root)
    assert [(r.id, r.total_points, r.snapshot_seq) for r in got.collect()] == [(1, 6, 3)]
    landed = frame(spark, "live_payloads", [])
    assert got.columns == D.player_stats(landed).columns


def test_member_stream_keeps_names_until_a_later_crawl(spark, tmp_path):
    folder, root, ck = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ck")
    # Made-up league members.
    _land(spark, folder, "league_pages", 1, [(7, 1, 1, at(1), page_body(7, [(1, "First", "Ann")]))])
    upserts.run_league_members_stream(spark, folder, root, ck)
    _land(spark, folder, "league_pages", 2, [
        (7, 2, 1, at(2), page_body(7, [(1, "Same crawl", "Ann"), (2, "B", "Bo")])),
        (7, 1, 2, at(9), page_body(7, [(2, "B later", "Bo")])),
    ])
    upserts.run_league_members_stream(spark, folder, root, ck)
    got = {r.manager_id: r.entry_name for r in upserts.read_members(spark, root).collect()}
    assert got == {1: "First", 2: "B later"}


def test_incremental_refresh_equals_backfill(spark, small_dir, tmp_path):
    inc, bf = str(tmp_path / "inc"), str(tmp_path / "bf")
    refresh.run_incremental_refresh(spark, small_dir, inc, str(tmp_path / "ck"))
    refresh.run_incremental_refresh(spark, small_dir, inc, str(tmp_path / "ck"))
    B.backfill(Season(Landed.read(spark, small_dir), persist=True), bf)
    for name, schema in B.TABLES.items():
        a = read_season(spark, B.tables_root(inc), name, schema)
        b = read_season(spark, B.tables_root(bf), name, schema)
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0
    for name in reports.DEFAULT_REPORTS:
        a = reports.read_report(spark, inc, name)
        b = reports.read_report(spark, bf, name)
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0
    log = refresh.refresh_log(spark, inc)
    assert log.groupBy("dataset", "period").count().where(F.col("count") > 1).count() == 0


def test_backfill_reports_equal_direct_reports(spark, small_dir, tmp_path):
    root = str(tmp_path / "bf")
    season = Season(Landed.read(spark, small_dir), persist=True)
    B.backfill(season, root)
    for name in reports.DEFAULT_REPORTS:
        stored = reports.read_report(spark, root, name)
        for g in (2, season.last_released):
            want = reports.REPORTS[name].at(season, g).collect()
            got = stored.where(F.col("period") == g).drop("period").collect()
            assert sorted(got, key=repr) == sorted(want, key=repr), (name, g)


def test_squad_stream_holds_no_picks_of_valid_squads(spark, tmp_path, monkeypatch):
    held = []
    monkeypatch.setattr(upserts, "rejects_of", lambda parsed, source: held.append(parsed.where("valid").select("doc", "body").collect()) or parsed.limit(0).select("valid"))
    rows = [(1, 1, 10, 1, 1, at(1), 200, squad_body(history=HISTORY, picks=[(5, 1)]))]
    upserts.merge_squads(frame(spark, "squad_payloads", rows), str(tmp_path), "1")
    assert held == [[(None, None)]]
    assert [row.points for row in upserts.read_squads(spark, str(tmp_path)).collect()] == [40]
