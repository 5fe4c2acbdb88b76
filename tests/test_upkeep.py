"""Stored seasons that follow their landed data."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import at, bootstrap_body, finished_polls, fixtures_body, landed, live_body, page_body, squad_body, stats
from league_analytics import jobs
from league_analytics.operators import tables
from league_analytics.operators.joins import as_of_join
from league_analytics.plans import backfill, reports, storage, upkeep, weekly
from league_analytics.plans.season import Season
from league_analytics.sources.fetch import recorded_service
from league_analytics.sources.landed import SCHEMAS

PLAYERS = range(1, 9)


def made_up_season(weeks: int) -> dict:
    """Landed rows of a small invented league."""
    rnd = random.Random(weeks)
    squads, totals = [], {}
    for g in range(1, weeks + 1):
        for m in (1, 2, 3, 4):
            points = rnd.randint(10, 90)
            totals[m] = totals.get(m, 0) + points
            history = {"event": g, "points": points, "total_points": totals[m], "points_on_bench": m, "event_transfers_cost": 0}
            picks = [(e, 2 if e == m else 1) for e in rnd.sample(PLAYERS, 5)]
            squads.append((len(squads), 9, m, g, 1, at(24 * g), 200, squad_body("wildcard" if m == g else None, history, picks)))
    return {
        "squads": squads,
        "pages": [(9, 1, 1, at(0), page_body(9, [(m, f"Team {m}", "Ann") for m in (1, 2, 3, 4)]))],
        "live": [(g, 1, at(24 * g), live_body({e: stats(rnd.randint(0, 12), yellow=e % 2) for e in PLAYERS})) for g in range(1, weeks + 1)],
        "bootstrap": [(1, at(0), bootstrap_body([(e, "P", str(e), 1, 1 + e % 4) for e in PLAYERS], [(1, "Club")]))],
        "fixtures": finished_polls(range(1, weeks + 1)),
    }


def stored(spark, root, declared=()):
    """Everything that is stored below ``root``, as sorted rows."""
    found = {name: storage.read_season(spark, backfill.tables_root(root), name, schema) for name, schema in backfill.TABLES.items()}
    found |= {name: reports.read_report(spark, root, name) for name in reports.DEFAULT_REPORTS}
    found |= {one.name: storage.read_season(spark, reports.reports_root(root), one.name, one.schema) for one in declared}
    return {name: sorted(df.collect(), key=repr) for name, df in found.items()}


def test_refreshed_picks_get_their_statistics_after_the_shuffle(spark, tmp_path, monkeypatch):
    plans, stage = {}, storage.stage

    def noted(df, root, name, *rest):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stage(df, root, name, *rest)

    monkeypatch.setattr(storage, "stage", noted)
    upkeep.update_season(landed(spark, **made_up_season(2)), str(tmp_path), [1, 2])
    plan = plans["manager_gameweek"]
    assert plan.index("BroadcastHashJoin") < plan.index("REBALANCE")


def test_only_new_and_corrected_gameweeks_are_decoded(spark, tmp_path, monkeypatch):
    decoded, declared = [], [reports.DREAMTEAM_PICKS]

    def watched(*args, **settings):
        decoded.append(settings["released"])
        return Season(*args, **settings)

    monkeypatch.setattr(upkeep, "Season", watched)
    rows, root = made_up_season(4), str(tmp_path / "kept")
    upkeep.update_season(landed(spark, **rows), root, [1, 2, 3], declared)
    # Gameweek 4 is released, and a squad of gameweek 2 was fetched again.
    seven = {"event": 2, "points": 7, "total_points": 7, "points_on_bench": 0, "event_transfers_cost": 4}
    rows["squads"].append((99, 9, 1, 2, 2, at(500), 200, squad_body(None, seven, [(1, 2), (2, 1)])))
    now = landed(spark, **rows)
    changes = upkeep.update_season(now, root, [1, 2, 3, 4], declared)
    assert decoded == [[1, 2, 3], [2, 4]]
    assert {c.period for c in changes if c.dataset == "manager_rank"} <= {2, 4}
    assert {c.period for c in changes if c.dataset == "transfers"} <= {2, 3, 4}

    upkeep.update_season(now, str(tmp_path / "fresh"), [1, 2, 3, 4], declared)
    backfill.backfill(Season(now), str(tmp_path / "whole"))
    kept = stored(spark, root, declared)
    assert kept == stored(spark, str(tmp_path / "fresh"), declared)
    assert {name: kept[name] for name in kept if name != "dreamteam_picks"} == stored(spark, str(tmp_path / "whole"))
    versions = storage.current(spark, backfill.tables_root(root), "manager_gameweek")
    assert upkeep.repair_season(now, root, [1, 2, 3, 4], declared).count() == 0
    assert versions == storage.current(spark, backfill.tables_root(root), "manager_gameweek")

    # A renamed player changes stored picks without decoding any squad.
    rows["bootstrap"].append((2, at(600), bootstrap_body([(e, "New" if e == 1 else "P", str(e), 1, 1 + e % 4) for e in PLAYERS], [(1, "Club")])))
    renamed = landed(spark, **rows)
    repaired = {(r.dataset, r.period): (r.rows_removed, r.rows_added) for r in upkeep.repair_season(renamed, root, [1, 2, 3, 4], declared).collect()}
    assert decoded[-1] == [] and repaired["player_gameweek", 1] == (1, 1)
    upkeep.update_season(renamed, str(tmp_path / "renamed"), [1, 2, 3, 4], declared)
    assert stored(spark, root, declared) == stored(spark, str(tmp_path / "renamed"), declared)


def test_as_of_join_equals_looking_at_every_earlier_row(spark):
    rnd = random.Random(3)
    left = [(n, rnd.randint(0, 3), rnd.randint(0, 30)) for n in range(60)]
    right = [(rnd.randint(0, 2), rnd.randint(5, 30), n) for n in range(40)]

    def expected(key, time):
        known = [(at_, value) for k, at_, value in right if k == key]
        before = [one for one in known if one[0] <= time]
        return (max(before) if before else min(known, default=(None, None)))[1]

    found = as_of_join(
        spark.createDataFrame(left, "n int, k int, t int"), spark.createDataFrame(right, "k int, t int, v int"), "t", "v", ["k"]
    ).collect()
    assert {r.n: r.v for r in found} == {n: expected(k, t) for n, k, t in left} and len(found) == len(left)


def test_attributes_of_their_time(spark):
    lists = [
        (2, at(30), bootstrap_body([(1, "Ann", "Later", 2, 3)], [(2, "New")])),
        (1, at(10), bootstrap_body([(1, "Ann", "First", 1, 4), (2, "Bo", "B", 7, 1)], [(1, "Old")])),
        (3, at(20), '{"detail": "made-up error"}'),
    ]
    live = [(1, 1, at(5), live_body({1: stats(3)})), (2, 1, at(29), live_body({1: stats(4), 2: stats(1)})),
            (2, 2, at(90), live_body({1: stats(9), 2: stats(1)})), (3, 1, at(30), live_body({1: stats(5), 2: stats(0)}))]
    ls = landed(spark, live=live, bootstrap=lists)
    found = sorted(tuple(r) for r in tables.player_gameweek_as_of(ls.live, ls.bootstrap, [1, 2, 3]).collect())
    assert [row[:4] + row[5:] for row in found] == [
        (1, 1, 3, "Ann First", "Old", 4, 1), (1, 2, 9, "Ann First", "Old", 4, 1), (1, 3, 5, "Ann Later", "New", 3, 2),
        (2, 2, 1, "Bo B", None, 1, 1), (2, 3, 0, None, None, None, 2),
    ]


def _service(spark, rows, finished):
    """Made-up answers about gameweek 3 for one league of four."""
    squads = {m: body for _, _, m, g, *_, body in rows["squads"] if g == 3}
    answers = [
        ("fixtures/?event=3", fixtures_body([finished])),
        ("bootstrap-static/", rows["bootstrap"][0][2]),
        ("event/3/live/", rows["live"][2][3]),
        ("leagues-classic/9/standings/", rows["pages"][0][4]),
        *((f"entry/{m}/event/3/picks/", body) for m, body in squads.items()),
    ]
    return recorded_service(spark.createDataFrame([(path, 200, body) for path, body in answers], "path string, http_status int, body string"))


@pytest.mark.parametrize("finished", [True, False])
def test_weekly_run_publishes_a_finished_gameweek_only(spark, tmp_path, finished):
    rows, folder = made_up_season(3), str(tmp_path / "in")
    for name, key in (("squad_payloads", "squads"), ("league_pages", "pages"), ("live_payloads", "live"), ("bootstrap_payloads", "bootstrap"), ("fixture_payloads", "fixtures")):
        known = [row for row in rows[key] if key in ("pages", "bootstrap") or row[3 if key == "squads" else 0] < 3]
        spark.createDataFrame(known, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    work, root = str(tmp_path / "work"), str(tmp_path / "season")
    out = weekly.weekly_run(spark, [folder], _service(spark, rows, finished), work, root, [reports.DREAMTEAM_PICKS])
    ranks = storage.current(spark, reports.reports_root(root), "manager_rank")
    if not finished:
        assert out.count() == 0 and not ranks and not (tmp_path / "work" / "landed-results").exists()
        return
    season = Season(landed(spark, **rows))
    want = {r.manager_id: r.Rank for r in reports.REPORTS["manager_rank"].at(season, 3).collect()}
    assert {r.manager_id: r.rank for r in out.collect()} == want and len(want) == 4
    lineups = {r.manager_id: r.n for r in season.manager_gameweek.where("period = 3").groupBy("manager_id").agg(F.sum("actual_points").alias("n")).collect()}
    assert {r.manager_id: r.lineup_points for r in out.collect()} == lineups
    assert list(ranks) == [3] and list(storage.current(spark, reports.reports_root(root), "dreamteam_picks")) == [3]


def test_sql_calls_reports_at_several_gameweeks(spark):
    season = Season(landed(spark, **made_up_season(3)))
    reports.register_report_functions(season)
    found = spark.sql(reports.RANK_MOVERS_SQL, args={"gameweek": 3, "prev_gameweek": 2}).collect()
    now, before = ({r.manager_id: r.Rank for r in reports.REPORTS["manager_rank"].at(season, g).collect()} for g in (3, 2))
    assert {r.manager_id: (r.rank, r.previous_rank, r.places_gained) for r in found} == {m: (now[m], before[m], before[m] - now[m]) for m in now}
    assert spark.sql("SELECT count(*) FROM points_on_bench(1)").first()[0] == 4


def test_reports_leave_no_cached_data_behind(spark, tmp_path):
    folder, rows = tmp_path / "in", made_up_season(2)
    for name, key in (("squad_payloads", "squads"), ("league_pages", "pages"), ("live_payloads", "live"), ("bootstrap_payloads", "bootstrap"), ("fixture_payloads", "fixtures")):
        spark.createDataFrame(rows[key], SCHEMAS[name]).toPandas().to_parquet(_file(folder, f"{name}.parquet"), index=False, coerce_timestamps="us")
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    jobs.run_reports_job(spark, str(folder)).collect()
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == before
    # A correction that another process lands is seen at once.
    late = spark.createDataFrame([(2, 9, dt.datetime(2026, 12, 1), live_body({e: stats(1000) for e in PLAYERS}))], SCHEMAS["live_payloads"]).toPandas()
    late.to_parquet(_file(folder, "live_payloads-late.parquet"), index=False, coerce_timestamps="us")
    found = jobs.manager_gameweek_job(spark, str(folder)).where("period = 2").select("total_points").distinct().collect()
    assert [r.total_points for r in found] == [1000]


def _file(folder, name):
    folder.mkdir(exist_ok=True)
    return str(folder / name)
