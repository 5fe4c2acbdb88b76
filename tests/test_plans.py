import datetime as dt
import random
import re

from pyspark.sql import functions as F

from builders import at, bootstrap_body, fixtures_body, landed, live_body, page_body, squad_body, stats
from league_analytics import jobs
from league_analytics.operators import best_lineup, chips, coverage, records, standings, tables
from league_analytics.plans import backfill, reports, storage
from league_analytics.plans.season import Season
from league_analytics.sources.fetch import fetch_payloads
from league_analytics.sources.validate import validate_payloads

HISTORY = {"event": 1, "points": 40, "total_points": 40, "points_on_bench": 3, "event_transfers_cost": 0}
BIG = 7_000_000_000_123  # manager ids exceed 32 bits


class FakeService:
    """Answers from a dict of made-up responses; one path raises."""

    def __init__(self, answers):
        self.answers = answers

    def __call__(self, path):
        if path == "boom":
            raise RuntimeError("connection reset")
        return self.answers.get(path, (404, '{"detail":"Not found."}'))


def test_fetch_keeps_every_request(spark):
    requests = spark.createDataFrame(
        [(1, "entry/1/event/1/picks/"), (2, "entry/2/event/1/picks/"), (3, "boom")], "manager_id bigint, path string"
    )
    out = fetch_payloads(requests, FakeService({"entry/1/event/1/picks/": (200, "{}")}), partitions=2)
    got = {r.manager_id: (r.http_status, r.body, r.error is None) for r in out.collect()}
    assert got == {1: (200, "{}", True), 2: (404, '{"detail":"Not found."}', True), 3: (None, None, False)}
    assert out.where(F.col("fetched_at").isNull()).count() == 0


def _season(spark):
    squads = [
        (1, 10, BIG, 1, 1, at(1), 200, squad_body(None, HISTORY, [(5, 1)])),
        (2, 10, BIG, 2, 1, at(30), 200, squad_body(None, dict(HISTORY, event=2, points=7), [(5, 2)])),
        (3, 10, 55, 1, 1, at(2), 200, "{not json"),
    ]
    pages = [(10, 1, 1, at(0), page_body(10, [(BIG, "Team", "Person"), (55, "Other", "Else")]))]
    return Season(
        landed(
            spark,
            squads=squads,
            pages=pages,
            live=[(1, 1, at(5), live_body({5: stats(3)})), (2, 1, at(31), live_body({5: stats(4)}))],
            bootstrap=[(1, at(0), bootstrap_body([(5, "A", "B", 1, 3)], [(1, "Club")]))],
            fixtures=[(1, 1, at(4), fixtures_body([True])), (2, 1, at(29), fixtures_body([True]))],
        )
    )


def test_request_paths_and_gaps(spark):
    season = _season(spark)
    paths = {r.path for r in coverage.request_paths(season).collect()}
    assert f"entry/{BIG}/event/2/picks/" in paths and "entry/55/event/1/picks/" in paths
    gaps = {(r.manager_id, r.period): r.landed_invalid for r in coverage.missing_payloads(season).collect()}
    assert gaps == {(55, 1): 1, (55, 2): 0}


def test_late_corrections(spark):
    season = _season(spark)
    got = {r.period: (r.live_changed, r.squads_changed) for r in coverage.late_corrections(season, dt.datetime(2026, 8, 1, 12)).collect()}
    assert got == {2: (True, 1)}


def test_parameterized_sql_binds_tables_and_gameweeks(spark):
    season = _season(spark)
    sql = "SELECT c.manager_id, c.points - p.points AS change FROM {first} c JOIN {second} p ON p.manager_id = c.manager_id AND p.event = :prev_gameweek WHERE c.event = :gameweek"
    got = reports.parameterized_sql(spark, sql, 2, season.performance, season.performance).collect()
    assert [(r.manager_id, r.change) for r in got] == [(BIG, -33)]


def test_published_tables(spark, tmp_path):
    season = _season(spark)
    root = str(tmp_path / "stored")
    storage.write_periods(season.performance, root, "manager_gameweek_performance", [1, 2], tables.PERFORMANCE_SCHEMA)
    out = storage.publish_tables(spark, root, {"manager_gameweek_performance": tables.PERFORMANCE_SCHEMA})
    assert [tuple(r) for r in out.collect()] == [("manager_gameweek_performance", 2, 2)]
    published = spark.table("manager_gameweek_performance")
    assert sorted(published.collect()) == sorted(storage.read_season(spark, root, "manager_gameweek_performance", tables.PERFORMANCE_SCHEMA).collect())
    # A filter reads only the folders of its gameweek.
    assert len(published.where("period = 2").inputFiles()) < len(published.inputFiles())
    storage.write_periods(season.performance.limit(0), root, "manager_gameweek_performance", [2], tables.PERFORMANCE_SCHEMA)
    again = storage.publish_tables(spark, root, {"manager_gameweek_performance": tables.PERFORMANCE_SCHEMA})
    assert [tuple(r) for r in again.collect()] == [("manager_gameweek_performance", 1, 1)]


def test_picks_get_their_statistics_after_the_shuffle(spark):
    picks = backfill.season_tables(_season(spark))["manager_gameweek"]
    plan = picks._jdf.queryExecution().executedPlan().toString()
    assert plan.index("BroadcastHashJoin") < plan.index("REBALANCE")


def test_best_elevens_leave_picks_with_their_manager(spark):
    plan = best_lineup.best_team_totals(_season(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and not re.search(r"hashpartitioning\(manager_id#\d+L?, period#", plan)


def test_validation_covers_every_source(spark):
    ls = landed(
        spark,
        pages=[(1, 1, 1, at(0), '{"standings": {"results": {}}}')],
        live=[(1, 1, at(0), "[]")],
        bootstrap=[(1, at(0), '{"elements": [], "teams": null}')],
        fixtures=[(1, 1, at(0), '{"id": 1}'), (2, 1, at(0), "[{")],
    )
    got = sorted((r.source, r.period, r.reason) for r in validate_payloads(ls).collect())
    assert got == [
        ("bootstrap_payloads", None, "wrong_shape"),
        ("fixture_payloads", 1, "wrong_shape"),
        ("fixture_payloads", 2, "not_json"),
        ("league_pages", None, "wrong_shape"),
        ("live_payloads", 1, "wrong_shape"),
    ]


REPORT_JOBS = (
    "manager_rank",
    "chip_usage",
    "transfers",
    "points_on_bench",
    "summary_stats",
    "manager_rank_season",
    "summary_stats_season",
    "best_eleven",
    "player_ownership",
    "approx_rank_percentiles",
)


def test_reports_run_without_python(spark, small_dir):
    for name in REPORT_JOBS:
        plan = getattr(jobs, f"{name}_job")(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_reports_do_not_depend_on_partitioning(spark):
    rnd = random.Random(4)
    # League 1 holds most managers, as a big public league would.
    members = [(1, m) for m in range(1, 300)] + [(2 + m % 5, m) for m in range(250, 320)]
    perf = [(m, rnd.choice([None, "wildcard", "bboost"]), 3, rnd.randint(0, 90), rnd.choice([None, *range(40)]), 1, 0, 0, 0, 0, None, 3) for m in range(1, 320)]
    season = Season(landed(spark), released=[1, 2, 3])
    season.__dict__["members"] = spark.createDataFrame(members, "league_id bigint, manager_id bigint")
    season.__dict__["performance"] = season.__dict__["histories"] = spark.createDataFrame(perf, tables.PERFORMANCE_SCHEMA)
    results = []
    for partitions in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        results.append(
            (
                sorted(standings.manager_rank(season, 3).collect()),
                sorted(chips.chip_usage(season, 3).collect()),
                sorted(records.league_records(season, 3, [records.MOST_BENCH_POINTS.name]).collect()),
            )
        )
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
    ranks = [r.Rank for r in results[0][0] if r.league_id == 1]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))
