"""Jobs see what has landed by the time they run."""

import json
import os

from pyspark.sql import functions as F

from builders import at, finished_polls, fixtures_body, frame, season_of, squad_body
from league_analytics.functions import payload as P
from league_analytics.plans import backfill as B
from league_analytics.plans import reports
from league_analytics.plans.season import Season
from league_analytics.streaming.release import read_releases, run_release_stream


def test_stream_reads_a_table_that_is_a_folder(spark, tmp_path):
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    table = os.path.join(folder, "fixture_payloads.parquet")
    first = frame(spark, "fixture_payloads", [(1, 1, at(1), fixtures_body([True]))])
    first.write.parquet(table)
    run_release_stream(spark, folder, out, ck)
    assert [r.period for r in read_releases(spark, out).collect()] == [1]
    frame(spark, "fixture_payloads", [(2, 1, at(2), fixtures_body([True]))]).write.mode("append").parquet(table)
    run_release_stream(spark, folder, out, ck)
    assert sorted(r.period for r in read_releases(spark, out).collect()) == [1, 2]


def test_correction_shows_in_the_same_session(spark, small_dir, tmp_path):
    folder = str(tmp_path / "landed")
    for name in ("squad_payloads", "league_pages", "live_payloads", "bootstrap_payloads", "fixture_payloads"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    total = lambda: Season.read(spark, folder).manager_gameweek.where("period = 3").agg(F.sum("total_points")).head()[0]
    before = total()
    live = spark.read.parquet(f"{folder}/live_payloads.parquet").where("period = 3").orderBy(F.desc("snapshot_seq"))
    latest = next(row for row in live.collect() if row.body.startswith("{") and row.body.endswith("}"))
    body = json.loads(latest.body)
    for element in body["elements"]:
        element["stats"]["total_points"] = 1000
    corrected = [(3, 1000, latest.fetched_at, json.dumps(body))]
    frame(spark, "live_payloads", corrected).write.parquet(f"{folder}/live_payloads-2.parquet")
    assert total() > 100 * before


def test_backfill_of_one_gameweek_equals_a_full_one(spark, small_dir, tmp_path):
    season, whole, part = Season.read(spark, small_dir), str(tmp_path / "whole"), str(tmp_path / "part")
    B.backfill(season, whole)
    B.backfill(season, part, gameweeks=[10])
    for name in reports.DEFAULT_REPORTS:
        one, other = (sorted(map(str, reports.read_report(spark, root, name).where("period = 10").collect())) for root in (whole, part))
        assert one == other, name


def test_text_after_or_between_json_values_is_rejected(spark):
    # Bodies made up for the test.
    bodies = ['{"a":1}', '{"a":1} x', '{"a":1}{"a":2}', "{'a':1}", '{"a":1}]', '{"a":1},{"a":2}', '{"a"']
    rows = spark.createDataFrame([(at, body) for at, body in enumerate(bodies)], "at int, body string")
    read = P.with_object(rows, "a:int").select("at", F.col("doc.a").isNotNull().alias("valid"), P.reject_reason("body").alias("reason"))
    found = {row.at: row for row in read.collect()}
    assert [bool(found[at].valid) for at in range(len(bodies))] == [True] + [False] * 6
    assert {found[at].reason for at in range(1, len(bodies))} == {P.NOT_JSON}


def test_squads_come_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr("league_analytics.sources.squads.LANDINGS", 10)
    body = squad_body(history={"event": 1, "points": 40}, picks=[(1, 1)])
    for managers in (50, 200):
        season = season_of(spark, squads=[(m, 1, m, 1, 1, at(1), 200, body) for m in range(managers)], fixtures=finished_polls([1]))
        assert season.current_squads.rdd.getNumPartitions() == managers // 10
        assert season.current_squads.count() == managers
