import pytest
from pyspark.sql import functions as F

from builders import at, bootstrap_body, finished_polls, landed, live_body, page_body, squad_body, stats
from league_analytics.functions.metrics import metric_status, metric_value
from league_analytics.operators.payload_fields import extra_payload_fields
from league_analytics.plans.season import Season
from league_analytics.sources import dimensions as D
from league_analytics.sources import squads as S
from league_analytics.sources.validate import rejects, validate_payloads

HISTORY = {"event": 1, "points": 40, "total_points": 40, "points_on_bench": 3, "event_transfers_cost": 0}


def test_squad_validity_reasons(spark):
    rows = [
        (1, 10, 100, 1, 1, at(1), 200, squad_body(None, HISTORY, [(5, 1)])),
        (2, 10, 101, 1, 1, at(1), 200, squad_body(None, HISTORY, [(5, 1)], drop=("active_chip",))),
        (3, 10, 102, 1, 1, at(1), 503, '"The game is being updated."'),
        (4, 10, 103, 1, 1, at(1), 200, '{"active_chip":null,"entry_history":{"event":1'),
        (5, 10, 104, 1, 1, at(1), 404, '{"detail":"Not found."}'),
        (6, 10, 105, 1, 1, at(1), None, squad_body("wildcard", [], [(5, 1)])),
    ]
    got = {r.request_id: r.reason for r in validate_payloads(landed(spark, squads=rows)).collect()}
    assert got == {2: "wrong_shape", 3: "wrong_shape", 4: "not_json", 5: "wrong_shape", 6: "wrong_shape"}


def test_rejects_decode_a_body_once(spark):
    squads = landed(spark, squads=[(1, 10, 100, 1, 1, at(1), 200, squad_body(None, HISTORY, [(5, 1)]))]).squads
    plan = rejects(squads, "squad_payloads")._jdf.queryExecution().optimizedPlan().toString()
    decoded = [line.count("entry_history,StructType") for line in plan.splitlines() if "Filter" in line]
    assert decoded == [1]


def test_current_squad_prefers_latest_snapshot_then_request(spark):
    a = squad_body(None, dict(HISTORY, points=10), [(5, 1)])
    b = squad_body("3xc", dict(HISTORY, points=20), [(6, 3)])
    c = squad_body(None, dict(HISTORY, points=30), [(7, 1)])
    rows = [
        (1, 10, 100, 1, 1, at(1), 200, a),
        (2, 11, 100, 1, 2, at(2), 200, b),
        (3, 12, 100, 1, 2, at(3), 200, c),
        (3, 12, 100, 1, 2, at(3), 200, c),  # a re-landed copy
        (4, 10, 100, 1, 3, at(4), 200, "{bad"),
    ]
    cur = S.current_squads(landed(spark, squads=rows).squads).collect()
    assert [(r.manager_id, r.period, r.request_id, r.snapshot_seq, r.landings) for r in cur] == [(100, 1, 3, 2, 5)]
    hist = S.manager_history(landed(spark, squads=rows).squads).first()
    assert (hist.points, hist.chip) == (30, None)


def test_picks_keep_repeats_and_empty_squads_give_none(spark):
    rows = [
        (1, 10, 100, 1, 1, at(1), 200, squad_body(None, HISTORY, [(5, 2), (5, 1), (9, 0)])),
        (2, 10, 101, 1, 1, at(1), 200, squad_body(None, HISTORY, [])),
    ]
    picks = S.picks(landed(spark, squads=rows).squads).orderBy("slot").collect()
    assert [(p.manager_id, p.element, p.slot, p.multiplier, p.is_captain) for p in picks] == [
        (100, 5, 1, 2, True),
        (100, 5, 2, 1, False),
        (100, 9, 3, 0, False),
    ]
    assert S.manager_history(landed(spark, squads=rows).squads).count() == 2


def test_league_members_dedupe_and_latest_names(spark):
    # Made-up team and manager names, with odd spacing kept as written.
    pages = [
        (7, 1, 1, at(1), page_body(7, [(1, "Alpha ", "Ann"), (2, "Beta", "Bo")])),
        (7, 1, 1, at(1), page_body(7, [(1, "Alpha ", "Ann"), (2, "Beta", "Bo")])),
        (7, 2, 1, at(2), page_body(7, [(2, "Beta", "Bo"), (3, "Gamma", "Cy")], page=2)),
        (7, 1, 2, at(9), page_body(7, [(1, "  Alpha FC 🦁", "Ann"), (4, "Delta", "Di")])),
        (7, 3, 2, at(9), "[]"),
    ]
    got = {(r.manager_id, r.entry_name) for r in D.league_members(landed(spark, pages=pages).pages).collect()}
    assert got == {(1, "  Alpha FC 🦁"), (2, "Beta"), (3, "Gamma"), (4, "Delta")}


def test_players_from_latest_valid_snapshot(spark):
    boot = [
        (1, at(0), bootstrap_body([(1, "Ann", "Old", 1, 2)], [(1, "Club A")])),
        (2, at(5), bootstrap_body([(1, "", "New", 3, 5), (2, "Bo", "Two", 1, 4)], [(1, "Club A")])),
        (3, at(9), '{"elements": []}'),
    ]
    ls = landed(spark, bootstrap=boot)
    people = {r.id: r for r in D.players(ls.bootstrap).collect()}
    assert people[1].full_name == " New" and people[1].position == 5 and people[1].snapshot_seq == 2
    assert {r.team_id for r in D.teams(ls.bootstrap).collect()} == {1}
    assert D.player_snapshots(ls.bootstrap).count() == 3


def test_metric_parsing(spark):
    df = spark.createDataFrame([("1.5",), ("",), ("  ",), ("abc",), (" 2 ",), (None,), ("1.5d",), ("-0.25",)], "t string")
    got = [(r.v, r.s) for r in df.select(metric_value(F.col("t")).alias("v"), metric_status(F.col("t")).alias("s")).collect()]
    assert got == [
        (1.5, "ok"),
        (None, "empty"),
        (None, "empty"),
        (None, "invalid"),
        (2.0, "ok"),
        (None, "empty"),
        (None, "invalid"),
        (-0.25, "ok"),
    ]


def test_extra_payload_fields(spark):
    squads = [
        (1, 10, 100, 1, 1, at(1), 200, squad_body(None, dict(HISTORY, bank=5, note=None), [])),
        (2, 10, 100, 12, 1, at(1), 200, squad_body(None, dict(HISTORY, bank=7, banked_transfers=1), [])),
    ]
    live = [(3, 1, at(1), live_body({1: dict(stats(2), minutes=90)}))]
    got = {(r.source, r.field, r.json_type): (r.rows, r.first_period) for r in extra_payload_fields(landed(spark, squads=squads, live=live)).collect()}
    assert got == {
        ("entry_history", "bank", "number"): (2, 1),
        ("entry_history", "note", "null"): (1, 1),
        ("entry_history", "banked_transfers", "number"): (1, 12),
        ("stats", "minutes", "number"): (1, 3),
    }


def test_strict_season_fails_on_invalid_squads(spark):
    rows = [
        (1, 10, 100, 1, 1, at(1), 200, squad_body(None, HISTORY, [(5, 1)])),
        (2, 10, 101, 1, 1, at(1), 503, '"The game is being updated."'),
    ]
    ls = landed(spark, squads=rows, fixtures=finished_polls([1]))
    assert Season(ls).performance.count() == 1
    with pytest.raises(ValueError, match="wrong_shape"):
        Season(ls, on_error="raise").performance.count()


def test_extra_fields_report_every_json_type(spark):
    history = dict(HISTORY, note="x", flag=True, extra={"a": 1}, list=[1, 2], ratio=1.5)
    squads = [(1, 10, 100, 1, 1, at(1), 200, squad_body(None, history, []))]
    got = {(r.field, r.json_type) for r in extra_payload_fields(landed(spark, squads=squads)).collect()}
    assert got == {("note", "string"), ("flag", "boolean"), ("extra", "object"), ("list", "array"), ("ratio", "number")}


def test_squads_have_the_declared_shape_and_nothing_after_it(spark):
    # Made-up bodies: a valid squad, and what must not pass for one.
    good = '{"active_chip": null, "entry_history": {"event": 1}, "picks": [{"element": 1, "multiplier": null}]}'
    pick = '{"element": 1, "multiplier": null}'
    cases = [
        (good, None, None),
        (good + " \n", None, None),
        (good.replace(f"[{pick}]", "[]"), None, None),
        (good.replace(pick, pick + ", {}"), "wrong_shape", "$.picks[1]"),
        (good.replace(pick, "null"), "wrong_shape", "$.picks[0]"),
        (good.replace(pick, "7"), "wrong_shape", "$.picks[0]"),
        (good.replace(', "multiplier": null', ""), "wrong_shape", "$.picks[0]"),
        (good.replace(f"[{pick}]", "{}"), "wrong_shape", "$.picks"),
        (good.replace('"active_chip": null, ', ""), "wrong_shape", "$.active_chip"),
        (good.replace('{"event": 1}', "[]"), "wrong_shape", "$.entry_history"),
        ("[1]", "wrong_shape", "$"),
        *((good + after, "not_json", None) for after in (",1]", ",1,2]", ',{"a": 1}]', "]", "}", " x", ',{"_mark":1}]')),
        (good[:-1], "not_json", None),
        ("", "not_json", None),
    ]
    rows = [(at, 1, 2, 3, 1, None, 200, body) for at, (body, _, _) in enumerate(cases)]
    found = {row.request_id: (row.reason, row.fault) for row in validate_payloads(landed(spark, squads=rows)).collect()}
    assert [found.get(at, (None, None)) for at in range(len(cases))] == [case[1:] for case in cases]
