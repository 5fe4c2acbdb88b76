import itertools
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import landed
from league_analytics.operators import best_lineup, chips, lineup, records, standings
from league_analytics.operators.ownership import player_ownership
from league_analytics.plans.season import Season

PERF = "manager_id bigint, chip string, event bigint, points bigint, total_points bigint, points_on_bench bigint, event_transfers_cost bigint, period bigint"
MG = (
    "manager_id bigint, id bigint, multiplier bigint, gameweek bigint, total_points bigint, bonus bigint, "
    "yellow_cards bigint, in_dreamteam boolean, full_name string, position bigint, actual_points bigint, period bigint"
)


def fake_season(spark, released, members=None, perf=None, mg=None, pg=None):
    """A season whose derived tables are given directly."""
    season = Season(landed(spark), released=released)
    if members is not None:
        season.__dict__["members"] = spark.createDataFrame(members, "league_id bigint, manager_id bigint")
    if perf is not None:
        season.__dict__["performance"] = season.__dict__["histories"] = spark.createDataFrame(perf, PERF)
    if mg is not None:
        season.__dict__["manager_gameweek"] = spark.createDataFrame(mg, MG)
    if pg is not None:
        season.__dict__["player_gameweek"] = spark.createDataFrame(pg, "id bigint, gameweek bigint, total_points bigint")
    return season


def test_rank_and_chips_hand_worked(spark):
    perf = [
        (1, None, 8, 50, 100, 0, 0, 8),
        (2, "wildcard", 8, 60, 120, 0, 0, 8),
        (3, "bboost", 8, 40, 100, 0, 0, 8),
        (4, None, 8, 30, None, 0, 0, 8),
    ]
    season = fake_season(spark, list(range(1, 9)), members=[(9, m) for m in (1, 2, 3, 4)], perf=perf)
    ranks = {r.manager_id: r.Rank for r in standings.manager_rank(season, 8).collect()}
    assert ranks == {1: 2, 2: 1, 3: 3, 4: 4}
    got = [(r.manager_id, r.Chip, r.counter) for r in chips.chip_usage(season, 8).collect()]
    assert got == [(1, "None", 0.0), (2, "wildcard", 0.5), (3, "bboost", 0.5), (4, "None", 0.0)]


def test_rank_equals_window_rank_with_ties_and_nulls(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(1, 4), m, rnd.choice([None, *range(5)])) for m in range(1, 400)]
    df = spark.createDataFrame(rows, "league_id bigint, manager_id bigint, total_points bigint")
    got = standings.league_rank(df, ["league_id"]).select("league_id", "manager_id", "Rank")
    w = Window.partitionBy("league_id").orderBy(F.col("total_points").desc_nulls_last(), "manager_id")
    want = df.select("league_id", "manager_id", F.rank().over(w).cast("bigint").alias("Rank"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_lineup_changes_hand_worked(spark):
    # Players 1-4 (A-D) score 2, 7, 5, 1 at gameweek 2; player 5 (E) has
    # statistics at gameweek 1 only; everyone scores 10 at gameweek 1.
    names = {1: "A", 2: "B", 3: "C", 4: "D", 5: "E"}
    pts2 = {1: 2, 2: 7, 3: 5, 4: 1}

    def pick(m, pid, mult, g):
        if g == 2 and pid not in pts2:
            return (m, pid, mult, None, None, None, None, None, None, None, None, 2)
        p = 10 if g == 1 else pts2[pid]
        return (m, pid, mult, g, p, 0, 0, False, names[pid], 2, p * mult, g)

    mg = [
        pick(1, 1, 1, 1), pick(1, 2, 1, 1), pick(1, 3, 2, 2), pick(1, 4, 1, 2),
        pick(2, 1, 1, 1), pick(2, 2, 0, 1), pick(2, 2, 1, 2), pick(2, 1, 0, 2),
        pick(3, 5, 1, 1), pick(3, 3, 1, 2),
        pick(4, 1, 1, 1), pick(4, 1, 1, 2), pick(4, 2, 1, 2),
        pick(5, 1, 1, 1), pick(5, 1, 1, 2),
    ]
    pg = [(i, 2, p) for i, p in pts2.items()] + [(i, 1, 10) for i in names]
    season = fake_season(spark, [1, 2], members=[(9, m) for m in range(1, 6)], mg=mg, pg=pg)
    got = {
        r.manager_id: (r.players_transferred_in, r.points_from_players_in, r.players_transferred_out, r.points_from_players_out)
        for r in lineup.transfers(season, 2).collect()
    }
    assert got == {1: ("C, D", 6, "A, B", 9), 2: ("B", 7, "A", 2), 3: ("C", 5, "E", None)}
    assert lineup.transfers(season, 1).count() == 0
    ins = {r.manager_id: r.arrivals for r in lineup.players_in(season).collect()}
    assert ins == {1: 2, 2: 1, 3: 1, 4: 1}


def test_lineup_changes_sort_no_single_picks(spark):
    mg = [(1, pid, 1, g, 3, 0, 0, False, f"P{pid}", 2, 3, g) for g, pid in ((1, 7), (2, 8))]
    changes = lineup.lineup_changes(spark.createDataFrame(mg, MG), [1, 2])
    assert {(r.id, r.direction, r.full_name, r.total_points) for r in changes.collect()} == {(8, "in", "P8", 3), (7, "out", "P7", None)}
    plan = changes._jdf.queryExecution().sparkPlan().toString()
    by_manager = re.findall(r"(\w+)\(keys?=\[manager_id", plan)
    assert by_manager and set(by_manager) == {"HashAggregate"}


def test_picked_twice_is_neither_arrival_nor_departure(spark):
    mg = [
        (1, 7, 1, 1, 3, 0, 0, False, "X", 2, 3, 1),
        (1, 7, 1, 2, 3, 0, 0, False, "X", 2, 3, 2),
        (1, 7, 1, 2, 3, 0, 0, False, "X", 2, 3, 2),
    ]
    season = fake_season(spark, [1, 2], members=[(9, 1)], mg=mg, pg=[(7, 2, 3)])
    assert lineup.lineup_diff(season).count() == 0


# Squad of the best-eleven example: (id, position, points, multiplier).
SQUAD = [
    (1, 1, 2, 1), (2, 1, 6, 0), (3, 2, 6, 1), (4, 2, 2, 1), (5, 2, 1, 1), (6, 2, 0, 1), (7, 2, 8, 0),
    (8, 3, 10, 1), (9, 3, 5, 2), (10, 3, 3, 1), (11, 3, -1, 1), (12, 3, 4, 0),
    (13, 4, 13, 1), (14, 4, 7, 1), (15, 4, 9, 0),
]


def _variant(change):
    squad = {i: [i, pos, pts, m] for i, pos, pts, m in SQUAD}
    if change == "triple":
        squad[9][3] = 3
    elif change == "bench_boost":
        for s in squad.values():
            s[3] = s[3] or 1
    elif change == "captain_dropped":
        squad[9][3], squad[5][3] = 1, 2
    elif change == "no_captain":
        squad[9][3] = 1
    elif change == "tie":
        squad[9][3], squad[11][2], squad[11][3] = 1, 3, 2
    return list(squad.values())


@pytest.mark.parametrize(
    "change, expected",
    [
        ("base", (53, 78, 86, 27, 25)),
        ("triple", (58, 83, 99, 27, 25)),
        ("bench_boost", (80, 80, 88, 0, -2)),
        ("captain_dropped", (49, 73, 86, 27, 24)),
        ("no_captain", (48, 73, 73, 27, 25)),
        ("tie", (55, 76, 86, 27, 21)),
    ],
)
def test_points_on_bench_hand_worked(spark, change, expected):
    squad = _variant(change)
    actual = sum(p * m for _, _, p, m in squad)
    bench = 0 if change == "bench_boost" else 27
    mg = [(1, i, m, 8, p, 0, 0, False, str(i), pos, p * m, 8) for i, pos, p, m in squad]
    season = fake_season(
        spark, list(range(1, 9)), members=[(9, 1)], perf=[(1, None, 8, actual, 500, bench, 0, 8)], mg=mg
    )
    r = best_lineup.points_on_bench(season, 8).first()
    got = (r.original_total, r.best_team_total, r.best_team_total_with_captain, r.points_on_bench, r.unutilised_bench_points)
    assert got == expected


def _brute_force_best(squad):
    best = None
    by_pos = {p: [s for s in squad if s[1] == p] for p in (1, 2, 3, 4)}
    for d in range(3, 6):
        for m in range(2, 6):
            f = 10 - d - m
            if f < 1 or f > 3:
                continue
            for gk in by_pos[1]:
                for ds in itertools.combinations(by_pos[2], d):
                    for ms in itertools.combinations(by_pos[3], m):
                        for fs in itertools.combinations(by_pos[4], f):
                            total = gk[2] + sum(x[2] for x in ds + ms + fs)
                            best = total if best is None else max(best, total)
    return best


def test_best_eleven_matches_brute_force(spark):
    rnd = random.Random(11)
    rows, expected = [], {}
    for m in range(1, 41):
        squad = []
        pid = 0
        for pos, n in ((1, 2), (2, 5), (3, 5), (4, 3)):
            for _ in range(n):
                pid += 1
                squad.append((pid, pos, rnd.randint(-2, 15), rnd.choice([0, 1, 1, 2])))
        expected[m] = _brute_force_best(squad)
        rows += [(m, i, mult, 3, p, 0, 0, False, None, pos, p * mult, 3) for i, pos, p, mult in squad]
    mg = spark.createDataFrame(rows, MG)
    chosen = best_lineup.select_best_eleven(mg, [3]).where("selected")
    got = {r.manager_id: (r.raw, r.n) for r in chosen.groupBy("manager_id").agg(F.sum("total_points").alias("raw"), F.count("*").alias("n")).collect()}
    assert got == {m: (v, 11) for m, v in expected.items()}


def test_records_hand_worked(spark):
    perf = [
        (1, None, 6, 40, 40, 5, 4, 6), (1, None, 7, 0, 40, 0, 0, 7), (1, None, 8, 60, 100, 0, 0, 8),
        (2, None, 6, 35, 35, 1, 0, 6), (2, None, 7, 0, 35, 0, 8, 7), (2, None, 8, 70, 105, 2, 0, 8),
    ]

    def pick(m, pid, mult, pts, bonus=0, yellow=0, name="P"):
        return (m, pid, mult, 8, pts, bonus, yellow, False, name, 3, None if pts is None else pts * mult, 8)

    mg = [
        pick(1, 10, 2, 5, bonus=9), pick(1, 11, 0, 1, yellow=1),
        pick(2, 12, 2, None, bonus=4), pick(2, 13, 1, 3),
    ]
    season = fake_season(spark, list(range(1, 9)), members=[(9, 1), (9, 2)], perf=perf, mg=mg)
    got = {r.Statistic: r.Value for r in records.summary_stats(season, 8).collect()}
    assert got == {
        "Fewest Points in a Gameweek": 35,
        "Most Points in a Gameweek": 70,
        "Fewest Total Points from Captains": None,
        "Greatest Total Points from Captains": 10,
        "Most players in the Dreamteam": 0,
        "Greatest Total Bonus Points": 4,
        "Most Yellow Cards in Total": 1,
        "Most Points on the Bench": 5,
        "Highest Total Transfer Cost": 8,
    }
    season_rows = records.summary_stats_season(season).where("Gameweek = 8").drop("Gameweek")
    assert sorted(season_rows.collect()) == sorted(records.summary_stats(season, 8).collect())


def test_player_ownership_matches_counting(spark):
    rnd = random.Random(5)
    members = [(1, m) for m in range(1, 9)] + [(2, m) for m in range(5, 12)]
    mg = []
    for m in range(1, 12):
        for g in (1, 2):
            if (m, g) == (3, 2):
                continue
            for pid in rnd.sample(range(1, 10), 4) + [9]:
                mult = rnd.choice([0, 1, 2])
                mg.append((m, pid, mult, g, 1, 0, 0, False, f"P{pid}", 2, mult, g))
    season = fake_season(spark, [1, 2], members=members, mg=mg)
    got = {(r.league_id, r.period, r.id): (r.owners, r.captains, r.squads, round(r.effective_ownership, 9)) for r in player_ownership(season).collect()}
    want = {}
    for league in (1, 2):
        ms = [m for lg, m in members if lg == league]
        for g in (1, 2):
            squads = {m for (m, _, _, gw, *_rest) in mg if gw == g and m in ms}
            best = {}
            for m, pid, mult, gw, *_ in mg:
                if gw == g and m in ms:
                    best[(m, pid)] = max(best.get((m, pid), -1), mult)
            for pid in {p for _, p in best}:
                mults = [v for (m, p), v in best.items() if p == pid]
                want[(league, g, pid)] = (len(mults), sum(v > 1 for v in mults), len(squads), round(sum(mults) / len(squads), 9))
    assert got == want


def test_player_ownership_counts_picks_without_sorting_them(spark):
    pick = (1, 7, 1, 1, 1, 0, 0, False, "P7", 2, 1, 1)
    plan = player_ownership(fake_season(spark, [1], members=[(1, 1)], mg=[pick]))._jdf.queryExecution().executedPlan().toString()
    keys = [line for line in plan.splitlines() if "SortAggregate(" in line]
    assert not [line for line in keys if "manager_id" in line or "league_id" in line]


def test_true_max_bonus_option(spark):
    def pick(m, bonus):
        return (m, 10 + m, 1, 8, 1, bonus, 0, False, "P", 3, 1, 8)

    season = fake_season(spark, list(range(1, 9)), members=[(9, 1), (9, 2)], mg=[pick(1, 9), pick(2, 4)])
    label = records.BONUS_POINTS.label
    plain = {r.Statistic: r.Value for r in records.summary_stats(season, 8).collect()}
    fixed = {r.Statistic: r.Value for r in records.summary_stats(season, 8, true_max_bonus=True).collect()}
    assert (plain[label], fixed[label]) == (4, 9)


def test_rank_with_small_tie_blocks(spark):
    rnd = random.Random(8)
    rows = [(1, m * 3 + rnd.randint(0, 2), rnd.choice([None, 5, 5, 5, 7])) for m in range(1, 200)]
    df = spark.createDataFrame(rows, "league_id bigint, manager_id bigint, total_points bigint")
    got = standings.league_rank(df, ["league_id"], block_ids=16).select("league_id", "manager_id", "Rank")
    w = Window.partitionBy("league_id").orderBy(F.col("total_points").desc_nulls_last(), "manager_id")
    want = df.select("league_id", "manager_id", F.rank().over(w).cast("bigint").alias("Rank"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_approx_percentiles_are_members_within_rank_tolerance(spark):
    rnd = random.Random(6)
    members = [(1 + m % 3, m) for m in range(1, 900)]
    perf = [(m, None, 5, 1, rnd.choice([None, *range(300)]), 0, 0, 5) for m in range(1, 900)]
    season = fake_season(spark, [1, 2, 3, 4, 5], members=members, perf=perf)
    got = standings.approx_rank_percentiles(season).collect()
    assert {r.league_id for r in got} == {1, 2, 3}
    for r in got:
        values = sorted(p[4] for p in perf if p[4] is not None and (1 + p[0] % 3) == r.league_id)
        n = len(values)
        assert r.members == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
