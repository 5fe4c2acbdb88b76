"""Forecasts and the advice that follows from them."""

import itertools
import random
from collections import defaultdict

from builders import at, bootstrap_body, finished_polls, landed, live_body, squad_body, stats
from league_analytics import jobs
from league_analytics.operators import forecast
from league_analytics.plans.season import Season


def test_forecasts_beat_simple_means(spark, small_dir):
    rows = jobs.points_forecast_job(spark, small_dir).collect()
    history = defaultdict(dict)
    for row in jobs.player_gameweek_job(spark, small_dir).where("total_points is not null").collect():
        history[row.id][row.gameweek] = row.total_points
    last = max(g for known in history.values() for g in known)
    assert {(row.id, row.period) for row in rows} == {(one, g) for one, known in history.items() for g in range(min(known) + 1, last + 2)}
    mean = lambda values: sum(values) / len(values)
    so_far = {g: mean([n for known in history.values() for w, n in known.items() if w < g]) for g in range(2, last + 2)}
    errors = [
        (row.forecast_points - row.actual_points, mean([n for g, n in history[row.id].items() if g < row.period]) - row.actual_points, so_far[row.period] - row.actual_points)
        for row in rows if row.actual_points is not None
    ]
    ours, own_mean, all_mean = (sum(error**2 for error in column) for column in zip(*errors))
    assert ours < own_mean and ours < all_mean


def _season(spark, last_week_points):
    rnd = random.Random(1)
    position = {e: p for e, p in enumerate([1, 1, 2, 2, 2, 2, 2, 3, 3, 3, 3, 3, 4, 4, 4], 1)}
    live = [(g, 1, at(24 * g), live_body({e: stats(rnd.randint(0, 15)) for e in position})) for g in (1, 2)]
    live.append((3, 1, at(72), live_body({e: stats(last_week_points) for e in position})))
    squads = [
        (1, 9, 5, 2, 1, at(48), 200, squad_body(None, {"event": 2}, [(e, 1) for e in position])),
        (2, 9, 5, 3, 1, at(72), 200, squad_body("freehit", {"event": 3}, [(1, 1)])),  # lasts one gameweek only
        (3, 9, 6, 3, 1, at(72), 200, squad_body(None, {"event": 3}, [(e, 1) for e in range(3, 16)])),  # no goalkeeper
    ]
    lists = [(1, at(0), bootstrap_body([(e, "P", str(e), 1, p) for e, p in position.items()], [(1, "Club")]))]
    return Season(landed(spark, squads=squads, live=live, bootstrap=lists, fixtures=finished_polls([1, 2, 3]))), position


def test_forecasts_ignore_what_comes_later(spark):
    known = [
        {(r.id, r.period): r.forecast_points for r in forecast.points_forecast(_season(spark, points)[0]).collect() if r.period <= 3}
        for points in (0, 99)
    ]
    assert known[0] == known[1] and len(known[0]) == 30


def test_advice_is_the_best_legal_eleven(spark):
    season, position = _season(spark, 4)
    rows = forecast.lineup_advice(season).collect()
    assert {row.manager_id for row in rows} == {5} and len(rows) == 15 and {row.period for row in rows} == {4}
    points = {row.element: row.forecast_points for row in rows}

    def legal(eleven):
        count = [sum(position[e] == p for e in eleven) for p in (1, 2, 3, 4)]
        return count[0] == 1 and count[1] >= 3 and count[2] >= 2 and count[3] >= 1

    best = max(sum(points[e] for e in eleven) for eleven in itertools.combinations(points, 11) if legal(eleven))
    chosen = {row.element: row.multiplier for row in rows if row.multiplier}
    assert legal(chosen) and abs(sum(points[e] for e in chosen) - best) < 1e-9
    assert [points[e] for e, times in chosen.items() if times == 2] == [max(points[e] for e in chosen)]
