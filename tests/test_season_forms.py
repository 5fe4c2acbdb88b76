"""Each many-gameweek report equals its single-gameweek form, gameweek by
gameweek, on the small table set."""

import pytest
from pyspark.sql import functions as F

from league_analytics.operators import best_lineup, chips, lineup, records, standings
from league_analytics.plans.season import Season

FORMS = {
    "manager_rank": (standings.manager_rank, standings.manager_rank_season),
    "chip_usage": (chips.chip_usage, chips.chip_usage_season),
    "transfers": (lineup.transfers, lineup.transfers_season),
    "points_on_bench": (best_lineup.points_on_bench, best_lineup.points_on_bench_season),
}


@pytest.fixture(scope="module")
def season(spark, small_dir):
    return Season.read(spark, small_dir, persist=True)


@pytest.mark.parametrize("name", sorted(FORMS))
def test_season_form_equals_single_gameweek(season, name):
    at, over = FORMS[name]
    every = over(season).persist()
    for g in (1, 2, 7, season.last_released):
        single = at(season, g).collect()
        assert sorted(every.where(F.col("Gameweek") == g).collect()) == sorted(single)


def test_summary_stats_season_form(season):
    every = records.summary_stats_season(season).persist()
    for g in (1, 7, 8, season.last_released):
        single = records.summary_stats(season, g).collect()
        got = every.where(F.col("Gameweek") == g).drop("Gameweek").collect()
        assert sorted(got, key=repr) == sorted(single, key=repr)
