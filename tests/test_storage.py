import os

from league_analytics.operators.tables import PERFORMANCE_SCHEMA
from league_analytics.plans import storage
from league_analytics.plans.backfill import backfill_plan

NAME = "manager_gameweek_performance"


def _perf(spark, rows):
    return spark.createDataFrame(rows, PERFORMANCE_SCHEMA)


def _files(path):
    out = {}
    for d, _, names in os.walk(path):
        for n in names:
            p = os.path.join(d, n)
            with open(p, "rb") as f:
                out[os.path.relpath(p, path)] = f.read()
    return out


def test_rewrites_replace_only_their_gameweek(spark, tmp_path):
    root = str(tmp_path)
    rows = [(m, None, g, 10 * g, 0, 0, 0, 0, 0, 0, None, g) for m in (1, 2) for g in (1, 2, 3)]
    counts = storage.write_periods(_perf(spark, rows), root, NAME, [1, 2, 3], PERFORMANCE_SCHEMA)
    assert counts == {1: 2, 2: 2, 3: 2}
    first = storage.current(spark, root, NAME)
    untouched = _files(os.path.join(root, NAME, f"run={first[1].run}", "period=1"))
    assert untouched

    # An empty result clears its gameweek; writing g=2 twice leaves one copy.
    assert storage.write_partition(_perf(spark, []), root, NAME, 3, PERFORMANCE_SCHEMA) == 0
    for _ in range(2):
        storage.write_periods(_perf(spark, rows), root, NAME, [2], PERFORMANCE_SCHEMA)

    back = storage.read_season(spark, root, NAME, PERFORMANCE_SCHEMA)
    assert sorted((r.manager_id, r.period) for r in back.collect()) == [(1, 1), (1, 2), (2, 1), (2, 2)]
    last = storage.current(spark, root, NAME)
    assert last[1] == first[1] and _files(os.path.join(root, NAME, f"run={first[1].run}", "period=1")) == untouched
    assert dict(back.dtypes)["chip"] == "string"


def test_a_stopped_writer_leaves_the_old_gameweek(spark, tmp_path):
    root, row = str(tmp_path), (1, None, 1, 5, 5, 0, 0, 0, 0, 0, None, 1)
    storage.write_periods(_perf(spark, [row]), root, NAME, [1], PERFORMANCE_SCHEMA)
    begun = storage.read_season(spark, root, NAME, PERFORMANCE_SCHEMA)
    newer = [(m, *row[1:]) for m in (2, 3)]
    staged = storage.stage(_perf(spark, newer), root, NAME, [1], PERFORMANCE_SCHEMA)  # and stops here
    assert [r.manager_id for r in storage.read_season(spark, root, NAME, PERFORMANCE_SCHEMA).collect()] == [1]
    changes = storage.changed_rows(begun, storage.read_version(spark, root, NAME, PERFORMANCE_SCHEMA, staged))
    assert [tuple(r) for r in changes.collect()] == [(1, 1, 2)]
    storage.commit(spark, root, NAME, staged)
    assert sorted(r.manager_id for r in storage.read_season(spark, root, NAME, PERFORMANCE_SCHEMA).collect()) == [2, 3]
    assert [r.manager_id for r in begun.collect()] == [1]  # a reader that has begun keeps its files
    assert len(storage.superseded(spark, root, NAME)) == 1


def test_states_are_compared_by_hashes_of_their_rows(spark):
    row = lambda manager, bank, value, g: (manager, None, g, 5, 5, bank, value, 0, 0, 0, None, g)
    before = _perf(spark, [row(1, None, 3, 1), row(1, None, 3, 1), row(2, 0, 0, 1), row(3, 1, 1, 2)])
    after = _perf(spark, [row(1, 3, None, 1), row(1, None, 3, 1), row(2, 0, 0, 1), row(3, 1, 1, 2)])
    changes = storage.changed_rows(before, after)
    assert [tuple(r) for r in changes.collect()] == [(1, 1, 1)]
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "manager_id" in line]


def test_commits_of_two_writers_both_count(spark, tmp_path):
    root = str(tmp_path)
    row = lambda g: (1, None, g, 5, 5, 0, 0, 0, 0, 0, None, g)
    staged = [storage.stage(_perf(spark, [row(g)]), root, NAME, [g], PERFORMANCE_SCHEMA) for g in (1, 2)]
    for one in staged:
        storage.commit(spark, root, NAME, one)
    assert sorted(r.period for r in storage.read_season(spark, root, NAME, PERFORMANCE_SCHEMA).collect()) == [1, 2]


def test_reading_what_was_never_written(spark, tmp_path):
    assert storage.read_season(spark, str(tmp_path), NAME, PERFORMANCE_SCHEMA).count() == 0
    rows = [(1, None, 1, 5, 5, 0, 0, 0, 0, 0, None, 1)]
    storage.write_periods(_perf(spark, rows), str(tmp_path), NAME, [1], PERFORMANCE_SCHEMA)
    assert storage.read_partition(spark, str(tmp_path), NAME, 9, PERFORMANCE_SCHEMA).count() == 0


def test_snapshot_replaced_whole(spark, tmp_path):
    path = str(tmp_path / "players")
    storage.write_snapshot(spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string"), path)
    storage.write_snapshot(spark.createDataFrame([(3, "c")], "id bigint, name string"), path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, "c")]


def test_backfill_plan_reaches_dependent_reports():
    plan = backfill_plan([1, 2, 3, 4, 5], [3, 9])
    assert plan["manager_gameweek"] == [3]
    assert plan["manager_rank"] == [3]
    assert plan["transfers"] == [3, 4]
    assert plan["summary_stats"] == [3, 4, 5]
    assert backfill_plan([1, 2], [5])["transfers"] == []
