"""Keeping a stored season equal to what its landed data gives.

Every stored gameweek carries a mark of what it was made from: the landings
that feed a table, or the stored gameweeks that feed a report.  One pass
compares these marks with the present ones and rebuilds only what differs,
from the tables towards the reports.  So releasing a gameweek decodes the
squads of that gameweek and of those for which squads have landed since, and
nothing else; league records continue from running totals per manager.

Marks come from the key columns of the landed tables.  A rebuilt gameweek
that turns out equal keeps its files, and nothing that depends on it is
touched.  New files are committed at the end of the pass; one that stops
before leaves the stored season as it was, and the next pass does the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.operators import records, tables
from league_analytics.plans import backfill, reports, storage
from league_analytics.plans.reports import DEFAULT_REPORTS, REPORTS, DeclaredReport
from league_analytics.plans.season import MEMBERS_SCHEMA, MEMBERS_TABLE, Season, StoredSeason
from league_analytics.plans.storage import Stored
from league_analytics.sources import dimensions as D
from league_analytics.sources.landed import Landed

TOTALS_TABLE = "season_totals"
PLAYERS, PICKS, PERFORMANCE = backfill.TABLES
# Tables that only serve the others; they are always committed whole.
HELPERS = (MEMBERS_TABLE, TOTALS_TABLE)
# The period under which the member list is stored, as it has no gameweek.
WHOLE_SEASON = 0


class Change(NamedTuple):
    """A stored gameweek that was written anew."""

    dataset: str
    period: int
    rows_removed: int
    rows_added: int


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def _landings(df: DataFrame, *keys: str, by: str | None = None) -> dict[int, str]:
    """A mark of the landed rows, by gameweek if asked; bodies are not read."""
    found = df.groupBy(*([by] if by else [])).agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*keys)))
    return {int(row[0]) if by else WHOLE_SEASON: _digest(*row[-2:]) for row in found.collect()}


class _Pass:
    """One pass over a stored season.  ``view`` is the season as it will be
    stored: committed gameweeks, overlaid with those written so far."""

    def __init__(self, landed: Landed, root: str, released: Sequence[int], declared: Sequence[DeclaredReport]):
        self.spark = landed.squads.sparkSession
        self.landed, self.released = landed, sorted(released)
        self.declared = {report.name: report for report in declared}
        self.schemas = {
            **backfill.TABLES,
            MEMBERS_TABLE: MEMBERS_SCHEMA,
            TOTALS_TABLE: records.TOTALS_SCHEMA,
            **{name: REPORTS[name].schema for name in DEFAULT_REPORTS},
            **{name: report.schema for name, report in self.declared.items()},
        }
        in_tables = {*backfill.TABLES, *HELPERS}
        self.roots = {name: (backfill.tables_root if name in in_tables else reports.reports_root)(root) for name in self.schemas}
        self.before = {name: storage.current(self.spark, self.roots[name], name) for name in self.schemas}
        self.view = {name: dict(version) for name, version in self.before.items()}
        self.changes: list[Change] = []

    def run_of(self, name: str, period: int) -> str | None:
        return self.view[name][period].run if period in self.view[name] else None

    def update(self, name: str, marks: dict[int, str], rows: Callable[[list[int]], DataFrame], is_gathered: bool = False) -> None:
        """Rewrites the gameweeks of a dataset whose mark has changed.
        ``is_gathered`` says that ``rows`` gives the rows of a gameweek
        together."""
        held = self.before[name]
        stale = [g for g, mark in sorted(marks.items()) if g not in held or held[g].mark != mark]
        if not stale:
            return
        staged = storage.stage(rows(stale), self.roots[name], name, stale, self.schemas[name], is_gathered)
        differing = self._compare(name, {g: held[g] for g in stale if g in held}, staged)
        for g in stale:
            if g in held and g not in differing:
                self.view[name][g] = held[g]._replace(mark=marks[g])
            else:
                self.view[name][g] = staged[g]._replace(mark=marks[g])
                self.changes.append(Change(name, g, *differing.get(g, (0, staged[g].rows))))

    def _compare(self, name: str, held: dict[int, Stored], staged: dict[int, Stored]) -> dict[int, tuple[int, int]]:
        if not held:
            return {}
        old, new = (
            storage.read_version(self.spark, self.roots[name], name, self.schemas[name], version)
            for version in (held, {g: staged[g] for g in held})
        )
        return {int(row.period): (int(row.rows_removed), int(row.rows_added)) for row in storage.changed_rows(old, new).collect()}

    def season(self) -> StoredSeason:
        return StoredSeason(self.landed, self.roots[PICKS], self.released, view=self.view)

    # -------------------------------------------------------------- tables

    def tables(self) -> None:
        landed, chosen = self.landed, F.col("period").isin(self.released)
        members = D.league_members(landed.pages).withColumn("period", F.lit(WHOLE_SEASON))
        pages = _landings(landed.pages, "league_id", "page", "snapshot_seq", "fetched_at")
        self.update(MEMBERS_TABLE, pages, lambda _: members)

        lists = _landings(landed.bootstrap, "snapshot_seq", "fetched_at")
        polls = _landings(landed.live.where(chosen), "snapshot_seq", "fetched_at", by="period")
        players = {g: _digest(lists, polls.get(g)) for g in self.released}
        self.update(PLAYERS, players, lambda stale: tables.player_gameweek(landed.live, landed.bootstrap, stale))

        squads = _landings(landed.squads.where(chosen), "request_id", by="period")
        squads = {g: squads.get(g, "none") for g in self.released}
        landed_since = [g for g in self.released if g not in self.before[PERFORMANCE] or self.before[PERFORMANCE][g].mark != squads[g]]
        decoded = Season(landed, released=landed_since, persist=True)
        try:
            self.update(PERFORMANCE, squads, lambda _: decoded.performance)
            statistics = self.season().player_gameweek
            picks = {g: f"{squads[g]} {self.run_of(PLAYERS, g)}" for g in self.released}
            self.update(PICKS, picks, lambda stale: self._picks(stale, landed_since, decoded, statistics), is_gathered=True)
        finally:
            decoded.unpersist()
        self._totals()

    def _picks(self, stale: list[int], landed_since: list[int], decoded: Season, statistics: DataFrame) -> DataFrame:
        """Squads that have landed since are decoded; where only statistics
        or the player list have changed, stored picks get the new ones."""
        picks = tables.picks_from(decoded.current_squads)
        kept = [g for g in stale if g not in landed_since]
        if kept:
            stored = self.season().manager_gameweek.where(F.col("period").isin(kept))
            picks = picks.unionByName(stored.select(*picks.columns))
        return backfill.picks_to_store(picks, statistics)

    def _totals(self) -> None:
        season = self.season()
        # A squad counts in the gameweek that its body names.
        self.holders = {(row.event, row.period) for row in season.performance.select("event", "period").distinct().collect()}
        marks = {}
        for g in self.released:
            periods = sorted({period for event, period in self.holders if event is not None and event <= g})
            marks[g] = _digest([self.run_of(PERFORMANCE, p) for p in periods], [self.run_of(PICKS, p) for p in self.released if p <= g])

        def rows(stale: list[int]) -> DataFrame:
            first = stale[0]
            earlier = {first - 1: self.view[TOTALS_TABLE][first - 1]} if first > self.released[0] else None
            before = earlier and storage.read_version(self.spark, self.roots[TOTALS_TABLE], TOTALS_TABLE, records.TOTALS_SCHEMA, earlier)
            following = [g for g in self.released if g >= first]
            totals = records.season_totals(season.performance, season.manager_gameweek, following, before)
            return totals.withColumnRenamed("Gameweek", "period")

        self.update(TOTALS_TABLE, marks, rows)

    # ------------------------------------------------------------- reports

    def reports(self, gameweeks: Collection[int]) -> None:
        season = self.season()
        members = self.run_of(MEMBERS_TABLE, WHOLE_SEASON)
        for name in DEFAULT_REPORTS:
            marks = {g: _digest(members, *self._sources(name, g)) for g in gameweeks}
            self.update(name, marks, lambda stale, name=name: self._report(season, name, stale).withColumn("period", F.col("Gameweek")))
        for name, report in self.declared.items():
            runs = lambda g: [self.run_of(table, p) for table in report.tables for p in self.released if p <= g]
            marks = {g: _digest(report, runs(g)) for g in gameweeks}
            at = lambda g: report.at(season, g).withColumn("period", F.lit(g))
            self.update(name, marks, lambda stale: reduce(DataFrame.unionByName, map(at, stale)))

    def _sources(self, name: str, g: int) -> list[str | None]:
        """The stored files that a report at ``g`` reads."""
        if name == "summary_stats":
            return [self.run_of(TOTALS_TABLE, g)]
        if name == "transfers":
            return [self.run_of(PICKS, g - 1), self.run_of(PICKS, g), self.run_of(PLAYERS, g)]
        histories = [self.run_of(PERFORMANCE, period) for event, period in sorted(self.holders, key=repr) if event == g]
        return [*histories, self.run_of(PICKS, g)] if name == "points_on_bench" else histories

    def _report(self, season: StoredSeason, name: str, gameweeks: list[int]) -> DataFrame:
        if name != "summary_stats":
            return REPORTS[name].over(season, gameweeks)
        version = {g: self.view[TOTALS_TABLE][g] for g in gameweeks}
        totals = storage.read_version(self.spark, self.roots[TOTALS_TABLE], TOTALS_TABLE, records.TOTALS_SCHEMA, version)
        return records.summary_of_totals(season.members, totals.withColumnRenamed("period", "Gameweek"))

    # -------------------------------------------------------------- commit

    def commit(self, only: Collection[int] | None) -> None:
        for name, view in self.view.items():
            new = {
                g: entry
                for g, entry in view.items()
                if entry != self.before[name].get(g) and (only is None or g in only or name in HELPERS)
            }
            if new:
                storage.commit(self.spark, self.roots[name], name, new)


def update_season(
    landed: Landed,
    root: str,
    released: Sequence[int],
    declared: Sequence[DeclaredReport] = (),
    only: Collection[int] | None = None,
) -> list[Change]:
    """Makes the tables, the built-in and the ``declared`` reports stored
    below ``root`` equal to what ``landed`` gives for the ``released``
    gameweeks, which count from 1 without a gap.

    ``only`` names the gameweeks that may change; the others keep what is
    stored, while those that are new still count everything that has landed.
    Returns the gameweeks written anew, except of the helper tables.
    """
    if not released:
        return []
    work = _Pass(landed, root, released, declared)
    work.tables()
    work.reports(work.released if only is None else sorted(only))
    work.commit(only)
    return [change for change in work.changes if change.dataset not in HELPERS and (only is None or change.period in only)]


def repair_season(landed: Landed, root: str, released: Sequence[int], declared: Sequence[DeclaredReport] = ()) -> DataFrame:
    """Brings the gameweeks that are stored already up to date after late
    corrections and refetches, and tells how many rows of each were removed
    and added.  Equal gameweeks keep their files; repeating it changes
    nothing."""
    spark = landed.squads.sparkSession
    stored = storage.current(spark, backfill.tables_root(root), PERFORMANCE)
    changes = update_season(landed, root, [g for g in released if g in stored], declared)
    return spark.createDataFrame(changes, "dataset string, period bigint, rows_removed bigint, rows_added bigint")
