"""One season's landed data and the tables derived from it.

``Season`` builds each derived DataFrame once and hands the same object to
every report, so a job that computes several outputs shares one plan
per table.  With ``persist=True`` the decoded inputs (current squads,
league members, player statistics) are cached, memory spilling to disk,
so bodies are decoded once per job however many outputs it writes; a
lost executor only forces a recompute from the scan.  The pick and
performance tables are cheap projections of the cached squads and are
not cached themselves.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from league_analytics.operators import release, tables
from league_analytics.operators.joins import by_manager
from league_analytics.plans.storage import Version, current, read_version
from league_analytics.sources import dimensions as D
from league_analytics.sources.landed import Landed
from league_analytics.sources.squads import current_squad_rows
from league_analytics.sources.validate import rejects


class Season:
    """``on_error`` decides what invalid squad landings in released
    gameweeks do: ``"quarantine"`` (the default) leaves them out of the
    tables, to be written to a quarantine table; ``"raise"`` fails the job
    when there is any."""

    def __init__(
        self,
        landed: Landed,
        released: list[int] | None = None,
        persist: bool = False,
        on_error: str = "quarantine",
    ):
        if on_error not in ("quarantine", "raise"):
            raise ValueError("on_error must be 'quarantine' or 'raise'")
        self.landed = landed
        self._released = released
        self._persist = persist
        self.on_error = on_error

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, persist: bool = False) -> "Season":
        return cls(Landed.read(spark, data_dir), persist=persist)

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.persist(StorageLevel.MEMORY_AND_DISK) if self._persist else df

    @cached_property
    def released(self) -> list[int]:
        """Released gameweeks, ascending."""
        if self._released is not None:
            return list(self._released)
        return release.released_periods(self.landed.fixtures)

    @property
    def last_released(self) -> int | None:
        return self.released[-1] if self.released else None

    def default_gameweek(self, g: int | None) -> int:
        if g is not None:
            return int(g)
        if self.last_released is None:
            raise ValueError("no gameweek has been released yet")
        return self.last_released

    @cached_property
    def current_squads(self) -> DataFrame:
        """Decoded current squads of released gameweeks."""
        if self.on_error == "raise":
            bad = rejects(self.landed.squads.where(F.col("period").isin(self.released)), "squad_payloads")
            first = bad.first()
            if first is not None:
                raise ValueError(
                    f"invalid squad landing (request {first.request_id}, manager {first.manager_id}, "
                    f"gameweek {first.period}): {first.reason}"
                )
        return self._keep(current_squad_rows(self.landed.squads, self.released, together=True))

    @cached_property
    def members(self) -> DataFrame:
        return self._keep(D.league_members(self.landed.pages))

    @cached_property
    def player_gameweek(self) -> DataFrame:
        return self._keep(
            tables.player_gameweek(self.landed.live, self.landed.bootstrap, self.released)
        )

    @cached_property
    def manager_gameweek(self) -> DataFrame:
        # Built from the cached squads and statistics by an explode and a
        # broadcast join; cheaper to rebuild than to cache.  A join by shuffle
        # would part the picks of a manager.
        return tables.manager_gameweek_from(self.current_squads, F.broadcast(self.player_gameweek))

    @property
    def picks_by_manager(self) -> DataFrame:
        """The pick table with each manager's picks in one partition."""
        return self.manager_gameweek

    @cached_property
    def performance(self) -> DataFrame:
        return tables.performance_from(self.current_squads)

    @cached_property
    def histories(self) -> DataFrame:
        """The performance table for reports that read no picks, which then
        are not shuffled.  Others share the squads with the pick table."""
        if self._persist or self.on_error == "raise":
            return self.performance
        return tables.performance_from(current_squad_rows(self.landed.squads, self.released, with_picks=False))

    def unpersist(self) -> None:
        """Drop whatever this season cached."""
        for name in ("current_squads", "members", "player_gameweek"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()


# Stored picks that one task holds, about.
PICKS = 300_000
MEMBERS_TABLE = "league_members"
MEMBERS_SCHEMA = "league_id bigint, manager_id bigint, entry_name string, player_name string, period bigint"


class StoredSeason(Season):
    """A season whose tables are read back from their stored gameweeks
    (Parquet, declared schemas) instead of being decoded from landed bodies.
    Reports over it read only the columns and gameweeks they use.

    ``view`` names the version of each table to read, by default the latest;
    league members are stored only in a season that has a version of them."""

    def __init__(
        self, landed: Landed, tables_root: str, released: list[int], persist: bool = False, view: dict[str, Version] | None = None
    ):
        super().__init__(landed, released=released, persist=persist)
        self.tables_root = tables_root
        self.view = view or {}

    def _stored(self, name: str, schema: str) -> DataFrame:
        spark = self.landed.squads.sparkSession
        version = self.view[name] if name in self.view else current(spark, self.tables_root, name)
        return read_version(spark, self.tables_root, name, schema, version)

    def _released_rows(self, name: str, schema: str) -> DataFrame:
        return self._stored(name, schema).where(F.col("period").isin(self.released))

    @cached_property
    def members(self) -> DataFrame:
        if MEMBERS_TABLE in self.view:
            return self._stored(MEMBERS_TABLE, MEMBERS_SCHEMA).drop("period")
        return self._keep(D.league_members(self.landed.pages))

    @cached_property
    def player_gameweek(self) -> DataFrame:
        return self._released_rows("player_gameweek", tables.PLAYER_GAMEWEEK_SCHEMA)

    @cached_property
    def manager_gameweek(self) -> DataFrame:
        return self._released_rows("manager_gameweek", tables.MANAGER_GAMEWEEK_SCHEMA)

    @cached_property
    def picks_by_manager(self) -> DataFrame:
        return by_manager(self.manager_gameweek, self.manager_gameweek.count(), PICKS)

    @cached_property
    def performance(self) -> DataFrame:
        return self._released_rows("manager_gameweek_performance", tables.PERFORMANCE_SCHEMA)

    @property
    def histories(self) -> DataFrame:
        return self.performance
