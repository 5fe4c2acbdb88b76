"""Player list, live statistics, match polls and standings pages.

Except for standings, these payloads are fixed-size per season: one
player list per snapshot, one statistics body per gameweek poll, one match
list per poll.  The current body of each key is picked with a ``max_by``
aggregate over valid rows, then exploded.  Tables derived from one body
are bounded by that body's size, which is what makes them safe to
broadcast (see ``operators.joins``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.functions import payload as P
from league_analytics.functions.metrics import METRICS
from league_analytics.functions.text import full_name

PLAYER_TYPE = (
    "array<struct<id:bigint, first_name:string, second_name:string, team:bigint, "
    "element_type:bigint, now_cost:bigint>>"
)
TEAM_TYPE = "array<struct<id:bigint, name:string>>"

# Integer statistics of a player's gameweek, in payload order.
INT_STATS = (
    "minutes",
    "goals_scored",
    "assists",
    "clean_sheets",
    "yellow_cards",
    "red_cards",
    "saves",
    "bonus",
    "bps",
    "total_points",
)
STATS_TYPE = (
    "struct<"
    + ", ".join(
        [f"{s}:bigint" for s in INT_STATS]
        + ["in_dreamteam:boolean"]
        + [f"{m}:string" for m in METRICS]
    )
    + ">"
)
ELEMENTS_TYPE = f"array<struct<id:bigint, stats:{STATS_TYPE}>>"
MATCHES_TYPE = (
    "array<struct<id:bigint, team_h:bigint, team_a:bigint, kickoff_time:string, "
    "started:boolean, finished:boolean>>"
)
RESULTS_TYPE = "array<struct<entry:bigint, entry_name:string, player_name:string>>"


def _latest_valid(df: DataFrame, keys: list[str], valid, payload) -> DataFrame:
    """Per key, the payload of the valid row with the highest snapshot_seq."""
    return (
        df.groupBy(*keys)
        .agg(F.max_by(payload, F.when(valid, F.col("snapshot_seq"))).alias("cur"))
        .where(F.col("cur").isNotNull())
        .select(*keys, "cur.*")
    )


# ---------------------------------------------------------------- players


BOOTSTRAP_FIELDS = f"elements:{PLAYER_TYPE}, teams:{TEAM_TYPE}"


def bootstrap_parsed(bootstrap: DataFrame) -> DataFrame:
    """Adds ``doc`` and ``valid``: an object with elements and teams arrays."""
    doc = F.col("doc")
    return P.with_object(bootstrap, BOOTSTRAP_FIELDS).withColumn("valid", doc.elements.isNotNull() & doc.teams.isNotNull())


def _bootstrap_payload():
    return F.struct(
        F.col("snapshot_seq"),
        F.col("fetched_at"),
        F.col("doc.elements").alias("elements"),
        F.col("doc.teams").alias("teams"),
    )


def current_bootstrap(bootstrap: DataFrame) -> DataFrame:
    """One row: the valid player list with the highest snapshot_seq."""
    parsed = bootstrap_parsed(bootstrap)
    return _latest_valid(parsed, [], F.col("valid"), _bootstrap_payload())


def bootstrap_snapshots(bootstrap: DataFrame) -> DataFrame:
    """One row per valid player-list snapshot, copies counted once."""
    parsed = bootstrap_parsed(bootstrap).where("valid")
    return (
        parsed.groupBy("snapshot_seq")
        .agg(F.max_by(_bootstrap_payload(), F.col("fetched_at")).alias("cur"))
        .select("cur.*")
    )


def players_of(snapshots: DataFrame) -> DataFrame:
    e = F.col("e")
    return snapshots.select("snapshot_seq", "fetched_at", F.explode("elements").alias("e")).select(
        e.id.alias("id"),
        e.first_name.alias("first_name"),
        e.second_name.alias("second_name"),
        full_name(e.first_name, e.second_name).alias("full_name"),
        e.team.alias("team_id"),
        e.element_type.alias("position"),
        "snapshot_seq",
        "fetched_at",
    )


def teams_of(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("snapshot_seq", F.explode("teams").alias("t")).select(
        "snapshot_seq", F.col("t.id").alias("team_id"), F.col("t.name").alias("team_name")
    )


def players(bootstrap: DataFrame) -> DataFrame:
    """Player dimension from the current player list."""
    return players_of(current_bootstrap(bootstrap)).drop("fetched_at")


def player_prices(bootstrap: DataFrame) -> DataFrame:
    """Name, position and price of every player of the current list."""
    e = F.col("e")
    return current_bootstrap(bootstrap).select(F.explode("elements").alias("e")).select(
        e.id.alias("id"),
        full_name(e.first_name, e.second_name).alias("full_name"),
        e.element_type.alias("position"),
        e.now_cost.alias("cost"),
    )


def teams(bootstrap: DataFrame) -> DataFrame:
    """Club dimension from the current player list."""
    return teams_of(current_bootstrap(bootstrap)).drop("snapshot_seq")


def player_snapshots(bootstrap: DataFrame) -> DataFrame:
    """Player attributes as listed in every landed snapshot, with the club
    name from the same snapshot."""
    snaps = bootstrap_snapshots(bootstrap)
    club = teams_of(snaps).groupBy("snapshot_seq", "team_id").agg(F.min("team_name").alias("team_name"))
    return (
        players_of(snaps)
        .join(club, ["snapshot_seq", "team_id"], "left")
        .select(
            "snapshot_seq",
            "id",
            "first_name",
            "second_name",
            "full_name",
            "team_id",
            "team_name",
            "position",
            "fetched_at",
        )
    )


# ------------------------------------------------------------------- live


LIVE_FIELDS = f"elements:{ELEMENTS_TYPE}"


def live_parsed(live: DataFrame) -> DataFrame:
    """Adds ``doc`` and ``valid``: an object with an elements array."""
    return P.with_object(live, LIVE_FIELDS).withColumn("valid", F.col("doc.elements").isNotNull())


def current_live(live: DataFrame) -> DataFrame:
    """Per period, the valid statistics body with the highest snapshot_seq,
    decoded to a typed element array."""
    payload = F.struct(
        F.col("snapshot_seq"),
        F.col("fetched_at"),
        F.col("doc.elements").alias("elements"),
    )
    return _latest_valid(live_parsed(live), ["period"], F.col("valid"), payload)


def stats_rows(current: DataFrame) -> DataFrame:
    """Decoded current bodies to one row per element."""
    s = F.col("e.stats")
    return current.select("period", "snapshot_seq", F.explode("elements").alias("e")).select(
        F.col("e.id").alias("id"),
        F.col("period").alias("gameweek"),
        *[s[c].alias(c) for c in INT_STATS],
        s["in_dreamteam"].alias("in_dreamteam"),
        *[s[m].alias(m) for m in METRICS],
        "snapshot_seq",
    )


def player_stats(live: DataFrame) -> DataFrame:
    """Latest statistics of every player in every landed gameweek, with
    the metric texts as written."""
    return stats_rows(current_live(live))


# --------------------------------------------------------------- fixtures


def fixtures_parsed(fixtures: DataFrame) -> DataFrame:
    """Adds ``doc`` (the match list) and ``valid``: a JSON array."""
    return fixtures.withColumn("doc", P.decode("body", MATCHES_TYPE)).withColumn(
        "valid", F.coalesce(P.is_array("body"), F.lit(False))
    )


def current_polls(fixtures: DataFrame) -> DataFrame:
    """Per period, the valid match poll with the highest snapshot_seq."""
    payload = F.struct(
        F.col("snapshot_seq"),
        F.col("fetched_at"),
        F.col("doc").alias("matches"),
    )
    return _latest_valid(fixtures_parsed(fixtures), ["period"], F.col("valid"), payload)


def fixtures(fixture_payloads: DataFrame) -> DataFrame:
    """Current match list of every gameweek, one row per match; a
    gameweek without matches keeps one row of NULL match fields."""
    m = F.col("m")
    return current_polls(fixture_payloads).select(
        "period", "snapshot_seq", F.explode_outer("matches").alias("m")
    ).select(
        "period",
        m.id.alias("match_id"),
        m.team_h.alias("team_h"),
        m.team_a.alias("team_a"),
        F.try_to_timestamp(m.kickoff_time).alias("kickoff_time"),
        m.started.alias("started"),
        m.finished.alias("finished"),
        "snapshot_seq",
    )


# -------------------------------------------------------------- standings


PAGE_FIELDS = f"standings:struct<results:{RESULTS_TYPE}>"


def pages_parsed(pages: DataFrame) -> DataFrame:
    """Adds ``doc`` and ``valid``: an object whose standings.results is an
    array."""
    return P.with_object(pages, PAGE_FIELDS).withColumn("valid", F.col("doc.standings.results").isNotNull())


def listings(pages: DataFrame) -> DataFrame:
    """Every member listing on every valid standings page."""
    return listings_of(pages_parsed(pages))


def listings_of(parsed: DataFrame) -> DataFrame:
    """Decoded standings pages to one row per member listing."""
    r = F.col("r")
    return (
        parsed.where("valid")
        .select(
            "league_id",
            "page",
            "snapshot_seq",
            "fetched_at",
            F.explode("doc.standings.results").alias("r"),
        )
        .select(
            "league_id",
            "page",
            "snapshot_seq",
            "fetched_at",
            r.entry.alias("manager_id"),
            r.entry_name.alias("entry_name"),
            r.player_name.alias("player_name"),
        )
    )


def member_listings_best(rows: DataFrame) -> DataFrame:
    """Per (league, manager), the listing of the latest crawl; among its
    listings the first landed (then the lowest page) wins, which is the
    listing a stream reading pages in landing order keeps."""
    order = F.struct(
        F.col("snapshot_seq"),
        (-F.unix_micros("fetched_at")).alias("earlier"),
        (-F.col("page")).alias("lower_page"),
    )
    listing = F.struct("entry_name", "player_name", "snapshot_seq", "fetched_at", "page")
    return (
        rows.groupBy("league_id", "manager_id")
        .agg(F.max_by(listing, order).alias("n"))
        .select("league_id", "manager_id", "n.*")
    )


def league_members(pages: DataFrame) -> DataFrame:
    """One row per league member over all pages and crawls, with the
    names from the member's latest crawl."""
    return member_listings_best(listings(pages)).drop("snapshot_seq", "fetched_at", "page")
