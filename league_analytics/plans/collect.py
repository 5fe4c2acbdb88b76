"""Fetching everything that one gameweek needs.

A weekly run asks the service for the gameweek's matches, the player list,
the gameweek's statistics, every league's standings (page by page, as far as
they go) and the squad of every member.  Each step's answers are stored
before anything reads them, so every request is made once; then they are
landed in the tables that the other jobs read.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.functions import payload as P
from league_analytics.functions.text import squad_request_path, standings_path
from league_analytics.operators.release import released_periods
from league_analytics.plans.storage import conform
from league_analytics.sources import dimensions as D
from league_analytics.sources.fetch import Service, land_payloads
from league_analytics.sources.landed import SCHEMAS, Landed

REQUEST_SCHEMA = (
    "path string, source string, league_id bigint, page bigint, manager_id bigint, period bigint, snapshot_seq bigint"
)
ANSWER_COLUMNS = ("path", "source", "league_id", "page", "manager_id", "period", "snapshot_seq", "http_status", "body")


def _next_seq(df: DataFrame) -> int:
    return (df.agg(F.max("snapshot_seq")).first()[0] or 0) + 1


def _requests(df: DataFrame, source: str, path) -> DataFrame:
    """Request rows; keys that ``df`` lacks are NULL."""
    keyed = df.withColumns({"path": path, "source": F.lit(source)})
    missing = [c for c in ("league_id", "page", "manager_id", "period") if c not in df.columns]
    return conform(keyed.withColumns({c: F.lit(None) for c in missing}), REQUEST_SCHEMA)


def match_requests(landed: Landed, g: int) -> DataFrame:
    """The request for the matches of a gameweek."""
    seq = _next_seq(landed.fixtures.where(F.col("period") == g))
    return landed.fixtures.sparkSession.createDataFrame(
        [(f"fixtures/?event={g}", "fixture_payloads", None, None, None, g, seq)], REQUEST_SCHEMA
    )


def gameweek_requests(landed: Landed, g: int) -> DataFrame:
    """Requests for the player list and the statistics of a gameweek."""
    at_g = F.col("period") == g
    rows = [
        ("bootstrap-static/", "bootstrap_payloads", None, None, None, None, _next_seq(landed.bootstrap)),
        (f"event/{g}/live/", "live_payloads", None, None, None, g, _next_seq(landed.live.where(at_g))),
    ]
    return landed.fixtures.sparkSession.createDataFrame(rows, REQUEST_SCHEMA)


def page_requests(landed: Landed) -> DataFrame:
    """Requests for every standings page landed so far."""
    crawl = landed.pages.groupBy("league_id").agg((F.max("snapshot_seq") + 1).alias("snapshot_seq"))
    pages = landed.pages.select("league_id", "page").distinct().join(crawl, "league_id")
    return _requests(pages, "league_pages", standings_path(F.col("league_id"), F.col("page")))


def next_page_requests(answers: DataFrame, asked: DataFrame) -> DataFrame:
    """Requests for the pages that ``answers`` announce and that have not
    been ``asked`` for yet."""
    more = P.decode("body", "struct<standings:struct<has_next:boolean>>")["standings"]["has_next"]
    pages = (
        D.pages_parsed(answers.where("source = 'league_pages'"))
        .where(F.col("valid") & more)
        .select("league_id", (F.col("page") + 1).alias("page"), "snapshot_seq")
        .join(asked.select("league_id", "page"), ["league_id", "page"], "left_anti")
    )
    return _requests(pages, "league_pages", standings_path(F.col("league_id"), F.col("page")))


def squad_requests(landed: Landed, answers: DataFrame, g: int) -> DataFrame:
    """Requests for the squad of every member, new members included."""
    new = answers.where("source = 'league_pages'").select(*landed.pages.columns)
    managers = (
        D.league_members(landed.pages.unionByName(new)).groupBy("manager_id").agg(F.min("league_id").alias("league_id"))
    )
    held = landed.squads.where(F.col("period") == g).groupBy("manager_id").agg(F.max("snapshot_seq").alias("held"))
    squads = managers.join(held, "manager_id", "left").select(
        "manager_id",
        "league_id",
        F.lit(g).alias("period"),
        (F.coalesce("held", F.lit(0)) + 1).alias("snapshot_seq"),
    )
    return _requests(squads, "squad_payloads", squad_request_path(F.col("manager_id"), F.col("period").cast("bigint")))


def land_answers(answers: DataFrame, landed: Landed, landed_dir: str) -> None:
    """Add answers to the landed tables below ``landed_dir``, one new file
    set per table, in the columns that each table declares."""
    run = uuid.uuid4().hex
    last_id = landed.squads.agg(F.max("request_id")).first()[0] or 0
    numbered = answers.withColumn("request_id", F.monotonically_increasing_id() + last_id + 1)
    for source, schema in SCHEMAS.items():
        rows = conform(numbered.where(F.col("source") == source), schema)
        rows.write.parquet(os.path.join(landed_dir, f"{source}-{run}.parquet"))


def next_gameweek(landed: Landed) -> int:
    """The first gameweek that is not released."""
    return len(released_periods(landed.fixtures)) + 1  # released gameweeks count from 1 without a gap


def poll_matches(landed: Landed, service: Service, work_dir: str, landed_dir: str, g: int) -> DataFrame:
    """Requests only the matches of a gameweek and lands the answer below
    ``landed_dir``; returns it."""
    found = land_payloads(service(match_requests(landed, g)), os.path.join(work_dir, "matches"))
    land_answers(found, landed, landed_dir)
    return found.select(*ANSWER_COLUMNS)


def collect_gameweek(landed: Landed, service: Service, work_dir: str, landed_dir: str, g: int | None = None) -> DataFrame:
    """Make every request that gameweek ``g`` needs (by default the first
    one that is not released) and land the answers below ``landed_dir``.

    Answers are stored below ``work_dir``, a new folder, as they come.
    Returns one row per request, errors included.
    """
    g = next_gameweek(landed) if g is None else g
    matches = poll_matches(landed, service, work_dir, landed_dir, g)
    return matches.unionByName(collect_results(landed, service, work_dir, landed_dir, g))


def collect_results(landed: Landed, service: Service, work_dir: str, landed_dir: str, g: int) -> DataFrame:
    """Every request that a finished gameweek needs beside its matches."""
    pages = page_requests(landed)
    steps = [land_payloads(service(gameweek_requests(landed, g).unionByName(pages)), os.path.join(work_dir, "step-0"))]
    while True:
        # One step follows each league that has grown by one more page.
        more = next_page_requests(steps[-1], reduce(DataFrame.unionByName, steps))
        found = land_payloads(service(more), os.path.join(work_dir, f"step-{len(steps)}"))
        if found.isEmpty():
            break
        steps.append(found)
    answers = reduce(DataFrame.unionByName, steps)
    squads = land_payloads(service(squad_requests(landed, answers, g)), os.path.join(work_dir, "squads"))
    answers = answers.unionByName(squads)
    land_answers(answers, landed, landed_dir)
    return answers.select(*ANSWER_COLUMNS)
