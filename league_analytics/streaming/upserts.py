"""Keyed tables kept current by streams of landed payloads.

* squads: one gameweek-history row per (manager, gameweek), from the landing
  with the highest (snapshot_seq, request_id);
* live statistics: the player rows of each gameweek's body with the highest
  snapshot_seq;
* league members: one row per (league, manager), named as in the latest
  crawl.

Each micro-batch is decoded once and stores the latest row of every key it
holds in a folder of its own; readers take the latest row per key over all
folders.  So a small batch writes little, no stored row is ever rewritten,
and a batch that is replayed after a crash only replaces its own folder.
Which row is the latest depends on the rows alone, so replays, repeats and
late files change nothing that they should not.  Invalid bodies go to a
quarantine folder of the batch.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from league_analytics.plans import storage
from league_analytics.sources import dimensions as D
from league_analytics.sources.landed import stream_landed
from league_analytics.sources.squads import HISTORY_FIELDS, chip, with_validity
from league_analytics.sources.validate import rejects, rejects_of

# Landed files that one micro-batch reads at most; a backlog takes several.
FILES_PER_BATCH = 1000

HISTORY_COLUMNS = ("manager_id", "period", "chip", *HISTORY_FIELDS, "snapshot_seq", "fetched_at")
SQUAD_TABLE = (
    "manager_id bigint, period bigint, chip string, "
    + ", ".join(f"{f} bigint" for f in HISTORY_FIELDS)
    + ", snapshot_seq bigint, fetched_at timestamp, request_id bigint"
)
LIVE_TABLE = f"period bigint, snapshot_seq bigint, fetched_at timestamp, elements {D.ELEMENTS_TYPE}"
STATS_COLUMNS = ("id", "gameweek", *D.INT_STATS, "in_dreamteam", *D.METRICS, "snapshot_seq")
MEMBERS_TABLE = (
    "league_id bigint, manager_id bigint, entry_name string, player_name string, "
    "snapshot_seq bigint, fetched_at timestamp, page bigint"
)


def _latest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order``."""
    return df.groupBy(*keys).agg(F.max_by(F.struct(*df.columns), F.struct(*order)).alias("r")).select("r.*")


def _store(rows: DataFrame, root: str, name: str, schema: str, batch: str) -> None:
    storage.write_snapshot(storage.conform(rows, schema), os.path.join(root, name, f"batch={batch}"))


def _stored(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    return storage.read_folder(spark, os.path.join(root, name), schema).drop("batch")


def _quarantine(rejected: DataFrame, source: str, root: str, batch: str) -> None:
    storage.write_snapshot(rejected, os.path.join(root, "quarantine", source, f"batch={batch}"))


def run_upserts(
    spark: SparkSession, data_dir: str, source: str, merge: Callable[[DataFrame, str, str], None], root: str, checkpoint: str
) -> None:
    """Merge every landing since the last run.  Batches are named after the
    checkpoint too, as each checkpoint counts its batches from zero."""
    run = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    query = (
        stream_landed(spark, data_dir, source, FILES_PER_BATCH)
        .writeStream.foreachBatch(lambda df, batch_id: merge(df, root, f"{run}-{batch_id}"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ------------------------------------------------------------------ squads


def merge_squads(landed: DataFrame, root: str, batch: str) -> None:
    # Bodies and picks are most of a squad; after decoding, only those of
    # rejected rows are needed.
    rejected = lambda name: F.when(~F.col("valid"), F.col(name)).alias(name)
    keys = [name for name in landed.columns if name != "body"]
    parsed = with_validity(landed).select(
        *keys, "valid", chip().alias("chip"), F.col("doc.entry_history").alias("history"), rejected("body"), rejected("doc")
    ).persist()
    try:
        _quarantine(rejects_of(parsed, "squad_payloads"), "squad_payloads", root, batch)
        rows = parsed.where("valid").select(
            "manager_id",
            "period",
            "chip",
            *[F.col(f"history.{f}").alias(f) for f in HISTORY_FIELDS],
            "snapshot_seq",
            "fetched_at",
            "request_id",
        )
        _store(_latest(rows, ["manager_id", "period"], ["snapshot_seq", "request_id"]), root, "squads", SQUAD_TABLE, batch)
    finally:
        parsed.unpersist()


def run_squad_upsert_stream(spark: SparkSession, data_dir: str, root: str, checkpoint: str) -> None:
    run_upserts(spark, data_dir, "squad_payloads", merge_squads, root, checkpoint)


def read_squads(spark: SparkSession, root: str) -> DataFrame:
    """The keyed squad table, as gameweek-history rows."""
    stored = _stored(spark, root, "squads", SQUAD_TABLE)
    return _latest(stored, ["manager_id", "period"], ["snapshot_seq", "request_id"]).select(*HISTORY_COLUMNS)


# -------------------------------------------------------------- live stats


def merge_live(landed: DataFrame, root: str, batch: str) -> None:
    _quarantine(rejects(landed, "live_payloads"), "live_payloads", root, batch)
    _store(D.current_live(landed), root, "live_stats", LIVE_TABLE, batch)


def run_live_stats_upsert_stream(spark: SparkSession, data_dir: str, root: str, checkpoint: str) -> None:
    run_upserts(spark, data_dir, "live_payloads", merge_live, root, checkpoint)


def read_live_stats(spark: SparkSession, root: str) -> DataFrame:
    """The current statistics row of every player and gameweek."""
    current = _latest(_stored(spark, root, "live_stats", LIVE_TABLE), ["period"], ["snapshot_seq"])
    return D.stats_rows(current).select(*STATS_COLUMNS)


def stored_gameweeks(spark: SparkSession, root: str) -> DataFrame:
    """The gameweeks with statistics, as ``gameweek``."""
    return _stored(spark, root, "live_stats", LIVE_TABLE).select(F.col("period").alias("gameweek")).distinct()


# ----------------------------------------------------------------- members


def merge_members(landed: DataFrame, root: str, batch: str) -> None:
    parsed = D.pages_parsed(landed).withColumn("body", F.when(~F.col("valid"), F.col("body"))).persist()
    try:
        _quarantine(rejects_of(parsed, "league_pages"), "league_pages", root, batch)
        _store(D.member_listings_best(D.listings_of(parsed)), root, "members", MEMBERS_TABLE, batch)
    finally:
        parsed.unpersist()


def run_league_members_stream(spark: SparkSession, data_dir: str, root: str, checkpoint: str) -> None:
    run_upserts(spark, data_dir, "league_pages", merge_members, root, checkpoint)


def read_members(spark: SparkSession, root: str) -> DataFrame:
    """The member list of every league."""
    stored = _stored(spark, root, "members", MEMBERS_TABLE)
    return D.member_listings_best(stored).select("league_id", "manager_id", "entry_name", "player_name")
