"""Squad payloads: one manager's picks and gameweek history.

A squad can land many times: once per league that lists the manager,
again on retries, and weeks later on refetches.  The *current* squad of a
(manager, gameweek) is its valid landing with the highest
``snapshot_seq``, then the largest ``request_id``.  It is chosen with one
``max_by`` aggregate.

Picks take many times more memory than a compressed shuffle file shows.  So
what goes on to work on them gets its squads by manager, in partitions of a
bounded number of landings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from league_analytics.functions import payload as P
from league_analytics.operators.joins import by_manager

# Keys of the gameweek history object that the tables expose, in order.
HISTORY_FIELDS = (
    "event",
    "points",
    "total_points",
    "bank",
    "value",
    "event_transfers",
    "event_transfers_cost",
    "points_on_bench",
    "banked_transfers",
)
HISTORY_TYPE = "struct<" + ", ".join(f"{f}:bigint" for f in HISTORY_FIELDS) + ">"
PICKS_TYPE = (
    "array<struct<element:bigint, position:bigint, multiplier:bigint, "
    "is_captain:boolean, is_vice_captain:boolean>>"
)


# The chip is a VARIANT: a null is told from a missing key.
SQUAD_FIELDS = f"active_chip:variant, entry_history:{HISTORY_TYPE}, picks:{PICKS_TYPE}"
PICK_KEYS = ("element", "multiplier")
# Landed squads that one task holds, about.
LANDINGS = 20_000


def _pick_texts() -> Column:
    return F.from_json(F.get_json_object("body", "$.picks"), "array<string>")


def picks_hold_keys(picks: Column) -> Column:
    """Whether every pick is an object with the required keys.  Only squads
    in which one of their values is NULL need a look at the text."""
    filled = F.forall(picks, lambda p: F.coalesce(p.element.isNotNull() & p.multiplier.isNotNull(), F.lit(False)))
    return F.when(filled, True).otherwise(F.forall(_pick_texts(), lambda text: P.has_keys(text, *PICK_KEYS)))


def with_validity(squads: DataFrame) -> DataFrame:
    """Adds ``doc``, the decoded body, and ``valid``: an object with
    ``active_chip`` (null allowed), an ``entry_history`` object and an array
    ``picks`` of objects that hold an element and a multiplier."""
    parsed = P.with_object(squads, SQUAD_FIELDS)
    holds = lambda doc: (
        doc["active_chip"].isNotNull() & doc["entry_history"].isNotNull() & doc["picks"].isNotNull() & picks_hold_keys(doc["picks"])
    )
    # One mention of ``doc``, so that a filter on it decodes the body once.
    return parsed.withColumn("valid", F.coalesce(F.exists(F.array("doc"), holds), F.lit(False)))


def chip() -> Column:
    """The chip of a decoded body, as text."""
    return F.try_variant_get("doc.active_chip", "$", "string")


def squad_fault() -> Column:
    """The first part of an invalid squad that has the wrong shape."""
    doc = F.col("doc")
    bad_pick = F.array_position(F.transform(_pick_texts(), lambda text: P.has_keys(text, *PICK_KEYS)), False)
    return (
        F.when(doc.isNull(), "$")
        .when(doc["active_chip"].isNull(), "$.active_chip")
        .when(doc["entry_history"].isNull(), "$.entry_history")
        .when(bad_pick > 0, F.concat(F.lit("$.picks["), (bad_pick - 1).cast("string"), F.lit("]")))
        .otherwise("$.picks")
    )


def _in_periods(df: DataFrame, periods: Iterable[int] | None) -> DataFrame:
    if periods is None:
        return df
    return df.where(F.col("period").isin([int(p) for p in periods]))


def current_squad_rows(squads: DataFrame, periods: Iterable[int] | None = None, with_picks: bool = True, together: bool = False) -> DataFrame:
    """One row per (manager_id, period) with at least one valid landing:
    the chosen landing's keys, its decoded chip, history and picks, and
    ``landings``, the number of rows landed for the pair.  The picks are
    most of a squad; ``with_picks=False`` keeps them out of the shuffle.
    ``together=True`` keeps a manager's squads in one partition, so that
    later steps by manager need no shuffle of the single picks."""
    # The request keys are never null; saying so up front keeps every
    # consumer's plan of this aggregate identical, so a query that reads
    # it twice (picks and history) shares one shuffle instead of decoding
    # the bodies twice.
    keyed = _in_periods(squads, periods).where(F.col("manager_id").isNotNull() & F.col("period").isNotNull())
    parsed = with_validity(keyed)
    chosen = F.struct(
        F.col("request_id"),
        F.col("snapshot_seq"),
        F.col("fetched_at"),
        F.col("league_id"),
        chip().alias("chip"),
        F.col("doc.entry_history").alias("history"),
        *([F.col("doc.picks").alias("picks")] if with_picks else []),
    )
    order = F.when(F.col("valid"), F.struct("snapshot_seq", "request_id"))
    rows = parsed.select("manager_id", "period", F.when(F.col("valid"), chosen).alias("squad"), order.alias("order"))
    if together:
        rows = by_manager(rows, keyed.count(), LANDINGS)
    return (
        rows.groupBy("manager_id", "period")
        .agg(F.count(F.lit(1)).alias("landings"), F.max_by("squad", "order").alias("cur"))
        .where(F.col("cur").isNotNull())
        .select("manager_id", "period", "landings", "cur.*")
    )


def current_squads(squads: DataFrame) -> DataFrame:
    """Which landing is current for each manager and gameweek, and how
    many landings it was chosen from."""
    return current_squad_rows(squads).select(
        "manager_id", "period", "request_id", "snapshot_seq", "fetched_at", "landings"
    )


def picks_of(current: DataFrame) -> DataFrame:
    """Current squads to one row per pick, repeats kept."""
    return current.select(
        "manager_id", "period", "snapshot_seq", F.explode("picks").alias("p")
    ).select(
        "manager_id",
        "period",
        F.col("p.element").alias("element"),
        F.col("p.position").alias("slot"),
        F.col("p.multiplier").alias("multiplier"),
        F.col("p.is_captain").alias("is_captain"),
        F.col("p.is_vice_captain").alias("is_vice_captain"),
        "snapshot_seq",
    )


def picks(squads: DataFrame) -> DataFrame:
    """Every pick of every current squad, in every landed gameweek."""
    return picks_of(current_squad_rows(squads))


def history_of(current: DataFrame) -> DataFrame:
    """Current squads to one gameweek-history row each."""
    return current.select(
        "manager_id",
        "period",
        "chip",
        *[F.col(f"history.{f}").alias(f) for f in HISTORY_FIELDS],
        "snapshot_seq",
        "fetched_at",
    )


def manager_history(squads: DataFrame) -> DataFrame:
    """Gameweek history and chip of every current squad."""
    return history_of(current_squad_rows(squads))
