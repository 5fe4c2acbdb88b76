"""Completion gating: which gameweeks may be processed.

A gameweek is complete when every match of its latest valid poll is
finished (an empty match list is complete; an unknown ``finished`` is
not).  Gameweeks are released in order: a gap or an unfinished gameweek
holds back itself and everything after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from league_analytics.sources.dimensions import current_polls


def gameweek_completed(fixture_payloads: DataFrame) -> DataFrame:
    """Per period with a valid poll: whether all its matches finished."""
    done = F.forall("matches", lambda m: F.coalesce(m.finished, F.lit(False)))
    return current_polls(fixture_payloads).select(
        "period", F.coalesce(done, F.lit(False)).alias("completed"), "snapshot_seq"
    )


def ready_from_completed(completed: DataFrame) -> DataFrame:
    """Released gameweeks from per-period completion flags.

    The complete periods 1, 2, 3, ... are released up to the first one
    that is missing or incomplete: a complete period ``g`` is released
    exactly when it is the ``g``-th complete period counting from 1.  The
    input has one row per gameweek of a season, so the unpartitioned
    window runs over a few dozen rows.
    """
    order = Window.orderBy("period")
    return (
        completed.where(F.col("completed") & (F.col("period") >= 1))
        .select("period")
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") == F.col("period"))
        .select("period")
    )


def ready_gameweeks(fixture_payloads: DataFrame) -> DataFrame:
    """Gameweeks that may be processed, in order from gameweek 1."""
    return ready_from_completed(gameweek_completed(fixture_payloads))


def released_periods(fixture_payloads: DataFrame) -> list[int]:
    """The released gameweeks as a sorted list of ints.

    A season has a few dozen gameweeks, so the list is a small planning
    parameter: it is used to prune partitions and name output periods.
    """
    return sorted(int(r.period) for r in ready_gameweeks(fixture_payloads).collect())
