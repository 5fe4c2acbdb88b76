"""Intermediate tables that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.plans.workspace import fresh_dir

# Rows of a key column that every task may hold in memory.
HELD_KEYS = 4_000_000


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written below the shared checkpoint folder and read again:
    its lineage is cut, and a lost executor costs no recomputation."""
    folder = fresh_dir(frame.sparkSession, label)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def held_if_small(keys: DataFrame, max_rows: int = HELD_KEYS) -> DataFrame:
    """A stored table of keys, marked for a broadcast when it has at most
    ``max_rows`` rows; a larger one is joined by shuffle, with the same
    result."""
    return F.broadcast(keys) if keys.count() <= max_rows else keys
