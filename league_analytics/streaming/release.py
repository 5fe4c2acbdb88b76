"""Release stream: emit each gameweek once, in order, when it completes.

Match polls arrive as a file stream.  Each poll is reduced in the JVM to
``(period, snapshot_seq, fetched_at, valid, completed)``; only those five
small columns reach Python.  A stateful function keeps, per season:

* the cursor, the next gameweek to release (initially 1);
* how many gameweeks were released so far;
* for gameweeks at or after the cursor, the status of their latest valid
  poll.

Polls are applied in ``fetched_at`` order.  After each one, the cursor
advances over every complete gameweek.  State lives in the checkpoint,
so a restart resumes the cursor and a replayed poll changes nothing
(a poll only replaces a status with a higher ``snapshot_seq``).  There is
no timeout: a gameweek that never finishes simply holds back the rest.

The key is the season: polls are a fixed-size stream of a few per
gameweek per day, so one state per season is small by construction.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from league_analytics.sources.dimensions import fixtures_parsed
from league_analytics.sources.landed import stream_landed

STATE_SCHEMA = "cursor long, released long, periods array<long>, seqs array<long>, complete array<boolean>"
RELEASE_SCHEMA = "season string, period long, release_order long"


def poll_status(fixture_payloads: DataFrame, season: str = "season") -> DataFrame:
    """Each landed poll as (season, period, snapshot_seq, fetched_at,
    valid, completed)."""
    parsed = fixtures_parsed(fixture_payloads)
    done = F.forall("doc", lambda m: F.coalesce(m.finished, F.lit(False)))
    return parsed.select(
        F.lit(season).alias("season"),
        "period",
        "snapshot_seq",
        "fetched_at",
        F.col("valid"),
        F.coalesce(done, F.lit(False)).alias("completed"),
    )


def advance(key: tuple, polls: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply a batch of polls to one season's cursor; yield releases."""
    if state.exists:
        cursor, released, periods, seqs, complete = state.get
        status = {int(p): (int(s), bool(c)) for p, s, c in zip(periods, seqs, complete)}
    else:
        cursor, released, status = 1, 0, {}
    batch = pd.concat(list(polls), ignore_index=True)
    batch = batch[batch["valid"].astype(bool)].sort_values(["fetched_at", "period", "snapshot_seq"], kind="stable")
    out = []
    for period, seq, completed in zip(batch["period"], batch["snapshot_seq"], batch["completed"]):
        period, seq = int(period), int(seq)
        if period < cursor:
            continue
        held = status.get(period)
        if held is None or seq > held[0]:
            status[period] = (seq, bool(completed))
        while status.get(cursor, (None, False))[1]:
            released += 1
            out.append((cursor, released))
            status.pop(cursor, None)
            cursor += 1
    keep = sorted(p for p in status if p >= cursor)
    state.update((cursor, released, keep, [status[p][0] for p in keep], [status[p][1] for p in keep]))
    yield pd.DataFrame(
        {
            "season": [key[0]] * len(out),
            "period": [p for p, _ in out],
            "release_order": [r for _, r in out],
        },
        columns=["season", "period", "release_order"],
    )


def release_stream(polls: DataFrame) -> DataFrame:
    """Streaming releases (season, period, release_order) from a stream of
    landed match polls."""
    return poll_status(polls).groupBy("season").applyInPandasWithState(
        advance,
        outputStructType=RELEASE_SCHEMA,
        stateStructType=STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def run_release_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str) -> None:
    """Process every poll landed so far into a Parquet release log (an
    exactly-once file sink) and stop."""
    query = (
        release_stream(stream_landed(spark, data_dir, "fixture_payloads"))
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_releases(spark: SparkSession, out_dir: str) -> DataFrame:
    """The release log: one row per released gameweek."""
    return spark.read.schema(RELEASE_SCHEMA).parquet(out_dir).select("period", "release_order")
