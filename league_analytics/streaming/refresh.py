"""Incremental refresh: build each released gameweek as it is released.

The release stream drives a ``foreachBatch`` sink.  Each micro-batch brings
the stored season up to date with the newly released gameweeks: only squads
of these and of corrected gameweeks are decoded, and every built-in and
declared report that they reach is written.  Rejected squad and statistics
rows of the new gameweeks go to a quarantine folder.  Spark commits the
stream position only after the function returns, and a replay finds the
season up to date, so a crash at any point is repaired by simply running
the stream again.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from league_analytics.plans import backfill, reports, storage, upkeep
from league_analytics.plans.reports import DeclaredReport
from league_analytics.sources.landed import Landed, stream_landed
from league_analytics.sources.validate import rejects
from league_analytics.streaming.release import release_stream


def refresh_batch(
    spark: SparkSession, data_dir: str, root: str, releases: DataFrame, batch_id: int, declared: Sequence[DeclaredReport] = ()
) -> None:
    """Write tables and reports for the gameweeks released in one batch.

    Their reports cover the season so far as its data stands now, late
    corrections to earlier gameweeks included.
    """
    periods = sorted(int(row.period) for row in releases.select("period").collect())
    if not periods:
        return
    landed = Landed.read(spark, data_dir)
    for source, df in (("squad_payloads", landed.squads), ("live_payloads", landed.live)):
        rejected = rejects(df.where(F.col("period").isin(periods)), source)
        storage.write_snapshot(rejected, os.path.join(root, "quarantine", source, f"batch_id={batch_id}"))
    # Releases are consecutive from gameweek 1, so everything up to the
    # newest release is released.
    upkeep.update_season(landed, root, range(1, periods[-1] + 1), declared)


def run_incremental_refresh(
    spark: SparkSession, data_dir: str, root: str, checkpoint: str, declared: Sequence[DeclaredReport] = ()
) -> None:
    """Process every poll landed so far (``availableNow``) and stop."""
    releases = release_stream(stream_landed(spark, data_dir, "fixture_payloads"))
    query = (
        releases.writeStream.foreachBatch(lambda df, batch_id: refresh_batch(spark, data_dir, root, df, batch_id, declared))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def refresh_log(spark: SparkSession, root: str, declared: Sequence[DeclaredReport] = ()) -> DataFrame:
    """What is stored: the row count of every dataset and gameweek."""
    found = [(backfill.tables_root(root), name) for name in backfill.TABLES]
    found += [(reports.reports_root(root), name) for name in (*reports.DEFAULT_REPORTS, *(report.name for report in declared))]
    rows = [(name, g, entry.rows) for folder, name in found for g, entry in storage.current(spark, folder, name).items()]
    return spark.createDataFrame(rows, "dataset string, period bigint, row_count bigint")
