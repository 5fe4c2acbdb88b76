"""Landed payload tables.

Each landed table holds one HTTP response per row, as it arrived, next to
the request keys that produced it.  They are always read against a
declared schema so that a reader never infers types from the files, and
filters on the key columns reach the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SQUAD_PAYLOADS = (
    "request_id bigint, league_id bigint, manager_id bigint, period bigint, "
    "snapshot_seq bigint, fetched_at timestamp, http_status int, body string"
)
LEAGUE_PAGES = (
    "league_id bigint, page bigint, snapshot_seq bigint, fetched_at timestamp, body string"
)
LIVE_PAYLOADS = "period bigint, snapshot_seq bigint, fetched_at timestamp, body string"
BOOTSTRAP_PAYLOADS = "snapshot_seq bigint, fetched_at timestamp, body string"
FIXTURE_PAYLOADS = "period bigint, snapshot_seq bigint, fetched_at timestamp, body string"

SCHEMAS = {
    "squad_payloads": SQUAD_PAYLOADS,
    "league_pages": LEAGUE_PAGES,
    "live_payloads": LIVE_PAYLOADS,
    "bootstrap_payloads": BOOTSTRAP_PAYLOADS,
    "fixture_payloads": FIXTURE_PAYLOADS,
}

# Partitions from which a scan is left as it is: 8 GB at Spark's default
# partition size.
SMALL_SCAN = 64


def table_path(data_dir: str, name: str) -> str:
    """Everything that belongs to a landed table: a Parquet file or folder
    of its name, and any that loaders add beside it (``<name>-2.parquet``).
    Batch jobs and streams read the same files."""
    return os.path.join(data_dir, f"{name}*.parquet")


def read_landed(spark: SparkSession, name: str, *data_dirs: str) -> DataFrame:
    """One landed table, read with its declared schema; its rows may lie in
    several folders."""
    return spark.read.schema(SCHEMAS[name]).parquet(*(table_path(data_dir, name) for data_dir in data_dirs))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when its files split into fewer
    partitions than that.

    Decoding bodies is the costly step, and a table stored in a few large
    row groups would otherwise decode in a few tasks.  Only scans of fewer
    than ``SMALL_SCAN`` partitions are spread, however many cores there
    are, so the bodies of a large table are never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_SCAN):
        return df.repartition(cores)
    return df


def stream_landed(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """One landed table as a file stream: files that are added to it
    arrive as new micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Landed:
    """The five landed tables of one season."""

    squads: DataFrame
    pages: DataFrame
    live: DataFrame
    bootstrap: DataFrame
    fixtures: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, *data_dirs: str) -> "Landed":
        return cls(
            squads=spread(read_landed(spark, "squad_payloads", *data_dirs)),
            pages=spread(read_landed(spark, "league_pages", *data_dirs)),
            live=spread(read_landed(spark, "live_payloads", *data_dirs)),
            bootstrap=read_landed(spark, "bootstrap_payloads", *data_dirs),
            fixtures=read_landed(spark, "fixture_payloads", *data_dirs),
        )
