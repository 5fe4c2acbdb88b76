"""Gameweek-partitioned storage with atomic replacement.

A table or report lives in the folder ``<root>/<name>``.  Every write puts
its files into a new subfolder ``run=<id>/period=<g>`` and then adds a
version: a small list that names, for each gameweek, the run that holds its
rows.  Readers take the latest version.  So a writer that stops at any point
leaves the old gameweek or the new one, never a mix or a gap, and a reader
that has begun keeps its files.  Several gameweeks switch together.

Files that no version names any more stay until ``superseded`` lists them
for the cluster's own clean-up.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from league_analytics.plans import files

PARTITION = "period"
_VERSIONS = "_versions"
# Writers that change one table at once before a commit gives up.
_COMMIT_TRIES = 100


class Stored(NamedTuple):
    """What a version says of one gameweek: the run that holds its rows
    (None when there are none), their number, and a mark of the data that
    they were made from."""

    run: str | None
    rows: int
    mark: str = ""


Version = dict[int, Stored]


def _struct(spark: SparkSession, schema: str | StructType) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def conform(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Columns of ``schema`` in its order, cast to its types."""
    st = _struct(df.sparkSession, schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])


def table_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


# ---------------------------------------------------------------- versions


def _numbers(spark: SparkSession, root: str, name: str) -> list[int]:
    found = files.names(spark, os.path.join(table_dir(root, name), _VERSIONS))
    return sorted(int(one.removesuffix(".json")) for one in found if one.endswith(".json"))


def _version_path(root: str, name: str, number: int) -> str:
    return os.path.join(table_dir(root, name), _VERSIONS, f"{number:012d}.json")


def _read_version(spark: SparkSession, root: str, name: str, number: int) -> Version:
    content = json.loads(files.read_text(spark, _version_path(root, name, number)))
    return {int(period): Stored(*entry) for period, entry in content.items()}


def current(spark: SparkSession, root: str, name: str) -> Version:
    """The latest version of a table; empty when nothing was ever stored."""
    numbers = _numbers(spark, root, name)
    return _read_version(spark, root, name, numbers[-1]) if numbers else {}


def commit(spark: SparkSession, root: str, name: str, entries: Version) -> None:
    """Adds a version in which ``entries`` replace the same gameweeks; other
    gameweeks stay as they are, whoever has changed them meanwhile."""
    for _ in range(_COMMIT_TRIES):
        numbers = _numbers(spark, root, name)
        before = _read_version(spark, root, name, numbers[-1]) if numbers else {}
        content = json.dumps(dict(sorted((before | entries).items())))
        if files.put_new(spark, _version_path(root, name, numbers[-1] + 1 if numbers else 1), content):
            return
    raise RuntimeError(f"other writers kept changing {name}")


def superseded(spark: SparkSession, root: str, name: str, keep: int = 1) -> list[str]:
    """Folders of gameweeks that none of the last ``keep`` versions names."""
    numbers = _numbers(spark, root, name)
    folders = lambda some: {_folder(root, name, g, entry) for n in some for g, entry in _read_version(spark, root, name, n).items() if entry.run}
    return sorted(folders(numbers[:-keep]) - folders(numbers[-keep:]))


def _folder(root: str, name: str, period: int, entry: Stored) -> str:
    return os.path.join(table_dir(root, name), f"run={entry.run}", f"{PARTITION}={period}")


# ------------------------------------------------------------------ writing


def gathered(df: DataFrame) -> DataFrame:
    """``df`` with the rows of a gameweek together, in evenly sized parts.

    Without this, every task writes a file into every gameweek it holds rows
    for; rebalancing lets adaptive execution coalesce small partitions and
    split large ones."""
    return df.hint("rebalance", PARTITION).sortWithinPartitions(PARTITION)


def stage(
    df: DataFrame, root: str, name: str, periods: Iterable[int], schema: str | StructType, is_gathered: bool = False
) -> Version:
    """Writes the rows of ``df`` in ``periods`` to files that no reader sees
    before they are committed.  ``is_gathered`` says that ``df`` was made from
    ``gathered`` rows, which then aren't shuffled again."""
    periods = sorted({int(p) for p in periods})
    if not periods:
        return {}
    rows = conform(df, schema).where(F.col(PARTITION).isin(periods))
    if len(periods) > 1 and not is_gathered:
        rows = gathered(rows)
    run = f"r{uuid.uuid4().hex}"
    # Rows per partition are observed while writing: no second pass.
    seen = Observation(f"rows-{name}-{run}")
    observed = rows.observe(seen, *[F.count_if(F.col(PARTITION) == p).alias(str(p)) for p in periods])
    observed.write.partitionBy(PARTITION).parquet(os.path.join(table_dir(root, name), f"run={run}"))
    counts = {p: int(seen.get.get(str(p)) or 0) for p in periods}
    return {p: Stored(run if n else None, n) for p, n in counts.items()}


def write_periods(
    df: DataFrame, root: str, name: str, periods: Iterable[int], schema: str | StructType, is_gathered: bool = False
) -> dict[int, int]:
    """Replace gameweeks ``periods`` of table ``name`` with the rows of
    ``df``, which carries the column ``period``; rows of other gameweeks are
    ignored, and one without rows is cleared.  Returns the number of rows now
    stored per gameweek."""
    staged = stage(df, root, name, periods, schema, is_gathered)
    if staged:
        commit(df.sparkSession, root, name, staged)
    return {p: entry.rows for p, entry in staged.items()}


def write_partition(df: DataFrame, root: str, name: str, period: int, schema: str | StructType) -> int:
    """Replace one gameweek; an empty ``df`` clears it."""
    return write_periods(df.withColumn(PARTITION, F.lit(int(period)).cast("bigint")), root, name, [period], schema)[int(period)]


# ------------------------------------------------------------------ reading


def read_version(spark: SparkSession, root: str, name: str, schema: str | StructType, version: Version) -> DataFrame:
    """The rows that a version names, with the declared schema: files are
    never sampled for types, and a filter on ``period`` prunes folders."""
    st = _struct(spark, schema)
    folders = [_folder(root, name, period, entry) for period, entry in sorted(version.items()) if entry.run]
    if not folders:
        return spark.createDataFrame([], st)
    return spark.read.schema(st).option("basePath", table_dir(root, name)).parquet(*folders).select(*st.names)


def read_season(spark: SparkSession, root: str, name: str, schema: str | StructType) -> DataFrame:
    """Every stored gameweek of a table; no rows when nothing is stored."""
    return read_version(spark, root, name, schema, current(spark, root, name))


def read_partition(spark: SparkSession, root: str, name: str, period: int, schema: str | StructType) -> DataFrame:
    """One stored gameweek; no rows when it was never written."""
    return read_season(spark, root, name, schema).where(F.col(PARTITION) == int(period))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """``period``, ``rows_removed`` and ``rows_added`` of every gameweek in
    which two states of a table differ.  Repeated rows count as often as
    their number differs, and NULLs are equal.

    Rows are compared by 128 bits of hashes, so that only these are shuffled
    and not every column of both states."""
    signed = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    # A hash passes over NULLs, so it also needs to know where they are.
    values, gaps = [F.col(name) for name in before.columns], [F.col(name).isNull() for name in before.columns]
    return (
        signed.select(PARTITION, F.xxhash64(*values, *gaps).alias("_row"), F.xxhash64(F.lit(1), *gaps, *values).alias("_check"), "_n")
        .groupBy(PARTITION, "_row", "_check")
        .agg(F.sum("_n").alias("_n"))
        .where("_n != 0")
        .groupBy(PARTITION)
        .agg(F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("rows_removed"), F.sum(F.greatest("_n", F.lit(0))).alias("rows_added"))
    )


# ------------------------------------------------- folders without versions


def read_folder(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Every file below a folder; no rows when there is no such folder."""
    st = _struct(spark, schema)
    try:
        return spark.read.schema(st).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], st)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned dataset as a whole."""
    df.write.mode("overwrite").parquet(path)


# ------------------------------------------------------------------ catalog


def publish_tables(spark: SparkSession, root: str, tables: dict[str, str]) -> DataFrame:
    """Publish stored season tables as named catalog tables, replacing any
    earlier version whole; returns each table's row and gameweek counts.

    No row is copied: the catalog's partitions point to the stored
    gameweeks, so a filter on ``period`` reads only the gameweeks it needs.
    """
    out = []
    for name, schema in tables.items():
        version = {period: entry for period, entry in current(spark, root, name).items() if entry.run}
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} is a table that holds its own rows; drop it first")
            spark.sql(f"DROP TABLE `{name}`")
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in _struct(spark, schema).fields)
        spark.sql(f"CREATE TABLE `{name}` ({columns}) USING parquet PARTITIONED BY ({PARTITION}) LOCATION '{table_dir(root, name)}'")
        if version:
            parts = " ".join(f"PARTITION ({PARTITION} = {p}) LOCATION '{_folder(root, name, p, entry)}'" for p, entry in version.items())
            spark.sql(f"ALTER TABLE `{name}` ADD {parts}")
        out.append((name, sum(entry.rows for entry in version.values()), len(version)))
    return spark.createDataFrame(out, "table_name string, row_count bigint, periods bigint")
