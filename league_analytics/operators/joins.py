"""Joins whose keys may be heavily skewed.

League totals are joined back to member rows keyed by league, and one
public league can hold a large share of all members.  Such joins salt the
member side over a fixed number of buckets and replicate the (small,
per-league) totals once per bucket, so a hot league is spread over many
tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets a hot league key is spread over in salted joins.
SALT_BUCKETS = 32


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    spread_by: Column,
    how: str = "inner",
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``small`` (one row per key) to a ``big`` side whose keys may be
    heavily skewed.  ``spread_by`` is a high-cardinality column of ``big``
    (a manager id) that decides each row's bucket."""
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(buckets)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(buckets - 1).cast("bigint"))))
    return salted_big.join(salted_small, [*on, "_salt"], how).drop("_salt")


def by_manager(df: DataFrame, rows: int, most: int) -> DataFrame:
    """``df`` with all rows of a manager in one partition.  ``rows`` is their
    number: partitions hold about ``most`` of them, so a larger table gives
    more tasks, not larger ones.  Small tables are still spread over cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, -(-rows // most), min(cores, -(-4 * rows // most))), "manager_id")


def as_of_join(left: DataFrame, right: DataFrame, time: str, value: str, by: list[str] | None = None) -> DataFrame:
    """``left`` with the ``value`` of ``right`` that held at its ``time``:
    that of the latest row not after it, or of the earliest row when all are
    later.  Among rows of one time the greatest value counts as the latest.

    Both sides are put in one order of time per ``by`` key, in which every
    row of ``left`` looks back for the last value, so nothing is compared
    pair by pair.  Without keys the whole order is one window; use that only
    for a few rows, like the gameweeks of a season.
    """
    by = by or []
    own = F.struct(*left.columns).alias("_row")
    both = left.select(*by, F.col(time).alias("_at"), F.lit(None).cast(right.schema[value].dataType).alias("_value"), own).unionByName(
        right.select(*by, F.col(time).alias("_at"), F.col(value).alias("_value")), allowMissingColumns=True
    )
    order = Window.partitionBy(*by).orderBy("_at", F.col("_row").isNotNull(), "_value")
    earlier = F.last("_value", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    later = F.first("_value", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    return both.withColumn(value, F.coalesce(earlier, later)).where("_row is not null").select("_row.*", value)
