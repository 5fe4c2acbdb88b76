"""Joins by a key whose groups may have any size, worked on in blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(left: DataFrame, right: DataFrame, on: str, by: str, rows: int) -> tuple[DataFrame, DataFrame]:
    """Both frames with ``left_block`` and ``right_block``.

    Each side of a group is cut by the hash of ``by`` into blocks of about
    ``rows`` rows, and copied once for every block of the other side.  So
    every pair of rows of a group meets in exactly one pair of blocks, and
    no task holds a whole group.
    """

    def blocks(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy(on).agg(F.ceil(F.count("*") / rows).cast("int").alias(name))

    # Of its own columns, or a table could not be grouped beside itself.
    left = left.select(*(F.col(name).alias(name) for name in left.columns))
    counts = blocks(left, "left_blocks").join(blocks(right, "right_blocks"), on)
    own = lambda count: F.pmod(F.xxhash64(by), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    return (
        left.join(counts, on).withColumn("left_block", own("left_blocks")).withColumn("right_block", every("right_blocks"))
        .drop("left_blocks", "right_blocks"),
        right.join(counts, on).withColumn("right_block", own("right_blocks")).withColumn("left_block", every("left_blocks"))
        .drop("left_blocks", "right_blocks"),
    )
