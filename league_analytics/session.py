"""Session settings the jobs are designed for.

Adaptive execution re-plans joins at run time: small sides become
broadcasts, skewed partitions (one very large league) are split, and
small shuffle partitions are coalesced.  Shuffle partitions are sized for
about 128 MB each; a cluster reading a full season sets
``spark.sql.shuffle.partitions`` to a few times its core count and lets
adaptive execution coalesce the rest.  Timestamps are UTC throughout.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "league-analytics", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them.
    Settings a cluster already fixes (master, memory) come from the
    launcher."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
