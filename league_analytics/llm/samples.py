"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def sample_by_label(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label at most, chosen by the hash of
    their keys: the same rows in every run, whatever the partitioning."""
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return rows
    bound = F.create_map(*(F.lit(part) for row in counts for part in (row[label], min(_STEPS, _STEPS * most // row["count"]))))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(_STEPS)) < bound[F.col(label)])
