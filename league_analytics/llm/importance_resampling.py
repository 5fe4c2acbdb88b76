"""Documents drawn so that they resemble a target text collection.

Every text is seen as a bag of hashed word n-grams.  A document weighs the
more, the more frequent its n-grams are in the target compared with all
documents; noise that depends on its key alone turns the highest weights
into a draw without replacement.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.llm.batches import by_bytes, texts
from league_analytics.llm.decontamination import words
from league_analytics.llm.stored import stored
from league_analytics.operators.standings import league_rank


def resample(
    docs: DataFrame,
    target: DataFrame,
    longest: int = 1,
    buckets: int = 10_000,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every
    row of ``docs``; ``target`` has a column ``text``.

    Features are all runs of 1 to ``longest`` consecutive words.  ``percent``
    percent of the documents with at least ``min_words`` words are drawn:
    those with the highest scores, ranked from 1, equal scores by ascending
    key.  Others have no rank.

    A null text, or one without words, has no features and a weight of 0.
    Rows without a key have no score and are never drawn, though they count
    as documents.  Repeated rows stay and are ranked one after the other.
    An empty target is like one that holds every bucket equally often.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    bags = stored(_bags(rows, longest, buckets), "features")
    wanted = _bags(target.select(F.lit(None).cast("long").alias("key"), F.col("text").alias("text")), longest, buckets)
    gains = bucket_gains(_totals(bags, buckets), _totals(wanted, buckets))

    scored = bags.mapInArrow(_score(gains, seed), "key long, n_words long, n_features long, weight long, score long")
    scored = stored(scored.withColumn("drawn_from", F.when(F.col("n_words") >= min_words, F.col("score"))), "scores")
    draw = percent * scored.where(F.col("n_words") >= min_words).count() // 100
    # Rows that take no part have no score here, so they come last.
    ranked = league_rank(scored.withColumn("tie", F.coalesce("key", F.lit(0))), [], score="drawn_from", tie="tie")
    rank = F.when(F.col("drawn_from").isNotNull() & (F.col("Rank") <= draw), F.col("Rank"))
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", rank.alias("rank"))


def ngrams(text: str, size: int) -> Iterator[bytes]:
    """The runs of ``size`` consecutive words of ``text``.

    Separators become single spaces; then matches that may overlap, but
    begin and end at word boundaries, are the runs."""
    spaced = b" ".join(words(text))
    for found in _runs(size).finditer(spaced, overlapped=True):
        yield found[0]


def _runs(size: int) -> regex.Pattern:
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (size - 1))


def _bags(rows: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``key``, ``n_words`` and the bucket of every feature, as 32-bit
    numbers in ``features``."""

    def hashed(text: str) -> list[np.ndarray]:
        return [np.fromiter(map(crc32, ngrams(text, size)), np.uint32) % np.uint32(buckets) for size in range(1, longest + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                found = [hashed(one) for one in texts(part)]
                columns = [
                    part.column("key"),
                    pa.array([len(sizes[0]) for sizes in found], pa.int64()),
                    pa.array([np.concatenate(sizes).tobytes() for sizes in found], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n_words", "features"])

    return rows.mapInArrow(run, "key long, n_words long, features binary")


def _numbers(features: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(features.as_buffer(), np.uint32)


def _totals(bags: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds.  Every task counts its own, and
    only these counts are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch.column("features"):
                held += np.bincount(_numbers(features), minlength=buckets)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(held[used])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in bags.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which the logarithm of a bucket's share in ``target``
    exceeds that in ``source``, each count raised by one."""
    all_source, all_target, size = float(source.sum()), float(target.sum()), len(source)
    ratios = ((target + 1.0) * (all_source + size)) / ((source + 1.0) * (all_target + size))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def noise(seed: int, key: int) -> int:
    """Thousandths of a Gumbel variable that depends on ``key`` alone."""
    drawn = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def _score(gains: np.ndarray, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [_numbers(features) for features in batch.column("features")]
            weights = [int(gains[bag].sum()) // len(bag) if len(bag) else 0 for bag in bags]
            keys = batch.column("key").to_pylist()
            scores = [None if key is None else weight + noise(seed, key) for key, weight in zip(keys, weights, strict=True)]
            columns = [batch.column("key"), batch.column("n_words"), *(pa.array(one, pa.int64()) for one in (map(len, bags), weights, scores))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_words", "n_features", "weight", "score"])

    return run
