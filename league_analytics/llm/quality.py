"""Quality of texts by the votes of labelled neighbours.

Texts are compared in a latent space: the leading directions of a sample's
weighted byte n-gram counts.  The labelled vectors are few enough for every
task to hold, so each document is compared with all of them, in blocks, and
the labels of the nearest count by their similarity.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.llm.batches import by_bytes, texts
from league_analytics.llm.samples import sample_by_label

# Labelled texts of each label that vote.
SAMPLE_PER_LABEL = 1_500
# Hashed n-gram counts of a text, and directions of the latent space.
FEATURES, DIRECTIONS = 4_096, 48
# Features that show repeated words; several, as n-grams outnumber them.
REPEATED = slice(0, 16)
# Neighbours that vote, and how fast a vote fades with distance.
VOTERS, SHARPNESS = 25, 8
# Texts whose counts lie in memory together.
_BLOCK = 256


class Voters(NamedTuple):
    """The latent space and the labelled vectors in it."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> Voters | None:
        """Learns from the n-gram counts of labelled texts; None when there
        are none."""
        if not len(counts):
            return None
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = _unit(np.log1p(counts) * weights)
        # Leading right singular vectors, by repeated projection.
        basis = np.random.default_rng(3).standard_normal((min(DIRECTIONS, len(counts)), FEATURES)).astype(np.float32)
        for _ in range(6):
            basis = np.linalg.qr((weighted.T @ (weighted @ basis.T)))[0].T
        return cls(weights, basis.T, _unit(weighted @ basis.T), labels.astype(np.float32))

    def scores(self, batch: list[str]) -> np.ndarray:
        """The share of label 1 in the votes for each text."""
        found = [self._scores(ngram_counts(batch[at : at + _BLOCK])) for at in range(0, len(batch), _BLOCK)]
        return np.concatenate(found) if found else np.zeros(0)

    def _scores(self, counts: np.ndarray) -> np.ndarray:
        vectors = _unit(_unit(np.log1p(counts) * self.weights) @ self.directions)
        cosines = vectors @ self.vectors.T
        if cosines.shape[1] > VOTERS:
            least = np.partition(cosines, -VOTERS, axis=1)[:, -VOTERS, None]
            cosines = np.where(cosines >= least, cosines, 0)
        votes = np.maximum(cosines, 0).astype(np.float64) ** SHARPNESS
        # A little of every label decides for texts that resemble nothing.
        return (votes @ self.labels + 5e-7) / (votes.sum(axis=1) + 1e-6)


def quality_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher for texts like those of label
    1) of every row of ``docs``.

    ``labels`` has ``key`` and ``label``, 0 or 1; about
    ``SAMPLE_PER_LABEL`` rows of each are learned from, whatever the size
    of the corpus.  Rows without a label or text teach nothing.  An empty
    or null text scores 0.5, and so does every text when there are no
    labels.  Repeated rows stay.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("key is not null and label in (0, 1)")
    chosen = F.broadcast(sample_by_label(known, "key", "label", SAMPLE_PER_LABEL))
    # Only counts leave the tasks, so long texts cost no more than short ones.
    labelled = rows.join(chosen, "key").where("text != ''").select("key", "label", "text")
    schema = f"key {rows.schema['key'].dataType.simpleString()}, label int, places binary, counts binary"
    found = sorted(labelled.mapInArrow(_counted, schema).collect(), key=lambda row: (row.key, row.label))
    counts = np.zeros((len(found), FEATURES), np.float32)
    for at, row in enumerate(found):
        counts[at, np.frombuffer(row.places, np.uint16)] = np.frombuffer(row.counts, np.float32)
    voters = Voters.fit(counts, np.array([row.label for row in found]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                scores = voters.scores(texts(part)) if voters else np.full(part.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(scores, pa.float64())], ["key", "score"])

    schema = f"key {rows.schema['key'].dataType.simpleString()}, score double"
    return rows.mapInArrow(run, schema).select(F.col("key").alias(key), "score")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-gram counts of each text: which are above 0, and their values."""
    for batch in batches:
        for part in by_bytes(batch, "text"):
            read = texts(part)
            counts = [row for at in range(0, len(read), _BLOCK) for row in ngram_counts(read[at : at + _BLOCK])]
            places = [np.flatnonzero(row) for row in counts]
            columns = [
                pa.array([at.astype(np.uint16).tobytes() for at in places], pa.binary()),
                pa.array([row[at].tobytes() for row, at in zip(counts, places, strict=True)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays([part.column("key"), part.column("label"), *columns], ["key", "label", "places", "counts"])


def ngram_counts(batch: list[str]) -> np.ndarray:
    """Counts of the hashed byte n-grams, of one to three bytes, of each
    text; a word that repeats the one before it counts in ``REPEATED``."""
    raw = [text.encode() for text in batch]
    joined = np.frombuffer(b"".join(raw) + b"\0\0", np.uint8).astype(np.uint32)
    row = np.repeat(np.arange(len(raw), dtype=np.int64) * FEATURES, [len(one) for one in raw])
    counts = np.zeros(len(raw) * FEATURES, np.float32)
    grams = np.zeros(len(row), np.uint32)
    for size in range(3):
        grams = grams * np.uint32(257) + joined[size : size + len(row)] + np.uint32(1)
        places = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
        counts += np.bincount(row + places, minlength=len(counts))
    counts = counts.reshape(len(raw), FEATURES)
    for at, one in enumerate(raw):
        words = one.split()
        counts[at, REPEATED] += sum(map(operator.eq, words, islice(words, 1, None)))
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
