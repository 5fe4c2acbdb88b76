"""Nearest neighbours of vectors over balanced posting lists.

Vectors are filed under the nearest of a few thousand centroids; one near a
boundary is filed under several, so that a search finds it from either
side.  A graph over the centroids, small enough for every task, finds the
lists to file a vector under or to search.  How many lists a search has to
open depends on the vectors and grows with the table, so it is measured:
some searches are also answered by comparing all vectors, and every search
opens as many lists as these need to find their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from league_analytics.llm.blocks import in_blocks
from league_analytics.llm.stored import stored

# Vectors that the centroids are fitted on, and the most centroids.
SAMPLE_ROWS = 20_000
MOST_LISTS = 4_096
# Vectors that a list should hold.
LIST_ROWS = 400
# Rows of a list, and of its searches, that meet in one task.
BLOCK_ROWS = 8_192
# Lists a vector is filed under at most, and how many times the smallest
# distance the others may have.
FILED, FILED_RATIO = 3, 1.15
# Share of the nearest vectors that searches should find, and the searches
# that it is measured on.
RECALL, MEASURED = 0.98, 400
# Neighbours of a centroid in the graph.
DEGREE = 24


def nearest(vectors: DataFrame, is_query: Column, top: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``top`` nearest rows of every row of ``vectors`` that
    ``is_query`` selects: ``query_id``, ``rank`` from 1, ``key`` and
    ``score``, the cosine in double precision.

    Equal scores go to the smaller key.  A row is no neighbour of its own
    key, and rows that repeat a key count once.  Vectors that are null or
    zero, hold null or non-finite numbers or have another length than most
    take no part; without queries or candidates there is no result.  The
    search is approximate, but every score is exact.
    """
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("query"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.where(F.col("key").isNotNull() & usable)
    total, length = rows.agg(F.count("*"), F.mode(F.size("vector"))).head()
    rows = rows.where(F.size("vector") == (length or 0))

    chosen = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < max(1, round((1 << 20) * min(1, SAMPLE_ROWS / max(total, 1))))
    sample = np.array([row.vector for row in rows.where(chosen).select("vector").toLocalIterator()]).reshape(-1, length or 1)
    graph = CentroidGraph.fit(sample, lists=min(MOST_LISTS, -(-total // LIST_ROWS)))

    filed = stored(_with_lists(rows, graph, FILED, FILED_RATIO), "filed")
    opened = stored(_with_lists(rows.where("query"), graph, _lists_to_open(rows, graph, top)), "opened")
    filed, opened = in_blocks(filed, opened, "list", "key", BLOCK_ROWS)
    together = ["list", "left_block", "right_block"]
    found = filed.groupBy(together).cogroup(opened.groupBy(together)).applyInPandas(
        _closest(top), "query_id long, key long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return (
        found.groupBy("query_id", "key").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .select("query_id", "rank", F.col("key").alias(key), "score")
    )


def _lists_to_open(rows: DataFrame, graph: CentroidGraph, top: int) -> int:
    """How many lists a search has to open to find ``RECALL`` of its ``top``
    nearest rows, by a sample of the searches."""
    asked = rows.where("query").select("key", "vector").orderBy(F.xxhash64("key", F.lit(7))).limit(MEASURED).collect()
    if not asked:
        return 1
    searches = np.array([row.key for row in asked]), np.array([row.vector for row in asked])
    near = rows.select("key", "vector").mapInPandas(_places(*searches, graph, top), "search int, key long, score double, place int")
    near = near.groupBy("search", "key").agg(F.max(F.struct("score", "place")).alias("best")).select("search", "key", "best.*")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "key")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    places = [row.place for row in near.select("place").collect()]
    return int(np.quantile(places, RECALL, method="higher")) + 1 if places else 1


def _places(keys: np.ndarray, vectors: np.ndarray, graph: CentroidGraph, top: int):
    """The function that compares all rows with some searches.  For those
    that may be among the ``top`` nearest it says how many lists are closer
    to the search than the closest one that holds the row."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        order = np.argsort(-(asked @ graph.centroids.T), axis=1)
        places = np.empty_like(order)
        np.put_along_axis(places, order, np.arange(order.shape[1])[None, :], axis=1)
        bound = np.full((len(asked), 1), -1.5)
        for frame in frames:
            frame = frame.drop_duplicates("key")
            if not len(frame):
                continue
            filed = _matrix(frame["vector"])
            scores = asked @ (filed / np.linalg.norm(filed, axis=1, keepdims=True)).T
            scores[keys[:, None] == frame["key"].to_numpy()] = -2
            some = min(top, len(frame))
            best = np.argpartition(-scores, some - 1, axis=1)[:, :some]
            reached = np.take_along_axis(scores, best, axis=1)
            search, column = np.nonzero(reached >= bound)
            if some == top:
                bound = np.maximum(bound, reached.min(axis=1, keepdims=True))
            if len(search):
                row = best[search, column]
                at, lists = graph.lists(filed[row], FILED, FILED_RATIO)
                place = np.full(len(row), order.shape[1])
                np.minimum.at(place, at, places[search[at], lists])
                yield pd.DataFrame({"search": search, "key": frame["key"].to_numpy()[row], "score": scores[search, row], "place": place})

    return run


def _with_lists(rows: DataFrame, graph: CentroidGraph, most: int, ratio: float | None = None) -> DataFrame:
    """A row for each list that a vector belongs to."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                at, lists = graph.lists(_matrix(frame["vector"]), most, ratio)
                yield frame.iloc[at].assign(list=lists)

    return rows.select("key", "vector").mapInPandas(run, "key long, vector array<double>, list int")


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64)


def _closest(top: int):
    """The function that answers the searches of one block of a list."""

    def run(filed: pd.DataFrame, searches: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(filed) and len(searches):
            filed = filed.drop_duplicates("key")
            keys, vectors = filed["key"].to_numpy(), _matrix(filed["vector"])
            norms = np.sqrt((vectors * vectors).sum(axis=1))
            unit = vectors / norms[:, None]
            for start in range(0, len(searches), 512):
                part = searches.iloc[start : start + 512]
                asked = _matrix(part["vector"])
                rough = (asked / np.sqrt((asked * asked).sum(axis=1))[:, None]) @ unit.T
                rough[part["key"].to_numpy()[:, None] == keys] = -2
                least = np.partition(rough, -min(top, len(keys)), axis=1)[:, -min(top, len(keys))]
                for query, vector, row, bound in zip(part["key"], asked, rough, least, strict=True):
                    near = np.flatnonzero((row >= bound - 1e-9) & (row > -2))
                    # One formula for every pair, so that equal vectors tie.
                    scores = (vectors[near] * vector).sum(axis=1) / (norms[near] * np.sqrt((vector * vector).sum()))
                    best = np.lexsort((keys[near], -scores))[:top]
                    found.append((np.full(len(best), query), keys[near][best], scores[best]))
        columns = [np.concatenate(column) for column in zip(*found, strict=True)] if found else [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "key", "score"), columns, strict=True)))

    return run


class CentroidGraph:
    """Centroids on the unit sphere, each linked with its neighbours."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        near = np.argsort(-(centroids @ centroids.T), axis=1)
        self.neighbours = near[:, : DEGREE + 1]
        # Searches start from centroids spread over all of them.
        self.entries = np.unique(np.linspace(0, len(centroids) - 1, 2 * int(len(centroids) ** 0.5) + 1).astype(int))

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, rounds: int = 12) -> CentroidGraph:
        """K-means in which a crowded centroid counts as farther away, so
        that lists become about equally long."""
        if not len(sample):
            return cls(np.zeros((1, sample.shape[1])))
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        lists = max(1, min(lists, len(unit)))
        centroids = unit[np.random.default_rng(11).permutation(len(unit))[:lists]]
        crowding = np.zeros(lists)
        for _ in range(rounds):
            owner = np.argmax(unit @ centroids.T - crowding, axis=1)
            sizes = np.bincount(owner, minlength=lists)
            crowding += 0.02 * (sizes * lists / len(unit) - 1).clip(-1, 3)
            sums = np.zeros_like(centroids)
            np.add.at(sums, owner, unit)
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            centroids = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centroids)
        return cls(centroids)

    def lists(self, vectors: np.ndarray, most: int, ratio: float | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``vectors`` and a list it belongs to: the
        ``most`` nearest, or those of them within ``ratio``."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        rows, found = [], []
        step = max(1, min(256, 8_192 // most))
        for start in range(0, len(unit), step):
            part = unit[start : start + step]
            lists, distance = self.search(part, most)
            keep = distance <= (np.inf if ratio is None else ratio * distance[:, :1] + 1e-12)
            at, column = np.nonzero(keep)
            rows.append(at + start)
            found.append(lists[at, column])
        return np.concatenate(rows), np.concatenate(found).astype(np.int32)

    def search(self, unit: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids of each row, nearest first, and their
        distances: the best so far are kept, and the neighbours of those
        added last are looked at until no row finds a better one.  Where that
        would look at all centroids anyway, they are compared at once."""
        everyone = np.arange(len(unit))[:, None]
        width = min(max(most, 8), len(self.centroids))
        if width * self.neighbours.shape[1] >= len(self.centroids):
            closeness = unit @ self.centroids.T
            best = np.argsort(-closeness, axis=1)[:, :most]
            return best, np.sqrt(np.maximum(2 - 2 * closeness[everyone, best], 0))
        closeness = np.full((len(unit), len(self.centroids)), -np.inf)
        closeness[:, self.entries] = unit @ self.centroids[self.entries].T
        best = np.argsort(-closeness, axis=1)[:, :width]
        expanded = np.zeros(closeness.shape, bool)
        while True:
            fresh = ~expanded[everyone, best] & np.isfinite(closeness[everyone, best])
            rows, columns = np.nonzero(fresh)
            if not len(rows):
                break
            expanded[rows, best[rows, columns]] = True
            at, reached = np.repeat(rows, self.neighbours.shape[1]), self.neighbours[best[rows, columns]].ravel()
            new = ~np.isfinite(closeness[at, reached])
            at, reached = at[new], reached[new]
            closeness[at, reached] = np.einsum("ij,ij->i", unit[at], self.centroids[reached])
            best = np.argsort(-closeness, axis=1)[:, :width]
        best = best[:, :most]
        return best, np.sqrt(np.maximum(2 - 2 * closeness[everyone, best], 0))
