"""Ranked search of documents by the words of short texts.

Scores depend only on how often a document holds the words of the searched
items, and on its length.  Documents that agree in both form a class, which
is scored once and then gives its members in the order of their keys.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from league_analytics.llm.batches import by_bytes, texts
from league_analytics.llm.decontamination import words
from league_analytics.llm.stored import stored

# Text of the items, in bytes, that every task searches for at once; more
# items are searched in blocks of this size.
BLOCK_BYTES = 4 << 20
# Scores, of some classes for all items, that lie in memory together, and
# words of documents met in items that are added to them at once.
_SCORES, _ENTRIES = 1 << 20, 1 << 20


def ranked_search(
    docs: DataFrame, items: DataFrame, top: int = 10, length_share: int = 75, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The ``top`` best documents for every item: ``item_id``, ``rank`` from
    1, ``key`` and ``score``.

    ``items`` has ``item_id`` and ``text``.  A rare word weighs more, further
    occurrences add less and less, and more so in documents that are longer
    than the average by ``length_share`` percent of their length.  Words that
    an item repeats count as often.  Only scores above 0 count, and equal
    ones go to the smaller key.

    Null texts and texts without words are never found and find nothing.
    Documents without a key count in the statistics only.  Documents that
    repeat a key are ranked one after the other; so are the results of items
    that share an id but not a text, while equal items count once.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    items = items.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        part = [(row.item_id, row.text) for row in part.collect()]
        answer = _search(rows, Items.of([content for _, content in part]), top, length_share)
        names = docs.sparkSession.createDataFrame(
            [(number, item_id) for number, (item_id, _) in enumerate(part)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}"
        )
        answer = answer.join(F.broadcast(names), "item").select("item_id", "rank", F.col("key").alias(key), "score")
        found = answer if found is None else found.union(answer)
    return found


class Items(NamedTuple):
    """Items as lists of the words that they share."""

    count: int
    numbers: dict[bytes, int]  # of words, from 1
    starts: np.ndarray  # of each word's part of the next two lists
    holders: np.ndarray  # the items that hold the word
    times: np.ndarray  # and how often

    @classmethod
    def of(cls, contents: list[str]) -> Items:
        bags = [Counter(words(content)) for content in contents]
        numbers = {word: at for at, word in enumerate(dict.fromkeys(chain.from_iterable(bags)), 1)}
        held = sorted((numbers[word], item, n) for item, bag in enumerate(bags) for word, n in bag.items())
        table = np.array(held, np.int64).reshape(-1, 3)
        return cls(len(contents), numbers, np.searchsorted(table[:, 0], np.arange(len(numbers) + 2)), table[:, 1], table[:, 2])

    def scores(self, row: np.ndarray, word: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """The sum, for each of ``rows`` rows and each item, of the values
        of the item's words in the row."""
        sums = np.zeros(rows * self.count, np.int64)
        lengths = self.starts[word + 1] - self.starts[word]
        ends = np.cumsum(lengths)
        start = 0
        while start < len(word):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + _ENTRIES)))
            some = slice(start, stop)
            entry = np.repeat(np.arange(start, stop), lengths[some])
            at = np.arange(len(entry)) - (ends - lengths - ends[start] + lengths[start] - self.starts[word])[entry]
            np.add.at(sums, row[entry] * self.count + self.holders[at], value[entry] * self.times[at])
            start = stop
        return sums.reshape(rows, self.count)


def _search(rows: DataFrame, items: Items, top: int, length_share: int) -> DataFrame:
    """``item``, ``rank``, ``key`` and ``score`` for the items' numbers."""
    bags = stored(rows.mapInArrow(_bags(items.numbers), "key long, n long, bag binary"), "bags")
    documents, total = bags.where("n > 0").agg(F.count("*"), F.sum("n")).head()
    weights = np.zeros(len(items.numbers) + 1, np.int64)
    for row in bags.select("bag").mapInArrow(_holding(len(weights)), "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        weights[row.word] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row.n + 1)))

    length = F.expr(f"{100 - length_share} + ({length_share} * n * {documents}L) div {total or 1}L")
    alike = bags.where("key is not null and octet_length(bag) > 0").select("key", "bag", length.cast("long").alias("length"))
    # Further members of a class can't be among the best documents; they are
    # left out before the shuffle, however large the class.
    order = Window.partitionBy("bag", "length").orderBy("key")
    first = alike.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
    classes = first.groupBy("bag", "length").agg(F.array_sort(F.collect_list("key")).alias("keys"))
    best = classes.mapInArrow(_best(items, weights, top), "item int, key long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "key")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _bags(numbers: dict[bytes, int]):
    """The function that gives the number of words of each text, and each of
    the numbered words in it with its count, as pairs of 32-bit numbers."""

    def bag(found: list[bytes]) -> bytes:
        coded = np.fromiter(map(numbers.get, found, repeat(0)), np.uint32, len(found))
        return np.column_stack(np.unique(coded[coded > 0], return_counts=True)).astype(np.uint32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                found = [words(text) for text in texts(part)]
                columns = [part.column("key"), pa.array(map(len, found), pa.int64()), pa.array(map(bag, found), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n", "bag"])

    return run


def _pairs(bags: pa.Array) -> np.ndarray:
    """The pairs of all bags, one after the other."""
    return np.frombuffer(b"".join(bags.to_pylist()), np.uint32).reshape(-1, 2).astype(np.int64)


def _holding(size: int):
    """Counts, in each task, the documents that hold each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(_pairs(batch.column("bag"))[:, 0], minlength=size)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(held[used])], ["word", "n"])

    return run


def _best(items: Items, weights: np.ndarray, top: int):
    """Scores classes and keeps, in each task, the best documents for each
    item."""
    step = max(1, _SCORES // max(items.count, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in range(items.count)]  # (-score, key)
        for part in (batch.slice(at, step) for batch in batches for at in range(0, batch.num_rows, step)):
            pairs = _pairs(part.column("bag"))
            sizes = np.array([len(bag) // 8 for bag in part.column("bag").to_pylist()])
            row = np.repeat(np.arange(len(sizes)), sizes)
            length = part.column("length").to_numpy()[row]
            word, count = pairs[:, 0], pairs[:, 1]
            scores = items.scores(row, word, weights[word] * (1_000_000_000 * count // (1000 * count + 8 * length)), len(sizes))
            keys = part.column("keys")
            enough = np.array([-held[-1][0] if len(held) == top else 1 for held in best])
            for item in np.flatnonzero((scores >= enough).any(axis=0)).tolist():
                column = scores[:, item]
                if len(column) > top:
                    enough[item] = max(enough[item], np.partition(column, -top)[-top])
                found = [(-int(column[at]), key) for at in np.flatnonzero(column >= enough[item]).tolist() for key in keys[at].as_py()]
                best[item] = sorted(best[item] + found)[:top]
        rows = [(item, key, -score) for item, held in enumerate(best) for score, key in held]
        columns = [pa.array([row[at] for row in rows], kind) for at, kind in enumerate((pa.int32(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["item", "key", "score"])

    return run
