"""Benchmark passages in training documents, by a positional inverted index.

The index is distributed by document: each task lists, for a shard of whole
documents, the positions of every term that the benchmark uses, and answers
the whole query set from these lists.  For one window of benchmark words it
starts from the positions of the rarest term, shifts them to where the
window would begin, and keeps those that the lists of the other terms
confirm.  Lists never leave their shard, so frequent words cost no shuffle.
The benchmark is held as word numbers, a few bytes for each word.
"""

from __future__ import annotations

import string
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.llm.batches import by_bytes, texts
from league_analytics.llm.stored import stored

# Consecutive words that make a match.
WINDOW = 13
# Benchmark text, in bytes, whose words are held by every task at once; a
# larger benchmark is answered in blocks of this size.
BLOCK_BYTES = 128 << 20
# Benchmark words whose windows are looked up together, and places in
# documents that are compared with them together.
SLICE_WORDS, SLICE_PLACES = 1 << 17, 1 << 20
# Consecutive words by which phrases are ruled out that no document holds.
RUN = 4

_WORD_BYTES = set(b"0123456789abcdefghijklmnopqrstuvwxyz") | set(range(0x80, 0x100))
_TO_WORDS = bytes(
    ord(chr(b).lower()) if chr(b) in string.ascii_uppercase else b if b in _WORD_BYTES else 0x20 for b in range(256)
)

_MATCHES = "array<struct<item_id: string, exact: boolean, start: int, stop: int>>"


def words(text: str) -> list[bytes]:
    """The words of ``text``: runs of ASCII letters, lower-cased, digits and
    all characters beyond ASCII."""
    return text.encode().translate(_TO_WORDS).split()


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_words`` and ``matches`` of every row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text``.  Any ``window`` consecutive
    words of an item, or all words of a shorter item, are a phrase.  A
    match names the item and the words ``start`` to ``stop`` (exclusive)
    that its phrases cover without a gap.  With ``slop``, matches that are
    not ``exact`` are added: there each word of a phrase stands at most
    ``slop`` words from its place.

    Null texts and texts without words have no words and no matches;
    items without words are never found.  Repeated rows stay.
    """
    rows = docs.select(F.col(key).alias("key"), F.lit(0).cast("long").alias("row"), F.col(text).alias("text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    schema = f"key {rows.schema['key'].dataType.simpleString()}, row long, n_words long, matches {_MATCHES}"
    if blocks > 1:
        # Every block answers for every row; stored numbers tell which is which.
        rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "numbered")
    answers = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        phrases = Phrases.of(((item_id, words(content)) for item_id, content in part.toLocalIterator()), window)
        answers.append(rows.mapInArrow(_search(phrases, slop), schema))
    found = answers[0]
    if blocks > 1:
        for answer in answers[1:]:
            found = found.union(answer)
        found = found.groupBy("key", "row").agg(F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return found.select(F.col("key").alias(key), "n_words", "matches")


def contamination(matches: DataFrame, share: int = 20) -> DataFrame:
    """``matches`` with what they say of each document: ``n_hit`` (words
    inside any exact match), ``item_ids`` (of these matches, sorted as
    text), ``contaminated`` (one word in ``share`` or more is hit) and
    ``near_ids`` (items that are only found with words out of place)."""
    exact = F.filter("matches", lambda match: match.exact)
    spans = F.array_sort(F.transform(exact, lambda match: F.struct(match.start.alias("start"), match.stop.alias("stop"))))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("stop")),
        lambda seen, span: F.struct(
            (seen.words + F.greatest(F.lit(0), span.stop - F.greatest(seen.stop, span.start))).alias("words"),
            F.greatest(seen.stop, span.stop).alias("stop"),
        ),
        lambda seen: seen.words,
    )
    item_ids = F.array_sort(F.array_distinct(F.transform(exact, lambda match: match.item_id)))
    near_ids = F.array_sort(F.array_except(F.transform("matches", lambda match: match.item_id), item_ids))
    counted = matches.withColumns({"n_hit": covered, "item_ids": item_ids, "near_ids": near_ids})
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words")))


class Items(NamedTuple):
    """Benchmark items whose phrases have one length."""

    terms: np.ndarray  # numbers of all words in order, with a 0 after each item
    starts: np.ndarray  # where each item begins
    item_ids: list[str]


class Phrases(NamedTuple):
    """The phrases of a block of benchmark items."""

    numbers: dict[bytes, int]  # of terms, from 1
    items: dict[int, Items]  # by the length of their phrases

    @classmethod
    def of(cls, items: Iterable[tuple[str, list[bytes]]], window: int) -> Phrases:
        numbers: dict[bytes, int] = {}
        alike: dict[int, tuple[array, array, list[str]]] = {}
        for item_id, found in items:
            if found:
                terms, starts, item_ids = alike.setdefault(min(len(found), window), (array("i"), array("q"), []))
                starts.append(len(terms))
                item_ids.append(item_id)
                terms.extend(numbers.setdefault(term, len(numbers) + 1) for term in found)
                terms.append(0)
        return cls(numbers, {length: Items(np.array(terms), np.array(starts), ids) for length, (terms, starts, ids) in alike.items()})


class Shard:
    """Positions of the benchmark's terms in some whole documents, which
    are numbered through with a gap after each."""

    def __init__(self, documents: list[list[bytes]], numbers: dict[bytes, int], gap: int, lengths: Iterable[int]) -> None:
        self.lengths = np.array([len(document) for document in documents])
        self.starts = np.concatenate([[0], np.cumsum(self.lengths + gap)])
        flat = np.fromiter(map(numbers.get, chain.from_iterable(documents), repeat(0)), np.int32, int(self.lengths.sum()))
        self.runs = {length: _present(flat, length) for length in {min(length, RUN) for length in lengths}}
        at = np.flatnonzero(flat)
        coded = flat[at]
        at += gap * (np.searchsorted(np.cumsum(self.lengths), at, side="right"))
        self.counts = np.bincount(coded, minlength=len(numbers) + 1)
        self.ends = np.cumsum(self.counts)
        kind = np.uint16 if len(numbers) < 1 << 16 else np.int32
        order = np.argsort(coded.astype(kind), kind="stable")
        self.positions = at[order]
        # All lists as one ascending list of terms and positions.
        self.listed = (coded[order].astype(np.int64) << _POSITION_BITS) + self.positions

    def candidates(self, terms: np.ndarray, length: int, exact: bool) -> np.ndarray:
        """Where phrases begin in ``terms`` that may occur here: all their
        terms do and, for ``exact`` ones, all short runs of them."""
        missing = np.concatenate([[0], np.cumsum(self.counts[terms] == 0)])
        may = missing[length:] == missing[:-length]
        if exact:
            run = min(length, RUN)
            missing = np.concatenate([[0], np.cumsum(~self.runs[run][_runs(terms, run)])])
            may &= missing[length - run + 1 :] == missing[: len(missing) - (length - run + 1)]
        return np.flatnonzero(may)

    def occurrences(self, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``phrases`` (a row of terms each) begin where, each term
        at most ``slop`` from its place."""
        counts = self.counts[phrases]
        rarest = np.argsort(counts, axis=1, kind="stable")
        rows = np.arange(len(phrases))
        first = phrases[rows, rarest[:, 0]]
        sizes = self.counts[first]
        which = np.repeat(rows, sizes)
        within = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        begins = self.positions[(self.ends[first] - sizes)[which] + within] - rarest[which, 0]
        for nth in range(1, phrases.shape[1]):
            offset = rarest[which, nth]
            lowest = np.maximum(begins + offset - slop, 0)
            term = phrases[which, offset].astype(np.int64) << _POSITION_BITS
            nearest = self.listed[np.minimum(np.searchsorted(self.listed, term + lowest), len(self.listed) - 1)]
            near = (nearest >= term + lowest) & (nearest <= term + begins + offset + slop)
            which, begins = which[near], begins[near]
        return which, begins

    def found(self, items: Items, length: int, slop: int) -> Iterator[tuple[int, int, int]]:
        """The number of an item, where some of its phrases that follow each
        other begin, and how many these are."""
        for low in range(0, len(items.terms) - length + 1, SLICE_WORDS):
            terms = items.terms[low : low + SLICE_WORDS + length - 1]
            at = self.candidates(terms, length, not slop)
            phrases = terms[at[:, None] + np.arange(length)]
            places = np.cumsum(self.counts[phrases].min(axis=1)) // SLICE_PLACES
            for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(places)) + 1):
                which, begins = self.occurrences(phrases[part], slop)
                asked = low + at[part][which]
                order = np.lexsort((asked, begins - asked))
                asked, begins = asked[order], begins[order]
                breaks = (np.diff(asked) != 1) | (np.diff(begins) != 1)
                firsts = np.flatnonzero(np.concatenate([[len(asked) > 0], breaks]))
                holders = np.searchsorted(items.starts, asked[firsts], side="right") - 1
                follow = np.diff(np.append(firsts, len(asked)))
                yield from zip(holders.tolist(), begins[firsts].tolist(), follow.tolist(), strict=True)

    def matches(self, phrases: Phrases, slop: int) -> list[list[dict]]:
        """The matches of every document."""
        covered: dict[tuple, list[tuple[int, int]]] = {}
        for length, items in phrases.items.items():
            for exact in (True, False) if slop else (True,):
                for holder, begin, follow in self.found(items, length, 0 if exact else slop):
                    row = bisect_right(self.starts, begin + slop) - 1
                    start = max(begin - int(self.starts[row]), 0)
                    stop = min(begin - int(self.starts[row]) + length + follow - 1, int(self.lengths[row]))
                    covered.setdefault((row, items.item_ids[holder], exact), []).append((start, stop))
        found: list[list[dict]] = [[] for _ in self.lengths]
        for (row, item_id, exact), spans in covered.items():
            found[row] += ({"item_id": item_id, "exact": exact, "start": a, "stop": b} for a, b in joined(spans))
        return found


# Positions in a shard, and kinds of short runs of terms that it tells apart.
_POSITION_BITS, _RUN_BITS = 32, 24


def _runs(terms: np.ndarray, length: int) -> np.ndarray:
    """A number for every ``length`` consecutive terms, seldom shared by
    others."""
    count = max(len(terms) - length + 1, 0)
    mixed = np.zeros(count, np.uint64)
    for at in range(length):
        mixed = (mixed + terms[at : at + count].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed >> np.uint64(8)).astype(np.int64) & ((1 << _RUN_BITS) - 1)


def _present(terms: np.ndarray, length: int) -> np.ndarray:
    """Which runs of ``length`` terms there are."""
    present = np.zeros(1 << _RUN_BITS, bool)
    present[_runs(terms, length)] = True
    return present


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap made one."""
    whole: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if whole and start <= whole[-1][1]:
            whole[-1] = (whole[-1][0], max(stop, whole[-1][1]))
        else:
            whole.append((start, stop))
    return whole


def _search(phrases: Phrases, slop: int):
    """The function that answers all phrases for batches of documents."""
    kind = pa.list_(pa.struct({"item_id": pa.string(), "exact": pa.bool_(), "start": pa.int32(), "stop": pa.int32()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                shard = Shard([words(text) for text in texts(part)], phrases.numbers, 2 * slop + 1, phrases.items)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key"),
                        part.column("row"),
                        pa.array(shard.lengths, pa.int64()),
                        pa.array(shard.matches(phrases, slop), kind),
                    ],
                    ["key", "row", "n_words", "matches"],
                )

    return run
