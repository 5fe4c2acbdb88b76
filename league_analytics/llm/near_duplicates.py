"""Near-duplicate documents by circulant MinHash.

One random permutation scatters the shingles of a document over a ring, a
second one gives each place on the ring a value; coordinate ``k`` of the
signature is the smallest value met when the second permutation is shifted
by ``k`` places.  So two permutations give all coordinates, and the values
that a shingle meets lie side by side in memory.

Equal coordinates in a band bring documents together as candidates, and a
link counts only when the full shingle sets confirm it.  Groups of any
size are linked without listing all their pairs: documents with one
shingle set are one text from the start, each bucket is first compared
with its most central member, and only members that this left unconnected
are then compared with the others, in blocks.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from league_analytics.llm.batches import by_bytes, texts
from league_analytics.llm.blocks import in_blocks
from league_analytics.llm.components import connected_components
from league_analytics.llm.shingles import shingle_set
from league_analytics.llm.stored import held_if_small, stored
from league_analytics.operators.joins import salted_join

# 48 bands of 6 coordinates: two documents of similarity 0.8 share no band
# once in two million pairs.
BANDS, BAND_ROWS = 48, 6
COORDINATES = BANDS * BAND_ROWS
# Places on the ring; a power of two.
RING = 1 << 20
# Members of a bucket that meet others in one task.
BLOCK_ROWS = 2_048
# Shingles whose windows are reduced at once.
_BLOCK = 1024


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Two documents are linked when their sets of ``shingle_words``-word
    shingles have a Jaccard similarity of ``percent`` / 100 or more;
    ``component_id`` is the smallest key that a document reaches over
    links, itself included, and ``kept`` marks the document of that key.
    ``key`` is an integer column.

    Null texts and texts without words have no shingles and no links.  A
    row without a key is linked with nothing, has no component and is
    kept.  Rows that repeat a key are one document.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    signatures = stored(
        rows.mapInArrow(_sign(shingle_words), "key long, n_shingles long, set_id binary, bands array<long>, bits array<long>"),
        "signatures",
    )
    classes = stored(
        signatures.where("key is not null and n_shingles > 0").groupBy("set_id").agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("n_shingles", "bands", "bits")),
        ),
        "classes",
    )
    found = _components(classes, rows, shingle_words, percent)

    linked = classes.select("set_id", "key", "copies").join(found.withColumnRenamed("node", "key"), "key", "left")
    linked = linked.where("copies > 1 or component is not null").select("set_id", F.coalesce("component", "key").alias("component"))
    own = F.col("key")
    return salted_join(signatures.select("key", "n_shingles", "set_id"), linked, ["set_id"], own, "left").select(
        own.alias(key),
        "n_shingles",
        F.when(own.isNotNull(), F.coalesce("component", own)).alias("component_id"),
        F.coalesce(F.coalesce("component", own) == own, F.lit(True)).alias("kept"),
    )


def _components(classes: DataFrame, rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Components of the linked classes, each class named by its key."""
    about = classes.select("key", "n_shingles", "bits")
    banded = classes.select("key", F.explode("bands").alias("bucket"))
    buckets = stored(
        banded.groupBy("bucket").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.count("*").alias("members")).where("members > 1"),
        "buckets",
    )
    crowded = stored(banded.join(buckets.where("members > 2").select("bucket", "members"), "bucket"), "crowded")

    # The member that shares most buckets with others is the likeliest to be
    # the text that the others were copied from.
    central = crowded.join(crowded.groupBy("key").agg(F.sum("members").alias("met")), "key")
    hubs = central.groupBy("bucket").agg(F.max_by("key", F.struct("met", -F.col("key"))).alias("hub"))
    crowded = stored(crowded.join(hubs, "bucket").select("bucket", "key", "hub"), "crowded")

    star = buckets.where("members = 2").select(F.col("first").alias("a"), F.col("last").alias("b"))
    star = star.union(crowded.where("key != hub").select(F.least("hub", "key").alias("a"), F.greatest("hub", "key").alias("b"))).distinct()
    star = star.join(_renamed(about, "a"), "a").join(_renamed(about, "b"), "b").where(_may_link(percent)).select("a", "b")
    links = _confirmed(star, rows, shingle_words, percent)
    found = connected_components(links)

    # Buckets whose members are not all connected yet.
    placed = crowded.join(found.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    split = placed.groupBy("bucket").agg(
        F.max(F.when(F.col("key") == F.col("hub"), F.col("component"))).alias("main"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    placed = stored(placed.join(split.where("low != high"), "bucket").select("bucket", "key", "component", "main"), "unconnected")
    more = _links_within(placed, rows, shingle_words, percent)
    return found if more.isEmpty() else connected_components(links.union(more))


def _links_within(placed: DataFrame, rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between the members of a bucket that are outside its main
    component and all other members, one for each component they reach."""
    keys = stored(placed.select("key").distinct(), "placed")
    placed = placed.join(rows.join(held_if_small(keys), "key", "left_semi"), "key")
    apart, others = placed.where("component != main").drop("main"), placed.drop("main")
    together = ["bucket", "left_block", "right_block"]
    apart, others = in_blocks(apart, others, "bucket", "key", BLOCK_ROWS)

    def compare(apart: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        links = []
        sets = [shingle_set(text, shingle_words) for text in others["text"]]
        sizes = np.array([len(one) for one in sets])
        if len(apart) and len(others):
            # The members that hold each shingle, listed by shingle.
            listed = np.concatenate(sets)
            order = np.argsort(listed, kind="stable")
            listed, holders = listed[order], np.repeat(np.arange(len(sets)), sizes)[order]
            keys, components = others["key"].to_numpy(), others["component"].to_numpy()
            for key, component, text in zip(apart["key"], apart["component"], apart["text"], strict=True):
                own = shingle_set(text, shingle_words)
                start, stop = np.searchsorted(listed, own), np.searchsorted(listed, own, side="right")
                held = np.concatenate([holders[a:b] for a, b in zip(start, stop, strict=True)])
                shared = np.bincount(held, minlength=len(sets))
                near = np.flatnonzero((100 * shared >= percent * (sizes + len(own) - shared)) & (components != component))
                _, at = np.unique(components[near], return_index=True)
                links += ((min(key, other), max(key, other)) for other in keys[near[at]])
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    found = apart.groupBy(together).cogroup(others.groupBy(together)).applyInPandas(compare, "a long, b long")
    return stored(found.distinct(), "links_within")


def _renamed(frame: DataFrame, end: str) -> DataFrame:
    """Columns of one end of a pair: the key as ``end``, others prefixed."""
    return frame.select(*(F.col(name).alias(end if name == "key" else f"{end}_{name}") for name in frame.columns))


def _may_link(percent: int) -> Column:
    """Whether sizes and signatures allow the pair (a, b) to be linked.

    The lowest bits of two signatures differ in half of the coordinates
    that differ.  The bound lies five standard deviations beyond what a
    pair at the threshold shows.
    """
    least = percent / 100
    differ = (1 - least) / 2
    most = COORDINATES * differ + 5 * (COORDINATES * differ * (1 - differ)) ** 0.5
    distance = sum(F.bit_count(F.col("a_bits")[at].bitwiseXOR(F.col("b_bits")[at])) for at in range(-(-COORDINATES // 64)))
    sizes = F.least("a_n_shingles", "b_n_shingles") * 100 >= F.greatest("a_n_shingles", "b_n_shingles") * percent
    return sizes & (distance <= most)


def _confirmed(pairs: DataFrame, rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    pairs = stored(pairs, "pairs")
    keys = stored(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct(), "paired")
    read = rows.join(held_if_small(keys), "key", "left_semi")
    both = pairs.join(read.select(F.col("key").alias("a"), F.col("text").alias("a_text")), "a")
    both = both.join(read.select(F.col("key").alias("b"), F.col("text").alias("b_text")), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = functools.lru_cache(maxsize=64)(lambda text: shingle_set(text, shingle_words))
        for batch in batches:
            for part in by_bytes(batch, "b_text"):
                similar = []
                for one, other in zip(texts(part, "a_text"), texts(part, "b_text"), strict=True):
                    left, right = remembered(one), remembered(other)
                    shared = len(np.intersect1d(left, right, assume_unique=True))
                    similar.append(100 * shared >= percent * (len(left) + len(right) - shared))
                yield part.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return stored(both.select("a", "b", "a_text", "b_text").mapInArrow(compare, "a long, b long"), "confirmed")


def _sign(shingle_words: int):
    """The function that turns batches of texts into signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                sets = [shingle_set(text, shingle_words) for text in texts(part)]
                signed = [signature(found) if len(found) else None for found in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key"),
                        pa.array(map(len, sets), pa.int64()),
                        pa.array((xxhash.xxh3_128_digest(found.tobytes()) for found in sets), pa.binary()),
                        pa.array([None if one is None else band_hashes(one) for one in signed], pa.list_(pa.int64())),
                        pa.array([None if one is None else lowest_bits(one) for one in signed], pa.list_(pa.int64())),
                    ],
                    ["key", "n_shingles", "set_id", "bands", "bits"],
                )

    return run


@functools.cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """Where a shingle stands on the ring, and the values that it meets
    there under every shift, as a view that copies nothing."""
    random = np.random.default_rng(20_240_613)
    places = random.permutation(RING)
    values = random.permutation(RING).astype(np.int32)
    values = np.concatenate([values, values[: COORDINATES - 1]])
    return places, np.lib.stride_tricks.sliding_window_view(values, COORDINATES)


def signature(shingles: np.ndarray) -> np.ndarray:
    """All coordinates of a non-empty set of shingle hashes."""
    places, values = _permutations()
    at = places[shingles & np.uint64(RING - 1)]
    lowest = np.full(COORDINATES, RING, np.int32)
    for start in range(0, len(at), _BLOCK):
        np.minimum(lowest, values[at[start : start + _BLOCK]].min(axis=0), out=lowest)
    return lowest


def band_hashes(coordinates: np.ndarray) -> np.ndarray:
    """A hash for each band, different for equal values in other bands."""
    return np.array(
        [xxhash.xxh3_64_intdigest(band.tobytes(), seed=at) for at, band in enumerate(coordinates.reshape(BANDS, BAND_ROWS))], np.uint64
    ).view(np.int64)


def lowest_bits(coordinates: np.ndarray) -> np.ndarray:
    """The lowest bit of every coordinate, packed into 64-bit integers."""
    packed = np.packbits((coordinates & 1).astype(np.uint8))
    return np.pad(packed, (0, -len(packed) % 8)).view(np.int64)
