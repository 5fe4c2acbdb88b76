"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into words, and each word is merged on its own: its part
boundaries and the rank of every adjacent pair lie in two short lists, the
lowest rank is found by a scan, its boundary is deleted, and the ranks of
the two neighbouring pairs are refreshed.  Words are short and repeat, so
scans beat any tree or heap and most words come from a cache.  Words
beyond ``SHORT_WORD`` bytes, for which scans would grow with the square of
the length, are merged through a heap with the same result.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.llm.batches import by_bytes, texts
from league_analytics.llm.byte_alphabet import token_bytes
from league_analytics.llm.token_counts import WORD_PATTERN

# Longest word, in bytes, whose pairs are scanned for the lowest rank.
SHORT_WORD = 256
# Distinct words whose tokens a worker remembers.
CACHED_WORDS = 400_000
# Stands for a pair that never merges.
_NEVER = 1 << 30

_WORDS = regex.compile(WORD_PATTERN)
# Letters, digits and spaces outside these blocks depend on the Unicode
# version of the library that cuts the words.
_UNSETTLED = re.compile("[^\u0000-՗֐-ࡿऀ-౛ഀ-₎₠-ꟍꭰ-￿\U0001e700-\U0001ffff]")


def encode(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` and ``n_tokens`` of every row of ``docs``.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library.
    ``ids`` holds the token ids as little-endian unsigned 32-bit integers,
    the form in which token shards are stored; they are those that the
    library gives without begin or end tokens.  A null text is encoded as
    an empty one.  Repeated rows stay, and other columns are not read.
    """
    spec = _read(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                ids = pa.array(map(codec.encode, texts(part)), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("key"), ids], ["key", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, ids binary"
    return rows.mapInArrow(run, schema).select(
        F.col("key").alias(key), "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    )


def decode(tokens: DataFrame, tokenizer_file: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """``tokens`` with the text of its packed ``ids`` as a further column
    ``to``, which replaces a column of that name.  Null ids give an empty
    text, and bytes that are no UTF-8 the replacement character."""
    spec = _read(tokenizer_file)
    kept = [name for name in tokens.columns if name != to]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec)
        for batch in batches:
            for part in by_bytes(batch, ids):
                decoded = pa.array((codec.decode(packed or b"") for packed in part.column(ids).to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*kept, to])

    frame = tokens.select(*kept)
    return frame.mapInArrow(run, frame.withColumn(to, F.lit("")).schema)


def _read(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def _codec(spec: str) -> Codec:
    return Codec(spec)


class Codec(dict):
    """Encodes and decodes texts; as a dictionary, the packed token ids of
    the words seen so far."""

    def __init__(self, spec: str) -> None:
        super().__init__()
        self.spec = spec
        content = json.loads(spec)
        vocabulary = content["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.ids = {token_bytes(token): number for token, number in vocabulary.items() if token not in self.special}
        # A merge is found by the bytes that it makes: each token of such a
        # vocabulary is made by one merge.
        self.ranks = {
            token_bytes("".join(pair) if isinstance(pair, list) else pair.replace(" ", "")): rank
            for rank, pair in enumerate(content["model"]["merges"])
        }
        self.bytes_of = {number: token for token, number in self.ids.items()}
        self.bytes_of |= {number: token.encode() for token, number in self.special.items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        if self.at_special is None or not self.at_special.search(text):
            return b"".join(map(self.__getitem__, self.words(text)))
        return b"".join(
            self.special[part].to_bytes(4, "little") if part in self.special else b"".join(map(self.__getitem__, self.words(part)))
            for part in self.at_special.split(text)
        )

    def decode(self, packed: bytes) -> str:
        numbers = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, numbers)).decode("utf-8", "replace")

    def words(self, text: str) -> list[str]:
        if not _UNSETTLED.search(text):
            return _WORDS.findall(text)
        return [text[start:stop] for _, (start, stop) in self.library_words(text)]

    @functools.cached_property
    def library_words(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.spec).pre_tokenizer.pre_tokenize_str

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        parts = self.scan_merge(raw) if len(raw) <= SHORT_WORD else self.heap_merge(raw)
        packed = struct.pack(f"<{len(parts)}I", *map(self.ids.__getitem__, parts))
        if len(raw) <= SHORT_WORD:
            self[word] = packed
        return packed

    def scan_merge(self, raw: bytes) -> list[bytes]:
        """The parts of a short word after all merges."""
        rank_of = self.ranks.get
        bounds = list(range(len(raw) + 1))
        ranks = [rank_of(raw[start : start + 2], _NEVER) for start in range(len(raw) - 1)]
        while ranks and (lowest := min(ranks)) != _NEVER:
            at = ranks.index(lowest)
            del bounds[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of(raw[bounds[at - 1] : bounds[at + 1]], _NEVER)
            if at < len(ranks):
                ranks[at] = rank_of(raw[bounds[at] : bounds[at + 2]], _NEVER)
        return [raw[start:stop] for start, stop in pairwise(bounds)]

    def heap_merge(self, raw: bytes) -> list[bytes]:
        """The same for a word of any length, in time n log n."""
        size = len(raw)
        after, before = list(range(1, size + 2)), list(range(-1, size))

        def pair(start: int) -> tuple[int, int, int, int] | None:
            """Rank and extent of the pair of parts from ``start``."""
            if start < 0 or (middle := after[start]) >= size:
                return None
            stop = after[middle]
            rank = self.ranks.get(raw[start:stop])
            return None if rank is None else (rank, start, middle, stop)

        queue = [found for start in range(size) if (found := pair(start))]
        heapq.heapify(queue)
        gone = bytearray(size + 1)
        while queue:
            _, start, middle, stop = heapq.heappop(queue)
            if gone[start] or after[start] != middle or after[middle] != stop:
                continue  # one of its parts has grown meanwhile
            gone[middle] = 1
            after[start] = stop
            if stop < size:
                before[stop] = start
            for changed in (before[start], start):
                if found := pair(changed):
                    heapq.heappush(queue, found)
        starts = [start for start in range(size) if not gone[start]]
        return [raw[start:stop] for start, stop in pairwise([*starts, size])]
