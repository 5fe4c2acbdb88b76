"""Spans of a text and their removal."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Kind(NamedTuple):
    """A kind of span and the function that finds where its spans start and
    stop: the leftmost ones, which do not overlap."""

    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]


def pattern(expression: str, holds: Callable[[re.Match], bool] = lambda found: True, flags: int = 0) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Finds the matches of a regular expression that hold."""
    compiled = re.compile(expression, flags)
    return lambda text: (found.span() for found in compiled.finditer(text) if holds(found))


def spans_of(kinds: list[Kind], text: str) -> list[dict]:
    return [{"kind": kind.name, "start": start, "stop": stop} for kind in kinds for start, stop in kind.find(text)]


SPANS = "array<struct<kind: string, start: int, stop: int>>"


def ordered(spans: Column, kinds: list[str]) -> Column:
    """``spans`` by start, those with one start in the order of ``kinds``."""
    place = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda span: F.struct(span.start.alias("at"), F.array_position(place, span.kind).alias("place"), span.alias("span")))
    return F.transform(F.array_sort(keyed), lambda one: one.span)


def listed(spans: Column) -> Column:
    """``kind:start:stop`` of each span, joined with commas."""
    return F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.stop)))


def without(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` in place of each stretch that spans cover."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    cut = F.aggregate(
        F.array_sort(F.transform(spans, lambda span: F.struct(span.start.alias("start"), span.stop.alias("stop")))),
        start,
        lambda seen, span: F.struct(
            F.when(
                (span.start >= seen.at) & (span.stop > seen.at),
                F.concat(seen.text, F.substring(text, seen.at + 1, span.start - seen.at), F.lit(mark)),
            ).otherwise(seen.text).alias("text"),
            F.greatest(seen.at, span.stop).alias("at"),
        ),
        lambda seen: F.struct(seen.text.alias("text"), seen.at.alias("at")),
    )
    return F.concat(cut["text"], F.substr(text, cut["at"] + 1))
