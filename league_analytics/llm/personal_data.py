"""Personal data in texts: sure patterns, and likely spans that boosted
trees pick from wide proposals.

Strict patterns with checks give spans that are always taken.  Generous
generators also propose anything that might be a mail address or a long
number, once for each kind that it might be.  Trees judge the format and
the surroundings of each proposal.  They learn from the corpus itself: sure
spans, also in damaged form, as typing errors and other notations would
leave them, against proposals of a kind that their format rules out and
against numbers that look the same but mean something else: those that
nothing around calls personal, and the sure ones under the name of an order
or a book.  For each kind, held-out examples set the probability from which
it is taken, so its precision holds on such numbers too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.llm.batches import by_bytes, texts
from league_analytics.llm.redaction import SPANS, Kind, ordered, pattern, spans_of
from league_analytics.llm.stored import stored

# Share of the examples that sets the thresholds; the trees learn from all
# others.
HELD_OUT = 0.3
# Steps in which probabilities are told apart.
CHANCE_STEPS = 10_000
# Share of right ones among the proposals taken, on the held-out examples.
PRECISION = 0.97
TREES, TREE_DEPTH = 10, 3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def _mail_addresses(text: str) -> Iterator[tuple[int, int]]:
    """From each ``@`` back to where the name begins, then its domain."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def _luhn(digits: str) -> bool:
    doubled = [int(digit) * 2 for digit in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(value - 9 * (value > 9) for value in doubled)) % 10 == 0


def _digits(found: str) -> str:
    return "".join(char for char in found if char.isdigit())


def _is_address(found: re.Match) -> bool:
    parts = [part.lstrip("0") for part in found[0].split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


SURE = [
    Kind("email", _mail_addresses),
    Kind("ip", pattern(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_address)),
    Kind("card", pattern(r"[0-9](?:[ -]?[0-9])++", lambda found: 12 <= len(digits := _digits(found[0])) <= 19 and _luhn(digits))),
    Kind("phone", pattern(r"\+[0-9][ ().0-9-]+[0-9]", lambda found: 9 <= len(_digits(found[0])) <= 15)),
]
_NAMES = [kind.name for kind in SURE]
KINDS = [*_NAMES, *(f"likely_{name}" for name in _NAMES)]

_PROPOSALS = [
    (re.compile(r"(?<![^\s(\[<])[^\s@\[(<]++ ?(?:@|\[at\]|\(at\)) ?[^\s@)\]>]{3,}+"), ["email"]),
    (re.compile(r"(?<![\w.])[+(]?[0-9](?:[ ().-]{0,3}[0-9]){6,}(?!\w)"), ["ip", "card", "phone"]),
]
# What writers put before personal data.
_HINTS = re.compile(r"mail|phone|tel|call|mobil|fax|card|visa|credit|host|server|address|contact", re.IGNORECASE)
# What they put before other numbers.
_OTHERS = re.compile(r"isbn|issn|ean|order|invoice|ref|serial|version|part|item|number|no\.|nr|id\b|#", re.IGNORECASE)
_OTHER_NAMES = ["order no. ", "ISBN ", "ref: ", "serial number ", "#"]


def features(text: str, start: int, stop: int, kind: str) -> list[float]:
    """Format and surroundings of a proposal."""
    span = text[start:stop]
    groups = [len(group) for group in re.findall("[0-9]+", span)] or [0]
    return [
        *(float(kind == name) for name in _NAMES),
        float(sum(groups)),
        float(len(groups)),
        float(max(groups)),
        float(min(groups)),
        float(len(span)),
        *(float(span.count(char)) for char in "+(.- @"),
        float(span.rpartition(".")[2].isalpha()),
        float(hinted(text, start)),
        float(bool(_OTHERS.search(text, max(0, start - 16), start))),
        float(text[max(0, start - 1) : start].isspace() or not start),
        float(text[stop : stop + 1].isspace() or stop == len(text)),
    ]


def hinted(text: str, start: int) -> bool:
    """Whether the words before ``start`` announce personal data."""
    return bool(_HINTS.search(text, max(0, start - 24), start))


def _is_book(digits: str) -> bool:
    """Whether digits are a book's number, by prefix and check digit."""
    weighted = sum(int(digit) * (3 if at % 2 else 1) for at, digit in enumerate(digits))
    return len(digits) == 13 and digits[:3] in ("978", "979") and weighted % 10 == 0


def ruled_out(kind: str, span: str) -> bool:
    """Whether the format alone shows that a proposal is not of its kind."""
    groups = re.findall("[0-9]+", span)
    count = sum(map(len, groups))
    match kind:
        case "email":
            return "." not in span.rpartition("@")[2]
        case "ip":
            return len(groups) != 4 or max(map(len, groups)) > 3
        case "card":
            return not 12 <= count <= 19 or "+" in span or "(" in span or _is_book("".join(groups))
        case _:
            return not 9 <= count <= 15 or span.count(".") == 3 or _is_book("".join(groups))


def damaged(kind: str, span: str) -> str:
    """A sure span as a typing error or another notation would leave it."""
    match kind:
        case "email":
            return span.replace("@", " [at] ")
        case "card":
            return span[:-1] + str((int(span[-1]) + 1) % 10)
        case _:
            return span.removeprefix("+")


def _proposals(text: str, sure: list[dict]) -> Iterator[dict]:
    """Proposals beside the sure spans, and examples to learn from."""
    taken = sorted((span["start"], span["stop"]) for span in sure)
    starts = np.array([start for start, _ in taken])
    for expression, kinds in _PROPOSALS:
        for found in expression.finditer(text):
            near = int(np.searchsorted(starts, found.end())) - 1
            free = near < 0 or taken[near][1] <= found.start()
            for kind in kinds:
                out = ruled_out(kind, found[0])
                if free or out:
                    wrong = out or kind != "email" and not hinted(text, found.start())
                    yield {
                        "kind": kind, "start": found.start(), "stop": found.end(), "asked": free and not out,
                        "label": 0.0 if wrong else None, "features": features(text, *found.span(), kind),
                    }
    for span in sure:
        start, stop, kind = span["start"], span["stop"], span["kind"]
        before, after = text[max(0, start - 30) : start], text[stop : stop + 5]
        for form in {text[start:stop], damaged(kind, text[start:stop])}:
            found = features(before + form + after, len(before), len(before) + len(form), kind)
            yield {"kind": kind, "start": start, "stop": stop, "asked": False, "label": 1.0, "features": found}
        if kind != "email":
            other, form = _OTHER_NAMES[start % len(_OTHER_NAMES)], damaged(kind, text[start:stop])
            found = features(other + form + after, len(other), len(other) + len(form), kind)
            yield {"kind": kind, "start": start, "stop": stop, "asked": False, "label": 0.0, "features": found}


_PROPOSED = "array<struct<kind: string, start: int, stop: int, asked: boolean, label: double, features: array<double>>>"


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``findings`` (kind, start and stop in code points, in
    order) of every row of ``docs``.

    Sure spans have the kinds of ``SURE``; those that the trees add have
    the same with ``likely_`` before it, and overlap no sure span.  Where
    the corpus has too few examples to learn from, none are added.  A null
    text counts as empty and holds nothing.  Repeated rows stay.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, row long, sure {SPANS}, proposed {_PROPOSED}"
    scanned = stored(rows.mapInArrow(_scan, schema), "scanned")
    proposed = scanned.select("row", F.explode("proposed").alias("one")).select("row", "one.*")
    likely = _likely(proposed)
    if likely is None:
        return scanned.select(F.col("key").alias(key), ordered(F.col("sure"), KINDS).alias("findings"))
    likely = likely.groupBy("row").agg(F.collect_list("span").alias("likely"))
    both = F.concat("sure", F.coalesce("likely", F.array().cast(SPANS)))
    return scanned.join(likely, "row", "left").select(F.col("key").alias(key), ordered(both, KINDS).alias("findings"))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    span = [("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]
    more = [("asked", pa.bool_()), ("label", pa.float64()), ("features", pa.list_(pa.float64()))]
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        for part in by_bytes(batch, "text"):
            read = texts(part)
            sure = [spans_of(SURE, text) for text in read]
            proposed = [list(_proposals(text, found)) for text, found in zip(read, sure, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key"),
                    pa.array(np.arange(row, row + part.num_rows)),
                    pa.array(sure, pa.list_(pa.struct(span))),
                    pa.array(proposed, pa.list_(pa.struct(span + more))),
                ],
                ["key", "row", "sure", "proposed"],
            )
            row += part.num_rows


def _likely(proposed: DataFrame) -> DataFrame | None:
    """``row`` and ``span`` of the proposals that the trees take."""
    known = proposed.where("label is not null")
    drawn = F.pmod(F.xxhash64("row", "start", "kind", "label"), F.lit(1 << 20)) / (1 << 20)
    # Many examples look the same; each look is learned from once, with the
    # number of its examples as its weight.
    examples = known.groupBy("kind", "label", "features", (drawn < HELD_OUT).alias("held_out")).agg(F.count("*").cast("double").alias("times"))
    examples = stored(examples.withColumn("features", array_to_vector("features")), "examples")
    learned = examples.where("not held_out")
    if learned.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=7, weightCol="times").fit(learned)
    # In steps, so that a short table of counts sets the thresholds.
    chance = (F.floor(vector_to_array("probability")[1] * CHANCE_STEPS) / CHANCE_STEPS).alias("chance")

    held_out = trees.transform(examples.where("held_out")).select("kind", "label", "times", chance)
    counts = held_out.groupBy("kind", "chance", "label").agg(F.sum("times").alias("times")).collect()
    of_kind = lambda kind: [(row.chance, row.label, row.times) for row in counts if row.kind == kind]
    bounds = {kind: bound for kind in _NAMES if (bound := threshold(of_kind(kind))) is not None}
    if not bounds:
        return None
    from_here = F.create_map(*(F.lit(part) for item in bounds.items() for part in item))
    asked = proposed.where("asked").withColumn("features", array_to_vector("features"))
    taken = trees.transform(asked).select("row", "kind", "start", "stop", chance).where(F.col("chance") >= from_here[F.col("kind")])
    # Of the kinds that one stretch was proposed as, the likeliest.
    best = taken.groupBy("row", "start", "stop").agg(F.max_by("kind", F.struct("chance", "kind")).alias("kind"))
    return best.select("row", F.struct(F.concat(F.lit("likely_"), "kind").alias("kind"), "start", "stop").alias("span"))


def threshold(examples: list[tuple], precision: float = PRECISION) -> float | None:
    """The lowest probability from which examples are right often enough.
    An example is a probability, a label and, unless it is one, the number
    of times that both occur."""
    counts: dict[float, list[float]] = {}
    for chance, label, *times in examples:
        both = counts.setdefault(chance, [0.0, 0.0])
        both[0] += times[0] if times else 1
        both[1] += label * (times[0] if times else 1)
    lowest, count, right = None, 0.0, 0.0
    for chance in sorted(counts, reverse=True):
        count, right = count + counts[chance][0], right + counts[chance][1]
        if counts[chance][1] and right >= precision * count:
            lowest = chance
    return lowest
