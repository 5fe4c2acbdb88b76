"""Probabilities of whole texts under a model of the corpus itself.

The model is a maximum-entropy model of the next word.  What it knows of the
words before it are hashed features: the last word, the last two, and single
words further back, with the words between them skipped.  The choice of a
word is factored: first one of 32 classes of words that keep similar
company, then a word of that class.  The last class holds all rarer words,
in groups by their hash: the words before them choose the group like a
word, and within it words follow their counts.  Rarer words also count
among the words before, by a finer hash.

Weights grow by gradient updates.  In each round every task adds up, for its
share of the texts, how often each feature met each class or word and how
often the present model expected it; only these sums, whose size is fixed,
leave the tasks.  Every text is learned from in one round.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate, chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from league_analytics.llm.batches import by_bytes, texts
from league_analytics.llm.stored import stored

# Classes, the rare one included, and words of each other class.
CLASSES, MEMBERS = 32, 64
MODELLED = (CLASSES - 1) * MEMBERS
# The number that stands before a text, and those of rarer words, by hash;
# each group of rarer words has as many of them.
_START, _RARER, _HASHES = MODELLED + 1, MODELLED + 2, 1 << 11
# Most words whose counts every task holds, the commonest; others are joined.
HELD_WORDS = 1 << 17
# Parts of the texts, of all, that each round of updates learns from; the
# first round is the cheapest.
ROUNDS = (3, 1)
# Imagined occurrences that hold back weights of features seen rarely.
PRIOR = 8.0
# Distinct words that a task counts before it passes them on.
_COUNTED = 1 << 19
# Tokens whose scores lie in memory together.
_TOKENS = 1 << 13
# Words that show what company a word keeps.
_COMPANY = 128
# Rows of feature weights for classes: by the last word, by single words
# further back, by the last two words; and for words, by class and last word.
_LAST, _SKIPPED, _PAIRS, _WITHIN = 1 << 12, 1 << 12, 1 << 13, 1 << 14
_FEATURES = 4
# No word is empty, so this can stand for the end of a text.
_END = b""


def token_list(text: str) -> list[bytes]:
    """What stands between ASCII white space, with A-Z lower-cased, and an
    end."""
    return [*text.encode().lower().split(), _END]


def text_scores(docs: DataFrame, learned_from: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every row of ``docs``: ``score`` under the
    model, ``base_score`` when every word only follows its count plus one.

    Also ``n_tokens``, ``n_known`` (tokens that occur in the texts learned
    from) and ``train_tokens``, the number of tokens learned from.  The
    condition ``learned_from`` selects the rows to learn from.

    A null text is an empty one and has one token, its end.  Repeated rows
    stay and are learned from as often.  When there is nothing to learn
    from, all tokens are unknown and both scores are 0.
    """
    learned = F.coalesce(learned_from, F.lit(False))
    rows = docs.select(F.col(key).alias("key"), learned.alias("learned"), F.col(text).alias("text"))
    counts = stored(rows.where("learned").select("text").mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    vocabulary, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).head()
    held = sorted(((bytes(row.word), row.n) for row in _commonest(counts, HELD_WORDS).collect()), key=lambda one: (-one[1], one[0]))
    frequencies = np.array([n for _, n in held], np.int64)
    groups = _rarer_groups(counts, held[:MODELLED])

    # Stored once, so that row numbers stay what they are.
    schema = (
        f"key {rows.schema['key'].dataType.simpleString()}, row long, learned boolean, n_tokens long, known long, logs double, "
        "rare_logs double, ids binary, others array<struct<word: binary, n: long>>"
    )
    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    coded = stored(numbered.mapInArrow(_code([word for word, _ in held], frequencies, groups), schema), "coded")
    found = (
        coded.select("row", F.inline("others")).withColumnRenamed("n", "times").join(counts, "word")
        .groupBy("row").agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    model = Model.fit(coded.where("learned"), frequencies[:MODELLED], groups, total)
    scored = coded.select("row", "key", "n_tokens", "known", "logs", "rare_logs", "ids").mapInArrow(
        _score(model), schema.split(", learned")[0] + ", n_tokens long, known long, logs double, rare_logs double, modelled double"
    )
    more = F.coalesce("more_logs", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * float(np.log10(total + vocabulary + 1))).alias("base_score"),
        (F.col("modelled") + F.col("rare_logs") + more).alias("score"),
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each token occurs in the texts of a task, in parts."""

    def part() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for some in by_bytes(batch, "text"):
            for text in texts(some):
                counts.update(token_list(text))
            if len(counts) > _COUNTED:
                yield part()
                counts.clear()
    yield part()


def _commonest(counts: DataFrame, most: int) -> DataFrame:
    """The commonest words, at most ``most``.  Where to stop follows from a
    small table of how many words have counts of each size, so that no
    candidates are gathered."""
    size = F.floor(F.log2("n") * 16)
    sizes = sorted(((row.size, row["count"]) for row in counts.groupBy(size.alias("size")).count().collect()), reverse=True)
    reached = zip(accumulate(count for _, count in sizes), (least for least, _ in sizes))
    least = [least for total, least in reached if total <= most]
    return counts.where(size >= least[-1]) if least else counts.limit(0)


def _rarer_number(word: bytes) -> int:
    return _RARER + zlib.crc32(word) % _HASHES


def _rarer_groups(counts: DataFrame, modelled: list[tuple[bytes, int]]) -> np.ndarray:
    """The counts plus one of all words but the modelled, added up for each
    group, and one more for unknown words."""
    sums = np.ones(MEMBERS)
    group = (F.crc32("word") % _HASHES % MEMBERS).cast("int")
    for row in counts.groupBy(group.alias("group")).agg(F.sum(F.col("n") + 1).alias("held")).collect():
        sums[row.group] += row.held
    for word, n in modelled:
        sums[(_rarer_number(word) - _RARER) % MEMBERS] -= n + 1
    return sums


def _code(held: list[bytes], frequencies: np.ndarray, groups: np.ndarray):
    """The function that gives, for each text, the numbers of its words,
    sums over the words whose counts are held, and all other words."""
    logs, of_group = np.concatenate([[0.0], np.log10(frequencies + 1.0)]), np.log10(groups)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {word: at for at, word in enumerate(held, 1)}
        named = np.array([0, *range(1, len(held[:MODELLED]) + 1), *map(_rarer_number, held[MODELLED:])])
        for batch in batches:
            for part in by_bytes(batch, "text"):
                found: list[tuple] = []
                others: list[Counter] = []
                for text in texts(part):
                    tokens = token_list(text)
                    coded = np.fromiter(map(numbers.get, tokens, repeat(0)), np.int64, len(tokens))
                    ids, unheld = named[coded], np.flatnonzero(coded == 0)
                    words = [tokens[at] for at in unheld.tolist()]
                    ids[unheld] = np.fromiter(map(_rarer_number, words), np.int64, len(words))
                    others.append(Counter(words))
                    rare = ids >= _RARER
                    within = logs[coded[rare]] - of_group[(ids[rare] - _RARER) % MEMBERS]
                    found.append((
                        len(tokens), int(np.count_nonzero(coded)), float(logs[coded].sum()), float(within.sum()), ids.astype(np.uint16).tobytes(),
                    ))
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary())
                columns = [pa.array([one[at] for one in found], kind) for at, kind in enumerate(kinds)]
                names = ["key", "row", "learned", "n_tokens", "known", "logs", "rare_logs", "ids", "others"]
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in names[:3]), *columns, _bags(others)], names)

    return run


def _bags(bags: list[Counter]) -> pa.ListArray:
    """Words and their counts, as a list for each bag."""
    ends = pa.array(np.cumsum([0, *map(len, bags)]), pa.int32())
    flat = [pa.array(chain.from_iterable(bags), pa.binary()), pa.array(chain.from_iterable(map(Counter.values, bags)), pa.int64())]
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(flat, ["word", "n"]))


class Contexts(NamedTuple):
    """Tokens with the words before them, and the text that each is of."""

    token: np.ndarray
    before: tuple[np.ndarray, np.ndarray, np.ndarray]  # nearest first
    text: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array) -> Contexts:
        start = np.full(3, _START, np.uint16)
        coded = [np.frombuffer(one.as_buffer(), np.uint16) for one in ids]
        flat = np.concatenate([part for one in coded for part in (start, one)]).astype(np.int64)
        text = np.repeat(np.arange(len(coded)), [len(one) for one in coded])
        at = np.arange(len(text)) + 3 * (text + 1)
        return cls(flat[at], (flat[at - 1], flat[at - 2], flat[at - 3]), text)

    def parts(self) -> Iterator[Contexts]:
        for start in range(0, len(self.token), _TOKENS):
            some = slice(start, start + _TOKENS)
            yield Contexts(self.token[some], tuple(one[some] for one in self.before), self.text[some])

    def features(self) -> list[np.ndarray]:
        """Rows of the class weights that each token's features stand for."""
        last, second, third = self.before
        pairs = (last * 40_503 + second * 30_011) % _PAIRS
        return [last, _LAST + second, _LAST + third, _LAST + _SKIPPED + pairs]


class Model(NamedTuple):
    """``place`` gives each word, by number, a class and a place in it, as
    one number; rarer words have the place of their group."""

    place: np.ndarray
    class_bias: np.ndarray
    word_bias: np.ndarray
    class_weights: np.ndarray
    word_weights: np.ndarray

    @classmethod
    def fit(cls, coded: DataFrame, frequencies: np.ndarray, groups: np.ndarray, total: int) -> Model | None:
        """None when there is nothing to learn from."""
        if not total:
            return None
        coded = coded.select("row", "ids")
        company = summed(coded, _company, MODELLED * _COMPANY).reshape(MODELLED, _COMPANY)
        # Neither 0 nor the start of a text is ever chosen.
        place = np.concatenate([[0], similar_groups(company), [0], MODELLED + np.arange(_HASHES) % MEMBERS])
        held = np.zeros(CLASSES * MEMBERS)
        held[place[1 : len(frequencies) + 1]] = frequencies
        sizes = held.reshape(CLASSES, MEMBERS).sum(axis=1)
        sizes[-1] = total - frequencies.sum()
        held[MODELLED:] = groups * max(sizes[-1], 0.5) / groups.sum()
        with np.errstate(divide="ignore"):
            # A class without words in the corpus keeps a small share.
            bias = np.log(np.maximum(sizes, 0.5) / total), np.log(held.reshape(CLASSES, MEMBERS) / np.maximum(sizes, 0.5)[:, None])
        model = cls(
            place, bias[0].astype(np.float32), np.maximum(bias[1], -25).astype(np.float32),
            np.zeros((_LAST + _SKIPPED + _PAIRS, CLASSES), np.float32), np.zeros((_WITHIN, MEMBERS), np.float32),
        )
        size = 2 * (model.class_weights.size + model.word_weights.size)
        part = F.pmod(F.xxhash64("row"), F.lit(sum(ROUNDS)))
        for number, parts in enumerate(ROUNDS):
            first = sum(ROUNDS[:number])
            model = model.updated(summed(coded.where(part.between(first, first + parts - 1)), model.sums, size))
        return model

    def class_chances(self, features: list[np.ndarray]) -> np.ndarray:
        weights = self.class_weights[features[0]]
        for rows in features[1:]:
            weights += self.class_weights[rows]
        return _softmax(weights + self.class_bias)

    def words_within(self, some: Contexts) -> tuple[np.ndarray, np.ndarray]:
        """The places of tokens and the rows of their features."""
        place = self.place[some.token]
        return place, (some.before[0] * 61 + place // MEMBERS * 4_099) % _WITHIN

    def word_chances(self, place: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The chances of all words of the class that each place is in."""
        return _softmax(self.word_weights[rows] + self.word_bias[place // MEMBERS])

    def sums(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """How often features met each class and each word of a class, then
        how often they were expected to."""
        met, expected = ([np.zeros(one.shape, np.float32) for one in (self.class_weights, self.word_weights)] for _ in range(2))
        # Without weights, chances don't depend on features: it is enough to
        # count these.
        fresh = not self.class_weights.any()
        seen, seen_within = np.zeros((len(self.class_weights), 1), np.float32), np.zeros((_WITHIN, CLASSES), np.float32)
        for some in _contexts(batches):
            of_class = self.place[some.token] // MEMBERS
            features = some.features()
            chances = None if fresh else self.class_chances(features)
            for rows in features:
                _count_at(met[0], rows, of_class)
                if fresh:
                    _count_at(seen, rows, 0)
                else:
                    _add_rows(expected[0], rows, chances)
            place, rows = self.words_within(some)
            _count_at(met[1], rows, place % MEMBERS)
            if fresh:
                _count_at(seen_within, rows, of_class)
            else:
                _add_rows(expected[1], rows, self.word_chances(place, rows))
        if fresh:
            expected = [seen * _softmax(self.class_bias[None].copy()), seen_within @ _softmax(self.word_bias.copy())]
        return np.concatenate([one.reshape(-1) for one in (*met, *expected)])

    def updated(self, sums: np.ndarray) -> Model:
        met, expected = sums.reshape(2, -1)
        steps = np.log((met + PRIOR) / (expected + PRIOR)).astype(np.float32)
        of_classes, of_words = np.split(steps, [self.class_weights.size])
        # Features that act together share the step.
        return self._replace(
            class_weights=self.class_weights + of_classes.reshape(self.class_weights.shape) / _FEATURES,
            word_weights=self.word_weights + of_words.reshape(self.word_weights.shape),
        )

    def scores(self, ids: pa.Array) -> np.ndarray:
        """Log10 probability of each text; a rarer word counts as its group."""
        total = np.zeros(len(ids))
        for some in Contexts.of(ids).parts():
            every = np.arange(len(some.token))
            logs = np.log10(self.class_chances(some.features())[every, self.place[some.token] // MEMBERS].astype(np.float64))
            place, rows = self.words_within(some)
            logs += np.log10(self.word_chances(place, rows)[every, place % MEMBERS].astype(np.float64))
            total += np.bincount(some.text, logs, minlength=len(ids))
        return total


def _softmax(weights: np.ndarray) -> np.ndarray:
    # In these bounds no sum overflows, and no chance rounds to nothing.
    np.clip(weights, -40, 40, out=weights)
    np.exp(weights, out=weights)
    weights /= weights @ np.ones((weights.shape[1], 1), np.float32)
    return weights


def _count_at(target: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> None:
    np.add.at(target.reshape(-1), rows * target.shape[1] + columns, np.float32(1))


def _add_rows(target: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Adds each row of ``values`` to the given row of ``target``."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    ordered = rows[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(rows) else order
    if len(starts):
        target[ordered[starts]] += np.add.reduceat(values[order], starts)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Contexts]:
    for batch in batches:
        for part in by_bytes(batch, "ids"):
            yield from Contexts.of(part.column("ids")).parts()


def _company(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """How often each modelled word follows each of the commonest words,
    closely."""
    found = np.zeros(MODELLED * _COMPANY, np.float32)
    for some in _contexts(batches):
        for before in some.before:
            near = (some.token <= MODELLED) & (before <= _COMPANY)
            np.add.at(found, (some.token[near] - 1) * _COMPANY + before[near] - 1, np.float32(1))
    return found


def similar_groups(company: np.ndarray) -> np.ndarray:
    """A place for each row, so that each run of ``MEMBERS`` places holds
    rows of similar direction: groups are halved along their main spread
    until they are small enough."""
    shares = np.sqrt(company / np.maximum(company.sum(axis=1, keepdims=True), 1))
    groups = [(np.arange(len(shares)), len(shares) // MEMBERS)]
    place, start = np.zeros(len(shares), np.int64), 0
    while groups:
        rows, count = groups.pop()
        if count == 1:
            place[rows] = start + np.arange(len(rows))
            start += len(rows)
            continue
        spread = shares[rows] - shares[rows].mean(axis=0)
        axis = np.linalg.eigh(spread.T @ spread)[1][:, -1]
        rows = rows[np.argsort(spread @ axis, kind="stable")]
        half = count // 2
        groups += [(rows[half * MEMBERS :], count - half), (rows[: half * MEMBERS], half)]
    return place


# Numbers of a sum that are added up together.
_BLOCK = 1 << 16


def summed(rows: DataFrame, of_task: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum of one array of ``size`` numbers per task of ``rows``.

    Arrays are cut into blocks, which are added up by other tasks; the
    driver gets a single array."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = of_task(batches).astype(np.float32)
        for block, start in enumerate(range(0, size, _BLOCK)):
            part = whole[start : start + _BLOCK]
            if part.any():
                yield _block(block, part)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column("block").to_pylist(), batch.column("part"), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(part.as_buffer(), np.float32).astype(np.float64)
        for block, part in sums.items():
            yield _block(block, part.astype(np.float32))

    schema, total = "block int, part binary", np.zeros(size, np.float32)
    for row in rows.mapInArrow(cut, schema).repartition("block").mapInArrow(add, schema).collect():
        part = np.frombuffer(row.part, np.float32)
        total[row.block * _BLOCK : row.block * _BLOCK + len(part)] = part
    return total


def _block(number: int, part: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["block", "part"])


def _score(model: Model | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "ids"):
                scores = model.scores(part.column("ids")) if model else np.zeros(part.num_rows)
                names = ["key", "row", "n_tokens", "known", "logs", "rare_logs"]
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in names), pa.array(scores)], [*names, "modelled"])

    return run
