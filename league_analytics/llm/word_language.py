"""Languages of the words of code-switched texts, by a linear-chain
conditional random field.

A word speaks for a language by its affixes and other byte n-grams and by
its entry in a hashed lexicon; learned transitions say how rarely writers
switch between two words.  Forward-backward turns both into the probability
of each language for each word.  Texts are worked on as stretches of
``STRETCH`` words, side by side, so that one step serves thousands of them.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.llm.batches import by_bytes, texts
from league_analytics.llm.samples import sample_by_label

# Texts of each language that the model learns from, and stretches of each.
SAMPLE_PER_LANGUAGE, STRETCHES_PER_TEXT = 400, 3
# Words that are labelled together, and words on either side that count as
# evidence for them.
STRETCH, MARGIN = 32, 8
# Bytes of the longest stretch that is learned from.
LONGEST = 4_096
# Hashed features of words.
FEATURES = 1 << 16
ROUNDS = 25
# UTF-8 bytes of text whose features lie in memory together.
SLICE_BYTES = 1 << 20

UNDETERMINED = "und"

_LETTERS = {*string.ascii_letters.encode(), *range(0x80, 0x100)}
_TO_WORDS = bytes(b | 0x20 if b < 0x80 and b in _LETTERS else b if b in _LETTERS else 0x20 for b in range(256))


class Features(NamedTuple):
    """The hashed features of the words of some texts, word by word."""

    codes: np.ndarray
    starts: np.ndarray  # of the features of each word
    words: np.ndarray  # how many each text has


def word_features(batch: list[str]) -> Features:
    """Whole word, and all n-grams of two to four bytes that touch it,
    with a space at its ends: those at the ends are its affixes."""
    raw = [b" " + text.encode().translate(_TO_WORDS) for text in batch]
    joined = np.frombuffer(b"".join(raw) + b"    ", np.uint8)
    size = len(joined) - 4
    letter = joined != 0x20
    begins = letter[1:] & ~letter[:-1]
    word = np.cumsum(begins)  # of the place after each place, from 1
    ends = np.cumsum([len(one) for one in raw])
    counted = np.concatenate([[0], np.where(ends > 0, word[np.maximum(ends - 2, 0)], 0)])

    wide = joined.astype(np.uint32)
    grams, codes, owners = wide[:size] + np.uint32(1), [], []
    inside = np.ones(size, bool)
    for length in range(2, 5):
        grams = grams * np.uint32(0x01000193) ^ wide[length - 1 : length - 1 + size]
        if length > 2:
            inside = inside & letter[length - 2 : length - 2 + size]
        use = inside & (letter[:size] | letter[1 : 1 + size])
        codes.append(_hashed(grams[use] + np.uint32(length)))
        owners.append(word[:size][use])
    # The lexicon entry of a word mixes its bytes by their place in it.
    at = np.flatnonzero(letter[1 : 1 + size])
    first = np.flatnonzero(begins[:size])
    if len(first):
        place = (at - first[word[at] - 1]).astype(np.uint32)
        mixed = (wide[at + 1] + np.uint32(1)) * (place * np.uint32(0x85EBCA6B) + np.uint32(0xC2B2AE35))
        codes.append(_hashed(np.add.reduceat(mixed, np.searchsorted(at, first), dtype=np.uint32)))
        owners.append(np.arange(1, len(first) + 1))
    owner, code = np.concatenate(owners), np.concatenate(codes)
    order = np.argsort(owner, kind="stable")
    return Features(code[order], np.searchsorted(owner[order], np.arange(1, len(first) + 1)), np.diff(counted))


def _hashed(values: np.ndarray) -> np.ndarray:
    return ((values ^ (values >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # of each feature for each language
    transitions: np.ndarray  # from a language to the next word's

    @classmethod
    def fit(cls, labelled: list[tuple[bytes, str]]) -> Model | None:
        """Learns from stretches of words with one language each; None
        without any.

        Half of the stretches are spliced from two, as such texts alone
        never show a switch.
        """
        languages = sorted({language for _, language in labelled})
        random = np.random.default_rng(5)
        stretches = [[(word, languages.index(language)) for word in words.split()] for words, language in labelled]
        if not stretches:
            return None
        random.shuffle(stretches)
        half = len(stretches) // 2
        for at in range(0, half - 1, 2):
            one, other = stretches[at : at + 2]
            stretches[at : at + 2] = one[: len(one) // 2] + other[len(other) // 2 :], other[: len(other) // 2] + one[len(one) // 2 :]
        stretches = [stretch for stretch in stretches if stretch]

        codes, firsts, lengths = word_features([b" ".join(word for word, _ in stretch).decode() for stretch in stretches])
        right = np.array([language for stretch in stretches for _, language in stretch])
        owner = np.repeat(np.arange(len(right)), np.diff(firsts, append=len(codes)))
        model = cls(languages, np.zeros((FEATURES, len(languages)), np.float32), np.zeros((len(languages), len(languages))))
        wanted = np.eye(len(languages))[right]
        switches = np.ones(len(right) - 1, bool)
        switches[np.cumsum(lengths)[:-1] - 1] = False
        seen = np.zeros_like(model.transitions)
        np.add.at(seen, (right[:-1][switches], right[1:][switches]), 1)
        squares, turns = np.full(model.weights.shape, 1e-3), np.full(seen.shape, 1e-3)
        for _ in range(ROUNDS):
            chances, pairs = model.marginals(np.add.reduceat(model.weights[codes], firsts), lengths)
            missed = wanted - chances
            slope = np.stack([np.bincount(codes, one[owner], FEATURES) for one in missed.T], axis=1) / len(right) - 1e-6 * model.weights
            squares += slope**2 * len(right)
            model.weights[:] += 0.5 * slope * len(right) ** 0.5 / np.sqrt(squares)
            slope = (seen - pairs) / len(right)
            turns += slope**2
            model.transitions[:] += 0.3 * slope / np.sqrt(turns)
        return model

    def marginals(self, emissions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each language for each word, by
        forward-backward, and the expected number of each transition.
        ``lengths`` are those of the stretches that the words form."""
        steps = np.exp(self.transitions)
        firsts = np.cumsum(lengths) - lengths
        # Longest stretches first: those that reach a step lead the table.
        order = np.argsort(-lengths, kind="stable")
        firsts, lengths = firsts[order], lengths[order]
        reach = [int(np.searchsorted(-lengths, -at, side="left")) for at in range(int(lengths.max(initial=0)))]
        spoken = np.exp(emissions - emissions.max(axis=1, keepdims=True)).astype(np.float64) + 1e-30
        forward = np.empty_like(spoken)
        before = None
        for at, count in enumerate(reach):
            here = spoken[firsts[:count] + at]
            if before is not None:
                here = here * (before[:count] @ steps)
            before = here / here.sum(axis=1, keepdims=True)
            forward[firsts[:count] + at] = before
        chances, pairs = forward.copy(), np.zeros_like(steps)
        later = np.ones((len(lengths), len(steps)))
        for at in range(len(reach) - 1, 0, -1):
            count = reach[at]
            ahead = spoken[firsts[:count] + at] * later[:count]
            back = ahead @ steps.T
            previous = forward[firsts[:count] + at - 1]
            total = (previous * back).sum(axis=1, keepdims=True)
            pairs += steps * ((previous / total).T @ ahead)
            later[:count] = back / back.sum(axis=1, keepdims=True)
            chances[firsts[:count] + at - 1] = previous * back / total
        return chances, pairs

    def shares(self, batch: list[str]) -> np.ndarray:
        """The share of each language in the words of each text."""
        found = word_features(batch)
        shares = np.zeros((len(batch), len(self.languages)))
        if len(found.starts):
            emissions = np.add.reduceat(self.weights[found.codes], found.starts)
            at, lengths, inner = stretches_of(found.words)
            chances = self.marginals(emissions[at], lengths)[0][inner]
            some = found.words > 0
            firsts = (np.cumsum(found.words) - found.words)[some]
            shares[some] = np.add.reduceat(chances, firsts) / found.words[some, None]
        return shares


def stretches_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts of so many words, cut into stretches with margins: the words of
    all stretches, the length of each, and which words are no margin.  Those
    are all words of the texts, once and in order."""
    counts = -(-words // STRETCH)
    text = np.repeat(np.arange(len(words)), counts)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRETCH
    low, high = np.maximum(start - MARGIN, 0), np.minimum(start + STRETCH + MARGIN, words[text])
    lengths = high - low
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths - low, lengths)
    own = np.repeat(start, lengths)
    at = place + np.repeat((np.cumsum(words) - words)[text], lengths)
    return at, lengths, (place >= own) & (place < own + STRETCH)


def _chosen_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Some stretches of each text, the same in every run."""
    for batch in batches:
        for part in by_bytes(batch, "text", SLICE_BYTES):
            rows = []
            for text, label in zip(texts(part), part.column("label").to_pylist(), strict=True):
                words = text.encode().translate(_TO_WORDS).split()
                random = np.random.default_rng(len(words))
                for _ in range(min(STRETCHES_PER_TEXT, -(-len(words) // STRETCH))):
                    first = random.integers(0, max(1, len(words) - STRETCH + 1))
                    stretch = b" ".join(words[first : first + STRETCH])
                    if len(stretch) <= LONGEST:
                        rows.append((stretch, label))
            columns = [pa.array([row[at] for row in rows], kind) for at, kind in enumerate((pa.binary(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["stretch", "label"])


def languages(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` and ``shares`` of every row of
    ``docs``: the language of most words, its share of the words, and the
    share of each language.

    ``labelled`` has ``key``, ``text`` and ``label``; about
    ``SAMPLE_PER_LANGUAGE`` texts of each language are learned from.  Rows
    without text or label teach nothing.  A text that is null or has no
    letter is ``und`` with score 0, as is every text when there is nothing
    to learn from; ties go to the first language by name.  Repeated rows
    stay.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    known = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label")).where("text is not null and label is not null")
    chosen = sample_by_label(known, "key", "label", SAMPLE_PER_LANGUAGE).select("text", F.col("label").cast("string").alias("label"))
    stretches = chosen.mapInArrow(_chosen_stretches, "stretch binary, label string").collect()
    model = Model.fit(sorted((bytes(row.stretch), row.label) for row in stretches))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text", SLICE_BYTES):
                read = texts(part)
                shares = model.shares(read) if model else np.zeros((len(read), 1))
                named = np.array([bool(model) and any(map(str.isalpha, text)) for text in read], bool)
                best = shares.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key"),
                        pa.array([model.languages[at] if one else UNDETERMINED for at, one in zip(best, named, strict=True)], pa.string()),
                        pa.array(np.where(named, shares.max(axis=1), 0).clip(0, 1)),
                        pa.array(
                            [list(zip(model.languages, row, strict=True)) if one else [] for row, one in zip(shares.tolist(), named, strict=True)],
                            pa.map_(pa.string(), pa.float64()),
                        ),
                    ],
                    ["key", "lang_pred", "score", "shares"],
                )

    schema = f"key {rows.schema['key'].dataType.simpleString()}, lang_pred string, score double, shares map<string, double>"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
