import random

import numpy as np
import pytest

from league_analytics.llm.quality import quality_scores
from league_analytics.llm.word_language import Model, languages, stretches_of


def _text(chosen, syllables, words=60):
    return " ".join("".join(chosen.choices(syllables, k=chosen.randint(1, 3))) for _ in range(words))


LANGUAGES = {"aa": ["the", "ing", "and", "er"], "bb": ["ción", "que", "los", "ar"], "cc": ["ung", "sch", "heit", "ü"]}


def test_language_of_held_out_and_odd_texts(spark):
    chosen = random.Random(6)
    rows = [(at, _text(chosen, LANGUAGES[name]), name) for at, name in enumerate(list(LANGUAGES) * 60)]
    odd = [(1000, None, "aa"), (1001, "", None), (1002, "12 … !", None), (1003, "ü", None), (1004, "la " * 90_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {row.doc_id: row for row in languages(docs, docs.where("doc_id % 4 != 2")).collect()}
    held_out = [row for row in rows if row[0] % 4 == 2]
    assert sum(found[key].lang_pred == name for key, _, name in held_out) >= 0.97 * len(held_out)
    assert [found[key].lang_pred for key in (1000, 1001, 1002)] == ["und"] * 3
    assert found[1003].lang_pred != "und" and all(0 <= row.score <= 1 for row in found.values())
    mixed = spark.createDataFrame([(1, _text(chosen, LANGUAGES["aa"], 40) + " " + _text(chosen, LANGUAGES["bb"], 20))], "doc_id long, text string")
    shares = languages(mixed, docs).head().shares
    assert shares["aa"] == pytest.approx(2 / 3, abs=0.12) and shares["bb"] == pytest.approx(1 / 3, abs=0.12)
    assert {row.lang_pred for row in languages(docs, docs.limit(0)).collect()} == {"und"}


def test_forward_backward_equals_summing_over_all_paths():
    chosen = np.random.default_rng(1)
    model = Model(["a", "b"], np.zeros((1, 2)), chosen.standard_normal((2, 2)))
    emissions, lengths = chosen.standard_normal((7, 2)), np.array([3, 4])
    chances, pairs = model.marginals(emissions, lengths)
    expected, steps, start = np.zeros((7, 2)), np.zeros((2, 2)), 0
    for length in lengths:
        paths = [tuple(int(bit) for bit in f"{number:0{length}b}") for number in range(2**length)]
        weights = np.exp([sum(emissions[start + at, one] for at, one in enumerate(path)) + sum(model.transitions[a, b] for a, b in zip(path, path[1:])) for path in paths])
        for path, weight in zip(paths, weights / weights.sum()):
            for at, one in enumerate(path):
                expected[start + at, one] += weight
            for a, b in zip(path, path[1:]):
                steps[a, b] += weight
        start += length
    assert np.allclose(chances, expected) and np.allclose(pairs, steps)


def test_quality_of_held_out_and_odd_texts(spark):
    chosen = random.Random(7)
    texts = [(at, _text(chosen, LANGUAGES["aa"]) if at % 2 else _text(chosen, ["$$", "||", "!!"])) for at in range(200)]
    docs = spark.createDataFrame([*texts, (900, None), (901, ""), (902, "the " * 90_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(at, at % 2) for at in range(150)] + [(None, 1), (3, None)], "doc_id long, quality int")
    found = {row.doc_id: row.score for row in quality_scores(docs, labels).collect()}
    assert all((found[at] > 0.5) == bool(at % 2) for at in range(150, 200))
    assert found[900] == found[901] == 0.5 and all(0 <= score <= 1 for score in found.values())
    assert {row.score for row in quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_stretches_give_every_word_once_with_its_neighbours():
    words = np.array([0, 1, 31, 32, 33, 64, 200, 0, 5])
    at, lengths, inner = stretches_of(words)
    assert at[inner].tolist() == list(range(words.sum())) and lengths.sum() == len(at)
    # Within a long text, every word has neighbours on both sides.
    start, first = np.cumsum(lengths) - lengths, words[:6].sum()
    edges = {int(one) for one in (*at[start], *at[start + lengths - 1]) if first < one < first + 199}
    assert not edges & set(at[inner][np.isin(np.flatnonzero(inner), [*start, *(start + lengths - 1)])].tolist())
