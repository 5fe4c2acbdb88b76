"""Resampling, ranked search and model scores against plain versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from corpora import DOCS, made_up_documents, made_up_text, store
from league_analytics.llm import jobs
from league_analytics.llm.importance_resampling import ngrams, resample
from league_analytics.llm.language_model import text_scores
from league_analytics.llm.lexical_search import ranked_search

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    chosen = random.Random(5)
    docs = made_up_documents(5)
    items = [(at, made_up_text(chosen, 12)) for at in range(9)] + [(9, None), (10, ""), (11, "nowhere"), (12, "the the of")]
    return store(spark, str(tmp_path_factory.mktemp("corpus")), docs, items), docs, items


def test_ngrams_are_runs_of_words():
    text, found = "The  cat - sat,the CAT", ["the", "cat", "sat", "the", "cat"]
    for size in (1, 2, 3, 6):
        assert [one.decode() for one in ngrams(text, size)] == [" ".join(found[at : at + size]) for at in range(len(found) - size + 1)]


def plain_resampling(docs, target, longest=1, buckets=10_000, percent=10):
    def bag(text):
        found = plain_words(text)
        runs = (found[at : at + size] for size in range(1, longest + 1) for at in range(len(found) - size + 1))
        return [zlib.crc32(" ".join(run).encode()) % buckets for run in runs]

    bags, wanted = [bag(row[1]) for row in docs], Counter(one for text in target for one in bag(text))
    held = Counter(one for some in bags for one in some)
    s, t = held.total(), wanted.total()
    gains = [math.floor(1000 * math.log((wanted[k] + 1) * (s + buckets) / ((held[k] + 1) * (t + buckets)))) for k in range(buckets)]
    rows = []
    for row, some in zip(docs, bags):
        weight = sum(gains[one] for one in some) // len(some) if some else 0
        drawn = int(hashlib.sha256(f"2024:{row[0]}".encode()).hexdigest()[:8], 16)
        rows.append([row[0], len(some), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None])
    able = sorted((one for one, row in zip(rows, docs) if len(plain_words(row[1])) >= 20), key=lambda one: (-one[3], one[0]))
    for rank, one in enumerate(able[: percent * len(able) // 100], 1):
        one[4] = rank
    return sorted(map(tuple, rows))


def test_resampling_equals_a_plain_version(spark, corpus):
    folder, docs, items = corpus
    found = jobs.importance_resampling_job(spark, folder)
    assert sorted(map(tuple, found.collect())) == plain_resampling(docs, [text for _, text in items])
    pairs = resample(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"), longest=2, buckets=50, percent=40)
    assert sorted(map(tuple, pairs.collect())) == plain_resampling(docs, [text for _, text in items], 2, 50, 40)


def test_resampling_of_odd_tables(spark):
    schema = "doc_id long, text string, key string, features int, score int"
    rows = [(1, "the " * 30, "k", 1, 1), (1, "the " * 30, "k", 1, 1), (None, "of " * 30, None, None, None)]
    target = spark.createDataFrame([], "text string")
    found = resample(spark.createDataFrame(rows, schema), target, percent=100).collect()
    assert sorted((row.doc_id or 0, row.rank or 0) for row in found) == [(0, 0), (1, 1), (1, 2)]
    assert [row.score for row in found if row.doc_id is None] == [None]
    assert resample(spark.createDataFrame([], schema), target).count() == 0


def plain_search(docs, items, top=10):
    bags = {row[0]: Counter(plain_words(row[1])) for row in docs}
    sizes = {key: bag.total() for key, bag in bags.items() if bag}
    holding = Counter(word for bag in bags.values() for word in bag)
    rows = []
    for item, text in items:
        scores = Counter()
        for word in plain_words(text):
            weight = math.floor(1000 * math.log((2 * len(sizes) + 2) / (2 * holding[word] + 1)))
            for key, size in sizes.items():
                if times := bags[key][word]:
                    length = 25 + 75 * size * len(sizes) // sum(sizes.values())
                    scores[key] += weight * (1_000_000_000 * times // (1000 * times + 8 * length))
        best = sorted((-score, key) for key, score in scores.items() if score > 0)[:top]
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(best, 1)]
    return sorted(rows)


def test_search_equals_a_plain_version(spark, corpus, monkeypatch):
    folder, docs, items = corpus
    expected = plain_search(docs, items)
    assert sorted(map(tuple, jobs.lexical_search_job(spark, folder).collect())) == expected
    # The same in small blocks of items and scores.
    for name, value in {"BLOCK_BYTES": 200, "_SCORES": 16, "_ENTRIES": 7}.items():
        monkeypatch.setattr(f"league_analytics.llm.lexical_search.{name}", value)
    assert sorted(map(tuple, jobs.lexical_search_job(spark, folder).collect())) == expected


def test_search_of_odd_tables(spark):
    schema = "doc_id long, text string, item_id int, keys string, bag int, length int"
    docs = [(2, "red fox", 1, "", 1, 1), (2, "red fox", 1, "", 1, 1), (1, "Fox red", 1, "", 1, 1), (None, "red", 1, "", 1, 1), (3, None, 1, "", 1, 1), (4, "sea", 1, "", 1, 1)]
    items = spark.createDataFrame([("a", "fox"), ("a", "fox"), ("b", None)], "item_id string, text string")
    found = ranked_search(spark.createDataFrame(docs, schema), items, top=2).collect()
    assert sorted((row.item_id, row.rank, row.doc_id) for row in found) == [("a", 1, 1), ("a", 2, 2)]
    assert ranked_search(spark.createDataFrame([], schema), items).count() == 0
    assert ranked_search(spark.createDataFrame(docs, schema), items.limit(0)).count() == 0


def test_base_scores_equal_a_plain_version(spark, corpus, monkeypatch):
    folder, docs, _ = corpus
    tokens = {row[0]: [*(row[1] or "").encode().lower().split(), b""] for row in docs}
    held_out = {key: zlib.crc32(str(key).encode()) % 7 == 2 for key in tokens}
    counts = Counter(one for key, some in tokens.items() if not held_out[key] for one in some)
    total = counts.total()
    # Once with all counts held by every task, once with most of them joined.
    for held in (1 << 17, 4):
        monkeypatch.setattr("league_analytics.llm.language_model.HELD_WORDS", held)
        found = {row.doc_id: row for row in jobs.language_model_job(spark, folder).collect()}
        assert len(found) == len(docs)
        for key, some in tokens.items():
            row, base = found[key], sum(math.log10((counts[one] + 1) / (total + len(counts) + 1)) for one in some)
            assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out[key], len(some), sum(one in counts for one in some), total)
            assert row.base_score == pytest.approx(base) and row.score < 0


def test_model_learns_which_words_follow(spark):
    chosen = random.Random(8)
    pairs = [(f"p{at}", f"q{at}") for at in range(30)]
    text = lambda: " ".join(word for _ in range(40) for word in chosen.choice(pairs))
    docs = spark.createDataFrame([(at, text()) for at in range(400)], "doc_id long, text string")
    found = text_scores(docs, docs["doc_id"] % 4 != 0).where("doc_id % 4 = 0").collect()
    gain = sum(row.score - row.base_score for row in found) / sum(row.n_tokens for row in found)
    assert gain > 0.3  # half of the words follow from the one before


def test_probabilities_of_all_short_texts_add_up(spark):
    chosen, words = random.Random(9), ["u", "v", "w", "x", "unseen"]
    learned = [" ".join(chosen.choices(words[:4], range(1, 5), k=chosen.randint(0, 2))) for _ in range(300)]
    short = ["", *words, *(f"{a} {b}" for a in words for b in words)]
    docs = spark.createDataFrame(list(enumerate(learned + short)), "doc_id long, text string")
    found = text_scores(docs, docs["doc_id"] < len(learned)).where(f"doc_id >= {len(learned)}").collect()
    assert len(found) == len(short) and 0.6 < sum(10**row.score for row in found) <= 1


def test_scores_of_odd_tables(spark):
    schema = "doc_id long, text string, row int, word string, score int"
    docs = spark.createDataFrame([(1, None, 1, "", 1), (1, None, 1, "", 1), (None, "A a", 1, "", 1)], schema)
    found = text_scores(docs, docs["doc_id"].isNotNull()).collect()
    assert sorted((row.doc_id or 0, row.n_tokens, row.n_known, row.train_tokens) for row in found) == [(0, 3, 1, 2), (1, 1, 1, 2), (1, 1, 1, 2)]
    nothing = text_scores(docs, docs["doc_id"] > 5).collect()
    assert [(row.n_known, row.base_score, row.score) for row in nothing] == [(0, 0.0, 0.0)] * 3
    assert text_scores(docs.limit(0), docs["doc_id"] > 5).count() == 0


def test_rarer_words_follow_their_neighbours_too(spark):
    # Half of these words are too rare to be modelled one by one.
    chosen = random.Random(3)
    words = [f"w{at}" for at in range(4_000)]
    common, rare = words[:2_000], words[2_000:]
    key_of = lambda word: common[zlib.crc32(word.encode()) % 64]
    text = lambda: " ".join(f"{key_of(word)} {word}" for word in chosen.choices(rare, k=40)) + " " + " ".join(common)
    docs = spark.createDataFrame([(at, text()) for at in range(200)], "doc_id long, text string")
    asked = [(1_000 + at, f"{key_of(word)} {word}") for at, word in enumerate(rare[:200])]
    asked += [(2_000 + at, f"{common[(zlib.crc32(word.encode()) + 1) % 64]} {word}") for at, word in enumerate(rare[:200])]
    docs = docs.union(spark.createDataFrame(asked, docs.schema))
    found = {row.doc_id: row.score for row in text_scores(docs, docs["doc_id"] < 1_000).collect()}
    gain = [found[1_000 + at] - found[2_000 + at] for at in range(200)]
    assert sum(gain) / len(gain) > 0.3
