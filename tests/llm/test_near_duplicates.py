import random
import re

from league_analytics.llm.components import connected_components
from league_analytics.llm.near_duplicates import near_duplicates


def _expected(texts, size):
    """Shingle counts and components by comparing all pairs."""
    sets, root = {}, {}
    for key, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[key] = {tuple(words[at : at + size]) for at in range(max(1, len(words) - size + 1))} if words else set()
        root[key] = key

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and find(a) != find(b):
                one, other = sorted((find(a), find(b)))
                root[other] = one
    return {key: (len(sets[key]), find(key)) for key in sets}


def test_equals_all_pairs(spark):
    chosen, texts = random.Random(8), {0: None, 1: "", 2: "  \n", 3: "One", 4: "one", 5: "ONE two", 6: "É one", 7: "é one"}
    vocabulary = [f"w{at}" for at in range(300)]
    for group in range(6):
        base = chosen.choices(vocabulary, k=60 + 20 * group)
        for _ in range(40):
            words = [chosen.choice(vocabulary) if chosen.random() < chosen.choice([0, 0.02, 0.05]) else word for word in base]
            texts[len(texts)] = " ".join(words)
    for size in (2, 5):
        docs = spark.createDataFrame([(key, text, 1) for key, text in texts.items()], "doc_id long, text string, kept int")
        found = near_duplicates(docs, shingle_words=size).collect()
        assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == _expected(texts, size)
        assert all(row.kept == (row.component_id == row.doc_id) for row in found)


def test_rows_without_key_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (3, "a b c"), (3, "a b c")], "doc_id long, text string")
    found = sorted(near_duplicates(docs).collect(), key=lambda row: row.doc_id or 0)
    assert [(row.doc_id, row.component_id, row.kept) for row in found] == [(None, None, True), (3, 3, True), (3, 3, True), (5, 3, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    order = random.Random(3).sample(range(200), 200)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(300, 301), (301, 301)], "a long, b long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert set(found.values()) == {0, 300} and len(found) == 202
