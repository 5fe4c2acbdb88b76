import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from league_analytics.llm import decontamination, jobs, vector_search
from league_analytics.llm.vector_search import nearest


def test_benchmark_matches_equal_a_plain_search(spark, monkeypatch):
    item = [f"q{at}" for at in range(20)]
    texts = {
        1: "start " + " ".join(item[2:16]).upper() + ", end",
        2: " ".join(item[:12]),
        3: "Short item! x short-item",
        4: None,
        5: "... \n",
        6: " ".join([*item[:6], "extra", *item[6:13]]),
    }
    docs = spark.createDataFrame([*texts.items(), (3, texts[3])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "short item"), (9, ""), (10, None)], "item_id long, text string")
    expected = {1: (16, 14, ["7"]), 2: (12, 0, []), 3: (5, 4, ["8"]), 4: (0, 0, []), 5: (0, 0, []), 6: (14, 0, [])}
    for block_bytes in (1 << 20, 20):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
        found = decontamination.contamination(decontamination.benchmark_matches(docs, benchmark)).collect()
        assert len(found) == 7
        assert all((row.n_words, row.n_hit, row.item_ids) == expected[row.doc_id] for row in found)
        assert {row.doc_id for row in found if row.contaminated} == {1, 3}
    near = decontamination.benchmark_matches(docs, benchmark, slop=2)
    assert [(match.item_id, match.exact) for match in near.where("doc_id = 6").head().matches] == [("7", False)]
    assert {row.doc_id: row.near_ids for row in decontamination.contamination(near).collect() if row.near_ids} == {6: ["7"]}
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).where("size(matches) > 0").count() == 0


def test_decontamination_report_equals_a_plain_search(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(decontamination, "SLICE_WORDS", 7)
    monkeypatch.setattr(decontamination, "SLICE_PLACES", 5)
    chance = random.Random(3)
    some = lambda count: [chance.choice("abé") for _ in range(count)]
    items = {f"i{at}": some(chance.choice([1, 5, 9, 13, 14, 30])) for at in range(30)}
    documents = {at: some(chance.randrange(60)) for at in range(40)}
    for at in range(0, 40, 3):
        documents[at][5:5] = items[f"i{at % 30}"]
    documents[40] = ["a"] * 3_000 + ["z"]
    rows = [(at, " ".join(found).replace("a", "A"), None, 1) for at, found in documents.items()] + [(41, None, None, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, matches string, key int").write.parquet(str(tmp_path / "documents.parquet"))
    listed = [*((item_id, "; ".join(found)) for item_id, found in items.items()), ("none", "?")]
    spark.createDataFrame(listed, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {row.doc_id: row for row in jobs.decontamination_job(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for at, text, *_ in rows:
        document = (text or "").lower().split()
        hit, items_found = set(), []
        for item_id, terms in items.items():
            length = min(13, len(terms))
            phrases = {tuple(terms[start : start + length]) for start in range(len(terms) - length + 1)}
            begins = [start for start in range(len(document) - length + 1) if tuple(document[start : start + length]) in phrases]
            hit.update(start + step for start in begins for step in range(length))
            items_found += [item_id] * bool(begins)
        digest = hashlib.sha256(",".join(sorted(items_found)).encode()).hexdigest()
        expected = len(document), len(hit), len(items_found), digest, 0 < len(document) <= 20 * len(hit)
        row = found[at]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == expected


def test_nearest_vectors_against_all_cosines(spark):
    chosen = np.random.default_rng(2)
    vectors = chosen.standard_normal((900, 16)) + 4 * chosen.standard_normal((9, 16)).repeat(100, axis=0)
    vectors[100:140] = vectors[100]  # equal vectors tie
    rows = [(at, vector.tolist(), "taken") for at, vector in enumerate(vectors)]
    odd = [(1000, None, ""), (1001, [0.0] * 16, ""), (1002, [float("nan")] * 16, ""), (1003, [None] * 16, ""), (1004, [1.0], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    found = nearest(table, F.col("vec_id") % 20 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 900, 20):
        own = sorted((row for row in found if row.query_id == query), key=lambda row: row["rank"])
        assert [row["rank"] for row in own] == [1, 2, 3, 4, 5]
        cosines = unit @ unit[query]
        assert all(abs(row.score - cosines[row.vec_id]) < 1e-12 for row in own)
        cosines[query] = -2
        hits += len({row.vec_id for row in own} & set(np.lexsort((np.arange(900), -cosines.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 45 * 5
    assert [row.vec_id for row in sorted(found) if row.query_id == 120] == [100, 101, 102, 103, 104]
    assert nearest(table.limit(0), F.lit(True)).count() == 0
    assert nearest(table.where("vec_id < 3"), F.lit(True)).count() == 6


def test_searches_open_as_many_lists_as_their_neighbours_need(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_ROWS", 10)
    vectors = np.random.default_rng(4).standard_normal((5000, 24))
    table = spark.createDataFrame([(at, vector.tolist()) for at, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(row.query_id, row.vec_id) for row in nearest(table, F.col("vec_id") % 50 == 0).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit[::50] @ unit.T
    cosines[np.arange(100), np.arange(0, 5000, 50)] = -2
    expected = {(query * 50, int(at)) for query, row in enumerate(cosines) for at in np.argsort(-row)[:5]}
    assert len(found & expected) >= 0.95 * len(expected)
