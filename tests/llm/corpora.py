"""Small made-up corpora with odd rows, stored as the jobs read them."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["alpha", "Beta", "gamma", "Über", "x1", "the", "THE", "of", "don't", "naïve", "日本", "9", "end.", "a_b"]


def made_up_text(chosen: random.Random, words: int) -> str:
    return "".join(chosen.choice(WORDS) + chosen.choice([" ", "  ", "\n", ", ", " — "]) for _ in range(words))


def made_up_documents(seed: int, count: int = 120) -> list[tuple]:
    """Documents of all lengths, copies and long texts included."""
    chosen = random.Random(seed)
    texts = [made_up_text(chosen, chosen.choice([1, 5, 19, 20, 21, 60, 300])) for _ in range(count)]
    texts += texts[:20] + [None, "", " \n ", "!!! ---", "the " * 30_000, "y" * 100_000, "alpha"]
    return [(at, text, None, "made up", len(text or "")) for at, text in enumerate(texts)]


def store(spark, folder: str, docs: list[tuple], items: list[tuple]) -> str:
    spark.createDataFrame(docs, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder
