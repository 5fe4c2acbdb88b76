import os
import random

import corpus_pipeline
from league_analytics.plans.workspace import checkpoint_root


def test_stages_keep_clean_documents_and_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns, name
    after = docs.count()
    assert 0.5 * before < after < before
    # The marked text stands in for a secret made up for the tables.
    assert docs.where("text rlike 'token = \"[0-9a-f]{40}'").count() == 0
    assert stage_result(spark, docs, small_dir) == after


def stage_result(spark, docs, folder):
    return corpus_pipeline.STAGES[-1][1](spark, docs, folder).where("n_tokens > 0 or ids is not null").count()


def test_redaction_stores_no_copy_of_the_texts(spark, small_dir):
    folder = checkpoint_root(spark)
    before = set(os.listdir(folder))
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert corpus_pipeline.redact_secrets(spark, docs, small_dir).count() == docs.count()
    stored = [name for name in set(os.listdir(folder)) - before if os.path.isdir(f"{folder}/{name}/") and name.count("-") == 1]
    assert stored and all("text" not in spark.read.parquet(f"{folder}/{name}").columns for name in stored)


def test_stages_take_odd_rows_and_further_columns(spark, tmp_path):
    # Made-up texts; the token stands in for a secret.
    chosen = random.Random(2)
    text = lambda: " ".join("".join(chosen.choices("abcdefgh", k=5)) for _ in range(60))
    copied, passage, secret = text(), text(), text() + ' token = "0123456789abcdef0123456789abcdef"'
    schema = "doc_id long, text string, n_chars long, findings string, row int, blob string"
    texts = [(1, copied), (None, copied), (1, copied), (None, passage), (7, secret), (7, text()), (8, None), (9, ""), (10, "word " * 50_000)]
    docs = spark.createDataFrame([(key, one, len(one or ""), "kept", at, None) for at, (key, one) in enumerate(texts)], schema)
    folder = str(tmp_path)
    spark.createDataFrame([(7, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = {name: stage(spark, docs, folder) for name, stage in corpus_pipeline.STAGES[:-1]}
    rows = {name: {row.row: row for row in found.collect()} for name, found in left.items()}
    assert all(found.columns == docs.columns for found in left.values())
    assert set(rows["quality"]) == set(range(9))
    assert len({0, 1, 2} & set(rows["near_duplicates"])) == 1 and {3, 4, 5, 6, 7, 8} <= set(rows["near_duplicates"])
    assert set(rows["decontamination"]) == set(range(9)) - {3}
    changed = {at for at, row in rows["secrets"].items() if row.text != texts[at][1]}
    assert changed == {4} and "[secret]" in rows["secrets"][4].text and rows["secrets"][4].n_chars == len(rows["secrets"][4].text)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
