"""One function of a session and a folder of tables for each operator on
text corpora.  Each applies its operator to every row of its table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from league_analytics.llm import (
    byte_bpe,
    decontamination,
    importance_resampling,
    language_model,
    lexical_search,
    near_duplicates,
    personal_data,
    quality,
    redaction,
    secret_scan,
    token_counts,
    url_filters,
    vector_search,
    word_language,
)

TOKENIZER = "byte_bpe_50k.json"


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a
    context of 1,024 tokens."""
    return token_counts.token_counts(_read(spark, folder, "documents"), tokenizer_file())


def byte_bpe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from
    them, to compare tokenised corpora without moving them."""
    encoded = byte_bpe.encode(_read(spark, folder, "documents"), tokenizer_file())
    return byte_bpe.decode(encoded, tokenizer_file()).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group and survivor of every document under two-word shingles."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"), shingle_words=2)


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, which items it
    would give away, and which it holds with words slightly out of place."""
    found = decontamination.benchmark_matches(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), slop=2)
    item_ids = F.col("item_ids")
    return decontamination.contamination(found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", item_ids).cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        "near_ids",
    )


def vector_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _read(spark, folder, "embeddings")
    return vector_search.nearest(vectors, F.col("vec_id") % 50 == 0)


# Networks and sections whose pages are always taken or never.
URL_RULES = [
    url_filters.Rule("block", "net", "/"),
    url_filters.Rule("allow", "example.net", "/en/"),
    url_filters.Rule("block", "example.com", "/de/"),
    url_filters.Rule("allow", "org", "/fr/"),
]


def url_filters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take or leave each crawled page, by its address."""
    return url_filters.url_verdicts(_read(spark, folder, "pages"), URL_RULES)


def _counted(spans: str, kinds: list[str]) -> list[Column]:
    """How many spans of each kind there are, a digest of these spans, and
    all spans as text."""
    of = lambda *names: F.filter(spans, lambda span: span.kind.isin(*names))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    digest = F.sha2(redaction.listed(of(*kinds)).cast("binary"), 256)
    return [*counts, digest.alias("base_sha256"), redaction.listed(F.col(spans)).alias("spans")]


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, by kind and place."""
    found = secret_scan.secrets(_read(spark, folder, "documents"))
    return found.select("doc_id", *_counted("findings", ["assign", "access", "hex"]))


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several equal folds."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def word_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from three quarters of
    those whose language is known."""
    docs, held_out = _read(spark, folder, "documents"), _in_fold(4, 2)
    return word_language.languages(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares")


# Score from which a document is worth keeping.
QUALITY_FROM = 0.3


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the
    labels."""
    held_out = _in_fold(5, 0)
    scored = quality.quality_scores(_read(spark, folder, "documents"), _read(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_FROM).cast("int").alias("predicted"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, by kind and place."""
    found = personal_data.personal_data(_read(spark, folder, "documents"))
    return found.select("doc_id", *_counted("findings", ["email", "ip", "card", "phone"]))


def importance_resampling_job(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark."""
    return importance_resampling.resample(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def lexical_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return lexical_search.ranked_search(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, learned from six sevenths of them."""
    held_out = _in_fold(7, 2)
    scored = language_model.text_scores(_read(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
