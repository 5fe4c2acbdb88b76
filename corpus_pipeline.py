"""From raw documents to token shards, stage by stage.

Each stage works on all documents that the one before it kept, and all but
the last return the columns of the ``documents`` table, whatever further
columns it has.  Rows are told apart by a number of their own: those without
a ``doc_id``, or that repeat one, are judged like any other.  A null or empty
text is never poor by itself, a copy, contaminated or secret.  An empty table
stays empty.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from league_analytics.llm import byte_bpe, decontamination, near_duplicates, quality, redaction, secret_scan
from league_analytics.llm.jobs import QUALITY_FROM, tokenizer_file
from league_analytics.llm.stored import held_if_small, stored

# Spans of secrets, and documents with any, that every task may hold.
HELD_SPANS = 1_000_000


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that resemble those labelled as poor."""
    rows = Rows.of(docs)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    labels = labels.join(rows.numbered.select("doc_id", rows.number), "doc_id").select(F.col(rows.number).alias("doc_id"), "quality")
    return rows.without(quality.quality_scores(rows.texts(), labels).where(F.col("score") < QUALITY_FROM))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each group of near-duplicates."""
    rows = Rows.of(docs)
    return rows.without(near_duplicates.near_duplicates(rows.texts()).where("not kept"))


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that give benchmark items away."""
    rows = Rows.of(docs)
    found = decontamination.benchmark_matches(rows.texts(), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.without(decontamination.contamination(found).where("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts a mark in place of every secret.  What a text holds depends on
    nothing else, so rows are told apart by the digests of their texts and
    need no stored numbers."""
    blob, spans = _unused(docs, "blob"), _unused(docs, "spans")
    found = secret_scan.secrets(docs).where(F.size("findings") > 0).dropDuplicates(["blob"])
    found = stored(found.select(F.col("blob").alias(blob), F.col("findings").alias(spans)), "redacted")
    # Bounded by what it holds, not only by its rows.
    if (found.agg(F.sum(F.size(spans) + 1)).head()[0] or 0) <= HELD_SPANS:
        found = F.broadcast(found)
    clean = redaction.without(F.col("text"), F.col(spans), "[secret]")
    changed = {"text": clean, "n_chars": F.length(clean).cast("long")}
    joined = docs.withColumn(blob, secret_scan.blob_of(F.col("text"))).join(found, blob, "left")
    return joined.select(
        *(F.when(F.col(spans).isNotNull(), changed[name]).otherwise(F.col(name)).alias(name) if name in changed else name for name in docs.columns)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return byte_bpe.encode(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_unseen),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each result stored before
    the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have."""
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


class Rows(NamedTuple):
    """Documents with a stored number for each row."""

    numbered: DataFrame
    number: str

    @classmethod
    def of(cls, docs: DataFrame) -> Rows:
        number = _unused(docs, "row")
        return cls(stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered"), number)

    def texts(self) -> DataFrame:
        """What operators read, with the number as ``doc_id``."""
        return self.numbered.select(F.col(self.number).alias("doc_id"), "text")

    def without(self, dropped: DataFrame) -> DataFrame:
        """The documents but for those whose numbers ``dropped`` holds."""
        left_out = stored(dropped.select(F.col("doc_id").alias(self.number)), "dropped")
        return self.numbered.join(held_if_small(left_out), self.number, "left_anti").drop(self.number)
