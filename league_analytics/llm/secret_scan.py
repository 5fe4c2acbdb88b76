"""Secrets in every version of every text, each content scanned once.

A ledger remembers, by the digest of a content, which rules have scanned it
and what they found.  A run looks only for the pairs of content and rule
version that the ledger lacks, appends them, and joins the findings to all
paths that hold the content.  So copies, unchanged files and old versions
cost a lookup, and a changed rule rescans without the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from league_analytics.llm.batches import by_bytes, texts
from league_analytics.llm.redaction import SPANS, Kind, ordered, pattern, spans_of
from league_analytics.llm.stored import held_if_small, stored
from league_analytics.operators.joins import salted_join
from league_analytics.plans.workspace import fresh_dir

_ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Every rule with its version, which must rise when the rule changes.
RULES = [
    (Kind("assign", pattern(_ASSIGNED, lambda found: len(found[2]) >= 6, re.ASCII | re.IGNORECASE)), 1),
    (Kind("access", pattern(r"AKIA[A-Z0-9]+", lambda found: len(found[0]) >= 20)), 1),
    (Kind("hex", pattern(r"(?<![0-9a-f])[0-9a-f]{24,}")), 1),
    (Kind("private_key", pattern(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[^-]+-----END [A-Z ]{0,40}PRIVATE KEY-----")), 1),
    (Kind("web_token", pattern(r"(?<![\w-])eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}", flags=re.ASCII)), 1),
]
KINDS = [kind.name for kind, _ in RULES]


def secrets(versions: DataFrame, ledger: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``blob`` (the digest of the content) and ``findings`` (kind,
    start and stop in code points, in order) of every row of ``versions``;
    a key may have many versions.

    ``ledger`` is a folder that later runs pass again, one run at a time;
    without it the run starts a ledger of its own.  A null text counts as
    empty and holds nothing.  Repeated rows stay.
    """
    spark = versions.sparkSession
    rows = versions.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("blob", blob_of(F.col("text"))).withColumn("row", F.xxhash64("key", "blob"))
    paths = stored(rows.select("key", "blob", "row"), "paths")

    seen = _read(spark, ledger) if ledger else None
    blobs = paths.groupBy("blob").agg(F.min("row").alias("row"))
    missing = F.lit((1 << len(RULES)) - 1)
    if seen is not None:
        blobs = blobs.join(seen.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("rules")), "blob", "left")
        lacks = [F.coalesce(~F.array_contains("rules", name), F.lit(True)) for name in _versioned()]
        missing = sum(F.when(lack, 1 << at).otherwise(0) for at, lack in enumerate(lacks))
    unseen = stored(blobs.select("row", missing.alias("missing")).where("missing > 0"), "unseen")

    ledger = ledger or fresh_dir(spark, "ledger")
    scanned = rows.select("row", "blob", "text").join(held_if_small(unseen), "row").select("blob", "text", "missing")
    scanned.mapInArrow(_scan, _LEDGER).write.mode("append").parquet(ledger)
    return _at_all_paths(paths, _read(spark, ledger)).withColumnRenamed("key", key)


def blob_of(text: Column) -> Column:
    """The digest by which the ledger knows a content."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


_LEDGER = f"blob binary, rules array<string>, findings {SPANS}"


def _versioned() -> list[str]:
    return [f"{kind.name}:{version}" for kind, version in RULES]


def _read(spark: SparkSession, ledger: str) -> DataFrame | None:
    """The ledger, or nothing before its first run."""
    try:
        return spark.read.schema(_LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row of the ledger for each content, from the rules it lacks."""
    names = _versioned()
    spans = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "stop": pa.int32()}))
    for batch in batches:
        for part in by_bytes(batch, "text"):
            rules, findings = [], []
            for text, missing in zip(texts(part), part.column("missing").to_pylist(), strict=True):
                run = [at for at in range(len(RULES)) if missing >> at & 1]
                rules.append([names[at] for at in run])
                findings.append(spans_of([RULES[at][0] for at in run], text))
            yield pa.RecordBatch.from_arrays(
                [part.column("blob"), pa.array(rules, pa.list_(pa.string())), pa.array(findings, spans)], ["blob", "rules", "findings"]
            )


def _at_all_paths(paths: DataFrame, ledger: DataFrame) -> DataFrame:
    """What the present version of each rule found, for every path."""
    versions = F.create_map(*(F.lit(part) for kind, version in RULES for part in (kind.name, f"{kind.name}:{version}")))
    present = F.filter("findings", lambda found: F.array_contains("rules", versions[found.kind]))
    found = ledger.where(F.size("findings") > 0).select("blob", present.alias("findings"))
    found = found.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("findings"))).alias("findings"))
    joined = salted_join(paths, found, ["blob"], F.col("row"), "left")
    return joined.select("key", "blob", ordered(F.coalesce("findings", F.array().cast(SPANS)), KINDS).alias("findings"))
