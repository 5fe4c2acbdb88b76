"""Quarantine of landed rows whose bodies are not the expected JSON.

Rejects keep their request keys so a gap can be traced back to a fetch;
valid rows are not touched.  ``fault`` names the part of the body that has
the wrong shape.  Every check is a column expression, so validation is a
filter over the scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from league_analytics.functions import payload as P
from league_analytics.sources import dimensions as D
from league_analytics.sources.landed import Landed
from league_analytics.sources.squads import squad_fault, with_validity

REJECT_COLUMNS = (
    "source",
    "request_id",
    "league_id",
    "manager_id",
    "period",
    "page",
    "snapshot_seq",
    "reason",
)


def _first_missing(*paths: str) -> Column:
    """The first of some paths into ``doc`` that decoded to nothing."""
    steps = [F.when(F.col(f"doc.{path}").isNull(), f"$.{path}") for path in paths]
    return F.when(F.col("doc").isNull(), "$").otherwise(F.coalesce(*steps))


# Each landed table's decoder; it adds ``doc`` and ``valid``.
DECODERS = {
    "squad_payloads": with_validity,
    "league_pages": D.pages_parsed,
    "live_payloads": D.live_parsed,
    "bootstrap_payloads": D.bootstrap_parsed,
    "fixture_payloads": D.fixtures_parsed,
}
FAULTS = {
    "squad_payloads": squad_fault,
    "league_pages": lambda: _first_missing("standings", "standings.results"),
    "live_payloads": lambda: _first_missing("elements"),
    "bootstrap_payloads": lambda: _first_missing("elements", "teams"),
    "fixture_payloads": lambda: F.lit("$"),
}


def rejects(df: DataFrame, source: str) -> DataFrame:
    """Rows of one landed table that fail its shape check, with a reason."""
    return rejects_of(DECODERS[source](df), source)


def rejects_of(parsed: DataFrame, source: str) -> DataFrame:
    """The same for rows that have been decoded already."""
    checked = parsed.where(~F.col("valid")).withColumn("reason", P.reject_reason("body"))

    def key(name: str):
        return F.col(name) if name in parsed.columns else F.lit(None).cast("bigint")

    return checked.select(
        F.lit(source).alias("source"),
        key("request_id").alias("request_id"),
        key("league_id").alias("league_id"),
        key("manager_id").alias("manager_id"),
        key("period").alias("period"),
        key("page").alias("page"),
        F.col("snapshot_seq"),
        F.col("reason"),
        F.when(F.col("reason") == P.WRONG_SHAPE, FAULTS[source]()).alias("fault"),
    )


def validate_payloads(landed: Landed) -> DataFrame:
    """Rejected rows of all five landed tables, repeats kept."""
    parts = [
        rejects(landed.squads, "squad_payloads"),
        rejects(landed.pages, "league_pages"),
        rejects(landed.live, "live_payloads"),
        rejects(landed.bootstrap, "bootstrap_payloads"),
        rejects(landed.fixtures, "fixture_payloads"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
