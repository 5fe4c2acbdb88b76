"""Open-schema discovery and metric parsing.

The gameweek history and player statistics objects gain keys during a
season.  ``extra_payload_fields`` lists keys beyond the declared schema
with their JSON types, so that a wider schema can be declared and old
bodies re-read.  ``parse_metrics`` reports how every metric text parses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.functions import payload as P
from league_analytics.functions.metrics import METRICS, metric_status, metric_value
from league_analytics.sources import dimensions as D
from league_analytics.sources.landed import Landed
from league_analytics.sources.squads import with_validity

# Keys the tables read from each open-ended object.
DECLARED_HISTORY_KEYS = ("event", "points", "total_points", "points_on_bench", "event_transfers_cost")
DECLARED_STATS_KEYS = ("total_points", "bonus", "yellow_cards", "in_dreamteam", *METRICS)


def _undeclared(source: str, rows: DataFrame, obj, declared) -> DataFrame:
    return (
        rows.select("period", F.explode(obj).alias("field", "value"))
        .where(~F.col("field").isin(list(declared)))
        .select(F.lit(source).alias("source"), "field", P.json_type(F.col("value")).alias("json_type"), "period")
    )


def extra_payload_fields(landed: Landed) -> DataFrame:
    """Undeclared keys of every valid history and statistics object, with
    their JSON type, how many objects hold them and the first gameweek."""
    squads = with_validity(landed.squads).where("valid").withColumn("v", P.parse_variant("body"))
    history = _undeclared(
        "entry_history", squads, P.get(F.col("v"), "$.entry_history", "map<string,variant>"), DECLARED_HISTORY_KEYS
    )
    elements = (
        D.live_parsed(landed.live)
        .where("valid")
        .select("period", F.explode(P.get(P.parse_variant("body"), "$.elements", "array<variant>")).alias("e"))
    )
    stats = _undeclared("stats", elements, P.get(F.col("e"), "$.stats", "map<string,variant>"), DECLARED_STATS_KEYS)
    return (
        history.unionByName(stats)
        .groupBy("source", "field", "json_type")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("period").alias("first_period"))
    )


def metric_rows(live: DataFrame) -> DataFrame:
    """Every metric text of every current statistics body with its parse."""
    current = D.current_live(live)
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col("e.stats")[m].alias("text")) for m in METRICS])
    return (
        current.select("period", F.explode("elements").alias("e"))
        .select("period", F.col("e.id").alias("id"), F.inline(pairs))
        .select(
            "period",
            "id",
            "metric",
            "text",
            metric_value(F.col("text")).alias("value"),
            metric_status(F.col("text")).alias("status"),
        )
    )


def parse_metrics(landed: Landed) -> DataFrame:
    return metric_rows(landed.live)
