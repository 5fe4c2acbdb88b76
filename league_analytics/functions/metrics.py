"""Decimal text metrics.

The statistics service writes eight per-player metrics as decimal text
(``"33.4"``).  Empty or blank text means "no value"; anything that is not
a plain decimal number is invalid.  Parsing is a regular expression plus
a cast, both built-in, so it stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight metrics that arrive as decimal text, in payload order.
METRICS = (
    "influence",
    "creativity",
    "threat",
    "ict_index",
    "expected_goals",
    "expected_assists",
    "expected_goal_involvements",
    "expected_goals_conceded",
)

# Optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trimmed(text: Column) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def metric_status(text: Column) -> Column:
    """'empty' for NULL or blank text, 'ok' for a decimal, else 'invalid'."""
    t = trimmed(text)
    return (
        F.when(t.isNull() | (t == ""), F.lit("empty"))
        .when(t.rlike(_DECIMAL), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def metric_value(text: Column) -> Column:
    """The number a metric text denotes, NULL when empty or invalid."""
    t = trimmed(text)
    return F.when(t.rlike(_DECIMAL), t.cast("double"))
