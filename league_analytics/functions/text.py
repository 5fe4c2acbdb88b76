"""Small text builders used by several tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, second: Column) -> Column:
    """``first + ' ' + second``; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), second)


def squad_request_path(manager_id: Column, period: Column) -> Column:
    """Relative path of the squad endpoint for one manager and gameweek."""
    return F.format_string("entry/%d/event/%d/picks/", manager_id, period)


def standings_path(league_id: Column, page: Column) -> Column:
    """Relative path of one page of a league's standings."""
    first = F.format_string("leagues-classic/%d/standings/", league_id)
    return F.when(page > 1, F.concat(first, F.lit("?page_standings="), page.cast("string"))).otherwise(first)


def sorted_name_list(names: Column) -> Column:
    """Join an array of names with ', ' in code-point order, skipping
    NULLs; NULL when no name is left."""
    kept = F.array_sort(F.filter(names, lambda n: n.isNotNull()))
    return F.when(F.size(kept) > 0, F.array_join(kept, ", "))
