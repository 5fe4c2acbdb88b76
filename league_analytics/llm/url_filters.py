"""Verdicts on page addresses from block lists and path templates.

Rules decide the addresses that they cover.  For the others, the addresses
of each host are sorted into a tree of path templates, level by level: a
path segment stays a branch of its own only if it is frequent and its share
of blocked addresses differs from that of its siblings; all other segments
become the wildcard ``*``.  The tree ends where no branch mixes blocked with
other addresses.  A template is rejected when the addresses in it
that rules decide are almost all blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from league_analytics.llm.stored import stored
from league_analytics.operators.joins import salted_join

# Addresses that a branch needs, and the least likelihood ratio statistic by
# which its share of blocked addresses differs from that of all branches
# beside it (9 is as rare as three standard errors).
BRANCH_ROWS, BRANCH_DIFFERENCE = 20, 9.0
# Purity starts at one half, held by this many imagined addresses, and
# rejects a template from here on.
PRIOR_ROWS, REJECTED_FROM = 10, 0.9


class Rule(NamedTuple):
    """Blocks or allows a host with all its subdomains below a path."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def url_verdicts(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and
    ``purity`` of every row of ``pages``.

    Of the rules that fit, the longest decides and is named in ``rule``.
    Where none fits, ``verdict`` is ``block`` for addresses of a rejected
    template and else ``allow``.  A null address, or one without ``://``,
    has an empty host and path.  Repeated rows stay, and count as often.
    """
    found = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ordered = sorted(rules, key=lambda rule: -len(rule.text))
    fitting = F.coalesce(*(F.when(_fits(rule), number) for number, rule in enumerate(ordered)), F.lit(None).cast("int"))
    named = lambda values: F.get(F.array(*map(F.lit, values)), F.col("fitting")) if rules else F.lit(None).cast("string")
    found = found.withColumn("fitting", fitting).select(
        "key", "host", "path", named([rule.text for rule in ordered]).alias("rule"), named([rule.verdict for rule in ordered]).alias("ruled")
    )
    found = _with_templates(found)

    decided = found.groupBy("host", "template").agg(
        F.count("ruled").alias("known"), F.count_if(F.col("ruled") == "block").alias("blocked")
    )
    purity = (F.col("blocked") + PRIOR_ROWS / 2) / (F.col("known") + PRIOR_ROWS)
    # Templates without a decided address keep the purity they start with.
    judged = decided.where("known > 0").select("host", "template", purity.alias("judged"))
    found = salted_join(found, judged, ["host", "template"], F.col("key"), "left").withColumn("purity", F.coalesce("judged", F.lit(0.5)))
    own = F.when(F.col("purity") >= REJECTED_FROM, "block").otherwise("allow")
    return found.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"), "template", "purity")


def _fits(rule: Rule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)


def _with_templates(pages: DataFrame) -> DataFrame:
    """``pages`` with the template of each path in its host's tree.

    Each level takes a few jobs; there are as many as some host has branches
    of ``BRANCH_ROWS`` addresses or more in which blocked ones are mixed with
    others."""
    segments = F.split(F.ltrim("path", F.lit("/")), "/")
    pages, level = pages.withColumn("template", F.lit("")), 0
    while True:
        pages = stored(pages.withColumn("segment", F.get(segments, F.lit(level))), "templates")
        inner = pages.where("segment != ''")
        counts = [F.count("*").alias("n"), F.count_if(F.col("ruled") == "block").alias("blocked")]
        together = inner.groupBy("host", "template").agg(*(one.alias(f"all_{name}") for one, name in zip(counts, ("n", "blocked"))))
        mixed = stored(together.where((F.col("all_n") >= BRANCH_ROWS) & F.col("all_blocked").between(1, F.col("all_n") - 1)), "mixed")
        if mixed.isEmpty():
            # What is left of the paths needs no telling apart.
            return pages.withColumn("template", F.concat("template", F.when(F.col("segment") != "", F.lit("/*")).otherwise(F.lit("")))).drop("segment")
        branches = inner.groupBy("host", "template", "segment").agg(*counts).where(F.col("n") >= BRANCH_ROWS)
        beside = salted_join(branches, mixed, ["host", "template"], F.col("segment"))
        own = beside.where(_difference() >= BRANCH_DIFFERENCE).select("host", "template", "segment", F.lit(True).alias("own"))
        pages = salted_join(pages, own, ["host", "template", "segment"], F.col("key"), "left")
        step = F.when(F.col("segment") != "", F.concat(F.lit("/"), F.when(F.col("own"), F.col("segment")).otherwise("*")))
        pages = pages.withColumn("template", F.concat("template", F.coalesce(step, F.lit("")))).drop("segment", "own")
        level += 1


def _difference() -> Column:
    """How much likelier the blocked addresses of a branch and of all others
    beside it are with two shares than with one."""
    n, blocked, all_n, all_blocked = map(F.col, ("n", "blocked", "all_n", "all_blocked"))
    terms = lambda *counts: sum(F.when(count > 0, count * F.ln(count)).otherwise(0.0) for count in counts)
    cells = terms(blocked, n - blocked, all_blocked - blocked, all_n - n - all_blocked + blocked)
    return 2 * (cells - terms(n, all_n - n) - terms(all_blocked, all_n - all_blocked) + terms(all_n))
