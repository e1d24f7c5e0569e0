"""Judging page addresses by host rules and by pattern rules with a token index.

Host rules name a domain and the start of a path; the longest that fits
decides. Addresses that none fits are judged by pattern rules, which are
regular expressions. Each pattern is filed under the rarest of the literal
tokens that it needs, as counted over all addresses, so an address's own tokens fetch
the few patterns that could match it and only those are run.

Everything runs as DataFrame expressions, row by row, without a shuffle of pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class HostRule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


class PatternRule(NamedTuple):
    """Fits addresses that ``pattern`` is found in; each of ``tokens`` is a whole token of any such address."""

    verdict: str
    pattern: str
    tokens: tuple[str, ...]


HOST_RULES = (
    HostRule("allow", "org", "/"),
    HostRule("block", "example.org", "/es/"),
    HostRule("block", "example.org", "/en/1"),
    HostRule("allow", "com", "/fr/"),
    HostRule("block", "com", "/de/"),
)
PATTERN_RULES = (
    PatternRule("block", r"://([^/?#]*\.)?cheap-pills\.", ("cheap", "pills")),
    PatternRule("block", r"://([^/?#]*\.)?spam-farm\.", ("spam", "farm")),
    PatternRule("block", r"://([^/?#]*\.)?free-casino\.", ("free", "casino")),
    PatternRule("block", r"[/.-]adserver[/.-]", ("adserver",)),
    PatternRule("block", r"[?&](sessionid|phpsessid)=", ()),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_tokens(url: Column) -> Column:
    """Distinct runs of letters and digits of an address, A-Z as a-z."""
    return F.array_distinct(F.split(F.translate(url, UPPER, LOWER), "[^a-z0-9]+"))


def index_patterns(pages: DataFrame, rules: Sequence[PatternRule]) -> dict[str, list[int]]:
    """Rule numbers by their rarest token over all addresses; rules without a token are under ``""``."""
    wanted = sorted({t for r in rules for t in r.tokens})
    counts = {}
    if wanted:
        held = F.array_intersect(url_tokens(F.col("url")), F.array(*map(F.lit, wanted)))
        counts = dict(pages.select(F.explode(held).alias("token")).groupBy("token").count().collect())
    index: dict[str, list[int]] = {}
    for number, rule in enumerate(rules):
        rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
        index.setdefault(rarest, []).append(number)
    return index


def judge_urls(
    pages: DataFrame, host_rules: Sequence[HostRule] = HOST_RULES, pattern_rules: Sequence[PatternRule] = PATTERN_RULES
) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``.

    ``host`` runs from the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z as a-z;
    ``path`` from there to ``?`` or ``#``. Both are empty for a null address or one without
    ``://``. ``rule`` is the longest host rule that fits, or null; then the first
    pattern rule that fits decides and is shown in ``pattern``. An address that no rule fits is allowed.
    """
    whole = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract("url", whole, n), F.lit(""))
    table = pages.select("page_id", "url", F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))

    def fits(rule: HostRule) -> Column:
        return ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & F.startswith("path", F.lit(rule.path))

    ordered = sorted(host_rules, key=lambda r: -len(r.host + r.path))
    chosen = reduce(
        lambda c, r: c.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))), ordered, F
    ) if ordered else F.lit(None).cast("struct<rule:string,verdict:string>")

    numbers = "array<struct<number:int,pattern:string,verdict:string>>"
    entry = lambda n: F.struct(F.lit(n).alias("number"), F.lit(pattern_rules[n].pattern).alias("pattern"), F.lit(pattern_rules[n].verdict).alias("verdict"))
    index = index_patterns(pages, pattern_rules)
    always = F.array(*map(entry, index.pop("", []))).cast(numbers)
    fetched = always
    if index:
        filed = F.create_map(*[x for token, held in index.items() for x in (F.lit(token), F.array(*map(entry, held)))])
        known = F.array_intersect(url_tokens(F.col("url")), F.map_keys(filed))
        fetched = F.concat(F.flatten(F.transform(known, lambda t: filed[t])), always)
    found = F.array_min(F.filter(fetched, lambda r: F.rlike(F.translate("url", UPPER, LOWER), r["pattern"])))
    return table.withColumn("chosen", chosen).withColumn("found", F.when(F.col("chosen").isNull(), found)).select(
        "page_id", "host", "path", F.col("chosen.rule").alias("rule"),
        F.coalesce("chosen.verdict", "found.verdict", F.lit("allow")).alias("verdict"), F.col("found.pattern").alias("pattern"),
    )
