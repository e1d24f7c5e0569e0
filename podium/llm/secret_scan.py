"""Finding credentials in texts through an inverted index of trigrams.

Each rule is a regular expression. Any text it matches must hold certain
three-letter strings, which are worked out from the expression itself as a
Boolean query: one of several sets of trigrams. An index from the trigrams that
rules ask for to the documents that hold them gives each rule its candidates
by intersecting postings, and only candidates are searched with the
expression. A rule without a mandatory trigram searches every text.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret: what to look for, and how long ``group`` of a match must be to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    base: bool = False


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16, True),
    # Runs are matched whole, so asking for 32 at once is the same as dropping shorter ones.
    Rule("hex", r"[0-9a-f]{32,}", 0, 32, True),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("git_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)

REPLACEMENT = "[secret]"
# Alternatives followed when an expression is expanded, and members of a character class.
MOST_ALTERNATIVES = 64
MOST_MEMBERS = 8
# Stands for text that the expression leaves open.
OPEN = "\0"


def _texts(parts) -> list[str]:
    """Strings that stand for everything a parsed expression matches, open stretches marked."""
    found = [""]
    for kind, value in parts:
        name = str(kind)
        if name == "LITERAL":
            options = [chr(value)]
        elif name == "IN" and len(value) <= MOST_MEMBERS and all(str(k) == "LITERAL" for k, _ in value):
            options = [chr(v) for _, v in value]
        elif name == "SUBPATTERN":
            options = _texts(value[3])
        elif name == "BRANCH":
            options = [t for branch in value[1] for t in _texts(branch)]
        elif name == "MAX_REPEAT" and value[0] == 0 and value[1] == 1:
            options = ["", *_texts(value[2])]
        elif name == "MAX_REPEAT" and value[0] > 0:
            options = [t + OPEN for t in _texts(value[2])]
        else:
            options = [OPEN]
        if len(found) * len(options) > MOST_ALTERNATIVES:
            options = [OPEN]
        found = [a + b for a, b in product(found, options)]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every matching text holds in full; empty if nothing is mandatory."""
    sets = {
        frozenset(run[i : i + 3] for run in text.lower().split(OPEN) for i in range(len(run) - 2))
        for text in _texts(regex_parser.parse(pattern))
    }
    return [] if frozenset() in sets else sorted(sets, key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``key`` and ``rules``: the kinds whose trigram query each text satisfies."""
    clauses = [(r.kind, n, t, len(s)) for r in rules for n, s in enumerate(trigram_query(r.pattern)) for t in sorted(s)]
    wanted = sorted({c[2] for c in clauses})
    held = F.array(*[F.when(F.contains("folded", F.lit(t)), t) for t in wanted])
    postings = docs.select("key", F.lower("text").alias("folded")).select("key", F.explode(F.array_compact(held)).alias("trigram"))
    asked = reduce(
        lambda c, t: c.when(F.col("trigram") == t, F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(n).alias("clause"), F.lit(size).alias("size")) for k, n, x, size in clauses if x == t])),
        wanted, F,
    )
    met = postings.distinct().select("key", F.inline(asked)).groupBy("key", "kind", "clause", "size").count()
    return met.where(F.col("count") == F.col("size")).groupBy("key").agg(F.collect_set("kind").alias("rules"))


def matches(text: Column, rule: Rule) -> Column:
    """The rule's leftmost, non-overlapping matches as ``kind``, ``start`` and ``end`` in characters."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("match"), counted.alias("counted"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,size:int>>").alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.coalesce(F.length(x["counted"]), F.lit(0)).alias("size"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.filter(F.aggregate(found, start, step)["spans"], lambda s: s["size"] >= rule.least)
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def _numbered(number: int):
    return lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("rule"), s["end"].alias("end"))


def _count(number: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["rule"] == number)).cast("long")


def with_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``spans``: an array of (start, rule number, end) for every secret in ``text``, in order."""
    names = docs.columns
    content = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), content.alias("text"), F.xxhash64("doc_id", content).alias("key"))
    found = candidates(rows.select("key", "text"), rules)
    joined = rows.join(found, "key", "left")
    none = F.array().cast("array<struct<start:int,end:int>>")
    columns = []
    for number, rule in enumerate(rules):
        asked = F.array_contains("rules", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        spans = F.when(asked & F.rlike("text", F.lit(rule.pattern)), matches(F.col("text"), rule)).otherwise(none)
        columns.append(F.transform(spans, _numbered(number)))
    return joined.select(*[F.col("row")[c].alias(c) for c in names], F.array_sort(F.concat(*columns)).alias("spans"))


def _written(spans: Column, rules: tuple[Rule, ...]) -> Column:
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rule"]], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document with counts of the base kinds and all spans found.

    ``docs`` has ``doc_id`` and ``text``. ``spans`` lists ``kind:start:end`` by start
    and then in the order of the rules, in characters, end exclusive;
    ``base_sha256`` is the SHA-256 of the same list for the base rules alone. A
    null or empty text has no spans. Repeated rows and rows without a ``doc_id`` each
    keep a row.
    """
    table = with_spans(docs.select("doc_id", "text"), rules)
    base = [n for n, r in enumerate(rules) if r.base]
    counts = [_count(n).alias(f"n_{rules[n].kind}") for n in base]
    main = _written(F.filter("spans", lambda s: s["rule"].isin(base)), rules)
    return table.select("doc_id", *counts, F.sha2(main, 256).alias("base_sha256"), _written(F.col("spans"), rules).alias("spans"))


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a marker, and ``n_chars``, if there, set to the new length."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        kept = F.concat(state["out"], F.substring("text", state["at"] + 1, s["start"] - state["at"]), F.lit(REPLACEMENT))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] >= state["at"], kept).otherwise(state["out"]).alias("out"),
        )

    table = with_spans(docs, rules).withColumn("done", F.aggregate("spans", start, step))
    text = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.concat("done.out", F.expr("substring(text, done.at + 1)")))
    table = table.withColumn("text", text)
    if "n_chars" in docs.columns:
        table = table.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return table.select(docs.columns)
