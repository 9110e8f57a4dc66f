"""Finding credentials in texts with a trigram index.

Each rule is a regular expression.  A match of most rules must contain certain
letters in a row, so the rule becomes a Boolean query over trigrams.  An inverted
index (trigram, document) answers these queries, and only the documents found are
searched with the expression itself.  Rules without mandatory trigrams search every
document.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds a secret; matches whose ``group`` is under ``shortest`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


# The expressions are greedy over single character classes, so a minimum length
# inside ACCESS and HEX finds the same runs as dropping short matches afterwards.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("forge", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
MOST_SPELLINGS = 64


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams; every match contains all trigrams of one alternative.

    Empty if the pattern has no mandatory trigrams.
    """
    best: list[frozenset[str]] = []

    def keep(spellings: set[str]) -> None:
        nonlocal best
        found = [frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(spellings)]
        if all(found) and (not best or min(map(len, found)) > min(map(len, best))):
            best = found

    def walk(tokens) -> set[str] | None:
        """All spellings of a sequence, or None if they are too many; keeps the best run of letters seen."""
        run, whole = {""}, True
        for kind, value in tokens:
            options = spellings(kind, value)
            if options is None or len(run) * len(options) > MOST_SPELLINGS:
                keep(run)
                run, whole = {""}, False
                if options is None:
                    continue
            run = {a + b for a, b in product(run, options)}
        if not whole:
            keep(run)
        return run if whole else None

    def spellings(kind, value) -> set[str] | None:
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.SUBPATTERN:
            return walk(value[3])
        if kind is op.BRANCH:
            nonlocal best
            before, options = best, [walk(branch) for branch in value[1]]
            best = before  # what one branch needs is not mandatory
            return None if None in options else set().union(*options)
        if kind is op.IN and all(k is op.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is op.MAX_REPEAT and value[:2] == (0, 1):
            before, inner = best, walk(value[2])
            best = before
            return None if inner is None else inner | {""}
        if kind is op.MAX_REPEAT and value[0] > 0:
            inner = walk(value[2])
            if inner is not None and value[0] == value[1] and len(inner) == 1:
                return {next(iter(inner)) * value[0]}
        return None

    whole = walk(_parser.parse(pattern))
    if whole is not None:
        keep(whole)
    return best


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram, doc_id`` of the listed trigrams over all whole texts, ignoring case."""
    low = docs.select("doc_id", F.lower("text").alias("low"))
    present = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select("doc_id", F.explode(present).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``doc_id, kinds``: the rules whose trigram query each document meets."""
    terms = [
        (kind, number, trigram, len(option))
        for kind, options in queries.items()
        for number, option in enumerate(options)
        for trigram in sorted(option)
    ]
    table = index.sparkSession.createDataFrame(terms, "kind string, option int, trigram string, needed int")
    return (
        index.join(F.broadcast(table), "trigram")  # as many rows as the rules have trigrams
        .groupBy("doc_id", "kind", "option")
        .agg(F.count_distinct("trigram").alias("found"), F.first("needed").alias("needed"))
        .filter("found = needed")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of a rule's matches: the text between matches and the matches themselves give their places."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.struct(
        F.split(text, rule.pattern, -1).alias("between"),
        found.alias("found"),
        (F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found).alias("measured"),
    )
    span = "struct<start:bigint,rank:int,end:bigint,kind:string>"

    def step(state: Column, i: Column, p: Column) -> Column:
        start = state["at"] + F.length(F.get(p["between"], i))
        end = start + F.length(F.get(p["found"], i))
        own = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        fits = F.length(F.get(p["measured"], i)) >= rule.shortest
        return F.struct(
            end.alias("at"), F.when(fits, F.concat(state["spans"], F.array(own.cast(span)))).otherwise(state["spans"]).alias("spans")
        )

    nothing = F.array().cast(f"array<{span}>")
    located = F.transform(
        F.array(parts),
        lambda p: F.aggregate(
            F.sequence(F.lit(0), F.size(p["found"]) - 1),
            F.struct(F.lit(0).cast("long").alias("at"), nothing.alias("spans")),
            lambda state, i: step(state, i, p),
            lambda state: state["spans"],
        ),
    )
    return F.when(text.rlike(rule.pattern), located[0]).otherwise(nothing)


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds ``secrets`` to ``docs(doc_id, text, ...)``: all spans ``start, rank, end, kind`` in whole texts.

    Places count code points from 0, ``end`` exclusive.  Spans are ordered by start, then
    by the order of ``rules``; those of one rule do not overlap, those of different rules
    can.  Null and empty texts have none.  Rows without an id are searched with every
    rule; rows that share an id are searched with the rules that any of them needs.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    source = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "secrets"])
    if indexed:
        trigrams = sorted({t for query in indexed.values() for option in query for t in option})
        hits = candidates(trigram_index(source.filter("doc_id is not null"), trigrams), indexed)
        hits = hits.select(F.col("doc_id").alias("_hit"), F.xxhash64("doc_id").alias("_place"), F.col("kinds").alias("_kinds"))
        place = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))  # spreads rows without an id
        source = source.join(hits.hint("shuffle_hash"), (F.col("doc_id") == F.col("_hit")) & (place == F.col("_place")), "left")
    else:
        source = source.withColumns({"_hit": F.lit(None), "_place": F.lit(None), "_kinds": F.lit(None)})
    text = F.coalesce("text", F.lit(""))
    found = []
    for rank, rule in enumerate(rules):
        spans = _spans(text, rule, rank)
        if rule.kind in indexed:
            wanted = F.col("doc_id").isNull() | F.coalesce(F.array_contains("_kinds", rule.kind), F.lit(False))
            spans = F.when(wanted, spans)
        found.append(spans)
    return source.withColumn("secrets", F.sort_array(F.flatten(F.array_compact(F.array(*found))))).drop("_hit", "_place", "_kinds")


def redact(scanned: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replaces every span in ``secrets`` by ``mark`` in ``text``, overlapping spans by one mark."""
    text = F.col("text")
    cut = F.aggregate(
        "secrets",
        F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")),
        lambda s, x: F.struct(
            F.greatest(s["at"], x["end"]).alias("at"),
            F.when(
                (x["start"] >= s["at"]) | (s["at"] == 0),
                F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int")), F.lit(mark)),
            ).otherwise(s["out"]).alias("out"),
        ),
        lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))),
    )
    return scanned.withColumn("text", F.when(F.size("secrets") > 0, cut).otherwise(text))
