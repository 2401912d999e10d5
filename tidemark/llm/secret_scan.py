"""Find credentials in texts with a trigram inverted index over the rules' own patterns.

Each rule's pattern gives a Boolean query over trigrams that every match must hold.  Posting
lists of those trigrams are intersected to name the candidate documents of a rule, and only
candidates are searched with the pattern itself.  A pattern without mandatory trigrams searches
every document.  All of it runs as Spark expressions.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from re import _constants as tokens
from re import _parser as patterns

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of `pattern` whose `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]+", 0, 24),
)
PROVIDER_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", "gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("chat", "xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("payment", "[rs]k_live_[A-Za-z0-9]{16,}"),
)
MOST_STRINGS = 64  # alternatives of a part of a pattern that are listed before it counts as open


def _exact(tree) -> set[str] | None:
    """All strings that a part of a pattern matches, lower-cased, if they are few."""
    found = {""}
    for kind, value in tree:
        if kind is tokens.LITERAL:
            options = {chr(value).lower()}
        elif kind is tokens.IN and all(k is tokens.LITERAL for k, _ in value):
            options = {chr(c).lower() for _, c in value}
        elif kind is tokens.SUBPATTERN:
            options = _exact(value[-1])
        elif kind is tokens.BRANCH:
            each = [_exact(branch) for branch in value[1]]
            options = None if None in each else set().union(*each)
        elif kind in (tokens.MAX_REPEAT, tokens.MIN_REPEAT) and value[1] <= 4:
            inner = _exact(value[2])
            options = inner and {"".join(p) for n in range(value[0], value[1] + 1) for p in itertools.product(inner, repeat=n)}
        else:
            options = None
        if options is None or len(found) * len(options) > MOST_STRINGS:
            return None
        found = {a + b for a, b in itertools.product(found, options)}
    return found


def required_trigrams(pattern: str) -> list[list[frozenset[str]]]:
    """The Boolean query of a pattern: every requirement needs all trigrams of one of its sets."""
    requirements: list[set[str]] = []

    def walk(tree) -> None:
        current = {""}
        for item in tree:
            options = _exact([item])
            if options is not None and len(current) * len(options) <= MOST_STRINGS:
                current = {a + b for a, b in itertools.product(current, options)}
                continue
            requirements.append(current)
            current = {""}
            if item[0] is tokens.SUBPATTERN:
                walk(item[1][-1])
        requirements.append(current)

    walk(patterns.parse(pattern))
    sets = [[frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(r)] for r in requirements]
    return [s for s in sets if all(s)]


def candidates(docs: DataFrame, key: str, rules: tuple[Rule, ...]) -> DataFrame:
    """The rules whose trigram query each document satisfies: (key, rules), one row per key."""
    spark = docs.sparkSession
    terms, needed = [], []
    for rule in rules:
        query = required_trigrams(rule.pattern)
        if query:
            needed.append((rule.kind, len(query)))
        terms += [(t, rule.kind, r, s, len(one)) for r, sets in enumerate(query) for s, one in enumerate(sets) for t in one]
    terms_schema = "trigram string, kind string, requirement int, choice int, size int"
    indexed = sorted({t[0] for t in terms})
    text = F.lower("text")
    present = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in indexed]))
    postings = docs.select(key, F.explode(present.cast("array<string>")).alias("trigram"))
    by_choice = (postings.join(F.broadcast(spark.createDataFrame(terms, terms_schema)), "trigram")
                 .groupBy(key, "kind", "requirement", "choice", "size").agg(F.countDistinct("trigram").alias("held"))
                 .where("held = size"))
    return (by_choice.groupBy(key, "kind").agg(F.countDistinct("requirement").alias("met"))
            .join(F.broadcast(spark.createDataFrame(needed, "kind string, requirements int")), "kind")
            .where("met = requirements").groupBy(key).agg(F.collect_set("kind").alias("rules")))


def _spans(rule: Rule, order: int) -> Column:
    """Leftmost non-overlapping matches of a rule in `text`, as (start, place, kind, end) in code points."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"))
    empty = F.array().cast("array<struct<start: int, place: int, kind: string, end: int>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= rule.least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + PROVIDER_RULES) -> DataFrame:
    """Add `secrets`: the spans of all rules' matches, by start and then by rule.

    Takes doc_id and text and keeps all columns (one named `secrets` is replaced).  Spans count
    code points, the end is exclusive, and spans of different rules may overlap.  A null or empty
    text has none.  Each row is searched on its own, repeated and null ids included.
    """
    kept = [c for c in docs.columns if c != "secrets"]
    # Rows whose keys collide share their candidate rules, which only adds searches.
    keyed = docs.select(*kept, F.xxhash64("doc_id").alias("__key"))
    named = candidates(keyed, "__key", rules).withColumnRenamed("rules", "__rules")
    empty = F.array().cast("array<struct<start: int, place: int, kind: string, end: int>>")
    found = []
    for order, rule in enumerate(rules):
        search = F.col("text").rlike(rule.pattern)
        if required_trigrams(rule.pattern):
            search = F.array_contains("__rules", rule.kind) & search
        found.append(F.when(search, _spans(rule, order)).otherwise(empty))
    return keyed.join(named, "__key", "left").select(*kept, F.array_sort(F.concat(*found)).alias("secrets"))


def redact(scanned: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace the spans in `secrets` by a mark and drop that column; overlapping spans get one mark."""

    def add(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        more = F.concat(state["text"], F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, more).otherwise(state["text"]).alias("text"))

    rest = lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text")))
    cleaned = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add, rest)
    return scanned.withColumn("text", F.when(F.size("secrets") > 0, cleaned).otherwise(F.col("text"))).drop("secrets")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secrets of each document and list where they are."""
    scanned = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["place"] < len(BASE_RULES))
    return scanned.select("doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(listed(base), 256).alias("base_sha256"),
                          listed("secrets").alias("spans"))
