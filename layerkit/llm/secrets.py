r"""Secret scans through a trigram inverted index.

For each rule a Boolean trigram query is derived from its regular expression:
alternatives, each with the trigrams that any match of it must contain.  The
index holds, for every trigram that some rule asks for, the documents with it.
Postings are intersected per alternative; only the documents found are searched
with the rule.  A rule with an alternative that has no mandatory trigram is
searched in every document.  The index ignores case, so it may name too many
documents but never too few.

Three base formats (assign, access, hex) are counted; the other rules add spans.
Only built-in functions are used.

Defined results: a null text counts as empty and has no spans; repeated rows
get equal results; an empty table gives an empty table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.spans import labelled, listed, with_matches
from layerkit.llm.tables import read_table, stored
from layerkit.operators.joins import broadcast_if_small

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Runs of at least the least length: a shorter run holds no match at a later start either.
RULES = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
    "signed_token": r"eyJhbGci[A-Za-z0-9_=-]+\.[A-Za-z0-9_=-]+\.[A-Za-z0-9_=-]+",
}
BASE = ("assign", "access", "hex")
SHORTEST_VALUE = 12

_GAP = "\0"


def _strings(parsed) -> list[str]:
    """What the matches of a parsed expression hold, with gaps for anything not literal."""
    out = [""]
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            parts = [chr(value)]
        elif name == "SUBPATTERN":
            parts = _strings(value[-1])
        elif name == "BRANCH":
            parts = [s for branch in value[1] for s in _strings(branch)]
        elif name == "MAX_REPEAT" and value[0] == 0:
            inner = _strings(value[2])
            parts = ["", *inner] if value[1] == 1 and _GAP not in "".join(inner) else [_GAP]
        elif name == "MAX_REPEAT":
            parts = [s + _GAP for s in _strings(value[2])]
        else:
            parts = [_GAP]
        out = [a + b for a in out for b in parts]
    return out


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of trigrams that must all occur; empty if some match needs none."""
    queries = set()
    for string in _strings(re._parser.parse(pattern)):
        runs = string.lower().split(_GAP)
        queries.add(frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)))
    return sorted(map(sorted, queries)) if all(queries) else []


def document_key() -> Column:
    """Names a document in the index; a rare shared key only costs one more search."""
    return F.xxhash64("doc_id", "text")


def build_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, key) of the given trigrams over lower-cased texts."""
    lowered = docs.select(document_key().alias("key"), F.lower("text").alias("text"))
    return lowered.select(
        F.explode(F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))).alias("trigram"), "key"
    ).distinct()


def look_up(index: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """(key, rules) of the documents whose trigrams satisfy some rule's query."""
    asked = [(rule, i, t, len(q)) for rule, qs in queries.items() for i, q in enumerate(qs) for t in q]
    asked = index.sparkSession.createDataFrame(asked, "rule string, alternative int, trigram string, needed long")
    # One row per trigram of a rule: the rules bound the broadcast, not the data.
    met = index.join(F.broadcast(asked), "trigram").groupBy("key", "rule", "alternative", "needed").count().where("count = needed")
    return met.groupBy("key").agg(F.collect_set("rule").alias("rules"))


def find_secrets(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """(doc_id, one array of (start, end, value) per rule) of every document."""
    rules = rules or RULES
    queries = {rule: trigram_query(pattern) for rule, pattern in rules.items()}
    trigrams = sorted({t for q in queries.values() for alternative in q for t in alternative})
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    candidates = stored(look_up(build_index(rows, trigrams), queries), "secret-candidates").withColumnRenamed("key", "found")
    rows = rows.join(broadcast_if_small(candidates), document_key() == F.col("found"), "left")
    named = {rule: F.array_contains("rules", F.lit(rule)) for rule, q in queries.items() if q}
    found = with_matches(rows.select("doc_id", "text", "rules"), "text", rules, named)
    return found.select("doc_id", *rules)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, as counts, digest and list of spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    value = lambda s: F.regexp_extract(s["value"], ASSIGN, 2)
    found = found.withColumn("assign", F.filter("assign", lambda s: F.length(value(s)) >= SHORTEST_VALUE))
    order = {k: i for i, k in enumerate(RULES)}

    def by_start(kinds) -> Column:
        rank = lambda kind: F.create_map(*[F.lit(x) for item in order.items() for x in item])[kind]
        ranked = F.transform(
            labelled({k: F.col(k) for k in kinds}), lambda s: F.struct(s["start"].alias("start"), rank(s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))
        )
        return listed(F.array_sort(ranked))

    return found.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *[F.size(k).cast("long").alias(f"n_{k}") for k in BASE],
        F.sha2(by_start(BASE), 256).alias("base_sha256"),
        by_start(RULES).alias("spans"),
    )
