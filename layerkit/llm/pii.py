r"""Personal data: fixed formats, and more spans chosen by gradient-boosted trees.

Four fixed formats (email, ip, card, phone) are always reported.  Besides them,
generators with high recall propose overlapping candidates: any run around
an ``@``, any run of seven or more digits with separators, and each card or
international number inside a run of several numbers.  Boosted trees score each
candidate by its format and the characters around it; those above a threshold
calibrated for precision are added, unless a fixed format has them already.

No labelled personal data exist, so the trees learn from made-up items
written into short pieces of texts: national phone numbers, addresses in
other scripts, numbers side by side, and look-alikes such as order numbers,
dates, amounts and hexadecimal text.  They are fitted on at most ``SAMPLE_DOCS``
documents, those of smallest hash, and turned into one SQL expression, so that
scoring is part of the same projection as the search and nothing is shuffled.
Only DataFrame functions and Spark's own GBTClassifier are used.

Defined results: a null text counts as empty and has no spans; repeated rows
get equal results; an empty table gives an empty table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.spans import labelled, listed, starts, with_matches
from layerkit.llm.tables import read_table, stored

SAMPLE_DOCS = 100
# Pieces of each sampled text that every made-up item is written into.
PIECES = 4
PRECISION = 0.995
CONTEXT = 12

# Long runs are matched character by character, which needs no recursion, and
# a match may only begin where a run begins, which keeps the search linear.
_LOCAL = r"[A-Za-z0-9._%+-]"
FORMATS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++\.[A-Za-z0-9-](?:[A-Za-z0-9.-](?<!\.\.))*(?<!\.)",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[0-9 -](?<![ -][ -]))+(?<![ -])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
GENERATORS = {
    "address": r"(?:\G|(?<![^\s@]))[^\s@]*+@[^\s@]++",
    "number": r"\(?[0-9](?:[0-9 ().-](?<![ ().-]{3}))+(?<![ ().-])",
}
# Made-up items to learn from; each 9 becomes any digit, and each C completes a valid card number.
PERSONAL = ["0999 9999999", "(099) 999-9999", "999-999-9999", "099 999 99 99", "0999-999999", "tel. 0999 999999", "ana.99@poçta.рф"]
PERSONAL += ["jörg9@exämple.de", "иван@почта.рф,", "999999999999999C 999999999999999C", "9999 9999 9999 999C 9999 9999 9999 999C", "+9 (999) 999-9999 99.9.99.9", "+9 (999) 999-9999 9999 9999 9999 999C"]
LOOK_ALIKES = ["order 99999999", "no. 9999999999", "9999999", "999999999999", "2099-09-19 19:39", "19.09.2099 19", "9 999 999.00", "999 999 999"]
LOOK_ALIKES += ["978-9-99-999999-9", "9.9.9.9.9.9.9", "f0999999999e99b", "b99999999a", "c9999999999999d", "d99999999999e", "a999999999f", "9999999999999999", "9999 9999 9999 9999", "99999999999999999", "@name99", "x@y", "99@@99", "9999-9999 9999"]
MOST_DIGITS = 19
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _n_digits(value: Column) -> Column:
    return F.length(_digits(value))


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"),
    "card": lambda v: _n_digits(v).between(16, 19) & F.call_function("luhn_check", _digits(v)),
    "phone": lambda v: _n_digits(v).between(8, 15),
}


def with_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with the spans of each format and the candidates that no format has."""
    at, digit = F.contains("text", F.lit("@")), F.col("text").rlike("[0-9]")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    only = {"email": at, "address": at, "phone": F.contains("text", F.lit("+")), "ip": digit, "card": digit, "number": digit}
    rows = with_matches(rows, "text", FORMATS | GENERATORS, only)
    around = lambda s: F.struct(
        s["start"].alias("start"),
        s["end"].alias("end"),
        s["value"].alias("value"),
        F.substring("text", F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))).alias("before"),
        F.substring("text", s["end"] + 1, F.lit(CONTEXT)).alias("after"),
    )
    valid = [F.filter(k, lambda s: _VALID[k](s["value"])).alias(k) for k in FORMATS]
    wide = F.concat("address", F.filter("number", lambda s: _n_digits(s["value"]).between(7, MOST_DIGITS)))
    rows = _with_numbers_inside(rows.select("doc_id", "text", *valid, wide.alias("wide"), "number"))
    # A candidate that touches a format is that format, but one inside a run may stand beside it.
    free = F.filter("wide", lambda s: ~_overlaps(s, _formats()))
    return rows.select("doc_id", "text", *FORMATS, F.transform(F.array_distinct(F.concat(free, "inside")), around).alias("candidates"))


def _with_numbers_inside(rows: DataFrame) -> DataFrame:
    """Replace the runs in ``number`` by ``inside``: the valid card and phone numbers in runs that no format covers."""
    span = lambda start, value: F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))
    open_runs = F.filter("number", lambda s: (_n_digits(s["value"]) >= 8) & ~_covered(s, _formats()))
    # Each part is a group of digits with the separators after it.
    part = lambda s: F.split(s["value"], "(?<=[^0-9])(?=[0-9])")
    runs = rows.withColumn("runs", F.transform(open_runs, lambda s: F.struct(s["start"].alias("start"), part(s).alias("parts"))))
    joined = lambda parts, first, n: F.regexp_replace(F.array_join(F.slice(parts, first, n), ""), "[^0-9]+$", "")
    sizes = lambda parts: F.sequence(F.lit(1), F.least(F.size(parts), F.lit(MOST_DIGITS)))

    def cards(run: Column) -> Column:
        places = F.arrays_zip(starts(F.transform(run["parts"], lambda p: F.length(p))).alias("at"))
        each = lambda place, i: F.transform(sizes(run["parts"]), lambda n: span(run["start"] + place["at"], joined(run["parts"], i + 1, n)))
        card = lambda s: s["value"].rlike("^[0-9]+([ -][0-9]+)*$") & _VALID["card"](s["value"])
        return F.flatten(F.transform(places, lambda place, i: F.array_distinct(F.filter(each(place, i), card))))

    def phones(run: Column) -> Column:
        each = F.transform(sizes(run["parts"]), lambda n: span(run["start"] - 1, F.concat(F.lit("+"), joined(run["parts"], F.lit(1), n))))
        free = F.filter(each, lambda s: _VALID["phone"](s["value"]) & ~_overlaps(s, _formats()))
        # The longest one, as in the fixed format.
        return F.when(F.substring("text", run["start"], 1) == "+", F.slice(F.reverse(free), 1, 1)).otherwise(F.slice(free, 1, 0))

    found = runs.withColumn("cards", F.filter(F.flatten(F.transform("runs", cards)), lambda s: ~_covered(s, _formats())))
    return found.withColumn("inside", F.concat("cards", F.flatten(F.transform("runs", phones)))).drop("number", "runs", "cards")


def features(c: Column) -> list[Column]:
    """Format and context of a candidate, as numbers."""
    count = lambda text, chars: F.length(text) - F.length(F.translate(text, chars, ""))
    value, before, after = c["value"], c["before"], c["after"]
    numbers = [
        F.length(value),
        _n_digits(value),
        *[count(value, sign) for sign in ("@", ".", "-", " ", "()")],
        F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
        F.endswith(before, F.lit("+")).cast("int"),
        value.rlike("^[(]?0").cast("int"),
        (_n_digits(value).between(16, 19) & F.call_function("luhn_check", _digits(value))).cast("int"),
        value.rlike(r"@[\p{L}\p{M}\p{N}-]+\.[\p{L}\p{M}\p{N}-]").cast("int"),
        before.rlike(r"[\p{L}\p{N}]$").cast("int"),
        after.rlike(r"^[\p{L}\p{N}]").cast("int"),
        _n_digits(before),
        _n_digits(after),
    ]
    return [n.cast("double") for n in numbers]


def _overlaps(c: Column, spans: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))


def _covered(c: Column, spans: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] <= c["start"]) & (c["end"] <= s["end"]))


def _formats() -> Column:
    return F.concat(*[F.col(k) for k in FORMATS])


@dataclass
class CandidateModel:
    """Boosted trees as nested (feature, threshold, left, right) tuples, and a threshold.

    ``precision`` and ``recall`` are those of held-out candidates at the threshold.
    """

    trees: list
    weights: list[float]
    threshold: float = 1.0
    precision: float = 0.0
    recall: float = 0.0

    def score(self, c: Column) -> Column:
        def value(node, inputs: Column) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(inputs[feature] <= threshold, value(left, inputs)).otherwise(value(right, inputs))

        margin = lambda inputs: sum((value(tree, inputs) * weight for tree, weight in zip(self.trees, self.weights)), F.lit(0.0))
        # The features are worked out once for all trees.
        return 1 / (1 + F.exp(-2 * F.transform(F.array(F.array(*features(c))), margin)[0]))


def _nested(node) -> tuple | float:
    """A fitted tree node of Spark's as nested tuples."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return int(split.featureIndex()), float(split.threshold()), _nested(node.leftChild()), _nested(node.rightChild())


def _filled(template: str) -> Column:
    """A made-up item: digits drawn from the column ``draw``, check digits worked out."""
    digits = lambda n, seed: F.lpad(F.pmod(F.xxhash64("draw", F.lit(seed)), F.lit(10**n)).cast("string"), n, "0")
    parts = []
    for seed, part in enumerate(re.findall("[9 ]+C|9+|[^9]+", template)):
        if part.endswith("C"):
            number = F.concat(*[digits(len(p), 100 * seed + i) if "9" in p else F.lit(p) for i, p in enumerate(re.findall("9+| +", part))])
            ends = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(number, d.cast("string")))
            parts.append(F.filter(ends, lambda n: F.call_function("luhn_check", _digits(n)))[0])
        else:
            parts.append(digits(len(part), seed) if "9" in part else F.lit(part))
    return F.concat(*parts)


def made_up_candidates(docs: DataFrame) -> DataFrame:
    """(c, label): candidates from made-up items inside pieces of a bounded sample of texts."""
    sample = docs.select(F.xxhash64("doc_id", F.lit(3)).alias("id"), F.coalesce("text", F.lit("")).alias("text")).orderBy("id", "text").limit(SAMPLE_DOCS)
    draws = sample.select("text", F.explode(F.transform(F.sequence(F.lit(1), F.lit(PIECES)), lambda i: F.xxhash64("id", i))).alias("draw"))
    place = F.pmod(F.xxhash64("draw", F.lit(1)), F.length("text") + 1).cast("int")
    # Digits and signs of the text itself would make other candidates, of unknown kind.
    words = lambda part: F.translate(part, "0123456789@+()", "")
    item = lambda template, label: F.struct(_filled(template).alias("item"), F.lit(label).alias("label"))
    pieces = draws.select(
        "draw",
        F.concat(words(F.substring("text", F.greatest(place - 30, F.lit(1)), F.lit(30))), F.lit(" ")).alias("before"),
        F.concat(F.lit(" "), words(F.substring("text", place + 1, F.lit(30)))).alias("after"),
    )
    items = F.inline(F.array(*[item(t, 1.0) for t in PERSONAL], *[item(t, 0.0) for t in LOOK_ALIKES]))
    pieces = stored(pieces.select("before", "after", items).repartition(32), "pii-pieces")
    spot = F.struct(F.length("before").alias("start"), (F.length("before") + F.length("item")).alias("end"), "label")
    found = with_candidates(pieces.select(spot.alias("doc_id"), F.concat("before", "item", "after").alias("text")))
    within = found.select(F.col("doc_id").alias("item"), F.explode("candidates").alias("c")).where("c.start < item.end AND item.start < c.end")
    return within.select("c", "item.label")


def fit(docs: DataFrame) -> CandidateModel:
    """Fit and calibrate on made-up candidates in a bounded sample of documents."""
    rows = stored(made_up_candidates(docs), "pii-sample")
    names = [f"f{i}" for i in range(len(features(F.col("c"))))]
    held_out = F.pmod(F.xxhash64("c.value", F.lit(4)), F.lit(4)) == 0
    table = rows.where(~held_out).select("label", *[f.alias(n) for f, n in zip(features(F.col("c")), names)])
    training = VectorAssembler(inputCols=names, outputCol="features").transform(table)
    if training.select("label").distinct().count() < 2:
        return CandidateModel([], [])
    fitted = GBTClassifier(labelCol="label", maxIter=12, maxDepth=4, seed=3).fit(training.select("label", "features"))
    model = CandidateModel([_nested(t._call_java("rootNode")) for t in fitted.trees], list(fitted.treeWeights))
    scores = rows.where(held_out).groupBy(F.round(model.score(F.col("c")), 3).alias("score")).agg(F.sum("label").alias("good"), F.count("*").alias("n"))
    scores = scores.orderBy(F.desc("score")).collect()  # a thousand at most
    good = n = 0
    for score, more, rows_here in scores:
        good, n = good + more, n + rows_here
        if good >= PRECISION * n:
            model.threshold, model.precision, model.recall = score - 0.0005, good / n, good / sum(r["good"] for r in scores)
    return model


def find_personal_data(docs: DataFrame, model: CandidateModel | None = None) -> DataFrame:
    """(doc_id, text, one array per format, added): ``added`` are the spans that the trees chose, in order."""
    model = model or fit(docs)
    chosen = F.filter("candidates", lambda c: model.score(c) >= model.threshold) if model.trees else F.slice("candidates", 1, 0)
    plain = F.transform(chosen, lambda s: F.struct(s["start"], s["end"], s["value"]))
    return with_candidates(docs).select("doc_id", "text", *FORMATS, F.array_sort(plain).alias("added"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The spans of personal data in every document, as counts, digest and list."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    base = labelled({k: F.col(k) for k in FORMATS})
    return found.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *[F.size(k).cast("long").alias(f"n_{k}") for k in FORMATS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.concat(base, labelled({"other": F.col("added")}))).alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets.

    Other columns, ``n_chars`` included, stay as they are; so do texts without spans.
    """
    found = find_personal_data(docs.select(F.struct("*").alias("doc_id"), "text"), fit(docs))
    spans = F.array_sort(
        F.transform(labelled({k: F.col(k) for k in FORMATS} | {"other": F.col("added")}), lambda s: F.struct(s["start"], s["end"], s["kind"]))
    )
    # Overlapping spans become one, named after the first.
    span = "struct<start:int,end:int,kind:string>"

    def merge(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"], F.greatest(last["end"], s["end"]), last["kind"]).cast(span)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        overlaps = (F.size(done) > 0) & (s["start"] < F.try_element_at(done, F.lit(-1))["end"])
        return F.when(overlaps, joined).otherwise(F.concat(done, F.array(s.cast(span)))).cast(f"array<{span}>")

    cuts = F.aggregate(spans.cast(f"array<{span}>"), F.array().cast(f"array<{span}>"), merge)
    placed = found.select("doc_id", "text", cuts.alias("cuts"))
    piece = lambda s, i: F.concat(
        F.substring("text", _end_before(i) + 1, s["start"] - _end_before(i)), F.lit("["), F.upper(s["kind"]), F.lit("]")
    )
    rest = F.substring("text", _end_before(F.size("cuts")) + 1, F.length("text"))
    text = F.when(F.size("cuts") > 0, F.concat(F.array_join(F.transform("cuts", piece), ""), rest)).otherwise(F.col("doc_id.text"))
    return placed.select(*[(text if c == "text" else F.col("doc_id")[c]).alias(c) for c in docs.columns])


def _end_before(i: Column) -> Column:
    """End of the cut before number ``i``, counted from 0; 0 before the first."""
    return F.coalesce(F.get("cuts", i - 1)["end"], F.lit(0))
