"""Quality scores from random Fourier features, ridge regression and isotonic calibration.

Each text becomes a few statistics that do not depend on its language:
length, word length, repetition, capitals, digits and kinds of symbols.
Random Fourier features of the standardised statistics approximate a Gaussian
kernel; each partition sums its share of the normal equations and one ridge
solution gives a raw score; isotonic regression on other labelled rows turns
that into a probability.

The fit uses at most ``SAMPLE_ROWS`` labelled rows, those of smallest hash, so
everything sent to the driver is bounded by that parameter.

Defined results: a null text counts as empty and is scored like any other;
repeated rows get equal scores; labels that are null or whose document is
missing are ignored; with no usable label of both kinds the score is the share
of good labels (1.0 without labels).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.tables import read_table, slices, stored

SAMPLE_ROWS = 24_000
N_FEATURES = 384
KERNEL_WIDTH = 2.5
RIDGE = 1e-3
KEEP_SCORE = 0.3

_SYMBOL_GROUPS = [b"|", b"!", b"?", b".", b",;:", b"#$%&*+=<>@^~_\\/", b"()[]{}\"'`-"]


def text_statistics(text: str | None) -> list[float]:
    """Language-neutral statistics of a whole text."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    n = max(1, len(words))
    chars = max(1, len(raw))
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    distinct = len(set(words))
    repeats = sum(a == b for a, b in zip(words, words[2:])) + sum(a == b for a, b in zip(words, words[1:]))
    return [
        np.log1p(len(words)),
        np.log1p(distinct),
        np.log(distinct / n) if words else 0.0,
        repeats / n,
        min(30.0, (chars - counts[9:14].sum() - counts[32]) / n),
        upper / max(1, upper + lower),
        counts[48:58].sum() / chars,
        counts[10] / n,
        *(min(3.0, sum(counts[c] for c in group) / n) for group in _SYMBOL_GROUPS),
    ]


N_STATISTICS = 8 + len(_SYMBOL_GROUPS)


class QualityModel:
    """A fitted scorer: standardisation, random features, weights and calibration steps."""

    def __init__(self, mean, scale, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = np.asarray(mean), np.asarray(scale)
        self.waves = rng.normal(size=(N_STATISTICS, N_FEATURES)) / KERNEL_WIDTH
        self.phases = rng.uniform(0, 2 * np.pi, N_FEATURES)
        self.weights = np.zeros(N_FEATURES + 1)
        self.steps = (np.array([0.0]), np.array([1.0]))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        standard = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.cos(standard @ self.waves + self.phases) * np.sqrt(2 / N_FEATURES)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), *self.steps)


def isotonic_steps(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the non-decreasing least-squares fit of ``labels`` on ``raw``.

    Pools adjacent violators; each pool becomes one knot at its mean raw
    score, and the ends lean outwards a little so that ties stay ordered.
    """
    pools: list[list[float]] = []  # sum of raw, sum of labels, rows
    for x, y in sorted(zip(raw.tolist(), labels.tolist())):
        pools.append([x, y, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            x, y, n = pools.pop()
            pools[-1] = [pools[-1][0] + x, pools[-1][1] + y, pools[-1][2] + n]
    knots = np.array([x / n for x, _, n in pools])
    values = np.array([y / n for _, y, n in pools])
    # One virtual row of the other kind at either end keeps scores off 0 and 1.
    values = np.clip(values, 0.5 / len(raw), 1 - 0.5 / len(raw))
    low, high = knots[0] - 1.0, knots[-1] + 1.0
    return np.concatenate([[low], knots, [high]]), np.concatenate([[values[0] * 0.5], values, [(1 + values[-1]) / 2]])


def _statistics_table(texts: DataFrame) -> DataFrame:
    """(label, calibrate, text) rows with their statistics instead of the text."""

    def compute(batches):
        for batch in slices(batches):
            rows = pa.array([text_statistics(t) for t in batch.column(2).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), rows], names=["label", "calibrate", "statistics"])

    return texts.select("label", "calibrate", "text").mapInArrow(compute, "label double, calibrate boolean, statistics array<double>")


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | float:
    """Fit on labelled documents; ``labels`` holds (doc_id, label 0 or 1)."""
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .select("doc_id", F.col("label").cast("double").alias("label"), F.xxhash64("doc_id", F.lit(11)).alias("draw"))
        .orderBy("draw", "doc_id", "label")
        .limit(sample_rows)
        .select("doc_id", "label", (F.pmod("draw", F.lit(4)) == 0).alias("calibrate"))
    )
    # At most sample_rows rows of 17 bytes are broadcast; the texts stay where they are.
    sample = stored(_statistics_table(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")), "quality-sample")
    moments = sample.where("not calibrate").select(
        F.count("*").alias("n"),
        F.avg("label").alias("share"),
        F.array(*[F.avg(F.col("statistics")[i]) for i in range(N_STATISTICS)]).alias("mean"),
        F.array(*[F.stddev_pop(F.col("statistics")[i]) for i in range(N_STATISTICS)]).alias("spread"),
    ).first()
    if not moments["n"] or moments["share"] in (0.0, 1.0):
        return 1.0 if not moments["n"] else float(moments["share"])
    model = QualityModel(moments["mean"], [s if s > 1e-9 else 1.0 for s in moments["spread"]])
    size = N_FEATURES + 1

    def equations(batches):
        gram, target = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                z = model.features(np.array(batch.column(1).to_pylist()))
                gram += z.T @ z
                target += z.T @ batch.column(0).to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array([gram.tobytes()]), pa.array([target.tobytes()])], names=["gram", "target"])

    # The sample is bounded, and so is the number of partial sums: eight at most.
    parts = (
        sample.where("not calibrate").select("label", "statistics").coalesce(8).mapInArrow(equations, "gram binary, target binary").collect()
    )
    gram = sum(np.frombuffer(p["gram"]).reshape(size, size) for p in parts)
    target = sum(np.frombuffer(p["target"]) for p in parts)
    model.weights = np.linalg.solve(gram + RIDGE * moments["n"] / N_FEATURES * np.eye(size), target)
    held = sample.where("calibrate").select("label", "statistics").toArrow()
    if held.num_rows:
        model.steps = isotonic_steps(model.raw(np.array(held.column(1).to_pylist())), held.column(0).to_numpy())
    return model


def score_texts(model: QualityModel | float, text: Column | str) -> Column:
    """The score of each text, from 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if isinstance(model, float):
            return pa.array(np.full(len(texts), model))
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(model.score(np.array([text_statistics(t.as_py()) for t in texts])))

    return score(text)


def held_out_row(doc_id: Column | str) -> Column:
    """True for the fifth of documents whose labels are never learned from."""
    text = F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"), F.lit(""))
    return F.crc32(text) % 5 == 0


def fit_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> QualityModel | float:
    """Fit on the labels table, without the held-out fifth."""
    labels = read_table(spark, folder, "labels").where(~held_out_row("doc_id"))
    return fit(docs, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; predicted is 1 from a score of 0.3."""
    docs = read_table(spark, folder, "documents")
    scored = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        held_out_row("doc_id").alias("held_out"),
        score_texts(fit_corpus(spark, docs, folder), "text").alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that score at least 0.3, with their columns as they are."""
    model = fit_corpus(spark, docs, folder)
    return docs.where(score_texts(model, "text") >= KEEP_SCORE)
