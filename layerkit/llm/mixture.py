"""Mixing sources to target weights by capped water-filling, with seeded repetitions.

Every source may give its words at most ``max_epochs`` times.  Shares
proportional to the weights are raised together; a source that reaches its cap
stays there and the excess goes to the others by weight, until none is above
its cap.  Each document of a source is then taken as many whole times as its
target holds the source, and a seeded sample of its documents once more, so
that the words taken end within half a document of the target.

Only built-in functions are used.  Words are runs of characters other than
ASCII white space.

Defined results: a null text has no words; a null source is a source of its
own; rows with the same document id and text draw alike and are taken together;
a source without words has target 0; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.llm.tables import read_table, stored

MAX_EPOCHS = 3
SEED = 17


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    """A seeded number from 0 to 2^63 - 1 for each document."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def sized_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Words and draw of each document, stored once for the steps that follow."""
    return stored(docs.select("doc_id", "source", word_count().alias("size"), _draw(seed).alias("draw")), "mixture-sizes")


def cyclic_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, .. ``cycle``, repeated over the sources by code point, null last.

    The window sees one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sizes.select("source", "source_size", ((F.row_number().over(order) - 1) % cycle + 1).cast("double").alias("weight"))


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): capped shares of all words.

    The water level (words per unit of weight) only rises, and each round that
    raises it caps at least one more source; two sums per round reach the driver.
    """
    cap, weight = F.col("source_size") * max_epochs, F.col("weight")
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level = total / weights if weights else 0.0
    while weights:
        full = cap < weight * level
        capped, free = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, weight))).first()
        raised = (total - (capped or 0.0)) / free if free else float("inf")
        if not raised > level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(cap.cast("double"), weight * level))


def repetition_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole repetitions, and the draw below which documents come once more.

    The limit is found in two steps: a histogram over the upper 16 bits of the
    draws names one bin per source, and only that bin's documents are ordered.
    """
    source_size = F.col("source_size")
    plan = targets.withColumn("whole", F.when(source_size > 0, F.floor(F.col("target") / source_size)).otherwise(0).cast("int"))
    plan = plan.withColumn("rest", F.col("target") - F.col("whole") * source_size)
    bin_ = F.shiftright("draw", 47).alias("bin")
    binned = sized.groupBy("source", bin_).agg(F.sum("size").alias("bin_size"))
    up_to = Window.partitionBy("source").orderBy("bin")
    edges = (
        binned.withColumn("before", F.sum("bin_size").over(up_to) - F.col("bin_size"))
        .join(plan.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("rest") > 0) & (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("bin_size")))
        .select("of", F.col("bin").alias("edge"), "rest", "before")
    )
    up_to = Window.partitionBy("of").orderBy("draw")
    limits = (
        sized.join(edges, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("draw", 47) == F.col("edge")))
        .groupBy("of", "draw", "edge", "rest", "before")
        .agg(F.sum("size").alias("size"))
        .withColumn("middle", F.col("before") + F.sum("size").over(up_to) - F.col("size") / 2)
        .groupBy("of", "edge")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("draw"))).alias("last"))
        .select("of", F.coalesce(F.col("last") + 1, F.shiftleft("edge", 47)).alias("extra_below"))
    )
    return plan.join(limits, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "whole", F.coalesce("extra_below", F.lit(0)).alias("extra_below")
    )


def _plan(sized: DataFrame) -> DataFrame:
    sources = stored(cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "mixture-sources")
    return stored(repetition_plan(sized, water_fill(sources)), "mixture-plan")


def mixed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, repetitions counted."""
    sized = sized_documents(read_table(spark, folder, "documents"))
    plan = _plan(sized).withColumnRenamed("source", "of")
    copies = F.col("whole") + (F.col("draw") < F.col("extra_below")).cast("int")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("doc_id").cast("long").alias("doc_id"), "size", "source_size", "target", (F.col("size") * copies).alias("taken")
    )


def mix_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its columns as they are."""
    plan = _plan(sized_documents(docs, seed))
    # The row travels as one column, so that no name of it can clash.
    rows = docs.select(F.struct("*").alias("row"), _draw(seed).alias("draw")).join(plan, F.col("row.source").eqNullSafe(plan["source"]))
    copies = F.col("whole") + (F.col("draw") < F.col("extra_below")).cast("int")
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
