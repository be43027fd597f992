"""Removing repeated passages found by suffix arrays over the whole corpus.

A byte is removed if a string of 100 bytes that covers it also starts earlier:
in a document with a smaller id, or further ahead in the same one.

1. Anchors: each window of 100 bytes names its first 24-byte gram of smallest
   hash, so equal windows name equal grams.  About one position in forty is an
   anchor.  Its context is the union of the windows that name it, 100 to 176 bytes.
2. Grams that occur once are dropped.  Equal contexts are repeats as a whole:
   all but the first are removed and only the first goes on.
3. Different contexts of one gram are sorted into an enhanced suffix array, whose
   prefix tree gives the maximal repeats with all occurrences; all but the first
   occurrence of each are removed.  Tasks take many grams at a time.
4. A gram with more contexts than a task takes is cut in two: windows that start
   well before it and windows that start near it.  Each half shares a longer
   core, which is its new gram.  Halving ends with single windows, which are
   equal or not, so no group stays large.

Defined results: a null text counts as empty; rows that repeat an id and text
are one document; rows that repeat an id with another text are documents of their
own, in the order of a hash of the text; a null id comes first; an empty table
gives an empty table.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.llm.suffix_array import maximal_repeats
from layerkit.llm.tables import read_table, slices, stored

LEAST = 100
GRAM = 24
REACH = LEAST - GRAM  # bytes that a window may start before its gram
MOST_CONTEXTS = 8_000
BATCH_CONTEXTS = 3_000
KNOWN_COPY = 1 << 20  # added to the shape of a context that a task has already seen further ahead

_FACTORS = np.random.default_rng(31).integers(0, 2**64, 32, dtype=np.uint64) | np.uint64(1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def anchors(raw: bytes) -> tuple[np.ndarray, ...]:
    """Context start, hash of the gram, hash of the context, and its shape, for each anchor of a text.

    The shape is 128 times the bytes before the gram plus the bytes over 100.
    """
    n = len(raw)
    if n < LEAST:
        return tuple(np.array([], np.int64) for _ in range(4))
    words = np.ndarray((n - 7,), "<u8", raw, strides=(1,)).copy()
    m = n - GRAM + 1
    grams = _mixed(words[:m] * _FACTORS[0] + _mixed(words[8 : m + 8] * _FACTORS[1] + words[16 : m + 16] * _FACTORS[2]))
    least = _least(grams, REACH + 1)  # for each window
    # A window names another gram than the one before if that gram has dropped out or a smaller one has come in.
    starts = np.concatenate([[0], np.flatnonzero((grams[: len(least) - 1] == least[:-1]) | (least[1:] < least[:-1])) + 1])
    windows = np.lib.stride_tricks.sliding_window_view(grams, REACH + 1)
    at = starts + np.concatenate([windows[starts[i : i + 4096]].argmin(axis=1) for i in range(0, len(starts), 4096)])
    more = np.diff(starts, append=len(least)) - 1
    shapes = (at - starts) * 128 + more
    # Four grams from the start and four up to the end cover a context of 100 to 176 bytes.
    ends = starts + LEAST + more
    contexts = shapes.astype(np.uint64)
    for i in range(4):
        contexts += grams[starts + i * GRAM] * _FACTORS[3 + i] + grams[ends - (i + 1) * GRAM] * _FACTORS[7 + i]
    return starts, grams[at].view(np.int64), _mixed(contexts).view(np.int64), shapes


def _keyed(docs: DataFrame) -> DataFrame:
    """(doc, version, text): ``version`` tells apart texts that share an id."""
    text = F.coalesce("text", F.lit(""))
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    return docs.select(doc.alias("doc"), F.xxhash64(text).bitwiseAND(F.lit(2**31 - 1)).alias("version"), text.alias("text"))


def _later_copies(contexts: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the contexts also occur at an earlier place among those given."""
    order = np.lexsort((starts, docs, contexts))
    fresh = np.concatenate([[True], contexts[order][1:] != contexts[order][:-1]])[: len(order)]
    head = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    later = np.zeros(len(order), bool)
    later[order] = (docs[order] != docs[head]) | (starts[order] != starts[head])
    return later


def _anchor_table(keyed: DataFrame) -> DataFrame:
    """(gram, context, doc, start, shape): ``start`` holds the version in its upper and the position in its lower half.

    A copy of a context that the same task holds at an earlier place is settled
    there: it is marked in its shape and gets a gram of its own, so that the
    copies of a common passage are spread over all tasks.
    """

    def find(batches):
        for batch in batches:
            docs, versions = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for start in range(0, batch.num_rows, 500):
                found = [anchors(t.encode("utf-8", "replace")) for t in batch.column(2).slice(start, 500).to_pylist()]
                counts = [len(f[0]) for f in found]
                places, grams, contexts, shapes = (np.concatenate(x) for x in zip(*found))
                part = slice(start, start + len(found))
                start_and_version = np.repeat(versions[part] << 32, counts) | places
                of = np.repeat(docs[part], counts)
                later = _later_copies(contexts, of, start_and_version)
                alone = _mixed(of.view(np.uint64) * _FACTORS[0] + start_and_version.view(np.uint64)).view(np.int64)
                columns = (np.where(later, alone, grams), contexts, of, start_and_version, (shapes + later * KNOWN_COPY).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["gram", "context", "doc", "start", "shape"])

    return keyed.mapInArrow(find, "gram long, context long, doc long, start long, shape int")


def _repeated_anchors(found: DataFrame) -> DataFrame:
    """Anchors whose gram occurs again: (gram, doc, start, shape, copy).

    ``copy`` marks those whose whole context occurs earlier; the others are the
    first of several contexts.
    """
    place = F.struct("doc", "start")
    earlier = place > F.min(place).over(Window.partitionBy("gram", "context"))
    by_context = found.withColumn("copy", earlier | (F.col("shape") >= KNOWN_COPY)).withColumn("shape", F.col("shape") % KNOWN_COPY)
    gram = Window.partitionBy("gram")
    several = by_context.withColumn("several", F.min("context").over(gram) < F.max("context").over(gram))
    return several.where("copy or several").select("gram", "doc", "start", "shape", "copy")


def _contexts(keyed: DataFrame, firsts: DataFrame) -> DataFrame:
    """(gram, doc, start, core, context): the context of each anchor, ``core`` bytes of it before the gram."""
    wanted = firsts.groupBy("doc", F.shiftright("start", 32).alias("version")).agg(F.collect_set(F.struct("gram", "start", "shape")).alias("wanted"))
    rows = keyed.join(wanted, ["doc", "version"])
    pieces = rows.select("doc", F.encode("text", "utf-8").alias("raw"), F.explode("wanted").alias("w"))
    first = (F.col("w.start").bitwiseAND(F.lit(2**32 - 1)) + 1).cast("int")
    return pieces.select(
        "w.gram", "doc", "w.start", F.shiftright("w.shape", 7).alias("core"), F.substring("raw", first, F.col("w.shape") % 128 + LEAST).alias("context")
    ).distinct()


def _halves(rows: DataFrame, low: int, high: int) -> list[tuple[DataFrame, int, int]]:
    """Cut the contexts of windows that start ``low`` to ``high`` bytes before the gram into two ranges."""
    middle, out = (low + high) // 2, []
    for a, b in ((low, middle), (middle + 1, high)):
        first = F.greatest(F.col("core") - b, F.lit(0))
        last = F.least(F.col("core") - a, F.length("context") - LEAST)
        # Every window of the range holds these bytes.
        shared = F.substring("context", F.col("core") - a + 1, F.lit(LEAST - b + a))
        cut = rows.where(first <= last).select(
            F.xxhash64("gram", F.lit(a), shared).alias("gram"),
            "doc",
            (F.col("start") + first).alias("start"),
            (F.col("core") - first).alias("core"),
            F.substring("context", first + 1, last - first + LEAST).alias("context"),
        )
        out.append((cut, a, b))
    return out


def _spans_of_batch(grams_table: pa.Table) -> pa.RecordBatch:
    """Removed spans (doc, start, length) of the repeats in a table of contexts."""
    docs, starts = grams_table.column("doc").to_numpy(), grams_table.column("start").to_numpy()
    lengths, bounds, which, offsets = maximal_repeats(grams_table.column("context").to_pylist(), LEAST)
    repeat = np.repeat(np.arange(len(lengths)), np.diff(bounds))
    doc, start = docs[which], starts[which] + offsets
    order = np.lexsort((start, doc, repeat))
    repeat, doc, start = repeat[order], doc[order], start[order]
    # The first place of a repeat stays, also where several contexts show it.
    head = bounds[:-1][repeat]
    later = (doc != doc[head]) | (start != start[head])
    doc, start, length = doc[later], start[later], lengths[repeat[later]]
    if not len(doc):
        return pa.RecordBatch.from_pydict({"doc": doc, "start": start, "length": length})
    # Overlapping spans of a text become one: texts are laid out far apart on one line.
    order = np.lexsort((start, doc))
    doc, start, length = doc[order], start[order], length[order]
    text = np.cumsum(np.concatenate([[0], (np.diff(doc) != 0) | (np.diff(start >> 32) != 0)]))
    line = (text << 33) + (start & 0xFFFFFFFF)
    reached = np.maximum.accumulate(line + length)
    first = np.flatnonzero(np.concatenate([[True], line[1:] > reached[:-1]]))
    last = np.concatenate([first[1:], [len(line)]]) - 1
    return pa.RecordBatch.from_pydict({"doc": doc[first], "start": start[first], "length": reached[last] - line[first]})


def _compared(rows: DataFrame) -> DataFrame:
    """Spans (doc, start, length) removed because contexts of one gram repeat each other in part."""

    def compare(batches):
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            if waiting.num_rows >= BATCH_CONTEXTS:
                grams = waiting.column("gram").to_numpy()
                cut = int(np.searchsorted(grams, grams[-1]))  # the last gram may go on
                if cut:
                    yield _spans_of_batch(waiting.slice(0, cut))
                    waiting = waiting.slice(cut)
        if waiting is not None and waiting.num_rows:
            yield _spans_of_batch(waiting)

    return rows.repartition("gram").sortWithinPartitions("gram").select("gram", "doc", "start", "context").mapInArrow(
        compare, "doc long, start long, length long"
    )


def removed_spans(keyed: DataFrame) -> DataFrame:
    """(doc, start, length) of all removed strings; ``start`` also holds the version."""
    repeated = stored(_repeated_anchors(_anchor_table(keyed)), "repeat-anchors")
    spans = [repeated.where("copy").select("doc", "start", (F.col("shape") % 128 + LEAST).cast("long").alias("length"))]
    ranges = [(stored(_contexts(keyed, repeated.where("not copy")), "repeat-contexts"), 0, REACH)]
    while ranges:
        rows, low, high = ranges.pop()
        large = stored(rows.groupBy("gram").count().where(F.col("count") > MOST_CONTEXTS).select("gram"), "repeat-large")
        if large.isEmpty():
            spans.append(stored(_compared(rows), "repeat-spans"))
            continue
        spans.append(stored(_compared(rows.join(large, "gram", "left_anti")), "repeat-spans"))
        for half, a, b in _halves(rows.join(large, "gram"), low, high):
            first = half.groupBy("gram", "context").agg(F.min(F.struct("doc", "start", "core")).alias("first"), F.count("*").alias("n"))
            copies = half.join(first.where("n > 1"), ["gram", "context"]).where(F.struct("doc", "start") > F.struct("first.doc", "first.start"))
            spans.append(stored(copies.select("doc", "start", F.length("context").cast("long").alias("length")), "repeat-spans"))
            if a < b:
                ranges.append((stored(first.select("gram", "first.*", "context"), "repeat-contexts"), a, b))
    found = spans[0]
    for more in spans[1:]:
        found = found.unionByName(more)
    return found


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept): removed runs as (start, end) bytes, and the bytes left."""
    keyed = _keyed(docs)
    spans = removed_spans(keyed)
    by_doc = spans.distinct().groupBy("doc", F.shiftright("start", 32).alias("version")).agg(
        F.collect_list(F.struct(F.col("start").bitwiseAND(F.lit(2**32 - 1)).alias("start"), "length")).alias("spans")
    )

    def cut(batches):
        for batch in slices(batches):
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2)):
                raw = text.encode("utf-8", "replace")
                runs, left = [], raw
                if spans.is_valid:
                    start, length = (spans.values.field(i).to_numpy() for i in (0, 1))
                    marks = np.zeros(len(raw) + 1, np.int64)
                    np.add.at(marks, start, 1)
                    np.add.at(marks, np.minimum(start + length, len(raw)), -1)
                    gone = np.cumsum(marks[:-1]) > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                    runs = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
                    left = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                sizes.append(len(raw))
                removed.append(runs)
                kept.append(left)
            run = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, run), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept"],
            )

    rows = keyed.join(by_doc, ["doc", "version"], "left")
    rows = rows.select(F.when(F.col("doc") > -(2**63), F.col("doc")).alias("doc_id"), "text", "spans")
    return rows.mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document repeat earlier ones, and a digest of the rest."""
    length = lambda total, run: total + run["end"] - run["start"]
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), length).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
