"""Near-duplicate groups by MinHash bands and odd sketches, confirmed on full sets.

1. Every document becomes the set of its five-word shingles.  Documents with
   equal sets form one class; only classes are compared.
2. A class has 200 MinHash samples.  Forty bands of five samples name
   candidates: a pair at similarity 0.75 shares none with probability 2e-5.
3. Classes joined by bands, directly or through others, are brought together
   in units of bounded size.  There, odd sketches (the samples folded into a
   parity bitmap) are compared by XOR and population count; pairs that may reach
   the threshold are confirmed on their full shingle sets.  A search from class
   to class over those still unreached finds every group without listing its
   pairs.  A candidate group too large for a unit is cut into blocks, and every
   two blocks meet in a unit of their own.
4. Confirmed links are closed to connected components.

Defined results: null and empty texts, and texts without words, have no
shingles, are linked with nothing and are kept; a text of fewer than five words
has one shingle; rows that repeat a document id are judged by their own texts;
a null id counts as larger than any other; an empty table gives an empty table.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.tables import read_table, slices, stored
from layerkit.operators.components import connected_components
from layerkit.operators.joins import broadcast_if_small

WORDS = 5
SIMILARITY = (75, 100)
BANDS, ROWS = 40, 5
SKETCH_BITS = 512
# Estimates below this are over five standard errors under the threshold.
LEAST_ESTIMATE = 0.5
UNIT_SHINGLES = 2_000_000

_RNG = np.random.default_rng(5)
_SAMPLES = BANDS * ROWS
_FACTORS = _RNG.integers(0, 2**32, _SAMPLES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, _SAMPLES, dtype=np.uint32)
_BYTE_VALUES = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_ROW_FACTORS = _RNG.integers(0, 2**64, ROWS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (wrapping multiplications and shifts)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of the five-word shingles of each text."""
    out = []
    for text in texts:
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            out.append(np.array([], np.uint64))
            continue
        joined = np.frombuffer(b" ".join(words), np.uint8)
        if len(_powers_of[0]) <= len(joined):
            _powers_of[:] = [_powers(base, 2 * len(joined)) for base in (_BASE, _BASE_INVERSE)]
        sums = np.zeros(len(joined) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[joined] * _powers_of[0][: len(joined)], out=sums[1:])
        gaps = np.flatnonzero(joined == 32)
        starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(joined)]])
        n = min(WORDS, len(words)) - 1
        starts, ends = starts[: len(starts) - n], ends[n:]
        out.append(np.unique(_mixed((sums[ends] - sums[starts]) * _powers_of[1][starts])))
    return out


_powers_of = [_powers(base, 1 << 16) for base in (_BASE, _BASE_INVERSE)]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of 200 hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_SAMPLES, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 512):
        np.minimum(least, (short[i : i + 512, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    rows = samples.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)
    return _mixed((rows * _ROW_FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Bit i is the parity of the samples that hash to i; as 64-bit words."""
    bits = _mixed(samples.astype(np.uint64) | (np.arange(_SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    odd = (np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.uint64)


def estimated_similarity(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarities read off the number of bits in which two odd sketches differ."""
    differing = np.bitwise_count(sketch ^ others).sum(axis=1)
    return 1 + SKETCH_BITS / (4 * _SAMPLES) * np.log(np.maximum(1 - 2 * differing / SKETCH_BITS, 1e-9))


def _signatures(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, class, n_shingles and band keys of each document.

    ``text_key`` tells apart texts that share a document id.
    """

    def sign(batches):
        for batch in slices(batches):
            classes, sizes, bands = [], [], []
            for shingles in shingle_sets(batch.column(2).to_pylist()):
                sizes.append(len(shingles))
                classes.append(int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True))
                bands.append(band_keys(min_hashes(shingles)).view(np.int64) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(classes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "class", "n_shingles", "bands"],
            )

    schema = "doc_id long, text_key long, class long, n_shingles long, bands array<long>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(sign, schema)


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """(class, group) of the classes that share a band with another one."""
    banded = classes.select("class", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("class").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = banded.join(shared, "band").where("class <> b").select(F.col("class").alias("a"), "b").distinct()
    roots = connected_components(links)
    return roots.select(F.col("node").alias("class"), F.col("root").alias("group")).union(
        roots.select("root", "root").distinct()
    )


def _units(members: DataFrame) -> DataFrame:
    """Add the units in which each candidate class is compared.

    Groups are packed into common units up to ``UNIT_SHINGLES`` on average.  A
    larger group is cut into blocks, and each pair of its blocks is a unit.
    """
    sizes = members.groupBy("group").agg(F.sum("n_shingles").alias("total"))
    packed = sizes.where(F.col("total") <= UNIT_SHINGLES).agg(F.sum("total")).first()[0] or 0
    shared = max(1, -(-packed // UNIT_SHINGLES))
    blocks = F.ceil(2 * F.col("total") / UNIT_SHINGLES)
    own = F.pmod(F.xxhash64("class"), blocks)
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.struct(F.col("group").alias("of"), F.least(own, other).alias("low"), F.greatest(own, other).alias("high")),
    )
    alone = F.array(F.struct(F.lit(0).cast("long").alias("of"), F.lit(-1).cast("long").alias("low"), F.pmod(F.xxhash64("group"), F.lit(shared)).alias("high")))
    return members.join(sizes, "group").select("class", "first", F.when(F.col("total") <= UNIT_SHINGLES, alone).otherwise(pairs).alias("units"))


def linked(shingles: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that span every group of sets with a similarity of 0.75 or more.

    Breadth-first search: each set reached is compared with all that are not.
    """
    part, whole = SIMILARITY
    sketches = np.array([odd_sketch(min_hashes(s)) for s in shingles])
    sizes = np.array([len(s) for s in shingles])
    left, links = np.arange(len(shingles)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            fits = whole * np.minimum(sizes[left], sizes[at]) >= part * np.maximum(sizes[left], sizes[at])
            maybe = np.flatnonzero(fits)
            maybe = maybe[estimated_similarity(sketches[at], sketches[left[maybe]]) >= LEAST_ESTIMATE]
            reached = []
            for i in maybe:
                other = shingles[left[i]]
                place = np.minimum(np.searchsorted(shingles[at], other), sizes[at] - 1)
                common = int((shingles[at][place] == other).sum())
                if whole * common >= part * (sizes[at] + len(other) - common):
                    reached.append(i)
            queue += left[reached].tolist()
            links += [(at, other) for other in left[reached]]
            left = np.delete(left, reached)
    return links


def _confirmed_links(docs: DataFrame, units: DataFrame) -> DataFrame:
    """Compare full shingle sets in each unit; (a, b) classes of spanning links."""

    def read_sets(batches):
        for batch in slices(batches):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.list_(pa.int64()))], names=["class", "units", "shingles"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.xxhash64("text") == F.col("first.text_key"))
    # Rows that repeat an id and text would give a class several times.
    texts = rows.join(broadcast_if_small(units), named).dropDuplicates(["class"])
    schema = texts.select("class", "units", F.array().cast("array<long>").alias("shingles")).schema
    sets = texts.select("class", "units", "text").mapInArrow(read_sets, schema).select("class", F.explode("units").alias("unit"), "shingles")

    def compare(unit: pa.Table) -> pa.Table:
        names = unit.column("class").to_numpy()
        lists = [np.asarray(x.values).view(np.uint64) for x in unit.column("shingles")]
        links = np.array(linked(lists), np.int64).reshape(-1, 2)
        return pa.table({"a": names[links[:, 0]], "b": names[links[:, 1]]})

    return sets.groupBy("unit").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, kept_text, kept), one row for each row of ``docs``.

    ``component_id`` is the smallest id of the group and ``kept_text`` the key of its text.
    """
    signed = stored(_signatures(docs), "near-signatures")
    full = signed.where("n_shingles > 0")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")).alias("first")
    bands = full.groupBy("class").agg(F.first("bands").alias("bands"))
    members = full.groupBy("class").agg(first, F.first("n_shingles").alias("n_shingles")).join(_candidate_groups(bands), "class")
    roots = connected_components(_confirmed_links(docs, stored(_units(members), "near-units")))
    firsts = full.groupBy("class").agg(first).join(roots.withColumnRenamed("node", "class"), "class", "left")
    firsts = firsts.withColumn("root", F.coalesce("root", "class"))
    smallest = firsts.groupBy("root").agg(F.min("first").alias("first"))
    groups = firsts.select("class", "root").join(smallest, "root").select("class", F.col("first.doc_id").alias("component_id"), F.col("first.text_key").alias("kept_text"))
    found = full.select("doc_id", "text_key", "n_shingles", "class").join(groups, "class").drop("class")
    alone = signed.where("n_shingles = 0").select("doc_id", "text_key", "n_shingles", F.col("doc_id").alias("component_id"), F.col("text_key").alias("kept_text"))
    return found.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one kept."""
    return near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with its columns as they are.

    Of rows that repeat the id and text of the one kept, a single row stays.
    """
    judged = stored(near_duplicates(docs), "near-judged")
    same = lambda other: F.col("row.doc_id").eqNullSafe(other["doc_id"]) & (F.xxhash64("row.text") == other["text_key"])
    stays = F.col("kept") & (F.col("text_key") == F.col("kept_text"))
    dropped = broadcast_if_small(stored(judged.where(~stays).select("doc_id", "text_key").distinct(), "near-dropped"))
    repeated = judged.where(stays & (F.col("n_shingles") > 0)).groupBy("doc_id", "text_key").count().where("count > 1")
    repeated = broadcast_if_small(stored(repeated.drop("count"), "near-repeated"))
    # The row travels as one column, so that no name of it can clash.
    rows = docs.select(F.struct("*").alias("row")).join(dropped, same(dropped), "left_anti")
    single = rows.join(repeated, same(repeated), "left_anti")
    first = rows.join(repeated, same(repeated), "left_semi").groupBy("row.doc_id", F.xxhash64("row.text")).agg(F.first("row").alias("row"))
    return single.union(first.select("row")).select("row.*")
