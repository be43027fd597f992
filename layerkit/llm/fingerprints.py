"""Document fingerprints by randomised edit embedding.

All texts share one random walk: at each step the walk writes the gram of four
characters it stands on.  It moves on by one character a step until it reaches the first gram
within its stretch, in an order drawn for that stretch, which holds it until the
stretch ends; of equal grams the last one does, so periods do not slow the walk.  Texts some edits apart are soon held at the same gram
and so walk in step again, and their edit distance shows as Hamming distance of
what their walks write.  Some stretches are longer, and all grow with the steps
taken, so that larger shifts are made up too.  A walk never starts anew and ends
with its text; many texts are walked side by side.

A fingerprint has 128 places.  Each place samples one coordinate of the walk's
output, drawn evenly from however many there are, in such a way that longer
texts mostly keep the coordinates of shorter ones.  The share of equal places
estimates the share of coordinates at which the outputs agree.

Near texts are found by bands of places and verified on all places.  There are more
bands than places in which near fingerprints differ, so each near pair shares a band.

Defined results: a null text counts as empty; empty texts share one
fingerprint; equal texts have equal fingerprints; an empty table gives an empty
table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerkit.llm.tables import stored

PLACES = 128
NEAR = 0.8
LEAST_EQUAL = math.ceil(NEAR * PLACES)
BANDS = PLACES - LEAST_EQUAL + 1
# Fingerprints of a band that one task compares with as many others.
BLOCK = 4096
GRAM = 4
# Every fourth stretch is four times as long as the others.
SHORTEST, LONGEST, GROWTH, FOURTH = 64, 1 << 14, 128, 4
TEXT_BYTES = 16 << 20

_RNG = np.random.default_rng(23)
_FARTHEST = 1 << 40


def _coordinates() -> list[np.ndarray]:
    """For each place, the rising coordinates at which its sample moves.

    A place keeps the last of them that a text reaches.  The next one after c
    is c / u for an even draw u, which makes the kept one even over the text.
    """
    out = []
    for _ in range(PLACES):
        at = [0]
        while at[-1] < _FARTHEST:
            at.append(int((at[-1] + 1) / _RNG.uniform(1e-9, 1)) + 1)
        out.append(np.array(at))
    return out


# (coordinate, place) of all samples, by coordinate.
_SAMPLES = sorted((int(c), place) for place, moves in enumerate(_coordinates()) for c in moves)


def _codes(text: str | None) -> np.ndarray:
    """A code above 0 for the gram at each character of a text."""
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    mixed = points * np.uint32(0x9E3779B1)
    for ahead in range(1, GRAM):
        mixed[:-ahead] = (mixed[:-ahead] ^ (mixed[:-ahead] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + points[ahead:]
    return np.maximum((mixed * np.uint32(0xC2B2AE35)) >> np.uint32(16), 1).astype(np.uint16)


def fingerprints(texts: list[str | None]) -> list[str]:
    """The fingerprint of each text, two hexadecimal digits per place."""
    codes = [_codes(t) for t in texts]
    lengths = np.array([len(c) for c in codes], np.int64)
    ends = np.cumsum(lengths + 1) - 1
    at = ends - lengths
    # An end mark, 0, follows each text, and a stretch of them the last one.
    mark = np.zeros(1, np.uint16)
    codes = np.concatenate([part for c in codes for part in (c, mark)] + [np.zeros(LONGEST, np.uint16)])
    prints = np.zeros((PLACES, len(texts)), np.uint8)
    walking, first, stretch, sample = np.arange(len(texts)), 0, 0, 0
    while True:
        on = at < ends
        walking, at, ends = walking[on], at[on], ends[on]
        if not len(walking):
            return [row.tobytes().hex() for row in prints.T]
        steps = min(max(SHORTEST, first // GROWTH), LONGEST // FOURTH) * (FOURTH if stretch % 4 == 3 else 1)
        ahead = np.lib.stride_tricks.sliding_window_view(codes, steps)[at]
        order = ahead * np.uint16((first * 0x9E3779B97F4A7C15 >> 32) & 0xFFFF | 1)
        # The end mark comes first in any order, so no walk enters the next text.
        moves = np.minimum(steps - 1 - order[:, ::-1].argmin(axis=1), ends - at)
        while _SAMPLES[sample][0] < first + steps:
            coordinate, place = _SAMPLES[sample]
            written = ahead[np.arange(len(at)), np.minimum(moves, coordinate - first)].astype(np.uint32)
            spread = (written * np.uint32(0x85EBCA6B) + np.uint32(coordinate * 0xC2B2AE35 % 2**32)) >> np.uint32(24)
            prints[place, walking[written > 0]] = spread[written > 0]
            sample += 1
        at += moves
        first += steps
        stretch += 1


def _side_by_side(batch: pa.RecordBatch, columns: list[int]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about TEXT_BYTES of text, to bound what a task holds."""
    sizes = sum(pc.fill_null(pc.binary_length(batch.column(i)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for i in columns)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(start, end - start)


def with_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``rows`` with each text column of ``columns`` replaced by its fingerprint, one byte per place, under the new name."""
    kept = [c for c in rows.columns if c not in columns]
    rows = rows.select(*kept, *columns)
    schema = rows.select(*kept, *[F.lit(b"").alias(new) for new in columns.values()]).schema

    def compute(batches):
        texts = range(len(kept), len(kept) + len(columns))
        for batch in batches:
            for part in _side_by_side(batch, texts):
                prints = fingerprints([t for i in texts for t in part.column(i).to_pylist()])
                prints = pa.array(map(bytes.fromhex, prints), pa.binary())
                new = [prints.slice(i * part.num_rows, part.num_rows) for i in range(len(columns))]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *new], names=[*kept, *columns.values()])

    return rows.mapInArrow(compute, schema)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal places of two fingerprints, from 0 to 1."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        places = [np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, PLACES) for x in (left, right)]
        return pa.array((places[0] == places[1]).mean(axis=1) if len(left) else np.array([], float))

    return compare(a, b)


def _first_near(units: pa.Table) -> pa.Table:
    """For each asking fingerprint of a unit, the smallest earlier id whose fingerprint is near."""
    units = units.sort_by([("unit", "ascending"), ("id", "ascending")])
    ids, asks = units.column("id").to_numpy(), units.column("asks").to_numpy()
    places = np.frombuffer(b"".join(units.column("fingerprint").to_pylist()), np.uint8).reshape(-1, PLACES)
    cuts = np.flatnonzero(np.diff(units.column("unit").to_numpy())) + 1
    found = []
    for start, end in zip([0, *cuts], [*cuts, len(ids)]):
        others = start + np.flatnonzero(~asks[start:end])
        other_places, other_ids = places[others], ids[others]
        for at in start + np.flatnonzero(asks[start:end]):
            earlier = np.searchsorted(other_ids, ids[at])
            near = np.flatnonzero((other_places[:earlier] == places[at]).sum(axis=1) >= LEAST_EQUAL)
            if len(near):
                found.append((ids[at], places[at].tobytes(), other_ids[near[0]]))
    columns = list(zip(*found)) or [[], [], []]
    return pa.table({"id": pa.array(columns[0], pa.int64()), "fingerprint": pa.array(columns[1], pa.binary()), "near_id": pa.array(columns[2], pa.int64())})


def _search_bands(asking: DataFrame, kinds: DataFrame, shared: DataFrame) -> DataFrame:
    """(id, fingerprint, near_id) of the ``asking`` fingerprints, compared with all that share a band.

    A band is a unit of comparison.  A large one is cut into blocks, and every two
    blocks are a unit.  A task takes packs of units of about eight blocks in all.
    """
    asked = shared.join(asking.select("id").distinct(), "id", "left_semi")
    blocks = lambda name: F.ceil(F.count(F.lit(1)) / BLOCK).alias(name)
    sizes = asked.groupBy("band").agg(blocks("asking_blocks")).join(shared.groupBy("band").agg(blocks("other_blocks")), "band")
    own = lambda name: F.pmod(F.xxhash64("id"), name).alias(name)
    each = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1)).alias(name)
    askers = asked.join(sizes, "band").select("id", "band", own("asking_blocks"), each("other_blocks"), F.lit(True).alias("asks"))
    others = shared.join(sizes, "band").select("id", "band", each("asking_blocks"), own("other_blocks"), F.lit(False).alias("asks"))
    unit = F.xxhash64("band", "asking_blocks", "other_blocks").alias("unit")
    units = stored(askers.unionByName(others).select("id", "asks", unit), "band-units")
    packs = 1 + units.count() // (8 * BLOCK)
    rows = units.where("asks").join(asking, "id").unionByName(units.where("not asks").join(kinds, "id"))
    return rows.groupBy(F.pmod("unit", F.lit(packs))).applyInArrow(_first_near, "id long, fingerprint binary, near_id long")


def nearest_earlier(prints: DataFrame) -> DataFrame:
    """(doc_id, near_id): for documents with a near earlier one, the smallest such id.

    Equal fingerprints are looked up once.  Most near ones are near the smallest id
    that shares a band with them, which settles them; only the others are compared
    with all that share a band.
    """
    places = np.array_split(np.random.default_rng(29).permutation(PLACES), BANDS)
    keys = [F.xxhash64(F.lit(i), *[F.substring("fingerprint", int(p) + 1, 1) for p in band]) for i, band in enumerate(places)]
    kinds = stored(prints.groupBy("fingerprint").agg(F.min(F.col("doc_id").cast("long")).alias("id")), "print-kinds")
    banded = kinds.select("id", F.explode(F.array(*keys)).alias("band"))
    first = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    shared = stored(banded.join(first, "band").select("id", "band", "first").distinct(), "shared-bands")
    earliest = shared.groupBy("id").agg(F.min("first").alias("near_id")).where("near_id < id")
    other = kinds.select(F.col("id").alias("near_id"), F.col("fingerprint").alias("near_print"))
    tried = kinds.join(earliest, "id").join(other, "near_id").withColumn("near", likeness("fingerprint", "near_print") >= NEAR)
    tried = stored(tried.groupBy("id", "fingerprint").agg(F.min(F.when(F.col("near"), F.col("near_id"))).alias("near_id")), "first-tries")
    searched = _search_bands(tried.where("near_id IS NULL").drop("near_id"), kinds, shared)
    near = tried.where("near_id IS NOT NULL").unionByName(searched).select("fingerprint", "near_id")
    # A fingerprint's own first document is near its later ones.
    near = near.unionByName(kinds.select("fingerprint", F.col("id").alias("near_id")))
    near = near.groupBy("fingerprint").agg(F.min("near_id").alias("near_id"))
    return prints.join(near, "fingerprint").where("near_id < doc_id").groupBy("doc_id").agg(F.min("near_id").alias("near_id"))
