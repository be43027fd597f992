"""Sharding through fixed virtual slots.

Each record hashes to one of ``SLOTS`` virtual slots, a number that never changes.
A small map says which shard holds each slot.  The map follows the bytes of
the slots, so that the shards are near equal in size.  It is stored in versions; when data
grow or shards are added, an edited version moves only as many slots as the balance
needs, and all other records stay where they are.

What reaches the driver is one row per slot, whatever the number of records.

Defined results: a null text has no bytes; rows that repeat a key share its slot,
a null key is a key like others; without documents every slot is empty and
the shards get equal numbers of slots; other columns stay as they are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.tables import read_table
from layerkit.operators.transforms import positions_within_groups
from layerkit.sources.storage import committed_versions, new_workspace

SLOTS = 4096
SHARDS = 24
# Bytes that a record takes beside its text.
RECORD_BYTES = 8

MAP_SCHEMA = "virtual_slot int, shard int, bytes long"


def virtual_slot(key: str = "doc_id", slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")


def record_bytes(text: str = "text") -> Column:
    return (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + RECORD_BYTES).cast("long")


def slot_bytes(docs: DataFrame, key: str = "doc_id", slots: int = SLOTS) -> dict[int, int]:
    """Bytes of every virtual slot, empty ones included."""
    sums = docs.groupBy(virtual_slot(key, slots).alias("slot")).agg(F.sum(record_bytes()).alias("bytes"))
    return dict.fromkeys(range(slots), 0) | {r["slot"]: r["bytes"] for r in sums.collect()}


def edit_map(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Slot -> shard, near equal in bytes, keeping as much of ``current`` as possible.

    A shard above the mean gives up slots, large ones first, while it stays at or above
    the mean.  They and the slots without a shard go, large ones first, to the
    shard that is smallest by then.
    """
    placed = {slot: shard for slot, shard in (current or {}).items() if slot in sizes and shard < shards}
    loads = dict.fromkeys(range(shards), 0)
    for slot, shard in placed.items():
        loads[shard] += sizes[slot]
    mean = sum(sizes.values()) / shards
    large_first = sorted(sizes, key=lambda slot: (-sizes[slot], slot))
    for slot in large_first:
        if slot in placed and sizes[slot] and loads[placed[slot]] - sizes[slot] >= mean:
            loads[placed.pop(slot)] -= sizes[slot]
    # Among equal loads, the shard with fewer slots comes first.
    counts = dict.fromkeys(loads, 0)
    for shard in placed.values():
        counts[shard] += 1
    smallest = [(load, counts[shard], shard) for shard, load in loads.items()]
    heapq.heapify(smallest)
    for slot in large_first:
        if slot not in placed:
            load, count, shard = smallest[0]
            placed[slot] = shard
            heapq.heapreplace(smallest, (load + sizes[slot], count + 1, shard))
    return placed


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A stored version of the map, by default the latest."""
    if version is None:
        version = committed_versions(spark, path)[-1]
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/v={version}")


def balance(docs: DataFrame, path: str, shards: int = SHARDS, slots: int = SLOTS, key: str = "doc_id") -> DataFrame:
    """Store the next version of the map under ``path``, edited for these documents and shards."""
    spark = docs.sparkSession
    versions = committed_versions(spark, path)
    current = {r["virtual_slot"]: r["shard"] for r in read_map(spark, path).collect()} if versions else None
    sizes = slot_bytes(docs, key, slots)
    placed = edit_map(sizes, shards, current)
    version = versions[-1] + 1 if versions else 1
    rows = [(slot, placed[slot], sizes[slot]) for slot in sorted(placed)]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{path}/v={version}")
    return read_map(spark, path, version)


def with_shard(docs: DataFrame, slot_map: DataFrame, key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot`` and ``shard``, in place of columns of these names.

    The map has one row per slot and is broadcast.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("virtual_slot", "shard")]
    placed = F.broadcast(slot_map.select("virtual_slot", "shard"))
    return docs.select(*rest, virtual_slot(key, slots).alias("virtual_slot")).join(placed, "virtual_slot").select(*rest, "virtual_slot", "shard")


def sharded_documents(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """The shard of every document and its place there, counted from 0 in order of doc_id."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    slot_map = balance(docs, new_workspace(spark, "shard-map"), shards)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        record_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = positions_within_groups(with_shard(rows, slot_map), ["shard"], [F.asc("doc_id"), F.asc("text_crc32")])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("position") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
