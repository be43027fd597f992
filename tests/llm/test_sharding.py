"""Sharding by virtual slots: balance, few moves, versions."""

from __future__ import annotations

import random
import zlib
from collections import Counter

from layerkit.llm import sharding


def texts(spark, rows):
    return spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, shard int")


def made_up_rows(n: int = 3000) -> list[tuple]:
    draw = random.Random(3)
    # A third of all rows are copies of one text.
    return [(i * 7, draw.choice([None, "", "copied text " * 8, "é" * draw.randint(1, 400)])) for i in range(n)]


def test_shards_are_gapless_and_near_equal_in_bytes(spark, tmp_path):
    rows = made_up_rows()
    texts(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = sharding.sharded_documents(spark, str(tmp_path)).collect()
    whole = {i: t or "" for i, t in rows}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {i: (len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in whole.items()}
    assert len(got) == len(rows) and {r.law for r in got} == {"bytes"}
    places, loads = {}, Counter()
    for r in got:
        places.setdefault(r.shard, []).append(r.slot)
        loads[r.shard] += r.size
    assert sorted(places) == list(range(24))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(loads.values()) - min(loads.values()) <= max(r.size for r in got)


def test_an_edited_map_moves_only_what_balance_needs(spark, tmp_path):
    path = str(tmp_path / "map")
    docs = texts(spark, made_up_rows())
    shards_of = lambda table: {r.virtual_slot: r.shard for r in table.collect()}
    first = shards_of(sharding.balance(docs, path, shards=8, slots=512))
    again = shards_of(sharding.balance(docs, path, shards=8, slots=512))
    grown = shards_of(sharding.balance(docs, path, shards=9, slots=512))
    assert first == again and len(first) == 512
    moved = {slot for slot in first if first[slot] != grown[slot]}
    # Hardly anything moves between old shards, and all are near equal again.
    assert 0 < len(moved) <= 1.2 * 512 / 9
    assert sum(grown[slot] != 8 for slot in moved) <= 0.1 * len(moved)
    sizes = sharding.slot_bytes(docs, slots=512)
    loads = Counter()
    for slot, shard in grown.items():
        loads[shard] += sizes[slot]
    assert max(loads.values()) - min(loads.values()) <= max(sizes.values())
    # Earlier versions stay readable, and every row keeps its virtual slot.
    assert shards_of(sharding.read_map(spark, path, 1)) == first
    placed = sharding.with_shard(docs, sharding.read_map(spark, path), slots=512).collect()
    assert len(placed) == docs.count() and all(grown[r.virtual_slot] == r.shard for r in placed)


def test_no_documents_and_odd_keys(spark, tmp_path):
    empty = texts(spark, [])
    counts = Counter(r.shard for r in sharding.balance(empty, str(tmp_path / "empty"), shards=8, slots=64).collect())
    assert counts == dict.fromkeys(range(8), 8)
    odd = texts(spark, [(None, "a"), (None, "b"), (1, None), (1, "c")])
    placed = sharding.with_shard(odd, sharding.balance(odd, str(tmp_path / "odd"))).collect()
    assert len(placed) == 4 and len({r.virtual_slot for r in placed}) == 2
