"""Turn repair and the trie of shared beginnings against plain Python, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from layerkit.llm import prefix_trie
from layerkit.llm.prefix_trie import trie_digests
from layerkit.llm.turn_repair import repair_digests

SCHEMA = "conv_id long, turn int, role string, text string, rank int, fault string, place int, depth int"
WRITTEN = re.compile(r"[^\x20\x09-\x0D]")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_turns(conversations: int, texts: list, roles: list, longest: int) -> list[tuple]:
    draw = random.Random(11)
    turns = []
    for c in range(conversations):
        for t in range(draw.randint(0, longest)):
            turns.append((c, draw.choice([t, t, t, t + 1, None]), draw.choice(roles), draw.choice(texts)))
    return turns


def in_order(turns: list[tuple]) -> dict[int, list[tuple]]:
    """Turns by conversation: (turn, role, text), nulls first."""
    found = defaultdict(list)
    for conv, turn, role, text in turns:
        found[conv].append((turn, role or "", text or ""))
    key = lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode())
    return {c: sorted(rows, key=key) for c, rows in found.items()}


def faults_of(rows: list[tuple]) -> list[str | None]:
    seen, faults = set(), []
    for _, role, text in rows:
        marks = WRITTEN.findall(text)
        if not marks:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if marks[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest_edits(rows: list[tuple], faults: list[str | None]) -> tuple[int, str, list[str]]:
    """Cheapest edits by search over all edit texts, cheapest and then smallest text first."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, kept = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, list(kept)
        if (at, last) in done:
            continue
        done.add((at, last))
        for new in follows[last].replace("s", ""):
            role = {"u": "user", "a": "assistant"}[new]
            heapq.heappush(heap, (cost + 3, audit + "I", at, new, (*kept, f"{role}:")))
            if at < len(rows) and faults[at] in (None, "truncated"):
                extra = 3 if faults[at] else 0
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 1, new, (*kept, f"{role}:{rows[at][2]}")))
        if at < len(rows):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, kept))
            initial = rows[at][1][:1]
            if faults[at] in (None, "truncated") and initial and initial in follows[last]:
                extra = 3 if faults[at] else 0
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, initial, (*kept, f"{rows[at][1]}:{rows[at][2]}")))


def test_repairs_match_a_search_over_all_edits(spark):
    texts = ["Fine.", "Also fine!\n", "cut off", "Other?", "third one.", "more", " \t", "", None, "é😀.", "no end "]
    turns = made_up_turns(150, texts, ["user", "assistant", "user", "assistant", "system", "tool", None], 9)
    turns += [(500, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(3000)]
    rows = [(*t, 1, "x", 2, 3) for t in turns]
    ids = spark.createDataFrame([(c,) for c in [*range(150), 500, 600, 600]], "conv_id long")
    got = {r.conv_id: r for r in repair_digests(ids, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(got) == [*range(150), 500, 600]
    found = in_order(turns)
    for conv, r in got.items():
        own = found.get(conv, [])
        faults = faults_of(own)
        cost, audit, kept = cheapest_edits(own, faults)
        numbers = [t for t, _, _ in own if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        initials = [role[:1] for _, role, _ in own]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        counts = tuple(faults.count(k) for k in ("blank", "duplicate", "truncated"))
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (gaps, *counts, illegal, cost, audit)
        assert r.repaired_sha256 == sha("\n".join(kept))


def test_no_conversations_need_no_repair(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_digests(empty, empty).collect() == []
    assert trie_digests(empty, empty).collect() == []


def plain_trie(found: dict[int, list[tuple]], ids: list[int]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv in ids:
        path = tuple((role, text) for _, role, text in found.get(conv, []))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
        ends[path].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[p] for p in below) or 1
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[p] for p in below)
    return {
        (
            min(convs),
            len(path),
            min(members[path[:-1]]) if path else None,
            len(convs),
            len(children[path]),
            leaves[path],
            saved[path],
            sha(",".join(map(str, sorted(ends[path])))),
        )
        for path, convs in members.items()
    }


def test_trie_matches_plain_dictionaries(spark, monkeypatch):
    # Small blocks, so that the longest conversations take several rounds.
    monkeypatch.setattr(prefix_trie, "RUN_ROWS", 2)
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 16)
    turns = made_up_turns(120, ["a", "bb", "é😀", None], ["user", None], 5)
    long = [(t, "user", f"line {t}") for t in range(70)]
    turns += [(c, *row) for c in (200, 201, 202, 203) for row in long[: 70 - 9 * (c % 3)]]
    turns += [(204, t, "user", "line 0" if t == 0 else "then other words") for t in range(40)]
    ids = [*range(120), *range(200, 205), 300]
    rows = [(*t, 1, "x", 2, 3) for t in turns]
    listed = spark.createDataFrame([(c,) for c in ids], "conv_id long")
    got = trie_digests(listed, spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    result = [tuple(r) for r in got.collect()]
    assert len(result) == len(set(result)) and set(result) == plain_trie(in_order(turns), ids)
