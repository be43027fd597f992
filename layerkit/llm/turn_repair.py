"""Repair of conversation structure with a shared automaton of turn signatures.

A sound conversation has an optional system turn, then user and assistant turns by
turns, the assistant last.  Blank and repeated turns must go; other turns may be
kept, given another role or deleted, and empty turns may be inserted.  The
cheapest edits win; among equal costs, the audit text (one letter an edit) that
comes first in ASCII.

What the end of a conversation costs depends only on the signature of its turns
(role and fault), not on what came before.  Signatures are therefore read from the
end and sorted that way, which brings equal endings side by side: each shared
ending is one node of the automaton, and the cost to go and best next edit are
worked out there once for each grammar state.  A task holds the nodes of one signature
at a time: a few bytes a turn, and never a text.

Defined results: turns are ordered by turn, role and text, nulls first; null roles
and texts are empty; other roles than system, user and assistant can't be kept;
a conversation without turns needs no edits; an empty table gives an empty table.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.llm.ordered import joined_sha256, placed_turns
from layerkit.llm.tables import stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

# Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = [{"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER}]
# The one role, user or assistant, that may follow each state.
_FILL = ["u", "u", "a", "u"]
_ROLES = {"u": "user", "a": "assistant"}

# Per state: cost to go above the node's cheapest state, next edit, the state after it.
Node = tuple[tuple[int, str, int], ...]
_NEVER = 1 << 60
# Turns of one conversation whose letters are put together in one group.
LETTER_BLOCK = 4096


def _settled(node: list[tuple[int, str, int]]) -> tuple[int, Node]:
    """Allow inserted turns before the next edit; split off the cheapest cost.

    Two insertions in a row may pay; a third would only repeat the first.
    """
    for _ in range(2):
        node = [
            min(best, (node[_NEXT[state][_FILL[state]]][0] + INSERT, "I", _NEXT[state][_FILL[state]]))
            for state, best in enumerate(node)
        ]
    least = min(cost for cost, _, _ in node)
    return least, tuple((cost - least, edit, after) for cost, edit, after in node)


END = _settled([(0, "", _START), (_NEVER, "", _SYSTEM), (_NEVER, "", _USER), (0, "", _ASSISTANT)])


@cache
def node_before(symbol: str, after: Node) -> tuple[int, Node]:
    """The automaton node one turn earlier, and what it costs beyond ``after``.

    Symbols: ``x`` must be deleted; else the role's initial, in upper case if the text is
    cut off.  All edits that compete begin with different letters, so a tie is
    settled by the first one.  Costs are relative, so there are few different nodes.
    """
    node = []
    for state in range(4):
        choices = [(after[state][0] + DELETE, "D", state)]
        if symbol != "x":
            extra = TRUNCATED if symbol.isupper() else 0
            kept = _NEXT[state].get(symbol.lower())
            if kept is not None:
                choices.append((after[kept][0] + extra, "K", kept))
            given = _NEXT[state][_FILL[state]]
            choices.append((after[given][0] + extra + REROLE, "R", given))
        node.append(min(choices))
    return _settled(node)


_EDIT = pa.struct([("step", pa.int32()), ("place", pa.int64()), ("role", pa.string())])


def _walk(nodes: list[Node]) -> tuple[str, pa.Array]:
    """The audit text and the turns that remain, from the first turn's node down to the end."""
    audit, state, place = [], _START, 1
    steps, places, roles = array("i"), array("q"), []
    for node in reversed(nodes):
        while True:
            _, edit, after = node[state]
            if not edit:
                break
            audit.append(edit)
            if edit != "D":
                steps.append(len(audit))
                places.append(place if edit != "I" else 0)
                roles.append(_ROLES[_FILL[state]] if edit in "RI" else None)
            state = after
            if edit != "I":
                place += 1
                break
    columns = [pa.array(steps, pa.int32()), pa.array(places, pa.int64()), pa.array(roles, pa.string())]
    return "".join(audit), pa.StructArray.from_arrays(columns, fields=list(_EDIT))


def _repairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plans for signatures that come reversed and in order."""
    last, nodes, costs, done = None, [END[1]], array("q", [END[0]]), None
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            rows = []
            for signature in part.column("ending").to_pylist():
                if signature != last:
                    shared = 0
                    for old, new in zip(last or "", signature):
                        if old != new:
                            break
                        shared += 1
                    del nodes[shared + 1 :], costs[shared + 1 :]
                    for symbol in signature[shared:]:
                        more, node = node_before(symbol, nodes[-1])
                        nodes.append(node)
                        costs.append(costs[-1] + more)
                    last, done = signature, (costs[-1] + nodes[-1][_START][0], *_walk(nodes))
                rows.append(done)
            cost, audit, plans = zip(*rows)
            ends = pa.array([0, *accumulate(map(len, plans))], pa.int32())
            plan = pa.ListArray.from_arrays(ends, pa.concat_arrays(plans))
            arrays = [part.column("conv"), pa.array(cost, pa.int64()), pa.array(audit, pa.string()), plan]
            yield pa.RecordBatch.from_arrays(arrays, names=["conv", "cost", "audit", "plan"])


def turns_with_faults(turns: DataFrame) -> DataFrame:
    """Numbered turns with ``fault``: blank, duplicate (role and text seen earlier), truncated or null."""
    placed = placed_turns(turns)
    text = F.xxhash64("text"), F.xxhash64("text", F.lit(1))
    same = ["conv", "role", "text_a", "text_b"]
    rows = placed.withColumns({"text_a": text[0], "text_b": text[1]})
    # Only texts that do repeat are joined back.
    repeated = rows.groupBy(*same).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    written = r"[^\x20\x09-\x0D]"
    fault = (
        F.when(~F.col("text").rlike(written), "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return rows.join(repeated, same, "left").select(*placed.columns, fault.alias("fault"))


def conversation_faults(faults: DataFrame) -> DataFrame:
    """Per conversation: counts of each fault, missing turn numbers, role changes out of order, and its signature.

    Turns become letters in blocks, so that of a long conversation only one letter a turn comes together.
    """
    names = ["blank", "duplicate", "truncated"]
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    block = F.floor(F.col("place") / LETTER_BLOCK).alias("block")
    letters = F.array_sort(F.collect_list(F.struct("place", known.alias("role"), symbol.alias("symbol"))))
    blocks = faults.groupBy("conv", block).agg(
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in names],
        letters.alias("letters"),
    )
    joined = lambda name: F.array_join(f"letters.{name}", "").alias(name)
    blocks = blocks.select("conv", "first", "last", *names, F.struct("block", joined("role"), joined("symbol")).alias("letters"))
    whole = blocks.groupBy("conv").agg(
        (F.max("last") - F.min("first") + 1).alias("span"),
        *[F.sum(name).alias(name) for name in names],
        F.array_sort(F.collect_list("letters")).alias("letters"),
    )
    distinct = faults.where("turn IS NOT NULL").groupBy("conv", "turn").agg(F.lit(1)).groupBy("conv").agg(F.count(F.lit(1)).alias("turns"))
    roles = F.array_join("letters.role", "")
    legal = F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    return whole.join(distinct, "conv", "left").select(
        "conv",
        F.coalesce(F.col("span") - F.col("turns"), F.lit(0)).alias("gaps"),
        *names,
        (F.length(roles) - 1 - legal).cast("long").alias("illegal"),
        F.reverse(F.array_join("letters.symbol", "")).alias("ending"),
    )


def repair_plans(found: DataFrame) -> DataFrame:
    """Per conversation: cost, audit and the turns that remain, with equal endings worked out together."""
    order = ["ending", "conv"]
    rows = found.select("conv", "ending").repartitionByRange(*order).sortWithinPartitions(*order)
    plan = "array<struct<step: int, place: bigint, role: string>>"
    return rows.mapInArrow(_repairs, f"conv struct<id: bigint>, cost bigint, audit string, plan {plan}")


def repaired_turns(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The sound conversations: conv, step, role and text of each turn."""
    edits = plans.select("conv", F.explode("plan").alias("edit")).select("conv", "edit.step", "edit.place", F.col("edit.role").alias("given"))
    return edits.join(faults.select("conv", "place", "role", "text"), ["conv", "place"], "left").select(
        "conv", "step", F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def repair_digests(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns; ``conversations`` lists all ids."""
    faults = stored(turns_with_faults(turns), "turn-faults")
    found = stored(conversation_faults(faults), "conversation-faults")
    plans = stored(repair_plans(found), "repair-plans")
    lines = repaired_turns(faults, plans).select("conv", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = joined_sha256(lines, ["conv"], ["step"], "line", "\n")
    ids = conversations.select(F.struct(F.col("conv_id").cast("long").alias("id")).alias("conv")).distinct()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    joined = ids.join(found, "conv", "left").join(plans, "conv", "left").join(digests, "conv", "left")
    return joined.select(
        F.col("conv.id").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("repaired_sha256"),
    )
