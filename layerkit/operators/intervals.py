"""Joining points to the intervals that contain them, without comparing every pair.

An interval of whole numbers is the union of a few aligned blocks whose lengths are
powers of two, as in a binary tree; a point lies in one block of each length.  An
equality join on (length, block) therefore finds each containing interval
exactly once, however long the intervals are, and open ends cost no more.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blocks of up to 2**LEVELS; numbers from 0 to that bound can be joined.
LEVELS = 33


def _level(k: Column, block: Column) -> Column:
    return F.struct(k.cast("int").alias("level"), block.cast("long").alias("block"))


def blocks_of_point(value: Column, levels: int = LEVELS) -> Column:
    """Array of the blocks that contain a number."""
    return F.transform(F.sequence(F.lit(0), F.lit(levels)), lambda k: _level(k, F.floor(value / F.pow(F.lit(2.0), k))))


def blocks_of_interval(first: Column, end: Column | None, levels: int = LEVELS) -> Column:
    """Array of disjoint blocks that make up the numbers from ``first`` to before ``end``; null is open."""
    end = F.lit(1 << levels) if end is None else F.coalesce(end, F.lit(1 << levels))

    def edges(k: Column) -> Column:
        # What larger blocks leave over: at most one block at each side.
        size = F.pow(F.lit(2.0), k)
        low, high = F.ceil(first / size), F.floor(end / size)
        left = F.when((low % 2 == 1) & (low < high), _level(k, low))
        right = F.when((high % 2 == 1) & (low + low % 2 < high), _level(k, high - 1))
        return F.array(left, right)

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), edges)))
