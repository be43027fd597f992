"""Keyed merges: a current-state table and a versioned (type 2) history.

Both merges are aggregates or windows keyed by the entity, so they partition
by key and never gather a snapshot into one task.

The current-state merge is associative, commutative and idempotent: merging
snapshots one at a time in any order, all at once, or one of them twice gives
the same table, so a backfill can merge every snapshot in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snapshot_state(rows: DataFrame, key: str, date_col: str, attrs: Sequence[str]) -> DataFrame:
    """Turn snapshot rows into state rows: one per (key, date) with its attributes.

    When a date has several rows for a key the survivor is the largest
    attribute tuple, so the choice does not depend on row order.
    """
    best = F.max(F.struct(*[F.col(a) for a in attrs]))
    per_date = rows.groupBy(key, date_col).agg(best.alias("_attrs"))
    return per_date.select(
        key,
        F.col(date_col).alias("first_seen_date"),
        F.col(date_col).alias("last_seen_date"),
        F.array(F.col(date_col)).alias("seen_dates"),
        "_attrs",
    )


def merge_current(state: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert state rows: the latest date's attributes win; equal dates keep the larger tuple.

    Both inputs have the layout of ``snapshot_state``.  An update from an
    earlier date never overwrites a later one.
    """
    both = state.unionByName(updates)
    latest = F.max_by(F.col("_attrs"), F.struct(F.col("last_seen_date"), F.col("_attrs")))
    return both.groupBy(key).agg(
        F.min("first_seen_date").alias("first_seen_date"),
        F.max("last_seen_date").alias("last_seen_date"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen_dates")))).alias("seen_dates"),
        latest.alias("_attrs"),
    )


def current_view(state: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Flatten state rows into the published current table."""
    return state.select(
        key,
        "first_seen_date",
        "last_seen_date",
        F.size("seen_dates").cast("int").alias("dates_seen"),
        *[F.col(f"_attrs.{a}").alias(a) for a in attrs],
    )


def consistent_daily_attributes(rows: DataFrame, key: str, date_col: str, attrs: Sequence[str]) -> DataFrame:
    """One row per (key, date) whose rows agree on every attribute (NULL equals NULL).

    Dates where the key's rows disagree are dropped for that key.
    """
    tup = F.struct(*[F.col(a) for a in attrs])
    per_date = rows.groupBy(key, date_col).agg(F.count_distinct(tup).alias("_n"), F.first(tup).alias("_attrs"))
    return per_date.where(F.col("_n") == 1).select(key, date_col, "_attrs")


def build_versions(daily: DataFrame, key: str, date_col: str, attrs: Sequence[str]) -> DataFrame:
    """Versions from consistent daily attributes: a new version wherever they change.

    valid_to is the day before the next version starts (NULL for the current
    one).  Windows are partitioned by key only.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    changed = daily.withColumn("_prev", F.lag("_attrs").over(w)).where(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_attrs"))
    )
    nxt = F.lead(date_col).over(w)
    versions = changed.select(
        key,
        F.col(date_col).alias("valid_from"),
        F.date_format(F.date_sub(F.to_date(nxt), 1), "yyyy-MM-dd").alias("valid_to"),
        "_attrs",
    )
    return versions.select(
        key,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *[F.col(f"_attrs.{a}").alias(a) for a in attrs],
    )


def merge_history(history: DataFrame, snapshot: DataFrame, key: str, date_col: str, attrs: Sequence[str]) -> DataFrame:
    """Merge one newer snapshot into a stored history, closing changed versions.

    ``snapshot`` holds consistent daily attributes for one date later than
    every version in ``history``.  Keys whose attributes changed get their
    current version closed the day before and a new current version; keys
    that are new get a first version; others are unchanged.

    One window by key sees each current version beside the snapshot's row, so
    nothing is joined and no table is sent to every task.  Closed versions stay as they are.
    """
    columns = [key, "valid_from", "valid_to", "is_current", *attrs]
    current = history.where("is_current").select(key, "valid_from", F.struct(*attrs).alias("_attrs"), F.lit(False).alias("_new"))
    arrived = snapshot.select(key, F.col(date_col).alias("valid_from"), "_attrs", F.lit(True).alias("_new"))
    w = Window.partitionBy(key).orderBy("_new")
    beside = current.unionByName(arrived).select(
        "*", F.lag("_attrs").over(w).alias("_before"), F.lead(F.struct("valid_from", "_attrs")).over(w).alias("_after")
    )
    repeated = F.col("_before").isNotNull() & F.col("_before").eqNullSafe(F.col("_attrs"))
    closed = F.col("_after").isNotNull() & ~F.col("_after._attrs").eqNullSafe(F.col("_attrs"))
    merged = beside.where(~repeated).select(
        key,
        "valid_from",
        F.when(closed, F.date_format(F.date_sub(F.to_date("_after.valid_from"), 1), "yyyy-MM-dd")).alias("valid_to"),
        (~closed).alias("is_current"),
        *[F.col(f"_attrs.{a}").alias(a) for a in attrs],
    )
    return history.where("NOT is_current").select(*columns).unionByName(merged)
