"""Per-song current attributes and attribute history from the main layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.operators import history as H
from layerkit.plans import songs
from layerkit.plans import sql_snippets as S
from layerkit.plans.clock import DEFAULT_AS_OF, DEFAULT_AUDIT_AT
from layerkit.plans.layers import main_frame
from layerkit.sources.files import read_parquet, write_parquet
from layerkit.sources.storage import committed_versions, new_workspace

KEY = songs.MASTER_KEY
ATTRS = songs.SONG_ATTRIBUTES


def keyed_main(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, audit_at=DEFAULT_AUDIT_AT) -> DataFrame:
    return main_frame(spark, tables_dir, as_of, audit_at).where(F.col(KEY).isNotNull())


def stored_snapshots(spark: SparkSession, tables_dir: str, base: str) -> list[DataFrame]:
    """Each snapshot's songs with their attributes, in date order.

    They are written once, partitioned by date, so that a merge reads its own date only.
    """
    main = keyed_main(spark, tables_dir).select(KEY, *ATTRS, "closing_date")
    write_parquet(main, base + "/snapshots")
    table = read_parquet(spark, base + "/snapshots", main.schema)
    dates = sorted(r["closing_date"] for r in table.select("closing_date").distinct().collect())
    return [songs.filter_snapshot(table, date) for date in dates]


def current_song_attributes(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """One row per song with its latest attributes: every snapshot merged into the stored table in turn.

    With a ``warehouse``, its table is carried on; merging a date again changes nothing.
    """
    base = warehouse or new_workspace(spark, "current_song_attributes")
    for snapshot in stored_snapshots(spark, tables_dir, base):
        merge_snapshot_into_current(spark, base + "/current", snapshot)
    return read_current(spark, base + "/current")


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The current table as last committed; without rows if nothing was merged yet."""
    versions = committed_versions(spark, table_root)
    state = spark.read.parquet(f"{table_root}/v={versions[-1]}") if versions else _no_state(spark)
    return H.current_view(state, KEY, ATTRS)


def _no_state(spark: SparkSession) -> DataFrame:
    rows = spark.createDataFrame([], songs.MAIN_SCHEMA)
    return H.snapshot_state(rows, KEY, "closing_date", ATTRS)


def merge_snapshot_into_current(spark: SparkSession, table_root: str, snapshot: DataFrame) -> DataFrame:
    """Upsert one snapshot's main rows into the stored current table; return the new table.

    The table is kept as committed versions ``v=<n>`` under ``table_root``:
    the merge reads the latest committed version and writes the next one, so
    a stopped merge leaves the previous version in force.  Keys are inserted,
    or updated only from a later or equal date; merging a date twice changes
    nothing.
    """
    versions = committed_versions(spark, table_root)
    if versions:
        state = spark.read.parquet(f"{table_root}/v={versions[-1]}")
    else:
        state = _no_state(spark)
    updates = H.snapshot_state(snapshot.where(F.col(KEY).isNotNull()), KEY, "closing_date", ATTRS)
    target = f"{table_root}/v={(versions[-1] + 1) if versions else 0}"
    H.merge_current(state, updates, KEY).write.mode("overwrite").parquet(target)
    return H.current_view(spark.read.parquet(target), KEY, ATTRS)


HISTORY_COLUMNS = [KEY, "valid_from", "valid_to", "is_current", *ATTRS]


def merge_snapshot_into_history(spark: SparkSession, table_root: str, snapshot: DataFrame) -> DataFrame:
    """Merge one newer snapshot's main rows into the stored history; return the new history.

    Changed songs get their current version closed the day before the
    snapshot and a new current version; new songs get a first version.  The
    history is kept as committed versions ``v=<n>`` under ``table_root``, so
    a stopped merge leaves the previous version in force.  Snapshots must
    arrive in date order: one not later than the last merged one is refused,
    also if that one changed no song.  ``merged_through`` keeps its date.
    """
    daily = H.consistent_daily_attributes(snapshot.where(F.col(KEY).isNotNull()), KEY, "closing_date", ATTRS)
    day, last_day = snapshot.agg(F.min("closing_date"), F.max("closing_date")).first()
    versions = committed_versions(spark, table_root)
    through = None
    if versions:
        history = spark.read.parquet(f"{table_root}/v={versions[-1]}")
        through = history.agg(F.max("merged_through")).first()[0]
        if through is not None and day is not None and day <= through:
            raise ValueError(f"snapshot {day} is not later than the last merged one, {through}")
        merged = H.merge_history(history, daily, KEY, "closing_date", ATTRS)
    else:
        merged = H.build_versions(daily, KEY, "closing_date", ATTRS)
    target = f"{table_root}/v={(versions[-1] + 1) if versions else 0}"
    stamped = merged.select(*HISTORY_COLUMNS, F.lit(last_day or through).cast("string").alias("merged_through"))
    stamped.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*HISTORY_COLUMNS)


def song_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each song's attributes: every snapshot merged into the stored history in turn."""
    base = new_workspace(spark, "song_attribute_history")
    history = H.build_versions(H.consistent_daily_attributes(spark.createDataFrame([], songs.MAIN_SCHEMA), KEY, "closing_date", ATTRS), KEY, "closing_date", ATTRS)
    for snapshot in stored_snapshots(spark, tables_dir, base):
        history = merge_snapshot_into_history(spark, base + "/history", snapshot)
    return history


def history_at_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same history built from all snapshots in one job, for a first backfill."""
    daily = H.consistent_daily_attributes(keyed_main(spark, tables_dir), KEY, "closing_date", ATTRS)
    return H.build_versions(daily, KEY, "closing_date", ATTRS)


# Cross-check SQL (DuckDB, feed tables registered as views by name).
_ATTR_JSON = "to_json(struct_pack(" + ", ".join(f"{a} := {a}" for a in ATTRS) + "))"

SONG_ATTRIBUTE_HISTORY_SQL = f"""WITH {S.MAIN},
d AS (SELECT cm_song_id, closing_date, count(DISTINCT {_ATTR_JSON}) AS n, min({_ATTR_JSON}) AS j,
             {", ".join(f"min({a}) AS {a}" for a in ATTRS)}
      FROM main WHERE cm_song_id IS NOT NULL GROUP BY cm_song_id, closing_date),
c AS (SELECT *, lag(j) OVER (PARTITION BY cm_song_id ORDER BY closing_date) AS prev_j FROM d WHERE n = 1),
v AS (SELECT * FROM c WHERE prev_j IS NULL OR prev_j <> j)
SELECT cm_song_id, closing_date AS valid_from,
       strftime(CAST(lead(closing_date) OVER w AS DATE) - 1, '%Y-%m-%d') AS valid_to,
       lead(closing_date) OVER w IS NULL AS is_current, {", ".join(ATTRS)}
FROM v WINDOW w AS (PARTITION BY cm_song_id ORDER BY closing_date)"""
