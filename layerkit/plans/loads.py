"""Load jobs: one run date at a time, gated backfills and restartable backfills.

The single-date jobs behave like the pipeline's one-argument entry points:
the run date is taken exactly as typed (never trimmed or repaired), and each
job replaces only that date's partition.  Writes use dynamic partition
overwrite, so an empty result replaces nothing and a failed job commits
nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.operators.joins import broadcast_if_small, materialize
from layerkit.operators.quality import staging_gate
from layerkit.plans import songs
from layerkit.plans import sql_snippets as S
from layerkit.plans.clock import DEFAULT_AS_OF, DEFAULT_AUDIT_AT, DEFAULT_RUN_DATE
from layerkit.plans.layers import _stored_raw, raw_frame, read_layer, write_layer
from layerkit.plans.runs import delivery_facts
from layerkit.sources import feed
from layerkit.sources.files import table_exists
from layerkit.sources.storage import ensure_checkpoint_dir, new_workspace


class NoStagingFile(FileNotFoundError):
    """No file was delivered for the requested run date."""


def current_file(spark: SparkSession, tables_dir: str, run_date: str) -> DataFrame:
    """The current delivery of exactly ``run_date`` (no row if none was delivered)."""
    deliveries = feed.feed_deliveries(spark, tables_dir).where(F.col("run_date") == F.lit(run_date))
    return feed.latest_delivery(deliveries.select("run_date", "delivery_id", "received_at"))


def load_raw_for_date(
    spark: SparkSession,
    tables_dir: str,
    run_date: str = DEFAULT_RUN_DATE,
    audit_at=DEFAULT_AUDIT_AT,
    warehouse: str | None = None,
) -> DataFrame:
    """Load one run date's current file into raw partition ``run_date``.

    Raises ``NoStagingFile`` when no file was delivered for that exact text.
    A file without lines writes nothing, is reported in the log and returns no
    rows, whatever an earlier file of that date has left in the partition.
    """
    if not isinstance(run_date, str):
        raise TypeError("run_date must be one string argument")
    current = current_file(spark, tables_dir, run_date)
    if current.limit(1).count() == 0:
        raise NoStagingFile(f"no staging file delivered for run date {run_date!r}")
    lines = feed.lines_of(feed.song_feed(spark, tables_dir), current)
    if lines.isEmpty():
        logging.getLogger(__name__).warning("the staging file of run date %s has no lines; nothing is loaded", run_date)
        return spark.createDataFrame([], songs.LAYER_SCHEMAS["raw"])
    path = (warehouse or new_workspace(spark, "load_raw_for_date")) + "/raw"
    write_layer(songs.build_raw(lines, run_date=run_date, audit_at=audit_at), "raw", path)
    return songs.filter_snapshot(read_layer(spark, "raw", path), run_date)


def build_main_for_date(
    spark: SparkSession,
    tables_dir: str,
    run_date: str = DEFAULT_RUN_DATE,
    as_of=DEFAULT_AS_OF,
    audit_at=DEFAULT_AUDIT_AT,
    warehouse: str | None = None,
) -> DataFrame:
    """Rebuild main partition ``run_date`` from raw partition ``run_date`` only.

    The snapshot filter is a partition filter on the raw scan.  A value naming
    no raw partition yields no rows and leaves main untouched.
    """
    base, raw = _stored_raw(spark, tables_dir, audit_at, warehouse, run_date)
    snapshot = songs.filter_snapshot(raw, run_date)
    path = base + "/main"
    write_layer(songs.build_main(snapshot, as_of=as_of, audit_at=audit_at, run_date=run_date), "main", path)
    return songs.filter_snapshot(read_layer(spark, "main", path), run_date)


def build_views_for_date(
    spark: SparkSession,
    tables_dir: str,
    run_date: str = DEFAULT_RUN_DATE,
    audit_at=DEFAULT_AUDIT_AT,
    warehouse: str | None = None,
) -> DataFrame:
    """Rebuild views partition ``run_date`` from raw partition ``run_date`` only.

    An unparseable counter fails the write, which then commits nothing.
    """
    base, raw = _stored_raw(spark, tables_dir, audit_at, warehouse, run_date)
    snapshot = songs.filter_snapshot(raw, run_date)
    path = base + "/views"
    write_layer(songs.build_views(snapshot, audit_at=audit_at, run_date=run_date), "views", path)
    return songs.filter_snapshot(read_layer(spark, "views", path), run_date)


def load_all_dates_gated(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    audit_at=DEFAULT_AUDIT_AT,
    warehouse: str | None = None,
) -> DataFrame:
    """Gate each run date's current file; load raw, main and views only for passing dates.

    One gate aggregate covers every date.  Passing dates are loaded together:
    one raw write, then main and views from the stored raw partitions of those
    dates.  A date whose counters do not parse gets no views partition (its
    views build fails alone) while other dates proceed.  The report counts
    what this run wrote to each layer per date: partitions that an earlier run
    left behind for a date that fails now are not counted.
    """
    base = warehouse or new_workspace(spark, "load_all_dates_gated")
    current = feed.current_deliveries(spark, tables_dir)
    lines = feed.restamp(feed.song_feed(spark, tables_dir), current)
    gate = staging_gate(lines, "isrc", by=["delivery_id"], groups=current.select("delivery_id", "run_date"))
    ensure_checkpoint_dir(spark)
    verdict = (
        gate.groupBy("delivery_id", "run_date")
        .agg(F.bool_and("passed").alias("gate_passed"), F.first("first_failure").alias("first_failure"))
        .checkpoint(eager=True)
    )
    passing = broadcast_if_small(verdict.where("gate_passed").select("delivery_id"))
    raw_path, main_path, views_path = base + "/raw", base + "/main", base + "/views"
    write_layer(songs.build_raw(lines.join(passing, "delivery_id", "left_semi"), audit_at=audit_at), "raw", raw_path)
    raw = read_layer(spark, "raw", raw_path)
    passed_dates = [r["run_date"] for r in verdict.where("gate_passed").select("run_date").collect()]
    loaded = raw.where(F.col("closing_date").isin(passed_dates))
    write_layer(songs.build_main(loaded, as_of=as_of, audit_at=audit_at), "main", main_path)
    parsed = materialize(
        delivery_facts(spark, tables_dir)
        .join(passing, "delivery_id", "left_semi")
        .where("counters_ok")
        .select(F.col("run_date").alias("closing_date"))
    )
    ok_dates = broadcast_if_small(parsed)
    write_layer(songs.build_views(loaded.join(ok_dates, "closing_date", "left_semi"), audit_at=audit_at), "views", views_path)

    def counts(layer, path, name):
        return read_layer(spark, layer, path).groupBy(F.col("closing_date").alias("run_date")).agg(
            F.count(F.lit(1)).alias(name)
        )

    report = verdict.select("run_date", "gate_passed", "first_failure").join(
        parsed.select(F.col("closing_date").alias("run_date"), F.lit(True).alias("views_written")), "run_date", "left"
    )
    written = {"raw_rows": F.col("gate_passed"), "main_rows": F.col("gate_passed"), "views_rows": F.col("views_written")}
    for layer, path, name in (("raw", raw_path, "raw_rows"), ("main", main_path, "main_rows"), ("views", views_path, "views_rows")):
        report = report.join(counts(layer, path, name), "run_date", "left")
    return report.select(
        "run_date",
        "gate_passed",
        "first_failure",
        *[F.coalesce(F.when(by_this_run, F.col(c)), F.lit(0)).cast("long").alias(c) for c, by_this_run in written.items()],
    )


def _committed_dates(spark: SparkSession, log_path: str) -> set[str]:
    if not table_exists(spark, log_path):
        return set()
    return {r["run_date"] for r in spark.read.parquet(log_path).select("run_date").distinct().collect()}


def restart_interrupted_backfill(
    spark: SparkSession,
    tables_dir: str,
    audit_at=DEFAULT_AUDIT_AT,
    warehouse: str | None = None,
    dates_per_job: int = 10,
) -> DataFrame:
    """Backfill raw so that a stop at any point plus a restart gives the uninterrupted table.

    Each job writes a batch of pending run dates with dynamic partition
    overwrite (a rewritten date loses any partial files a stopped job left)
    and only then records those dates in a commit log next to the table.  On
    restart, dates in the log are skipped and all others are rewritten.
    ``dates_per_job`` bounds how much a stop can cost.
    """
    base = warehouse or new_workspace(spark, "restart_interrupted_backfill")
    raw_path, log_path = base + "/raw", base + "/_committed_dates"
    frame = raw_frame(spark, tables_dir, audit_at)
    current = feed.current_lines(spark, tables_dir)
    all_dates = sorted(r["run_date"] for r in current.select("run_date").distinct().collect())
    pending = [d for d in all_dates if d not in _committed_dates(spark, log_path)]
    for i in range(0, len(pending), dates_per_job):
        batch = pending[i : i + dates_per_job]
        write_layer(frame.where(F.col("closing_date").isin(batch)), "raw", raw_path)
        spark.createDataFrame([(d,) for d in batch], "run_date string").coalesce(1).write.mode("append").parquet(log_path)
    return read_layer(spark, "raw", raw_path)


# Cross-check SQL (DuckDB, feed tables registered as views by name).
LOAD_RAW_FOR_DATE_SQL = f"WITH {S.RAW} SELECT * FROM raw WHERE closing_date = '{DEFAULT_RUN_DATE}'"
BUILD_MAIN_FOR_DATE_SQL = f"WITH {S.MAIN} SELECT * FROM main WHERE closing_date = '{DEFAULT_RUN_DATE}'"
BUILD_VIEWS_FOR_DATE_SQL = f"WITH {S.VIEWS} SELECT * FROM views WHERE closing_date = '{DEFAULT_RUN_DATE}'"
RESTART_INTERRUPTED_BACKFILL_SQL = f"WITH {S.RAW} SELECT * FROM raw"

_COUNTERS_OK = " AND ".join(S.counter_ok(f) for f, _, _, _ in songs.COUNTED_PLATFORMS)

LOAD_ALL_DATES_GATED_SQL = f"""WITH {S.CURRENT_DELIVERIES},
s AS (SELECT delivery_id, count(*) AS lines, count(*) FILTER (WHERE isrc IS NULL OR isrc = '') AS nk,
             count(nullif(isrc, '')) - count(DISTINCT nullif(isrc, '')) AS rk, bool_and({_COUNTERS_OK}) AS ok
      FROM song_feed GROUP BY delivery_id),
g AS (SELECT c.run_date, coalesce(s.lines, 0) AS lines, coalesce(s.nk, 0) AS nk, coalesce(s.rk, 0) AS rk, coalesce(s.ok, true) AS ok
      FROM cur_del c LEFT JOIN s ON s.delivery_id = c.delivery_id),
v AS (SELECT *, CASE WHEN lines = 0 THEN 'not_empty' WHEN nk > 0 THEN 'key_not_null' WHEN rk > 0 THEN 'key_unique' END AS first_failure FROM g)
SELECT run_date, first_failure IS NULL AS gate_passed, first_failure,
       CAST(CASE WHEN first_failure IS NULL THEN lines ELSE 0 END AS BIGINT) AS raw_rows,
       CAST(CASE WHEN first_failure IS NULL THEN lines ELSE 0 END AS BIGINT) AS main_rows,
       CAST(CASE WHEN first_failure IS NULL AND ok THEN lines ELSE 0 END AS BIGINT) AS views_rows
FROM v"""
