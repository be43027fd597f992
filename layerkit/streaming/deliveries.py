"""Structured Streaming over arriving feed files.

Feed lines arrive as Parquet files.  A file may hold several deliveries and a
delivery may be spread over several files and batches; when a later part of it
arrives, the whole delivery is read again from the source.  Each stream is a file source with a
checkpoint, so every file is processed in exactly one committed micro-batch
and a restarted query resumes after the last committed batch.  Sinks are
``foreachBatch`` functions whose writes are idempotent per batch id: a batch
replayed after a failure rewrites the same partitions or files, so no row is
lost or duplicated.

Small bookkeeping tables (one row per delivery applied) live next to each
sink and let a batch compare itself with everything that arrived before.
A batch is a scan of its files, so it is re-read (column-pruned) by each
step rather than cached whole; only the small per-delivery tables derived
from it are materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions.text import empty_to_null
from layerkit.operators.joins import broadcast_if_small, materialize
from layerkit.operators.quality import gate_stats
from layerkit.plans import songs
from layerkit.plans import sql_snippets as S
from layerkit.plans.layers import read_layer, write_layer
from layerkit.sources import feed
from layerkit.sources.files import table_exists
from layerkit.sources.storage import committed_versions, new_workspace

DELIVERY_COLS = ["delivery_id", "run_date", "received_at"]


def feed_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming frame of feed lines from a folder or glob of Parquet files."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def table_glob(tables_dir: str, name: str = "song_feed") -> str:
    """A file-source path for one feed table (a glob, as the source lists files)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet*"


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


_LOG_SCHEMA = "delivery_id bigint, run_date string, received_at timestamp, batch_id bigint"


def _write_batch_file(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows under ``batch_id=<n>``, replacing a replayed batch's copy."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def whole_deliveries(batch: DataFrame, source: str, earlier: DataFrame) -> DataFrame:
    """The batch's lines, with all lines so far of deliveries that had a part in an earlier batch.

    Only the ids of such deliveries reach the driver; they are pushed to the scan.
    """
    seen = earlier.select("delivery_id").distinct()
    again = [r["delivery_id"] for r in batch.select("delivery_id").distinct().join(seen, "delivery_id").collect()]
    if not again:
        return batch
    continued = F.coalesce(F.col("delivery_id").isin(again), F.lit(False))
    stored = batch.sparkSession.read.schema(batch.schema).parquet(source)
    return batch.where(~continued).unionByName(stored.where(F.col("delivery_id").isin(again)))


def known_arrivals(arrived: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Run date and arrival of each delivery in ``arrived``, from the delivery table.

    A delivery that the table does not list yet stops the batch, which is
    processed again on the next start.
    """
    ids = arrived.select("delivery_id").distinct()
    found = materialize(ids.join(deliveries.select(*DELIVERY_COLS), "delivery_id", "left"))
    unknown = [r["delivery_id"] for r in found.where("run_date IS NULL OR received_at IS NULL").limit(5).collect()]
    if unknown:
        raise LookupError(f"lines arrived of deliveries that feed_deliveries does not list: {unknown}")
    return found


def stream_deliveries_to_raw(
    spark: SparkSession,
    tables_dir: str,
    warehouse: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream deliveries into raw Avro; each delivery replaces its run date's partition.

    Within a batch, only the latest delivery per run date matters; it is
    applied unless a later one has already written that partition (from the
    applied-deliveries log), so a replayed or reordered batch never
    brings back an older file.  Run date and arrival, which becomes audit_date,
    are those of the delivery table, whatever the lines carry.
    """
    base = warehouse or new_workspace(spark, "stream_deliveries_to_raw")
    raw_path, log_path = base + "/raw", base + "/_applied"
    source = source or table_glob(tables_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        applied = _read_log(spark, log_path, _LOG_SCHEMA).where(F.col("batch_id") < batch_id)
        arrived = whole_deliveries(batch, source, applied)
        arrivals = known_arrivals(arrived, feed.feed_deliveries(spark, tables_dir))
        best = F.max_by(F.struct(*DELIVERY_COLS), F.struct("received_at", "delivery_id"))
        newest = arrivals.groupBy("run_date").agg(best.alias("_b")).select("_b.*")
        last = applied.groupBy("run_date").agg(F.max(F.struct("received_at", "delivery_id")).alias("_last"))
        winners = newest.join(last, "run_date", "left").where(
            F.col("_last").isNull() | (F.struct("received_at", "delivery_id") >= F.col("_last"))
        ).select(*DELIVERY_COLS)
        winners = materialize(winners)
        lines = feed.restamp(arrived, winners)
        write_layer(songs.build_raw(lines, audit_at=F.col("received_at")), "raw", raw_path)
        _write_batch_file(winners, log_path, batch_id)

    _run(feed_stream(spark, source, files_per_batch), handle, base + "/_checkpoint")
    return read_layer(spark, "raw", raw_path)


_MONITOR_SCHEMA = (
    "delivery_id bigint, run_date string, received_at timestamp, line_count bigint, null_keys bigint, "
    "repeated_key_lines bigint, resend boolean, overtaken boolean, batch_id bigint"
)


def arrival_flags(batch_deliveries: DataFrame, known: DataFrame) -> DataFrame:
    """For each delivery of a batch: re-send and overtaken flags against all known arrivals.

    ``known`` holds every delivery that has arrived, this batch's included.
    Arrival order is (received_at, delivery_id).  Both flags come from per run
    date minima: the earliest arrival of the same date, and a suffix minimum
    over later dates, so no delivery is compared with every other.
    """
    arrival = F.struct("received_at", "delivery_id")
    per_date = known.groupBy("run_date").agg(F.min(arrival).alias("_first"))
    w = Window.orderBy(F.desc("run_date")).rowsBetween(Window.unboundedPreceding, -1)
    per_date = per_date.withColumn("_later_first", F.min("_first").over(w))
    joined = batch_deliveries.join(broadcast_if_small(per_date), "run_date", "left")
    me = F.struct(F.col("received_at"), F.col("delivery_id"))
    return joined.select(
        *batch_deliveries.columns,
        (F.col("_first") < me).alias("resend"),
        F.coalesce(F.col("_later_first") < me, F.lit(False)).alias("overtaken"),
    )


def stream_delivery_monitor(
    spark: SparkSession,
    tables_dir: str,
    warehouse: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per arriving delivery: size, key problems, re-send and overtaken flags.

    Each batch emits one row per delivery it contains into a batch-keyed
    output, so a replayed batch replaces its own rows instead of adding more.
    A delivery that arrived in parts is reported once, as of its last part.
    """
    base = warehouse or new_workspace(spark, "stream_delivery_monitor")
    out_path, log_path = base + "/report", base + "/_seen"
    source = source or table_glob(tables_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = _read_log(spark, log_path, _LOG_SCHEMA).where(F.col("batch_id") < batch_id).select(*DELIVERY_COLS)
        arrived = whole_deliveries(batch, source, earlier)
        arrivals = materialize(feed.delivery_stamps(arrived))
        stats = gate_stats(arrived, "isrc", by=["delivery_id"]).join(arrivals, "delivery_id").select(
            *DELIVERY_COLS,
            F.col("lines").alias("line_count"),
            F.col("null_keys"),
            F.col("repeated_keys").alias("repeated_key_lines"),
        )
        known = earlier.unionByName(arrivals)
        report = arrival_flags(stats, known)
        _write_batch_file(report, out_path, batch_id)
        _write_batch_file(arrivals, log_path, batch_id)

    _run(feed_stream(spark, source, files_per_batch), handle, base + "/_checkpoint")
    report = _read_log(spark, out_path, _MONITOR_SCHEMA)
    columns = [c for c in report.columns if c != "batch_id"]
    return report.groupBy("delivery_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("_last")).select("_last.*")


STATE_BUCKETS = 32
_STATE_SCHEMA = "isrc string, run_date string, received_at timestamp, delivery_id bigint, plays bigint, bucket int"
_BUCKETS_SCHEMA = "bucket int, version bigint"


def delivery_plays(lines: DataFrame, buckets: int = STATE_BUCKETS) -> DataFrame:
    """State rows of a batch: each delivery's largest line total per recording code."""
    lines = lines.withColumn("isrc", empty_to_null("isrc")).where("isrc IS NOT NULL")
    plays = lines.groupBy("isrc", "run_date", "received_at", "delivery_id").agg(F.max(songs.line_total()).alias("plays"))
    return plays.withColumn("bucket", F.pmod(F.xxhash64("isrc"), F.lit(buckets)).cast("int"))


def latest_plays_update(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``delivery_plays`` rows into rows of the per-song state.

    The stored row is replaced by a delivery whose run date is not earlier, later
    arrivals winning ties.  One shuffle by bucket serves the aggregate and the write.
    """
    # Parts of one delivery tie up to the plays, of which the largest counts.
    best = F.max(F.struct("run_date", "received_at", "delivery_id", "plays"))
    both = state.unionByName(updates).repartition("bucket")
    return both.groupBy("bucket", "isrc").agg(best.alias("_b")).select("isrc", "_b.*", "bucket")


def _bucket_versions(spark: SparkSession, base: str, before: int) -> dict[int, int]:
    """Which batch last wrote each bucket, as of the last committed batch before ``before``."""
    committed = [v for v in committed_versions(spark, f"{base}/buckets") if v < before]
    if not committed:
        return {}
    return {r["bucket"]: r["version"] for r in spark.read.schema(_BUCKETS_SCHEMA).parquet(f"{base}/buckets/v={committed[-1]}").collect()}


def _read_buckets(spark: SparkSession, base: str, versions: dict[int, int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], _STATE_SCHEMA)
    paths = [f"{base}/state/v={version}/bucket={bucket}" for bucket, version in versions.items()]
    rows = spark.read.schema(_STATE_SCHEMA).option("basePath", f"{base}/state").parquet(*paths)
    return rows.select(*spark.createDataFrame([], _STATE_SCHEMA).columns)


def stream_song_latest_plays(
    spark: SparkSession,
    tables_dir: str,
    warehouse: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Keep each song's latest plays as files stream in; the final per-song table.

    The state is split into buckets of recording codes.  Batch ``n`` reads the
    buckets that its lines touch, as they were before ``n``, and writes them anew under
    ``state/v=n``; a small table then says which version of each bucket
    counts.  A replayed batch rebuilds the same buckets, so each delivery is applied
    once.  ``buckets`` must stay the same over the life of a stream.
    """
    base = warehouse or new_workspace(spark, "stream_song_latest_plays")

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = materialize(delivery_plays(feed.restamp(batch, feed.delivery_stamps(batch)), buckets))
        versions = _bucket_versions(spark, base, batch_id)
        touched = [r["bucket"] for r in updates.select("bucket").distinct().collect()]
        state = _read_buckets(spark, base, {b: v for b, v in versions.items() if b in touched})
        merged = latest_plays_update(state, updates)
        merged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(f"{base}/state/v={batch_id}")
        versions |= dict.fromkeys(touched, batch_id)
        spark.createDataFrame(list(versions.items()), _BUCKETS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{base}/buckets/v={batch_id}")

    _run(feed_stream(spark, source or table_glob(tables_dir), files_per_batch), handle, base + "/_checkpoint")
    final = _read_buckets(spark, base, _bucket_versions(spark, base, 1 << 62))
    return final.select("isrc", "run_date", "delivery_id", "plays")


# Cross-check SQL (DuckDB, feed tables registered as views by name) for the
# final state of each stream.
STREAM_DELIVERIES_TO_RAW_SQL = f"""WITH dl AS (
  SELECT run_date, delivery_id, received_at FROM feed_deliveries WHERE delivery_id IN (SELECT delivery_id FROM song_feed)),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY received_at DESC, delivery_id DESC) AS rn FROM dl)
        WHERE rn = 1),
l AS (SELECT f.* REPLACE (win.run_date AS run_date, win.received_at AS received_at)
      FROM song_feed f JOIN win ON win.delivery_id = f.delivery_id)
{S.raw_select('l', audit='CAST(received_at AS TIMESTAMP)')}"""

STREAM_DELIVERY_MONITOR_SQL = f"""WITH {S.DELIVERY_STAMPS},
dl AS (
  SELECT f.delivery_id, any_value(st.run_date) AS run_date, any_value(st.received_at) AS received_at, count(*) AS line_count,
         count(*) FILTER (WHERE isrc IS NULL OR isrc = '') AS null_keys,
         count(nullif(isrc, '')) - count(DISTINCT nullif(isrc, '')) AS repeated_key_lines
  FROM song_feed f JOIN stamps st ON st.delivery_id = f.delivery_id GROUP BY f.delivery_id)
SELECT delivery_id, run_date, CAST(received_at AS TIMESTAMP) AS received_at, CAST(line_count AS BIGINT) AS line_count,
       CAST(null_keys AS BIGINT) AS null_keys, CAST(repeated_key_lines AS BIGINT) AS repeated_key_lines,
       EXISTS (SELECT 1 FROM dl o WHERE o.run_date = d.run_date
               AND (o.received_at < d.received_at OR (o.received_at = d.received_at AND o.delivery_id < d.delivery_id))) AS resend,
       EXISTS (SELECT 1 FROM dl o WHERE o.run_date > d.run_date
               AND (o.received_at < d.received_at OR (o.received_at = d.received_at AND o.delivery_id < d.delivery_id))) AS overtaken
FROM dl d"""

STREAM_SONG_LATEST_PLAYS_SQL = f"""WITH {S.DELIVERY_STAMPS},
l AS (SELECT nullif(f.isrc, '') AS isrc, st.run_date, st.received_at, f.delivery_id, {S.line_total('f.')} AS total
      FROM song_feed f JOIN stamps st ON st.delivery_id = f.delivery_id),
p AS (SELECT isrc, run_date, received_at, delivery_id, max(total) AS plays FROM l WHERE isrc IS NOT NULL
      GROUP BY isrc, run_date, received_at, delivery_id),
r AS (SELECT *, row_number() OVER (PARTITION BY isrc ORDER BY run_date DESC, received_at DESC, delivery_id DESC) AS rn FROM p)
SELECT isrc, run_date, delivery_id, plays FROM r WHERE rn = 1"""
