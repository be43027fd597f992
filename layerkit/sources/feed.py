"""The delivered feed: its tables and the choice of each run date's current file.

The feed is kept as five Parquet tables in one folder:

* ``song_feed``: one row per data line of every delivered file, tagged with
  the delivery (``delivery_id``, ``run_date``, ``received_at``);
* ``feed_deliveries``: one row per delivered file, header-only files included;
* ``load_runs``: one row per requested start of a load job;
* ``load_run_log``: what the scheduler noted of those runs;
* ``table_contracts``: the declared columns of every layer.

A run date's *current file* is its delivery with the latest ``received_at``
(ties: the larger ``delivery_id``); a re-sent file replaces the earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.operators.joins import broadcast_if_small

TABLES = ("song_feed", "feed_deliveries", "load_runs", "load_run_log", "table_contracts")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the feed folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def song_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered lines with the feed's declared types: text business columns.

    The casts are no-ops for a conforming file; a column stored with another
    type (an all-empty column written as NULL-typed, a flag written as an
    integer) is read as text like every staging field.  Column pruning and
    filter pushdown still reach the scan.
    """
    from layerkit.plans.songs import FEED_COLUMNS

    df = read_table(spark, tables_dir, "song_feed")
    types = {"run_date": "string", "delivery_id": "bigint", "received_at": "timestamp"}
    types.update({c: "string" for c in FEED_COLUMNS})
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def feed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_deliveries")


def load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_runs")


def load_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_run_log")


def table_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "table_contracts")


def latest_delivery(deliveries: DataFrame, by: str = "run_date") -> DataFrame:
    """One row per ``by`` value: its latest delivery (``delivery_id``, ``received_at``).

    A ranking window over the small delivery table, kept as a filter
    (``rank = 1``) so that a feed stored partitioned by ``delivery_id`` can
    be pruned to the chosen deliveries at scan time.
    """
    w = Window.partitionBy(by).orderBy(F.desc("received_at"), F.desc("delivery_id"))
    ranked = deliveries.select(by, "delivery_id", "received_at").withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def current_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current delivery of every delivered run date, with or without lines."""
    return latest_delivery(feed_deliveries(spark, tables_dir).select("run_date", "delivery_id", "received_at"))


def delivery_stamps(lines: DataFrame) -> DataFrame:
    """One row per delivery seen in ``lines``: its run date and arrival time.

    A delivery's run date is the one most of its lines carry (ties: the
    earliest), so a stray line stamped with another date does not split the
    file.  Two small aggregates: per (delivery, date), then per delivery.
    """
    per_date = lines.groupBy("delivery_id", "run_date").agg(
        F.count(F.lit(1)).alias("_n"), F.max("received_at").alias("_at")
    )
    return per_date.groupBy("delivery_id").agg(
        F.min_by("run_date", F.struct(-F.col("_n"), F.col("run_date"))).alias("run_date"),
        F.max("_at").alias("received_at"),
    )


def restamp(lines: DataFrame, stamps: DataFrame) -> DataFrame:
    """Lines of the stamped deliveries, carrying their delivery's run date and arrival.

    An inner join on ``delivery_id`` with the (size-checked, broadcast)
    delivery list, so it also restricts the lines to those deliveries.
    """
    keys = broadcast_if_small(stamps.select("delivery_id", "run_date", "received_at"))
    cols = [c for c in lines.columns if c not in ("run_date", "received_at")]
    joined = lines.select(*cols).join(keys, "delivery_id")
    return joined.select(*lines.columns)


def lines_of(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The lines of the given deliveries (a semi join on ``delivery_id``).

    The delivery list is broadcast when its size is within bound, so the feed
    is filtered where it is read, with no shuffle of the lines.
    """
    keys = broadcast_if_small(deliveries.select("delivery_id").distinct())
    return lines.join(keys, "delivery_id", "left_semi")


def current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every run date's current file, in feed column order.

    Lines carry the run date and arrival time of their delivery, which is the
    file's identity; the line's own stamp is not trusted.
    """
    return restamp(song_feed(spark, tables_dir), current_deliveries(spark, tables_dir))


def line_counts(lines: DataFrame, by=("delivery_id",)) -> DataFrame:
    """Lines per group, repeated lines and NULL keys each counted."""
    return lines.groupBy(*by).agg(F.count(F.lit(1)).alias("line_count"))
