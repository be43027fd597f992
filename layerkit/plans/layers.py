"""Layer frames and load jobs over the feed tables.

``*_frame`` functions declare a layer as a lazy DataFrame straight from the
feed: the current file of every run date mapped to raw, and raw built into
main or views.  Analytics compose these frames, so Catalyst prunes columns
down to the feed scan and nothing is materialised in between.

The ``load_*`` / ``build_*`` jobs write the layers as the pipeline stores
them (raw as Avro, masters as Parquet, all partitioned by ``closing_date``,
replacing only the partitions they produce) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.plans import songs
from layerkit.plans import sql_snippets as S
from layerkit.plans.clock import DEFAULT_AS_OF, DEFAULT_AUDIT_AT, DEFAULT_RUN_DATE
from layerkit.sources import feed
from layerkit.sources.files import read_avro, read_parquet, table_exists, write_avro, write_parquet
from layerkit.sources.storage import new_workspace


def raw_frame(spark: SparkSession, tables_dir: str, audit_at=DEFAULT_AUDIT_AT) -> DataFrame:
    """The raw layer as a backfill of every run date's current file would write it."""
    return songs.build_raw(feed.current_lines(spark, tables_dir), audit_at=audit_at)


def main_frame(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, audit_at=DEFAULT_AUDIT_AT) -> DataFrame:
    """The main master layer built from the raw layer, all closing dates."""
    return songs.build_main(raw_frame(spark, tables_dir, audit_at), as_of=as_of, audit_at=audit_at)


def views_frame(spark: SparkSession, tables_dir: str, audit_at=DEFAULT_AUDIT_AT, on_error: str = "raise") -> DataFrame:
    """The views master layer built from the raw layer, all closing dates."""
    return songs.build_views(raw_frame(spark, tables_dir, audit_at), audit_at=audit_at, on_error=on_error)


def read_layer(spark: SparkSession, layer: str, path: str) -> DataFrame:
    """A stored layer read back with its declared schema, in declared column order."""
    schema = songs.LAYER_SCHEMAS[layer]
    reader = read_avro if layer == "raw" else read_parquet
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return reader(spark, path, schema).select(*schema.fieldNames())


def write_layer(df: DataFrame, layer: str, path: str) -> None:
    """Write a layer frame, replacing only the partitions it contains."""
    df = df.select(*songs.LAYER_SCHEMAS[layer].fieldNames())
    (write_avro if layer == "raw" else write_parquet)(df, path)


def load_raw_layer(spark: SparkSession, tables_dir: str, audit_at=DEFAULT_AUDIT_AT, warehouse: str | None = None) -> DataFrame:
    """Backfill raw: every run date's current file, written as partitioned Avro.

    Dates whose current file has no lines produce no rows, so their partitions
    are neither written nor removed.  Returns the stored table.
    """
    path = (warehouse or new_workspace(spark, "load_raw_layer")) + "/raw"
    write_layer(raw_frame(spark, tables_dir, audit_at), "raw", path)
    return read_layer(spark, "raw", path)


def _stored_raw(spark, tables_dir, audit_at, warehouse, run_date: str | None = None):
    """The warehouse folder and its raw table, loaded first if absent.

    Without a warehouse the table serves this call alone, so only ``run_date``
    is loaded if one is given.
    """
    base = warehouse or new_workspace(spark, "layers")
    raw_path = base + "/raw"
    if not table_exists(spark, raw_path):
        raw = raw_frame(spark, tables_dir, audit_at)
        if run_date is not None and warehouse is None:
            raw = songs.filter_snapshot(raw, run_date)
        write_layer(raw, "raw", raw_path)
    return base, read_layer(spark, "raw", raw_path)


def build_main_layer(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    audit_at=DEFAULT_AUDIT_AT,
    warehouse: str | None = None,
    closing_dates: list[str] | None = None,
) -> DataFrame:
    """Build main from the stored raw table (loaded first if absent) as Parquet.

    ``closing_dates`` restricts the build to those partitions; the filter is
    pushed to the raw scan as a partition filter.
    """
    base, raw = _stored_raw(spark, tables_dir, audit_at, warehouse)
    if closing_dates is not None:
        raw = raw.where(F.col("closing_date").isin(closing_dates))
    path = base + "/main"
    write_layer(songs.build_main(raw, as_of=as_of, audit_at=audit_at), "main", path)
    return read_layer(spark, "main", path)


def build_views_layer(
    spark: SparkSession,
    tables_dir: str,
    audit_at=DEFAULT_AUDIT_AT,
    warehouse: str | None = None,
    closing_dates: list[str] | None = None,
) -> DataFrame:
    """Build views from the stored raw table (loaded first if absent) as Parquet.

    An unparseable counter fails the write job, which then commits nothing.
    """
    base, raw = _stored_raw(spark, tables_dir, audit_at, warehouse)
    if closing_dates is not None:
        raw = raw.where(F.col("closing_date").isin(closing_dates))
    path = base + "/views"
    write_layer(songs.build_views(raw, audit_at=audit_at), "views", path)
    return read_layer(spark, "views", path)


def select_snapshot(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE, audit_at=DEFAULT_AUDIT_AT, warehouse: str | None = None) -> DataFrame:
    """One run date's rows of the stored raw table, chosen by partition value.

    The comparison is on text, so a value naming no partition gives no rows.
    The predicate is a partition filter: only that directory is read.
    """
    _, raw = _stored_raw(spark, tables_dir, audit_at, warehouse, run_date)
    return songs.filter_snapshot(raw, run_date)


# Cross-check SQL (DuckDB, feed tables registered as views by name).
LOAD_RAW_LAYER_SQL = f"WITH {S.RAW} SELECT * FROM raw"
BUILD_MAIN_LAYER_SQL = f"WITH {S.MAIN} SELECT * FROM main"
BUILD_VIEWS_LAYER_SQL = f"WITH {S.VIEWS} SELECT * FROM views"
SELECT_SNAPSHOT_SQL = f"WITH {S.RAW} SELECT * FROM raw WHERE closing_date = '{DEFAULT_RUN_DATE}'"
