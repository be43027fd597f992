"""Delivered staging files end to end, one run date or a folder at a time.

gate the file -> load raw partition -> build main and views partitions ->
reconcile the row counts of the three layers.

A failing gate raises before anything is written, so a bad file never
reaches the layers; a views build that meets an unparseable counter fails
its own write and leaves the views partition as it was.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.operators.quality import QualityError, enforce, enforce_reconciliation, reconcile_counts, staging_gate
from layerkit.plans import songs
from layerkit.plans.clock import DEFAULT_AS_OF, DEFAULT_AUDIT_AT
from layerkit.plans.gates import quarantine_reasons
from layerkit.plans.layers import read_layer, write_layer
from layerkit.sources.files import read_csv, read_staging, read_staging_folder, split_line, staging_paths


def read_gated_staging(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a staging file and run the three gate checks on it, raising on failure.

    A zero-byte file has no header and therefore no columns; it fails the
    not-empty check before any column is looked up.
    """
    if not read_csv(spark, path, **options).columns:
        raise QualityError(f"blocking check failed: path={path}, first_failure=not_empty")
    staging = read_staging(spark, path, **options)
    report = staging_gate(staging, songs.FEED_KEY)
    enforce(report.withColumn("path", F.lit(path)), ["path"])
    return staging


def load_date_from_staging(
    spark: SparkSession,
    staging_path: str,
    run_date: str,
    warehouse: str,
    as_of=None,
    audit_at=None,
    blocking: bool = False,
) -> DataFrame:
    """Load one run date's staging file into raw, main and views; return the reconciliation.

    ``warehouse`` holds the ``raw``, ``main`` and ``views`` tables; only the
    ``run_date`` partition of each is replaced.  The report has one row per
    comparison (staging->raw, raw->main, raw->views); with ``blocking`` a
    mismatch raises.
    """
    staging = read_gated_staging(spark, staging_path)
    paths = layer_paths(warehouse)
    write_layer(songs.build_raw(staging, run_date=run_date, audit_at=audit_at), "raw", paths["raw"])
    build_masters(spark, warehouse, [run_date], as_of, audit_at)
    return compare_layers(spark, staging.select(F.lit(run_date).alias("closing_date")), warehouse, [run_date], blocking)


def layer_paths(warehouse: str) -> dict[str, str]:
    return {layer: f"{warehouse.rstrip('/')}/{layer}" for layer in songs.LAYER_SCHEMAS}


def _stored(spark: SparkSession, warehouse: str, layer: str, dates: Sequence[str]) -> DataFrame:
    """The given dates of a stored layer; the filter prunes partitions."""
    return read_layer(spark, layer, layer_paths(warehouse)[layer]).where(F.col("closing_date").isin(list(dates)))


def build_masters(spark: SparkSession, warehouse: str, dates: Sequence[str], as_of=None, audit_at=None) -> None:
    """Build main and views partitions of the given dates from the stored raw table."""
    raw = _stored(spark, warehouse, "raw", dates)
    write_layer(songs.build_main(raw, as_of=as_of, audit_at=audit_at), "main", layer_paths(warehouse)["main"])
    write_layer(songs.build_views(raw, audit_at=audit_at), "views", layer_paths(warehouse)["views"])


def compare_layers(spark: SparkSession, source: DataFrame, warehouse: str, dates: Sequence[str], blocking: bool = False) -> DataFrame:
    """Row counts per date: source lines against raw, raw against main and views."""
    raw, main, views = (_stored(spark, warehouse, layer, dates) for layer in ("raw", "main", "views"))
    checks = [("staging_raw", source, raw), ("raw_main", raw, main), ("raw_views", raw, views)]
    report = reduce(
        DataFrame.unionByName,
        [
            reconcile_counts(src.select("closing_date"), tgt.select("closing_date")).withColumn("check_name", F.lit(name))
            for name, src, tgt in checks
        ],
    ).select("check_name", "closing_date", "source_rows", "target_rows", "difference", "passed")
    return enforce_reconciliation(report, blocking)


def load_staging_folder(
    spark: SparkSession, folder: str, warehouse: str, as_of=DEFAULT_AS_OF, audit_at=DEFAULT_AUDIT_AT, blocking: bool = False
) -> DataFrame:
    """Take all staging files of a folder through quarantine, raw, main and views.

    The files are parsed once into ``classified``, each line with the first reason
    that it fails, if any.  Lines with a reason go to ``quarantine``, the others to
    the three layers.  Both tables are of this load alone.  A date without clean
    lines leaves the layers as they were.  Returns the row counts of source and
    layers per loaded date; with ``blocking`` a difference raises.
    """
    base = warehouse.rstrip("/")
    classified = quarantine_reasons(read_staging_folder(spark, folder), file="run_date").select("run_date", *songs.FEED_COLUMNS, "reason")
    classified.write.mode("overwrite").parquet(f"{base}/classified")
    lines = spark.read.schema(classified.schema).parquet(f"{base}/classified")
    held = lines.where("reason IS NOT NULL").write.mode("overwrite").option("partitionOverwriteMode", "static")
    held.partitionBy("run_date").parquet(f"{base}/quarantine")
    clean = lines.where("reason IS NULL")
    clean.select("run_date").distinct().write.mode("overwrite").parquet(f"{base}/loaded_dates")
    write_layer(songs.build_raw(clean, audit_at=audit_at), "raw", layer_paths(warehouse)["raw"])
    dates = loaded_dates(spark, warehouse)
    build_masters(spark, warehouse, dates, as_of, audit_at)
    return compare_layers(spark, clean.select(F.col("run_date").alias("closing_date")), warehouse, dates, blocking)


def salvage_staging_folder(spark: SparkSession, folder: str, warehouse: str, audit_at=DEFAULT_AUDIT_AT) -> DataFrame:
    """Load the whole lines of all staging files of a folder into raw; set damaged ones apart.

    A line is damaged if it has more or fewer fields than its file's header; padding
    or cutting it would put figures into the wrong columns.  ``damaged_lines``
    holds such lines of this load, field by field.  Returns, per file, the lines read,
    stored in raw and stored as damaged.  A date without whole lines leaves raw as it was.
    """
    base = warehouse.rstrip("/")
    read = read_staging_folder(spark, folder, damaged="damaged")
    read.write.mode("overwrite").parquet(f"{base}/staging_lines")
    lines = spark.read.schema(read.schema).parquet(f"{base}/staging_lines")
    fields = split_line("damaged")
    damaged = lines.where("damaged IS NOT NULL").select(F.col("run_date").alias("closing_date"), F.size(fields).alias("field_count"), fields.alias("fields"))
    damaged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("closing_date").parquet(f"{base}/damaged_lines")
    write_layer(songs.build_raw(lines.where("damaged IS NULL"), audit_at=audit_at), "raw", layer_paths(warehouse)["raw"])

    count = lambda rows, date, name: rows.groupBy(F.col(date).alias("run_date")).agg(F.count(F.lit(1)).alias(name))
    whole = lines.where("damaged IS NULL").select("run_date").distinct()
    raw = read_layer(spark, "raw", layer_paths(warehouse)["raw"])
    report = spark.createDataFrame([(date,) for date in staging_paths(spark, folder)], "run_date string")
    for side in (
        count(lines, "run_date", "lines_read"),
        count(raw, "closing_date", "lines_loaded").join(whole, "run_date", "left_semi"),
        count(damaged_lines(spark, warehouse), "closing_date", "lines_damaged"),
    ):
        report = report.join(side, "run_date", "left")
    return report.na.fill(0)


def damaged_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """The damaged lines that the last salvage of a staging folder set apart."""
    schema = "field_count int, fields array<string>, closing_date string"
    return spark.read.schema(schema).parquet(f"{warehouse.rstrip('/')}/damaged_lines").select("closing_date", "field_count", "fields")


def loaded_dates(spark: SparkSession, warehouse: str) -> list[str]:
    """Run dates that the last load of a staging folder wrote."""
    dates = spark.read.schema("run_date string").parquet(f"{warehouse.rstrip('/')}/loaded_dates")
    return [r["run_date"] for r in dates.collect()]


def joined_masters(spark: SparkSession, warehouse: str, dates: Sequence[str]) -> DataFrame:
    """Main and views rows side by side, one row per song and date.

    Loads with quarantine leave each key once a date, so no row is lost or multiplied.
    """
    main, views = (_stored(spark, warehouse, layer, dates) for layer in ("main", "views"))
    counters = ["cm_total_views", *[v for _, _, v, _ in songs.COUNTED_PLATFORMS]]
    joined = main.join(views.select("closing_date", songs.MASTER_KEY, *counters), ["closing_date", songs.MASTER_KEY])
    attributes = [c for c in songs.MAIN_COLUMNS if c not in ("closing_date", "audit_date")]
    return joined.select(*attributes, *counters, "closing_date", "audit_date")
