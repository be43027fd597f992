"""Staging gate and quarantine over the delivered files.

The gate checks every file in one pass: it has lines, its recording code is
never NULL (or empty) and never repeated.  Quarantine splits the current
files into loadable lines and lines with the first reason they fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions.counters import counter_parses
from layerkit.functions.dates import valid_month_day_year
from layerkit.functions.text import empty_to_null
from layerkit.operators.joins import materialize
from layerkit.operators.quality import enforce, staging_gate
from layerkit.plans import songs
from layerkit.plans import sql_snippets as S
from layerkit.plans.clock import DEFAULT_AUDIT_AT
from layerkit.plans.layers import write_layer
from layerkit.plans.profiles import top_isrc_frequencies
from layerkit.sources import feed
from layerkit.sources.storage import new_workspace

QUARANTINE_REASONS = ("null_key", "repeated_key", "bad_release_date", "bad_counter")


def validate_staging_feed(spark: SparkSession, tables_dir: str, blocking: bool = False) -> DataFrame:
    """The gate report: one row per delivered file and check.

    With ``blocking=True`` the report is computed and then a ``QualityError``
    names every failing file's first failure.  The frequency report that goes
    with the gate is ``top_isrc_frequencies``.
    """
    lines = feed.song_feed(spark, tables_dir)
    deliveries = feed.feed_deliveries(spark, tables_dir).select("delivery_id", "run_date")
    report = staging_gate(lines, "isrc", by=["delivery_id"], groups=deliveries)
    report = report.select("delivery_id", "run_date", "check_name", "violations", "passed", "first_failure")
    if blocking:
        enforce(report, ["delivery_id", "run_date"])
    return report


def gate_frequency_report(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The key frequency report printed next to the gate: top ``n`` codes per file."""
    return top_isrc_frequencies(spark, tables_dir, n)


def quarantine_reasons(lines: DataFrame, file: str = "delivery_id") -> DataFrame:
    """Add ``reason``: the first failing rule of each line, NULL for clean lines.

    ``file`` names the column that tells files apart; keys repeat within a file.
    Repeated keys are found with an aggregate that combines before its shuffle,
    and this short list is joined back, so the lines of a hot key stay spread.
    """
    key = empty_to_null("isrc")
    counts = lines.where(key.isNotNull()).groupBy(file, "isrc").agg(F.count(F.lit(1)).alias("_repeats"))
    both = lines.join(materialize(counts.where("_repeats > 1")), [file, "isrc"], "left")
    release = empty_to_null("release_date")
    bad_counter = None
    for f, _, _, _ in songs.COUNTED_PLATFORMS:
        cond = ~counter_parses(f)
        bad_counter = cond if bad_counter is None else bad_counter | cond
    reason = (
        F.when(key.isNull(), F.lit("null_key"))
        .when(F.col("_repeats") > 1, F.lit("repeated_key"))
        .when(release.isNotNull() & valid_month_day_year(release).isNull(), F.lit("bad_release_date"))
        .when(bad_counter, F.lit("bad_counter"))
    )
    return both.withColumn("reason", reason).drop("_repeats")


def classified_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every current file with the first reason it fails, or NULL (lazy)."""
    lines = feed.current_lines(spark, tables_dir).select(*songs.FEED_ALL_COLUMNS)
    return quarantine_reasons(lines).select(*songs.FEED_ALL_COLUMNS, "reason")


def quarantine_bad_feed_rows(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, audit_at=DEFAULT_AUDIT_AT
) -> DataFrame:
    """Split the current files: clean lines to the raw load, the rest to a quarantine table.

    The classified lines are written once (partitioned by run date) and both
    outputs read that table: clean lines become raw rows, quarantined lines
    keep their reason in the ``quarantine`` table.  Returns every line with
    its reason, read back from the classified table.
    """
    paths = split_quarantine(spark, tables_dir, warehouse, audit_at)
    return _read_classified(spark, paths["classified"])


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and reason (``clean`` for loadable lines): lines and share of the file."""
    rows = classified_lines(spark, tables_dir)
    counts = rows.groupBy("run_date", F.coalesce("reason", F.lit("clean")).alias("reason")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    total = F.sum("lines").over(Window.partitionBy("run_date"))
    return counts.select("run_date", "reason", "lines", (F.col("lines") / total).alias("share"))


CLASSIFIED_SCHEMA = (
    "run_date string, delivery_id bigint, received_at timestamp, "
    + ", ".join(f"{c} string" for c in songs.FEED_COLUMNS)
    + ", reason string"
)


def _read_classified(spark: SparkSession, path: str) -> DataFrame:
    """The classified lines as stored, run date kept as text, in feed column order."""
    return spark.read.schema(CLASSIFIED_SCHEMA).parquet(path).select(*songs.FEED_ALL_COLUMNS, "reason")


def split_quarantine(spark: SparkSession, tables_dir: str, warehouse: str | None = None, audit_at=DEFAULT_AUDIT_AT) -> dict[str, str]:
    """Write clean lines to the raw load and quarantined lines to a quarantine table.

    The reasons are computed once into a classified table; both outputs read
    it.  The quarantine table is replaced as a whole, so a date that is clean by
    now keeps no line of an earlier run.  Returns the paths of the three tables.
    """
    base = warehouse or new_workspace(spark, "quarantine")
    paths = {"classified": base + "/classified", "raw": base + "/raw", "quarantine": base + "/quarantine"}
    classified_lines(spark, tables_dir).write.mode("overwrite").parquet(paths["classified"])
    rows = _read_classified(spark, paths["classified"])
    clean = rows.where(F.col("reason").isNull()).drop("reason")
    write_layer(songs.build_raw(clean, audit_at=audit_at), "raw", paths["raw"])
    held = rows.where(F.col("reason").isNotNull()).write.mode("overwrite").option("partitionOverwriteMode", "static")
    held.partitionBy("run_date").parquet(paths["quarantine"])
    return paths


# Cross-check SQL (DuckDB, feed tables registered as views by name).
_GATE_STATS = """s AS (SELECT delivery_id, count(*) AS lines, count(*) FILTER (WHERE isrc IS NULL OR isrc = '') AS nk,
             count(nullif(isrc, '')) - count(DISTINCT nullif(isrc, '')) AS rk FROM song_feed GROUP BY delivery_id)"""

VALIDATE_STAGING_FEED_SQL = f"""WITH {_GATE_STATS},
d AS (SELECT fd.delivery_id, fd.run_date, coalesce(s.lines, 0) AS lines, coalesce(s.nk, 0) AS nk, coalesce(s.rk, 0) AS rk
      FROM feed_deliveries fd LEFT JOIN s ON s.delivery_id = fd.delivery_id),
v AS (SELECT *, CASE WHEN lines = 0 THEN 'not_empty' WHEN nk > 0 THEN 'key_not_null' WHEN rk > 0 THEN 'key_unique' END AS first_failure FROM d)
SELECT delivery_id, run_date, 'not_empty' AS check_name, CAST(CASE WHEN lines = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations,
       lines > 0 AS passed, first_failure FROM v
UNION ALL SELECT delivery_id, run_date, 'key_not_null', CAST(nk AS BIGINT), nk = 0, first_failure FROM v
UNION ALL SELECT delivery_id, run_date, 'key_unique', CAST(rk AS BIGINT), rk = 0, first_failure FROM v"""

_COUNTERS_OK = " AND ".join(S.counter_ok(f) for f, _, _, _ in songs.COUNTED_PLATFORMS)

QUARANTINE_BAD_FEED_ROWS_SQL = f"""WITH {S.CURRENT_LINES},
r AS (SELECT *, count(*) OVER (PARTITION BY delivery_id, isrc) AS rep FROM cur_lines)
SELECT run_date, delivery_id, CAST(received_at AS TIMESTAMP) AS received_at, {", ".join(songs.FEED_COLUMNS)},
       CASE WHEN nullif(isrc, '') IS NULL THEN 'null_key' WHEN rep > 1 THEN 'repeated_key'
            WHEN nullif(release_date, '') IS NOT NULL AND {S.mdy_date("nullif(release_date, '')")} IS NULL THEN 'bad_release_date'
            WHEN NOT ({_COUNTERS_OK}) THEN 'bad_counter' END AS reason
FROM r"""

QUARANTINE_SUMMARY_SQL = f"""WITH q AS ({QUARANTINE_BAD_FEED_ROWS_SQL}),
c AS (SELECT run_date, coalesce(reason, 'clean') AS reason, count(*) AS lines FROM q GROUP BY run_date, coalesce(reason, 'clean'))
SELECT run_date, reason, CAST(lines AS BIGINT) AS lines, lines / sum(lines) OVER (PARTITION BY run_date) AS share FROM c"""
