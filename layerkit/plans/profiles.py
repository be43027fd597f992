"""Profiles of the delivered feed: files, keys, values, dates and arrivals.

These reports read ``song_feed`` (every delivery, not only current files)
and ``feed_deliveries``.  Per-column profiles scan the feed once and build
one aggregate over all columns; key reports aggregate by (file, key), which
spreads even the largest file over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions.counters import counter_parses, is_blank, is_counter_like
from layerkit.functions.dates import age_seconds, normalize_date, parse_date
from layerkit.functions.text import nfc_lower_trim, upper_trim
from layerkit.operators.joins import broadcast_if_small, materialize
from layerkit.operators.transforms import dedup_by_key, filter_not_null, positions_within_groups, top_n_per_group
from layerkit.plans import songs
from layerkit.plans import sql_snippets as S
from layerkit.plans.clock import DEFAULT_AS_OF
from layerkit.sources import feed


def keyed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines whose recording code is neither NULL nor empty."""
    return filter_not_null(feed.song_feed(spark, tables_dir), ["isrc"], empty_is_null=True)


def feed_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every delivered file, header-only files included (0)."""
    counts = feed.line_counts(feed.song_feed(spark, tables_dir))
    deliveries = feed.feed_deliveries(spark, tables_dir).select("delivery_id", "run_date", "received_at")
    return deliveries.join(counts, "delivery_id", "left").select(
        "delivery_id", "run_date", "received_at", F.coalesce("line_count", F.lit(0)).alias("line_count")
    )


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line that has a recording code, unchanged; a pure filter."""
    return keyed_lines(spark, tables_dir).select(*songs.FEED_ALL_COLUMNS)


def dedup_by_isrc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole line per (delivery, recording code).

    The survivor is the line with the smallest business values, chosen by an
    aggregate, so the result is repeatable and a much-repeated key is reduced
    map-side.
    """
    stamps = materialize(feed.delivery_stamps(feed.song_feed(spark, tables_dir)))
    lines = feed.restamp(keyed_lines(spark, tables_dir), stamps).select(*songs.FEED_ALL_COLUMNS)
    order = [c for c in songs.FEED_COLUMNS if c != "isrc"]
    return dedup_by_key(lines, ["delivery_id", "isrc"], order_by=order)


def with_delivery_date(per_delivery: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add each delivery's run date (from its lines) to rows keyed by ``delivery_id``."""
    stamps = materialize(feed.delivery_stamps(feed.song_feed(spark, tables_dir)).select("delivery_id", "run_date"))
    return per_delivery.join(broadcast_if_small(stamps), "delivery_id")


def _key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = keyed_lines(spark, tables_dir).groupBy("delivery_id", "isrc").agg(F.count(F.lit(1)).alias("line_count"))
    return with_delivery_date(counts, spark, tables_dir)


def isrc_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per recording code and file, with each code's place in its file.

    Places run by count descending, then code; they are assigned with
    ``positions_within_groups`` so one large file is numbered by many tasks.
    """
    ranked = positions_within_groups(
        _key_counts(spark, tables_dir),
        ["delivery_id"],
        [F.desc("line_count"), F.asc("isrc")],
        position_col="frequency_rank",
    )
    return ranked.select("delivery_id", "run_date", "isrc", "line_count", "frequency_rank")


def top_isrc_frequencies(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent recording codes of every file (the gate's report)."""
    ranked = top_n_per_group(
        _key_counts(spark, tables_dir),
        ["delivery_id"],
        [F.desc("line_count"), F.asc("isrc")],
        n,
        rank_col="frequency_rank",
        salt_cols=["isrc"],
    )
    return ranked.select("delivery_id", "run_date", "isrc", "line_count", F.col("frequency_rank").cast("long"))


def gate_frequency_report_all_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate's key frequency report over all lines, those without a code counted as one group.

    An empty code counts as NULL.  Lines are counted before any shuffle, so a
    large group without codes is reduced in every task.
    """
    lines = feed.song_feed(spark, tables_dir).select("delivery_id", F.nullif("isrc", F.lit("")).alias("isrc"))
    counts = lines.groupBy("delivery_id", "isrc").agg(F.count(F.lit(1)).alias("line_count"))
    deliveries = feed.feed_deliveries(spark, tables_dir).select("delivery_id", "run_date").distinct()
    ranked = positions_within_groups(
        counts.join(broadcast_if_small(deliveries), "delivery_id"),
        ["delivery_id"],
        [F.desc("line_count"), F.asc_nulls_last("isrc")],
        position_col="frequency_rank",
    )
    return ranked.select("delivery_id", "run_date", "isrc", "line_count", "frequency_rank")


def release_date_profile(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every distinct release-date text: ISO form, date, age and line count.

    The feed is reduced to distinct texts first; dates are parsed once per text.
    """
    counts = feed.song_feed(spark, tables_dir).groupBy("release_date").agg(F.count(F.lit(1)).alias("line_count"))
    iso = normalize_date("release_date")
    return counts.select(
        "release_date",
        iso.alias("iso_date"),
        parse_date(iso).alias("release_day"),
        age_seconds(parse_date(iso), as_of).alias("age_seconds"),
        "line_count",
    )


def counter_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figure values the counter rule rejects, per column, with count and first run date.

    One scan: the figures are unpivoted in the scan and only rejected values
    reach the aggregate.
    """
    cells = unpivot(feed.song_feed(spark, tables_dir), songs.PLATFORM_FIGURES, keep=["run_date"])
    bad = cells.where(~counter_parses("value"))
    return bad.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("line_count"), F.min("run_date").alias("first_run_date")
    )


def unpivot(df: DataFrame, columns, name_col: str = "column_name", value_col: str = "value", keep=()) -> DataFrame:
    """One row per (input row, column): the column's name and value.

    A ``stack`` generator inside the scan's generated code; nothing is
    materialised between the scan and the aggregate that follows.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.selectExpr(*keep, f"stack({len(columns)}, {pairs}) as ({name_col}, {value_col})")


def feed_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business column: NULL, empty, blank, counter-like and other values, and max length.

    The 29 columns are unpivoted in the scan and classified by one aggregate
    grouped by column name.
    """
    cells = unpivot(feed.song_feed(spark, tables_dir), songs.FEED_COLUMNS)
    v = F.col("value")
    cls = (
        F.when(v.isNull(), F.lit(0))
        .when(v == F.lit(""), F.lit(1))
        .when(is_blank(v), F.lit(2))
        .when(is_counter_like(v), F.lit(3))
        .otherwise(F.lit(4))
    )
    classified = cells.select("column_name", cls.alias("cls"), F.char_length(v).alias("len"))
    return classified.groupBy("column_name").agg(
        *[F.count_if(F.col("cls") == i).alias(n) for i, n in enumerate(["null_count", "empty_count", "blank_count", "numeric_count", "other_count"])],
        F.max("len").cast("int").alias("max_length"),
    )


def _variants(spellings: DataFrame, value: str, normalized: str) -> DataFrame:
    """Spellings whose normalised form has at least two distinct spellings."""
    w = Window.partitionBy(normalized)
    return (
        spellings.withColumn("_n", F.count(F.lit(1)).over(w))
        .where(F.col("_n") >= 2)
        .select(normalized, value, "line_count")
    )


def isrc_variant_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recording codes delivered in spellings differing only by case or edge whitespace."""
    spellings = keyed_lines(spark, tables_dir).groupBy("isrc").agg(F.count(F.lit(1)).alias("line_count"))
    spellings = spellings.withColumn("normalized_isrc", upper_trim("isrc"))
    return _variants(spellings, "isrc", "normalized_isrc")


def artist_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist names delivered in spellings differing by case, edge whitespace or composition.

    Unicode NFC folding runs as a vectorised UDF on distinct spellings only.
    """
    lines = filter_not_null(feed.song_feed(spark, tables_dir), ["artist"], empty_is_null=True)
    spellings = lines.groupBy("artist").agg(F.count(F.lit(1)).alias("line_count"))
    spellings = spellings.withColumn("normalized_artist", nfc_lower_trim(F.col("artist")))
    return _variants(spellings, "artist", "normalized_artist")


def duplicate_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys repeated within one file whose lines disagree (not just exact copies)."""
    lines = keyed_lines(spark, tables_dir)
    per_key = lines.groupBy("delivery_id", "isrc").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct(F.struct(*songs.FEED_COLUMNS)).alias("distinct_lines"),
    )
    conflicts = with_delivery_date(per_key.where(F.col("distinct_lines") >= 2), spark, tables_dir)
    return conflicts.select(
        "delivery_id", "run_date", "isrc", "line_count", "distinct_lines"
    )


def run_date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar day of the feed's span: deliveries, arrivals and current lines."""
    deliveries = feed.feed_deliveries(spark, tables_dir).select("delivery_id", "run_date", "received_at")
    counts = feed.line_counts(feed.song_feed(spark, tables_dir))
    dels = deliveries.join(counts, "delivery_id", "left").withColumn("line_count", F.coalesce("line_count", F.lit(0)))
    current = feed.latest_delivery(deliveries).select("run_date", F.col("delivery_id").alias("_current"))
    per_day = (
        dels.join(current, "run_date", "left")
        .groupBy("run_date")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("line_count") > 0).alias("deliveries_with_lines"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.sum(F.when(F.col("delivery_id") == F.col("_current"), F.col("line_count"))).alias("current_lines"),
        )
    )
    span = deliveries.agg(F.min(F.to_date("run_date")).alias("lo"), F.max(F.to_date("run_date")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("_d")).select(
        F.date_format("_d", "yyyy-MM-dd").alias("run_date")
    )
    return days.join(per_day, "run_date", "left").select(
        "run_date",
        F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
        F.coalesce("deliveries_with_lines", F.lit(0)).alias("deliveries_with_lines"),
        "first_received_at",
        "last_received_at",
        F.coalesce("current_lines", F.lit(0)).cast("long").alias("current_lines"),
    )


def overtaken_flags(deliveries: DataFrame) -> DataFrame:
    """Per delivery: whether a delivery of a later run date arrived earlier.

    The earliest arrival of all later run dates comes from a suffix minimum
    over one row per run date, then joins back by run date.
    """
    per_date = deliveries.groupBy("run_date").agg(F.min("received_at").alias("_first"))
    w = Window.orderBy(F.desc("run_date")).rowsBetween(Window.unboundedPreceding, -1)
    later = per_date.withColumn("_later_first", F.min("_first").over(w)).select("run_date", "_later_first")
    return deliveries.join(broadcast_if_small(later), "run_date", "left").withColumn(
        "overtaken", F.coalesce(F.col("_later_first") < F.col("received_at"), F.lit(False))
    ).drop("_later_first")


def delivery_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: its place among its date's files, hours late and whether overtaken."""
    deliveries = feed.feed_deliveries(spark, tables_dir).select("delivery_id", "run_date", "received_at")
    w = Window.partitionBy("run_date").orderBy("received_at", "delivery_id")
    due = F.unix_date(F.date_add(F.to_date("run_date"), 1)).cast("double") * 86400.0
    hours = (F.unix_micros("received_at").cast("double") / 1e6 - due) / 3600.0
    out = overtaken_flags(deliveries)
    return out.select(
        "delivery_id",
        "run_date",
        "received_at",
        F.row_number().over(w).cast("int").alias("delivery_seq"),
        hours.alias("hours_late"),
        "overtaken",
    )


# Cross-check SQL (DuckDB, feed tables registered as views by name).
_FEED_OUT = "run_date, delivery_id, CAST(received_at AS TIMESTAMP) AS received_at, " + ", ".join(songs.FEED_COLUMNS)
_KEYED = "isrc IS NOT NULL AND isrc <> ''"
_LINE_JSON = "to_json(struct_pack(" + ", ".join(f"{c} := {c}" for c in songs.FEED_COLUMNS) + "))"

FEED_ROW_COUNTS_SQL = """SELECT d.delivery_id, d.run_date, CAST(d.received_at AS TIMESTAMP) AS received_at,
       CAST(count(f.delivery_id) AS BIGINT) AS line_count
FROM feed_deliveries d LEFT JOIN song_feed f ON f.delivery_id = d.delivery_id
GROUP BY d.delivery_id, d.run_date, d.received_at"""

DROP_NULL_KEYS_SQL = f"SELECT {_FEED_OUT} FROM song_feed WHERE {_KEYED}"

ISRC_FREQUENCIES_SQL = f"""WITH {S.DELIVERY_STAMPS},
c AS (SELECT delivery_id, isrc, count(*) AS n FROM song_feed WHERE {_KEYED} GROUP BY delivery_id, isrc)
SELECT c.delivery_id, st.run_date, c.isrc, CAST(c.n AS BIGINT) AS line_count,
       CAST(row_number() OVER (PARTITION BY c.delivery_id ORDER BY c.n DESC, c.isrc) AS BIGINT) AS frequency_rank
FROM c JOIN stamps st ON st.delivery_id = c.delivery_id"""

GATE_FREQUENCY_REPORT_ALL_LINES_SQL = """
WITH c AS (SELECT delivery_id, nullif(isrc, '') AS isrc, count(*) AS n FROM song_feed GROUP BY ALL)
SELECT c.delivery_id, d.run_date, c.isrc, CAST(c.n AS BIGINT) AS line_count,
       CAST(row_number() OVER (PARTITION BY c.delivery_id ORDER BY c.n DESC, c.isrc NULLS LAST) AS BIGINT) AS frequency_rank
FROM c JOIN (SELECT DISTINCT delivery_id, run_date FROM feed_deliveries) d ON d.delivery_id = c.delivery_id"""

TOP_ISRC_FREQUENCIES_SQL = f"SELECT * FROM ({ISRC_FREQUENCIES_SQL}) WHERE frequency_rank <= 20"

RELEASE_DATE_PROFILE_SQL = f"""SELECT release_date, strftime(d, '%Y-%m-%d') AS iso_date, d AS release_day,
       CAST(date_diff('day', d, {S.AS_OF}) AS BIGINT) * 86400 AS age_seconds, line_count
FROM (SELECT release_date, {S.mdy_date('release_date')} AS d, CAST(count(*) AS BIGINT) AS line_count
      FROM song_feed GROUP BY release_date)"""

COUNTER_PARSE_FAILURES_SQL = f"""WITH u AS (SELECT * FROM (SELECT run_date, {", ".join(songs.PLATFORM_FIGURES)} FROM song_feed)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(songs.PLATFORM_FIGURES)})))
SELECT column_name, value, CAST(count(*) AS BIGINT) AS line_count, min(run_date) AS first_run_date
FROM u WHERE NOT {S.counter_ok('value')} GROUP BY column_name, value"""

FEED_VALUE_PROFILE_SQL = f"""WITH u AS (SELECT * FROM (SELECT {", ".join(songs.FEED_COLUMNS)} FROM song_feed)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(songs.FEED_COLUMNS)}))),
c AS (SELECT column_name, value,
        CASE WHEN value IS NULL THEN 'null' WHEN value = '' THEN 'empty'
             WHEN regexp_full_match(value, '[ \\t\\r\\n]+') THEN 'blank'
             WHEN {S.counter_ok('value')} THEN 'numeric' ELSE 'other' END AS cls FROM u)
SELECT column_name,
       CAST(count(*) FILTER (WHERE cls = 'null') AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE cls = 'empty') AS BIGINT) AS empty_count,
       CAST(count(*) FILTER (WHERE cls = 'blank') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE cls = 'numeric') AS BIGINT) AS numeric_count,
       CAST(count(*) FILTER (WHERE cls = 'other') AS BIGINT) AS other_count,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM c GROUP BY column_name"""

ISRC_VARIANT_COLLISIONS_SQL = f"""WITH s AS (SELECT isrc, CAST(count(*) AS BIGINT) AS line_count FROM song_feed WHERE {_KEYED} GROUP BY isrc),
n AS (SELECT upper(regexp_replace(isrc, '^\\s+|\\s+$', '', 'g')) AS normalized_isrc, isrc, line_count FROM s)
SELECT normalized_isrc, isrc, line_count FROM n
WHERE normalized_isrc IN (SELECT normalized_isrc FROM n GROUP BY normalized_isrc HAVING count(*) >= 2)"""

ARTIST_NAME_VARIANTS_SQL = """WITH s AS (SELECT artist, CAST(count(*) AS BIGINT) AS line_count FROM song_feed
           WHERE artist IS NOT NULL AND artist <> '' GROUP BY artist),
n AS (SELECT lower(regexp_replace(nfc_normalize(artist), '^\\s+|\\s+$', '', 'g')) AS normalized_artist, artist, line_count FROM s)
SELECT normalized_artist, artist, line_count FROM n
WHERE normalized_artist IN (SELECT normalized_artist FROM n GROUP BY normalized_artist HAVING count(*) >= 2)"""

DUPLICATE_KEY_CONFLICTS_SQL = f"""WITH {S.DELIVERY_STAMPS},
c AS (SELECT delivery_id, isrc, CAST(count(*) AS BIGINT) AS line_count,
             CAST(count(DISTINCT {_LINE_JSON}) AS BIGINT) AS distinct_lines
      FROM song_feed WHERE {_KEYED} GROUP BY delivery_id, isrc)
SELECT c.delivery_id, st.run_date, c.isrc, c.line_count, c.distinct_lines
FROM c JOIN stamps st ON st.delivery_id = c.delivery_id WHERE c.distinct_lines >= 2"""

RUN_DATE_COVERAGE_SQL = f"""WITH lc AS (SELECT delivery_id, count(*) AS n FROM song_feed GROUP BY delivery_id),
d AS (SELECT fd.delivery_id, fd.run_date, fd.received_at, coalesce(lc.n, 0) AS n
      FROM feed_deliveries fd LEFT JOIN lc ON lc.delivery_id = fd.delivery_id),
{S.CURRENT_DELIVERIES},
days AS (SELECT strftime(x, '%Y-%m-%d') AS run_date FROM (
  SELECT unnest(generate_series(min(CAST(run_date AS DATE)), max(CAST(run_date AS DATE)), INTERVAL 1 DAY)) AS x FROM feed_deliveries))
SELECT days.run_date, CAST(count(d.delivery_id) AS BIGINT) AS deliveries,
       CAST(count(*) FILTER (WHERE d.n > 0) AS BIGINT) AS deliveries_with_lines,
       CAST(min(d.received_at) AS TIMESTAMP) AS first_received_at, CAST(max(d.received_at) AS TIMESTAMP) AS last_received_at,
       CAST(coalesce(sum(CASE WHEN d.delivery_id = c.delivery_id THEN d.n END), 0) AS BIGINT) AS current_lines
FROM days LEFT JOIN d ON d.run_date = days.run_date LEFT JOIN cur_del c ON c.run_date = days.run_date
GROUP BY days.run_date"""

DELIVERY_LATENESS_SQL = """SELECT delivery_id, run_date, CAST(received_at AS TIMESTAMP) AS received_at,
       CAST(row_number() OVER (PARTITION BY run_date ORDER BY received_at, delivery_id) AS INTEGER) AS delivery_seq,
       (epoch_us(received_at) / 1e6 - epoch_us(CAST(CAST(run_date AS DATE) + 1 AS TIMESTAMP)) / 1e6) / 3600.0 AS hours_late,
       EXISTS (SELECT 1 FROM feed_deliveries o WHERE o.run_date > d.run_date AND o.received_at < d.received_at) AS overtaken
FROM feed_deliveries d"""
