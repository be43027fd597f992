"""Approximate reports for feeds too large for exact distinct counts or sorts.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, compact while
cardinalities are small) and quantiles use Greenwald-Khanna summaries
(``percentile_approx``): both are aggregates that merge partial sketches
map-side, so the shuffle carries one sketch per group and task whatever the
data size or skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.functions.text import empty_to_null
from layerkit.operators.joins import broadcast_if_small
from layerkit.plans.layers import views_frame
from layerkit.sources import feed

# log2 of the sketch's register count.  2^16 registers give a relative standard
# error near 0.4%, six standard deviations inside a 2% error band; 2^14 give
# near 0.8%, six inside a 5% band.
KEY_CHECK_LG_K = 16
SONG_COUNT_LG_K = 14
# Rank accuracy of the quantile summaries: the rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _estimate(c, lg_k: int):
    """Distinct non-NULL values of ``c`` from a HyperLogLog sketch (0 when none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("double")


def approx_distinct_songs_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct recording codes of each run date's current file."""
    lines = feed.current_lines(spark, tables_dir)
    return lines.groupBy("run_date").agg(
        _estimate(empty_to_null("isrc"), SONG_COUNT_LG_K).alias("estimated_songs")
    )


def approx_key_uniqueness_check(spark: SparkSession, tables_dir: str, tolerance: float = 0.02) -> DataFrame:
    """Per delivered file: keyed lines, estimated distinct keys, and a repeat flag.

    The flag is raised only when the estimate falls short of the keyed lines by
    more than ``tolerance``, beyond the sketch's error, so a file without
    repeats is never flagged.
    """
    key = empty_to_null("isrc")
    per_file = feed.song_feed(spark, tables_dir).groupBy("delivery_id").agg(
        F.count(key).alias("keyed_lines"),
        _estimate(key, KEY_CHECK_LG_K).alias("estimated_distinct_keys"),
    )
    flag = F.col("estimated_distinct_keys") < F.col("keyed_lines") * F.lit(1.0 - tolerance)
    return per_file.select("delivery_id", "keyed_lines", "estimated_distinct_keys", flag.alias("likely_repeated"))


def approx_play_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: exact row count and approximate p50, p90, p99 of total plays."""
    views = views_frame(spark, tables_dir)
    q = F.percentile_approx("cm_total_views", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_date = views.groupBy("closing_date").agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
    return per_date.select(
        "closing_date",
        "row_count",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


# Items that the frequent-items sketch of a run date follows.  Its counts are off by at most
# 3.5 lines in every 4/3 of these: 0.17 %.
TRACKED_ARTISTS = 1536
# More artists than this cannot each hold half a percent.
MOST_ARTISTS = 200


def approx_top_artists(spark: SparkSession, tables_dir: str, report_share: float = 0.0075) -> DataFrame:
    """Per snapshot: artists holding a large share of the lines that name one.

    One pass: each task keeps a frequent-items sketch of bounded size per run date,
    and the sketches are merged.  Their error lets ``report_share``, midway between the
    1 % that must be reported and the 0.5 % that must not, tell the two apart.
    """
    lines = feed.current_lines(spark, tables_dir).select("run_date", empty_to_null("artist").alias("artist")).where("artist IS NOT NULL")
    top = F.expr(f"approx_top_k(artist, {MOST_ARTISTS}, {TRACKED_ARTISTS})")
    per_date = lines.groupBy("run_date").agg(F.count(F.lit(1)).alias("_total"), top.alias("_top"))
    found = per_date.select("run_date", "_total", F.inline("_top"))
    return found.select("run_date", F.col("item").alias("artist"), (F.col("count") / F.col("_total")).alias("estimated_share")).where(
        F.col("estimated_share") >= report_share
    )
