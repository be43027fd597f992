"""Approximate reports stay inside their stated error bounds against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from layerkit.plans import estimates
from layerkit.plans.layers import views_frame
from layerkit.sources import feed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_songs_within_five_percent(spark, tables):
    exact = {
        r[0]: r[1]
        for r in feed.current_lines(spark, tables)
        .groupBy("run_date")
        .agg(F.count_distinct(F.nullif("isrc", F.lit(""))))
        .collect()
    }
    for r in estimates.approx_distinct_songs_per_date(spark, tables).collect():
        assert abs(r["estimated_songs"] - exact[r["run_date"]]) <= 0.05 * exact[r["run_date"]]


def test_key_uniqueness_flags(spark, tables):
    lines = feed.song_feed(spark, tables).withColumn("k", F.nullif("isrc", F.lit("")))
    exact = {r[0]: (r[1], r[2]) for r in lines.groupBy("delivery_id").agg(F.count("k"), F.count_distinct("k")).collect()}
    for r in estimates.approx_key_uniqueness_check(spark, tables).collect():
        keyed, distinct = exact[r["delivery_id"]]
        assert r["keyed_lines"] == keyed
        assert abs(r["estimated_distinct_keys"] - distinct) <= 0.02 * distinct
        if keyed == distinct:
            assert not r["likely_repeated"]


def test_quantiles_within_rank_error(spark, tables):
    views = views_frame(spark, tables)
    values = {}
    for r in views.select("closing_date", "cm_total_views").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in estimates.approx_play_quantiles(spark, tables).collect():
        vs = values[r["closing_date"]]
        n = len(vs)
        assert r["row_count"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vs
            assert sum(x < v for x in vs) <= (q + 0.01) * n
            assert sum(x <= v for x in vs) >= (q - 0.01) * n


def test_top_artists_bounds(spark, tables):
    check_top_artists(spark, tables)


def test_empty_artists_are_no_artists(spark, data_root, tmp_path):
    """A fifth of the lines get an empty artist, made up for the test."""
    source = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{source}/song_feed.parquet")
    artist = F.when(F.pmod(F.xxhash64("isrc", "track"), F.lit(5)) == 0, "").otherwise(F.col("artist"))
    lines.withColumn("artist", artist).write.parquet(f"{tmp_path}/song_feed.parquet")
    spark.read.parquet(f"{source}/feed_deliveries.parquet").write.parquet(f"{tmp_path}/feed_deliveries.parquet")
    check_top_artists(spark, str(tmp_path))


def check_top_artists(spark, tables):
    lines = feed.current_lines(spark, tables).where("artist <> ''")
    per = lines.groupBy("run_date", "artist").count()
    tot = {r[0]: r[1] for r in lines.groupBy("run_date").count().collect()}
    true = {(r[0], r[1]): r[2] / tot[r[0]] for r in per.collect()}
    got = {(r[0], r[1]): r[2] for r in estimates.approx_top_artists(spark, tables).collect()}
    for key, share in true.items():
        if share >= 0.01:
            assert key in got
        if share < 0.005:
            assert key not in got
    for key, est in got.items():
        assert abs(est - true[key]) <= 0.0025
