"""Distributed ranking against a brute-force ranking of a skewed made-up table."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from layerkit.operators.transforms import dedup_by_key, positions_within_groups, top_n_per_group


def skewed(spark):
    # One hot group holds most rows; ties on the count are broken by the key.
    rows = [(1, f"k{i:04d}", i % 7) for i in range(3000)] + [(g, f"k{i:02d}", i % 3) for g in (2, 3) for i in range(40)]
    rows += [(4, "solo", 1)]
    return spark.createDataFrame(rows, "g long, k string, c long")


def brute(df, n=None):
    w = Window.partitionBy("g").orderBy(F.desc("c"), F.asc("k"))
    out = df.withColumn("pos", F.row_number().over(w))
    if n is not None:
        out = out.where(F.col("pos") <= n)
    return sorted(tuple(r) for r in out.select("g", "k", "c", "pos").collect())


def test_positions_match_a_window(spark):
    df = skewed(spark)
    got = positions_within_groups(df, ["g"], [F.desc("c"), F.asc("k")], "pos")
    assert sorted(tuple(r) for r in got.select("g", "k", "c", "pos").collect()) == brute(df)


def test_top_n_matches_a_window(spark):
    df = skewed(spark)
    got = top_n_per_group(df, ["g"], [F.desc("c"), F.asc("k")], 20, rank_col="pos", salt_cols=["k"], buckets=5)
    assert sorted(tuple(r) for r in got.select("g", "k", "c", "pos").collect()) == brute(df, 20)


def test_dedup_keeps_one_whole_row_per_key(spark):
    rows = [("a", 2, "x"), ("a", 1, "y"), ("a", 1, None), ("b", 5, "z"), ("b", 5, "z")]
    df = spark.createDataFrame(rows, "k string, n long, t string")
    got = sorted(tuple(r) for r in dedup_by_key(df, ["k"], order_by=["n", "t"]).collect())
    assert got == [("a", 1, None), ("b", 5, "z")]
    assert dedup_by_key(df, ["k"]).count() == 2
