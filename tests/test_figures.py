"""The figures table: reloads, balances, and distances between files."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from layerkit.operators.transforms import running_totals
from layerkit.plans import songs
from layerkit.plans.figures import RAW_FIGURES, distribution_distances, figure_rows, load_figures


def raw_rows(spark, values: dict[str, list]):
    """Made-up raw rows: each value stands in the TikTok views of a row of its date."""
    rows = [(day, f"s{i}", v) for day, texts in values.items() for i, v in enumerate(texts)]
    df = spark.createDataFrame(rows, "closing_date string, cr_isrc_id string, cr_tiktok_views string")
    return df.select("*", *[F.lit(None).cast("string").alias(c) for c in songs.RAW_BUSINESS_COLUMNS if c not in df.columns])


def stored_values(spark, path: str, column: str):
    return sorted((r["closing_date"], r[column]) for r in spark.read.parquet(path).select(F.col("closing_date").cast("string"), column).collect())


def test_a_reload_replaces_only_its_dates(spark, warehouse):
    first = {"2024-05-01": ["1,000", "1.2K", " ", None], "2024-05-02": ["7", "N/A"], "2024-05-03": ["5"]}
    balance = load_figures(raw_rows(spark, first), warehouse).collect()
    assert len(balance) == 3 * len(RAW_FIGURES) and all(r.raw_rows == r.loaded + r.rejected + r.missing for r in balance)
    assert stored_values(spark, f"{warehouse}/figures", "cm_value") == [("2024-05-01", 1000), ("2024-05-02", 7), ("2024-05-03", 5)]
    assert stored_values(spark, f"{warehouse}/rejected_figures", "value") == [("2024-05-01", "1.2K"), ("2024-05-02", "N/A")]
    # The first date now parses whole; the third has lost its only figure.
    load_figures(raw_rows(spark, {"2024-05-01": ["1,200"], "2024-05-03": [""]}), warehouse)
    assert stored_values(spark, f"{warehouse}/figures", "cm_value") == [("2024-05-01", 1200), ("2024-05-02", 7)]
    assert stored_values(spark, f"{warehouse}/rejected_figures", "value") == [("2024-05-02", "N/A")]


def test_running_totals_of_a_group_that_spans_tasks(spark):
    draw = random.Random(3)
    rows = [("large" if i % 5 else "small", i, draw.randint(-9, 9)) for i in range(4000)]
    got = {(r.g, r.at): r.n for r in running_totals(spark.createDataFrame(rows, "g string, at long, n long"), ["g"], ["at"], ["n"]).collect()}
    sums, expected = {}, {}
    for g, at, n in rows:
        sums[g] = expected[g, at] = sums.get(g, 0) + n
    assert got == expected


def test_distances_between_files(spark):
    counts = [(1, "f", 1, 2), (1, "f", 9, 2), (2, "f", 1, 1), (2, "f", 9, 1), (3, "f", 5, 4), (4, "g", 5, 1)]
    values = spark.createDataFrame(counts, "delivery_id long, column_name string, value long, n long")
    files = spark.createDataFrame([(1, None, 2), (2, 1, 3), (3, 2, 4), (4, 3, None)], "delivery_id long, previous_delivery_id long, next_delivery_id long")
    got = {(r.file, r.column_name): (r.value_count, r.previous_value_count, r.distance) for r in distribution_distances(values, files).collect()}
    assert got[2, "f"] == (2, 4, 0.0) and got[3, "f"] == (4, 2, 0.5) and got[4, "f"] == (0, 4, None) and got[4, "g"] == (1, 0, None)


def test_distances_of_values_in_many_ranges(spark):
    # Three files of 2000 values, the last with every value doubled; half the first file's values are equal.
    value = "CASE WHEN id % 3 = 0 AND id % 2 = 0 THEN 500 ELSE id * 7919 % 1009 * IF(id % 3 = 2, 2, 1) END AS value"
    values = spark.range(6000).selectExpr("id % 3 AS delivery_id", "'f' AS column_name", value, "1L AS n")
    files = spark.createDataFrame([(0, None, 1), (1, 0, 2), (2, 1, None)], "delivery_id long, previous_delivery_id long, next_delivery_id long")
    found = distribution_distances(values, files)
    # The values are ordered as they are read, without being written first.
    assert "Range (" in found._jdf.queryExecution().executedPlan().toString()
    got = {r.file: (r.value_count, r.previous_value_count, r.distance) for r in found.collect()}
    of = {k: [r.value for r in values.where(f"delivery_id = {k}").collect()] for k in range(3)}
    share = lambda k, x: sum(v <= x for v in of[k]) / 2000
    for k in (1, 2):
        assert got[k][:2] == (2000, 2000)
        assert abs(got[k][2] - max(abs(share(k, x) - share(k - 1, x)) for x in {*of[k], *of[k - 1]})) < 1e-12


def test_values_are_sorted_once(spark):
    values = spark.createDataFrame([(1, "f", 1, 2), (2, "f", 1, 1)], "delivery_id long, column_name string, value long, n long")
    files = spark.createDataFrame([(1, None, 2), (2, 1, None)], "delivery_id long, previous_delivery_id long, next_delivery_id long")
    plan = distribution_distances(values, files)._jdf.queryExecution().executedPlan().toString()
    # Nothing is sorted between the running totals and the partial aggregate that reads them.
    between = plan.split("SortAggregate(")[-1].split("Window [")
    assert len(between) == 2 and "Sort [" not in between[0] and "Sort [" in between[1]


def test_figures_are_parsed_once(spark):
    rows = figure_rows(raw_rows(spark, {"2024-05-01": ["1,000"]}), {"cr_tiktok_views": "tiktok_views"}, "closing_date")
    assert rows.where("value IS NOT NULL")._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
