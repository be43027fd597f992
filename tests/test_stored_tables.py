"""Reports on tables as they are stored: reconciliations and contract drift."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from layerkit.plans import contract_jobs
from layerkit.sources import feed


def test_drift_report_names_the_stored_type(spark, data_root, tmp_path):
    # Made up for the test: the feed with one column stored as a number and one more column.
    for name in feed.TABLES:
        table = feed.read_table(spark, f"{data_root}/sf0.001", name)
        if name == "song_feed":
            table = table.withColumn("track_score", F.col("track_score").try_cast("double")).withColumn("note", F.lit("x"))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    report = contract_jobs.contract_drift_report(spark, str(tmp_path)).where("contract_table = 'staging' AND status <> 'ok'")
    assert {(r["column_name"], r["actual_type"], r["status"]) for r in report.collect()} == {
        ("track_score", "double", "type_mismatch"),
        ("note", "string", "extra"),
    }
