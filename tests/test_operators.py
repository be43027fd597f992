"""Small operators of the pipeline on tables built in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from layerkit.functions import as_of_date, epoch_seconds, parse_date
from layerkit.operators import transforms as T
from layerkit.sources.files import read_avro, read_csv_inferred, read_parquet, write_avro, write_parquet


def test_rename_project_and_stamps(spark):
    df = spark.createDataFrame([("x", "1")], "`Album Name` string, `All Time Rank` string")
    out = T.map_columns(df, {"Album Name": "cr_album_name", "All Time Rank": "cr_gloval_rank"})
    out = T.stamp_audit_date(T.stamp_closing_date(out, "2024-06-01"), dt.datetime(2024, 6, 1, 12, tzinfo=dt.timezone.utc))
    out = T.project_columns(out, ["closing_date", "cr_gloval_rank", "audit_date"])
    row = out.collect()[0]
    assert out.columns == ["closing_date", "cr_gloval_rank", "audit_date"]
    assert (row["closing_date"], row["cr_gloval_rank"]) == ("2024-06-01", "1")
    assert row["audit_date"] == dt.datetime(2024, 6, 1, 12)


def test_counts_frequencies_and_top_keys(spark):
    df = spark.createDataFrame([(k,) for k in ["b", "a", "b", "c", "a", "b", None]], "k string")
    assert T.row_count(df).collect()[0][0] == 7
    ordered = [tuple(r) for r in T.sort_by_frequency(T.key_frequencies(df, ["k"]), ["k"]).collect()]
    assert ordered == [("b", 3), ("a", 2), (None, 1), ("c", 1)]
    assert [tuple(r) for r in T.top_keys(df, ["k"], n=2).collect()] == [("b", 3), ("a", 2)]
    assert T.filter_not_null(df, ["k"]).count() == 6


def test_date_helpers(spark):
    df = spark.createDataFrame([("2024-06-01",), ("1969-12-31",), ("bad",)], "s string")
    got = [tuple(r) for r in df.select(parse_date("s"), epoch_seconds(parse_date("s"))).collect()]
    assert got == [(dt.date(2024, 6, 1), 1717200000), (dt.date(1969, 12, 31), -86400), (None, None)]
    assert spark.range(1).select(as_of_date("2024-06-01")).collect()[0][0] == dt.date(2024, 6, 1)


def test_storage_round_trips_and_save_modes(spark, tmp_path):
    df = spark.createDataFrame([("a", "2024-06-01"), ("b", "2024-06-02")], "k string, closing_date string")
    avro, parquet = str(tmp_path / "a"), str(tmp_path / "p")
    write_avro(df, avro)
    write_parquet(df, parquet)
    schema = "k string, closing_date string"
    assert sorted(tuple(r) for r in read_avro(spark, avro, spark.createDataFrame([], schema).schema).collect()) == [
        ("a", "2024-06-01"),
        ("b", "2024-06-02"),
    ]
    discovered = read_parquet(spark, parquet)
    assert dict(discovered.dtypes)["closing_date"] == "date"
    with pytest.raises(Exception):
        write_parquet(df, parquet, mode="errorifexists")


def test_inferred_reader_merges_leading_zero_keys(spark, tmp_path):
    path = tmp_path / "keys.csv"
    path.write_text("ISRC,n\n007,1\n7,2\n")
    df = read_csv_inferred(spark, str(path))
    assert dict(df.dtypes)["ISRC"] == "int"
    assert df.select(F.count_distinct("ISRC")).collect()[0][0] == 1
