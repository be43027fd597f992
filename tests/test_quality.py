"""Staging gate, reconciliation and contract checks on small built tables."""

from __future__ import annotations

import pytest

from layerkit.operators import contracts as C


CONTRACT = [
    C.ColumnContract("id", 1, "string", required=True, is_key=True),
    C.ColumnContract("n", 2, "bigint"),
    C.ColumnContract("closing_date", 3, "string", required=True, is_partition=True),
]


def test_conform_casts_orders_and_is_idempotent(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2024, 5, 2), 7, "a", "x")], "closing_date date, n int, id string, extra string")
    once = C.conform_to_contract(df, CONTRACT)
    assert once.columns == ["id", "n", "closing_date"]
    assert [f.dataType.simpleString() for f in once.schema.fields] == ["string", "bigint", "string"]
    assert once.collect()[0]["closing_date"] == "2024-05-02"
    assert C.conform_to_contract(once, CONTRACT).collect() == once.collect()


def test_conform_names_every_missing_column(spark):
    df = spark.createDataFrame([(1,)], "n int")
    with pytest.raises(C.ContractError, match="id, closing_date"):
        C.conform_to_contract(df, CONTRACT)


def test_required_column_nulls(spark):
    df = spark.createDataFrame([("a", 1, "d"), (None, 2, "d")], "id string, n long, closing_date string")
    rows = {r["column_name"]: r["violations"] for r in C.required_column_nulls(df, "t", CONTRACT).collect()}
    assert rows == {"id": 1, "closing_date": 0}


def test_contract_tables_load(spark, data_root):
    from layerkit.sources import feed

    contracts = C.load_contracts(feed.table_contracts(spark, f"{data_root}/sf0.001"))
    assert set(contracts) == {"staging", "raw", "main", "views"}
    assert [c.name for c in contracts["views"]][:3] == ["cm_song_id", "cm_gloval_rank", "cm_total_views"]


def test_drift_report_flags_each_status(spark):
    declared = spark.createDataFrame(
        [("t", "a", 1, "string"), ("t", "b", 2, "bigint"), ("t", "c", 3, "date"), ("t", "gone", 4, "string")],
        "contract_table string, column_name string, position int, data_type string",
    )
    actual = C.actual_columns(spark, "t", spark.createDataFrame([], "a string, c date, b string, new int").schema)
    status = {r["column_name"]: r["status"] for r in C.drift_report(declared, actual).collect()}
    assert status == {"a": "ok", "b": "type_mismatch", "c": "position_mismatch", "gone": "missing", "new": "extra"}


def test_quarantine_split_writes_both_tables(spark, data_root, tmp_path):
    from layerkit.plans import gates
    from layerkit.plans.layers import read_layer

    wh = str(tmp_path / "wh")
    rows = gates.quarantine_bad_feed_rows(spark, f"{data_root}/odd", warehouse=wh)
    reasons = {r[0]: r[1] for r in rows.groupBy("reason").count().collect()}
    assert read_layer(spark, "raw", f"{wh}/raw").count() == reasons[None]
    quarantined = spark.read.parquet(f"{wh}/quarantine")
    assert quarantined.count() == sum(n for r, n in reasons.items() if r is not None)
    assert set(reasons) - {None} <= set(gates.QUARANTINE_REASONS)
