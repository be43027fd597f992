"""One run date end to end from made-up staging files on disk."""

from __future__ import annotations

import datetime as dt

import pytest
from layerkit.plans.layers import read_layer
from layerkit.plans.pipeline import load_date_from_staging
from test_layers import EDGE_FEED, write_csv

AS_OF = dt.date(2024, 6, 1)
AUDIT = dt.datetime(2024, 6, 1, 12, 0, tzinfo=dt.timezone.utc)


def _counts(spark, wh, layer):
    return {r[0]: r[1] for r in read_layer(spark, layer, f"{wh}/{layer}").groupBy("closing_date").count().collect()}


def test_two_dates_then_a_rerun(spark, tmp_path):
    wh = str(tmp_path / "wh")
    first = write_csv(tmp_path / "song_data_2024-06-01.csv", EDGE_FEED)
    report = load_date_from_staging(spark, first, "2024-06-01", wh, as_of=AS_OF, audit_at=AUDIT).collect()
    assert {(r["check_name"], r["source_rows"], r["target_rows"], r["passed"]) for r in report} == {
        ("staging_raw", 5, 5, True),
        ("raw_main", 5, 5, True),
        ("raw_views", 5, 5, True),
    }
    second = write_csv(tmp_path / "song_data_2024-06-02.csv", EDGE_FEED[:3])
    load_date_from_staging(spark, second, "2024-06-02", wh, as_of=AS_OF, audit_at=AUDIT)
    rerun = write_csv(tmp_path / "song_data_2024-06-01b.csv", EDGE_FEED[1:4])
    load_date_from_staging(spark, rerun, "2024-06-01", wh, as_of=AS_OF, audit_at=AUDIT)
    for layer in ("raw", "main", "views"):
        assert _counts(spark, wh, layer) == {"2024-06-01": 3, "2024-06-02": 3}
