"""Made-up feed with an unparseable counted figure: views loads refuse that date only."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from layerkit.plans import loads, songs

UTC = dt.timezone.utc


def _at(day, hour):
    return dt.datetime(2024, 5, day, hour, tzinfo=UTC)


@pytest.fixture()
def feed_folder(tmp_path):
    # Invented deliveries: 2024-05-02 carries 'N/A' in a counted figure; 2024-05-03 is clean.
    lines = []
    for delivery, run_date, day, bad in ((1, "2024-05-02", 3, True), (2, "2024-05-03", 4, False)):
        for i in range(4):
            line = {c: None for c in songs.FEED_COLUMNS}
            line.update(isrc=f"ZZ{delivery}{i:09d}", spotify_streams="N/A" if bad and i == 2 else f"{1000 + i:,}")
            lines.append({"run_date": run_date, "delivery_id": delivery, "received_at": _at(day, 1), **line})
    schema = pa.schema(
        [("run_date", pa.string()), ("delivery_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC"))]
        + [(c, pa.string()) for c in songs.FEED_COLUMNS]
    )
    feed = pa.Table.from_pylist(lines, schema=schema)
    pq.write_table(feed, tmp_path / "song_feed.parquet", coerce_timestamps="us")
    deliveries = [
        {"delivery_id": 1, "run_date": "2024-05-02", "file_name": "song_data_2024-05-02.csv", "received_at": _at(3, 1)},
        {"delivery_id": 2, "run_date": "2024-05-03", "file_name": "song_data_2024-05-03.csv", "received_at": _at(4, 1)},
    ]
    pq.write_table(pa.Table.from_pylist(deliveries), tmp_path / "feed_deliveries.parquet", coerce_timestamps="us")
    requested = [
        {"run_id": 1, "job": "raw", "run_date": "2024-05-02", "requested_at": _at(3, 2)},
        {"run_id": 2, "job": "views", "run_date": "2024-05-02", "requested_at": _at(3, 3)},
        {"run_id": 3, "job": "main", "run_date": "2024-05-02", "requested_at": _at(3, 4)},
        {"run_id": 4, "job": "views", "run_date": "2024-05-03", "requested_at": _at(4, 2)},
        {"run_id": 5, "job": "raw", "run_date": "2024-05-03", "requested_at": _at(4, 3)},
        {"run_id": 6, "job": "views", "run_date": "2024-05-03", "requested_at": _at(4, 4)},
    ]
    pq.write_table(pa.Table.from_pylist(requested), tmp_path / "load_runs.parquet", coerce_timestamps="us")
    return str(tmp_path)


def test_gated_load_skips_views_of_the_bad_date(spark, feed_folder, tmp_path):
    report = {r["run_date"]: tuple(r)[1:] for r in loads.load_all_dates_gated(spark, feed_folder, warehouse=str(tmp_path / "wh")).collect()}
    assert report == {
        "2024-05-02": (True, None, 4, 4, 0),
        "2024-05-03": (True, None, 4, 4, 4),
    }


def test_views_build_for_the_bad_date_fails(spark, feed_folder, tmp_path):
    with pytest.raises(Exception, match="unparseable counter"):
        loads.build_views_for_date(spark, feed_folder, run_date="2024-05-02", warehouse=str(tmp_path / "wh")).collect()


def test_feed_columns_are_read_as_text_whatever_their_stored_type(spark, tmp_path):
    from layerkit.sources import feed

    # Made-up file: an all-empty column stored NULL-typed and a flag stored as an integer.
    rows = [{"run_date": "2024-05-02", "delivery_id": 1, "received_at": _at(3, 1), "isrc": "ZZ1", "track": None, "explicit_track": 1}]
    table = pa.Table.from_pylist(rows)
    for c in songs.FEED_COLUMNS:
        if c not in table.column_names:
            table = table.append_column(c, pa.nulls(1))
    pq.write_table(table.select(songs.FEED_ALL_COLUMNS), tmp_path / "song_feed.parquet", coerce_timestamps="us")
    lines = feed.song_feed(spark, str(tmp_path))
    assert {t for c, t in lines.dtypes if c in songs.FEED_COLUMNS} == {"string"}
    raw = songs.build_raw(lines, audit_at=_at(5, 0)).collect()[0]
    assert (raw["cr_isrc_id"], raw["cr_track_name"], raw["cr_explicit_content"]) == ("ZZ1", None, "1")
