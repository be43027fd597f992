"""Stops and restarts: backfills, replays and streams end where an uninterrupted run ends."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import compare
from layerkit.plans import layers, loads
from layerkit.streaming import deliveries


def rows(df):
    return compare.normalise(compare.spark_rows(df))


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_backfill_restart_after_a_stop(spark, small, tmp_path, monkeypatch):
    expected = rows(layers.raw_frame(spark, small))
    base = str(tmp_path / "wh")
    real_write = loads.write_layer
    calls = {"n": 0}

    def stop_on_third(df, layer, path):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("stopped")
        real_write(df, layer, path)

    monkeypatch.setattr(loads, "write_layer", stop_on_third)
    with pytest.raises(RuntimeError, match="stopped"):
        loads.restart_interrupted_backfill(spark, small, warehouse=base, dates_per_job=4)
    monkeypatch.setattr(loads, "write_layer", real_write)
    committed = loads._committed_dates(spark, base + "/_committed_dates")
    assert len(committed) == 8
    # A stopped write may also leave a partial file in a pending date's partition.
    pending = sorted(set(r[29] for r in expected) - committed)[0]
    part_dir = os.path.join(base, "raw", f"closing_date={pending}")
    os.makedirs(part_dir, exist_ok=True)
    with open(os.path.join(part_dir, "part-partial.avro"), "wb") as fh:
        fh.write(b"")
    result = loads.restart_interrupted_backfill(spark, small, warehouse=base, dates_per_job=4)
    assert rows(result) == expected
    again = loads.restart_interrupted_backfill(spark, small, warehouse=base, dates_per_job=4)
    assert rows(again) == expected


def _landing(tmp_path, small):
    """Split the feed into one Parquet file per delivery, in arrival order (test input)."""
    table = pq.read_table(f"{small}/song_feed.parquet")
    arrivals = sorted({(r["received_at"], r["delivery_id"]) for r in table.select(["received_at", "delivery_id"]).to_pylist()})
    folder = tmp_path / "landing"
    folder.mkdir()
    files = []
    for i, (_, delivery) in enumerate(arrivals):
        part = table.filter(pc.equal(table["delivery_id"], delivery))
        files.append((folder / f"delivery-{i:03d}.parquet", part))
    return folder, files


def _drop(files, upto):
    for path, part in files[:upto]:
        if not path.exists():
            pq.write_table(part, path)
            time.sleep(0.01)


@pytest.mark.parametrize(
    "job,name",
    [
        (deliveries.stream_deliveries_to_raw, "stream_deliveries_to_raw"),
        (deliveries.stream_delivery_monitor, "stream_delivery_monitor"),
        (deliveries.stream_song_latest_plays, "stream_song_latest_plays"),
    ],
)
def test_stream_resumes_without_loss_or_duplicates(spark, small, tmp_path, job, name):
    folder, files = _landing(tmp_path, small)
    base = str(tmp_path / "wh")
    _drop(files, len(files) // 2)
    job(spark, small, warehouse=base, source=str(folder), files_per_batch=3)
    _drop(files, len(files))
    result = job(spark, small, warehouse=base, source=str(folder), files_per_batch=3)
    con = compare.duck(small)
    problem = compare.diff(result, con, getattr(deliveries, name.upper() + "_SQL"))
    assert problem is None, problem


def _split_delivery(tmp_path, small):
    """One delivery's lines dealt over two files that arrive in different batches (test input)."""
    folder, files = _landing(tmp_path, small)
    path, part = files[-1]
    half = part.num_rows // 2
    for i, rows in enumerate((part.slice(0, half), part.slice(half))):
        pq.write_table(rows, path.with_name(f"part-{i}.parquet"))
        time.sleep(0.05)
    return folder, part


def test_delivery_spread_over_batches_is_complete(spark, small, tmp_path):
    folder, part = _split_delivery(tmp_path, small)
    base = str(tmp_path / "wh")
    raw = deliveries.stream_deliveries_to_raw(spark, small, warehouse=base + "1", source=str(folder), files_per_batch=1)
    assert raw.count() == part.num_rows
    monitor = deliveries.stream_delivery_monitor(spark, small, warehouse=base + "2", source=str(folder), files_per_batch=1)
    assert [r["line_count"] for r in monitor.collect()] == [part.num_rows]
    plays = deliveries.stream_song_latest_plays(spark, small, warehouse=base + "3", source=str(folder), files_per_batch=1)
    whole = deliveries.stream_song_latest_plays(spark, small, warehouse=base + "4", source=str(folder))
    assert sorted(map(tuple, plays.collect())) == sorted(map(tuple, whole.collect()))


def test_lines_load_under_their_delivery_whatever_date_they_carry(spark, small, tmp_path):
    folder, files = _landing(tmp_path, small)
    path, part = files[0]
    # Made up for the test: every line is stamped with a day that no delivery has.
    column = part.schema.get_field_index("run_date")
    pq.write_table(part.set_column(column, "run_date", [["2031-01-01"] * part.num_rows]), path)
    raw = deliveries.stream_deliveries_to_raw(spark, small, warehouse=str(tmp_path / "wh"), source=str(folder))
    delivery = part["delivery_id"][0].as_py()
    sent = spark.read.parquet(f"{small}/feed_deliveries.parquet").where(f"delivery_id = {delivery}").first()
    assert {tuple(r) for r in raw.select("closing_date", "audit_date").distinct().collect()} == {(sent.run_date, sent.received_at)}


def test_a_batch_writes_only_the_buckets_that_it_touches(spark, small, tmp_path):
    folder, files = _landing(tmp_path, small)
    path, part = files[-1]
    base = tmp_path / "wh"
    run = lambda: deliveries.stream_song_latest_plays(spark, small, warehouse=str(base), source=str(folder), files_per_batch=1)
    _drop(files, len(files) - 1)
    run()
    before = {p: p.stat().st_mtime_ns for p in base.glob("state/*/bucket=*/*.parquet")}
    keyed = [i for i, code in enumerate(part["isrc"].to_pylist()) if code]
    pq.write_table(part.take(keyed[:2]), path)
    expected = run()
    codes = {part["isrc"][i].as_py() for i in keyed[:2]}
    after = {p: p.stat().st_mtime_ns for p in base.glob("state/*/bucket=*/*.parquet")}
    assert before.items() <= after.items()
    assert 1 <= len({p.parent.name for p in after.keys() - before.keys()}) <= len(codes)
    assert run().count() == expected.count() and len(list(base.glob("state/*/bucket=*/*.parquet"))) == len(after)


def test_empty_resend_reports_no_rows(spark, small, tmp_path):
    from datetime import datetime

    from layerkit.plans import loads
    from layerkit.sources import feed

    base, date = str(tmp_path / "wh"), "2024-05-21"
    assert loads.load_raw_for_date(spark, small, date, warehouse=base).count() > 0
    later = tmp_path / "later"
    feed.song_feed(spark, small).write.parquet(f"{later}/song_feed.parquet")
    sent = feed.feed_deliveries(spark, small)
    # A made-up header-only file that replaces the date's earlier one.
    row = [(10**6, date, f"song_data_{date}.csv", datetime(2025, 1, 1))]
    sent.unionByName(spark.createDataFrame(row, "delivery_id long, run_date string, file_name string, received_at timestamp")).write.parquet(
        f"{later}/feed_deliveries.parquet"
    )
    assert loads.load_raw_for_date(spark, str(later), date, warehouse=base).count() == 0
    loads.load_all_dates_gated(spark, small, warehouse=base)
    report = {r["run_date"]: r for r in loads.load_all_dates_gated(spark, str(later), warehouse=base).collect()}
    assert not report[date]["gate_passed"] and report[date]["raw_rows"] == report[date]["views_rows"] == 0
