"""Physical plans: the load builds stay narrow, filters and pruning reach the scans."""

from __future__ import annotations

import datetime as dt


from layerkit.plans import songs
from layerkit.plans.layers import read_layer, write_layer
from layerkit.sources import feed

AUDIT = dt.datetime(2024, 6, 1, 12, 0, tzinfo=dt.timezone.utc)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_builds_have_no_shuffle_and_no_python(spark, data_root, tmp_path):
    lines = feed.song_feed(spark, f"{data_root}/sf0.001")
    raw = songs.build_raw(lines, audit_at=AUDIT)
    path = str(tmp_path / "raw")
    write_layer(raw, "raw", path)
    stored = read_layer(spark, "raw", path)
    for df in (raw, songs.build_main(stored, as_of=dt.date(2024, 6, 1), audit_at=AUDIT), songs.build_views(stored, audit_at=AUDIT)):
        text = plan(df)
        assert "Exchange" not in text
        assert "EvalPython" not in text


def test_snapshot_filter_prunes_partitions_and_columns(spark, data_root, tmp_path):
    lines = feed.song_feed(spark, f"{data_root}/sf0.001")
    path = str(tmp_path / "raw")
    write_layer(songs.build_raw(lines, audit_at=AUDIT), "raw", path)
    views = songs.build_views(songs.filter_snapshot(read_layer(spark, "raw", path), "2024-05-21"), audit_at=AUDIT)
    text = plan(views)
    assert "PartitionFilters: [isnotnull(closing_date" in text and "2024-05-21" in text
    assert "cr_track_name" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_gate_reads_the_feed_once(spark, data_root):
    from layerkit.plans.gates import validate_staging_feed

    text = plan(validate_staging_feed(spark, f"{data_root}/sf0.001"))
    assert text.count("song_feed.parquet") == 1


def test_current_lines_broadcast_the_delivery_list(spark, data_root):
    text = plan(feed.current_lines(spark, f"{data_root}/sf0.001").select("isrc"))
    assert "BroadcastHashJoin" in text
    scan = [line for line in text.split("\n") if "song_feed.parquet" in line][0]
    assert "track" not in scan.split("ReadSchema:")[1]


def test_feed_partitioned_by_delivery_is_pruned_to_current_files(spark, data_root, tmp_path):
    import shutil

    folder = tmp_path / "feed"
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/song_feed.parquet").write.partitionBy("delivery_id").parquet(str(folder / "song_feed.parquet"))
    shutil.copy(f"{source}/feed_deliveries.parquet", folder / "feed_deliveries.parquet")
    lines = feed.current_lines(spark, str(folder))
    assert "dynamicpruningexpression(" in plan(lines)
    assert lines.count() == feed.current_lines(spark, source).count()
