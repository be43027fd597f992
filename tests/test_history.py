"""Current-state upserts and versioned history, merged in pieces and all at once."""

from __future__ import annotations

import random

from layerkit.operators import history as H

ATTRS = ["name", "album"]
SCHEMA = "song string, day string, name string, album string"

# Made-up snapshots: s1 changes name on day 3 and back on day 4; s2 disagrees with itself on day 2.
ROWS = [
    ("s1", "2024-05-01", "A", "X"),
    ("s1", "2024-05-02", "A", "X"),
    ("s1", "2024-05-03", "B", "X"),
    ("s1", "2024-05-05", "A", "X"),
    ("s2", "2024-05-01", "C", None),
    ("s2", "2024-05-02", "C", None),
    ("s2", "2024-05-02", "D", None),
    ("s2", "2024-05-04", "C", None),
    ("s3", "2024-05-04", "E", "Y"),
]
DAYS = sorted({r[1] for r in ROWS})


def _snapshot(spark, day):
    return spark.createDataFrame([r for r in ROWS if r[1] == day], SCHEMA)


def _table(df):
    return sorted(tuple(r) for r in df.collect())


def test_current_merge_is_order_free_and_idempotent(spark):
    empty = H.snapshot_state(spark.createDataFrame([], SCHEMA), "song", "day", ATTRS)
    at_once = H.merge_current(empty, H.snapshot_state(spark.createDataFrame(ROWS, SCHEMA), "song", "day", ATTRS), "song")
    order = DAYS + [DAYS[1]]
    random.Random(7).shuffle(order)
    state = empty
    for day in order:
        state = H.merge_current(state, H.snapshot_state(_snapshot(spark, day), "song", "day", ATTRS), "song")
    a, b = _table(H.current_view(at_once, "song", ATTRS)), _table(H.current_view(state, "song", ATTRS))
    assert a == b
    s1 = [r for r in a if r[0] == "s1"][0]
    assert s1 == ("s1", "2024-05-01", "2024-05-05", 4, "A", "X")


def test_history_versions(spark):
    daily = H.consistent_daily_attributes(spark.createDataFrame(ROWS, SCHEMA), "song", "day", ATTRS)
    got = _table(H.build_versions(daily, "song", "day", ATTRS))
    assert got == [
        ("s1", "2024-05-01", "2024-05-02", False, "A", "X"),
        ("s1", "2024-05-03", "2024-05-04", False, "B", "X"),
        ("s1", "2024-05-05", None, True, "A", "X"),
        ("s2", "2024-05-01", None, True, "C", None),
        ("s3", "2024-05-04", None, True, "E", "Y"),
    ]


def test_incremental_history_equals_batch(spark):
    everything = H.consistent_daily_attributes(spark.createDataFrame(ROWS, SCHEMA), "song", "day", ATTRS)
    batch = _table(H.build_versions(everything, "song", "day", ATTRS))
    history = H.build_versions(everything.where("day = '2024-05-01'"), "song", "day", ATTRS)
    for day in DAYS[1:]:
        snap = everything.where(f"day = '{day}'")
        history = H.merge_history(history, snap, "song", "day", ATTRS)
    assert _table(history.select("song", "valid_from", "valid_to", "is_current", *ATTRS)) == batch


def test_history_merge_sends_no_table_to_every_task(spark):
    daily = H.consistent_daily_attributes(spark.createDataFrame(ROWS, SCHEMA), "song", "day", ATTRS)
    history = H.build_versions(daily.where(f"day = '{DAYS[0]}'"), "song", "day", ATTRS)
    merged = H.merge_history(history, daily.where(f"day = '{DAYS[1]}'"), "song", "day", ATTRS)
    merged.collect()
    assert "Join" not in merged._jdf.queryExecution().executedPlan().toString()


def test_current_table_merged_by_date_equals_one_merge_of_all(spark, data_root, warehouse):
    from layerkit.plans import song_history

    tables = f"{data_root}/sf0.001"
    stored = song_history.current_song_attributes(spark, tables, warehouse)
    main = song_history.keyed_main(spark, tables)
    at_once = H.current_view(H.snapshot_state(main, "cm_song_id", "closing_date", song_history.ATTRS).transform(
        lambda state: H.merge_current(state.limit(0), state, "cm_song_id")), "cm_song_id", song_history.ATTRS)
    expected = _table(at_once)
    assert _table(stored) == expected
    # An early date merged again neither counts twice nor overwrites later attributes.
    first = main.where("closing_date = '2024-05-02'")
    assert first.count() and _table(song_history.merge_snapshot_into_current(spark, warehouse + "/current", first)) == expected


def test_history_merged_by_date_equals_history_at_once(spark, data_root):
    from layerkit.plans import song_history

    tables = f"{data_root}/sf0.001"
    merged = song_history.song_attribute_history(spark, tables)
    assert _table(merged) == _table(song_history.history_at_once(spark, tables))


def test_late_snapshot_is_refused_after_one_without_changes(spark, data_root, tmp_path):
    import pytest
    from pyspark.sql import functions as F

    from layerkit.plans import song_history
    from layerkit.plans.layers import main_frame

    main = main_frame(spark, f"{data_root}/sf0.001")
    first = main.where(F.col("closing_date") == main.agg(F.min("closing_date")).first()[0])
    # Made up for the test: the same songs on three days.
    on = lambda day: first.withColumn("closing_date", F.lit(day))
    root = str(tmp_path / "history")
    for day in ("2024-07-01", "2024-07-03"):
        song_history.merge_snapshot_into_history(spark, root, on(day))
    with pytest.raises(ValueError, match="not later"):
        song_history.merge_snapshot_into_history(spark, root, on("2024-07-02"))
