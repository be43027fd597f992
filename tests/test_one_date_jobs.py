"""One-date jobs take the run-date argument exactly as typed."""

from __future__ import annotations

import pytest

from layerkit.plans import layers, loads


def test_malformed_date_has_no_file(spark, data_root, tmp_path):
    with pytest.raises(loads.NoStagingFile, match="2024-5-21"):
        loads.load_raw_for_date(spark, f"{data_root}/sf0.001", run_date="2024-5-21", warehouse=str(tmp_path / "wh"))


def test_master_builds_for_an_unknown_partition_write_nothing(spark, data_root, tmp_path):
    tables, wh = f"{data_root}/sf0.001", str(tmp_path / "wh")
    built = loads.build_main_for_date(spark, tables, run_date="2024-05-21", warehouse=wh).count()
    assert built > 0
    assert loads.build_main_for_date(spark, tables, run_date="2024-5-21", warehouse=wh).count() == 0
    assert loads.build_views_for_date(spark, tables, run_date=" 2024-05-21", warehouse=wh).count() == 0
    stored = layers.read_layer(spark, "main", f"{wh}/main")
    assert {r[0] for r in stored.select("closing_date").distinct().collect()} == {"2024-05-21"}
    assert stored.count() == built


def test_snapshot_selection_compares_text(spark, data_root, tmp_path):
    tables, wh = f"{data_root}/sf0.001", str(tmp_path / "wh")
    assert layers.select_snapshot(spark, tables, "2024-05-21", warehouse=wh).count() > 0
    for text in ("2024-5-21", "20240521", " 2024-05-21", "2024-05-13"):
        assert layers.select_snapshot(spark, tables, text, warehouse=wh).count() == 0
