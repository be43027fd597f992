"""Loading a folder of staging files: texts survive, bad lines are set apart, counts agree."""

from __future__ import annotations

import csv
import random

import pytest
from layerkit.plans import pipeline, songs
from layerkit.plans.layers import read_layer, write_layer
from layerkit.sources.files import read_staging_folder

# Made up for the test: texts that a careless reader would cut, trim or unescape.
TEXTS = ["a,b", 'say "hi"', '"', "back\\", '\\"', "line\nbreak", "cr\r\nlf", "lone\rcr", " both ", "  ", "\t", "#x", "é😀", "", "\n", "N/A", '"",""']


def staging_lines(n: int, seed: int) -> list[dict]:
    draw = random.Random(seed)
    lines = []
    for i in range(n):
        line = {f: draw.choice(TEXTS) for f in songs.FEED_COLUMNS}
        counters = {f: draw.choice(["", "1,234", " 12 ", "+7"]) for f, _, _, _ in songs.COUNTED_PLATFORMS}
        lines.append(line | counters | {"isrc": f"CODE {seed} {i}", "release_date": draw.choice(["", "4/9/2021"])})
    return lines


def write_file(path, lines: list[dict], seed: int) -> None:
    layout = [(h, f) for h, f, _ in songs.STAGING_LAYOUT]
    random.Random(seed).shuffle(layout)
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow([h for h, _ in layout])
        writer.writerows([line[f] for _, f in layout] for line in lines)


@pytest.fixture()
def folder(tmp_path):
    staged = tmp_path / "staging"
    staged.mkdir()
    files = {f"2024-05-0{d}": staging_lines(40, d) for d in (1, 2, 3)}
    # Each file has its own column order; the third one is a folder of two parts.
    for d in ("2024-05-01", "2024-05-02"):
        write_file(staged / f"song_data_{d}.csv", files[d], int(d[-1]))
    parts = staged / "song_data_2024-05-03.csv"
    parts.mkdir()
    write_file(parts / "part-0.csv", files["2024-05-03"][:15], 3)
    write_file(parts / "part-1.csv", files["2024-05-03"][15:], 3)
    (staged / "notes.txt").write_text("not a staging file")
    return str(staged), files


def test_every_text_is_read_as_it_was(spark, folder):
    path, files = folder
    got = sorted((r.run_date, *[r[f] or "" for f in songs.FEED_COLUMNS]) for r in read_staging_folder(spark, path).collect())
    assert got == sorted((d, *[line[f] for f in songs.FEED_COLUMNS]) for d, lines in files.items() for line in lines)


def test_clean_lines_reach_both_masters_and_others_are_quarantined(spark, tmp_path, warehouse):
    bad = staging_lines(6, 9)
    bad[0]["isrc"], bad[1]["isrc"], bad[2]["release_date"], bad[3]["youtube_views"] = "", bad[4]["isrc"], "2/30/2021", "1.2K"
    write_file(tmp_path / "song_data_2024-05-09.csv", bad, 1)
    write_file(tmp_path / "song_data_2024-05-10.csv", [line | {"isrc": ""} for line in staging_lines(2, 10)], 1)
    report = pipeline.load_staging_folder(spark, str(tmp_path), warehouse, blocking=True).collect()
    assert {(r.check_name, r.closing_date, r.source_rows, r.difference) for r in report} == {
        (name, "2024-05-09", 1, 0) for name in ("staging_raw", "raw_main", "raw_views")
    }
    held = spark.read.parquet(warehouse + "/quarantine").groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in held} == {"null_key": 3, "repeated_key": 2, "bad_release_date": 1, "bad_counter": 1}
    dates = pipeline.loaded_dates(spark, warehouse)
    (row,) = pipeline.joined_masters(spark, warehouse, dates).collect()
    assert dates == ["2024-05-09"] and row.cm_song_id == bad[5]["isrc"] and row.cm_track_name == (bad[5]["track"] or None)
    assert row.cm_total_views == row.cm_spotify_sreams + row.cm_youtube_views + row.cm_shazam_counts + row.cm_soundcloud_streams


def test_each_table_is_counted_once(spark, folder, warehouse):
    path, files = folder
    pipeline.load_staging_folder(spark, path, warehouse)
    source = read_layer(spark, "main", warehouse + "/main").select("closing_date")
    report = pipeline.compare_layers(spark, source, warehouse, list(files))
    assert {(r.source_rows, r.target_rows) for r in report.collect()} == {(40, 40)}
    final = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "== Final Plan ==" in final and final.count("Scan avro") == 1


def test_damaged_lines_are_set_apart_field_by_field(spark, folder, warehouse, tmp_path):
    path, files = folder
    lines = [[draw.choice(TEXTS) for _ in range(n)] for draw in [random.Random(4)] for n in (28, 29, 2, 31, 29, 30)]
    # A lone first field must not be empty, as that would be a blank line.
    with open(tmp_path / "staging" / "song_data_2024-05-04.csv", "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerows([songs.STAGING_HEADERS, *lines])
    with open(tmp_path / "staging" / "song_data_2024-05-05.csv", "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator="\n").writerow(songs.STAGING_HEADERS)
    report = {r.run_date: tuple(r)[1:] for r in pipeline.salvage_staging_folder(spark, path, warehouse).collect()}
    assert report == {d: (40, 40, 0) for d in files} | {"2024-05-04": (6, 2, 4), "2024-05-05": (0, 0, 0)}
    got = [(r.closing_date, r.field_count, r.fields) for r in pipeline.damaged_lines(spark, warehouse).collect()]
    expected = [("2024-05-04", len(line), [text or None for text in line]) for line in lines if len(line) != 29]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    raw = read_layer(spark, "raw", warehouse + "/raw").where("closing_date = '2024-05-04'").select("cr_track_name", "cr_explicit_content")
    assert sorted(map(tuple, raw.collect()), key=repr) == sorted(((x[0] or None, x[-1] or None) for x in lines if len(x) == 29), key=repr)
